"""Allow and block rules for web addresses, carried over to the aliases of a page.

A rule has a host and a path. It fits the host and its subdomains where the address's path starts
with the rule's; the longest rule wins. An address that no rule fits takes the verdict of its
aliases: pages that a redirect, a canonical link or the plain form of the address joins to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvforge.llm.components import connected_components
from kvforge.session import broadcast_if_small, checkpoint_root

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""
_RULES_BROADCAST = 10_000


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty for null or without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def plain_address(url: Column) -> Column:
    """The address without its fragment, tracking parameters and differences of letter case or
    scheme: the form that servers redirect such variants to. Null without ``://``."""
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike("^utm_")), "&")
    return F.when(
        host_of(url) != "",
        F.concat(F.lit("https://"), host_of(url), path_of(url), F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise("")),
    )


def _without_dots(path: Column) -> Column:
    """The path after its steps ``.`` (stay) and ``..`` (one folder up)."""
    steps = F.split(F.regexp_replace(path, r"(/\.\.?)$", "$1/"), "/")
    walked = F.aggregate(
        steps,
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return F.when(path.rlike(r"/\.\.?(/|$)"), F.array_join(walked, "/")).otherwise(path)


def resolved(target: Column, page: Column) -> Column:
    """The address that a link on a page leads to; null for an empty link."""
    scheme, path = F.regexp_extract(page, r"(?s)^(.*?)://", 1), path_of(page)
    folder = F.when(path == "", "/").otherwise(F.regexp_extract(path, r"(?s)^(.*/)", 1))
    file, rest = F.regexp_extract(target, r"(?s)^([^?#]*)", 1), F.regexp_extract(target, r"(?s)^[^?#]*(.*)", 1)
    own = F.concat(scheme, F.lit("://"), host_of(page))
    return (
        F.when(target == "", None)
        .when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), F.concat(scheme, F.lit(":"), target))
        .when(target.startswith("#"), page)
        .when(file == "", F.concat(own, path, rest))
        .otherwise(F.concat(own, _without_dots(F.when(file.startswith("/"), file).otherwise(F.concat(folder, file))), rest))
    )


def alias_links(pages: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between addresses of one page, read from ``pages (url, html)``.

    They come from canonical links and refresh redirects in the page, and from the address to its
    plain form. Relative targets start from the page's address.
    """
    def target(pattern: str) -> Column:
        return plain_address(resolved(F.regexp_extract("html", pattern, 1), F.col("url")))

    ends = F.explode(F.array(plain_address(F.col("url")), target(_CANONICAL), target(_REFRESH)))
    return pages.select(F.col("url").alias("a"), ends.alias("b")).where("a is not null and b is not null and a <> b")


def fitting_rules(addresses: DataFrame, rules: DataFrame) -> DataFrame:
    """``(url, rule, action)`` of the longest rule that fits, for the urls that one fits.

    ``addresses`` has distinct urls; ``rules`` has ``host``, ``path`` and ``action`` (``allow`` or
    ``block``). Of equally long rules, allow wins. Each address is looked up by the ends of its
    host, so it meets only rules of its own domains.
    """
    labels = rules.agg(F.max(F.size(F.split("host", r"\.")))).first()[0] or 0
    parts = F.split(host_of(F.col("url")), r"\.")
    ends = F.transform(
        F.sequence(F.lit(1), F.least(F.size(parts), F.lit(max(labels, 1)))),
        lambda n: F.array_join(F.slice(parts, -n, n), "."),
    )
    looked_up = addresses.select("url", path_of(F.col("url")).alias("url_path"), F.explode(ends).alias("host"))
    known = broadcast_if_small(rules.select("host", "path", "action"), _RULES_BROADCAST)
    rule = F.concat("host", "path")
    best = F.max(F.struct(F.length(rule), F.col("action") == "allow", rule.alias("rule"), "action")).alias("best")
    return (
        looked_up.join(known, "host")
        .where(F.col("url_path").startswith(F.col("path")))
        .groupBy("url")
        .agg(best)
        .select("url", "best.rule", "best.action")
    )


def judge_pages(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)``: one row per row of ``pages (page_id, url, html)``.

    A rule that fits the address decides. Otherwise the aliases do: one that is allowed by a rule
    allows all of them, else one that is blocked blocks all, else the page is allowed. A null
    address, or one without ``://``, has an empty host and path and is allowed.
    """
    checkpoint_root(pages.sparkSession)
    links = alias_links(pages).distinct()
    addresses = pages.select("url").unionByName(links.select(F.col("b").alias("url"))).where("url is not null").distinct()
    judged = fitting_rules(addresses, rules).checkpoint()
    groups = connected_components(links).checkpoint()
    # Explicit allow comes before block within a group.
    shared = (
        groups.join(judged, groups["node"] == judged["url"])
        .groupBy("component")
        .agg(F.min("action").alias("shared"))
        .checkpoint()
    )
    inherited = groups.join(shared, "component").select(F.col("node").alias("url"), "shared")
    # One saved row per address, so that Spark can split the pages of a very frequent one in the join.
    decided = judged.join(inherited, "url", "full").checkpoint()
    return (
        pages.select("page_id", "url")
        .join(decided, "url", "left")
        .select(
            "page_id",
            host_of(F.col("url")).alias("host"),
            path_of(F.col("url")).alias("path"),
            "rule",
            F.coalesce("action", "shared", F.lit("allow")).alias("verdict"),
        )
    )
