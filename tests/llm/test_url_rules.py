import pytest

from kvforge.llm.url_rules import judge_pages, plain_address, resolved

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("a.net", "/x", "allow"),
    ("b.net", "/x", "block"),
]


@pytest.fixture()
def verdicts(spark):
    def judge(pages):
        rows = [(n, *(p if isinstance(p, tuple) else (p, None)), 1) for n, p in enumerate(pages)]
        rules = spark.createDataFrame(RULES, "host string, path string, action string")
        got = judge_pages(spark.createDataFrame(rows, "page_id bigint, url string, html string, verdict int"), rules)
        return [tuple(r)[1:] for r in sorted(got.collect())]

    return judge


def test_longest_rule_of_host_and_path_wins(verdicts):
    assert verdicts(
        [
            "http://EXAMPLE.com/en/1?q=/x#y",
            "https://m.www.example.com/en/",
            "https://notexample.com/en/",
            "https://example.com",
            "https://x.net/es/1",
            "https://x.net/fr/",
            None,
            "no scheme/es/",
            "x://ÀB.net?a",
        ]
    ) == [
        ("example.com", "/en/1", "example.com/en/", "block"),
        ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"),
        ("example.com", "", None, "allow"),
        ("x.net", "/es/1", "net/es/", "block"),
        ("x.net", "/fr/", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("Àb.net", "", None, "allow"),
    ]


def test_aliases_share_a_verdict_and_allow_comes_first(verdicts):
    link = '<link href="{}" rel="canonical">'.format
    move = '<META HTTP-EQUIV=refresh content="0; URL={}">'.format
    pages = [
        ("https://one.org/a", link("https://two.org/b")),
        ("https://two.org/b?utm_source=x", move("https://b.net/x1")),
        ("https://three.org/", link("https://b.net/x2")),
        ("https://four.org/", link("https://three.org/")),
        ("https://four.org/c", link("/")),
        ("https://five.org/", link("https://b.net/x3") + move("https://a.net/x")),
        ("https://b.net/x3", None),
        ("https://six.org/", link("other.html")),
    ]
    assert [v[3] for v in verdicts(pages)] == ["block", "block", "block", "block", "block", "allow", "block", "allow"]


def test_relative_targets_pass_on_a_verdict(verdicts):
    link = '<link rel="canonical" href="{}">'.format
    pages = [("https://one.org/a", link("//b.net/x1")), ("https://two.org/d/e", link("f")), ("https://two.org/d/f", link("//b.net/x2"))]
    assert [v[3] for v in verdicts(pages)] == ["block"] * 3


def test_links_are_resolved_from_the_page(spark):
    page = "http://a.org/b/c/d?q=1"
    targets = {
        "//x.org/y": "http://x.org/y",
        "https://x.org/../y": "https://x.org/../y",
        "e": "http://a.org/b/c/e",
        "./e?u=/../v": "http://a.org/b/c/e?u=/../v",
        "../e/": "http://a.org/b/e/",
        "../../../e": "http://a.org/e",
        "..": "http://a.org/b/",
        "/e/./f": "http://a.org/e/f",
        "?r=2": "http://a.org/b/c/d?r=2",
        "#f": page,
        "": None,
    }
    rows = spark.createDataFrame([(t, page) for t in targets] + [("e", "http://a.org")], "target string, page string")
    got = [r.r for r in rows.select(resolved(rows.target, rows.page).alias("r")).collect()]
    assert got == [*targets.values(), "http://a.org/e"]


def test_plain_address(spark):
    urls = ["HTTP://A.com/P?utm_a=1&b=2&utm_c#f", "https://a.com/P?utm_a=1", "nothing", None]
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert [r.p for r in rows.select(plain_address(rows.url).alias("p")).collect()] == [
        "https://a.com/P?b=2",
        "https://a.com/P",
        None,
        None,
    ]


def test_empty_table(verdicts):
    assert verdicts([]) == []
