"""Graphs stored as link matrices: which nodes are linked closely, and which can reach one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root


def triangle_counts(links: DataFrame) -> DataFrame:
    """``(node, neighbours, triangles)`` for every row and column index of ``links (i, j)``.

    Directions, repeated links and links of a node to itself make no difference. A triangle is sought
    from its node with the fewest neighbours only, so a hub's links are never paired with each other:
    no node starts more than the square root of twice the number of links. Of the pairs found there,
    only those that are linked are kept, which is a product with the links as its mask.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select(F.explode(F.array("i", "j")).alias("node")).distinct()
    pairs = links.where("i <> j").select(F.least("i", "j").alias("a"), F.greatest("i", "j").alias("b")).distinct().checkpoint()
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").agg(F.count("*").alias("neighbours")).checkpoint()
    end = lambda name: degrees.select(F.col("node").alias(name), F.struct("neighbours", "node").alias(f"{name}_rank"))
    ranked = pairs.join(end("a"), "a").join(end("b"), "b")
    low, high = F.least("a_rank", "b_rank"), F.greatest("a_rank", "b_rank")
    rising = ranked.select(low["node"].alias("low"), high["node"].alias("high"), high["neighbours"].alias("weight")).checkpoint()
    # Two links that rise from one node, in the order that their ends have among themselves.
    first = rising.select("low", F.col("high").alias("middle"), F.struct("weight", "high").alias("one"))
    second = rising.select("low", F.col("high").alias("top"), F.struct("weight", "high").alias("other"))
    wedges = first.join(second, "low").where("one < other").select("low", "middle", "top")
    mask = rising.select(F.col("low").alias("middle"), F.col("high").alias("top"))
    corners = wedges.join(mask, ["middle", "top"]).select(F.explode(F.array("low", "middle", "top")).alias("node"))
    found = corners.groupBy("node").agg(F.count("*").alias("triangles"))
    return nodes.join(degrees, "node", "left").join(found, "node", "left").na.fill(0, ["neighbours", "triangles"])


def _carry(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``(node, label)``: the smallest of ``labels`` that ``links (source, node)`` carry to each node.

    A round follows the links only of nodes whose label fell in the last one.
    """
    moved = labels = labels.checkpoint()
    while not moved.isEmpty():
        offers = links.join(moved.withColumnRenamed("node", "source"), "source").select("node", "label")
        merged = (
            labels.withColumn("before", F.col("label"))
            .unionByName(offers, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("label").alias("label"), F.min("before").alias("before"))
            .checkpoint()
        )
        labels = merged.select("node", "label")
        moved = merged.where("before is null or label < before").select("node", "label")
    return labels


def _on_the_way(links: DataFrame) -> DataFrame:
    """The links left after removing, again and again, nodes that no link enters or no link leaves."""
    count, before = links.count(), None
    while count and count != before:
        entered = links.select(F.col("node").alias("source")).distinct()
        left = links.select(F.col("source").alias("node")).distinct()
        links = links.join(entered, "source", "left_semi").join(left, "node", "left_semi").select("source", "node").checkpoint()
        count, before = links.count(), count
    return links


def link_groups(links: DataFrame) -> DataFrame:
    """``(node, group)`` for every row and column index of ``links (i, j)``, links from ``j`` to ``i``.

    Nodes share a group if each can reach the other; the group is named after its smallest node. Each
    node takes the first label, in a random order, of all nodes that reach it. The group of a label's
    own node is then whatever reaches it from inside the label. The rest goes on, without the links
    between different labels. The random order splits chains of groups near their middle, so few
    such steps are needed; each takes as many rounds as its longest path has links.
    """
    checkpoint_root(links.sparkSession)
    nodes = links.select(F.explode(F.array("i", "j")).alias("node")).distinct()
    label = F.struct(F.xxhash64("node"), "node").alias("label")
    open_links = links.where("i <> j").select(F.col("j").alias("source"), F.col("i").alias("node")).distinct().checkpoint()
    found = nodes.limit(0).select("node", label)
    while not (open_links := _on_the_way(open_links)).isEmpty():
        ends = open_links.select(F.explode(F.array("source", "node")).alias("node")).distinct()
        labels = _carry(open_links, ends.select("node", label))
        of_source = labels.select(F.col("node").alias("source"), F.col("label").alias("source_label"))
        inside = open_links.join(of_source, "source").join(labels, "node").where("label = source_label")
        inside = inside.select("source", "node").checkpoint()
        back = inside.select(F.col("node").alias("source"), F.col("source").alias("node"))
        done = _carry(back, labels.where("label.node = node"))
        found = found.union(done).checkpoint()
        rest = inside.join(done, "node", "left_anti")
        open_links = rest.join(done.select(F.col("node").alias("source")), "source", "left_anti").select("source", "node").checkpoint()
    names = found.groupBy("label").agg(F.min("node").alias("group"))
    grouped = found.join(names, "label").select("node", "group")
    return nodes.join(grouped, "node", "left").select("node", F.coalesce("group", "node").alias("group"))
