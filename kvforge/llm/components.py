"""Connected components of a graph held in a DataFrame, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node that ``links (a, b)`` joins to another node.

    ``component`` is the smallest node reachable, so every component has one row per node,
    its smallest one included. Links with a null end and links of a node to itself name no
    neighbour and are ignored; an empty table gives an empty result.

    Every round first hangs each node's larger neighbours, then its smaller ones, on the
    smallest node near it. Both steps are grouped minima and joins. The minima are saved before they
    are joined, because Spark splits a node with very many links over tasks only then. Rounds grow with the logarithm of the longest
    path; each is checkpointed, so a lost executor costs one round at most.
    """
    checkpoint_root(links.sparkSession)
    stars = (
        links.where("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
        .checkpoint()
    )
    before, now = None, _digest(stars)
    while before != now:
        ways = stars.select(F.col("node").alias("u"), F.col("root").alias("v")).unionByName(
            stars.select(F.col("root").alias("u"), F.col("node").alias("v"))
        )
        nearest = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m")).checkpoint()
        hung = ways.where("v > u").join(nearest, "u").select(F.col("v").alias("node"), F.col("m").alias("root")).distinct().checkpoint()
        lowest = hung.groupBy("node").agg(F.min("root").alias("m")).checkpoint()
        moved = hung.join(lowest, "node").where("root > m").select(F.col("root").alias("node"), F.col("m").alias("root"))
        stars = moved.unionByName(lowest.withColumnRenamed("m", "root")).distinct().checkpoint()
        before, now = now, _digest(stars)
    roots = stars.select(F.col("root").alias("node")).distinct()
    return stars.select("node", F.col("root").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _digest(stars: DataFrame) -> tuple:
    """A count and a checksum: equal before and after a round that changed nothing."""
    return tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
