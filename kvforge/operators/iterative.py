"""Iteration over sparse link matrices: power iteration and cheapest paths.

Power iteration repeats a sparse matrix-vector product with normalization.

x0 = 1/N on every node (every index that is a row or a column); for each step
y(i) = sum_k G(i, k) x(k) and x = y / sum(y). Nodes without entries in their row get 0.

The link table is summed per cell, hash-partitioned by its column index and checkpointed
once, so each step shuffles only the vector. The vector is checkpointed at every
normalization, which cuts the lineage (30 steps would otherwise replay 30 joins on a lost
executor) and makes the normalizing sum a cheap read of the materialized vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.operators.matrix import sum_by_cell
from kvforge.session import checkpoint_root

LINKS_PER_PARTITION = 2_000_000


def power_iteration(
    g: DataFrame,
    steps: int = 30,
    partitions: int | None = None,
    normalize_every: int = 5,
) -> DataFrame:
    """``(node, x)`` after ``steps`` normalized propagation steps over entries ``(i, j, v)``.

    Scaling commutes with the product, so the vector is divided by its sum only every
    ``normalize_every`` steps and after the last one; the result equals normalizing at
    every step up to rounding. Each normalization checkpoints the vector and reads one sum.
    """
    spark = g.sparkSession
    checkpoint_root(spark)
    cells = sum_by_cell(g).select("i", F.col("j").alias("k"), F.col("v").alias("w")).checkpoint()
    least = int(spark.conf.get("spark.sql.shuffle.partitions"))
    parts = partitions or max(least, cells.count() // LINKS_PER_PARTITION)
    links = cells.repartition(parts, "k").checkpoint()
    nodes = links.select(F.col("i").alias("node")).union(links.select(F.col("k").alias("node"))).distinct()
    n_nodes = nodes.count()
    if n_nodes == 0:
        return spark.createDataFrame([], "node bigint, x double")

    # Step 1 needs no join: every x0(k) is 1/N, so y(i) is the row sum over N.
    x = links.groupBy(F.col("i").alias("node")).agg((F.sum("w") / F.lit(float(n_nodes))).alias("x"))
    for step in range(1, steps + 1):
        if step > 1:
            vector = x.select(F.col("node").alias("k"), "x").repartition(parts, "k")
            x = (
                links.join(vector, "k")
                .groupBy(F.col("i").alias("node"))
                .agg(F.sum(F.col("w") * F.col("x")).alias("x"))
            )
        if step % normalize_every == 0 or step == steps:
            x = x.checkpoint()
            total = x.agg(F.sum("x")).first()[0]
            if not total:
                raise ArithmeticError(f"the propagated weights sum to {total} at step {step}")
            x = x.select("node", (F.col("x") / F.lit(total)).alias("x"))

    return nodes.join(x, "node", "left").select("node", F.coalesce(F.col("x"), F.lit(0.0)).alias("x"))


def cheapest_paths(links: DataFrame, target: int) -> DataFrame:
    """``(node, cost)``: the lowest cost of any path from each node to ``target``.

    An entry ``(i, j, v)`` is a link from ``j`` to ``i`` at cost ``v``; a negative or NaN cost
    fails the job. Nodes without a path are absent, and so is ``target`` if no link names it. Each
    round follows the links only of nodes whose cost fell in the last one, so there are as many
    rounds as the longest cheapest path has links.
    """
    checkpoint_root(links.sparkSession)
    valid = (F.col("v") >= 0) & ~F.isnan("v")
    cost = F.when(valid, F.col("v")).otherwise(F.raise_error(F.concat(F.lit("not a cost: "), F.col("v").cast("string"))))
    ways = links.groupBy(F.col("i").alias("node"), F.col("j").alias("source")).agg(F.min(cost).alias("link")).checkpoint()
    ends = ways.select(F.explode(F.array("node", "source")).alias("node"))
    costs = moved = ends.where(F.col("node") == target).distinct().withColumn("cost", F.lit(0.0)).checkpoint()
    while not moved.isEmpty():
        offers = ways.join(moved, "node").select(F.col("source").alias("node"), (F.col("link") + F.col("cost")).alias("cost"))
        known = costs.withColumn("before", F.col("cost"))
        merged = (
            known.unionByName(offers, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("cost").alias("cost"), F.min("before").alias("before"))
            .checkpoint()
        )
        costs = merged.select("node", "cost")
        moved = merged.where("before is null or cost < before").select("node", "cost")
    return costs
