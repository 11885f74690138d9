"""Approximate answers in bounded memory: distinct count, heavy hitters, quantiles.

Each is a mergeable aggregate: tasks build small sketches of their rows and Spark merges
the sketches, so memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, col: str, rsd: float = 0.01) -> DataFrame:
    """One row ``estimate``: HyperLogLog++ estimate of distinct values (relative sd ``rsd``)."""
    return df.agg(F.approx_count_distinct(col, rsd).cast("double").alias("estimate"))


def heavy_hitters(
    df: DataFrame,
    col: str,
    report: float = 0.0075,
    floor: float = 0.005,
) -> DataFrame:
    """``(col, estimate)`` for values holding at least ``report`` of all rows.

    Candidates come from Spark's frequent-items sketch with support ``floor``: it keeps
    at most ``1 / floor`` counters per task and misses no value above ``floor``. The
    candidates (a list bounded by ``1 / floor``) are then counted exactly in a second
    pass, which also counts all rows, so every value at or above ``report`` is found and no
    value below it is reported. The second pass groups every row that is not a candidate
    under one NULL key, so its result has at most ``1 / floor + 1`` rows.
    """
    found = df.stat.freqItems([col], support=floor).first()
    candidates = list(found[0]) if found else []
    if not candidates:
        return df.sparkSession.createDataFrame([], f"{col} string, estimate double")
    hit = F.col(col).isin(candidates)
    counted = df.groupBy(F.when(hit, F.col(col)).alias(col), F.coalesce(hit, F.lit(False)).alias("_hit")).agg(
        F.count(F.lit(1)).alias("_n")
    )
    total = F.sum("_n").over(Window.partitionBy())
    return (
        counted.withColumn("_total", total)
        .where(F.col("_hit") & (F.col("_n") >= report * F.col("_total")))
        .select(col, F.col("_n").cast("double").alias("estimate"))
    )


def approx_quantiles(
    df: DataFrame,
    col: str,
    probabilities: Sequence[float] = (0.5, 0.9, 0.99),
    accuracy: int = 10_000,
) -> DataFrame:
    """``(q, <col>)``: values of ``col`` whose rank is within ``1 / accuracy`` of each q.

    The answer is always a value that occurs in the data (Greenwald-Khanna summaries).
    """
    probs = [float(p) for p in probabilities]
    found = df.agg(F.percentile_approx(col, probs, accuracy).alias("_v"))
    zipped = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("_v").alias("value"))
    return found.select(F.explode(zipped).alias("_z")).select(
        F.col("_z.q").alias("q"), F.col("_z.value").alias(col)
    )
