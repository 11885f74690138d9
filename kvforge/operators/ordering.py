"""Global positions (1-based row numbers in a sort order) without a single-task window.

A window with an ORDER BY and no PARTITION BY would pull every row into one task. Here the
rows are sorted by Spark's range-partitioned sort, pinned with ``checkpoint()`` so the
partition layout cannot change between passes, and numbered as
``rows in earlier partitions + position within the partition``. The per-partition counts
form a table with one row per partition, which is the only thing broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kvforge.functions.text import file_lines
from kvforge.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33
# File offset tables (one row per file) are broadcast up to this many files.
MAX_BROADCAST_FILES = 1_000_000


def _offsets(counts: DataFrame, part: str, n: str) -> DataFrame:
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(part, F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias("_start"))


def number_rows(df: DataFrame, order_by: Sequence[Column | str], pos: str = "pos") -> DataFrame:
    """Add ``pos``, the 1-based position of each row in ``order_by`` order.

    Ties get distinct, arbitrary positions; with a unique sort key the result is exact.
    """
    checkpoint_root(df.sparkSession)
    marked = df.orderBy(*order_by).withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    counts = marked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = F.broadcast(_offsets(counts, "_part", "_n"))
    numbered = marked.join(offsets, part == F.col("_part"))
    within = F.col("_mid") - F.shiftleft(F.col("_part"), _ROW_BITS)
    return numbered.select(
        (F.col("_start") + within + 1).cast("bigint").alias(pos), *[F.col(c) for c in df.columns]
    )


def number_lines_by_file(spark: SparkSession, path: str, pos: str = "pos") -> DataFrame:
    """Lines of the files in a folder, numbered from 1 in file-name order, then line order.

    Each file is read whole (``wholetext``), so its line order is known; the file offsets
    come from a table with one row per file. It is broadcast when the folder's file listing
    (known before any data is read) has at most ``MAX_BROADCAST_FILES`` files, and joined by
    a shuffle beyond that.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.input_file_name().alias("_file"), F.col("value")
    )
    lines = files.select("_file", F.posexplode(file_lines(F.col("value"))).alias("_k", "value"))
    counts = lines.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_file", "_n")
    if len(files.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = F.broadcast(offsets)
    return lines.join(offsets, "_file").select(
        (F.col("_start") + F.col("_k") + 1).cast("bigint").alias(pos), "value"
    )
