"""Text sinks: key-value lines and cell lines, unquoted and without a header.

Writes go through Spark's file commit protocol, so a failed job leaves no half-written
result in the output folder. ``mode`` is Spark's save mode: ``errorifexists`` (the
default) refuses an existing folder and leaves it untouched, ``overwrite`` replaces
every earlier file.

With ``ordered=True`` the rows are range-partitioned and sorted first; Spark then writes
part files whose name order is the row order, so reading the files in name order gives
sorted lines without funnelling the data through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.functions.columns import as_column
from kvforge.functions.numbers import double_text
from kvforge.operators.ordering import number_lines_by_file


def _not_null(value: Column, what: str) -> Column:
    return F.when(value.isNotNull(), value).otherwise(
        F.raise_error(F.lit(f"a text sink cannot write a NULL {what}"))
    )


def write_lines(
    lines: DataFrame,
    path: str,
    mode: str = "errorifexists",
    order_by: Sequence[Column | str] = (),
    value: str = "value",
) -> str:
    """Write one text line per row of column ``value``; returns the path."""
    if order_by:
        lines = lines.orderBy(*order_by)
    lines.select(_not_null(F.col(value), "line").alias("value")).write.mode(mode).text(path)
    return path


def write_coo(m: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write entries ``(i, j, v)`` as coordinate lines ``i,j,v``, which read back as the same numbers."""
    fields = [_not_null(F.col("i"), "i").cast("string"), _not_null(F.col("j"), "j").cast("string"), double_text(_not_null(F.col("v"), "v"))]
    return write_lines(m.select(F.concat_ws(",", *fields).alias("value")), path, mode=mode)


def key_value_lines(df: DataFrame, key="key", value="value") -> DataFrame:
    """Lines ``key <tab> value`` with no quoting or escaping; integers print in plain decimal."""
    k = as_column(key).cast("string")
    v = as_column(value).cast("string")
    return df.select(F.concat(_not_null(k, "key"), F.lit("\t"), _not_null(v, "value")).alias("value"))


def write_key_values(
    df: DataFrame,
    path: str,
    key="key",
    value="value",
    mode: str = "errorifexists",
    ordered: bool = False,
) -> str:
    """Write ``key <tab> value`` lines; with ``ordered`` the files hold keys ascending."""
    if ordered:
        df = df.orderBy(as_column(key))
    key_value_lines(df, key, value).write.mode(mode).text(path)
    return path


def cell_lines(df: DataFrame, i="i", j="j", v="v") -> DataFrame:
    """Lines ``i <space> j <space> <tab> v`` with v in the shortest round-trip form."""
    return df.select(
        F.concat(
            _not_null(as_column(i).cast("string"), "row"),
            F.lit(" "),
            _not_null(as_column(j).cast("string"), "column"),
            F.lit(" \t"),
            _not_null(double_text(as_column(v)), "value"),
        ).alias("value")
    )


def write_cells(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    ordered: bool = False,
    i="i",
    j="j",
    v="v",
) -> str:
    """Write cell lines; with ``ordered`` the files hold cells by row, then column."""
    if ordered:
        df = df.orderBy(as_column(i), as_column(j))
    cell_lines(df, i, j, v).write.mode(mode).text(path)
    return path


def read_text_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a written folder back, one row ``value`` per line."""
    return spark.read.text(path)


def read_ordered_output(spark: SparkSession, path: str, pos: str = "pos") -> DataFrame:
    """Read written files in name order and number their lines from 1 as ``pos``.

    The line number inside each file comes from the file's own line order; file offsets
    come from a per-file count, a table with one row per file, so nothing passes through
    one task. Each file is read whole by one task (files of a sorted write are bounded by
    the partition size that wrote them).
    """
    return number_lines_by_file(spark, path, pos)
