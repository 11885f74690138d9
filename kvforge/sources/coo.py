"""Sparse matrices stored as coordinate-list text: ``row,column,value`` per line.

Indices are signed 64-bit labels, not dense positions, and no dimensions are stored.
Parsing is strict: a line with fewer than three fields, or a field that is not a number
of the right kind, is malformed. Commas at the end of a line end no field, so ``1,2,`` has two;
fields after the third are ignored.

A failing cast alone would not reject a file, because Spark skips expressions whose
result is never used. The check is therefore a filter that raises, so every line is
validated even when a later join would drop it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.functions.numbers import strict_double, strict_long
from kvforge.functions.text import strip_low
from kvforge.sources.text import read_lines

ENTRY_COLUMNS = ("i", "j", "v")

# Checks in the order they are reported; the first failing one names the line's problem.
REASONS = ("fields", "row", "column", "value")


def _parsed(lines: DataFrame, line: str, keep: Sequence[str]) -> DataFrame:
    fields = F.split(F.rtrim(F.col(line), F.lit(",")), ",", -1)
    return lines.select(
        *[F.col(c) for c in keep],
        F.col(line),
        F.size(fields).alias("_nf"),
        strict_long(strip_low(F.get(fields, 0))).alias("i"),
        strict_long(strip_low(F.get(fields, 1))).alias("j"),
        strict_double(strip_low(F.get(fields, 2))).alias("v"),
    )


def _reason() -> Column:
    short = F.col("_nf") < 3
    return (
        F.when(short, F.lit("fields"))
        .when(F.col("i").isNull(), F.lit("row"))
        .when(F.col("j").isNull(), F.lit("column"))
        .when(F.col("v").isNull(), F.lit("value"))
    )


def classify_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Every line with its parsed ``i, j, v`` and ``reason``: NULL when the line is
    well formed, else the first failing check (fields, row, column, value).

    A blank line has one field, so its reason is ``fields``.
    """
    return _parsed(lines, line, keep).withColumn("reason", _reason()).drop("_nf")


def coo_entries(
    lines: DataFrame, line: str = "line", source: str = "matrix", keep: Sequence[str] = ()
) -> DataFrame:
    """Entries ``(keep..., i, j, v)`` of well-formed lines; the job fails on the first
    malformed one.

    Each entry is produced by a one-element generator whose fields all carry the line's
    check: Spark cannot drop a generator (it may change the row count), so every line is
    validated even by a query that reads no entry column, and the shared parsing runs once
    per line. Repeated lines stay separate entries.
    """
    return _guarded(classify_lines(lines, line, keep), line, keep, f"malformed {source} line")


def coo_index(field: int, line: str = "line") -> Column:
    """The index in one field (0 for rows, 1 for columns) of a line, which isn't checked.

    For counting only: a malformed index is null, and the job that reads the entries reports it.
    """
    return strip_low(F.get(F.split(F.col(line), ",", field + 2), field)).try_cast("bigint")


def _guarded(checked: DataFrame, line: str, keep: Sequence[str], message: str) -> DataFrame:
    failure = F.raise_error(F.concat(F.lit(f"{message} ("), F.col("reason"), F.lit("): "), F.col(line)))
    ok = F.col("reason").isNull()
    entry = F.struct(*[F.when(ok, F.col(c)).otherwise(failure).alias(c) for c in ENTRY_COLUMNS])
    return checked.select(*keep, F.inline(F.array(entry)))


def read_coo(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """Read coordinate-list text files under the folders, refusing malformed lines."""
    return coo_entries(read_lines(spark, folders), source="matrix")


def write_validated(
    lines: DataFrame, path: str, keep: Sequence[str] = ("matrix", "path"), line: str = "line"
) -> str:
    """Classify every line once and write one table with two partitions:
    ``part=entries`` holds ``(keep..., i, j, v)`` of good lines, ``part=quarantine`` holds
    ``(keep..., line, reason)`` of malformed ones. Refuses an existing path."""
    checked = classify_lines(lines, line, keep)
    good = F.col("reason").isNull()
    out = checked.select(
        *keep,
        F.when(good, F.lit("entries")).otherwise(F.lit("quarantine")).alias("part"),
        *[F.when(good, F.col(c)).alias(c) for c in ENTRY_COLUMNS],
        F.when(~good, F.col(line)).alias(line),
        "reason",
    )
    out.write.mode("errorifexists").partitionBy("part").parquet(path)
    return path


def read_quarantine(
    spark: SparkSession, path: str, keep: Sequence[str] = ("matrix", "path"), line: str = "line"
) -> DataFrame:
    """The malformed lines of a table written by ``write_validated``, with reasons. The ``keep``
    columns are strings."""
    schema = ", ".join(f"`{c}` string" for c in (*keep, line, "reason", "part"))
    return spark.read.schema(schema).parquet(path).where(F.col("part") == "quarantine").select(*keep, line, "reason")


def cell_entries(lines: DataFrame, line: str = "line") -> DataFrame:
    """Entries from cell text lines ``i j <tab>v``; the job fails on a line that does not parse.

    The line is split at single spaces, so the third field starts with the tab, which is
    trimmed before the value is read.
    """
    fields = F.split(F.col(line), " ", -1)
    parsed = lines.select(
        F.col(line),
        F.size(fields).alias("_nf"),
        strict_long(F.get(fields, 0)).alias("i"),
        strict_long(F.get(fields, 1)).alias("j"),
        strict_double(strip_low(F.get(fields, 2))).alias("v"),
    )
    fine = (F.col("_nf") >= 3) & F.col("i").isNotNull() & F.col("j").isNotNull() & F.col("v").isNotNull()
    checked = parsed.withColumn("reason", F.when(~fine, F.lit("cell")))
    return _guarded(checked, line, (), "malformed cell line")


def read_cells(spark: SparkSession, folders: str | Sequence[str]) -> DataFrame:
    """Read cells written in cell text form back as ``i, j, v``."""
    return cell_entries(read_lines(spark, folders))
