"""Loading the intake tables: folders, text files with their content, and matrix lines.

Every loader takes the folder that holds the tables as an argument. Only the columns a job
selects are read, because Spark prunes the Parquet scan to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.session import spread
from kvforge.sources.coo import coo_entries, coo_index


# Columns of the line tables; naming them saves a job that looks into the files.
LINES = "matrix string, path string, line string"

RATINGS = "r"


def table(spark: SparkSession, tables_dir: str, name: str, schema: str | None = None) -> DataFrame:
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table(spark, tables_dir, "folders")


def text_files(spark: SparkSession, tables_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """File rows, spread over the cluster's cores when the scan yields few splits."""
    files = table(spark, tables_dir, "text_files")
    if columns:
        files = files.select(*columns)
    return spread(files)


def coo_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(table(spark, tables_dir, "coo_lines", LINES))


def _lines_of(spark: SparkSession, tables_dir: str, matrix: str) -> DataFrame:
    source = "rating_lines" if matrix == RATINGS else "coo_lines"
    return table(spark, tables_dir, source, LINES).where(F.col("matrix") == matrix).select("line")


def matrix_lines(spark: SparkSession, tables_dir: str, matrix: str) -> DataFrame:
    """Lines of one matrix; the name filter is pushed down to the Parquet scan."""
    return spread(_lines_of(spark, tables_dir, matrix))


def product_keys(spark: SparkSession, tables_dir: str, left: str, right: str) -> DataFrame:
    """``(k, is_left)``: what the product of two matrices of ``coo_lines`` joins on, the columns of the
    left and the rows of the right one, from one scan of these fields."""
    lines = table(spark, tables_dir, "coo_lines", LINES)
    sides = [
        F.when(F.col("matrix") == name, F.struct(coo_index(field).alias("k"), F.lit(field == 1).alias("is_left")))
        for name, field in ((left, 1), (right, 0))
    ]
    return lines.where(F.col("matrix").isin(left, right)).select(F.inline(F.array_compact(F.array(*sides))))


def matrix(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Entries ``(i, j, v)`` of one matrix; the job fails if any of its lines is malformed.

    Matrix ``r`` holds the scores (reader, work, score) of ``rating_lines``.
    """
    return coo_entries(matrix_lines(spark, tables_dir, name), source=f"matrix {name}")
