"""File-to-file jobs: word count, staged matrix product, keyed map/reduce, day partitions.

Jobs take their folders as arguments. Outputs are replaced through Spark's save modes
(``errorifexists`` refuses an existing folder; ``overwrite`` replaces it), so a job never
deletes paths itself, and the file commit protocol keeps a failed write from leaving
partial results behind.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.operators.matrix import partial_products, sum_by_cell
from kvforge.operators.ordering import number_rows
from kvforge.operators.tokens import words_of_files, words_of_lines
from kvforge.operators.words import count_words, distinct_words, word_count
from kvforge.plans.keyed import KeyedJob, MapFn
from kvforge.session import checkpoint_root
from kvforge.sources.coo import classify_lines, read_cells, read_coo
from kvforge.sources.sinks import write_cells, write_key_values, write_lines
from kvforge.sources.text import read_lines

SUCCESS_MARKER = "_SUCCESS"


def word_count_job(spark: SparkSession, input_dir: str, output_dir: str) -> str:
    """Count words of every text file under ``input_dir`` and write ``word <tab> n`` lines,
    in ascending word order across the part files. Refuses an existing ``output_dir``."""
    counts = count_words(words_of_lines(read_lines(spark, input_dir)))
    return write_key_values(counts, output_dir, key="word", value="n", ordered=True)


def first_malformed(spark: SparkSession, folders: Sequence[str]) -> tuple[str, str] | None:
    """The first malformed matrix line under the folders as ``(reason, line)``, or None."""
    bad = classify_lines(read_lines(spark, list(folders))).where(F.col("reason").isNotNull())
    row = bad.select("reason", "line").limit(1).collect()
    return (row[0]["reason"], row[0]["line"]) if row else None


def _exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return bool(target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target))


def stage_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a folder was written by a job that committed (it holds ``_SUCCESS``)."""
    return _exists(spark, f"{folder.rstrip('/')}/{SUCCESS_MARKER}")


def _empty_earlier(spark: SparkSession, folders: Sequence[str]) -> None:
    """Overwrite what an earlier run left with nothing, and without the mark of a complete output."""
    for folder in folders:
        if _exists(spark, folder):
            nothing = spark.createDataFrame([], "value string").write.mode("overwrite")
            nothing.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").text(folder)


def multiply_staged(left: DataFrame, right: DataFrame, stage_dir: str, output_dir: str) -> str:
    """Write the product's cells, by row then column, to ``output_dir``, through ``stage_dir``.

    The partial products go to the stage as cell text and are summed from there once it is complete.
    Both folders are replaced; if the run fails, neither holds rows of an earlier one.
    """
    spark = left.sparkSession
    _empty_earlier(spark, [stage_dir, output_dir])
    write_cells(partial_products(left, right), stage_dir, mode="overwrite")
    if not stage_complete(spark, stage_dir):
        raise RuntimeError(f"stage folder {stage_dir} was not committed")
    return write_cells(sum_by_cell(read_cells(spark, stage_dir)), output_dir, mode="overwrite", ordered=True)


def matrix_multiply_job(
    spark: SparkSession,
    left_dir: str,
    right_dir: str,
    stage_dir: str,
    output_dir: str,
) -> str:
    """Multiply two coordinate-list folders through a staged partial-product folder.

    What an earlier run left in ``stage_dir`` and ``output_dir`` goes first. Then every line of both
    inputs is checked: a malformed one fails the job before anything is written. The rest is done by
    :func:`multiply_staged`, so leftovers of a stopped run never reach the result.
    """
    _empty_earlier(spark, [stage_dir, output_dir])
    bad = first_malformed(spark, [left_dir, right_dir])
    if bad:
        raise ValueError(f"malformed matrix line ({bad[0]}): {bad[1]!r}")
    return multiply_staged(read_coo(spark, left_dir), read_coo(spark, right_dir), stage_dir, output_dir)


def write_word_matrix(files: DataFrame, folder: str) -> str:
    """Write how often each file has each word, as a matrix that :func:`read_coo` reads.

    ``<folder>/lines`` has lines ``file_id,number,count``; the table ``<folder>/words`` names the word
    of each ``number``, counted from 1 in ascending order. Refuses existing folders.
    """
    checkpoint_root(files.sparkSession)
    counts = distinct_words(files).checkpoint()
    number_rows(counts.select("word").distinct(), ["word"], pos="number").write.parquet(f"{folder}/words")
    index = files.sparkSession.read.parquet(f"{folder}/words")
    lines = counts.join(index, "word").select(F.concat_ws(",", "file_id", "number", "tf_n").alias("value"))
    return write_lines(lines, f"{folder}/lines")


def keyed_file_job(
    spark: SparkSession,
    inputs: Sequence[str],
    output_dir: str,
    map_fn: MapFn,
    reduce_fn: MapFn,
    mode: str = "errorifexists",
) -> str:
    """Read several folders as one input, apply the map and the per-key reduce, and write
    ``key <tab> value`` text."""
    job = KeyedJob(spark).lines(*inputs).map(map_fn).reduce(reduce_fn)
    return job.write(output_dir, mode=mode)


def daily_word_counts(files: DataFrame, day_of: str = "arrived_at") -> DataFrame:
    """``(day, word, n)``: word counts per calendar day of ``day_of``."""
    dated = files.select(F.to_date(F.col(day_of)).alias("day"), "content")
    return count_words(words_of_files(dated, keep=("day",)), ("day",))


def write_daily_word_counts(files: DataFrame, path: str, day: str | None = None) -> str:
    """Write word counts into one Parquet partition per arrival day.

    With ``day`` only that day's files are counted and only its partition is replaced
    (dynamic partition overwrite); other days stay as they were.
    """
    if day is not None:
        files = files.where(F.to_date(F.col("arrived_at")) == F.lit(day).cast("date"))
    counts = daily_word_counts(files)
    # A day's rows meet in few tasks, so it gets few files; adaptive execution splits a busy day.
    counts.hint("rebalance", F.col("day")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path)
    return path


def write_word_count_table(files: DataFrame, path: str) -> str:
    """Write a word count table (Parquet), refusing an existing one."""
    word_count(files).write.mode("errorifexists").parquet(path)
    return path


def merge_word_counts(spark: SparkSession, path: str, new_counts: DataFrame) -> str:
    """Upsert ``(word, n)`` counts into the table at ``path``: present words add, new words
    are inserted.

    The merged table is materialized with ``checkpoint()`` in the shared checkpoint
    folder before the table is rewritten, since Spark cannot overwrite a path the same
    plan reads from; the checkpoint also keeps a full copy should the rewrite fail.
    """
    current = spark.read.parquet(path)
    merged = (
        current.unionByName(new_counts.select("word", "n"))
        .groupBy("word")
        .agg(F.sum("n").cast("bigint").alias("n"))
        .checkpoint()
    )
    merged.write.mode("overwrite").parquet(path)
    return path
