"""Phrase search from an index of word positions.

The index is a table with one row per word of a text, sorted by word. Parquet keeps such columns in
compressed blocks and knows the first and last word of each, so a search reads the blocks of its own
words only. A frequent word's rows continue over as many files as they need.

Sorted columns shrink so much that a large file would hold more rows than a task can group. So files are
short, and Spark, which counts each one it opens as some megabytes, gives only a few of them to a task.

Writing the index sorts as many rows in a task as Spark's advisory partition size allows, however many there
are in all: the rows of a word go to one partition, and adaptive execution splits those that are too large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.functions.text import line_words
from kvforge.sources.text import lines_of_files

FILE_ROWS = 1 << 16
# A task counts about so many votes of words for the places of phrases.
VOTES = 1 << 19


def word_positions(files: DataFrame) -> DataFrame:
    """``(word, file_id, line, position)`` for every token of ``files (file_id, content)``, lines and
    tokens counted from 1."""
    lines = lines_of_files(files, line_number="row")
    words = lines.select("file_id", "row", F.posexplode(line_words("line")).alias("at", "word"))
    from_one = lambda name: (F.col(name) + 1).cast("bigint")
    return words.select("word", "file_id", from_one("row").alias("line"), from_one("at").alias("position"))


def write_position_index(files: DataFrame, path: str) -> str:
    """Write the index of ``files`` to ``path``, which must not exist yet."""
    order = ["word", "file_id", "line", "position"]
    dealt = word_positions(files).hint("rebalance", F.col("word"))
    dealt.sortWithinPartitions(*order).write.option("maxRecordsPerFile", FILE_ROWS).parquet(path)
    return path


def find_phrases(spark: SparkSession, index: str, phrases: Sequence[str]) -> DataFrame:
    """``(phrase, file_id, line, position)``: every place where consecutive tokens of one line are the
    words of a phrase.

    A phrase is written like a line of text, so case and padding make no difference; it is returned as
    its words, joined by commas. One without any word is nowhere. Overlapping places all count.
    """
    given = spark.createDataFrame([(phrase,) for phrase in phrases], "given string").select(line_words("given").alias("words"))
    named = given.select(F.array_join("words", ",").alias("phrase"), "words").distinct().where(F.size("words") > 0)
    wanted = named.select("phrase", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    words = [row.word for row in wanted.select("word").distinct().collect()]
    found = spark.read.parquet(index).where(F.col("word").isin(words))
    tasks = found.join(F.broadcast(wanted), "word").count() // VOTES + 1
    # Each word votes for the place where its phrase would begin. Words move once, not once for each of their
    # votes, which are counted where all words of the line are.
    voters = found.repartition(tasks, "file_id", "line").join(F.broadcast(wanted), "word")
    start = (F.col("position") - F.col("at")).alias("position")
    votes = voters.groupBy("phrase", "size", "file_id", "line", start).agg(F.count("*").alias("votes"))
    return votes.where("votes = size").select("phrase", "file_id", "line", "position")
