"""Text queries over the intake tables, one function per query: ``fn(spark, tables_dir)``.

``tables_dir`` holds ``folders.parquet`` and ``text_files.parquet``. The SQL constants
state the same results for DuckDB over those tables (registered as views under their
names) and serve as reference answers in tests.
"""

from __future__ import annotations

import unicodedata
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge import tables
from kvforge.functions.text import code_points, file_lines, line_tokens
from kvforge.operators import classify, sketches, words
from kvforge.operators.ordering import number_rows
from kvforge.operators.phrases import find_phrases, write_position_index
from kvforge.operators.tokens import normalize_tokens, tokenize, words_of_files
from kvforge.operators.user import flat_map_records, flat_map_rows, map_records, map_rows
from kvforge.plans.jobs import (
    merge_word_counts,
    word_count,
    write_daily_word_counts,
    write_word_count_table,
    write_word_matrix,
)
from kvforge.plans.keyed import KeyedJob
from kvforge.session import broadcast_if_small, scratch_dir
from kvforge.sources.coo import read_coo
from kvforge.sources.sinks import read_text_output, write_key_values, write_lines
from kvforge.sources.text import lines_of_files

# Folders used by the multi-folder and overwrite queries.
HARBOR = "/intake/text/harbor"
BULK = "/intake/text/bulk"
ORCHARD = "/intake/text/orchard"
# All characters of Unicode's category Zs: spaces of any width.
SPACES = "\u0020\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u202f\u205f\u3000"
# Arrivals before this instant form the initial count table of the incremental merge.
MERGE_CUTOFF = "2026-03-15 00:00:00"
# Phrases looked up in the index of word positions; the last has an empty word in the middle.
PHRASES = ["tam,to", "Tam,Tam,Tam", "ka,tam", "tam,,tam"]
# The arrival day recomputed by the partitioned daily count.
RERUN_DAY = "2026-03-10"


def _files(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return tables.text_files(spark, tables_dir, list(columns) if columns else None)


def _lines_in_folders(spark: SparkSession, tables_dir: str, paths: list[str]) -> DataFrame:
    """Lines of the files whose folder path is listed (folders is a small dimension table)."""
    wanted = tables.folders(spark, tables_dir).where(F.col("path").isin(paths)).select("folder_id")
    files = _files(spark, tables_dir, "folder_id", "content").join(broadcast_if_small(wanted, 1_000_000), "folder_id")
    return lines_of_files(files, keep=())


def tokenize_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize(_files(spark, tables_dir, "file_id", "content"))


def normalize_tokens_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_tokens(tokenize_query(spark, tables_dir))


def word_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count(_files(spark, tables_dir, "content"))


def word_count_deduplicated_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redeliveries (equal folder, name and text) count once."""
    return words.word_count(words.drop_redeliveries(_files(spark, tables_dir, "folder_id", "name", "content")))


def word_count_by_folder_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_by_folder(_files(spark, tables_dir, "folder_id", "content"), tables.folders(spark, tables_dir))


def word_count_by_topic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_count_by(_files(spark, tables_dir, "topic", "content"), "topic")


def document_frequency_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.document_frequency(_files(spark, tables_dir, "file_id", "content"))


def tf_idf_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.tf_idf(_files(spark, tables_dir, "file_id", "content"))


def inverted_index_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.inverted_index(_files(spark, tables_dir, "file_id", "content"))


def top_k_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(word_count_query(spark, tables_dir), 100)


def top_k_words_per_topic_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.top_words(word_count_by_topic_query(spark, tables_dir), 10, by="topic")


def bigram_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.bigram_count(_files(spark, tables_dir, "content"))


def word_cooccurrence_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_cooccurrence(_files(spark, tables_dir, "content"), window=2)


def line_stats_per_file_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.line_stats(_files(spark, tables_dir, "file_id", "content"))


def word_length_histogram_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.word_length_histogram(word_count_query(spark, tables_dir))


def sort_by_word_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return number_rows(word_count_query(spark, tables_dir), ["word"]).select("pos", "word", "n")


def sum_by_key_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.content_chars_by_folder(_files(spark, tables_dir, "folder_id", "content"), tables.folders(spark, tables_dir))


def approx_distinct_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.approx_distinct(words_of_files(_files(spark, tables_dir, "content"), keep=()), "word")


def approx_top_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sketches.heavy_hitters(words_of_files(_files(spark, tables_dir, "content"), keep=()), "word")


def approx_line_length_quantiles_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = lines_of_files(_files(spark, tables_dir, "content"), keep=())
    lengths = lines.select(code_points(F.col("line")).alias("length"))
    return sketches.approx_quantiles(lengths, "length")


def topic_naive_bayes_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir, "file_id", "topic", "content")
    model = classify.train_naive_bayes(files)
    return classify.predict_naive_bayes(model, files.where(F.col("topic").isNull()))


def topic_classifier_accuracy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = _files(spark, tables_dir, "file_id", "topic", "content")
    return classify.held_out_accuracy(files, F.col("file_id") % 5 == 0)


def topic_keywords_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.topic_keywords(_files(spark, tables_dir, "topic", "content"))


def spelling_suggestions_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return words.spelling_suggestions(word_count_query(spark, tables_dir))


def character_inventory_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User maps in Python: each file to its characters, and each character to its category.

    A file gives each of its characters once, with a count, so few rows leave the first map.
    """

    def characters(content):
        return ((ord(c), n) for c, n in Counter(content or "").items())

    def with_category(code, n, files):
        return code, unicodedata.category(chr(code)), n, files

    found = flat_map_rows(_files(spark, tables_dir, "content"), characters, "code int, n bigint")
    counts = found.groupBy("code").agg(F.sum("n").alias("n"), F.count("*").alias("files"))
    return map_rows(counts, with_category, "code int, category string, n bigint, files bigint")


def word_file_matrix_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each file has each word, written as a matrix and read back."""
    return read_coo(spark, write_word_matrix(_files(spark, tables_dir, "file_id", "content"), scratch_dir(spark, "words")))


def map_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User map over every line: (folder path, line length in code points)."""
    paths = broadcast_if_small(tables.folders(spark, tables_dir).select("folder_id", "path"), 1_000_000)
    files = _files(spark, tables_dir, "folder_id", "content").join(paths, "folder_id")
    lines = lines_of_files(files, keep=("path",))
    return map_records(lines, lambda r: {"key": r.path, "value": code_points(r.line)})


def flat_map_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User flat map: each file to one (file_id, token) record per token."""

    def to_tokens(r):
        tokens = F.flatten(F.transform(file_lines(r.content), line_tokens))
        return F.transform(tokens, lambda t: F.struct(r.file_id.alias("key"), t.alias("value")))

    return flat_map_records(_files(spark, tables_dir, "file_id", "content"), to_tokens)


def keyed_map_reduce_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of two folders as one input; map to (length, 1); reduce by sum."""
    job = (
        KeyedJob(spark)
        .input(_lines_in_folders(spark, tables_dir, [HARBOR, BULK]))
        .map(lambda r: {"key": code_points(r.line), "value": F.lit(1).cast("bigint")})
        .reduce(lambda r: {"value": F.sum(r.value).cast("bigint")})
    )
    return job.frame()


def phrase_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every place of a few phrases, from an index of all word positions that is written first."""
    index = write_position_index(_files(spark, tables_dir, "file_id", "content"), scratch_dir(spark, "positions"))
    return find_phrases(spark, index, PHRASES)


def lookalike_words_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that are counted apart though they look the same: a Python map and reduce whose result
    the job writes as Parquet.

    Composed and decomposed accents, ligatures, and words with invisible characters come together.
    """
    spaces = SPACES

    def look(word, n):
        shown = "".join(c for c in unicodedata.normalize("NFKC", word) if unicodedata.category(c) != "Cf")
        return shown.strip(spaces), word, n

    def together(form, rows):
        found = list(rows)
        if len(found) > 1:
            yield form, [word for word, _ in found], sum(n for _, n in found)

    job = (
        KeyedJob(spark)
        .input(word_count(_files(spark, tables_dir, "content")))
        .map(look, "key string, word string, n bigint")
        .reduce(together, "form string, words array<string>, n bigint", order_by=["word"])
    )
    return spark.read.parquet(job.write(scratch_dir(spark, "lookalikes"), format="parquet"))


def keyed_pipeline_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two inputs, each with its own map, one reduce and a key-value text sink.

    Lines of the harbor folder and of the bulk folder are separate inputs mapped to
    (line length, 1); the reduce sums per length; the result is written as text and the
    written folder is read back as (key, value).
    """
    def to_length(r):
        return {"key": code_points(r.line), "value": F.lit(1).cast("bigint")}

    job = (
        KeyedJob(spark)
        .input(_lines_in_folders(spark, tables_dir, [HARBOR]), map=to_length)
        .input(_lines_in_folders(spark, tables_dir, [BULK]), map=to_length)
        .reduce(lambda r: {"value": F.sum(r.value).cast("bigint")})
    )
    out = job.write(scratch_dir(spark, "lengths"))
    fields = F.split(F.col("value"), "\t")
    return read_text_output(spark, out).select(
        fields[0].cast("bigint").alias("key"), fields[1].cast("bigint").alias("value")
    )


def kv_text_sink_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_dir(spark, "word-counts")
    write_key_values(word_count_query(spark, tables_dir), out, key="word", value="n")
    return read_text_output(spark, out)


def overwrite_output_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one folder's lines, then replace them with another folder's lines."""
    out = scratch_dir(spark, "lines")
    write_lines(_lines_in_folders(spark, tables_dir, [HARBOR]), out, value="line")
    write_lines(_lines_in_folders(spark, tables_dir, [ORCHARD]), out, mode="overwrite", value="line")
    return read_text_output(spark, out).withColumnRenamed("value", "line")


def daily_word_count_partitioned_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A full day-partitioned run, then a rerun of one day; the folder read back."""
    out = scratch_dir(spark, "daily-counts")
    files = _files(spark, tables_dir, "arrived_at", "content")
    write_daily_word_counts(files, out)
    write_daily_word_counts(files, out, day=RERUN_DAY)
    return spark.read.schema("day date, word string, n bigint").parquet(out).select("day", "word", "n")


def incremental_word_count_merge_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of early arrivals, then counts of later arrivals merged into them."""
    out = scratch_dir(spark, "count-table")
    files = _files(spark, tables_dir, "arrived_at", "content")
    cutoff = F.lit(MERGE_CUTOFF).cast("timestamp_ntz")
    write_word_count_table(files.where(F.col("arrived_at") < cutoff), out)
    merge_word_counts(spark, out, word_count(files.where(F.col("arrived_at") >= cutoff)))
    return spark.read.parquet(out)


# A file counts as late when it lands this long after its last write at the source.
LATE_AFTER = "1 day"


def intake_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per text folder: delivered files, files landing at least a day after their last
    write, files with unknown write time, files landing after the folder was retired, and
    redeliveries (a second copy of the same folder, name and text).

    The counts are made per folder id and joined to the folder table (broadcast after a
    size check); redeliveries are counted from a grouped count per distinct file.
    """
    files = _files(spark, tables_dir, "folder_id", "name", "content", "modified_at", "arrived_at")
    folders = broadcast_if_small(
        tables.folders(spark, tables_dir).where(F.col("kind") == "text").select("folder_id", "path", "retired_at"),
        1_000_000,
    )
    late = F.col("arrived_at") >= F.col("modified_at") + F.expr(f"INTERVAL {LATE_AFTER}")
    per_folder = files.groupBy("folder_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count(F.when(late, 1)).alias("late_files"),
        F.count(F.when(F.col("modified_at").isNull(), 1)).alias("unknown_write_time"),
    )
    copies = (
        files.groupBy(
            "folder_id",
            "name",
            F.sha2(F.coalesce(F.col("content"), F.lit("")), 256).alias("_digest"),
            F.col("content").isNull().alias("_missing"),
        )
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("folder_id")
        .agg(F.sum(F.col("_n") - 1).cast("bigint").alias("redeliveries"))
    )
    after = (
        files.select("folder_id", "arrived_at")
        .join(folders.where(F.col("retired_at").isNotNull()), "folder_id")
        .where(F.col("arrived_at") > F.col("retired_at"))
        .groupBy("folder_id")
        .agg(F.count(F.lit(1)).alias("after_retirement"))
    )
    return (
        per_folder.join(copies, "folder_id")
        .join(after, "folder_id", "left")
        .join(folders, "folder_id")
        .select(
            F.col("path").alias("folder"),
            "files",
            "late_files",
            "unknown_write_time",
            F.coalesce(F.col("after_retirement"), F.lit(0)).cast("bigint").alias("after_retirement"),
            "redeliveries",
        )
    )


# --- Reference SQL (DuckDB) -------------------------------------------------------------

# Words of every file: lines cut at LF/CR/CRLF (a final break starts no line, empty text has
# none), comma fields (an empty line is one empty field, trailing commas dropped), then
# upper-cased with the two full case mappings the data needs (sharp s and the fi
# ligature), and stripped of U+0000..U+0020 at both ends.
WORDS_SQL = r"""
WITH lines AS (
  SELECT file_id, folder_id, topic, arrived_at, modified_at, unnest(
    CASE WHEN content = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END
  ) AS line
  FROM text_files WHERE content IS NOT NULL),
tokens AS (
  SELECT file_id, folder_id, topic, arrived_at, modified_at, unnest(
    CASE WHEN line = '' THEN ['']
         WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(line, ','), ',') END) AS token
  FROM lines),
words AS (
  SELECT file_id, folder_id, topic, arrived_at, modified_at, token,
         regexp_replace(upper(replace(replace(token, 'ß', 'SS'), 'ﬁ', 'FI')),
                        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS word
  FROM tokens)
"""

WORD_COUNT_SQL = WORDS_SQL + "SELECT word, count(*) AS n FROM words GROUP BY word"
TOKENIZE_SQL = WORDS_SQL + "SELECT file_id, token FROM words"
NORMALIZE_TOKENS_SQL = WORDS_SQL + "SELECT file_id, word, CAST(1 AS BIGINT) AS n FROM words"
WORD_COUNT_BY_TOPIC_SQL = (
    WORDS_SQL + "SELECT topic, word, count(*) AS n FROM words WHERE topic IS NOT NULL GROUP BY topic, word"
)
WORD_COUNT_BY_FOLDER_SQL = WORDS_SQL + (
    "SELECT f.path AS folder, w.word, count(*) AS n FROM words w JOIN folders f USING (folder_id) "
    "GROUP BY f.path, w.word"
)
TOPIC_KEYWORDS_SQL = WORDS_SQL + """,
counts AS (SELECT topic, word, count(*) AS n FROM words WHERE topic IS NOT NULL GROUP BY ALL),
parts AS (
  SELECT topic, word, n AS a, sum(n) OVER (PARTITION BY word) - n AS b,
         sum(n) OVER (PARTITION BY topic) AS c, sum(n) OVER () - sum(n) OVER (PARTITION BY topic) AS d
  FROM counts)
SELECT topic, word, a AS n,
       2 * (a * ln(a / (c * (a + b) / (c + d))) + CASE WHEN b = 0 THEN 0 ELSE b * ln(b / (d * (a + b) / (c + d))) END) AS score
FROM (SELECT topic, word, a, b::DOUBLE AS b, c::DOUBLE AS c, d::DOUBLE AS d FROM parts) WHERE a * d > b * c
"""
WORD_FILE_MATRIX_SQL = WORDS_SQL + (
    "SELECT file_id AS i, dense_rank() OVER (ORDER BY word) AS j, CAST(count(*) AS DOUBLE) AS v "
    "FROM words GROUP BY file_id, word"
)
DOCUMENT_FREQUENCY_SQL = WORDS_SQL + "SELECT word, count(DISTINCT file_id) AS df FROM words GROUP BY word"
TOP_K_WORDS_SQL = WORDS_SQL + (
    "SELECT row_number() OVER (ORDER BY n DESC, word) AS rank, word, n FROM "
    "(SELECT word, count(*) AS n FROM words GROUP BY word) ORDER BY n DESC, word LIMIT 100"
)
SORT_BY_WORD_SQL = WORDS_SQL + (
    "SELECT row_number() OVER (ORDER BY word) AS pos, word, n FROM "
    "(SELECT word, count(*) AS n FROM words GROUP BY word)"
)
WORD_LENGTH_HISTOGRAM_SQL = WORDS_SQL + (
    "SELECT CAST(length(word) AS BIGINT) AS length, count(*) AS tokens, count(DISTINCT word) AS words "
    "FROM words GROUP BY length(word)"
)
CONTENT_CHARS_BY_FOLDER_SQL = (
    "SELECT f.path AS key, CAST(sum(coalesce(length(t.content), 0)) AS BIGINT) AS n "
    "FROM text_files t JOIN folders f USING (folder_id) GROUP BY f.path"
)
WORD_COUNT_DEDUPLICATED_SQL = WORDS_SQL.replace(
    "FROM text_files WHERE content IS NOT NULL",
    "FROM (SELECT DISTINCT ON (folder_id, name, content) * FROM text_files) WHERE content IS NOT NULL",
) + "SELECT word, count(*) AS n FROM words GROUP BY word"

# Lines of every file, and of chosen folders (paths are folders.path values).
LINES_SQL = WORDS_SQL + "SELECT line FROM lines"
HARBOR_BULK_LINES_SQL = WORDS_SQL + (
    "SELECT l.line FROM lines l JOIN folders f USING (folder_id) "
    "WHERE f.path IN ('/intake/text/harbor', '/intake/text/bulk')"
)
ORCHARD_LINES_SQL = WORDS_SQL + (
    "SELECT l.line FROM lines l JOIN folders f USING (folder_id) WHERE f.path = '/intake/text/orchard'"
)
FOLDER_LINE_LENGTHS_SQL = WORDS_SQL + (
    "SELECT f.path AS key, CAST(length(l.line) AS BIGINT) AS value FROM lines l JOIN folders f USING (folder_id)"
)
LINE_LENGTH_COUNTS_SQL = WORDS_SQL + (
    "SELECT CAST(length(l.line) AS BIGINT) AS key, count(*) AS value FROM lines l JOIN folders f USING (folder_id) "
    "WHERE f.path IN ('/intake/text/harbor', '/intake/text/bulk') GROUP BY 1"
)
FILE_TOKENS_SQL = WORDS_SQL + "SELECT file_id AS key, token AS value FROM words"
WORD_COUNT_TEXT_SQL = WORDS_SQL + (
    "SELECT word || chr(9) || CAST(count(*) AS VARCHAR) AS value FROM words GROUP BY word"
)
DAILY_WORD_COUNT_SQL = WORDS_SQL + (
    "SELECT CAST(arrived_at AS DATE) AS day, word, count(*) AS n FROM words GROUP BY 1, 2"
)
HOURLY_WORD_COUNT_SQL = WORDS_SQL + (
    "SELECT date_trunc('hour', modified_at) AS window_start, word, count(*) AS n FROM words "
    "WHERE modified_at IS NOT NULL GROUP BY 1, 2"
)
TOP_WORDS_PER_TOPIC_SQL = WORDS_SQL + (
    "SELECT topic, rank, word, n FROM (SELECT topic, word, count(*) AS n, "
    "row_number() OVER (PARTITION BY topic ORDER BY count(*) DESC, word) AS rank "
    "FROM words WHERE topic IS NOT NULL GROUP BY topic, word) WHERE rank <= 10"
)
INVERTED_INDEX_SQL = WORDS_SQL + "SELECT word, list_sort(list(DISTINCT file_id)) AS files FROM words GROUP BY word"
SORTED_WORD_COUNT_TEXT_SQL = WORDS_SQL + (
    "SELECT row_number() OVER (ORDER BY word) AS pos, word || chr(9) || CAST(n AS VARCHAR) AS value "
    "FROM (SELECT word, count(*) AS n FROM words GROUP BY word)"
)
# Per text folder: files, late files, unknown write times, arrivals after retirement and
# redeliveries (rows beyond the first of each distinct name and text).
INTAKE_REPORT_SQL = """
SELECT f.path AS folder, count(*) AS files,
       count(*) FILTER (WHERE t.arrived_at >= t.modified_at + INTERVAL 1 DAY) AS late_files,
       count(*) FILTER (WHERE t.modified_at IS NULL) AS unknown_write_time,
       count(*) FILTER (WHERE f.retired_at IS NOT NULL AND t.arrived_at > f.retired_at) AS after_retirement,
       count(*) - count(DISTINCT (t.name, t.content)) AS redeliveries
FROM text_files t JOIN folders f USING (folder_id)
WHERE f.kind = 'text'
GROUP BY f.path
"""

# Words of each line, kept together as a list so positions within a line are known.
LINE_WORDS_SQL = r"""
WITH lines AS (
  SELECT file_id, unnest(
    CASE WHEN content = '' THEN []::VARCHAR[]
         ELSE string_split_regex(regexp_replace(content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') END
  ) AS line
  FROM text_files WHERE content IS NOT NULL),
line_tokens AS (
  SELECT file_id, line,
         CASE WHEN line = '' THEN ['']
              WHEN rtrim(line, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(line, ','), ',') END AS tokens
  FROM lines),
line_words AS (
  SELECT file_id, line, tokens,
         list_transform(tokens, lambda t: regexp_replace(upper(replace(replace(t, 'ß', 'SS'), 'ﬁ', 'FI')),
                                                         '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS w
  FROM line_tokens)
"""

BIGRAM_COUNT_SQL = LINE_WORDS_SQL + """
SELECT pair[1] AS first, pair[2] AS second, count(*) AS n
FROM (SELECT unnest(list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]])) AS pair FROM line_words)
GROUP BY pair[1], pair[2]
"""

# Pairs one or two positions apart in a line, unordered (smaller word first).
WORD_COOCCURRENCE_SQL = LINE_WORDS_SQL + """
SELECT least(pair[1], pair[2]) AS w1, greatest(pair[1], pair[2]) AS w2, count(*) AS n
FROM (SELECT unnest(list_concat(
        list_transform(range(1, len(w)), lambda i: [w[i], w[i + 1]]),
        list_transform(range(1, len(w) - 1), lambda i: [w[i], w[i + 2]]))) AS pair
      FROM line_words)
GROUP BY least(pair[1], pair[2]), greatest(pair[1], pair[2])
"""

LINE_STATS_SQL = LINE_WORDS_SQL + """,
per_line AS (
  SELECT file_id, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
         sum(len(tokens)) AS tokens, max(len(tokens)) AS max_tokens
  FROM line_words GROUP BY file_id),
per_word AS (
  SELECT file_id, count(*) FILTER (WHERE word = '') AS empty_tokens, count(DISTINCT word) AS words
  FROM (SELECT file_id, unnest(w) AS word FROM line_words) GROUP BY file_id)
SELECT f.file_id,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(l.lines, 0) END AS lines,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(l.empty_lines, 0) END AS empty_lines,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(l.tokens, 0) END AS tokens,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(p.empty_tokens, 0) END AS empty_tokens,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(p.words, 0) END AS words,
       CASE WHEN f.content IS NULL THEN NULL ELSE coalesce(l.max_tokens, 0) END AS max_tokens
FROM text_files f LEFT JOIN per_line l USING (file_id) LEFT JOIN per_word p USING (file_id)
"""

TF_IDF_SQL = WORDS_SQL + """,
per_file AS (SELECT file_id, word, count(*) AS c FROM words GROUP BY file_id, word),
totals AS (SELECT file_id, sum(c) AS t FROM per_file GROUP BY file_id),
doc_freq AS (SELECT word, count(*) AS d FROM per_file GROUP BY word),
n_files AS (SELECT count(DISTINCT file_id) AS n FROM per_file)
SELECT p.file_id, p.word, p.c / t.t AS tf, ln(n.n / d.d) AS idf, (p.c / t.t) * ln(n.n / d.d) AS weight
FROM per_file p JOIN totals t USING (file_id) JOIN doc_freq d USING (word) CROSS JOIN n_files n
"""

# Multinomial naive Bayes with add-one smoothing: train on the files the first condition
# selects, predict the highest-scoring topic (ties to the smaller name) for the files the
# second condition selects that have a token.
_NAIVE_BAYES_PREDICTIONS = """,
train AS (SELECT word, topic FROM words WHERE {train}),
vocab AS (SELECT DISTINCT word FROM train),
v AS (SELECT count(*) AS nv FROM vocab),
docs AS (SELECT topic, count(*) AS nd FROM text_files WHERE {train} GROUP BY topic),
priors AS (SELECT topic, ln(nd / sum(nd) OVER ()) AS lp FROM docs),
topic_tokens AS (SELECT topic, count(*) AS c_t FROM train GROUP BY topic),
word_topic AS (SELECT word, topic, count(*) AS c FROM train GROUP BY word, topic),
test_counts AS (SELECT file_id, word, count(*) AS cnt FROM words WHERE {test} GROUP BY file_id, word),
test_files AS (SELECT DISTINCT file_id FROM test_counts),
word_scores AS (
  SELECT tc.file_id, p.topic,
         sum(tc.cnt * ln((coalesce(wt.c, 0) + 1) / (coalesce(tt.c_t, 0) + v.nv))) AS s
  FROM test_counts tc JOIN vocab USING (word) CROSS JOIN priors p CROSS JOIN v
  LEFT JOIN topic_tokens tt ON tt.topic = p.topic
  LEFT JOIN word_topic wt ON wt.word = tc.word AND wt.topic = p.topic
  GROUP BY tc.file_id, p.topic),
scores AS (
  SELECT tf.file_id, p.topic, p.lp + coalesce(ws.s, 0) AS score
  FROM test_files tf CROSS JOIN priors p
  LEFT JOIN word_scores ws ON ws.file_id = tf.file_id AND ws.topic = p.topic),
predicted AS (
  SELECT file_id, topic FROM (
    SELECT file_id, topic, row_number() OVER (PARTITION BY file_id ORDER BY score DESC, topic) AS r FROM scores)
  WHERE r = 1)
"""

NAIVE_BAYES_SQL = (
    WORDS_SQL
    + _NAIVE_BAYES_PREDICTIONS.format(train="topic IS NOT NULL", test="topic IS NULL")
    + "SELECT file_id, topic FROM predicted"
)

# Held out: files with a topic and a file_id that is a multiple of 5.
CLASSIFIER_ACCURACY_SQL = (
    WORDS_SQL
    + _NAIVE_BAYES_PREDICTIONS.format(
        train="topic IS NOT NULL AND file_id % 5 <> 0", test="topic IS NOT NULL AND file_id % 5 = 0"
    )
    + """
SELECT count(*) AS test_files, count(*) FILTER (WHERE p.topic = t.topic) AS correct,
       count(*) FILTER (WHERE p.topic = t.topic) / count(*) AS accuracy
FROM predicted p JOIN text_files t USING (file_id)
"""
)
