"""Ready-made jobs over the ``documents``, ``pages``, ``benchmark`` and ``labels`` tables.

Each takes a session and the folder that holds the tables, and returns one row per document or
page unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.llm.batches import bound_batches
from kvforge.llm.contamination import benchmark_passages
from kvforge.llm.exact_copies import exact_groups
from kvforge.llm.near_copies import near_groups
from kvforge.llm.packing import pack, token_pieces
from kvforge.llm.personal_data import personal_spans
from kvforge.llm.quality import fit_quality, quality_score, text_statistics
from kvforge.llm.ranked_search import search
from kvforge.llm.repeated_text import repeated_text
from kvforge.llm.token_counts import token_count
from kvforge.llm.toxicity import fit_toxicity, toxicity
from kvforge.llm.url_rules import judge_pages
from kvforge.llm.warc import mark_revisits, read_archives, write_archives
from kvforge.session import checkpoint_root, scratch_dir
from kvforge.tables import table as read_table

# Host, path and what becomes of the pages they fit.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
# Least scores of a text that counts as good or as toxic, and most tokens of one that needs no cutting.
GOOD = 0.3
TOXIC = 0.3
TOKEN_LIMIT = 1024


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of texts, which tasks receive in small batches."""
    bound_batches(spark)
    return read_table(spark, tables_dir, name)


def tokenizer_path() -> str:
    """The byte-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_hits_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that stand in a passage of the benchmark, and the items hit."""
    found = benchmark_passages(F.col("text"), table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("found.passages.item_id"))
    return (
        table(spark, tables_dir, "documents")
        .select("doc_id", found.alias("found"))
        .select(
            "doc_id",
            "found.n_words",
            "found.n_hit",
            F.size(items).cast("bigint").alias("n_items"),
            F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
            (F.col("found.n_hit") > 0).alias("contaminated"),
            F.col("found.passages").alias("passages"),
        )
    )


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, whose labels are kept from the classifier."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quality score for each document, learnt from four fifths of the labels."""
    checkpoint_root(spark)
    docs = table(spark, tables_dir, "documents").select("doc_id", text_statistics(F.col("text")).alias("statistics")).checkpoint()
    model = fit_quality(docs, table(spark, tables_dir, "labels").where(~held_out(F.col("doc_id"))))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), quality_score(F.col("statistics"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def near_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    return near_groups(table(spark, tables_dir, "documents")).withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def token_counts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return (
        table(spark, tables_dir, "documents")
        .select(
            "doc_id",
            F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
            token_count(spark, F.col("text"), tokenizer_path()).alias("n_tokens"),
        )
        .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
    )


def packed_pieces_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of each piece of each document in a training sequence: one row per piece."""
    pieces = token_pieces(table(spark, tables_dir, "documents"), tokenizer_path())
    placed = pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return placed.select(
        "doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def url_verdicts_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, action string")
    return judge_pages(table(spark, tables_dir, "pages"), rules)


def exact_copies_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which of each group of equal texts stays."""
    return exact_groups(table(spark, tables_dir, "documents")).withColumnRenamed("digest", "text_sha256")


def archived_pages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it is read back from web archives that hold equal payloads once."""
    folder = scratch_dir(spark, "archives")
    write_archives(mark_revisits(table(spark, tables_dir, "pages")), folder)
    digest = F.coalesce(F.sha2("payload", 256), "payload_digest")
    size = F.coalesce(F.octet_length("payload").cast("bigint"), "payload_bytes")
    return read_archives(spark, folder).select(
        "page_id", size.alias("payload_bytes"), digest.alias("payload_digest"), "record_type", "refers_to"
    )


def personal_data_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts, and all spans with their kinds."""
    base = ("email", "ip", "card", "phone")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return (
        table(spark, tables_dir, "documents")
        .select("doc_id", personal_spans(F.col("text")).alias("spans"))
        .select(
            "doc_id",
            *[F.size(of(kind)).cast("bigint").alias(f"n_{kind}") for kind in base],
            F.sha2(written(of(*base)).cast("binary"), 256).alias("base_sha256"),
            written(F.col("spans")).alias("spans"),
        )
    )


def repeated_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without passages that an earlier one has."""
    found = repeated_text(table(spark, tables_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document with its offending sentences, learnt from three quarters of
    the labels."""
    out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, table(spark, tables_dir, "labels").where(~out))
    found = docs.select("doc_id", out.alias("held_out"), toxicity(F.col("text"), model).alias("found"))
    return found.select(
        "doc_id", "held_out", "found.score", (F.col("found.score") >= TOXIC).cast("int").alias("predicted"), "found.sentences"
    )


def ranked_search_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each item of the benchmark best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), most=50)
