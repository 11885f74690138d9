"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the one before it kept:
poor texts go, then exact copies, near copies and texts that hold benchmark passages. The last
stage cuts what is left into token pieces and packs them into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kvforge.llm.batches import bound_batches
from kvforge.llm.contamination import drop_contaminated
from kvforge.llm.exact_copies import drop_copies
from kvforge.llm.near_copies import drop_near_copies
from kvforge.llm.packing import pack, token_pieces
from kvforge.llm.quality import drop_poor
from kvforge.llm.queries import GOOD, table, tokenizer_path
from kvforge.session import scratch_dir


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier, fitted on all labelled ones, doesn't reject."""
    return drop_poor(docs, table(spark, tables_dir, "labels"), GOOD)


def exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    bound_batches(spark)
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    bound_batches(spark)
    return drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return drop_contaminated(docs, table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of the documents, with their ids, sequence and place in it."""
    bound_batches(spark)
    return pack(token_pieces(docs, tokenizer_path()))


STAGES = [
    ("quality", quality),
    ("exact copies", exact_copies),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written to shared storage."""
    docs = table(spark, tables_dir, "documents")
    folder = scratch_dir(spark, "corpus")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{n}")
        docs = spark.read.parquet(f"{folder}/{n}")
    return docs
