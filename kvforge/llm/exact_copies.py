"""Exact duplicates: frequent texts are settled where they lie, the rest by a shuffle.

Two texts are copies when they are equal once ASCII white space is deleted. The copy with the
most characters stays; of equally long ones, that with the smallest ``doc_id``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root

# Frequent digests that a summary may hold, and so the most rows that are ever broadcast.
COUNTERS = 1024


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of the text without ASCII white space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def frequent_items(items: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` values of the one string column of ``items``.

    A Misra-Gries summary per task, then one of the summaries together: every value that makes
    up more than ``1 / (counters + 1)`` of all rows is among them. Others may be too, so callers
    verify by an exact count.
    """
    name = items.columns[0]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, int] = {}
        for batch in batches:
            for pair in batch.column(0).value_counts().to_pylist():
                seen[pair["values"]] = seen.get(pair["values"], 0) + pair["counts"]
            if len(seen) > counters:
                floor = sorted(seen.values(), reverse=True)[counters]
                seen = {value: n - floor for value, n in seen.items() if n > floor}
        yield pa.RecordBatch.from_pydict(
            {"item": pa.array(list(seen), pa.string()), "seen": pa.array(list(seen.values()), pa.int64())}
        )

    return (
        items.mapInArrow(summarise, "item string, seen bigint")
        .groupBy("item")
        .agg(F.sum("seen").alias("seen"))
        .orderBy(F.desc("seen"), "item")
        .limit(counters)
        .select(F.col("item").alias(name))
    )


def exact_groups(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``(doc_id, digest, keep_id, group_size, kept)``: one row per row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; further columns are not read. A null text is an
    empty one. Rows without a ``doc_id`` count, and stay only where no copy has one. Rows that
    repeat the ``doc_id`` and text of the row that stays are all marked ``kept``;
    :func:`drop_copies` leaves one of them.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(
        "doc_id", F.length(F.coalesce("text", F.lit(""))).alias("n"), text_digest(F.col("text")).alias("digest")
    ).checkpoint()
    best = F.min(F.struct(-F.col("n"), F.col("doc_id").isNull(), "doc_id")).alias("best")
    found = [F.count("*").alias("group_size"), best]

    # At most ``counters`` rows, so that their exact counts and winners can be broadcast.
    candidates = F.broadcast(frequent_items(rows.select("digest"), counters))
    winners = rows.join(candidates, "digest").groupBy("digest").agg(*found).checkpoint()
    frequent = rows.join(F.broadcast(winners), "digest")
    others = rows.join(F.broadcast(winners.select("digest")), "digest", "left_anti")
    # Counted before the join, so a large group meets one row and can be split over tasks.
    others = others.join(others.groupBy("digest").agg(*found), "digest")
    return frequent.unionByName(others).select(
        "doc_id",
        "digest",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("n") == -F.col("best.col1"))).alias("kept"),
    )


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """The rows of ``docs``, all columns, of which each text keeps the one that stays.

    Nulls, ties and repeated rows are treated as :func:`exact_groups` says; an empty table
    stays empty.
    """
    kept = (
        exact_groups(docs, counters)
        .where("kept")
        .select(F.col("doc_id").alias("_kept_id"), F.col("digest").alias("_kept_digest"))
        .distinct()
    )
    marked = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("_doc"), docs["doc_id"].alias("_id"), text_digest(docs["text"]).alias("_digest"))
    same = marked["_id"].eqNullSafe(kept["_kept_id"]) & (marked["_digest"] == kept["_kept_digest"])
    first = F.row_number().over(_window("_id", "_digest"))
    return (
        marked.join(kept, same, "left_semi")
        .withColumn("_nth", first)
        .where("_nth = 1")
        .select("_doc.*")
    )


def _window(*keys: str):
    from pyspark.sql import Window

    return Window.partitionBy(*keys).orderBy(F.length("_doc.text").desc())
