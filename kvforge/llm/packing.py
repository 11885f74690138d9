"""Packing token pieces into training sequences of one length, by exact complements.

What decides the packing is how many pieces there are of each length, at most as many numbers as
a sequence has tokens. From these the driver plans which lengths share a sequence; the pieces then
find their places by their rank among those of their length, all on the cluster.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kvforge.llm.tokenizer import codec, encode, read_tokenizer
from kvforge.session import checkpoint_root

CAPACITY = 1024
# Pieces of one length that are ranked in one task.
RANKED = 50_000
# Documents whose pieces a task holds at a time.
_DOCS = 100
_TYPES = (pa.int32(), pa.int64(), pa.int32(), pa.binary())


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = 2) -> DataFrame:
    """``(doc_id, piece, start, length, ids)``: each document's ids, cut to fit a sequence.

    A document is its token ids, then ``end_id``. One longer than ``capacity`` is cut into full
    pieces, of which the first may be shorter. ``ids`` holds unsigned little-endian 32-bit numbers.
    A null or empty text is one piece with ``end_id`` alone.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def cut(text: str | None) -> list[tuple[int, int, int, bytes]]:
        ids = np.append(encode(codec(content.value), text or ""), end_id).astype("<u4")
        first = len(ids) % capacity or capacity
        edges = [0, *range(first, len(ids) + 1, capacity)]
        return [(n, a, b - a, ids[a:b].tobytes()) for n, (a, b) in enumerate(zip(edges, edges[1:]))]

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, _DOCS):
                some = batch.slice(at, _DOCS)
                cuts = [cut(t.as_py()) for t in some.column(1)]
                owners = pa.array(np.repeat(np.arange(len(cuts)), [len(c) for c in cuts]))
                columns = [pa.array(c, t) for c, t in zip(zip(*(p for c in cuts for p in c)), _TYPES)]
                yield pa.RecordBatch.from_arrays([some.column(0).take(owners), *columns], ["doc_id", "piece", "start", "length", "ids"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(pieces, f"doc_id {kind}, piece int, start bigint, length int, ids binary")


def _exact_fill(left: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three lengths that are left and together fill ``gap``; the longest first."""
    if gap == 0:
        return ()
    if left[gap]:
        return (gap,)

    def pair(total: int, longest: int) -> tuple[int, int] | None:
        long = np.arange(min(longest, total - 1), (total - 1) // 2, -1)
        fits = (left[long] > 0) & (left[total - long] > (long * 2 == total))
        return (int(long[fits.argmax()]), int(total - long[fits.argmax()])) if fits.any() else None

    if found := pair(gap, gap):
        return found
    for first in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        if 3 * first < gap:
            break
        left[first] -= 1
        found = pair(gap - first, first)
        left[first] += 1
        if found:
            return (first, *found)
    return None


def _best_fill(left: np.ndarray, gap: int) -> tuple[int, ...]:
    """The longest length left that fits, again and again."""
    chosen, left = [], left.copy()
    while gap and (fits := np.flatnonzero(left[: gap + 1])).size:
        chosen.append(int(fits[-1]))
        left[fits[-1]] -= 1
        gap -= chosen[-1]
    return tuple(chosen)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence, and how many such sequences: ``[(lengths, copies)]``.

    From the longest length down, combinations of up to three more that exactly fill the gap are
    taken as often as all their lengths last. What has no exact complement is packed by best fit.
    Every step uses up a length or all but one of it, so the plan grows with ``capacity`` only.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    plan = []
    for fill in (_exact_fill, _best_fill):
        for length in range(capacity, 0, -1):
            while left[length]:
                left[length] -= 1
                others = fill(left, capacity - length)
                left[length] += 1
                if others is None:
                    break
                needed = Counter((length, *others))
                copies = int(min(left[x] // n for x, n in needed.items()))
                for x, n in needed.items():
                    left[x] -= n * copies
                plan.append(((length, *others), copies))
    return plan


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: every piece's place in a full sequence.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``) and any further columns,
    which go along. Sequences are filled without gaps from offset 0. Places depend on the pieces
    alone: a piece that is repeated gets a place of its own. No pieces give no sequences.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}

    slots, ranked, sequence = [], Counter(), 0
    for lengths, copies in plan_sequences(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranked[length], ranked[length] + copies, sequence, offset))
            ranked[length] += copies
            offset += length
        sequence += copies
    table = spark.createDataFrame(slots, "length int, _from bigint, _to bigint, _sequence bigint, offset bigint")

    # A frequent length is ranked in several groups, each of which starts where the last one ends.
    groups = sum(counts.values()) // RANKED + 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", F.xxhash64(*pieces.columns))
    sizes = dealt.groupBy("length", "_group").agg(F.count("*").alias("_n"))
    before = F.sum("_n").over(Window.partitionBy("length").orderBy("_group")) - F.col("_n")
    ranks = dealt.withColumn("_nth", F.row_number().over(within) - 1).join(
        sizes.select("length", "_group", before.alias("_before")), ["length", "_group"]
    ).withColumn("_rank", F.col("_nth") + F.col("_before"))
    # The plan has at most a few rows for each length, so it is small at any number of pieces.
    return (
        ranks.join(F.broadcast(table), "length")
        .where("_rank >= _from and _rank < _to")
        .select(*pieces.columns, (F.col("_sequence") + F.col("_rank") - F.col("_from")).alias("sequence_id"), "offset")
    )
