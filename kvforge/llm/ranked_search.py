"""Ranked search: the texts that match each item of a query table best, found by vector length.

A text is a vector with one impact for each of its terms; its score for an item is the sum of the
impacts of the item's terms. Vectors are read in order of their length, a bucket at a time. By the
Cauchy-Schwarz inequality no score in a bucket exceeds its greatest length times the item's, so most
buckets are passed over once good texts are known. Inside a bucket the rarest terms are added up
first, and a text whose other coordinates can't lift it to the known ones is dropped. Scores of the
rest are exact integers.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvforge.operators.ordering import number_rows
from kvforge.session import checkpoint_root

# Bytes of a text whose terms are held at a time.
PIECE = 1 << 20
# Terms of items that are looked up in one pass over the texts.
BLOCK = 500_000
# Texts with the longest vectors, which are searched first, and entries of a bucket.
HEAD = 20_000
BUCKET = 500_000
# Terms of an item that are added up before texts are dropped.
FOCUS = 8
# Stands for a missing doc_id, after all others.
_NO_ID = np.iinfo(np.int64).max

# ASCII letters and digits belong to terms, capitals as small letters; other ASCII characters part them.
_TERMS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: bytes | None) -> Iterator[list[bytes]]:
    """The terms of a whole text with their repeats, a piece of the text at a time."""
    at, text = 0, text or b""
    while at < len(text):
        piece = text[at : at + PIECE].translate(_TERMS)
        rest = text[at + PIECE : at + 2 * PIECE].translate(_TERMS) if at + PIECE < len(text) else b""
        while rest and b" " not in rest and at + PIECE + len(rest) < len(text):
            more = at + PIECE + len(rest)
            rest += text[more : more + PIECE].translate(_TERMS)
        end = rest.find(b" ") if b" " in rest else len(rest)
        yield (piece + rest[:end]).split()
        at += PIECE + end


def _vectors(text: Column, known: dict[bytes, int]) -> Column:
    """How many terms a text has, and which known ones how often."""

    @arrow_udf("n bigint, term array<int>, tf array<int>")
    def count(texts: pa.Array) -> pa.Array:
        sizes, ends, found, times = [], [0], [], []
        for text in texts:
            counts = Counter()
            for some in terms(text.as_py()):
                counts.update(some)
            own = sorted((known[term], counts[term]) for term in counts.keys() & known.keys())
            found += [term for term, _ in own]
            times += [tf for _, tf in own]
            sizes.append(counts.total())
            ends.append(len(found))
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(v, pa.int32())) for v in (found, times)]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "term", "tf"])

    return count(text.cast("binary"))


class _Impacts:
    """Impacts of terms in texts, from the number of texts, all their terms and each term's texts."""

    def __init__(self, texts: int, length: int, holders: np.ndarray):
        self.texts, self.length = texts, length
        rarity = [math.floor(1000 * math.log((2 * texts + 2) / (2 * df + 1))) for df in holders.tolist()]
        self.weights = np.array(rarity, np.int64)

    def of(self, n: np.ndarray, ends: np.ndarray, term: np.ndarray, tf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The text (a position) and the impact of every entry."""
        size = 50 + 50 * n * self.texts // max(self.length, 1)
        text = np.repeat(np.arange(len(n)), np.diff(ends))
        tf = tf.astype(np.int64)
        return text, self.weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * size[text]))

    def length_of(self) -> Column:
        """The length of a text's vector."""

        @arrow_udf("double")
        def measure(n: pa.Array, term: pa.Array, tf: pa.Array) -> pa.Array:
            text, impact = self.of(n.to_numpy(), term.offsets.to_numpy(), term.flatten().to_numpy(), tf.flatten().to_numpy())
            return pa.array(np.sqrt(np.bincount(text, impact.astype(float) ** 2, len(n))))

        return measure("n", "term", "tf")


class _Best:
    """An item's best texts so far. ``least`` is the score that another one must reach."""

    def __init__(self, most: int, least: int):
        self.most, self.least = most, least
        self.scores, self.docs = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        scores, docs = np.concatenate([self.scores, scores]), np.concatenate([self.docs, docs])
        kept = np.lexsort((docs, -scores))[: self.most]
        self.scores, self.docs = scores[kept], docs[kept]
        if len(kept) == self.most:
            self.least = max(self.least, int(self.scores[-1]))


def _search_bucket(impacts: _Impacts, bucket: pa.Table, items: list[np.ndarray], best: list[_Best]) -> None:
    """Add the texts of one bucket that may be among the best of an item."""
    columns = {name: bucket[name].combine_chunks() for name in ("n", "term", "tf")}
    ends = columns["term"].offsets.to_numpy()
    term = columns["term"].flatten().to_numpy()
    text, impact = impacts.of(columns["n"].to_numpy(), ends, term, columns["tf"].flatten().to_numpy())
    docs = bucket["doc_id"].fill_null(int(_NO_ID)).to_numpy()
    squares = np.bincount(text, impact.astype(float) ** 2, len(docs))
    longest = math.sqrt(squares.max(initial=0))

    by_term = np.argsort(term, kind="stable")
    text, impact = text[by_term], impact[by_term]
    starts = np.searchsorted(term[by_term], np.arange(len(impacts.weights) + 1))
    top = np.zeros(len(impacts.weights), np.int64)
    held = np.flatnonzero(np.diff(starts))
    if len(held):
        top[held] = np.maximum.reduceat(impact, starts[held])

    for wanted, found in zip(items, best):
        wanted = wanted[top[wanted] > 0]
        slack = found.least * (1 - 1e-9)
        if math.sqrt(len(wanted)) * longest < slack or top[wanted].sum() < found.least:
            continue
        wanted = wanted[np.argsort(-top[wanted], kind="stable")]
        score, left = np.zeros(len(docs), np.int64), squares.copy()
        for t in wanted[:FOCUS]:
            those = slice(starts[t], starts[t + 1])
            score[text[those]] += impact[those]
            left[text[those]] -= impact[those].astype(float) ** 2
        others = wanted[FOCUS:]
        reach = np.minimum(np.sqrt(len(others) * np.maximum(left, 0)) * (1 + 1e-9) + 1, top[others].sum())
        alive = score + reach >= found.least
        if not alive.any():
            continue
        for t in others:
            those = slice(starts[t], starts[t + 1])
            score[text[those]] += impact[those]
        alive &= score >= found.least
        found.add(score[alive], docs[alive])


def _search(impacts: _Impacts, items: list[np.ndarray], least: list[int], most: int):
    """Per task, the best texts of every item among vectors that come in order of their length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(most, score) for score in least]
        bucket, entries = [], 0
        for batch in batches:
            bucket.append(batch)
            entries += len(batch.column("term").flatten())
            if entries >= BUCKET:
                _search_bucket(impacts, pa.Table.from_batches(bucket), items, best)
                bucket, entries = [], 0
        if bucket:
            _search_bucket(impacts, pa.Table.from_batches(bucket), items, best)
        for item, found in enumerate(best):
            ids = pa.array(found.docs, mask=found.docs == _NO_ID)
            yield pa.RecordBatch.from_pydict(
                {"item": pa.array([item] * len(ids), pa.int32()), "doc_id": ids, "score": pa.array(found.scores)}
            )

    return search


def _ranked(found: DataFrame, most: int) -> DataFrame:
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def _search_block(docs: DataFrame, owned: list[tuple], most: int) -> DataFrame:
    """Ranks of the texts for the items of one block, given as ``(item, term)`` pairs."""
    known = {term: n for n, term in enumerate(sorted({bytes(term) for _, term in owned}))}
    wanted: dict[int, list[int]] = {}
    for item, term in owned:
        wanted.setdefault(item, []).append(known[bytes(term)])
    numbers, items = list(wanted), [np.array(sorted(own)) for own in wanted.values()]

    vectors = docs.select("doc_id", _vectors(F.col("text"), known).alias("v")).select("doc_id", "v.*").checkpoint()
    texts, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    holders = np.zeros(len(known), np.int64)
    for term, df in vectors.select(F.explode("term").alias("term")).groupBy("term").count().collect():
        holders[term] = df
    impacts = _Impacts(texts, length, holders)
    measured = vectors.where(F.size("term") > 0).withColumn("length", impacts.length_of())
    run = lambda rows, least: rows.sortWithinPartitions(F.desc("length")).select("doc_id", "n", "term", "tf").mapInArrow(
        _search(impacts, items, least, most), "item int, doc_id bigint, score bigint"
    )
    least = [1] * len(items)
    if texts <= HEAD:
        ranked = _ranked(run(measured, least), most)
    else:
        cut = measured.agg(F.percentile_approx("length", 1 - HEAD / texts)).first()[0]
        head = _ranked(run(measured.where(F.col("length") >= cut), least), most).drop("rank").checkpoint()
        for item, score in head.groupBy("item").agg(F.min("score")).where(F.count("*") == most).collect():
            least[item] = score
        ranked = _ranked(head.unionByName(run(measured.where(F.col("length") < cut), least)), most)
    named = docs.sparkSession.createDataFrame(list(enumerate(numbers)), "item int, number bigint")
    return ranked.join(F.broadcast(named), "item").select("number", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 50) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: for each of ``items (item_id, text)`` the ``most`` rows of
    ``docs (doc_id, text)`` with the highest scores above 0, equal ones by ascending ``doc_id``.

    Rows of one ``item_id`` form one item, and a null id is an id like any other. Repeated documents
    are ranked each; those without an id come after others of the same score. Null texts have no
    terms. Further columns are not read. Items are looked up in blocks of a bounded number of terms,
    each in one pass over all texts.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)

    @arrow_udf("array<binary>")
    def own_terms(texts: pa.Array) -> pa.Array:
        found = [sorted({term for some in terms(t.as_py()) for term in some}) for t in texts]
        return pa.array(found, pa.list_(pa.binary()))

    owned = items.select("item_id", F.explode(own_terms(F.col("text").cast("binary"))).alias("term")).distinct().checkpoint()
    numbered = number_rows(owned.select("item_id").distinct(), ["item_id"], pos="number").checkpoint()
    keyed = owned.join(numbered, owned["item_id"].eqNullSafe(numbered["item_id"])).select("number", "term")
    blocks = -(-owned.count() // BLOCK)
    result = None
    for block in range(blocks):
        pairs = keyed.where(F.col("number") % blocks == block).collect()
        if pairs:
            part = _search_block(docs, [tuple(pair) for pair in pairs], most)
            result = part if result is None else result.unionByName(part)
    if result is None:
        result = spark.createDataFrame([], "number bigint, rank int, doc_id bigint, score bigint")
    return result.join(numbered, "number").select("item_id", "rank", "doc_id", "score")
