"""Benchmark passages in training texts, found by suffix arrays over shards of the corpus.

Every shard of documents gets a suffix array over its words. The benchmark's suffixes are looked
up in it by binary search, which gives all places where a passage of theirs stands verbatim.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

WINDOW = 10
# Bytes of text in one suffix array, and of benchmark text that is looked up in one pass.
SHARD = 8 << 20
BLOCK = 8 << 20

# Words are runs of digits, letters and all that isn't ASCII; A-Z in lower case.
_WORD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)
_TYPE = "struct<n_words:bigint,n_hit:bigint,passages:array<struct<item_id:string,start:bigint,words:bigint>>>"
_FOUND = pa.struct(
    [
        ("n_words", pa.int64()),
        ("n_hit", pa.int64()),
        ("passages", pa.list_(pa.struct([("item_id", pa.string()), ("start", pa.int64()), ("words", pa.int64())]))),
    ]
)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_WORD).split()


@dataclass
class Queries:
    """Windows of benchmark items, as numbers of their words; equal windows are one.

    Each has its places in the texts that hold it, by the text's number in ``items``."""

    window: int
    numbers: dict[bytes, int] = field(default_factory=dict)
    windows: dict[tuple[int, ...], dict[int, list[int]]] = field(default_factory=dict)
    items: list[str] = field(default_factory=list)

    def add(self, item_id: str, text: bytes) -> None:
        words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
        for at in range(max(len(words) - self.window, 0) + 1 if words else 0):
            self.windows.setdefault(tuple(words[at : at + self.window]), {}).setdefault(len(self.items), []).append(at)
        self.items.append(item_id)


def _suffix_array(words: np.ndarray, depth: int, shortest: int) -> np.ndarray:
    """Places in ``words``, sorted by the ``depth`` words from there on.

    Only places that are followed by ``shortest`` words of the benchmark are listed (others, number
    0, match no query). Sorting by one word more each time keeps the order of those before it.
    """
    known = np.concatenate([[0], np.cumsum(words > 0)])
    places = np.arange(max(len(words) - shortest + 1, 0))
    places = places[known[places + shortest] - known[places] == shortest]
    padded = np.concatenate([words, np.zeros(depth, words.dtype)])
    return places[np.lexsort([padded[places + n] for n in reversed(range(depth))])] if len(places) else places


def _search(words: np.ndarray, order: np.ndarray, queries: list[tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the part of the suffix array that begins with it: first place, and end."""
    low, high = np.zeros(len(queries), np.int64), np.full(len(queries), len(order), np.int64)
    width = max(map(len, queries))
    padded = np.concatenate([words, np.zeros(width, words.dtype)])
    table = np.array([q + (-1,) * (width - len(q)) for q in queries], np.int64)
    for depth in range(width):
        live = np.flatnonzero((low < high) & (table[:, depth] >= 0))
        if not len(live):
            break
        sought, edges = table[live, depth], []
        for more in (0, 1):  # the first place with this word, then the first beyond it
            a, b = low[live].copy(), high[live].copy()
            while (going := a < b).any():
                middle = (a + b) // 2
                here = padded[order[np.minimum(middle, len(order) - 1)] + depth]
                up = going & (here < sought + more)
                a, b = np.where(up, middle + 1, a), np.where(going & ~up, middle, b)
            edges.append(a)
        low[live], high[live] = edges
    return low, high


def _runs(places: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Sorted spans ``[place, place + size)``, joined where they overlap: (start, length)."""
    runs: list[list[int]] = []
    for start, size in zip(places.tolist(), sizes.tolist()):
        if runs and start < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], start + size)
        else:
            runs.append([start, start + size])
    return [(a, b - a) for a, b in runs]


def _verbatim(hits: list[tuple[int, int, list[int]]]) -> Iterator[tuple[int, int]]:
    """The longest runs, (start, words), that stand in an item as they are. ``hits`` has, by place,
    the windows found: place, words, places in the item."""
    going: dict[int, int] = {}  # from a run's last window in the item to the run's start
    end = last = -2
    for place, size, inside in hits:
        now = {at: going.get(at - 1, place) if place == last + 1 else place for at in inside}
        # Of the runs that end here, the first to start holds the others, unless one that goes on does.
        if going and (start := min(going.values())) < min(now.values()):
            yield start, end - start
        going, last, end = now, place, place + size
    if going:
        yield (start := min(going.values())), end - start


def _search_shard(texts: list[bytes], queries: Queries) -> list[tuple[int, dict[str, set[tuple[int, int]]]]]:
    """For each text, how many words it has, and each item's passages in it: (start, words)."""
    number = queries.numbers.get
    parts, sizes = [], []
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts += [np.fromiter((number(w, 0) for w in words), np.int32, len(words)), np.zeros(1, np.int32)]
    found: list[tuple[int, dict]] = [(n, {}) for n in sizes]
    if not queries.windows or not parts:
        return found
    words, wanted = np.concatenate(parts), list(queries.windows)
    order = _suffix_array(words, max(map(len, wanted)), min(map(len, wanted)))
    low, high = _search(words, order, wanted)
    starts = np.cumsum([0, *(n + 1 for n in sizes)])
    hits: dict[tuple[int, int], list[tuple[int, int, list[int]]]] = {}
    for n in np.flatnonzero(low < high).tolist():
        places = order[low[n] : high[n]]
        owners = np.searchsorted(starts, places, "right") - 1
        for doc, place in zip(owners.tolist(), (places - starts[owners]).tolist()):
            for item, inside in queries.windows[wanted[n]].items():
                hits.setdefault((doc, item), []).append((place, len(wanted[n]), inside))
    for (doc, item), windows in hits.items():
        found[doc][1].setdefault(queries.items[item], set()).update(_verbatim(sorted(windows)))
    return found


def _shards(texts: pa.Array, size: int) -> Iterator[list[bytes]]:
    shard, held = [], 0
    for text in texts:
        shard.append(text.as_py() or b"")
        held += len(shard[-1])
        if held >= size:
            yield shard
            shard, held = [], 0
    if shard:
        yield shard


def _blocks(benchmark: DataFrame, window: int, block: int) -> Iterator[Queries]:
    """The benchmark's windows, in blocks of bounded size that reach the driver one at a time."""
    queries, held, none = Queries(window), 0, True
    for item, text in benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary")).toLocalIterator():
        queries.add(item or "", bytes(text or b""))
        held += len(text or b"")
        if held >= block:
            yield queries
            queries, held, none = Queries(window), 0, False
    if queries.windows or none:  # one block at least, since it also counts the texts' words
        yield queries


def _search_texts(queries: Queries, shard: int):
    """A column function of texts and of what earlier blocks of the benchmark found in them."""

    @arrow_udf(_TYPE)
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        earlier, rows = iter(before), []
        for part in _shards(texts, shard):
            for n, items in _search_shard(part, queries):
                passages = (next(earlier).as_py() or {}).get("passages") or []
                passages += [
                    {"item_id": item, "start": start, "words": size}
                    for item, runs in sorted(items.items())
                    for start, size in sorted(runs)
                ]
                spans = sorted((p["start"], p["words"]) for p in passages)
                hit = sum(size for _, size in _runs(*np.array(spans).T)) if spans else 0
                rows.append({"n_words": n, "n_hit": hit, "passages": passages})
        return pa.array(rows, _FOUND)

    return search


def benchmark_passages(text: Column, benchmark: DataFrame, window: int = WINDOW, block: int = BLOCK, shard: int = SHARD) -> Column:
    """``(n_words, n_hit, passages)`` of each text, as a struct.

    ``benchmark`` has ``item_id`` and ``text``. Each ``window`` successive words of an item are
    looked up; an item of fewer words is looked up whole, one without words, or null, never.
    ``passages`` lists, for every item, the longest runs of the text's words that stand in it verbatim:
    ``item_id``, first word and number of words. ``n_hit`` counts the words in any of them. A null
    text has no words.
    """
    found = F.lit(None).cast(_TYPE)
    for queries in _blocks(benchmark, window, block):
        found = _search_texts(queries, shard)(text.cast("binary"), found)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns, whose text holds no passage of the benchmark."""
    found = benchmark_passages(docs["text"], benchmark, window)
    return docs.withColumn("_found", found).where("_found.n_hit = 0").drop("_found")
