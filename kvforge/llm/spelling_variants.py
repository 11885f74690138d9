"""Groups spelling variants: words that one inserted, deleted or replaced character parts.

The words form an acceptor, an automaton with as few states as possible. Composed with a one-edit
transducer and with itself again it accepts the pairs of words that are one edit apart. A word goes
to every part of that composition that may hold a pair of it: a part starts in the state that the
characters before the edit lead to, and its words also share the characters after it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import combinations, groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.session import broadcast_if_small, checkpoint_root

# Distinct words that a task counts before it passes them on, and pairs it sends at a time.
HELD = 500_000
PAIRS = 10_000
# Most words of a part, and how many keys of fuller ones are broadcast.
CROWD = 50_000
CROWDED = 10_000

_WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: all runs of Latin letters in the whole texts, A to Z lower-cased, and how often
    each occurs. Null texts have none; repeated rows count again."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()

        def send() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                # Bytes, since lower() of a string would change other letters too.
                counts.update(_WORD.findall((text.as_py() or b"").lower().decode()))
                if len(counts) >= HELD:
                    yield send()
                    counts.clear()
        yield send()

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(count, "word string, n bigint")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """The smallest automaton that accepts the given words, which are sorted and distinct."""

    def __init__(self, words: list[str]):
        self.arcs: list[dict[str, int]] = []
        self.final: list[bool] = []
        known: dict[tuple, int] = {}
        # States on the way to the last word: whether a word ends there, and arcs to closed states.
        path: list[tuple[list[bool], dict[str, int]]] = [([False], {})]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth + 1:
                ends, arcs = path.pop()
                shape = (ends[0], tuple(arcs.items()))
                if shape not in known:
                    known[shape] = len(self.arcs)
                    self.arcs.append(arcs)
                    self.final.append(ends[0])
                path[-1][1][last[len(path) - 1]] = known[shape]

        for word in words:
            shared = next((n for n, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(shared)
            path += [([False], {}) for _ in word[shared:]]
            path[-1][0][0] = True
            last = word
        close(0)
        self.start = len(self.arcs)
        self.arcs.append(path[0][1])
        self.final.append(path[0][0][0])

    def common(self, a: int, b: int, skip: str = "") -> Iterator[str]:
        """What leads from both states to the end of a word and doesn't begin with ``skip``."""
        ways = [(a, b, "")]
        while ways:
            a, b, tail = ways.pop()
            if self.final[a] and self.final[b]:
                yield tail
            for c in self.arcs[a].keys() & self.arcs[b].keys():
                if tail or c != skip:
                    ways.append((self.arcs[a][c], self.arcs[b][c], tail + c))

    def near(self) -> Iterator[tuple[str, str]]:
        """All pairs of words that one edit parts, each once: the composition with the transducer.

        The first character that differs is where the edit is.
        """
        ways = [(self.start, "")]
        while ways:
            state, head = ways.pop()
            arcs = self.arcs[state]
            for (a, after_a), (b, after_b) in combinations(arcs.items(), 2):
                for tail in self.common(after_a, after_b):
                    yield head + a + tail, head + b + tail
            for c, after in arcs.items():
                for tail in self.common(after, state, skip=c):
                    yield head + c + tail, head + tail
                ways.append((after, head + c))


def _keyed(rows: DataFrame, halves) -> DataFrame:
    """A row for each half ``(low, high)`` of where the edit may be, with what the words share then.

    ``size`` is the length of a pair's longer word; a shorter word lacks one of the characters.
    """
    short = F.col("size") - F.char_length("word")
    shared = lambda low, high: F.struct(
        low.cast("int").alias("low"),
        high.cast("int").alias("high"),
        F.substring("word", F.lit(1), low).alias("before"),
        F.substring("word", high - short + 1, F.col("size")).alias("after"),
    )
    return rows.select("word", "n", "size", F.explode(F.array(*[shared(*half) for half in halves])).alias("part")).select(
        "word", "n", "size", "part.*"
    )


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words of every part; rows come ordered by part and word."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))

    def found() -> Iterator[tuple]:
        for (_, low, high, before, after), part in groupby(rows, lambda row: row[:5]):
            counts = {word[len(before) : len(word) - len(after)]: n for *_, word, n in part}
            if len(counts) > 1:
                for a, b in Acceptor(sorted(counts)).near():
                    # Two shorter words are a pair of another part, and so is one whose first
                    # difference comes later than the shared characters begin.
                    if len(a) < high - low or (len(b) < len(a) and a == b + after[:1]):
                        continue
                    yield before + a + after, before + b + after, counts[b]
                    yield before + b + after, before + a + after, counts[a]

    pairs = found()
    while some := list(islice(pairs, PAIRS)):
        yield pa.RecordBatch.from_pydict(dict(zip(("word", "near", "near_n"), zip(*some))))


def near_words(words: DataFrame, crowd: int = CROWD) -> DataFrame:
    """``(word, near, near_n)``: every ordered pair of ``words (word, n)`` that one edit parts.

    ``words`` must be distinct and not null; the empty word is one like any other. Words meet if they
    share the front or the back half of their characters. A part with more than ``crowd`` words is
    halved again, as often as it takes: in the end its words differ in one place only.
    """
    checkpoint_root(words.sparkSession)
    size = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("size")).where("size > 0")
    half = F.floor(F.col("size") / 2)
    rows = _keyed(rows, [(F.lit(0), half), (half, F.col("size"))]).where("low < high")
    key, pairs = ["size", "low", "high", "before", "after"], None
    while rows is not None:
        crowded = rows.where("high - low > 1").groupBy(*key).count().where(F.col("count") > crowd).select(*key).checkpoint()
        now, rest = rows, None
        if not crowded.isEmpty():
            full = broadcast_if_small(crowded, CROWDED)
            now = rows.join(full, key, "left_anti")
            middle = F.floor((F.col("low") + F.col("high")) / 2)
            rest = _keyed(rows.join(full, key, "left_semi"), [(F.col("low"), middle), (middle, F.col("high"))]).checkpoint()
        ordered = now.select(*key, "word", "n").repartition(*key).sortWithinPartitions(*key, "word")
        found = ordered.mapInArrow(_pairs, "word string, near string, near_n bigint")
        pairs = found if pairs is None else pairs.unionByName(found)
        rows = rest
    return pairs


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for each of ``words (word, n)``.

    ``n_near`` counts the words one edit away. The most frequent of them, the first in code-point
    order among equals, is the word's ``form`` if it occurs at least ``times`` as often, else there is
    none. ``root`` is where following forms ends, the word itself without one. Rows with a null word
    are left out, and rows of one word add up.
    """
    if times < 2:
        raise ValueError("times must be 2 or more, so that forms lead to an end")
    checkpoint_root(words.sparkSession)
    words = words.where("word is not null").groupBy("word").agg(F.sum("n").alias("n")).checkpoint()
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    )
    often = -F.col("best.less") >= times * F.col("n")
    judged = words.join(best, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(often, F.col("best.form")).alias("form"),
        F.when(often, -F.col("best.less")).alias("form_n"),
    ).checkpoint()
    # Each round doubles how many forms have been followed.
    ways = judged.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        ways = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            break
    return judged.join(ways, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """:func:`group_variants` of the words of ``docs`` that have ``least_length`` characters and occur
    ``least_count`` times, or more."""
    words = count_words(docs).where((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    return group_variants(words, times)
