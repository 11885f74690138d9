"""Toxicity of texts and of their sentences, learnt from marks on whole texts.

A text is toxic if at least one of its sentences is: with sentence scores ``s`` its own score is
``1 - (1 - s1)(1 - s2)...``, a noisy-or. Only whole texts have labels, so the sentence model is
trained through that formula (multiple-instance learning). It then points to the sentences that
make a text toxic.

A sentence is scored by its telling words and beginnings of words: those whose presence differs
most between toxic and other texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from kvforge.session import broadcast_if_small, checkpoint_root

# Labelled texts that the model is fitted on, about; more are sampled by a hash of their ids.
SAMPLE = 100_000
# Most signs (words and beginnings of words) that the model weighs, how clearly each must differ (a
# log-likelihood ratio that chance gives one sign in 15,000), and the numbers they are hashed to.
SIGNS = 1000
CLEAR = 8.0
HASHED = 1 << 20
BEGINNINGS = (4, 5, 6)
# Steps of the fit, their first length, and how strongly weights are held near zero.
STEPS = 30
STEP = 0.3
HOLD = 0.5
# Words after which a sentence without an end is cut.
LONGEST = 50
# Tasks of a step.
TASKS = 8
# Characters of a text whose words are listed at a time, and plain words that a task remembers.
PIECE = 1 << 20
REMEMBERED = 500_000

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str) -> set[str]:
    """The distinct words of a whole text, lower-cased."""
    found, at = set(), 0
    while at < len(text):
        end = text.find(" ", at + PIECE)
        end = len(text) if end < 0 else end
        found.update(_WORD.findall(text, at, end))
        at = end
    return {word.lower() for word in found}


def sentences(text: str) -> Iterator[tuple[int, int, set[str]]]:
    """Start, end and distinct lower-cased words of every sentence of a whole text."""
    for found in _SENTENCE.finditer(text):
        start, end = found.span()
        words = _WORD.findall(text, start, end)
        if len(words) > LONGEST:
            begins = [word.start() for word in _WORD.finditer(text, start, end)]
            for n in range(LONGEST, len(words), LONGEST):
                yield start, begins[n], set(map(str.lower, words[n - LONGEST : n]))
                start = begins[n]
            words = words[(len(words) - 1) // LONGEST * LONGEST :]
        if words:
            yield start, end, set(map(str.lower, words))


def signs(word: str) -> set[int]:
    """Numbers of a word and of its beginnings."""
    return {crc32(word.encode()) % HASHED} | {
        crc32(b"^" + word[:n].encode()) % HASHED for n in BEGINNINGS if len(word) >= n
    }


@dataclass
class ToxicityModel:
    """The telling signs with their weights; ``base`` is added for every sentence that has any."""

    telling: dict[int, int]
    weights: np.ndarray
    base: float
    # Words without a telling sign that were met lately.
    _plain: set[str] = field(default_factory=set, repr=False)

    def told(self, text: str) -> Iterator[tuple[int, int, list[int]]]:
        """Start, end and telling signs of every sentence that has some, one for each distinct word."""
        plain = self._plain
        for start, end, words in sentences(text):
            found = []
            for word in words - plain:
                own = [self.telling[sign] for sign in signs(word) if sign in self.telling]
                found += own
                if not own:
                    if len(plain) >= REMEMBERED:
                        plain.clear()
                    plain.add(word)
            if found:
                yield start, end, found

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """The text's score, and start, end and score of its sentences with telling signs."""
        spans = [(s, e, float(_likely(self.base + self.weights[told].sum()))) for s, e, told in self.told(text)]
        return 1 - float(np.prod([1 - score for _, _, score in spans])), spans


def _likely(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per sign, how many of the task's texts of either kind have it. Number ``HASHED`` counts texts."""
    counts = np.zeros((2, HASHED + 1), np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column("text"), batch.column("toxic").to_pylist()):
            found = {s for word in distinct_words(text.as_py() or "") for s in signs(word)}
            counts[toxic, [*found, HASHED]] += 1
    at = np.flatnonzero(counts.any(axis=0))
    yield pa.RecordBatch.from_pydict({"sign": at, "clean": counts[0, at], "toxic": counts[1, at]})


def _telling(marked: DataFrame, most: int) -> dict[int, int]:
    """The signs that tell toxic texts apart best, by the log-likelihood ratio of their presence."""
    counts = (
        marked.mapInArrow(_tally, "sign bigint, clean bigint, toxic bigint")
        .groupBy("sign")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .checkpoint()
    )
    totals = counts.where(F.col("sign") == HASHED).first()
    if totals is None or not totals.clean or not totals.toxic:
        return {}
    part = lambda seen, of: F.when(seen > 0, seen * F.log(seen / of)).otherwise(0.0)
    everyone = totals.clean + totals.toxic
    share = (F.col("clean") + F.col("toxic")) / F.lit(float(everyone))
    gain = F.lit(0.0)
    for seen, texts in ((F.col("clean"), totals.clean), (F.col("toxic"), totals.toxic)):
        gain += part(seen, texts * share) + part(texts - seen, texts * (1 - share))
    clear = counts.where((F.col("sign") < HASHED) & (gain >= CLEAR))
    best = clear.orderBy(gain.desc(), "sign").limit(most).select("sign").collect()
    return {row.sign: n for n, row in enumerate(best)}


def _slope(weights: np.ndarray, base: float):
    """Per task, the slope of the labels' log-likelihood in each weight and the base."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights) + 1)
        for batch in batches:
            toxic, texts = batch.column("toxic").to_numpy(), batch.column("told")
            told = texts.flatten()
            text_of = np.repeat(np.arange(len(texts)), np.diff(texts.offsets.to_numpy()))
            sentence_of = np.repeat(np.arange(len(told)), np.diff(told.offsets.to_numpy()))
            sign = told.flatten().to_numpy()
            score = _likely(base + np.bincount(sentence_of, weights[sign], len(told)))
            clean = np.exp(np.bincount(text_of, np.log1p(-score), len(texts)))
            pull = np.where(toxic == 1, clean / np.maximum(1 - clean, 1e-9), -1.0)[text_of] * score
            total[:-1] += np.bincount(sign, pull[sentence_of], len(weights))
            total[-1] += pull.sum()
        yield pa.RecordBatch.from_pydict({"slope": [total]})

    return add_up


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, most: int = SIGNS) -> ToxicityModel:
    """Fit on the texts of ``docs (doc_id, text)`` that ``labels (doc_id, toxic)`` marks 0 or 1.

    Of more than ``sample`` labels about that many are taken, by a hash of their ids. Rows without
    a label, and nulls in either table, are left out; a repeated row counts again. Without labels of
    both kinds every text scores 0. Tasks send sums only, whose number ``most`` bounds.
    """
    checkpoint_root(docs.sparkSession)
    marks = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share = sample / max(marks.count(), 1)
    if share < 1:
        marks = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    marked = docs.select("doc_id", "text").join(broadcast_if_small(marks, 2 * sample), "doc_id").select("text", "toxic")
    model = ToxicityModel(_telling(marked, most), np.zeros(0), 0.0)
    size = len(model.telling)
    if not size:
        return model

    @arrow_udf("array<array<int>>")
    def told(texts: pa.Array) -> pa.Array:
        rows = [[found for _, _, found in model.told(t.as_py() or "")] for t in texts]
        return pa.array(rows, pa.list_(pa.list_(pa.int32())))

    # The sample is bounded, so a few tasks do each step.
    rows = marked.select("toxic", told("text").alias("told")).repartition(TASKS).checkpoint()
    # Adam's steps: each weight moves by its mean slope over the root of its mean squared slope.
    at, mean, square = np.append(np.zeros(size), -2.0), np.zeros(size + 1), np.zeros(size + 1)
    for step in range(1, STEPS + 1):
        parts = rows.mapInArrow(_slope(at[:-1], at[-1]), "slope array<double>").toArrow()["slope"]
        slope = np.sum(parts.to_pylist(), axis=0) - HOLD * np.append(at[:-1], 0.0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        ahead = mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
        at = at + STEP * (1 - (step - 1) / STEPS) * ahead
    return ToxicityModel(model.telling, at[:-1], float(at[-1]))


def toxicity(text: Column, model: ToxicityModel, least: float = 0.3) -> Column:
    """A struct with the text's ``score``, 0 to 1, and its offending ``sentences``: start and end in
    code points, and score, of those that score ``least`` or more.

    Null and empty texts score 0. The whole text is read, however long.
    """

    @arrow_udf("score double, sentences array<struct<start: int, end: int, score: double>>")
    def judge(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            score, spans = model.score(text.as_py() or "")
            rows.append({"score": score, "sentences": [dict(zip(("start", "end", "score"), s)) for s in spans if s[2] >= least]})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])
        return pa.array(rows, pa.struct([("score", pa.float64()), ("sentences", pa.list_(span))]))

    return judge(text)
