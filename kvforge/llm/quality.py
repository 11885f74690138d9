"""A text quality score: regularised quadratic discriminant analysis of text statistics.

Each class of texts is a normal distribution of a few transformed statistics. The score compares
the two densities at a text's statistics.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SHRINKAGE = 0.1
# Least variance of a statistic within a class.
FLOOR = 1e-4

# What a byte of a text is: a capital, a digit, white space, a mark of sentences, a symbol, or
# else a letter.
_KIND = bytes(
    ord("A") if 65 <= b <= 90
    else ord("0") if 48 <= b <= 57
    else ord(" ") if b in b" \t\n\r\x0b\x0c"
    else ord(".") if b in b".,;:?'\"()-"
    else ord("a") if 97 <= b <= 122 or b >= 128
    else ord("#")
    for b in range(256)
)
# Letters, words and lines that are added to every text's own, so that shares mean less in a short
# one.
_LETTERS, _WORDS, _LINES = 50, 10, 10


def statistics(text: bytes) -> np.ndarray:
    """The transformed statistics of a whole text. Shares are put on the arcsine scale, on which
    their spread hardly depends on their size; counts and lengths on a logarithmic one."""
    kinds, words, lines = text.translate(_KIND), text.split(), text.split(b"\n")
    counts = Counter(words)
    bytes_, n = len(text) + _LETTERS, len(words) + _WORDS
    shares = [
        kinds.count(b"A") / bytes_,
        kinds.count(b"0") / bytes_,
        kinds.count(b".") / bytes_,
        kinds.count(b"#") / bytes_,
        (kinds + b" ").count(b"# ") / n,
        max(counts.values(), default=0) / n,
        (len(lines) - len(set(lines))) / (len(lines) + _LINES),
    ]
    return np.array(
        [
            *np.arcsin(np.sqrt(shares)),
            np.log1p(len(words)),
            np.log((len(text) - kinds.count(b" ") + _LETTERS) / n),
            np.log(len(counts) + 1) / np.log(len(words) + 2),
        ]
    )


@dataclass
class Discriminant:
    """Per class the log prior, the mean, and the Cholesky factor of the shrunk covariance."""

    priors: np.ndarray
    means: np.ndarray
    factors: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float) -> Discriminant:
        """From each class's count, sums and sums of products. A covariance is moved towards its
        own diagonal and the classes' common covariance, each by ``shrinkage``."""
        means = sums / n[:, None]
        own = products / n[:, None, None] - means[:, :, None] * means[:, None, :]
        common = (own * n[:, None, None]).sum(axis=0) / n.sum()
        own = (1 - 2 * shrinkage) * own + shrinkage * (own * np.eye(own.shape[1]) + common)
        return cls(np.log(n / n.sum()), means, np.linalg.cholesky(own + FLOOR * np.eye(own.shape[1])))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """How likely class 1 is, for each row of statistics."""
        logs = []
        for prior, mean, factor in zip(self.priors, self.means, self.factors):
            distance = (np.linalg.solve(factor, (rows - mean).T) ** 2).sum(axis=0)
            logs.append(prior - distance / 2 - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))


def text_statistics(text: Column) -> Column:
    """The statistics of each text as an array of doubles; a null text counts as an empty one."""

    @arrow_udf("array<double>")
    def measure(texts: pa.Array) -> pa.Array:
        return pa.array([statistics(t.as_py() or b"") for t in texts], pa.list_(pa.float64()))

    return measure(text.cast("binary"))


def fit_quality(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on all of ``docs (doc_id, statistics)`` that ``labels (doc_id, quality)`` marks 0 or 1.

    Rows without a label, and nulls in either table, are left out; a repeated row counts again.
    A class without rows takes the other's place, so that every score is even. Tasks send sums
    only, a fixed number of them whatever the size of the tables.
    """
    marked = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("int").alias("quality"))
    rows = docs.select("doc_id", "statistics").join(marked, "doc_id").select("quality", "statistics")
    size = len(statistics(b""))

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            quality = batch.column(0).to_numpy()
            found = np.column_stack([np.ones(len(quality)), batch.column(1).flatten().to_numpy().reshape(-1, size)])
            for k in (0, 1):
                sums[k] += found[quality == k].T @ found[quality == k]
        yield pa.RecordBatch.from_pydict({"at": np.arange(sums.size), "total": sums.ravel()})

    found = rows.mapInArrow(add_up, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect()
    sums = np.zeros(2 * (size + 1) ** 2)
    for at, total in found:
        sums[at] = total
    sums = sums.reshape(2, size + 1, size + 1)
    for one, other in ((0, 1), (1, 0)):
        if sums[one, 0, 0] == 0:
            sums[one] = sums[other] if sums[other, 0, 0] else np.eye(size + 1)
    return Discriminant.fit(sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:], shrinkage)


def quality_score(statistics: Column, model: Discriminant) -> Column:
    """The likelihood, 0 to 1, that a text with these statistics is of class 1."""

    @arrow_udf("double")
    def score(rows: pa.Array) -> pa.Array:
        return pa.array(model.score(rows.flatten().to_numpy().reshape(-1, model.means.shape[1])), pa.float64())

    return score(statistics)


def drop_poor(docs: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose text scores ``least`` or more by a classifier that
    is fitted on those with labels."""
    measured = text_statistics(docs["text"])
    model = fit_quality(docs.select("doc_id", measured.alias("statistics")), labels)
    return docs.where(quality_score(measured, model) >= least)
