"""Truncated singular value decomposition of a sparse matrix, by iterating a small random subspace.

A few more directions than wanted are multiplied by the matrix and its transpose again and again, which
turns them towards the strongest ones. They are held as one row per matrix row or column with a number
for each direction, so all rows stay spread over the tasks; only sums over rows, a table as wide as the
directions, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.operators.matrix import sum_by_cell, transpose
from kvforge.session import checkpoint_root

EXTRA = 20
ROUNDS = 100
# Directions weaker than the strongest by this factor are taken for rounding errors.
NOTHING = 1e-7


@dataclass
class Decomposition:
    """Singular values in descending order, and entries ``(i, j, v)`` of the vectors: ``i`` is a row
    (``left``) or a column (``right``) of the matrix, ``j`` the rank of the value, from 1."""

    values: list[float]
    left: DataFrame
    right: DataFrame


def _directions(size: int) -> list[str]:
    return [f"q{n}" for n in range(size)]


def _rows_of(batch: pa.RecordBatch) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in batch.columns[1:]])


def _product(cells: DataFrame, vectors: DataFrame) -> DataFrame:
    """``cells (i, j, v)`` times vectors over ``j``, as vectors over ``i``."""
    names = vectors.columns[1:]
    joined = cells.join(vectors.withColumnRenamed("node", "j"), "j")
    return joined.groupBy(F.col("i").alias("node")).agg(*[F.sum(F.col("v") * F.col(q)).alias(q) for q in names])


def _squares(vectors: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Strengths of the directions that the vectors span, in descending order, and these directions."""
    size = len(vectors.columns) - 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            total += _rows_of(batch).T @ _rows_of(batch)
        yield pa.RecordBatch.from_pydict({"at": np.arange(size * size), "total": total.ravel()})

    found = vectors.mapInArrow(add_up, "at bigint, total double").groupBy("at").agg(F.sum("total")).collect()
    total = np.zeros(size * size)
    for at, value in found:
        total[at] = value
    squares, turned = np.linalg.eigh(total.reshape(size, size))
    return np.sqrt(np.maximum(squares[::-1], 0)), turned[:, ::-1]


def _turn(vectors: DataFrame, by: np.ndarray) -> DataFrame:
    """The vectors times a small matrix."""
    names = ["node", *_directions(by.shape[1])]

    def turn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [pa.array(column) for column in np.ascontiguousarray((_rows_of(batch) @ by).T)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names)

    return vectors.mapInArrow(turn, "node bigint, " + ", ".join(f"{q} double" for q in names[1:]))


def _entries(vectors: DataFrame, most: int) -> DataFrame:
    cells = [F.struct(F.lit(n + 1).cast("bigint").alias("j"), F.col(q).alias("v")) for n, q in enumerate(vectors.columns[1 : most + 1])]
    return vectors.select(F.col("node").alias("i"), F.inline(F.array(*cells)))


def truncated_svd(m: DataFrame, most: int = 10, tolerance: float = 2e-4) -> Decomposition:
    """The ``most`` largest singular values of ``m (i, j, v)`` with their vectors.

    Repeated coordinates add and absent cells are 0. There are as many values as the matrix has rows or
    columns, if these are fewer; values that are nothing but rounding are 0 and have no vectors. The
    iteration ends when no value moved by more than ``tolerance``, relative to itself, in a round.
    """
    checkpoint_root(m.sparkSession)
    cells = sum_by_cell(m).checkpoint()
    sides = cells.agg(F.countDistinct("i"), F.countDistinct("j")).first()
    size = min(most + EXTRA, *sides)
    if not size:
        empty = cells.select("i", "j", "v").limit(0)
        return Decomposition([], empty, empty)
    back = transpose(cells)
    seeds = [(F.xxhash64("j", F.lit(n)) / 2.0**63).alias(q) for n, q in enumerate(_directions(size))]
    right = cells.select("j").distinct().select(F.col("j").alias("node"), *seeds)
    before = np.zeros(0)
    for turn in range(ROUNDS):
        grown = _product(cells, right).checkpoint()
        strengths, turned = _squares(grown)
        kept = strengths > strengths[0] * NOTHING
        if not kept.any():
            break
        left = _turn(grown, turned[:, kept] / strengths[kept])
        right = _product(back, left).checkpoint()
        # After the first round both steps together multiply by the squares of the values.
        now = np.sqrt(strengths[kept][:most])
        if turn > 1 and len(now) == len(before) and np.all(np.abs(now - before) <= tolerance * now):
            break
        before = now
    else:
        raise ArithmeticError(f"the singular values still move after {ROUNDS} rounds")
    count = min(most, *sides)
    if not kept.any():
        empty = cells.select("i", "j", "v").limit(0)
        return Decomposition([0.0] * count, empty, empty)
    strengths, turned = _squares(right)
    real = int((strengths > strengths[0] * NOTHING).sum())
    found = min(count, real)
    values = strengths[:found].tolist() + [0.0] * (count - found)
    return Decomposition(
        values, _entries(_turn(left, turned[:, :found]), found), _entries(_turn(right, turned[:, :found] / strengths[:found]), found)
    )
