"""Ridge regression over sparse matrices, by conjugate gradients.

The weights ``w`` that make ``|t - B w|^2 + penalty |w|^2`` smallest solve ``(B'B + penalty) w = B't``.
``B'B`` is never built, since a row with many cells would fill it: each step multiplies by ``B`` and
then by its transpose. A small system is solved within one task, because a hundred steps of joins take
a minute whatever their size; a larger one stays spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.operators.matrix import sum_by_cell
from kvforge.session import checkpoint_root

# Most cells that one task holds: about 100 MB of memory.
CELLS_PER_TASK = 2_000_000
STEPS = 1000


def ridge_regression(
    b: DataFrame, target: DataFrame, penalty: float, tolerance: float = 1e-6, cells_per_task: int = CELLS_PER_TASK
) -> DataFrame:
    """``(j, weight)`` for every column of ``b (i, j, v)`` with an entry in a sample's row.

    The samples are the rows of ``b`` that ``target (i, t)`` has a value for. Repeated coordinates and
    repeated target rows add up; absent cells are 0. No weight is further than ``tolerance`` from the
    exact solution: the error is at most the residual's length over the penalty. If 1,000 steps are
    not enough for that, or a value is not finite, the job fails.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be above 0")
    checkpoint_root(b.sparkSession)
    goals = target.groupBy("i").agg(F.sum("t").alias("t"))
    samples = sum_by_cell(b).join(goals, "i").select("i", "j", "v", "t").checkpoint()
    parts = 1 + samples.count() // cells_per_task
    if parts == 1:
        return samples.coalesce(1).mapInArrow(_solve_whole(penalty, tolerance), "j bigint, weight double")
    return _solve_spread(samples, parts, penalty, tolerance)


def _solve_whole(penalty: float, tolerance: float):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if len(batch)]
        if not held:
            return
        i, j, v, t = (column.to_numpy() for column in pa.Table.from_batches(held).columns)
        (_, row), (columns, column) = (np.unique(index, return_inverse=True) for index in (i, j))
        back = lambda u: np.bincount(column, v * u, len(columns))
        r, x = back(t), np.zeros(len(columns))
        p, size = r, r @ r
        for _ in range(STEPS):
            if math.sqrt(size) <= tolerance * penalty:
                yield pa.RecordBatch.from_arrays([pa.array(columns), pa.array(x)], ["j", "weight"])
                return
            q = back(np.bincount(row, v * p[column])[row]) + penalty * p
            step = _finite(size / (p @ q))
            x, r, before = x + step * p, r - step * q, size
            size = r @ r
            p = r + size / before * p
        raise ArithmeticError(f"no solution within {tolerance} after {STEPS} steps")

    return solve


def _solve_spread(samples: DataFrame, parts: int, penalty: float, tolerance: float) -> DataFrame:
    # Kept by column and by row, so that a step shuffles only vectors.
    by_column = samples.select("i", "j", "v").repartition(parts, "j").checkpoint()
    by_row = samples.select("i", "j", "v").repartition(parts, "i").checkpoint()

    def with_product(state: DataFrame) -> DataFrame:
        """Add ``w``, the matrix of the equations times ``r``. With it one pass gives all of a step's sums."""
        onto_rows = by_column.join(state.select("j", "r"), "j").groupBy("i").agg(F.sum(F.col("v") * F.col("r")).alias("u"))
        back = by_row.join(onto_rows, "i").groupBy("j").agg(F.sum(F.col("v") * F.col("u")).alias("u"))
        return state.join(back, "j").withColumn("w", F.col("u") + penalty * F.col("r")).drop("u").checkpoint()

    zero = F.lit(0.0)
    start = samples.groupBy("j").agg(F.sum(F.col("v") * F.col("t")).alias("r")).repartition(parts, "j")
    state = with_product(start.select("j", zero.alias("x"), "r", zero.alias("p"), zero.alias("s")))
    step = before = None
    for _ in range(STEPS):
        size, curve = state.agg(F.sum(F.col("r") * F.col("r")), F.sum(F.col("r") * F.col("w"))).first()
        if math.sqrt(size) <= tolerance * penalty:
            return state.select("j", F.col("x").alias("weight"))
        turn = size / before if before else 0.0
        step = _finite(size / (curve - turn * size / step) if before else size / curve)
        before = size
        p, s = F.col("r") + turn * F.col("p"), F.col("w") + turn * F.col("s")
        moved = state.select("j", "x", "r", p.alias("p"), s.alias("s"))
        state = with_product(
            moved.select("j", (F.col("x") + step * F.col("p")).alias("x"), (F.col("r") - step * F.col("s")).alias("r"), "p", "s")
        )
    raise ArithmeticError(f"no solution within {tolerance} after {STEPS} steps")


def _finite(step: float) -> float:
    if not math.isfinite(step):
        raise ArithmeticError("the matrix or the target has values that are not finite, or too large")
    return float(step)
