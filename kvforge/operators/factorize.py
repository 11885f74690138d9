"""Low-rank factorization of a sparse matrix's stored cells, for completing missing cells.

Spark ML's alternating least squares fits the factors on the cluster. It needs dense
32-bit ids, while matrix indices are 64-bit labels, so rows and columns are first numbered
with a distributed global numbering (no single-task window) and the ids are joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.operators.matrix import sum_by_cell
from kvforge.operators.ordering import number_rows
from kvforge.session import checkpoint_root

# The fit exchanges factors between blocks of rows and columns, which grow in number with the cells.
LEAST_BLOCKS, CELLS_PER_BLOCK = 10, 1_000_000


@dataclass
class Factors:
    """Fitted factors: ``rows (i, factors)`` and ``cols (j, factors)``, plus the ALS model."""

    rows: DataFrame
    cols: DataFrame
    model: object
    row_ids: DataFrame
    col_ids: DataFrame


def _ids(cells: DataFrame, col: str) -> DataFrame:
    distinct = cells.select(col).distinct()
    numbered = number_rows(distinct, [col], pos="_id")
    return numbered.select(col, (F.col("_id") - 1).cast("int").alias(f"{col}_id"))


def fit_factors(
    entries: DataFrame,
    rank: int = 8,
    max_iter: int = 10,
    reg: float = 0.1,
    seed: int = 7,
) -> Factors:
    """Fit ``rank`` factors per row and column to the cell sums of ``(i, j, v)`` entries."""
    from pyspark.ml.recommendation import ALS

    cells = sum_by_cell(entries)
    row_ids, col_ids = _ids(cells, "i"), _ids(cells, "j")
    checkpoint_root(entries.sparkSession)
    ratings = cells.join(row_ids, "i").join(col_ids, "j").checkpoint()
    blocks = max(LEAST_BLOCKS, ratings.count() // CELLS_PER_BLOCK)
    als = ALS(
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        userCol="i_id",
        itemCol="j_id",
        ratingCol="v",
        coldStartStrategy="drop",
        seed=seed,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
    )
    model = als.fit(ratings)
    rows = model.userFactors.join(row_ids, F.col("id") == F.col("i_id")).select("i", "features")
    cols = model.itemFactors.join(col_ids, F.col("id") == F.col("j_id")).select("j", "features")
    return Factors(rows, cols, model, row_ids, col_ids)


def predict_cells(factors: Factors, cells: DataFrame) -> DataFrame:
    """``cells`` with ``estimate`` from the factors; cells of unseen rows or columns drop out."""
    keyed = cells.join(factors.row_ids, "i").join(factors.col_ids, "j")
    return factors.model.transform(keyed).withColumnRenamed("prediction", "estimate").drop("i_id", "j_id")


def factorize(entries: DataFrame, rank: int = 8, max_iter: int = 10, reg: float = 0.1) -> DataFrame:
    """``(axis, idx, factors)``: one row per row (axis ``i``) and column (``j``) of the matrix.

    The estimate of any cell, stored or missing, is the dot product of its row's and its column's
    factors. A matrix without entries has no factors.
    """
    if entries.isEmpty():
        return entries.sparkSession.createDataFrame([], "axis string, idx bigint, factors array<float>")
    fitted = fit_factors(entries, rank=rank, max_iter=max_iter, reg=reg)
    sides = [
        side.select(F.lit(axis).alias("axis"), F.col(axis).alias("idx"), F.col("features").alias("factors"))
        for axis, side in (("i", fitted.rows), ("j", fitted.cols))
    ]
    return sides[0].unionByName(sides[1])
