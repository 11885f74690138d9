"""Sparse matrix algebra over coordinate lists ``(i, j, v)``.

Indices are labels: there are no dimensions, no range checks, and an index present on one
side of a product only contributes nothing. Repeated coordinates are separate entries and
add up. A product cell exists exactly when it has at least one partial product, even when
its sum is zero; zero sums are +0.0.

A product is one join and one grouped sum in the same plan: Spark multiplies and partially
sums the products inside the join's stage, so only partial cell sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.functions.numbers import positive_zero
from kvforge.operators.skew import DEFAULT_TARGET, split_join
from kvforge.session import checkpoint_root


def key_by_column(m: DataFrame, tag: int = 0) -> DataFrame:
    """Left-side entries keyed by their column: ``(k = j, tag, idx = i, v)``."""
    return m.select(F.col("j").alias("k"), F.lit(tag).alias("tag"), F.col("i").alias("idx"), "v")


def key_by_row(n: DataFrame, tag: int = 1) -> DataFrame:
    """Right-side entries keyed by their row: ``(k = i, tag, idx = j, v)``."""
    return n.select(F.col("i").alias("k"), F.lit(tag).alias("tag"), F.col("j").alias("idx"), "v")


def tagged_union(parts: Sequence[DataFrame]) -> DataFrame:
    """Concatenate already tagged inputs, keeping duplicates (UNION ALL by column name)."""
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def filter_by_tag(tagged: DataFrame, tag: int, tag_col: str = "tag") -> DataFrame:
    """Rows of one origin, without the tag column."""
    return tagged.where(F.col(tag_col) == tag).drop(tag_col)


def transpose(m: DataFrame) -> DataFrame:
    """Swap row and column of every entry."""
    return m.select(F.col("j").alias("i"), F.col("i").alias("j"), "v")


def sum_by_cell(m: DataFrame, keys: Sequence[str] = ("i", "j")) -> DataFrame:
    """One row per distinct coordinate with the sum of its entries (zero sums kept)."""
    return m.groupBy(*keys).agg(positive_zero(F.sum("v")).alias("v"))


def partial_products(
    m: DataFrame,
    n: DataFrame,
    skew: bool = True,
    target: int = DEFAULT_TARGET,
    keys: DataFrame | None = None,
) -> DataFrame:
    """``(i, j, v = x * y)`` for every pair of entries m(i, k, x), n(k, j, y).

    With ``skew`` the join indices whose pair count exceeds ``target`` are split over a
    grid of tasks (see ``kvforge.operators.skew``). They are counted first: in ``keys (k, is_left)``,
    the column indices of m and the row indices of n, or else in m and n themselves.
    """
    left = m.select("i", F.col("j").alias("k"), F.col("v").alias("x"))
    right = n.select(F.col("i").alias("k"), "j", F.col("v").alias("y"))
    joined = split_join(left, right, "k", skew=skew, target=target, keys=keys)
    return joined.select("i", "j", (F.col("x") * F.col("y")).alias("v"))


def multiply(
    m: DataFrame, n: DataFrame, skew: bool = True, target: int = DEFAULT_TARGET, keys: DataFrame | None = None
) -> DataFrame:
    """The sparse product ``m x n`` as ``(i, j, v)``; see :func:`partial_products`."""
    return sum_by_cell(partial_products(m, n, skew=skew, target=target, keys=keys))


def multiply_vector(m: DataFrame, vec: DataFrame, skew: bool = True) -> DataFrame:
    """``(i, value)``: m times a column vector given as entries ``(k, 0, y)``."""
    products = partial_products(m, vec, skew=skew)
    return products.groupBy("i").agg(positive_zero(F.sum("v")).alias("value"))


def multiply_chain(factors: Sequence[DataFrame], skew: bool = True) -> DataFrame:
    """The product of several matrices, left to right; the cells do not depend on the order.

    Every product but the last is saved, so a lost executor does not replay earlier steps.
    """
    checkpoint_root(factors[0].sparkSession)
    result = factors[0]
    for n, factor in enumerate(factors[1:]):
        result = multiply(result.checkpoint() if n else result, factor, skew=skew)
    return result


def gram(m: DataFrame, skew: bool = True) -> DataFrame:
    """``(j1, j2, v)``: m transposed times m."""
    g = multiply(transpose(m), m, skew=skew)
    return g.select(F.col("i").alias("j1"), F.col("j").alias("j2"), "v")


def symmetrize(m: DataFrame) -> DataFrame:
    """m plus its transpose: every stored coordinate and its mirror, summed."""
    return sum_by_cell(m.unionByName(transpose(m)))


def zero_cells(product: DataFrame) -> DataFrame:
    """Cells of a product that are present but sum to zero."""
    return product.where(F.col("v") == 0.0).select("i", "j")


def join_key_fanout(m: DataFrame, n: DataFrame) -> DataFrame:
    """``(k, left, right, products)`` per join index of ``m x n`` present on both sides."""
    left = m.groupBy(F.col("j").alias("k")).agg(F.count(F.lit(1)).alias("left"))
    right = n.groupBy(F.col("i").alias("k")).agg(F.count(F.lit(1)).alias("right"))
    return left.join(right, "k").withColumn("products", F.col("left") * F.col("right"))


def duplicate_cells(entries: DataFrame, by: Sequence[str] = ("matrix",)) -> DataFrame:
    """Coordinates stored two or more times: ``(by..., i, j, entries, v)``."""
    cells = entries.groupBy(*by, "i", "j").agg(F.count(F.lit(1)).alias("entries"), F.sum("v").alias("v"))
    return cells.where(F.col("entries") >= 2)


def summary(entries: DataFrame, by: str = "matrix") -> DataFrame:
    """Per matrix: entries, distinct cells, rows and columns, total, and Frobenius norm.

    The norm sums squared cell sums, so repeated entries are added before squaring. Cell
    sums are computed first (spread over coordinates), then rolled up per matrix.
    """
    cells = entries.groupBy(by, "i", "j").agg(F.count(F.lit(1)).alias("_e"), F.sum("v").alias("_s"))
    return cells.groupBy(by).agg(
        F.sum("_e").cast("bigint").alias("entries"),
        F.count(F.lit(1)).alias("cells"),
        F.countDistinct("i").alias("rows"),
        F.countDistinct("j").alias("cols"),
        F.sum("_s").alias("total"),
        F.sqrt(F.sum(F.col("_s") * F.col("_s"))).alias("frobenius"),
    )
