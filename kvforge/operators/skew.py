"""Splitting hot join keys over a grid of sub-keys.

A many-to-many equi-join on key k creates left(k) x right(k) rows in the task that owns k.
One hot key can therefore hold a large share of all output even when its input rows look
harmless, which adaptive skew handling (driven by input sizes) does not see.

``grid_join_sides`` counts rows per key on both sides (one partial aggregate), finds the
keys whose product count exceeds ``target`` and splits each over an ``ls x rs`` grid: a
left row goes to one grid row chosen by a hash of its columns and is copied to every grid
column; a right row goes to one grid column and is copied to every grid row. Every
(left, right) pair then meets in exactly one block, and each block holds about ``target``
products. Ordinary keys get the block (0, 0) and are not copied.

All hot keys are split, however many there are. Their table is broadcast while it is small and
joined by a shuffle beyond that.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root

LEFT_BLOCK = "_ls"
RIGHT_BLOCK = "_rs"

DEFAULT_TARGET = 1 << 21
# Hot keys that are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 10_000
# A key with more rows than this on one side is split even when it has no partner, so a
# group handed whole to one function call stays bounded.
DEFAULT_MAX_ROWS = 1 << 20


def side_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """``(key, is_left)``: the key of every row of either side."""
    return left.select(key, F.lit(True).alias("is_left")).unionByName(right.select(key, F.lit(False).alias("is_left")))


def key_fan(keys: DataFrame, key: str) -> DataFrame:
    """``(key, _ln, _rn)``: rows of either side per key, counted in one partial aggregate."""
    return keys.groupBy(key).agg(F.count_if("is_left").alias("_ln"), F.count_if(~F.col("is_left")).alias("_rn"))


def hot_key_grid(
    keys: DataFrame,
    key: str,
    target: int = DEFAULT_TARGET,
    max_rows: int = DEFAULT_MAX_ROWS,
) -> DataFrame | None:
    """Hot keys with their grid shape ``(key, _ls_n, _rs_n)``, or None when none of ``keys (key,
    is_left)`` is hot.

    A key is hot when its pair count exceeds ``target`` or one side holds more than
    ``max_rows`` rows.
    """
    pairs = F.col("_ln") * F.col("_rn")
    heavy = (pairs > target) | (F.col("_ln") > max_rows) | (F.col("_rn") > max_rows)
    # Blocks of about ``target`` pairs, as square as the sides allow, with ``max_rows`` rows at most.
    blocks = F.greatest(F.ceil(pairs / target), F.lit(1))
    rows = F.round(F.sqrt(blocks * F.col("_ln") / F.greatest("_rn", F.lit(1)))).cast("bigint")
    rows = F.greatest(F.least(rows, F.col("_ln")), F.lit(1))
    columns = F.greatest(F.least(F.ceil(blocks / rows), F.col("_rn")), F.lit(1))
    hot = key_fan(keys, key).where(heavy).select(
        key,
        F.greatest(rows, F.ceil(F.col("_ln") / max_rows)).cast("int").alias("_ls_n"),
        F.greatest(columns, F.ceil(F.col("_rn") / max_rows)).cast("int").alias("_rs_n"),
    )
    # As an Arrow table, since collecting a limit runs the job again for every few partitions.
    found = hot.limit(BROADCAST_KEYS + 1).toArrow()
    if len(found) <= BROADCAST_KEYS:
        return F.broadcast(keys.sparkSession.createDataFrame(found)) if len(found) else None
    checkpoint_root(keys.sparkSession)
    return hot.checkpoint()


def _place(df: DataFrame, key: str, grid: DataFrame | None, own: str, own_n: str, copies: str, copies_n: str) -> DataFrame:
    if grid is None:
        return df.withColumn(own, F.lit(0)).withColumn(copies, F.lit(0))
    cols = [F.col(c) for c in df.columns]
    placed = df.join(grid, key, "left")
    n_own = F.coalesce(F.col(own_n), F.lit(1))
    n_copies = F.coalesce(F.col(copies_n), F.lit(1))
    return placed.select(
        *cols,
        F.pmod(F.xxhash64(*cols), n_own).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), n_copies - 1)).alias(copies),
    )


def grid_join_sides(
    left: DataFrame,
    right: DataFrame,
    key: str,
    target: int = DEFAULT_TARGET,
    keys: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Both sides with block columns added, and the columns to join on.

    Their keys are counted first, which reads both sides once more. ``keys`` may give them, as
    :func:`side_keys` does, from a cheaper source, such as a scan that reads nothing else. Save a side
    beforehand if it takes more than a scan.
    """
    grid = hot_key_grid(side_keys(left, right, key) if keys is None else keys, key, target)
    lhs = _place(left, key, grid, LEFT_BLOCK, "_ls_n", RIGHT_BLOCK, "_rs_n")
    rhs = _place(right, key, grid, RIGHT_BLOCK, "_rs_n", LEFT_BLOCK, "_ls_n")
    return lhs, rhs, [key, LEFT_BLOCK, RIGHT_BLOCK]


def split_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    skew: bool = True,
    target: int = DEFAULT_TARGET,
    keep: Sequence[str] | None = None,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Inner equi-join on ``key`` with hot keys split over a grid (when ``skew``)."""
    if not skew:
        joined = left.join(right, key)
    else:
        lhs, rhs, on = grid_join_sides(left, right, key, target, keys)
        joined = lhs.join(rhs, on).drop(LEFT_BLOCK, RIGHT_BLOCK)
    return joined.select(*keep) if keep else joined
