"""A matrix product kept up to date while the lines of both factors arrive.

A batch of new entries dA and dB changes the product by ``dA x (B + dB) + A x dB``, where A and B are the
entries of earlier batches. Each batch saves its entries, then the changes of the cells that they touch;
a cell's value is the sum of its changes. So a batch costs what its own entries meet, not a new product.
Every ``fold_every``-th batch also writes all cells anew, and readers skip what came before it.

Every batch writes folders of its own number and reads those of lower numbers only. A batch that is run
again after a failure therefore replaces its first attempt, and no line counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kvforge.operators.matrix import partial_products, sum_by_cell
from kvforge.session import broadcast_if_small
from kvforge.sources.coo import coo_entries

ENTRIES = "is_left boolean, i bigint, j bigint, v double, batch_id int"
CHANGES = "i bigint, j bigint, v double, batch_id int, whole boolean"
# New entries of one side that are sent to all tasks, so that the saved ones need no shuffle.
BROADCAST_ENTRIES = 100_000


def _saved(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("basePath", folder).parquet(folder)


def _products(left: DataFrame, right: DataFrame, new: DataFrame) -> DataFrame:
    """Partial products where ``new`` is one of the sides; a large one is joined with hot keys split."""
    small = broadcast_if_small(new, BROADCAST_ENTRIES)
    if small is new:
        return partial_products(left, right)
    return partial_products(small if left is new else left, small if right is new else right, skew=False)


def _cells(changes: DataFrame) -> DataFrame:
    # One row at most, from the folder names.
    newest = changes.where("whole").agg(F.max("batch_id")).first()[0]
    if newest is not None:
        changes = changes.where((F.col("batch_id") > newest) | ((F.col("batch_id") == newest) & F.col("whole")))
    return sum_by_cell(changes.select("i", "j", "v"))


def read_product(spark: SparkSession, table: str) -> DataFrame:
    """``(i, j, v)``: the product of all lines read so far. Cells that became zero stay."""
    return _cells(_saved(spark, f"{table}/changes", CHANGES))


def update_product(lines: DataFrame, batch_id: int, table: str, left: str, right: str, fold_every: int = 50) -> None:
    """Add a batch of lines ``(matrix, line)`` to the product in the folder ``table``.

    Lines of other matrices are ignored. A malformed line of either factor fails the batch before it
    has changed anything.
    """
    spark = lines.sparkSession
    ours = lines.where(F.col("matrix").isin(left, right))
    parsed = coo_entries(ours, source="factor", keep=("matrix",))
    entries = parsed.select((F.col("matrix") == left).alias("is_left"), "i", "j", "v")
    entries.write.mode("overwrite").parquet(f"{table}/entries/batch_id={batch_id}")

    saved = _saved(spark, f"{table}/entries", ENTRIES).where(F.col("batch_id") <= batch_id)
    a, b = saved.where("is_left"), saved.where("not is_left")
    new_a, new_b = a.where(F.col("batch_id") == batch_id), b.where(F.col("batch_id") == batch_id)
    met = _products(new_a, b, new_a).unionByName(_products(a.where(F.col("batch_id") < batch_id), new_b, new_b))
    changes, whole = sum_by_cell(met), batch_id > 0 and batch_id % fold_every == 0
    if whole:
        before = _cells(_saved(spark, f"{table}/changes", CHANGES).where(F.col("batch_id") < batch_id))
        changes = sum_by_cell(before.unionByName(changes))
    changes.write.mode("overwrite").parquet(f"{table}/changes/batch_id={batch_id}/whole={str(whole).lower()}")


def start_product(
    lines: DataFrame, table: str, checkpoint: str, left: str, right: str, fold_every: int = 50
) -> StreamingQuery:
    """Keep the product ``left x right`` in the folder ``table`` up to date with a stream of lines
    ``(matrix, line)``, until all available ones are read; see :func:`read_product`."""

    def update(batch: DataFrame, batch_id: int) -> None:
        update_product(batch, batch_id, table, left, right, fold_every)

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(update)
    return writer.trigger(availableNow=True).start()
