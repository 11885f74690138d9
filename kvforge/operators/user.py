"""User map and reduce functions over keyed records.

Three ways to give a function:

* **Column functions** (preferred). The function receives the record's fields as Spark
  columns and returns column expressions. Spark compiles them into the plan, so they run
  in the JVM, and a reduce written as an aggregate expression gets partial aggregation.
* **Row functions**. Python receives a record's fields, or a key and all rows of its group.
  They accept any logic, at the price of a Python call for each record or group.
* **pandas functions**. The function receives Arrow-backed pandas batches on the
  executors. Reduces take the combiner form (an associative, commutative ``combine``) so
  each task folds its own rows first and a key's final group holds one partial per task,
  however large the key is.

``flat_reduce_groups`` hands a function the two tagged sides of key groups. Large groups
are split into blocks (see ``kvforge.operators.skew``), so the function must produce its
records from the block it sees, as a pairwise reduce such as a per-key product does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from kvforge.operators.skew import DEFAULT_TARGET, LEFT_BLOCK, RIGHT_BLOCK, grid_join_sides, key_fan, side_keys

# Records that a Python function's results are sent back in.
_RECORDS = 10_000


class Fields:
    """A record's fields as Spark columns: ``r.line`` or ``r["line"]``."""

    def __init__(self, names: Sequence[str]):
        self._names = list(names)

    def __getattr__(self, name: str) -> Column:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]

    def __getitem__(self, name: str) -> Column:
        if name not in self._names:
            raise KeyError(name)
        return F.col(name)


def _as_columns(out: Mapping[str, Column] | Sequence[Column]) -> list[Column]:
    if isinstance(out, Mapping):
        return [col.alias(name) for name, col in out.items()]
    return list(out)


def map_records(df: DataFrame, fn: Callable[[Fields], Mapping[str, Column]]) -> DataFrame:
    """One output record per input record; ``fn`` returns ``{name: column}``."""
    return df.select(*_as_columns(fn(Fields(df.columns))))


def flat_map_records(df: DataFrame, fn: Callable[[Fields], Column]) -> DataFrame:
    """Zero or more records per input record; ``fn`` returns an array of structs."""
    return df.select(F.inline(fn(Fields(df.columns))))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _run_rows(df: DataFrame, fn: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """``fn`` over the rows of each task, which are read and written in bounded batches."""
    out = to_arrow_schema(T.StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = iter(fn(_rows(batches)))
        while some := list(islice(records, _RECORDS)):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), out)]
            yield pa.RecordBatch.from_arrays(columns, schema=out)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, fn: Callable[..., tuple], schema: str) -> DataFrame:
    """One output record per input record; Python's ``fn(*fields)`` returns its fields."""
    return _run_rows(df, lambda rows: (fn(*row) for row in rows), schema)


def flat_map_rows(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str) -> DataFrame:
    """Zero or more records per input record; Python's ``fn(*fields)`` returns or yields them."""
    return _run_rows(df, lambda rows: (record for row in rows for record in fn(*row)), schema)


def reduce_whole_groups(
    df: DataFrame,
    key: str,
    fn: Callable[[object, Iterator[tuple]], Iterable[tuple]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Zero or more records per key from Python's ``fn(key, rows)``, which sees the whole group.

    ``rows`` gives the other fields of each of the key's rows, in the order of ``order_by``. They
    are read as ``fn`` asks for them, from sorted data that Spark spills to disk, so a group may
    be larger than memory; but one task reads all of it. Null is a key like any other. A
    floating-point key is refused, since NaN equals no key.
    """
    if isinstance(df.schema[key].dataType, (T.DoubleType, T.FloatType)):
        raise ValueError(f"{key} is a floating-point column and can't be a key")

    def reduce(rows: Iterator[tuple]) -> Iterator[tuple]:
        for value, group in groupby(rows, itemgetter(0)):
            yield from fn(value, (row[1:] for row in group))

    rows = df.select(key, *[c for c in df.columns if c != key])
    return _run_rows(rows.repartition(key).sortWithinPartitions(key, *order_by), reduce, schema)


def reduce_groups(
    df: DataFrame,
    key: str,
    reduce: Callable[[Fields], Mapping[str, Column]],
) -> DataFrame:
    """One record per key group; ``reduce`` returns aggregate expressions ``{name: agg}``."""
    return df.groupBy(key).agg(*_as_columns(reduce(Fields(df.columns))))


def reduce_groups_pandas(
    df: DataFrame,
    key: str,
    value: str,
    combine: Callable,
    value_type: T.DataType,
    out_key: str = "key",
    out_value: str = "value",
) -> DataFrame:
    """One record per key: ``combine`` folded over the key's values.

    ``combine`` takes a pandas Series and returns one value of the same kind; it must be
    associative and commutative (sum, min, max, ...), because each task first folds its own
    rows (the combiner step) and the final fold sees one partial per task.
    """
    key_field = df.schema[key]
    schema = T.StructType(
        [T.StructField(out_key, key_field.dataType), T.StructField(out_value, value_type)]
    )

    def fold(pdf):
        grouped = pdf.groupby(out_key, sort=False, dropna=False)[out_value]
        return grouped.agg(combine).reset_index()

    def combine_task(batches: Iterator):
        import pandas as pd

        partials = [fold(batch) for batch in batches if len(batch)]
        if partials:
            yield fold(pd.concat(partials, ignore_index=True))

    renamed = df.select(F.col(key).alias(out_key), F.col(value).alias(out_value))
    partial = renamed.mapInPandas(combine_task, schema)
    return partial.groupBy(out_key).applyInPandas(fold, schema)


def flat_reduce_groups(
    tagged: DataFrame,
    key: str,
    fn: Callable,
    schema: T.StructType | str,
    tag: str = "tag",
    left_tag: int = 0,
    right_tag: int = 1,
    split: bool = True,
    rows_per_call: int = 1 << 18,
    target: int = DEFAULT_TARGET,
) -> DataFrame:
    """Zero or more records per key group from ``fn(left_rows, right_rows)``.

    The arguments are pandas frames with rows of ``left_tag`` and of ``right_tag``
    (without the tag column, with the key column); rows of other tags are ignored. One call
    receives the rows of several whole keys, or one block of a large key, and must emit
    each key's records from that key's rows, as a pairwise reduce such as a per-key product
    does. Keys are hashed into buckets of about ``rows_per_call`` rows and ``target`` pairs at most,
    so the number of Python calls follows the data size, not the number of keys. With ``split`` a large key
    is handed over in blocks, each pairing a slice of its left rows with a slice of its
    right rows, and every left/right pair lands in exactly one block; ``target`` is the
    number of pairs above which a key is split.
    """
    # Fresh column ids per side, so the two sides of one input can be co-grouped.
    left = tagged.where(F.col(tag) == left_tag).select(*[F.col(c).alias(c) for c in tagged.columns if c != tag])
    right = tagged.where(F.col(tag) == right_tag).select(*[F.col(c).alias(c) for c in tagged.columns if c != tag])
    if split:
        lhs, rhs, _ = grid_join_sides(left, right, key, target=target)
    else:
        lhs = left.withColumn(LEFT_BLOCK, F.lit(0)).withColumn(RIGHT_BLOCK, F.lit(0))
        rhs = right.withColumn(LEFT_BLOCK, F.lit(0)).withColumn(RIGHT_BLOCK, F.lit(0))
    spark = tagged.sparkSession
    # In doubles: a pair count may pass 64 bits.
    both = F.sum(F.col("_ln").cast("double") * F.col("_rn"))
    rows, pairs = key_fan(side_keys(left, right, key), key).agg(F.coalesce(F.sum(F.col("_ln") + F.col("_rn")), F.lit(0)), F.coalesce(both, F.lit(0.0))).first()
    buckets = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // rows_per_call), int(pairs // target))
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).alias("_bucket")
    lhs = lhs.withColumn("_bucket", bucket)
    rhs = rhs.withColumn("_bucket", bucket)
    on = ["_bucket", LEFT_BLOCK, RIGHT_BLOCK]
    helper = ["_bucket", LEFT_BLOCK, RIGHT_BLOCK]

    def run(left_rows, right_rows):
        return fn(left_rows.drop(columns=helper), right_rows.drop(columns=helper))

    return lhs.groupBy(*on).cogroup(rhs.groupBy(*on)).applyInPandas(run, schema)
