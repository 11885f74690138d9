"""A keyed map/reduce job built from DataFrames.

    job = (KeyedJob(spark)
           .lines("/data/in/a", "/data/in/b")                 # several inputs, one dataset
           .map(lambda r: {"key": F.length(r.line), "value": F.lit(1)})
           .reduce(lambda r: {"value": F.sum(r.value)}))
    job.frame()                                             # (key, value), lazily
    job.write("/data/out")                                  # key <tab> value text

Inputs may each carry their own map (for instance to tag their origin); their mapped
records are concatenated before the reduce. With column functions the whole job is one Spark
plan with partial aggregation before the shuffle. With a ``schema`` for their results, maps and
reduces are plain Python functions instead:

    job.map(lambda line: (line[:1], len(line)), "key string, value bigint")
    job.reduce(lambda key, rows: [(key, max(n for n, in rows))], "key string, value bigint")
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from kvforge.operators.user import Fields, map_records, map_rows, reduce_groups, reduce_whole_groups
from kvforge.sources.sinks import write_key_values
from kvforge.sources.text import read_lines

MapFn = Callable[[Fields], Mapping[str, Column]]


def _mapper(fn: Callable | None, schema: str | None) -> Callable[[DataFrame], DataFrame] | None:
    if fn is None:
        return None
    return partial(map_rows, fn=fn, schema=schema) if schema else partial(map_records, fn=fn)


class KeyedJob:
    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._inputs: list[tuple[DataFrame, Callable[[DataFrame], DataFrame] | None]] = []
        self._map: Callable[[DataFrame], DataFrame] | None = None
        self._reduce: Callable[[DataFrame], DataFrame] | None = None

    def lines(self, *folders: str, map: Callable | None = None, schema: str | None = None) -> KeyedJob:
        """Add text folders read as one input of ``line`` rows."""
        return self.input(read_lines(self._spark, list(folders)), map, schema)

    def input(self, df: DataFrame, map: Callable | None = None, schema: str | None = None) -> KeyedJob:
        """Add a DataFrame input, optionally with a map of its own."""
        self._inputs.append((df, _mapper(map, schema)))
        return self

    def map(self, fn: Callable, schema: str | None = None) -> KeyedJob:
        """The map for inputs without their own; it returns ``{"key": ..., "value": ...}``.

        With a ``schema``, which must name a ``key``, it is Python's ``fn(*fields)`` and returns the
        fields of one record.
        """
        self._map = _mapper(fn, schema)
        return self

    def reduce(self, fn: Callable, schema: str | None = None, order_by: Sequence[str] = ()) -> KeyedJob:
        """Per-key aggregate expressions, such as ``{"value": F.sum(r.value)}``.

        With a ``schema`` it is Python's ``fn(key, rows)``, which sees all other fields of a key's
        records in the order of ``order_by`` and returns or yields records.
        """
        if schema:
            self._reduce = lambda records: reduce_whole_groups(records, "key", fn, schema, order_by)
        else:
            self._reduce = lambda records: reduce_groups(records, "key", fn)
        return self

    def frame(self) -> DataFrame:
        if not self._inputs:
            raise ValueError("a keyed job needs at least one input")
        mapped = []
        for df, own in self._inputs:
            mapper = own or self._map
            mapped.append(mapper(df) if mapper else df)
        records = mapped[0]
        for part in mapped[1:]:
            records = records.unionByName(part)
        return self._reduce(records) if self._reduce else records

    def write(self, path: str, mode: str = "errorifexists", ordered: bool = False, format: str = "key-value") -> str:
        """Write the result to ``path``: lines ``key <tab> value``, or any ``format`` that Spark writes.

        ``ordered`` sorts the lines by key across the part files; other formats keep no order.
        """
        if format == "key-value":
            return write_key_values(self.frame(), path, mode=mode, ordered=ordered)
        if ordered:
            raise ValueError(f"{format} output has no order")
        self.frame().write.format(format).mode(mode).save(path)
        return path
