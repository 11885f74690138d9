"""Matrices as a named Spark format: coordinate text that Spark loads and saves by name.

    register_coo_format(spark)
    m.write.format("coo").mode("append").save(folder)
    spark.read.format("coo").load(folder)

A folder holds text files with one line ``row,column,value`` per entry. Reading is as strict as
:func:`kvforge.sources.coo.read_coo`, and checks every line whatever columns are asked for.

A write collects its files in a hidden folder and shows them all by renaming it once, so readers see the
whole write or nothing, provided that the storage renames folders in one step (shared disks and HDFS do;
most object stores don't). Each write adds to the folder. Replacing earlier entries is refused: save to
a new folder instead.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

NAME = "coo"
SCHEMA = "i bigint, j bigint, v double"
ARROW_SCHEMA = pa.schema([("i", pa.int64()), ("j", pa.int64()), ("v", pa.float64())])

# Bytes of a file that one task reads, and that it holds at a time.
SPLIT = 128 << 20
BLOCK = 4 << 20

# Characters up to U+0020 around a field don't count; fields after the third are ignored.
_EDGE = r"[\x00-\x20]*"
_INTEGER = r"[+-]?[0-9]+"
_DOUBLE = r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)"
LINE = rf"(?s)\A{_EDGE}(?P<i>{_INTEGER}){_EDGE},{_EDGE}(?P<j>{_INTEGER}){_EDGE},{_EDGE}(?P<v>{_DOUBLE}){_EDGE}(?:,.*)?\z"


def register_coo_format(spark: SparkSession) -> None:
    """Make the format ``coo`` known to a session."""
    spark.dataSource.register(CooFormat)


def parse_lines(lines: list[bytes]) -> pa.RecordBatch:
    """The entries of lines; the first malformed one raises a ``ValueError``."""
    found = pc.extract_regex(pa.array(lines, pa.binary()), LINE)
    if found.null_count:
        bad = lines[pc.index(pc.is_null(found), True).as_py()]
        raise ValueError(f"malformed matrix line: {bad.decode('utf-8', 'replace')}")
    i, j, v = (pc.struct_field(found, name).cast(pa.string()) for name in "ijv")
    try:
        i, j = (pc.utf8_ltrim(x, "+").cast(pa.int64()) for x in (i, j))
    except pa.ArrowInvalid as error:
        raise ValueError(f"malformed matrix line: an index exceeds 64 bits ({error})") from error
    # Python reads 1e999 as infinite, as Spark does; Arrow refuses it.
    return pa.record_batch([i, j, pa.array(np.array(v.to_pylist(), dtype="float64"))], schema=ARROW_SCHEMA)


def format_lines(batch: pa.RecordBatch) -> bytes:
    """Entries as text; every value reads back as the same double."""
    for name in ARROW_SCHEMA.names:
        if batch.column(name).null_count:
            raise ValueError(f"a matrix entry has no {name}")
    v = batch.column("v")
    text = pc.if_else(pc.is_nan(v), "NaN", v.cast(pa.string()))
    text = pc.if_else(pc.is_inf(v), pc.if_else(pc.greater(v, 0.0), "Infinity", "-Infinity"), text)
    lines = pc.binary_join_element_wise(batch.column("i").cast(pa.string()), batch.column("j").cast(pa.string()), text, ",")
    return "".join(line + "\n" for line in lines.to_pylist()).encode()


@dataclass
class Part(InputPartition):
    """The lines of a file that start from one byte up to another."""

    path: str
    start: int
    end: int


def _line_start(file: pa.NativeFile, at: int, size: int) -> int:
    """The first start of a line at a byte or after it. Lines end at LF, CR or CRLF."""
    if at <= 0 or at >= size:
        return min(max(at, 0), size)
    file.seek(at - 1)
    place, block = at - 1, file.read(BLOCK)
    while block:
        breaks = [k for k in (block.find(b"\n"), block.find(b"\r")) if k >= 0]
        if breaks:
            after = min(breaks) + 1
            if block[after - 1 : after] == b"\r":
                file.seek(place + after)
                after += file.read(1) == b"\n"
            return place + after
        place, block = place + len(block), file.read(BLOCK)
    return size


class CooReader(DataSourceReader):
    def __init__(self, folder: str, split: int) -> None:
        self.folder, self.split = folder, split

    def partitions(self) -> list[Part]:
        store, root = fs.FileSystem.from_uri(self.folder)
        here = store.get_file_info(root)
        if here.type == fs.FileType.NotFound:
            raise FileNotFoundError(f"no matrix at {self.folder}")
        found = [here] if here.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        files = [f for f in found if f.is_file and not any(p[:1] in ("_", ".") for p in f.path[len(root) :].split("/"))]
        parts = [Part(f.path, k, min(k + self.split, f.size)) for f in files for k in range(0, f.size, self.split)]
        return parts or [Part("", 0, 0)]

    def read(self, part: Part) -> Iterator[pa.RecordBatch]:
        if not part.path:
            return
        store, _ = fs.FileSystem.from_uri(self.folder)
        with store.open_input_file(part.path) as file:
            size = file.size()
            at, end = _line_start(file, part.start, size), _line_start(file, part.end, size)
            while at < end:
                # Whole lines of about a block.
                upto = min(_line_start(file, at + BLOCK, size), end)
                file.seek(at)
                yield parse_lines(file.read(upto - at).splitlines())
                at = upto


@dataclass
class Written(WriterCommitMessage):
    """The name of a file that a task has finished."""

    name: str


class CooWriter(DataSourceArrowWriter):
    def __init__(self, folder: str) -> None:
        self.folder, self.id = folder, uuid.uuid4().hex
        # Made once, so that a task that outlives a failed write can't bring the folder back.
        store, tasks, _, _ = self._places()
        store.create_dir(tasks, recursive=True)

    def _places(self) -> tuple[fs.FileSystem, str, str, str]:
        """The storage, and the folders of tasks, of finished files and of the shown ones."""
        store, root = fs.FileSystem.from_uri(self.folder)
        return store, f"{root}/_tasks-{self.id}", f"{root}/_ready-{self.id}", f"{root}/entries-{self.id}"

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, tasks, _, _ = self._places()
        # A part that is tried again gets a file of its own; only finished ones are shown.
        name = f"part-{uuid.uuid4().hex}.txt"
        with store.open_output_stream(f"{tasks}/{name}") as out:
            for batch in iterator:
                out.write(format_lines(batch))
        return Written(name)

    def commit(self, messages: list[Written | None]) -> None:
        store, tasks, ready, shown = self._places()
        store.create_dir(ready, recursive=True)
        for message in messages:
            if message:
                store.move(f"{tasks}/{message.name}", f"{ready}/{message.name}")
        store.move(ready, shown)
        self._clear(store, tasks)

    def abort(self, messages: list[Written | None]) -> None:
        store, tasks, ready, _ = self._places()
        self._clear(store, tasks)
        self._clear(store, ready)

    @staticmethod
    def _clear(store: fs.FileSystem, folder: str) -> None:
        """Remove a hidden folder that this write has made."""
        if store.get_file_info(folder).type == fs.FileType.Directory:
            store.delete_dir(folder)


class CooFormat(DataSource):
    """The format ``coo``. The option ``splitBytes`` sets how much of a file one task reads."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> str:
        return SCHEMA

    def _folder(self) -> str:
        if "path" not in self.options:
            raise ValueError("the coo format needs a folder")
        return self.options["path"].rstrip("/")

    def reader(self, schema) -> CooReader:
        return CooReader(self._folder(), int(self.options.get("splitBytes", SPLIT)))

    def writer(self, schema, overwrite: bool) -> CooWriter:
        if overwrite:
            raise ValueError("the coo format adds to a folder; save to a new one to replace a matrix")
        if sorted(schema.names) != sorted(ARROW_SCHEMA.names):
            raise ValueError(f"a matrix has the columns i, j and v, not {', '.join(schema.names)}")
        return CooWriter(self._folder())
