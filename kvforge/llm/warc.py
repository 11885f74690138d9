"""Web archives: WARC files with a gzip member for each record, written and read by many tasks.

A reader's task takes a range of bytes of a file. It looks for the start of a gzip member, tells
true starts from chance ones by decoding them, and reads every record that starts in its range,
the last one beyond the range's end. So one large archive keeps the whole cluster busy.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kvforge.session import checkpoint_root

# Payloads shorter than this are stored each time; a reference would take as much room.
LEAST_SHARED = 100
RANGE = 32 << 20

_MAGIC = b"\x1f\x8b\x08"
_BLOCK = 1 << 20
_BATCH = 8 << 20
_SAME = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORDS = pa.schema(
    [
        ("page_id", pa.int64()),
        ("url", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("payload_digest", pa.string()),
        ("payload_bytes", pa.int64()),
        ("payload", pa.binary()),
    ]
)


def mark_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """``(page_id, url, payload, payload_digest, refers_to)`` for each row of ``pages``.

    Of pages with equal payloads of ``least`` bytes or more, ``refers_to`` names the smallest
    ``page_id`` on all others; it is null elsewhere. A null ``html`` is an empty payload. Copies
    are found by digest, so only ids and digests meet, not the pages. These and the first page of each
    digest are saved, so that Spark can split the copies of a very frequent page over tasks.
    """
    checkpoint_root(pages.sparkSession)
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    large = rows.where(F.octet_length("payload") >= least).select("page_id", "payload_digest").distinct().checkpoint()
    first = large.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").checkpoint()
    revisits = (
        large.join(first.drop("n"), "payload_digest")
        .where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
        .select(F.col("page_id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to")
    )
    same = F.col("page_id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest"))
    return rows.join(revisits, same, "left").drop("_id", "_digest")


def _record(page: dict, date: str) -> bytes:
    """One record as a gzip member. A revisit keeps the response's header but not its payload."""
    name = lambda n: f"<urn:page:{'' if n is None else n}>"
    payload, first = page["payload"], page["refers_to"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if first is None else http
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if first is None else 'revisit'}",
        f"WARC-Record-ID: {name(page['page_id'])}",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{page['payload_digest']}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if page["url"] is not None:
        lines.append(f"WARC-Target-URI: {quote(page['url'], safe=''.join(map(chr, range(33, 127))))}")
    if first is not None:
        lines += [f"WARC-Refers-To: {name(first)}", f"WARC-Profile: {_SAME}"]
    return gzip.compress("\r\n".join([*lines, "", ""]).encode() + block + b"\r\n\r\n", mtime=0)


def write_archives(records: DataFrame, folder: str) -> None:
    """Write the rows of :func:`mark_revisits` to ``folder``, one ``.warc.gz`` file for each task.

    ``folder`` is a new folder on storage that all executors share, as a URI. A task writes under
    a hidden name and renames its file when it is whole, so a repeated task leaves one file.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        store, root = fs.FileSystem.from_uri(folder)
        hidden, name = f"{root}/_{task.taskAttemptId()}", f"{root}/part-{task.partitionId():05d}.warc.gz"
        n = 0
        with store.open_output_stream(hidden) as out:
            for batch in batches:
                for row in range(batch.num_rows):
                    out.write(_record(batch.slice(row, 1).to_pylist()[0], date))
                n += batch.num_rows
        if store.get_file_info(name).type == fs.FileType.File:
            store.delete_file(name)
        store.move(hidden, name)
        yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.int64())})

    records.mapInArrow(write, "n bigint").agg(F.sum("n")).collect()


def _member(file: pa.NativeFile, at: int) -> tuple[bytes, int] | None:
    """The WARC record in the gzip member at a position, and where the member ends; else None."""
    file.seek(at)
    inflate, parts = zlib.decompressobj(31), []
    while not inflate.eof:
        block = file.read(_BLOCK if parts else 1 << 16)
        try:
            parts.append(inflate.decompress(block))
        except zlib.error:
            return None
        if not block or not b"WARC/1.".startswith(parts[0][:7]):
            return None
    return b"".join(parts), file.tell() - len(inflate.unused_data)


def _records(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """The records that start from ``start`` on and before ``end``."""
    at = start
    while at < end:
        if found := _member(file, at):
            record, at = found
            yield record
            continue
        # No record here: on to the next place that looks like the start of one.
        at += 1
        while at < end:
            file.seek(at)
            block = file.read(min(_BLOCK, end - at) + len(_MAGIC) - 1)
            if (hit := block.find(_MAGIC)) >= 0:
                at += hit
                break
            at += max(len(block) - len(_MAGIC) + 1, 1)


def _parse(record: bytes) -> dict | None:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8", "replace").split("\r\n")[1:] if ": " in line)
    kind = fields.get("WARC-Type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    sizes = [line.split(b":")[1] for line in http.split(b"\r\n") if line.lower().startswith(b"content-length:")]
    number = lambda name: int(n) if (n := fields.get(name, "").rpartition(":")[2].strip(" <>")).isdigit() or n[1:].isdigit() else None
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": kind,
        "refers_to": number("WARC-Refers-To"),
        "payload_digest": fields.get("WARC-Payload-Digest", "").rpartition(":")[2] or None,
        "payload_bytes": int(sizes[0]) if sizes else len(payload),
        "payload": payload if kind == "response" else None,
    }


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE) -> DataFrame:
    """The responses and revisits in the ``.warc.gz`` files of a folder, one row for each record.

    A revisit has no payload of its own; its size and digest are those of the page it refers to.
    An empty folder gives an empty table.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "length").where("length > 0")
    ranges = files.select(
        "path", F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(range_bytes))).alias("start"), "length"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(place["path"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for record in _records(file, place["start"], min(place["start"] + range_bytes, place["length"])):
                        if row := _parse(record):
                            rows.append(row)
                            held += len(record)
                        if held > _BATCH:
                            yield pa.RecordBatch.from_pylist(rows, _RECORDS)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, _RECORDS)

    schema = "page_id bigint, url string, record_type string, refers_to bigint, payload_digest string, payload_bytes bigint, payload binary"
    return ranges.repartition(max(ranges.count(), 1)).mapInArrow(read, schema)
