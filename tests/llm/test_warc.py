import glob
import gzip
import hashlib
import os
import random

import pytest

from kvforge.llm.warc import mark_revisits, read_archives, write_archives


@pytest.fixture()
def pages():
    draw = random.Random(3)
    noise = ["".join(map(chr, draw.choices(range(32, 3000), k=size))) for size in (0, 99, 300, 40_000, 400_000)]
    page = "<p>" + "same " * 40
    texts = [page, *noise, None, page, "é" * 50, "é" * 50, "short", "short", page]
    return [(n * 3, f"https://x.org/{n} ö\r\n", t) for n, t in enumerate(texts)] + [(None, None, "<p>no id")]


@pytest.mark.parametrize("size", [64, 5000, 1 << 20])
def test_round_trip_in_ranges_of_any_size(spark, tmp_dir, pages, size):
    folder = f"file://{tmp_dir}/archives"
    write_archives(mark_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string").repartition(3)), folder)
    got = read_archives(spark, folder, size).collect()
    assert len(got) == len(pages)
    first = {}
    for n, _, html in pages:
        data = (html or "").encode()
        if len(data) >= 100:
            first.setdefault(data, n)
    by_id = {r.page_id: r for r in got}
    for n, _, html in pages:
        data, r = (html or "").encode(), by_id[n]
        refers = first[data] if first.get(data, n) != n else None
        assert (r.payload_bytes, r.payload_digest, r.refers_to) == (len(data), hashlib.sha256(data).hexdigest(), refers)
        assert r.record_type == ("response" if refers is None else "revisit")
        assert r.payload == (data if refers is None else None)


def test_files_are_gzip_members_that_any_reader_opens(spark, tmp_dir, pages):
    folder = f"file://{tmp_dir}/archives"
    write_archives(mark_revisits(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1)), folder)
    files = glob.glob(f"{tmp_dir}/archives/*")
    assert files and all(f.endswith(".warc.gz") for f in files)
    text = b"".join(gzip.open(f).read() for f in files)
    assert text.count(b"\r\nWARC-Record-ID: ") == len(pages)


def test_chance_magic_bytes_are_no_records(spark, tmp_dir):
    member = gzip.compress(b"not an archive")
    os.makedirs(f"{tmp_dir}/a")
    with open(f"{tmp_dir}/a/x.warc.gz", "wb") as out:
        out.write(b"\x1f\x8b\x08junk" + member + b"\x1f\x8b")
    assert read_archives(spark, f"file://{tmp_dir}/a", 7).count() == 0


def test_empty_table(spark, tmp_dir):
    folder = f"file://{tmp_dir}/none"
    write_archives(mark_revisits(spark.createDataFrame([], "page_id bigint, url string, html string")), folder)
    assert read_archives(spark, folder).count() == 0
