"""Lines of files on storage: small files, large ones, compressed ones and any bytes."""

import gzip
from collections import Counter

from pyspark.sql import functions as F

from kvforge.sources import text
from kvforge.sources.text import read_lines

# Made up for these tests, with bytes that are no UTF-8 and a byte order mark.
FILES = {
    "breaks.txt": b"a\r\nb\rc\n\nd\n\r",
    "latin.csv": b"caf\xe9\x85x\n\xff",
    "mark.TXT": b"\xef\xbb\xbfpear,fig\n\xef\xbb\xbf",
    "only-mark.txt": b"\xef\xbb\xbf",
    "accents.tsv": "É é\n".encode(),
    "empty.txt": b"",
    "sub/no-ending": b"deep\n",
    "_hidden.txt": b"hidden",
    "packed.txt.gz": gzip.compress(b"packed\nlines"),
    "large.txt": b"0123456789\n" * 30,
}


def bytes_of(lines, column):
    return Counter(bytes(r[0]) for r in lines.select(F.col(column).cast("binary")).collect())


def test_lines_equal_those_of_the_text_source(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(text, "WHOLE_FILE_BYTES", 100)
    for name, body in FILES.items():
        for folder in ("all", f"only-{name.replace('/', '-')}"):
            path = tmp_path / folder / name
            path.parent.mkdir(parents=True, exist_ok=True)
            path.write_bytes(body)
    for folder in sorted(tmp_path.iterdir()):
        want = bytes_of(spark.read.option("recursiveFileLookup", "true").text(str(folder)), "value")
        assert bytes_of(read_lines(spark, str(folder)), "line") == want, folder.name


def test_many_small_files_share_few_tasks(spark, tmp_path):
    for n in range(600):
        (tmp_path / f"{n}.txt").write_text(f"{n}\n")
    lines = read_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() <= 3 * spark.sparkContext.defaultParallelism
    assert sorted(int(r.line) for r in lines.collect()) == list(range(600))
