"""Streams over small invented arrivals: silent folders and a product kept up to date."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from kvforge.streaming.products import read_product, start_product, update_product

HOUR, MICRO = timedelta(hours=1), timedelta(microseconds=1)


def arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def product(lines):
    entries = [(name, *(float(x) for x in line.split(","))) for name, line in lines if name in "ab"]
    cells = Counter()
    for name, i, k, x in entries:
        for other, k2, j, y in entries:
            if (name, other) == ("a", "b") and k == k2:
                cells[i, j] += x * y
    return dict(cells)


def drawn_lines(count):
    draw = random.Random(4)
    return [(draw.choice("aabbc"), f"{draw.randrange(6)},{draw.randrange(4)},{draw.randrange(-3, 4) / 4}") for _ in range(count)]


def test_product_equals_a_new_one_after_every_batch(spark, tmp_dir):
    lines = drawn_lines(120)
    table = f"{tmp_dir}/product"
    for n in range(6):
        batch = spark.createDataFrame(lines[n * 20 : n * 20 + 20], "matrix string, line string")
        # A batch that is run again counts once, also when it writes all cells anew.
        for _ in range(2 if n in (2, 3) else 1):
            update_product(batch, n, table, "a", "b", fold_every=2)
        cells = read_product(spark, table).collect()
        assert {(r.i, r.j): r.v for r in cells} == product(lines[: n * 20 + 20]) and len(cells) == len(set((r.i, r.j) for r in cells))
    assert 0.0 in {r.v for r in cells}


def test_large_batches_join_by_shuffle(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr("kvforge.streaming.products.BROADCAST_ENTRIES", 3)
    lines = drawn_lines(60)
    for n in range(2):
        update_product(spark.createDataFrame(lines[n * 30 : n * 30 + 30], "matrix string, line string"), n, tmp_dir, "a", "b")
    assert {(r.i, r.j): r.v for r in read_product(spark, tmp_dir).collect()} == product(lines)


def test_malformed_line_stops_the_stream_and_changes_nothing(spark, tmp_dir):
    schema = "matrix string, line string"

    def run():
        arriving = spark.readStream.schema(schema).parquet(f"{tmp_dir}/in")
        start_product(arriving, f"{tmp_dir}/product", f"{tmp_dir}/state", "a", "b").awaitTermination()

    arrive(spark, [("a", "1,2,3"), ("b", "2,5,2"), ("c", "not a line")], schema, f"{tmp_dir}/in")
    run()
    arrive(spark, [("a", "7,2,1"), ("b", "2,x,1")], schema, f"{tmp_dir}/in")
    with pytest.raises(Exception, match="malformed factor line"):
        run()
    assert [tuple(r) for r in read_product(spark, f"{tmp_dir}/product").collect()] == [(1, 5, 6.0)]
