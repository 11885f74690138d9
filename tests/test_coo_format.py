"""The named matrix format against the strict text reader, and its writes when tasks fail."""

import math
import os
import struct

import pytest

from kvforge.queries import matrix as mq
from kvforge.sources.coo import read_coo
from kvforge.sources.coo_format import register_coo_format
from reference_rows import same_rows

SCHEMA = "i bigint, j bigint, v double"


@pytest.fixture(scope="module")
def coo(spark):
    register_coo_format(spark)
    return spark


def bits(rows):
    return sorted((r.i, r.j, struct.pack(">d", r.v) if r.v == r.v else b"nan") for r in rows)


def save(m, folder):
    m.write.format("coo").mode("append").save(folder)


def test_values_read_back_as_the_same_doubles(coo, tmp_dir):
    values = [0.1, -0.0, 0.0, 1e300, 5e-324, 1 / 3, math.inf, -math.inf, math.nan, 1e7, -2.5, 123456789.123]
    m = coo.createDataFrame([(k - 5, 2**63 - 1 - k, v) for k, v in enumerate(values)] + [(1, 1, 0.5)] * 2, SCHEMA).repartition(3)
    save(m, tmp_dir)
    assert bits(coo.read.format("coo").load(tmp_dir).collect()) == bits(m.collect())
    # A second write adds its entries; the text reader finds them all.
    save(m, tmp_dir)
    assert coo.read.format("coo").load(tmp_dir).count() == read_coo(coo, tmp_dir).count() == 2 * len(values) + 4


@pytest.mark.parametrize("split", [1, 2, 7, 1000])
def test_every_split_reads_each_line_once(coo, tmp_dir, split):
    text = b"1,2,3\r\n +4 ,\t5,.5,rest,,\r-6,007,1e999\n8,9,5.,\n\x00" + b"10,11,-Infinity"
    with open(f"{tmp_dir}/m.txt", "wb") as out:
        out.write(text)
    with open(f"{tmp_dir}/_hidden", "wb") as out:
        out.write(b"not a line")
    found = coo.read.format("coo").option("splitBytes", split).load(tmp_dir)
    assert bits(found.collect()) == bits(read_coo(coo, tmp_dir).collect()) and found.count() == 5


@pytest.mark.parametrize("line", ["", "1,2", "1,2,,", "1.0,2,3", "1,2,3d", "9223372036854775808,1,1", "1,2,inf", "x"])
def test_malformed_lines_fail_whatever_is_read(coo, tmp_dir, line):
    with open(f"{tmp_dir}/m.txt", "w") as out:
        out.write(f"1,2,3\n{line}\n")
    with pytest.raises(Exception, match="malformed matrix line"):
        coo.read.format("coo").load(tmp_dir).select("i").collect()
    with pytest.raises(Exception, match="malformed matrix line"):
        coo.read.format("coo").load(tmp_dir).count()


def test_failed_writes_leave_nothing(coo, tmp_dir):
    save(coo.createDataFrame([(1, 1, 1.0)], SCHEMA), tmp_dir)
    before = sorted(os.listdir(tmp_dir))
    for bad in [(None, 1, 1.0), (1, None, 1.0), (1, 1, None)]:
        with pytest.raises(Exception, match="a matrix entry has no"):
            save(coo.createDataFrame([(2, 2, 2.0)] * 20 + [bad], SCHEMA).repartition(4), tmp_dir)
    with pytest.raises(Exception, match="save to a new one"):
        coo.createDataFrame([(2, 2, 2.0)], SCHEMA).write.format("coo").mode("overwrite").save(tmp_dir)
    assert sorted(os.listdir(tmp_dir)) == before
    assert [tuple(r) for r in coo.read.format("coo").load(tmp_dir).collect()] == [(1, 1, 1.0)]


def test_empty_matrices(coo, tmp_dir):
    save(coo.createDataFrame([], SCHEMA), f"{tmp_dir}/m")
    assert coo.read.format("coo").load(f"{tmp_dir}/m").collect() == []
    with pytest.raises(Exception, match="no matrix at"):
        coo.read.format("coo").load(f"{tmp_dir}/none").collect()


def test_saved_product_equals_reference_sql(coo, small):
    assert same_rows(mq.coo_text_format_query(coo, small), mq.MATRIX_PRODUCT_SQL, small)[0]
