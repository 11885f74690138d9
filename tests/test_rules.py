"""Edge cases of the text, number and matrix rules, on small rows built here."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kvforge.functions import double_text, file_lines, has_tokens, line_tokens, word_of
from kvforge.operators import matrix as mx
from kvforge.sources.coo import classify_lines, coo_entries, read_cells
from kvforge.sources.sinks import cell_lines, write_cells


def one_column(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


@pytest.mark.parametrize(
    "line, words",
    [
        ("a,b,,", ["A", "B"]),
        (",a", ["", "A"]),
        ("a,,b", ["A", "", "B"]),
        ("", [""]),
        (",,,", []),
        ("a, ", ["A", ""]),
        ("a b", ["A B"]),
        ('"a,b"', ['"A', 'B"']),
        (" Bus ,\tbus\t", ["BUS", "BUS"]),
        (" a", [" A"]),
        ("straße", ["STRASSE"]),
        ("ﬁne,ıi,ς", ["FINE", "II", "Σ"]),
        ("　x​", ["　X​"]),
        ("é,é", ["É", "É"]),
        ("a;b", ["A;B"]),
    ],
)
def test_fields_and_words(spark, line, words):
    df = one_column(spark, [line])
    got = df.select(F.transform(line_tokens(F.col("s")), word_of).alias("w")).first()["w"]
    assert got == words


def test_lines_of_text(spark):
    texts = ["a\r\nb\rc\n\nd", "x\n", "", "\n", "p\r\r\n", None, "q\r"]
    df = one_column(spark, texts)
    got = [r["l"] for r in df.select(file_lines(F.col("s")).alias("l")).collect()]
    assert got == [["a", "b", "c", "", "d"], ["x"], [], [""], ["p", ""], None, ["q"]]


def test_texts_are_cut_at_one_character(spark):
    """Cutting at a pattern takes several times as long."""
    lines = one_column(spark, ["a"]).select(file_lines(F.col("s")))
    assert ", \n, -1)" in lines._jdf.queryExecution().analyzed().toString()


def test_has_tokens_agrees_with_tokenizing(spark):
    texts = ["", "\n", ",", ",\n,,", ",\r\n", "\n\n", ",,\n", "a", " ", ",a", "\r", ",\r,\n", None]
    df = one_column(spark, texts)
    rows = df.select(
        has_tokens(F.col("s")).alias("has"),
        F.size(F.flatten(F.transform(file_lines(F.col("s")), line_tokens))).alias("n"),
    ).collect()
    assert [r["has"] for r in rows[:-1]] == [r["n"] > 0 for r in rows[:-1]]
    assert [r["has"] for r in rows] == [False, True, False, False, False, True, False, True, True, True, True, False, None]


def test_double_text(spark):
    values = [7.0, 1e7, 1e-4, 0.001, 123456.75, -0.0, 0.0, float("nan"), float("-inf"), 2.5, 9999999.75]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    got = [r[0] for r in df.select(double_text(F.col("v"))).collect()]
    assert got == ["7.0", "1.0E7", "1.0E-4", "0.001", "123456.75", "0.0", "0.0", "NaN", "-Infinity", "2.5", "9999999.75"]


@pytest.mark.parametrize(
    "line, reason, entry",
    [
        ("0,0,1.0,x", None, (0, 0, 1.0)),
        ("+1,-1,1e3", None, (1, -1, 1000.0)),
        ("0,0, 2.5", None, (0, 0, 2.5)),
        ("0, 1,2.0", None, (0, 1, 2.0)),
        ("2147483648,0,1.0", None, (2147483648, 0, 1.0)),
        ("0,0,-Infinity", None, (0, 0, float("-inf"))),
        ("0,0,2.50,", None, (0, 0, 2.5)),
        ("0,0", "fields", None),
        ("1,2,", "fields", None),
        ("1,,", "fields", None),
        (",,,", "fields", None),
        ("1,2, ", "value", None),
        ("1,,5", "column", None),
        ("", "fields", None),
        ("   ", "fields", None),
        ("0;0;1.0", "fields", None),
        ("0,,1.0", "column", None),
        ("1.5,0,1.0", "row", None),
        ("i,j,v", "row", None),
        ("٣,1,2.0", "row", None),
        ("99999999999999999999,1,1.0", "row", None),
        ("0,9,x", "value", None),
        ("0,9,1.5d", "value", None),
        ("0,9,1,5", None, (0, 9, 1.0)),
    ],
)
def test_matrix_line_rules(spark, line, reason, entry):
    row = classify_lines(one_column(spark, [line], "line")).first()
    assert row["reason"] == reason
    if entry:
        assert (row["i"], row["j"]) == entry[:2]
        assert row["v"] == entry[2] or (math.isnan(row["v"]) and math.isnan(entry[2]))


def test_malformed_line_fails_even_without_join_partner(spark):
    good = coo_entries(one_column(spark, ["0,0,1.0"], "line"))
    bad = coo_entries(one_column(spark, ["5,5,2.0", "0,9,x"], "line"))
    with pytest.raises(Exception, match="malformed"):
        mx.multiply(good, bad, skew=False).collect()
    with pytest.raises(Exception, match="malformed"):
        bad.select("i").count()


def entries(spark, rows):
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


# The 4 x 3 and 3 x 3 sample matrices, each missing one cell.
SAMPLE_M = [(1, 1, -2.0), (0, 0, 5.0), (2, 2, 6.0), (0, 1, -3.0), (3, 2, 7.0), (0, 2, -1.0),
            (1, 0, 3.0), (1, 2, 4.0), (2, 0, 1.0), (3, 0, -4.0), (3, 1, 2.0)]
SAMPLE_N = [(1, 0, 3.0), (0, 0, 5.0), (1, 2, -2.0), (2, 0, 9.0), (0, 1, -3.0), (0, 2, -1.0),
            (1, 1, 8.0), (2, 1, 4.0)]
SAMPLE_PRODUCT = {(0, 0): 7.0, (0, 1): -43.0, (0, 2): 1.0, (1, 0): 45.0, (1, 1): -9.0, (1, 2): 1.0,
                  (2, 0): 59.0, (2, 1): 21.0, (2, 2): -1.0, (3, 0): 49.0, (3, 1): 56.0, (3, 2): 0.0}


@pytest.mark.parametrize("skew", [True, False])
def test_sample_product_keeps_zero_cell(spark, skew):
    m, n = entries(spark, SAMPLE_M), entries(spark, SAMPLE_N)
    assert mx.partial_products(m, n, skew=skew).count() == 29
    got = {(r.i, r.j): r.v for r in mx.multiply(m, n, skew=skew).collect()}
    assert got == SAMPLE_PRODUCT
    assert math.copysign(1.0, got[(3, 2)]) == 1.0


def test_hot_keys_split_over_grid_give_same_product(spark):
    # One join index shared by many entries on both sides, plus ordinary indices.
    left = [(i, 2, float(i % 7 - 3)) for i in range(300)] + [(i, 10 + i, 1.0) for i in range(50)]
    right = [(2, j, float(j % 5 - 2)) for j in range(200)] + [(10 + i, 0, 0.5) for i in range(50)]
    m, n = entries(spark, left), entries(spark, right)
    plain = {(r.i, r.j): r.v for r in mx.multiply(m, n, skew=False).collect()}
    split = {(r.i, r.j): r.v for r in mx.multiply(m, n, skew=True, target=500).collect()}
    assert split == plain
    assert mx.partial_products(m, n, skew=True, target=500).count() == 300 * 200 + 50


@pytest.mark.parametrize(
    "m, n, want",
    [
        ([(0, 0, 1.0), (0, 0, 2.0)], [(0, 0, 4.0)], {(0, 0): 12.0}),
        ([(0, 0, 0.0)], [(0, 0, -4.0)], {(0, 0): 0.0}),
        ([(0, 1, 2.0)], [(0, 0, 4.0)], {}),
        ([(-1, 7, 2.0)], [(7, -2, 3.0)], {(-1, -2): 6.0}),
        ([(0, 0, float("inf")), (0, 1, 2.0)], [(1, 0, 3.0)], {(0, 0): 6.0}),
    ],
)
def test_product_rules(spark, m, n, want):
    got = {(r.i, r.j): r.v for r in mx.multiply(entries(spark, m), entries(spark, n)).collect()}
    assert got == want


def test_infinity_times_zero_is_nan(spark):
    got = mx.multiply(entries(spark, [(0, 0, float("inf"))]), entries(spark, [(0, 0, 0.0)])).first()
    assert math.isnan(got.v)


def test_cell_text_round_trip(spark, tmp_dir):
    cells = entries(spark, [(0, 0, 7.0), (3, 2, 0.0), (10, 2, 1e7), (2, -5, 1e-4), (1, 1, -0.0), (4, 4, 2.25)])
    lines = sorted(r.value for r in cell_lines(cells).collect())
    assert "0 0 \t7.0" in lines and "10 2 \t1.0E7" in lines and "2 -5 \t1.0E-4" in lines
    assert "1 1 \t0.0" in lines
    write_cells(cells, f"{tmp_dir}/cells")
    back = {(r.i, r.j): r.v for r in read_cells(spark, f"{tmp_dir}/cells").collect()}
    assert back == {(0, 0): 7.0, (3, 2): 0.0, (10, 2): 1e7, (2, -5): 1e-4, (1, 1): 0.0, (4, 4): 2.25}


def test_cells_with_null_are_refused(spark, tmp_dir):
    cells = spark.createDataFrame([(1, None, 2.0)], "i bigint, j bigint, v double")
    with pytest.raises(Exception, match="NULL"):
        write_cells(cells, f"{tmp_dir}/cells")
