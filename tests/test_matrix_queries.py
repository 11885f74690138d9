"""Matrix queries against DuckDB reference SQL, brute force and algebraic properties."""

from __future__ import annotations

import math
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from reference_rows import same_rows
from kvforge.operators import matrix as mx
from kvforge.operators.factorize import factorize, fit_factors, predict_cells
from kvforge.operators.iterative import cheapest_paths
from kvforge.operators.user import flat_reduce_groups, reduce_groups_pandas, reduce_whole_groups
from kvforge.queries import matrix as mq

SQL_CHECKED = [
    (mq.key_by_column_query, mq.KEY_BY_COLUMN_SQL),
    (mq.key_by_row_query, mq.KEY_BY_ROW_SQL),
    (mq.tagged_union_query, mq.TAGGED_UNION_SQL),
    (mq.filter_by_tag_query, mq.FILTER_BY_TAG_SQL),
    (mq.partial_products_query, mq.PARTIAL_PRODUCTS_SQL),
    (mq.sum_by_cell_query, mq.SUM_BY_CELL_SQL),
    (mq.matrix_multiply_query, mq.MATRIX_PRODUCT_SQL),
    (mq.staged_matrix_multiply_query, mq.MATRIX_PRODUCT_SQL),
    (mq.sort_by_cell_query, mq.SORT_BY_CELL_SQL),
    (mq.reduce_groups_query, mq.ROW_SUMS_SQL),
    (mq.flat_reduce_groups_query, mq.PARTIAL_PRODUCTS_SQL),
    (mq.matrix_transpose_query, mq.TRANSPOSE_SQL),
    (mq.matrix_symmetrize_query, mq.SYMMETRIZE_SQL),
    (mq.matrix_vector_multiply_query, mq.MATRIX_VECTOR_SQL),
    (mq.matrix_chain_multiply_query, mq.CHAIN_PRODUCT_SQL),
    (mq.gram_matrix_query, mq.GRAM_SQL),
    (mq.matrix_square_query, mq.SQUARE_SQL),
    (mq.matrix_summary_query, mq.SUMMARY_SQL),
    (mq.duplicate_cells_query, mq.DUPLICATE_CELLS_SQL),
    (mq.zero_product_cells_query, mq.ZERO_CELLS_SQL),
    (mq.join_key_fanout_query, mq.FANOUT_SQL),
    (mq.tagged_union_many_query, mq.TAGGED_UNION_MANY_SQL),
    (mq.top_cells_per_row_query, mq.TOP_CELLS_SQL),
    (mq.cheapest_paths_query, mq.CHEAPEST_PATHS_SQL),
    (mq.cell_text_sink_query, mq.CELL_TEXT_SQL),
]

LOW = "".join(chr(c) for c in range(0x21))
INTEGER = re.compile(r"[+-]?[0-9]+\Z")
DOUBLE = re.compile(r"[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\Z")


def reason(line: str):
    """The first failing check of a matrix line, by the file rules, or None."""
    fields = line.rstrip(",").split(",")
    if len(fields) < 3:
        return "fields"
    for name, text in (("row", fields[0]), ("column", fields[1])):
        t = text.strip(LOW)
        if not (INTEGER.match(t) and -(2**63) <= int(t) < 2**63):
            return name
    if not DOUBLE.match(fields[2].strip(LOW)):
        return "value"
    return None


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are absent")
    return path


@pytest.fixture(scope="module")
def lines(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "coo_lines.parquet")).to_pylist()


@pytest.fixture(scope="module")
def clean(lines):
    return all(reason(r["line"]) is None for r in lines if r["matrix"] in mq.WELL_FORMED)


def entries_of(lines, name):
    out = []
    for r in lines:
        if r["matrix"] == name:
            f = r["line"].split(",")
            out.append((int(f[0].strip(LOW)), int(f[1].strip(LOW)), float(f[2].strip(LOW))))
    return out


@pytest.mark.parametrize("query, sql", SQL_CHECKED, ids=[q.__name__ for q, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, tables_dir, clean, query, sql):
    if not clean:
        with pytest.raises(Exception, match="malformed"):
            query(spark, tables_dir).collect()
        return
    ok, got, want = same_rows(query(spark, tables_dir), sql, tables_dir)
    assert ok, (len(got), len(want), [r for r in got if r not in want][:3], [r for r in want if r not in got][:3])


def test_quarantine_reasons(spark, tables_dir, lines):
    got = Counter(tuple(r) for r in mq.coo_validate_query(spark, tables_dir).collect())
    want = Counter((r["matrix"], r["path"], r["line"], reason(r["line"])) for r in lines if reason(r["line"]))
    assert got == want
    assert same_rows(mq.coo_validate_query(spark, tables_dir), mq.MALFORMED_LINES_SQL, tables_dir)[0]


def test_power_iteration_matches_dense_iteration(spark, tables_dir, lines, clean):
    if not clean:
        pytest.skip("matrix g has malformed lines")
    g = entries_of(lines, "g")
    nodes = sorted({i for i, _, _ in g} | {j for _, j, _ in g})
    pos = {n: k for k, n in enumerate(nodes)}
    dense = np.zeros((len(nodes), len(nodes)))
    for i, j, v in g:
        dense[pos[i], pos[j]] += v
    x = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(30):
        y = dense @ x
        x = y / y.sum()
    got = {r.node: r.x for r in mq.power_iteration_query(spark, tables_dir).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert math.isclose(got[n], x[pos[n]], rel_tol=1e-9, abs_tol=1e-15)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)


def test_transpose_twice_and_gram_symmetry(spark, tables_dir, clean):
    if not clean:
        pytest.skip("matrices have malformed lines")
    a = mq._m(spark, tables_dir, "a")
    assert Counter(tuple(r) for r in mx.transpose(mx.transpose(a)).collect()) == Counter(tuple(r) for r in a.collect())
    gram = {(r.j1, r.j2): r.v for r in mq.gram_matrix_query(spark, tables_dir).collect()}
    assert all(gram[(j2, j1)] == v for (j1, j2), v in gram.items())


def entries(spark, rows):
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


def test_pandas_reduce_with_combiner(spark):
    # Row 1 holds most entries, as a hub row would.
    rows = [(1, j, 0.25 * (j % 9)) for j in range(2000)] + [(i, 0, 1.5) for i in range(2, 60)] + [(1, 5, 0.25)] * 3
    df = entries(spark, rows).repartition(6)
    got = {r.key: r.value for r in reduce_groups_pandas(df, "i", "v", "sum", T.DoubleType()).collect()}
    want = defaultdict(float)
    for i, _, v in rows:
        want[i] += v
    assert got == dict(want)


def test_flat_reduce_splits_hot_keys(spark):
    left = [(2, 0, i, float(i % 5)) for i in range(400)] + [(7, 0, 1, 2.0), (8, 0, 3, 1.0)]
    right = [(2, 1, j, float(j % 3)) for j in range(30)] + [(7, 1, 9, 0.5), (9, 1, 4, 4.0)]
    tagged = spark.createDataFrame(left + right + [(2, 5, 0, 1.0)], "k bigint, tag int, idx bigint, v double")

    def pairs(lhs, rhs):
        import pandas as pd

        m = lhs.merge(rhs, on="k", suffixes=("_l", "_r"))
        return pd.DataFrame({"i": m["idx_l"], "j": m["idx_r"], "v": m["v_l"] * m["v_r"]})

    result = flat_reduce_groups(tagged, "k", pairs, "i bigint, j bigint, v double", target=500)
    got = Counter(tuple(r) for r in result.collect())
    want = Counter(
        (li, rj, lv * rv) for lk, _, li, lv in left for rk, _, rj, rv in right if lk == rk
    )
    assert got == want


def test_factorization_beats_mean_on_held_out_cells(spark):
    rng = np.random.default_rng(3)
    u, w = rng.normal(size=(60, 2)), rng.normal(size=(40, 2))
    labels_i = [10**12 + 7 * k for k in range(60)]
    labels_j = [-(10**11) - 3 * k for k in range(40)]
    cells = [(labels_i[a], labels_j[b], float(u[a] @ w[b])) for a in range(60) for b in range(40) if rng.random() < 0.6]
    held = set(rng.choice(len(cells), size=len(cells) // 5, replace=False).tolist())
    train = entries(spark, [c for k, c in enumerate(cells) if k not in held])
    test = entries(spark, [c for k, c in enumerate(cells) if k in held])
    factors = fit_factors(train, rank=2, max_iter=15, reg=0.01)
    scored = predict_cells(factors, test).collect()
    mean = float(np.mean([c[2] for k, c in enumerate(cells) if k not in held]))
    rmse = math.sqrt(sum((r.estimate - r.v) ** 2 for r in scored) / len(scored))
    base = math.sqrt(sum((mean - r.v) ** 2 for r in scored) / len(scored))
    assert len(scored) > 0.9 * len(held)
    assert rmse < 0.5 * base


def test_factors_estimate_the_missing_cells(spark):
    # One taste: cell (i, j) is i * j. The last cell is missing.
    cells = [(i, j, float(i * j)) for i in range(1, 7) for j in range(1, 7) if (i, j) != (6, 6)]
    found = {(r.axis, r.idx): np.array(r.factors) for r in factorize(entries(spark, cells), rank=1, reg=0.001).collect()}
    assert len(found) == 12
    assert found["i", 6] @ found["j", 6] == pytest.approx(36, rel=0.05)
    assert factorize(entries(spark, []), rank=1).count() == 0


def test_matrix_factorization_covers_every_row_and_column(spark, small):
    found = mq.matrix_factorization_query(spark, small)
    stored = mq.matrix_transpose_query(spark, small)
    assert found.where("axis = 'i'").count() == stored.select("j").distinct().count()
    assert found.where("axis = 'j'").count() == stored.select("i").distinct().count()


def test_whole_groups_are_never_split(spark):
    rows = [(None if k % 5 == 0 else k % 5, k) for k in range(25_000)]
    df = spark.createDataFrame(rows, "k bigint, x bigint").repartition(7)
    ends = lambda key, group: [(key, next(group)[0], 1 + sum(1 for _ in group))]
    found = reduce_whole_groups(df, "k", ends, "k bigint, least bigint, n bigint", order_by=["x"])
    assert {tuple(r) for r in found.collect()} == {(k or None, k, 5000) for k in range(5)}
    with pytest.raises(ValueError):
        reduce_whole_groups(df.selectExpr("cast(k as double) k"), "k", ends, "k double")


def test_negative_cost_fails(spark):
    with pytest.raises(Exception, match="not a cost"):
        cheapest_paths(entries(spark, [(3, 1, 1.0), (8, 9, -1.0)]), 3)
