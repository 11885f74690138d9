"""Models and graph measures over sparse matrices, against dense numpy and plain Python."""

import math
import random
from itertools import combinations

import numpy as np
import pytest
from reference_rows import same_rows

from kvforge.operators.graphs import link_groups, triangle_counts
from kvforge.operators.regression import ridge_regression
from kvforge.operators.svd import truncated_svd
from kvforge.queries import matrix as mq
from kvforge.sources.coo import read_coo
from kvforge.sources.sinks import write_coo


def frame(spark, cells, schema="i bigint, j bigint, v double"):
    return spark.createDataFrame(cells, schema)


@pytest.mark.parametrize("cells_per_task", [1000, 20], ids=["one task", "many tasks"])
def test_ridge_weights_equal_the_dense_solution(spark, cells_per_task):
    draw = random.Random(1)
    cells = [(draw.randrange(12), draw.randrange(5) * 10**12, draw.randrange(-9, 9) / 4) for _ in range(40)]
    goals = [(i, draw.randrange(-50, 50) / 4) for i in (*range(2, 15), 3)]
    columns = sorted({j for i, j, _ in cells if i >= 2})
    dense, t = np.zeros((13, len(columns))), np.zeros(13)
    for i, j, v in cells:
        if i >= 2:
            dense[i - 2, columns.index(j)] += v
    for i, v in goals:
        t[i - 2] += v
    want = np.linalg.solve(dense.T @ dense + 3 * np.eye(len(columns)), dense.T @ t)
    found = ridge_regression(frame(spark, cells), frame(spark, goals, "i bigint, t double"), 3.0, cells_per_task=cells_per_task)
    got = {r.j: r.weight for r in found.collect()}
    assert sorted(got) == columns and np.allclose([got[j] for j in columns], want, atol=1e-6)


def test_ridge_without_samples_or_with_infinite_values(spark):
    goals = frame(spark, [(1, 2.0)], "i bigint, t double")
    assert ridge_regression(frame(spark, [(2, 3, 4.0)]), goals, 1.0).count() == 0
    with pytest.raises(Exception, match="not finite"):
        ridge_regression(frame(spark, [(1, 3, math.inf), (1, 4, 1.0)]), goals, 1.0).collect()


def test_triangles_equal_all_triples(spark, small):
    draw = random.Random(2)
    # Node 0 is linked with nearly all others.
    links = [(0, n) for n in range(1, 40)] + [(draw.randrange(45), draw.randrange(45)) for _ in range(200)] + [(99, 99)]
    near = {n: set() for link in links for n in link}
    for a, b in links:
        if a != b:
            near[a].add(b)
            near[b].add(a)
    want = {n: (len(those), sum(b in near[a] for a, b in combinations(those, 2))) for n, those in near.items()}
    got = triangle_counts(frame(spark, [(a, b, 0.5) for a, b in links])).collect()
    assert {r.node: (r.neighbours, r.triangles) for r in got} == want and len(got) == len(want)
    assert same_rows(mq.triangle_counts_query(spark, small), mq.TRIANGLE_COUNTS_SQL, small)[0]


def test_link_groups_equal_all_round_trips(spark, small):
    draw = random.Random(3)
    # Sparse random links, two rings joined one way, a chain, and a node linked with itself only.
    links = [(draw.randrange(30), draw.randrange(30)) for _ in range(36)]
    links += [(100, 101), (101, 102), (102, 100), (102, 110), (110, 111), (111, 110), (-5, 110), (-5, -6), (-6, -7), (99, 99)]
    reach = {n: {n} for link in links for n in link}
    for _ in reach:
        for source, node in links:
            for those in reach.values():
                if source in those:
                    those.add(node)
    want = {n: min(m for m in those if n in reach[m]) for n, those in reach.items()}
    assert len(set(want.values())) < len(want) - 5
    got = link_groups(frame(spark, [(node, source, 1.0) for source, node in links + links[:3]])).collect()
    assert {r.node: r.group for r in got} == want and len(got) == len(want)
    assert link_groups(frame(spark, [])).collect() == []
    assert same_rows(mq.link_groups_query(spark, small), mq.LINK_GROUPS_SQL, small)[0]


def most_similar(cells, most):
    """Every pair of rows compared in numpy."""
    rows, columns = sorted({i for i, _, _ in cells}), sorted({j for _, j, _ in cells})
    dense, held = np.zeros((len(rows), len(columns))), np.zeros((len(rows), len(columns)), bool)
    for i, j, v in cells:
        dense[rows.index(i), columns.index(j)] += v
        held[rows.index(i), columns.index(j)] = True
    moved = np.where(held, dense - (dense.sum(1) / held.sum(1))[:, None], 0)
    length = np.sqrt((moved**2).sum(1))
    found = []
    for a in np.flatnonzero(length > 1e-9):
        near = [(-round(moved[a] @ moved[b] / length[a] / length[b], 9), rows[b]) for b in np.flatnonzero(length > 1e-9) if b != a]
        best = sorted(pair for pair in near if pair[0] < 0)[:most]
        found += [(rows[a], rank, other, -s) for rank, (s, other) in enumerate(best, 1)]
    return found


def test_similar_readers_equal_reference_sql(spark, small):
    assert same_rows(mq.similar_readers_query(spark, small), mq.SIMILAR_READERS_SQL, small)[0]


def dense(cells):
    rows, columns = sorted({i for i, _, _ in cells}), sorted({j for _, j, _ in cells})
    found = np.zeros((len(rows), len(columns)))
    for i, j, v in cells:
        found[rows.index(i), columns.index(j)] += v
    return found


def test_singular_values_and_vectors(spark, tmp_dir):
    draw = random.Random(8)
    # More rows and columns than directions, and a few strong cells.
    cells = [(n % 70 - 9, draw.randrange(45), draw.randrange(-20, 20) / 4) for n in range(900)] + [(3, 5, 80.0), (4, 6, 60.0)]
    found = truncated_svd(frame(spark, cells), most=6)
    whole = dense(cells)
    assert np.allclose(found.values, np.linalg.svd(whole, compute_uv=False)[:6], rtol=0.005)
    read = lambda side, name: read_coo(spark, write_coo(side, f"{tmp_dir}/{name}")).collect()
    left, right = (dense([tuple(r) for r in read(side, name)]) for side, name in ((found.left, "left"), (found.right, "right")))
    assert left.shape == (70, 6) and right.shape == (45, 6)
    for side in (left, right):
        assert np.allclose(side.T @ side, np.eye(6), atol=1e-9)
    assert np.allclose(np.diag(left.T @ whole @ right), found.values)


def test_singular_values_of_small_and_flat_matrices(spark):
    # Two equal values, a repeated coordinate, and a third row that the others give.
    found = truncated_svd(frame(spark, [(0, 0, 2.0), (0, 0, 1.0), (1, 1, 3.0), (2, 2, 0.0)]))
    assert np.allclose(found.values, [3, 3, 0]) and found.left.select("j").distinct().count() == 2
    assert truncated_svd(frame(spark, [(1, 1, 0.0)])).values == [0.0]
    assert truncated_svd(frame(spark, [])).values == []
