"""Properties of the word count and the sparse product on random small inputs."""

from __future__ import annotations

from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

import brute
from kvforge.operators import matrix as mx
from kvforge.operators import words
from kvforge.sources.coo import read_cells
from kvforge.sources.sinks import write_cells

SETTINGS = settings(max_examples=8, deadline=None)

# Small coordinate lists with repeated coordinates, negative labels and whole values, so
# sums are exact in any order.
entries = st.lists(
    st.tuples(st.integers(-3, 3), st.integers(-3, 3), st.integers(-4, 4).map(float)),
    min_size=0,
    max_size=25,
)

# Text made of words, separators and the characters the rules treat specially.
pieces = st.sampled_from(["a", "B", "straße", "ﬁ", " ", "\t", ",", ",,", "\n", "\r\n", "\r", " ", "tam", "Tam"])
texts = st.lists(pieces, max_size=30).map("".join)


def frame(spark, rows):
    return spark.createDataFrame(rows, "i bigint, j bigint, v double")


def dense_product(m, n):
    by_row = defaultdict(list)
    for k, j, y in n:
        by_row[k].append((j, y))
    out = defaultdict(float)
    for i, k, x in m:
        for j, y in by_row[k]:
            out[(i, j)] += x * y
    return {key: value + 0.0 for key, value in out.items()}


def cells(df):
    return {(r.i, r.j): r.v for r in df.collect()}


@SETTINGS
@given(entries, entries)
def test_product_matches_brute_force_and_transpose_rule(spark, m, n):
    left, right = frame(spark, m), frame(spark, n)
    product = cells(mx.multiply(left, right))
    assert product == dense_product(m, n)
    flipped = cells(mx.multiply(mx.transpose(right), mx.transpose(left)))
    assert flipped == {(j, i): v for (i, j), v in product.items()}


@SETTINGS
@given(entries, entries)
def test_product_ignores_partitioning_and_hot_key_splits(spark, m, n):
    want = dense_product(m, n)
    one = cells(mx.multiply(frame(spark, m).coalesce(1), frame(spark, n).coalesce(1), skew=False))
    many = cells(mx.multiply(frame(spark, m).repartition(7), frame(spark, n).repartition(5), target=3))
    assert one == want and many == want


@settings(max_examples=4, deadline=None)
@given(entries, entries)
def test_staged_product_equals_direct(spark, tmp_path_factory, m, n):
    stage = str(tmp_path_factory.mktemp("stage") / "cells")
    write_cells(mx.partial_products(frame(spark, m), frame(spark, n)), stage)
    assert cells(mx.sum_by_cell(read_cells(spark, stage))) == dense_product(m, n)


@SETTINGS
@given(st.lists(st.one_of(st.none(), texts), max_size=6))
def test_word_count_matches_brute_force(spark, contents):
    files = spark.createDataFrame([(c,) for c in contents], "content string")
    got = {r.word: r.n for r in words.word_count(files).collect()}
    want = brute.word_count(contents)
    assert got == dict(want)
    assert sum(got.values()) == sum(len(brute.file_words(c)) for c in contents)
    assert Counter(got) == want
