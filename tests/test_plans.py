"""Plan shape: partial aggregation, pruned and filtered scans, no Python or cross products."""

from __future__ import annotations

import contextlib
import glob
import io
import math
import os
import re

import pyarrow.parquet as pq
import pytest

from kvforge.operators import words
from kvforge.operators.classify import predict_naive_bayes, train_naive_bayes
from kvforge.operators.phrases import find_phrases, write_position_index
from kvforge.queries import matrix as mq
from kvforge.queries import text as tq


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def assert_no_slow_paths(text: str) -> None:
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert op not in text, op


def test_word_count_plan(spark, small):
    text = plan(tq.word_count_query(spark, small))
    assert "partial_count" in text
    assert "Generate" in text
    assert_no_slow_paths(text)
    assert "ReadSchema: struct<content:string>" in text


def test_product_plan(spark, small):
    text = plan(mq.matrix_multiply_query(spark, small))
    assert "partial_sum" in text
    assert_no_slow_paths(text)
    scan = plan(mq.key_by_column_query(spark, small))
    assert "PushedFilters: [IsNotNull(matrix), EqualTo(matrix,a)]" in scan
    assert "ReadSchema: struct<matrix:string,line:string>" in scan


def test_top_k_per_group_limits_before_shuffle(spark, small):
    text = plan(tq.top_k_words_per_topic_query(spark, small))
    assert "WindowGroupLimit" in text
    assert_no_slow_paths(text)


def test_other_text_plans_stay_in_the_jvm(spark, small):
    for query in (
        tq.bigram_count_query,
        tq.word_cooccurrence_query,
        tq.line_stats_per_file_query,
        tq.inverted_index_query,
        tq.document_frequency_query,
        tq.map_records_query,
        tq.flat_map_records_query,
        tq.keyed_map_reduce_query,
    ):
        assert_no_slow_paths(plan(query(spark, small)))


def test_row_sums_use_partial_aggregation(spark, small):
    text = plan(mq.reduce_groups_query(spark, small))
    assert "partial_sum" in text
    assert_no_slow_paths(text)


def test_tf_idf_reads_saved_counts(spark, small):
    text = plan(tq.tf_idf_query(spark, small))
    assert "Generate" not in text and "Scan parquet" not in text
    assert_no_slow_paths(text)


def test_tf_idf_shuffles_texts_by_file_and_words_only_to_be_joined(spark, monkeypatch):
    monkeypatch.setattr(words, "TEXT_BYTES", 16)
    saved, frame = [], type(spark.range(1))
    save = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda self, *args: saved.append(plan(self)) or save(self, *args))
    # Texts without an id or with the same one count together; null and empty texts don't count.
    files = [(1, "a,b,a"), (2, "a\n"), (None, "a"), (None, "b,c,d"), (3, "b"), (3, "b,b,a"), (4, None), (5, ""), (5, ",,"), (6, "x" * 90)]
    found = words.tf_idf(spark.createDataFrame(files, "file_id bigint, content string")).collect()
    tf = {(1, "A"): 2 / 3, (1, "B"): 1 / 3, (2, "A"): 1, (3, "A"): 1 / 4, (3, "B"): 3 / 4, (6, "X" * 90): 1}
    tf |= {(None, word): 1 / 4 for word in "ABCD"}
    df = {"A": 4, "B": 3, "C": 1, "D": 1, "X" * 90: 1}
    assert len(found) == len(tf)
    assert {(r.file_id, r.word): pytest.approx((r.tf, r.idf)) for r in found} == {k: (v, math.log(5 / df[k[1]])) for k, v in tf.items()}
    assert saved[0].count("Arguments: hashpartitioning") == 1 and re.search(r"hashpartitioning\(file_id#\d+L?, 7\)", saved[0])


@pytest.fixture()
def low_skew_thresholds(spark):
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4KB",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value) if value is not None else spark.conf.unset(name)


def test_a_word_in_every_file_is_split_over_tasks(spark, low_skew_thresholds):
    files = spark.range(0, 20_000, numPartitions=8).selectExpr(
        "id file_id", "concat('tam,w', id % 50) content", "if(id % 2 = 0, 'a', 'b') topic"
    )
    weights = words.tf_idf(files)
    assert weights.where("word = 'TAM' and tf = 0.5 and weight = 0").count() == 20_000
    predicted = predict_naive_bayes(train_naive_bayes(files), files)
    assert predicted.where("topic = if(file_id % 2 = 0, 'a', 'b')").count() == 20_000
    for found in (weights, predicted):
        found.collect()
        assert "SortMergeJoin(skew=true)" in plan(found)


def test_the_position_index_is_sorted_in_small_parts(spark, low_skew_thresholds, tmp_dir):
    # Half of all words are the same one.
    files = spark.range(0, 4000, numPartitions=8).selectExpr("id file_id", "concat('tam,w', id % 50) content")
    index = write_position_index(files, f"{tmp_dir}/index")
    parts = {}
    for path in glob.glob(f"{index}/*.parquet"):
        words_of_part = pq.read_table(path)["word"].to_pylist()
        assert words_of_part == sorted(words_of_part)
        part = os.path.basename(path).split("-")[1]
        parts[part] = parts.get(part, 0) + len(words_of_part)
    assert sum(parts.values()) == 8000 and max(parts.values()) < 2000 and len(parts) > 8
    assert find_phrases(spark, index, ["tam,w7"]).count() == 80


def test_only_redelivered_texts_are_shuffled(spark):
    files = [(n % 3, f"f{n}", f"a,b,{n}") for n in range(40)]
    rows = spark.createDataFrame([*files, *files[:4], (0, "f0", None), (0, "f0", None), (None, "f0", "a")], "folder_id int, name string, content string")
    kept = words.drop_redeliveries(rows)
    assert sorted(kept.collect(), key=str) == sorted(rows.distinct().collect(), key=str)
    once = plan(kept).split("Union")[1]
    assert "LeftAnti" in once and "BroadcastHashJoin" in once


def test_inverted_index_shuffles_once(spark, small):
    text = plan(tq.inverted_index_query(spark, small))
    assert "partial_collect_set" in text
    assert text.count("Arguments: hashpartitioning") == 1
    assert_no_slow_paths(text)
