"""Sinks, file jobs, the keyed job builder, the command line, and streaming, on small inputs."""

from __future__ import annotations

import os
import subprocess
import sys

import pytest
from pyspark.sql import functions as F

import brute
from kvforge.plans.jobs import matrix_multiply_job, multiply_staged, stage_complete, word_count_job
from kvforge.plans.keyed import KeyedJob
from kvforge.sources.sinks import read_ordered_output, read_text_output, write_key_values

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def write_file(path: str, data: bytes) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_key_value_text_is_unquoted(spark, tmp_dir):
    df = spark.createDataFrame([("", 2), ('"A', 1)], "key string, value bigint")
    write_key_values(df, f"{tmp_dir}/kv")
    assert sorted(r.value for r in read_text_output(spark, f"{tmp_dir}/kv").collect()) == ["\t2", '"A\t1']


def test_existing_output_is_refused_and_kept(spark, tmp_dir):
    first = spark.createDataFrame([("old", 1)], "key string, value bigint")
    second = spark.createDataFrame([("new", 2)], "key string, value bigint")
    write_key_values(first, f"{tmp_dir}/kv")
    with pytest.raises(Exception):
        write_key_values(second, f"{tmp_dir}/kv")
    assert [r.value for r in read_text_output(spark, f"{tmp_dir}/kv").collect()] == ["old\t1"]
    write_key_values(second, f"{tmp_dir}/kv", mode="overwrite")
    assert [r.value for r in read_text_output(spark, f"{tmp_dir}/kv").collect()] == ["new\t2"]


SAMPLE_TEXT = {
    "in/a/one.txt": b"bus,train,bus,train",
    "in/a/two.txt": b"Z,\xc3\x89,z\r\n,a\rstra\xc3\x9fe\n\n",
    "in/b/deep/three.txt": b"a,b,,\r\n,,,\n\"a,b\"",
    "in/b/empty.txt": b"",
}


def test_word_count_job_writes_sorted_counts(spark, tmp_dir):
    for name, data in SAMPLE_TEXT.items():
        write_file(f"{tmp_dir}/{name}", data)
    word_count_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")
    lines = [r.value for r in read_ordered_output(spark, f"{tmp_dir}/out").orderBy("pos").collect()]
    counts = brute.word_count(d.decode("utf-8") for d in SAMPLE_TEXT.values())
    assert lines == [f"{w}\t{n}" for w, n in sorted(counts.items(), key=lambda kv: kv[0].encode("utf-8"))]
    assert lines.index("Z\t2") < lines.index("É\t1")
    with pytest.raises(Exception):
        word_count_job(spark, f"{tmp_dir}/in", f"{tmp_dir}/out")


# The sample matrices as coordinate-list files.
LEFT = b"1,1,-2.0\n0,0,5.0\n2,2,6.0\n0,1,-3.0\n3,2,7.0\n0,2,-1.0\n1,0,3.0\n1,2,4.0\n2,0,1.0\n3,0,-4.0\n3,1,2.0"
RIGHT = b"1,0,3.0\n0,0,5.0\n1,2,-2.0\n2,0,9.0\n0,1,-3.0\n0,2,-1.0\n1,1,8.0\n2,1,4.0"


def test_matrix_job_text_and_rerun(spark, tmp_dir):
    write_file(f"{tmp_dir}/m/part-0", LEFT)
    write_file(f"{tmp_dir}/n/part-0", RIGHT)
    # A stage left by a stopped run: uncommitted and with a wrong product.
    write_file(f"{tmp_dir}/stage/part-00000.txt", b"0 0 \t1000.0\n")
    for _ in range(2):
        matrix_multiply_job(spark, f"{tmp_dir}/m", f"{tmp_dir}/n", f"{tmp_dir}/stage", f"{tmp_dir}/out")
        lines = [r.value for r in read_ordered_output(spark, f"{tmp_dir}/out").orderBy("pos").collect()]
        assert lines[0] == "0 0 \t7.0" and lines[-1] == "3 2 \t0.0" and len(lines) == 12
        assert read_text_output(spark, f"{tmp_dir}/stage").count() == 29


def test_matrix_job_refuses_bad_line_before_writing(spark, tmp_dir):
    write_file(f"{tmp_dir}/m/part-0", LEFT + b"\n0,9,x")
    write_file(f"{tmp_dir}/n/part-0", RIGHT)
    with pytest.raises(ValueError, match="value"):
        matrix_multiply_job(spark, f"{tmp_dir}/m", f"{tmp_dir}/n", f"{tmp_dir}/stage", f"{tmp_dir}/out")
    assert not os.path.exists(f"{tmp_dir}/stage") and not os.path.exists(f"{tmp_dir}/out")


def test_failed_matrix_job_leaves_no_earlier_output(spark, tmp_dir):
    write_file(f"{tmp_dir}/m/part-0", LEFT)
    write_file(f"{tmp_dir}/n/part-0", RIGHT)
    folders = [f"{tmp_dir}/{name}" for name in ("m", "n", "stage", "out")]
    matrix_multiply_job(spark, *folders)
    write_file(f"{tmp_dir}/n/part-1", b"0;1;2")
    with pytest.raises(ValueError, match="fields"):
        matrix_multiply_job(spark, *folders)
    for folder in folders[2:]:
        assert read_text_output(spark, folder).isEmpty() and not stage_complete(spark, folder)


def test_staged_product_replaces_both_folders(spark, tmp_dir):
    entry = lambda v: spark.createDataFrame([(1, 1, v)], "i bigint, j bigint, v double")
    for v in (2.0, 3.0):
        multiply_staged(entry(v), entry(1.0), f"{tmp_dir}/stage", f"{tmp_dir}/out")
        for folder in ("stage", "out"):
            assert [r.value for r in read_text_output(spark, f"{tmp_dir}/{folder}").collect()] == [f"1 1 \t{v}"]


def test_command_line_exit_status(tmp_dir):
    write_file(f"{tmp_dir}/in/f.txt", b"a,b\n")
    os.makedirs(f"{tmp_dir}/out")
    env = dict(os.environ, PYTHONPATH=REPO)
    done = subprocess.run(
        [sys.executable, "-m", "kvforge", "word-count", f"{tmp_dir}/in", f"{tmp_dir}/out"],
        env=env, capture_output=True, timeout=300,
    )
    assert done.returncode == 1 and b"already exists" in done.stderr
    done = subprocess.run(
        [sys.executable, "-m", "kvforge", "word-count", f"{tmp_dir}/in", f"{tmp_dir}/new"],
        env=env, capture_output=True, timeout=300,
    )
    assert done.returncode == 0 and os.path.exists(f"{tmp_dir}/new/_SUCCESS")


def test_keyed_job_reads_several_folders(spark, tmp_dir):
    write_file(f"{tmp_dir}/x/1.txt", b"ab\ncd\n\n")
    write_file(f"{tmp_dir}/y/2.txt", b"abc\r\nz")
    job = (
        KeyedJob(spark)
        .lines(f"{tmp_dir}/x", f"{tmp_dir}/y")
        .map(lambda r: {"key": F.length(r.line).cast("bigint"), "value": F.lit(1).cast("bigint")})
        .reduce(lambda r: {"value": F.sum(r.value)})
    )
    assert {r.key: r.value for r in job.frame().collect()} == {2: 2, 0: 1, 3: 1, 1: 1}
    job.write(f"{tmp_dir}/out")
    assert sorted(r.value for r in read_text_output(spark, f"{tmp_dir}/out").collect()) == ["0\t1", "1\t1", "2\t2", "3\t1"]


def test_keyed_job_with_python_functions_and_another_format(spark, tmp_dir):
    words = spark.createDataFrame([("apple",), ("avocado",), ("bean",), ("",)], "line string")
    job = (
        KeyedJob(spark)
        .input(words)
        .map(lambda line: (line[:1], len(line)), "key string, size bigint")
        .reduce(lambda key, rows: [(key, [n for n, in rows])], "key string, sizes array<bigint>", order_by=["size"])
    )
    found = spark.read.json(job.write(f"{tmp_dir}/out", format="json")).collect()
    assert {r.key: r.sizes for r in found} == {"a": [5, 7], "b": [4], "": [0]}
    with pytest.raises(ValueError, match="no order"):
        job.write(f"{tmp_dir}/other", format="parquet", ordered=True)
