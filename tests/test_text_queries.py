"""Text queries against DuckDB reference SQL and brute-force Python, on small table sets."""

from __future__ import annotations

import glob
import math
import os
import random
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq
import pytest

import brute
from reference_rows import same_rows
from kvforge.operators import phrases, words
from kvforge.operators.phrases import find_phrases, write_position_index
from kvforge.queries import matrix as mq
from kvforge.queries import text as tq

SQL_CHECKED = [
    (tq.word_count_query, tq.WORD_COUNT_SQL),
    (tq.tokenize_query, tq.TOKENIZE_SQL),
    (tq.normalize_tokens_query, tq.NORMALIZE_TOKENS_SQL),
    (tq.word_count_deduplicated_query, tq.WORD_COUNT_DEDUPLICATED_SQL),
    (tq.word_count_by_folder_query, tq.WORD_COUNT_BY_FOLDER_SQL),
    (tq.word_count_by_topic_query, tq.WORD_COUNT_BY_TOPIC_SQL),
    (tq.document_frequency_query, tq.DOCUMENT_FREQUENCY_SQL),
    (tq.top_k_words_query, tq.TOP_K_WORDS_SQL),
    (tq.sort_by_word_query, tq.SORT_BY_WORD_SQL),
    (tq.word_length_histogram_query, tq.WORD_LENGTH_HISTOGRAM_SQL),
    (tq.sum_by_key_query, tq.CONTENT_CHARS_BY_FOLDER_SQL),
    (tq.map_records_query, tq.FOLDER_LINE_LENGTHS_SQL),
    (tq.flat_map_records_query, tq.FILE_TOKENS_SQL),
    (tq.keyed_map_reduce_query, tq.LINE_LENGTH_COUNTS_SQL),
    (tq.keyed_pipeline_query, tq.LINE_LENGTH_COUNTS_SQL),
    (tq.kv_text_sink_query, tq.WORD_COUNT_TEXT_SQL),
    (tq.overwrite_output_query, tq.ORCHARD_LINES_SQL),
    (tq.daily_word_count_partitioned_query, tq.DAILY_WORD_COUNT_SQL),
    (tq.incremental_word_count_merge_query, tq.WORD_COUNT_SQL),
    (tq.top_k_words_per_topic_query, tq.TOP_WORDS_PER_TOPIC_SQL),
    (tq.inverted_index_query, tq.INVERTED_INDEX_SQL),
    (tq.intake_report_query, tq.INTAKE_REPORT_SQL),
    (tq.bigram_count_query, tq.BIGRAM_COUNT_SQL),
    (tq.word_cooccurrence_query, tq.WORD_COOCCURRENCE_SQL),
    (tq.line_stats_per_file_query, tq.LINE_STATS_SQL),
    (tq.tf_idf_query, tq.TF_IDF_SQL),
    (tq.topic_keywords_query, tq.TOPIC_KEYWORDS_SQL),
    (tq.word_file_matrix_query, tq.WORD_FILE_MATRIX_SQL),
    (tq.topic_naive_bayes_query, tq.NAIVE_BAYES_SQL),
    (tq.topic_classifier_accuracy_query, tq.CLASSIFIER_ACCURACY_SQL),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables are absent")
    return path


@pytest.fixture(scope="module")
def files(tables_dir):
    return pq.read_table(os.path.join(tables_dir, "text_files.parquet")).to_pylist()


@pytest.mark.parametrize("query, sql", SQL_CHECKED, ids=[q.__name__ for q, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, tables_dir, query, sql):
    ok, got, want = same_rows(query(spark, tables_dir), sql, tables_dir)
    assert ok, (len(got), len(want), [r for r in got if r not in want][:3], [r for r in want if r not in got][:3])


def test_word_count_brute_force(spark, tables_dir, files):
    got = {r.word: r.n for r in tq.word_count_query(spark, tables_dir).collect()}
    want = brute.word_count(f["content"] for f in files)
    assert got == dict(want)
    assert sum(got.values()) == sum(len(brute.file_words(f["content"])) for f in files)


def test_tf_idf(spark, tables_dir, files):
    per_file = brute.per_file_counts((f["file_id"], f["content"]) for f in files)
    df = Counter(w for c in per_file.values() for w in c)
    n = len(per_file)
    got = {(r.file_id, r.word): (r.tf, r.idf, r.weight) for r in tq.tf_idf_query(spark, tables_dir).collect()}
    assert len(got) == sum(len(c) for c in per_file.values())
    for fid, counts in per_file.items():
        total = sum(counts.values())
        for w, c in counts.items():
            tf, idf, weight = got[(fid, w)]
            assert math.isclose(tf, c / total, rel_tol=1e-12)
            assert math.isclose(idf, math.log(n / df[w]), rel_tol=1e-12, abs_tol=1e-15)
            assert math.isclose(weight, tf * idf, rel_tol=1e-12, abs_tol=1e-15)


def test_inverted_index(spark, tables_dir, files):
    want = {}
    for f in files:
        for w in set(brute.file_words(f["content"])):
            want.setdefault(w, set()).add(f["file_id"])
    got = {r.word: r.files for r in tq.inverted_index_query(spark, tables_dir).collect()}
    assert got == {w: sorted(ids) for w, ids in want.items()}


def _pairs(files, gaps, ordered):
    counts = Counter()
    for f in files:
        for line in brute.lines(f["content"]):
            ws = brute.line_words(line)
            for p in range(len(ws)):
                for g in gaps:
                    if p + g < len(ws):
                        a, b = ws[p], ws[p + g]
                        counts[(a, b) if ordered else (min(a, b), max(a, b))] += 1
    return counts


def test_bigram_count(spark, tables_dir, files):
    got = {(r.first, r.second): r.n for r in tq.bigram_count_query(spark, tables_dir).collect()}
    assert got == dict(_pairs(files, [1], ordered=True))


def test_word_cooccurrence(spark, tables_dir, files):
    got = {(r.w1, r.w2): r.n for r in tq.word_cooccurrence_query(spark, tables_dir).collect()}
    assert got == dict(_pairs(files, [1, 2], ordered=False))


def test_line_stats(spark, tables_dir, files):
    got = {r.file_id: tuple(r)[1:] for r in tq.line_stats_per_file_query(spark, tables_dir).collect()}
    assert len(got) == len(files)
    for f in files:
        c = f["content"]
        if c is None:
            assert got[f["file_id"]] == (None,) * 6
            continue
        ls = brute.lines(c)
        per_line = [brute.line_words(line) for line in ls]
        words = [w for ws in per_line for w in ws]
        want = (len(ls), sum(1 for x in ls if x == ""), len(words), sum(1 for w in words if w == ""),
                len(set(words)), max((len(ws) for ws in per_line), default=0))
        assert got[f["file_id"]] == want


def test_top_k_words_per_topic(spark, tables_dir, files):
    by_topic = {}
    for f in files:
        if f["topic"] is not None:
            by_topic.setdefault(f["topic"], Counter()).update(brute.file_words(f["content"]))
    want = set()
    for topic, counts in by_topic.items():
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:10]
        want |= {(topic, k + 1, w, n) for k, (w, n) in enumerate(ranked)}
    got = {tuple(r) for r in tq.top_k_words_per_topic_query(spark, tables_dir).collect()}
    assert got == want


def test_user_maps(spark, tables_dir, files):
    folders = {r["folder_id"]: r["path"] for r in pq.read_table(os.path.join(tables_dir, "folders.parquet")).to_pylist()}
    want_map = Counter((folders[f["folder_id"]], len(line)) for f in files for line in brute.lines(f["content"]))
    assert Counter(tuple(r) for r in tq.map_records_query(spark, tables_dir).collect()) == want_map
    want_flat = Counter((f["file_id"], t) for f in files for line in brute.lines(f["content"]) for t in brute.tokens(line))
    assert Counter(tuple(r) for r in tq.flat_map_records_query(spark, tables_dir).collect()) == want_flat
    chosen = {fid for fid, p in folders.items() if p in (tq.HARBOR, tq.BULK)}
    want_keyed = Counter(len(line) for f in files if f["folder_id"] in chosen for line in brute.lines(f["content"]))
    assert {r.key: r.value for r in tq.keyed_map_reduce_query(spark, tables_dir).collect()} == dict(want_keyed)
    assert {r.key: r.value for r in tq.keyed_pipeline_query(spark, tables_dir).collect()} == dict(want_keyed)


def test_approximate_answers(spark, tables_dir, files):
    counts = brute.word_count(f["content"] for f in files)
    total = sum(counts.values())
    estimate = tq.approx_distinct_words_query(spark, tables_dir).first().estimate
    assert abs(estimate - len(counts)) <= 0.05 * len(counts)
    hitters = {r.word: r.estimate for r in tq.approx_top_words_query(spark, tables_dir).collect()}
    for w, n in counts.items():
        if n >= 0.01 * total:
            assert w in hitters and abs(hitters[w] - n) <= 0.05 * n
    assert all(counts[w] >= 0.005 * total for w in hitters)
    lengths = sorted(len(line) for f in files for line in brute.lines(f["content"]))
    for r in tq.approx_line_length_quantiles_query(spark, tables_dir).collect():
        ranks = [k for k, x in enumerate(lengths, 1) if x == r.length]
        assert ranks, r
        lo, hi = (r.q - 0.01) * len(lengths), (r.q + 0.01) * len(lengths)
        assert ranks[0] <= hi and ranks[-1] >= lo


def _naive_bayes(train, test):
    """Reference scores computed directly from the model's definition."""
    docs = Counter(t for t, _ in train)
    c = {}
    for t, content in train:
        c.setdefault(t, Counter()).update(brute.file_words(content))
    vocab = set().union(*c.values()) if c else set()
    totals = {t: sum(v.values()) for t, v in c.items()}
    n_docs = sum(docs.values())
    out = {}
    for fid, content in test:
        words = Counter(brute.file_words(content))
        if not words:
            continue
        scores = []
        for t in sorted(docs):
            s = math.log(docs[t] / n_docs)
            for w, k in words.items():
                if w in vocab:
                    s += k * math.log((c.get(t, Counter())[w] + 1) / (totals.get(t, 0) + len(vocab)))
            scores.append((-s, t))
        out[fid] = min(scores)[1]
    return out


def test_naive_bayes(spark, tables_dir, files):
    train = [(f["topic"], f["content"]) for f in files if f["topic"] is not None]
    test = [(f["file_id"], f["content"]) for f in files if f["topic"] is None]
    want = _naive_bayes(train, test)
    got = {r.file_id: r.topic for r in tq.topic_naive_bayes_query(spark, tables_dir).collect()}
    agree = sum(got.get(k) == v for k, v in want.items())
    assert set(got) == set(want)
    assert agree >= len(want) - 1  # scores within rounding of each other may swap


def test_classifier_accuracy(spark, tables_dir, files):
    labelled = [f for f in files if f["topic"] is not None]
    train = [(f["topic"], f["content"]) for f in labelled if f["file_id"] % 5 != 0]
    test = [(f["file_id"], f["content"]) for f in labelled if f["file_id"] % 5 == 0]
    predicted = _naive_bayes(train, test)
    truth = {f["file_id"]: f["topic"] for f in labelled}
    row = tq.topic_classifier_accuracy_query(spark, tables_dir).first()
    assert row.test_files == len(predicted)
    assert abs(row.correct - sum(truth[k] == v for k, v in predicted.items())) <= 1
    assert math.isclose(row.accuracy, row.correct / row.test_files)


def test_sinks_and_rewrites(spark, tables_dir, files):
    counts = brute.word_count(f["content"] for f in files)
    lines = Counter(r.value for r in tq.kv_text_sink_query(spark, tables_dir).collect())
    assert lines == Counter(f"{w}\t{n}" for w, n in counts.items())
    folders = {r["folder_id"]: r["path"] for r in pq.read_table(os.path.join(tables_dir, "folders.parquet")).to_pylist()}
    orchard = Counter(line for f in files if folders[f["folder_id"]] == tq.ORCHARD for line in brute.lines(f["content"]))
    assert Counter(r.line for r in tq.overwrite_output_query(spark, tables_dir).collect()) == orchard
    merged = {r.word: r.n for r in tq.incremental_word_count_merge_query(spark, tables_dir).collect()}
    assert merged == dict(counts)


def test_daily_partitions(spark, tables_dir, files):
    want = Counter()
    for f in files:
        for w in brute.file_words(f["content"]):
            want[(f["arrived_at"].date(), w)] += 1
    got = {(r.day, r.word): r.n for r in tq.daily_word_count_partitioned_query(spark, tables_dir).collect()}
    assert got == dict(want)


def test_intake_report_brute_force(spark, tables_dir, files):
    import datetime as dt

    folders = {r["folder_id"]: r for r in pq.read_table(os.path.join(tables_dir, "folders.parquet")).to_pylist()}
    want = {}
    seen = set()
    for f in files:
        folder = folders[f["folder_id"]]
        row = want.setdefault(folder["path"], [0, 0, 0, 0, 0])
        row[0] += 1
        if f["modified_at"] is not None and f["arrived_at"] >= f["modified_at"] + dt.timedelta(days=1):
            row[1] += 1
        if f["modified_at"] is None:
            row[2] += 1
        if folder["retired_at"] is not None and f["arrived_at"] > folder["retired_at"]:
            row[3] += 1
        key = (f["folder_id"], f["name"], f["content"])
        if key in seen:
            row[4] += 1
        seen.add(key)
    got = {r.folder: list(r)[1:] for r in tq.intake_report_query(spark, tables_dir).collect()}
    assert got == want


def test_character_inventory(spark, tables_dir, files):
    texts = [f["content"] or "" for f in files]
    total, having = Counter("".join(texts)), Counter(c for text in texts for c in set(text))
    want = {(ord(c), unicodedata.category(c), n, having[c]) for c, n in total.items()}
    assert {tuple(r) for r in tq.character_inventory_query(spark, tables_dir).collect()} == want


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_suggestions_equal_all_pairs(spark):
    rng = random.Random(5)
    made = {"".join(rng.choices("AB\U0001F600", k=rng.randrange(7))): rng.randrange(1, 9) for _ in range(300)}
    made |= {"X" * 3000: 1, "X" * 2999: 2, "LONELY": 4}
    want = {}
    for word, n in made.items():
        near = [(-m, other) for other, m in made.items() if word and other and m > n and _one_edit(word, other)]
        if near:
            want[word] = (n, min(near)[1], -min(near)[0])
    counts = spark.createDataFrame(list(made.items()), "word string, n bigint")
    assert {r[0]: tuple(r[1:]) for r in words.spelling_suggestions(counts).collect()} == want


@pytest.mark.parametrize(
    "query",
    [
        tq.daily_word_count_partitioned_query,
        tq.topic_naive_bayes_query,
        tq.topic_keywords_query,
        tq.character_inventory_query,
        tq.word_file_matrix_query,
        mq.coo_validate_query,
        mq.matrix_factorization_query,
        mq.top_cells_per_row_query,
        mq.cheapest_paths_query,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_give_no_rows(spark, small, tmp_dir, query):
    for name in ("text_files", "coo_lines"):
        pq.write_table(pq.read_table(f"{small}/{name}.parquet").slice(0, 0), f"{tmp_dir}/{name}.parquet")
    assert query(spark, tmp_dir).count() == 0


def test_lookalike_words(spark, small):
    files = pq.read_table(os.path.join(small, "text_files.parquet"), columns=["content"]).to_pylist()
    looks = {}
    for word, n in brute.word_count(f["content"] for f in files).items():
        shown = "".join(c for c in unicodedata.normalize("NFKC", word) if unicodedata.category(c) != "Cf")
        while shown and unicodedata.category(shown[0]) == "Zs":
            shown = shown[1:]
        while shown and unicodedata.category(shown[-1]) == "Zs":
            shown = shown[:-1]
        looks.setdefault(shown, []).append((word, n))
    want = {form: ([w for w, _ in sorted(found)], sum(n for _, n in found)) for form, found in looks.items() if len(found) > 1}
    got = tq.lookalike_words_query(spark, small).collect()
    assert want and {r.form: (r.words, r.n) for r in got} == want and len(got) == len(want)


def places(files, phrases):
    for phrase in phrases:
        for file_id, content in files:
            for line, text in enumerate(brute.lines(content), 1):
                found = brute.line_words(text)
                for at in range(len(found) - len(phrase) + 1):
                    if found[at : at + len(phrase)] == phrase:
                        yield ",".join(phrase), file_id, line, at + 1


def test_phrases_are_found_wherever_they_stand(spark, small, tmp_dir):
    files = [(1, "a,b, A ,b,a\r\nB,a\n\na,,a,,a"), (2, "a,b"), (3, None), (4, "x,a,a,a,a"), (5, "b\na")]
    table = spark.createDataFrame(files, "file_id bigint, content string")
    index = write_position_index(table, f"{tmp_dir}/index")
    got = find_phrases(spark, index, ["a,B", " a,b", "a,a,a", "b,a", "a,,a", "", "none", ",,"]).collect()
    want = places(files, [["A", "B"], ["A"] * 3, ["B", "A"], ["A", "", "A"], [""]])
    assert sorted(map(tuple, got)) == sorted(want)

    rows = pq.read_table(os.path.join(small, "text_files.parquet"), columns=["file_id", "content"]).to_pylist()
    want = places([(r["file_id"], r["content"]) for r in rows], [["TAM", "TO"], ["TAM"] * 3, ["KA", "TAM"], ["TAM", "", "TAM"]])
    assert sorted(map(tuple, tq.phrase_search_query(spark, small).collect())) == sorted(want)


def test_votes_for_phrases_are_counted_in_bounded_tasks(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(phrases, "VOTES", 100)
    # Texts without an id, empty ones, and texts that share an id, whose words count together.
    rows = [(n, "a,b,a,a\nb,a") for n in range(100)] + [(None, "a,b"), (None, None), (200, ""), (201, None), (202, "a,x"), (202, "y,b")]
    index = write_position_index(spark.createDataFrame(rows, "file_id bigint, content string"), f"{tmp_dir}/index")
    found = find_phrases(spark, index, ["a,b", "b,a"])
    want = [(phrase, n, line, at) for n in range(100) for phrase, line, at in (("A,B", 1, 1), ("B,A", 1, 2), ("B,A", 2, 1))]
    want += [("A,B", None, 1, 1), ("A,B", 202, 1, 1)]
    assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)
    # Some 600 words have two votes each. The words are shuffled once, the votes aren't.
    text = re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
    assert {keys for keys in re.findall(r"hashpartitioning\((.*?)\)", text) if "file_id" in keys} == {"file_id, line, 13"}


def test_keywords_of_very_frequent_words(spark):
    n = 5 * 10**9
    rows = [("a", "x", 3 * n), ("a", "y", n), ("b", "x", n), ("b", "y", 3 * n)]
    got = {(r.topic, r.word): r.score for r in words.keywords_of_counts(spark.createDataFrame(rows, "topic string, word string, n bigint")).collect()}
    score = 2 * n * (3 * math.log(3 / 2) + math.log(1 / 2))
    assert got.keys() == {("a", "x"), ("b", "y")} and all(math.isclose(s, score) for s in got.values())


def test_files_of_the_index_stay_short(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(phrases, "FILE_ROWS", 100)
    table = spark.createDataFrame([(n, "a,b,a,a\nb,a") for n in range(200)], "file_id bigint, content string")
    index = write_position_index(table, f"{tmp_dir}/index")
    rows = [pq.ParquetFile(path).metadata.num_rows for path in glob.glob(f"{index}/*.parquet")]
    assert sum(rows) == 1200 and max(rows) <= 100
    assert find_phrases(spark, index, ["a,b", "b,a"]).count() == 600
