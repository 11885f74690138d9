import random

import numpy as np

from kvforge.llm.quality import Discriminant, drop_poor, fit_quality, quality_score, text_statistics


def test_held_out_texts_are_told_apart(spark, documents, prose):
    draw = random.Random(2)
    good = {n: prose(n, draw.randrange(5, 200)).capitalize() + "." for n in range(150)}
    poor = {1000 + n: prose(n, draw.randrange(5, 200)).replace(" ", "$$ % ") for n in range(150)}
    texts = good | poor
    marks = [(n, int(n < 1000)) for n in texts if n % 3] + [(5, None), (None, 1), (77777, 0)]
    docs = documents(texts | {5000: None, 5001: "", 5002: "plain words " * 20000})
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int")
    measured = docs.select("doc_id", text_statistics(docs.text).alias("statistics"))
    model = fit_quality(measured, labels)
    scores = {r.doc_id: r.s for r in measured.select("doc_id", quality_score(measured.statistics, model).alias("s")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    right = [(scores[n] >= 0.5) == (n < 1000) for n in texts if n % 3 == 0]
    assert np.mean(right) > 0.95
    left = drop_poor(docs, labels, 0.5)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {n for n, s in scores.items() if s >= 0.5}


def test_score_is_the_ratio_of_two_densities():
    draw = np.random.default_rng(1)
    rows = [draw.normal(size=(500, 3)), draw.normal(1, 2, size=(300, 3))]
    model = Discriminant.fit(
        np.array([500.0, 300.0]), np.array([r.sum(0) for r in rows]), np.array([r.T @ r for r in rows]), 0.0
    )
    at = np.array([0.3, 1.0, -0.2])
    dense = []
    for r in rows:
        spread = np.cov(r.T, bias=True) + 1e-4 * np.eye(3)
        off = at - r.mean(0)
        dense.append(len(r) * np.exp(-off @ np.linalg.inv(spread) @ off / 2) / np.sqrt(np.linalg.det(spread)))
    assert np.isclose(model.score(at[None, :])[0], dense[1] / sum(dense))


def test_without_labels_or_documents_scores_are_even(spark, documents):
    none = spark.createDataFrame([], "doc_id bigint, quality int")
    docs = documents({1: "some text", 2: None})
    measured = docs.select("doc_id", text_statistics(docs.text).alias("statistics"))
    scores = measured.select(quality_score(measured.statistics, fit_quality(measured, none)).alias("s")).collect()
    assert [round(r.s, 6) for r in scores] == [0.5, 0.5]
    assert drop_poor(documents({}), none, 0.3).count() == 0
