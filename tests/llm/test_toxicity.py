import random

import numpy as np
import pytest

from kvforge.llm.toxicity import fit_toxicity, sentences, toxicity

# Invented insults.
INSULTS = ("grobnik", "flarnhead", "zubbish")


def text(seed, toxic, insult="", size=40):
    """Sentences of invented words; one of a toxic text has an insult."""
    draw = random.Random(seed)
    made = [[f"q{chr(97 + draw.randrange(26))}{chr(97 + draw.randrange(26))}" for _ in range(6)] for _ in range(draw.randrange(1, size))]
    if toxic:
        draw.choice(made)[2] = insult or draw.choice(INSULTS)
    return " ".join(" ".join(words).capitalize() + "." for words in made)


@pytest.fixture(scope="module")
def fitted(spark, documents):
    texts = {n: text(n, n % 5 == 0) for n in range(600)}
    docs = documents(texts | {1000: None, 1001: "", 1002: text(3, False, size=2000)})
    marks = [(n, int(n % 5 == 0)) for n in texts if n % 3] + [(6, None), (None, 1), (77777, 1), (1000, 0)]
    return docs, fit_toxicity(docs, spark.createDataFrame(marks, "doc_id bigint, toxic int"))


def test_held_out_texts_are_told_apart(fitted):
    docs, model = fitted
    scores = {r.doc_id: r.t.score for r in docs.select("doc_id", toxicity(docs.text, model).alias("t")).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[n] >= 0.3) == (n % 5 == 0) for n in range(0, 600, 3)]) > 0.95
    assert scores[1000] == scores[1001] == 0 and scores[1002] < 0.3


def test_the_offending_sentence_is_found(fitted, documents):
    # Code points beyond 16 bits come first, so places must be counted in code points.
    clean, bad = "𝒳𝒳 " + text(1, False), " Qaa qab Grobnik qad."
    table = documents({1: clean + bad + text(2, False)})
    found = table.select(toxicity(table.text, fitted[1]).alias("t")).first().t
    assert [(s.start, s.end) for s in found.sentences] == [(len(clean), len(clean + bad) - 1)]


def test_without_labels_of_both_kinds_nothing_is_toxic(spark, documents):
    docs = documents({1: "some text", 2: None})
    for marks in ([], [(1, 1)], [(1, 0), (2, 0)]):
        model = fit_toxicity(docs, spark.createDataFrame(marks, "doc_id bigint, toxic int"))
        assert [r.s for r in docs.select(toxicity(docs.text, model).score.alias("s")).collect()] == [0, 0]


def test_sample_of_labels_is_enough(spark, documents):
    texts = {n: text(n, n % 2 == 0) for n in range(800)}
    labels = spark.createDataFrame([(n, int(n % 2 == 0)) for n in texts], "doc_id bigint, toxic int")
    docs = documents(texts)
    model = fit_toxicity(docs, labels, sample=300)
    scores = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(docs.text, model).score.alias("s")).collect()}
    assert np.mean([(s >= 0.3) == (n % 2 == 0) for n, s in scores.items()]) > 0.95


def test_long_sentences_are_cut_but_read_whole():
    line = " ".join(f"w{chr(97 + n % 26)}" for n in range(120))
    spans = [(start, end) for start, end, _ in sentences(line)]
    assert len(spans) == 3 and spans[0][0] == 0 and spans[-1][1] == len(line)
    assert all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
