import math
import random
import re
from collections import Counter

import pytest

from kvforge.llm import ranked_search
from kvforge.llm.ranked_search import search, terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c.group().lower(), text or ""))


def best(docs, items, most):
    """Every text scored for every item, by the plain formula."""
    counts = [(n, Counter(words(text))) for n, text in docs]
    texts = sum(1 for _, c in counts if c)
    length = sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(words(text))
    rows = []
    for item, own in wanted.items():
        scores = []
        for n, c in counts:
            m = 50 + 50 * c.total() * texts // max(length, 1)
            score = sum(
                math.floor(1000 * math.log((2 * texts + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in own & c.keys()
            )
            if score > 0:
                scores.append((-score, n is None, n))
        rows += [(item, k, n, -score) for k, (score, _, n) in enumerate(sorted(scores, key=lambda s: s[:2] + (s[2] or 0,))[:most], 1)]
    return sorted(rows, key=str)


@pytest.fixture(params=[20_000, 30], ids=["all at once", "longest first"])
def head(request, monkeypatch):
    monkeypatch.setattr(ranked_search, "HEAD", request.param)
    monkeypatch.setattr(ranked_search, "FOCUS", 2)


def test_equals_scoring_every_text(spark, documents, head):
    draw = random.Random(4)
    # Small numbers are frequent words, as in real texts.
    text = lambda size: " ".join(f"W{int(draw.random() ** 3 * 300)}" for _ in range(size))
    docs = [(n, text(draw.randrange(1, 80))) for n in range(300)]
    docs += [(400 + n, docs[7][1]) for n in range(60)] + [(7, docs[7][1]), (None, docs[7][1]), (500, None), (501, ""), (502, "?!")]
    docs += [(503, "É-é ünd w3 " * 5000)]
    items = [(f"i{n}", text(12)) for n in range(20)] + [("i1", "w3 more"), ("i2", None), ("same", docs[7][1]), (None, "w5"), ("x", "É"), ("none", "zz")]
    table = spark.createDataFrame([(i, t, 9) for i, t in items], "item_id string, text string, doc_id int")
    got = sorted(map(tuple, search(documents(docs).repartition(5), table, most=10).collect()), key=str)
    assert got == best(docs, items, 10)


def test_blocks_of_items_give_the_same(spark, documents, monkeypatch):
    docs = {n: f"a{n % 7} b{n % 3} c{n}" for n in range(40)}
    items = spark.createDataFrame([(n, f"a{n} b{n} c{n}") for n in range(9)], "item_id bigint, text string")
    whole = sorted(map(tuple, search(documents(docs), items, most=5).collect()))
    monkeypatch.setattr(ranked_search, "BLOCK", 8)
    assert sorted(map(tuple, search(documents(docs), items, most=5).collect())) == whole


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id string, text string")
    some = spark.createDataFrame([("a", "word")], none.schema)
    assert search(documents({1: "word"}), none).columns == ["item_id", "rank", "doc_id", "score"]
    assert search(documents({1: "word"}), none).count() == search(documents({}), some).count() == 0


def test_terms_of_long_texts_are_not_cut(monkeypatch):
    monkeypatch.setattr(ranked_search, "PIECE", 7)
    for text in ("", " ", "a" * 50, "ab cd, efgh-ijklmnop Q r" * 3, "abcdefg hijklmn", "abcdef  "):
        assert [t.decode() for some in terms(text.encode()) for t in some] == words(text)
