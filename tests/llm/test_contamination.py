import re

import pytest

from kvforge.llm.contamination import benchmark_passages, drop_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window):
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        other = words(other)
        for at in range(max(len(other) - window, 0) + 1 if other else 0):
            part = other[at : at + window]
            for place in range(len(doc) - len(part) + 1):
                if doc[place : place + len(part)] == part:
                    hit |= set(range(place, place + len(part)))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


@pytest.mark.parametrize("block,shard", [(1 << 20, 1 << 20), (40, 200)])
def test_passages_match_brute_force(spark, documents, prose, block, shard):
    items = [(1, prose(1, 30)), (2, prose(2, 12)), (10, "short Item"), (11, ""), (12, None), (1, prose(3, 14)), (13, "x " * 15)]
    texts = {
        0: prose(8, 50) + " " + items[0][1] + "! " + prose(9, 20),
        1: " ".join(items[0][1].split()[5:17]).upper(),
        2: " ".join(items[0][1].split()[5:14]),
        3: "a SHORT,item b",
        4: items[1][1] + " " + items[1][1] + " " + items[0][1],
        5: None,
        6: "",
        7: "x " * 40,
        8: " ".join(items[0][1].split()[-5:]),
        9: "é" + prose(4, 3000, 50),
    }
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents(texts)
    for window in (10, 4):
        found = docs.select("doc_id", benchmark_passages(docs.text, benchmark, window, block, shard).alias("f")).collect()
        got = {r.doc_id: (r.f.n_words, r.f.n_hit, sorted({p.item_id for p in r.f.passages})) for r in found}
        assert got == {n: expected(t, items, window) for n, t in texts.items()}
    left = drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 5, 6, 8, 9}


def test_passages_have_their_place_and_length(spark, documents, prose):
    item = prose(1, 30)
    docs = documents({1: "one two " + " ".join(item.split()[3:20]) + " end"})
    found = docs.select(benchmark_passages(docs.text, spark.createDataFrame([(7, item)], "item_id int, text string")).alias("f"))
    assert [tuple(p) for p in found.first().f.passages] == [("7", 2, 17)]


def test_passages_stand_in_the_item_verbatim(spark, documents):
    benchmark = spark.createDataFrame([(7, "a b c d x b c d e f y a b c")], "item_id int, text string")
    docs = documents({1: "a b c d e f a b c d"})
    found = docs.select(benchmark_passages(docs.text, benchmark, 3).alias("f")).first().f
    assert [tuple(p) for p in found.passages] == [("7", 0, 4), ("7", 1, 5), ("7", 6, 4)]
    assert found.n_hit == 10


def test_a_benchmark_without_words_hits_nothing(spark, documents):
    benchmark = spark.createDataFrame([(1, "!!!"), (2, "?")], "item_id bigint, text string")
    docs = documents({1: "a b", 2: None})
    found = docs.select(benchmark_passages(docs.text, benchmark).alias("f")).collect()
    assert sorted(tuple(r.f) for r in found) == [(0, 0, []), (2, 0, [])]
    assert drop_contaminated(docs, benchmark).count() == 2


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert drop_contaminated(documents({1: "a", 2: None}), none).count() == 2
    assert drop_contaminated(documents({}), spark.createDataFrame([(1, "a")], "item_id bigint, text string")).count() == 0
