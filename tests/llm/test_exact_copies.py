import hashlib
import random
import re
from collections import defaultdict

from kvforge.llm.exact_copies import drop_copies, exact_groups, frequent_items


def expected(rows):
    groups = defaultdict(list)
    for n, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((n, text or ""))
    for plain, members in groups.items():
        keep = min(members, key=lambda m: (-len(m[1]), m[0]))[0]
        for n, _ in members:
            yield n, hashlib.sha256(plain.encode()).hexdigest(), keep, len(members), n == keep


def test_groups_match_brute_force_with_few_and_many_counters(documents):
    draw = random.Random(1)
    texts = ["hot text", "hot  text", "hottext\n", "", None, "\t ", "é\u00a0x", "éx", "aa", "a a", "long " * 5000]
    rows = [(n, draw.choice(texts[:3] if draw.random() < 0.4 else texts)) for n in range(300)]
    for counters in (2, 1000):
        got = exact_groups(documents(rows), counters).collect()
        assert sorted(tuple(r) for r in got) == sorted(expected(rows))


def test_one_row_of_each_text_stays_with_all_columns(documents):
    rows = [(3, "a b"), (2, "ab"), (2, "ab"), (5, "a b"), (3, "a b"), (None, "a b"), (None, "z"), (7, None), (8, " "), (2, "c")]
    docs = documents(rows)
    got = drop_copies(docs)
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == [(0, "z"), (2, "c"), (3, "a b"), (8, " ")]


def test_empty_table(documents):
    assert exact_groups(documents([])).count() == 0
    assert drop_copies(documents([])).count() == 0


def test_summary_holds_every_frequent_value(spark):
    draw = random.Random(5)
    items = ["x"] * 300 + ["y"] * 200 + [str(n) for n in range(900)]
    draw.shuffle(items)
    found = frequent_items(spark.createDataFrame([(i,) for i in items], "item string").repartition(7), 9)
    assert {"x", "y"} <= {r.item for r in found.collect()} and found.count() <= 9
