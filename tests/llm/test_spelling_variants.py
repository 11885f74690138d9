import random
from itertools import combinations

from kvforge.llm.spelling_variants import Acceptor, count_words, group_variants, near_words, spelling_variants


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:n] + a[n + 1 :] == b for n in range(len(a)))


def some_words():
    draw = random.Random(3)
    words = {"".join(draw.choice("abé") for _ in range(draw.randrange(0, 9))) for _ in range(400)}
    return {word: draw.randrange(1, 2000) for word in sorted(words | {"", "a", "aa", "aaa", "x" * 3000, "x" * 2999, "𝒳aa"})}


def test_automaton_accepts_the_pairs_one_edit_apart():
    words = sorted(some_words())
    machine = Acceptor(words)
    got = [tuple(sorted(pair)) for pair in machine.near()]
    assert sorted(got) == sorted(pair for pair in combinations(words, 2) if one_edit(*pair))
    assert len(Acceptor(["aaa", "aba", "baa", "bba"]).arcs) == 4


def test_near_words_equal_all_pairs_compared(spark):
    counts = some_words()
    words = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    want = sorted((a, b, counts[b]) for a in counts for b in counts if one_edit(a, b))
    assert sorted(map(tuple, near_words(words).collect())) == want
    # Crowded parts are halved until the words differ in one place only.
    assert sorted(map(tuple, near_words(words, crowd=2).collect())) == want


def test_forms_lead_to_the_root(spark):
    rows = [("colour", 500), ("color", 90), ("colr", 3), ("colar", 10), ("tie", 5), ("tia", 50), ("tib", 50), ("far", 7), (None, 9), ("far", 1)]
    got = {r.word: tuple(r)[1:] for r in group_variants(spark.createDataFrame(rows, "word string, n bigint")).collect()}
    assert got == {
        "colour": (None, "colour", 500, 1, None),
        "color": ("colour", "colour", 90, 3, 500),
        "colar": ("color", "colour", 10, 2, 90),
        "colr": ("color", "colour", 3, 2, 90),
        "tie": ("tia", "tia", 5, 2, 50),
        "tia": (None, "tia", 50, 2, None),
        "tib": (None, "tib", 50, 2, None),
        "far": (None, "far", 8, 0, None),
    }


def test_words_of_whole_texts(spark, documents):
    docs = documents([(1, "Éa-ÉA éa x1y"), (1, "Éa"), (None, "zz " * 50000), (3, None), (4, "")])
    assert {r.word: r.n for r in count_words(docs).collect()} == {"Éa": 3, "éa": 1, "x": 1, "y": 1, "zz": 50000}
    # Invented misspelling of an invented word.
    docs = documents({1: "wordish " * 30 + "wordsh " * 5 + "wrdish " * 4, 2: None})
    assert sorted(map(tuple, spelling_variants(docs).collect())) == [
        ("wordish", None, "wordish", 30, 1, None),
        ("wordsh", "wordish", "wordish", 5, 1, 30),
    ]
    assert spelling_variants(documents({})).count() == 0
