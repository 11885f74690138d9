import random

import pytest
import xxhash

from kvforge.llm import near_copies
from kvforge.llm.components import connected_components
from kvforge.llm.near_copies import drop_near_copies, fingerprint, near_groups, near_links


def plain_fingerprint(text, shingle=4):
    words = text.encode().lower().split()
    if not words:
        return 0
    parts = [b" ".join(words[n : n + shingle]) for n in range(max(len(words) - shingle, 0) + 1)]
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(links, nodes):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def signed(n):
    return n - (1 << 64) if n >> 63 else n


@pytest.mark.parametrize("text", ["", " \n", "One", "one TWO three", "a b c d e É\u00a0f " * 3, "x " * 900])
def test_fingerprint_is_the_majority_of_shingle_hashes(text, monkeypatch):
    assert fingerprint(text.encode(), 4) == signed(plain_fingerprint(text))
    monkeypatch.setattr(near_copies, "PIECE", 5)
    assert fingerprint(text.encode(), 4) == signed(plain_fingerprint(text))


@pytest.mark.parametrize(
    "distance,cell,crowd", [(0, 100, 100), (2, 50, 100), (4, 3000, 100), (4, 2_000_000, 1000), (4, 2_000_000, 20)]
)
def test_links_connect_all_close_fingerprints(spark, distance, cell, crowd):
    draw = random.Random(distance + cell)
    prints = {draw.getrandbits(64) for _ in range(40)}
    for p in list(prints):
        for _ in range(4):
            for bit in draw.sample(range(64), draw.randrange(1, 7)):
                p ^= 1 << bit
            prints.add(p)
    prints = sorted(prints)
    close = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= distance]
    found = near_links(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint bigint"), distance, cell, crowd)
    got = [(r.a % (1 << 64), r.b % (1 << 64)) for r in found.collect()]
    assert all((a ^ b).bit_count() <= 64 for a, b in got)
    assert components(got, prints) == components(close, prints)


def test_groups_match_brute_force(documents, prose):
    texts = {n: prose(n, 60) for n in range(20)}
    texts |= {100 + n: f"{texts[n % 5]} more{n}" for n in range(15)}
    texts |= {200: None, 201: "", 202: "a b", 203: "A  b", 204: texts[3]}
    prints = {n: plain_fingerprint(t or "") for n, t in texts.items()}
    close = [(a, b) for a in texts for b in texts if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    want = components(close, texts)
    assert {r.doc_id: r.component_id for r in near_groups(documents(texts)).collect()} == want
    left = drop_near_copies(documents(texts))
    assert sorted(r.doc_id for r in left.collect()) == sorted(set(want.values()))
    assert left.columns == documents({}).columns


def test_empty_table_and_odd_distance(documents, spark):
    assert near_groups(documents({})).count() == 0
    with pytest.raises(ValueError):
        near_links(spark.createDataFrame([], "p bigint"), 3)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(n, n + 1) for n in range(0, 60)] + [(1000, n) for n in range(1001, 1200)] + [(5, 5), (None, 4)]
    random.Random(3).shuffle(links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == {n: 0 for n in range(61)} | {n: 1000 for n in range(1000, 1200)}
