import random
import uuid

import numpy as np
import pytest

from kvforge.llm import repeated_text as module
from kvforge.llm.repeated_text import merge_transforms, repeated_text


def expected(rows, length):
    first = {}
    rows = [(n, (t or "").encode()) for n, t in rows]
    for n, text in rows:
        for at in range(len(text) - length + 1):
            part = text[at : at + length]
            first[part] = min(first.get(part, n), n)
    for n, text in rows:
        gone = set()
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < n:
                gone |= set(range(at, at + length))
        yield n, len(text), len(gone), bytes(b for at, b in enumerate(text) if at not in gone)


@pytest.mark.parametrize(
    "length,shard,meeting,crowd",
    [(50, 1 << 20, 1 << 20, 1 << 14), (50, 500, 1500, 1 << 14), (9, 300, 1000, 1 << 14), (50, 500, 1500, 2), (9, 3000, 1000, 0)],
)
def test_removed_bytes_match_brute_force(documents, prose, length, shard, meeting, crowd):
    draw = random.Random(length + shard)
    rows = []
    for n in range(90):
        text = prose(n, draw.randrange(0, 60), 500)
        for _ in range(draw.randrange(3)):
            other = draw.choice(rows)[1] if rows else ""
            a = draw.randrange(len(other) + 1)
            text += other[a : a + draw.choice([length - 1, length, length + 1, 200])]
        rows.append((n, text))
    rows += [(90, None), (91, ""), (92, "a" * 400), (93, "a" * 70), (94, "ab" * 90 + "\0\0"), (95, "ba" * 40), (96, "é漢" * 40), (97, "x漢é漢" * 30)]
    rows += [(98, rows[5][1]), (99, rows[5][1]), (99, rows[5][1])]
    draw.shuffle(rows)
    got = [(r.doc_id, r.n_bytes, sum(e - s for s, e in r.removed), bytes(r.kept)) for r in repeated_text(documents(rows), length, shard, meeting, crowd).collect()]
    assert sorted(got) == sorted(expected(rows, length))


def test_large_corpora_meet_in_few_tasks_of_several_slices(documents, prose):
    tasks, slices = zip(*(module._meetings(gb << 30, module.MEETING, module.TASKS) for gb in (1, 3, 10, 15)))
    assert max(tasks) <= module.TASKS and slices == (2, 4, 11, 16)
    rows = [(n, f"{prose(n, 40)} {prose(n // 3 * 7, 20)}") for n in range(90)]
    for crowd in (1 << 14, 2):
        got = repeated_text(documents(rows), 50, shard=500, meeting=1_000, crowd=crowd, most_tasks=3).collect()
        assert sorted((r.doc_id, r.n_bytes, sum(e - s for s, e in r.removed), bytes(r.kept)) for r in got) == sorted(expected(rows, 50))
    assert sum(len(r.removed) for r in got) >= 60


def test_the_ends_of_a_common_passage_are_dealt_to_many_tasks(documents, prose, monkeypatch, tmp_path):
    common = prose(0, 30)
    rows = [(n, f"{prose(2 * n + 1, 12)} {common} {prose(2 * n + 2, 12)}") for n in range(400)]
    compare, largest = module._compare, []
    for crowd in (1 << 14, 50):
        folder = tmp_path / str(crowd)
        folder.mkdir()

        def measured(counts, docs, text, length, folder=str(folder)):
            with open(f"{folder}/{uuid.uuid4().hex}", "w") as file:
                file.write(str(len(text)))
            return compare(counts, docs, text, length)

        monkeypatch.setattr(module, "_compare", measured)
        got = repeated_text(documents(rows), 50, 20_000, 1_000, crowd).collect()
        assert sorted((r.doc_id, r.n_bytes, sum(e - s for s, e in r.removed), bytes(r.kept)) for r in got) == sorted(expected(rows, 50))
        largest.append(max(int(file.read_text()) for file in folder.iterdir()))
    assert largest[1] < largest[0] / 2, largest


def test_transforms_merge_into_sorted_suffixes():
    draw = random.Random(2)
    strings = sorted({"".join(draw.choices("ab", k=draw.randrange(5, 12))) for _ in range(60)})
    sides, texts = [strings[::2], strings[1::2]], []
    transforms = []
    for side in sides:
        suffixes = sorted((s[n:] + "$", k, n) for k, s in enumerate(side) for n in range(len(s) + 1))
        transforms.append(np.array([ord(side[k][n - 1]) if n else 0 for _, k, n in suffixes], np.uint16))
        texts += [s for s, _, _ in suffixes]
    number, block = merge_transforms(transforms, 4)
    merged = [texts[n] for n in number]
    whole = [(s[:4], b) for s, b in zip(merged, block) if "$" not in s[:4]]
    assert [s for s, _ in whole] == sorted(s for s, _ in whole)
    assert len(set(whole)) == len({s for s, _ in whole}) == len({b for _, b in whole})


def test_a_row_without_id_is_later_than_any(documents):
    text = "some text that is long enough"
    got = repeated_text(documents([(None, text), (None, text), (4, text)]), 10).collect()
    assert [(r.doc_id, len(r.removed)) for r in sorted(got, key=lambda r: r.doc_id or 0)] == [(None, 1), (None, 1), (4, 0)]
    assert repeated_text(documents([]), 10).count() == 0
