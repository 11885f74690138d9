import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kvforge.llm.packing import pack, plan_sequences, token_pieces
from kvforge.llm.token_counts import token_count
from kvforge.llm.tokenizer import ByteCodec, LibraryCodec, codec, encode, read_tokenizer

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "word_bpe_49k.json"))
TEXTS = [
    "",
    " ",
    "Plain words, it's 12345 o'clock!  Two  spaces \n\n\n end ",
    "ünïcödé 漢字かな 🙂🙃 e\u0301 \u200b\u00a0\u3000x",
    "<|endoftext|> in a text <|endof text|> twice<|endoftext|><|endoftext|>",
    "a" * 3000,
    " " * 3000 + "x",
    "no-break" * 400,
    "漢字" * 900,
    "\n" * 50 + "a\r\n\tb" * 200,
]


@pytest.fixture(scope="module")
def library():
    found = Tokenizer.from_file(BYTES)
    return lambda text: found.encode(text, add_special_tokens=False).ids


def test_both_kinds_of_files_are_known():
    assert isinstance(codec(read_tokenizer(BYTES)), ByteCodec)
    assert isinstance(codec(read_tokenizer(WORDS)), LibraryCodec)


def test_byte_codec_gives_the_ids_of_the_library(library):
    tokens, draw = codec(read_tokenizer(BYTES)), random.Random(4)
    letters = "ab'sétl 1,. \n\t\u00a0\u2003漢🙂|<>\x1c\x85\u0301²½"
    for text in [*TEXTS, *("".join(draw.choices(letters, k=40)) for _ in range(2000))]:
        assert tokens.ids(text).tolist() == library(text)


@pytest.mark.parametrize("file", [BYTES, WORDS])
@pytest.mark.parametrize("chunk,overlap", [(50, 8), (300, 40), (4000, 64)])
def test_overlapping_chunks_give_the_ids_of_the_whole(file, chunk, overlap, prose):
    tokens, draw = codec(read_tokenizer(file)), random.Random(chunk)
    mixed = "".join(draw.choice(TEXTS[2:5] + ["un<|endoftext|>", " word", "\n", "漢字" * 30, " " * 70]) for _ in range(300))
    for text in [*TEXTS, prose(1, 3000), mixed]:
        assert encode(tokens, text, chunk, overlap).tolist() == tokens.ids(text).tolist()


def test_counts_of_texts(documents, spark, library):
    docs = documents(dict(enumerate([*TEXTS, None])))
    got = docs.select("doc_id", token_count(spark, docs.text, BYTES, 100, 10).alias("n")).collect()
    assert {r.doc_id: r.n for r in got} == {n: len(library(t or "")) for n, t in enumerate([*TEXTS, None])}


@pytest.mark.parametrize("capacity", [1, 7, 64])
def test_plan_uses_every_length_once(capacity):
    draw = random.Random(capacity)
    for _ in range(50):
        counts = {n: draw.choice([1, 3, 50, 10_000]) for n in range(1, capacity + 1) if draw.random() < 0.6}
        used = defaultdict(int)
        for lengths, copies in plan_sequences(counts, capacity):
            assert sum(lengths) <= capacity and copies > 0
            for n in lengths:
                used[n] += copies
        assert used == counts


def test_plan_wastes_almost_nothing_on_texts_of_all_lengths():
    draw = random.Random(9)
    counts = defaultdict(int)
    for _ in range(20_000):
        counts[min(int(draw.lognormvariate(5.8, 1)) + 1, 1024)] += 1
    # No packing needs fewer sequences than these.
    least = max(-(-sum(n * k for n, k in counts.items()) // 1024), sum(k for n, k in counts.items() if n > 512))
    assert sum(copies for _, copies in plan_sequences(counts)) <= 1.002 * least + 1


def test_pieces_fill_sequences_without_gaps(documents, library, prose):
    texts = dict(enumerate([*TEXTS, None, *(prose(n, n * 7) for n in range(60))]))
    pieces = token_pieces(documents(texts), BYTES, 256).cache()
    ids = defaultdict(list)
    for r in sorted(pieces.collect(), key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r.ids) // 4 <= 256
        assert r.piece == 0 or r.length == 256
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert ids == {n: [*library(t or ""), 2] for n, t in texts.items()}

    places = defaultdict(list)
    for r in pack(pieces, 256).collect():
        places[r.sequence_id].append((r.offset, r.length))
    assert sum(map(len, places.values())) == pieces.count()
    for found in places.values():
        found.sort()
        assert [a for a, _ in found] == [0, *np.cumsum([n for _, n in found])[:-1]]
        assert sum(n for _, n in found) <= 256


def test_repeated_rows_get_places_of_their_own_and_none_get_none(documents):
    docs = documents([(1, "a b"), (1, "a b"), (None, "c"), (1, "d e")])
    placed = pack(token_pieces(docs, BYTES)).collect()
    assert len({(r.sequence_id, r.offset) for r in placed}) == 4
    assert pack(token_pieces(documents([]), BYTES)).count() == 0
