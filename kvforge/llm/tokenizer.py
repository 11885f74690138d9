"""Token ids as a tokenizer file gives them, and exact encoding of huge texts in chunks.

A byte-level BPE file is run by tiktoken, which gives the ids that the ``tokenizers`` library
gives, several times as fast; any other file is run by ``tokenizers`` itself.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Characters of a text that are encoded at a time, and that neighbouring chunks share at first.
CHUNK = 1 << 15
OVERLAP = 256

# How byte-level BPE splits a text into words; possessive, so that long runs take linear time.
_WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
# White space after another character: no token and no word goes on across such a place.
_BREAK = re.compile(r"(?<=\S)[ \n]")


@dataclass
class Tokens:
    """Ids with the characters where each token starts and ends."""

    ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def part(self, first: int) -> Tokens:
        return Tokens(self.ids[first:], self.starts[first:], self.ends[first:])


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as they are, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(others)}


class ByteCodec:
    """A byte-level BPE vocabulary."""

    def __init__(self, spec: dict):
        byte = _byte_of_letter()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): n for token, n in spec["model"]["vocab"].items() if token not in special}
        self._codec = tiktoken.Encoding("corpus", pat_str=_WORDS, mergeable_ranks=ranks, special_tokens=special)
        self._special = set(special)
        self._sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
        for token, n in [*ranks.items(), *((t.encode(), n) for t, n in special.items())]:
            self._sizes[n] = len(token)

    @staticmethod
    def reads(spec: dict) -> bool:
        """Whether the file is of this kind, with merges in the order of the ids they make."""
        model, split = spec["model"], spec.get("pre_tokenizer") or {}
        if model.get("type") != "BPE" or split.get("type") != "ByteLevel" or spec.get("normalizer"):
            return False
        if split.get("add_prefix_space") or not split.get("use_regex", True) or model.get("dropout") or model.get("ignore_merges"):
            return False
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            return False
        made = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
        return made == sorted(made)

    def ids(self, text: str) -> np.ndarray:
        return self._codec.encode_to_numpy(text, allowed_special=self._special)

    def tokens(self, text: str) -> Tokens:
        ids = self.ids(text)
        ends = np.cumsum(self._sizes[ids])
        starts = ends - self._sizes[ids]
        raw = np.frombuffer(text.encode(), np.uint8)
        before = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        return Tokens(ids, before[starts], before[ends])


class LibraryCodec:
    """Any tokenizer file, run by the ``tokenizers`` library."""

    def __init__(self, text: str):
        self._codec = Tokenizer.from_str(text)
        self._codec.no_truncation()
        self._codec.no_padding()

    def ids(self, text: str) -> np.ndarray:
        return np.array(self._codec.encode(text, add_special_tokens=False).ids, np.uint32)

    def tokens(self, text: str) -> Tokens:
        found = self._codec.encode(text, add_special_tokens=False)
        spans = np.array(found.offsets, np.int64).reshape(-1, 2)
        return Tokens(np.array(found.ids, np.uint32), spans[:, 0], spans[:, 1])


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be sent to the tasks; executors need no such file."""
    return Path(path).read_text(encoding="utf-8")


@lru_cache(maxsize=4)
def codec(content: str) -> ByteCodec | LibraryCodec:
    """The codec for a tokenizer file's content, built once in each process."""
    spec = json.loads(content)
    return ByteCodec(spec) if ByteCodec.reads(spec) else LibraryCodec(content)


def _splice(text: str, left: Tokens, right: Tokens, start: int, end: int) -> tuple[int, int] | None:
    """Where both encodings of ``text[start:end]`` agree: tokens of ``left`` before that place,
    and of ``right``. It is a break that no token of either side crosses, and from it to the next
    such break both have the same ids."""
    before = None
    for found in _BREAK.finditer(text, start, end):
        at = found.start()
        if at <= start:
            continue
        i, j = np.searchsorted(left.ends, at, "right"), np.searchsorted(right.ends, at, "right")
        if np.searchsorted(left.starts, at) != i or np.searchsorted(right.starts, at) != j:
            continue
        if before and i > before[0] and np.array_equal(left.ids[before[0] : i], right.ids[before[1] : j]):
            return before
        before = int(i), int(j)
    return None


def encode(tokenizer: ByteCodec | LibraryCodec, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> np.ndarray:
    """The ids of a whole text, of any length.

    A text longer than ``chunk`` characters is encoded in overlapping chunks, which are joined
    where both sides provably agree. Where an overlap holds no such place it is doubled; where a
    whole chunk holds none, it is encoded anew together with as much again.
    """
    if len(text) <= chunk:
        return tokenizer.ids(text)

    def part(first: int, last: int) -> Tokens:
        found = tokenizer.tokens(text[first:last])
        return Tokens(found.ids, found.starts + first, found.ends + first)

    done: list[np.ndarray] = []
    start, end, shared = 0, chunk, overlap
    left = part(start, end)
    while end < len(text):
        if end - shared <= start:
            end = min(end + max(chunk, end - start), len(text))
            left, shared = part(start, end), overlap
            continue
        further = min(end + chunk, len(text))
        right = part(end - shared, further)
        joint = _splice(text, left, right, end - shared, end)
        if joint is None:
            shared *= 2
            continue
        done.append(left.ids[: joint[0]])
        left = right.part(joint[1])
        start = int(left.starts[0]) if len(left.starts) else end
        end, shared = further, overlap
    return np.concatenate([*done, left.ids])
