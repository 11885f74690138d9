"""Brute-force Python versions of the text rules, for checking the Spark queries."""

from __future__ import annotations

import re
from collections import Counter

LOW = "".join(chr(c) for c in range(0x21))


def lines(content):
    if content is None or content == "":
        return []
    body = re.sub(r"(\r\n|\r|\n)\Z", "", content)
    return re.split(r"\r\n|\r|\n", body)


def tokens(line):
    if line == "":
        return [""]
    kept = line.rstrip(",")
    return [] if kept == "" else kept.split(",")


def word(token):
    return token.upper().strip(LOW)


def line_words(line):
    return [word(t) for t in tokens(line)]


def file_words(content):
    return [w for line in lines(content) for w in line_words(line)]


def word_count(contents):
    counts = Counter()
    for c in contents:
        counts.update(file_words(c))
    return counts


def per_file_counts(files):
    """{file_id: Counter(word)} for files with at least one token."""
    out = {}
    for fid, content in files:
        c = Counter(file_words(content))
        if c:
            out[fid] = c
    return out
