import random
import re
import time

import pytest

from kvforge.llm.personal_data import find_spans, luhn, mod97, personal_spans

# The patterns as they read most plainly; all numbers below are made up.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def expected(text):
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 14 <= len(digits) <= 19 and luhn(digits),
                "phone": 10 <= len(digits) <= 15,
            }[kind]:
                yield m.start(), rank, kind, m.end()


def test_base_kinds_match_plain_patterns():
    draw = random.Random(6)
    parts = ["a@b.c", "@", ".", "1", "4111 1111 1111 1111", "+1 (017) 555-7713", "10.0.0.255", "-", " ", "é", "x", "99", "+", "256", "%"]
    found = 0
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 14)))
        got = [(s, k, e) for k, s, e, _ in find_spans(text) if k in PLAIN]
        assert got == [(s, k, e) for s, _, k, e in sorted(expected(text))], text
        found += len(got)
    assert found > 1000


def test_checksums():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765431")


def test_confirmed_account_numbers_and_context():
    spans = find_spans("Pay to IBAN GB82 WEST 1234 5698 7654 32 NOW or GB82 WEST 1234 5698 7654 31")
    assert [s[:3] for s in spans] == [("iban", 12, 39)]
    # Example numbers, not real accounts; the third has a wrong check digit.
    numbers = ["DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32", "GB82 WEST 1234 5698 7654 31", "DE89370400440532013000"]
    text = " ".join(numbers + numbers[:1])
    assert [text[s:e] for kind, s, e, _ in find_spans(text) if kind == "iban"] == [numbers[n] for n in (0, 1, 3, 0)]
    assert find_spans("code 123-45-6789") == []
    assert find_spans("my social security number is 123-45-6789") == [("ssn", 29, 40, 0.5)]
    near, alone = find_spans("call +1 (017) 555-7713"), find_spans("see +1 (017) 555-7713")
    assert near[0][3] > alone[0][3]


@pytest.mark.parametrize("letter", ["a", "1", ".", "1.", "@", "+1", "1 ", "A1", "a@", "+", "AB12 "])
def test_long_runs_take_linear_time(letter):
    began = time.process_time()
    find_spans(letter * 200_000)
    assert time.process_time() - began < 10


def test_nulls_and_repeated_rows(documents):
    docs = documents([(1, None), (2, ""), (3, "é a@b.com"), (3, "é a@b.com")])
    got = docs.select(personal_spans(docs.text).alias("s")).collect()
    assert [[tuple(s)[:3] for s in r.s] for r in got] == [[], [], [("email", 2, 9)], [("email", 2, 9)]]
