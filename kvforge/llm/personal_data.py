"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# In the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")

# An address is found by its @ and domain; its local part is then read backwards, so that a long
# run of letters is read once. The other patterns begin where a run begins, for the same reason.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9]){13,}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

# Words near a span that speak for its kind.
_CONTEXT = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "server", "address", "host"),
    "card": ("card", "visa", "mastercard", "credit", "payment"),
    "phone": ("phone", "call", "tel", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "konto"),
    "ssn": ("ssn", "social security", "tax"),
}
# What a confirmed pattern alone is worth, and what a context word adds.
_SCORE = {"email": 0.8, "ip": 0.6, "card": 0.7, "phone": 0.6, "iban": 0.8, "ssn": 0.3}
# Letters of account numbers count as 10 to 35.
_VALUES = str.maketrans({c: str(int(c, 36)) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
_NEAR, _BONUS, _LEAST = 40, 0.2, 0.5


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    odd, even = map(int, digits[-1::-2]), (int(d) * 2 for d in digits[-2::-2])
    return (sum(odd) + sum(d - 9 * (d > 9) for d in even)) % 10 == 0


def mod97(account: str) -> bool:
    """Whether an international account number has remainder 1, its first four characters last."""
    return int((account[4:] + account[:4]).translate(_VALUES)) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    at = 0
    while found := _IBAN.search(text, at):
        start, end = found.span()
        # What follows may be a number too, so the search goes on from the next group or the number's end.
        at = text.find(" ", start, end) + 1 or end
        # The number may be followed by words in capitals: the longest valid beginning counts.
        while end - start >= 15:
            if mod97(text[start:end].replace(" ", "")):
                yield start, end
                at = end
                break
            end = text.rfind(" ", start, end)


def _ssn(text: str) -> bool:
    area, group, serial = text.split("-")
    return area not in ("000", "666") and area < "900" and group != "00" and serial != "0000"


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by start, then kind; characters, end exclusive.

    Spans of one kind don't overlap. Addresses, cards and phone numbers are listed whatever their
    score; account and social security numbers only from 0.5.
    """
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 14 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    found += [("iban", *span) for span in _ibans(text)]
    found += [("ssn", *m.span()) for m in _SSN.finditer(text) if _ssn(m[0])]

    scored = []
    for kind, start, end in found:
        near = f"{text[max(0, start - _NEAR) : start]} {text[end : end + _NEAR]}".lower()
        score = _SCORE[kind] + _BONUS * any(re.search(rf"\b{word}", near) for word in _CONTEXT[kind])
        if kind not in ("iban", "ssn") or score >= _LEAST:
            scored.append((kind, start, end, round(score, 2)))
    return sorted(scored, key=lambda s: (s[1], KINDS.index(s[0])))


def personal_spans(text: Column) -> Column:
    """The spans of :func:`find_spans` as an array of structs; a null text has none."""

    @arrow_udf("array<struct<kind:string,start:bigint,end:bigint,score:double>>")
    def spans(texts: pa.Array) -> pa.Array:
        rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t.as_py() or "")] for t in texts]
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]
        return pa.array(rows, pa.list_(pa.struct(fields)))

    return spans(text)
