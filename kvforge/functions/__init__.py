"""Column expressions: the text and number rules every operator shares."""

from kvforge.functions.numbers import (
    double_text,
    positive_zero,
    strict_double,
    strict_long,
)
from kvforge.functions.text import (
    LOW_CHARS,
    code_points,
    file_lines,
    has_tokens,
    line_tokens,
    line_words,
    strip_low,
    word_of,
)

__all__ = [
    "LOW_CHARS",
    "code_points",
    "double_text",
    "file_lines",
    "has_tokens",
    "line_tokens",
    "line_words",
    "positive_zero",
    "strict_double",
    "strict_long",
    "strip_low",
    "word_of",
]
