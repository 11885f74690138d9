"""Column expressions for the text rules: lines of a file, comma fields of a line, words.

All of these are built-in Spark expressions, so they run inside the JVM and whole-stage
code generation; no Python is involved per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvforge.functions.columns import as_column

# The characters stripped from both ends of a field: every code point from U+0000 to U+0020.
LOW_CHARS = "".join(chr(code) for code in range(0x21))

# One line break at the very end of the text (\z, because $ also matches before a final break).
FINAL_LINE_BREAK = r"\n\z"

FIELD_SEPARATOR = ","


def file_lines(content) -> Column:
    """Lines of a whole file's text as array<string>.

    A line ends at LF, CR or CRLF. A final line ending starts no further line, empty text has
    no lines, and NULL text gives NULL (which explodes to nothing).
    """
    content = as_column(content)
    # Every ending becomes LF first: a text is cut at one character far faster than at a pattern.
    text = F.replace(content, F.lit("\r\n"), F.lit("\n"))
    text = F.replace(text, F.lit("\r"), F.lit("\n"))
    body = F.regexp_replace(text, FINAL_LINE_BREAK, "")
    return F.when(content == "", F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))


def line_tokens(line) -> Column:
    """Comma-separated fields of one line as array<string>.

    An empty line is one empty field. Otherwise trailing commas are dropped; if nothing is
    left the line has no fields, else every comma splits and empty fields are kept. There
    is no quoting.
    """
    line = as_column(line)
    kept = F.rtrim(line, F.lit(FIELD_SEPARATOR))
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(kept == "", F.array().cast("array<string>"))
        .otherwise(F.split(kept, FIELD_SEPARATOR, -1))
    )


def has_tokens(content) -> Column:
    """Whether a file's text gives at least one token (any line with a comma field)."""
    return F.exists(file_lines(content), lambda line: F.size(line_tokens(line)) > 0)


def strip_low(text) -> Column:
    """Remove every character at or below U+0020 from both ends."""
    return F.btrim(as_column(text), F.lit(LOW_CHARS))


def word_of(token) -> Column:
    """The word a token gives: full Unicode upper-casing, then strip_low.

    Spark's upper applies the full, locale-independent case mapping (so a sharp s becomes
    two letters). No Unicode normalization is applied.
    """
    return strip_low(F.upper(as_column(token)))


def line_words(line) -> Column:
    """Words of one line, in field order, as array<string>."""
    return F.transform(line_tokens(line), word_of)


def code_points(text) -> Column:
    """Length in Unicode code points, as bigint."""
    return F.length(as_column(text)).cast("bigint")
