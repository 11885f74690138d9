"""From file rows to tokens and words.

A file row carries its whole text. Lines come from ``file_lines``, comma fields from
``line_tokens``, words from ``word_of``; everything is a built-in expression followed by
``explode``, so tokenizing stays in one code-generated stage with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kvforge.functions.text import file_lines, line_tokens, word_of


def tokenize_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row ``token`` per comma field of each line, keeping the ``keep`` columns."""
    return lines.select(*[F.col(c) for c in keep], F.explode(line_tokens(F.col(line))).alias("token"))


def tokenize(files: DataFrame, id_col: str = "file_id", content: str = "content") -> DataFrame:
    """One row ``(file_id, token)`` per comma field of every line of every file.

    NULL text gives nothing; a line of only commas gives nothing; an empty line gives one
    empty token.
    """
    lines = files.select(F.col(id_col), F.explode(file_lines(F.col(content))).alias("line"))
    return tokenize_lines(lines, keep=(id_col,))


def normalize_tokens(tokens: DataFrame, token: str = "token", keep: Sequence[str] = ("file_id",)) -> DataFrame:
    """Each token as its word with weight ``n = 1``."""
    return tokens.select(
        *[F.col(c) for c in keep],
        word_of(F.col(token)).alias("word"),
        F.lit(1).cast("bigint").alias("n"),
    )


def words_of_files(
    files: DataFrame,
    keep: Sequence[str] = ("file_id",),
    content: str = "content",
) -> DataFrame:
    """One row ``(keep..., word)`` per token of every file."""
    lines = files.select(*[F.col(c) for c in keep], F.explode(file_lines(F.col(content))).alias("_line"))
    return words_of_lines(lines, "_line", keep)


def words_of_lines(lines: DataFrame, line: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """One row ``(keep..., word)`` per token of every line."""
    tokens = tokenize_lines(lines, line, keep)
    return tokens.select(*[F.col(c) for c in keep], word_of(F.col("token")).alias("word"))
