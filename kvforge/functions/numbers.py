"""Strict number parsing and the text form of doubles.

Spark's casts are more lenient than the matrix file rules (a cast to bigint accepts
"1.5", a cast to double accepts "1.5d" and "inf"), so every field is first matched against
a pattern and only then cast. The checks stay JVM-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from kvforge.functions.columns import as_column

# An integer: an optional sign, then ASCII digits only.
INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
# A double: decimal digits with optional fraction and exponent, or NaN or Infinity; optional sign.
DOUBLE_PATTERN = r"\A[+-]?(?:(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)\z"


def strict_long(text) -> Column:
    """The field as bigint, or NULL when it is not an integer within signed 64 bits."""
    text = as_column(text)
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def strict_double(text) -> Column:
    """The field as double, or NULL when it is not a decimal number, NaN or Infinity."""
    text = as_column(text)
    return F.when(
        text.rlike(DOUBLE_PATTERN),
        F.when(text.endswith("NaN"), F.lit(float("nan"))).otherwise(text.try_cast("double")),
    )


def double_text(value) -> Column:
    """A double as text: shortest digits that read back to the same value, at least one
    digit after the point, scientific form (1.0E7, 1.0E-4) outside [0.001, 10^7).

    Zero of either sign prints as 0.0; NaN and infinities print as NaN, Infinity and
    -Infinity.
    """
    value = as_column(value)
    return F.when(value == 0.0, F.lit("0.0")).otherwise(value.cast("string"))


def positive_zero(value) -> Column:
    """Turn -0.0 into 0.0 and leave every other value as it is."""
    value = as_column(value)
    return F.when(value == 0.0, F.lit(0.0)).otherwise(value)
