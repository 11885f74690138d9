"""Small document tables for the corpus operators. All texts are made up for the tests."""

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """A function from ``{doc_id: text}`` or ``[(doc_id, text)]`` to a table with clashing extra columns."""

    def table(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(n, t, None, "a", 7, None, 0.5) for n, t in rows], SCHEMA)

    return table


@pytest.fixture(scope="session")
def prose():
    """A function to invented texts of some words, from a small or large vocabulary."""

    def text(seed, words, vocabulary=4000):
        draw = random.Random(seed)
        return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))

    return text
