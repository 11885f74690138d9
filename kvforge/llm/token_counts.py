"""Exact token counts of whole texts, however long."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from kvforge.llm.tokenizer import CHUNK, OVERLAP, codec, encode, read_tokenizer


def token_count(spark: SparkSession, text: Column, tokenizer: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> Column:
    """How many tokens the tokenizer file at path ``tokenizer`` gives for each text.

    No special tokens are added; their strings in a text count as the file's library treats them.
    A null text has none. Texts over ``chunk`` characters are encoded in overlapping chunks.
    """
    content = spark.sparkContext.broadcast(read_tokenizer(tokenizer))

    @arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        tokens = codec(content.value)
        return pa.array([len(encode(tokens, t.as_py() or "", chunk, overlap)) for t in texts], pa.int64())

    return count(text)
