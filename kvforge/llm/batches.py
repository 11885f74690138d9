"""How many texts a Python task receives at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS = 1000


def bound_batches(spark: SparkSession) -> None:
    """Let the session send at most 1,000 rows to Python at a time, or fewer where it says so.

    Spark's own 10,000 are meant for short rows; as many whole texts take hundreds of megabytes on
    both sides. The setting stays, because a job is planned only when its result is asked for.
    """
    now = int(spark.conf.get(_ROWS))
    if now <= 0 or now > TEXTS:
        spark.conf.set(_ROWS, str(TEXTS))
