"""Alerts for folders that stop receiving files, from a stream of arriving file rows.

A folder's files form a session as long as each arrives within the allowed time after the one
before. A session that ends is a silence, and it has ended once any folder receives a file later than
that. Spark keeps one state row per open session; its sink writes every ended one once.

Watermarks count whole milliseconds, but two files may be microseconds apart. The stream therefore runs
on a clock of its own, on which a microsecond of arrival time lasts a millisecond.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def silent_folders(files: DataFrame, after: timedelta = timedelta(hours=1), arrived: str = "arrived_at") -> DataFrame:
    """``(folder_id, last_arrived_at, alert_at)`` once per silence longer than ``after``, for an
    append-mode sink such as :func:`kvforge.streaming.wordcount.start_final_windows`.

    ``files`` must arrive in order of their ``arrived`` column (``timestamp_ntz``). A file that
    arrives exactly ``after`` the last one prevents the alert. Files of one moment give one alert at
    most, and rows without a time are left out.
    """
    micros = after // timedelta(microseconds=1)
    clock = F.timestamp_millis(F.unix_micros(F.col(arrived).cast("timestamp")))
    # Half a tick more than allowed, so that no file falls on the very end of a session.
    session = F.session_window("_clock", f"{micros} milliseconds 500 microseconds")
    ended = (
        files.where(F.col(arrived).isNotNull())
        .select("folder_id", F.col(arrived).alias("_arrived"), clock.alias("_clock"))
        .withWatermark("_clock", "0 seconds")
        .groupBy("folder_id", session)
        .agg(F.max("_arrived").alias("last_arrived_at"))
    )
    return ended.select("folder_id", "last_arrived_at", (F.col("last_arrived_at") + F.lit(after)).alias("alert_at"))
