"""Session-level helpers: shared scratch folders, size-checked broadcasts, settings.

Intermediate results that must outlive one job (checkpoints, staged files) go under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared storage on a
real cluster, so nothing here writes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the jobs are tuned for. Static broadcast joins are off, so a table is broadcast
# either after a size check in code or by adaptive execution from measured shuffle sizes.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    It is ``spark.checkpoint.dir`` when the cluster names one. When it is unset, a folder
    inside the SQL warehouse (``spark.sql.warehouse.dir``, the session's own shared table
    storage) is used instead.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            warehouse = spark.conf.get("spark.sql.warehouse.dir")
            named = f"{warehouse.rstrip('/')}/_checkpoints"
        spark.sparkContext.setCheckpointDir(named)
        root = spark.sparkContext.getCheckpointDir()
    return root


def use_checkpoint_dir_if_unset(spark: SparkSession, folder: str) -> str:
    """Set the checkpoint folder only when the session has none, and return the one in use."""
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get(
        "spark.checkpoint.dir", None
    ):
        spark.sparkContext.setCheckpointDir(folder)
    return checkpoint_root(spark)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never-used folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count stops at ``max_rows + 1``, so the check costs little even on a large input.
    Beyond the bound the plain DataFrame is returned and the join shuffles.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def spread(df: DataFrame, min_partitions: int = 16) -> DataFrame:
    """Round-robin a small ``df`` over more tasks when its scan gives fewer than that many.

    A scan of ``min_partitions`` splits or more is never shuffled, whatever the cluster's size,
    so at most that many splits move.
    """
    wanted = min(min_partitions, default_parallelism(df.sparkSession))
    return df.repartition(wanted) if df.rdd.getNumPartitions() < wanted else df
