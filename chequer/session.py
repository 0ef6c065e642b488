"""Spark session settings the library relies on.

Timestamps are UTC instants, casts are strict (ANSI), Parquet timestamps are
written as microsecond instants, and adaptive execution re-plans joins and
skewed partitions at runtime.
"""

from __future__ import annotations

import tempfile
import uuid
from functools import lru_cache

from pyspark.sql import SparkSession

SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sorted keys shrink to a few bytes a row in a shuffle, and one task sorts
    # and joins them several times: the usual 64 MB would take it gigabytes.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # Windows, aggregates and joins of the lap build are all keyed by
    # (session_key, driver_number, ...): let a partitioning on the car key
    # serve a join on the longer lap key instead of shuffling the laps again.
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Overwrites replace only the partitions a write touches.
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SQL_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(
    cores: int = 8, shuffle_partitions: int = 8, app: str = "chequer", driver_memory: str = "8g"
) -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
    )
    for key, value in SQL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


@lru_cache(maxsize=1)
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="chequer-work-")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and work tables
    (``spark.checkpoint.dir``). A local-mode session without one gets a
    fresh local folder; on a cluster the setting is required, since a
    machine-local folder is not visible to every executor."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder and spark.sparkContext.master.startswith("local"):
        folder = _local_root()
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return folder.rstrip("/")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root, unique to this run."""
    return f"{checkpoint_root(spark)}/chequer/{purpose}/{uuid.uuid4().hex}"
