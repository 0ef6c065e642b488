"""Raw and built tables stored as Parquet under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """``root/name.parquet`` (a file or a folder of part files)."""
    return spark.read.parquet(table_path(root, name))


def write_table(df: DataFrame, root: str, name: str, partition_by: list[str] | None = None) -> int:
    """Replace ``root/name.parquet`` in full; returns the rows written,
    counted by an observation during the write (no second pass)."""
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    seen = Observation(f"rows_{name}")
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(table_path(root, name))
    return int(seen.get["rows"])
