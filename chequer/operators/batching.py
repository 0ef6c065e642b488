"""Global ordinal positions and fixed-size batches without a single-task
window: rows are range-partitioned, numbered inside their partition, and
shifted by the row counts of the partitions before them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chequer.session import work_folder


def global_rank(df: DataFrame, column: str, out: str = "_rank") -> DataFrame:
    """1-based position of each row in ascending order of ``column`` (which
    should be distinct and non-null). The ordered rows are written once, so
    that positions and row counts come from the same partitions."""
    path = work_folder(df.sparkSession, "ranked")
    ordered = df.repartitionByRange(F.col(column)).sortWithinPartitions(column)
    ordered.withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = df.sparkSession.read.parquet(path).withColumn("_part", F.shiftright("_place", 33))
    parts = placed.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_place").alias("_first"))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")  # one row per written partition
    shifts = parts.select("_part", (before - F.col("_first") + 1).alias("_shift"))
    ranked = placed.join(shifts, "_part").withColumn(out, F.col("_place") + F.col("_shift"))
    return ranked.select(*df.columns, out)


def key_batches(keys: DataFrame, column: str, size: int = 25) -> DataFrame:
    """Sorted distinct non-null keys cut into consecutive batches of ``size``
    (only the last may be smaller): (batch, min_key, max_key, n_keys)."""
    distinct = keys.select(column).where(F.col(column).isNotNull()).distinct()
    ranked = global_rank(distinct, column)
    return (
        ranked.withColumn("batch", F.floor((F.col("_rank") - 1) / F.lit(size)).cast("int"))
        .groupBy("batch")
        .agg(
            F.min(column).alias("min_key"),
            F.max(column).alias("max_key"),
            F.count(F.lit(1)).cast("int").alias("n_keys"),
        )
    )
