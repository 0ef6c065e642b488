"""Best record per key (top-1 per group)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys`` value (nulls group together), the first under
    ``order``. Spark plans the ``row_number() = 1`` filter as a window group
    limit, so a partial top-1 runs before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def total_order(columns: Sequence[str]) -> list[Column]:
    """Ascending, nulls-last tie-breakers over ``columns``, to make a pick
    deterministic once the meaningful ordering is exhausted."""
    return [F.asc_nulls_last(c) for c in columns]
