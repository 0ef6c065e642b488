"""Least-squares effects of units that meet in groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.session import work_folder


def _stored(df: DataFrame) -> DataFrame:
    path = work_folder(df.sparkSession, "effects")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _unit_sums(rows: DataFrame, value: str) -> DataFrame:
    """Per unit, the sum of its values' distances from their group's mean."""
    means = rows.groupBy("group").agg(F.avg(value).alias("_mean"))
    return rows.join(means, "group").groupBy("unit").agg(F.sum(F.col(value) - F.col("_mean")).alias("_sum"))


def unit_effects(rows: DataFrame, tolerance: float = 1e-11, max_steps: int = 1000) -> DataFrame:
    """``unit`` and ``effect`` of the model value = group term + unit term.

    ``rows`` has ``group``, ``unit`` and ``value``, none null. The terms
    minimise the sum of squared errors. Among units linked by shared groups,
    directly or through others, the effects have mean 0; a unit that shares no
    group has effect 0.

    Conjugate gradients over Spark tables: each step sums over the rows by
    group and by unit, so neither a matrix nor a list of units reaches one task
    or the driver. Starting from 0, every step keeps the mean of each linked
    set of units at 0. Raises when ``max_steps`` do not reach the tolerance.
    """
    rows = _stored(rows.select("group", "unit", "value"))
    state = _stored(
        _unit_sums(rows, "value").select("unit", F.lit(0.0).alias("effect"), F.col("_sum").alias("rest"), F.col("_sum").alias("step"))
    )
    first = rest = state.agg(F.sum(F.col("rest") ** 2)).first()[0] or 0.0
    scale = rows.agg(F.sum(F.col("value") ** 2)).first()[0] or 0.0
    for _ in range(max_steps):
        if rest <= max(first * tolerance**2, scale * 1e-30):
            return state.select("unit", "effect")
        turned = _unit_sums(rows.join(state.select("unit", "step"), "unit"), "step")
        moved = _stored(state.join(turned, "unit"))
        length = rest / moved.agg(F.sum(F.col("step") * F.col("_sum"))).first()[0]
        moved = moved.select(
            "unit", (F.col("effect") + length * F.col("step")).alias("effect"),
            (F.col("rest") - length * F.col("_sum")).alias("rest"), "step",
        )
        before, rest = rest, moved.agg(F.sum(F.col("rest") ** 2)).first()[0]
        state = moved.withColumn("step", F.col("rest") + rest / before * F.col("step"))
    raise RuntimeError(f"effects not found in {max_steps} steps")
