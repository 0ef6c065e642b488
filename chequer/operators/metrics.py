"""Conditional aggregates and anchored metric joins."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def count_where(cond: Column) -> Column:
    """Rows for which ``cond`` is true (0 when none)."""
    return F.count_if(F.coalesce(cond, F.lit(False)))


def count_by_value(column: str | Column, values: Mapping[str, str], scope: Column | None = None) -> list[Column]:
    """One count per fixed value: ``{output_name: value}``; other values get
    no column. ``scope`` restricts the rows counted."""
    c = F.col(column) if isinstance(column, str) else column
    out = []
    for name, value in values.items():
        cond = c == F.lit(value)
        if scope is not None:
            cond = scope & cond
        out.append(count_where(cond).alias(name))
    return out


def attach_metrics(
    spine: DataFrame,
    metrics: DataFrame,
    on: Sequence[str],
    zero_fill: Sequence[str] = (),
    cast: Mapping[str, str] | None = None,
) -> DataFrame:
    """Left join metrics onto the rows the spine decides exist; counts that
    are absent become 0, other metrics stay null. Keys match null-safely, so
    a null key part (an unknown year) is a value of its own."""
    m = metrics.select(*[F.col(k).alias(f"_m_{k}") for k in on], *[c for c in metrics.columns if c not in on])
    cond = [spine[k].eqNullSafe(m[f"_m_{k}"]) for k in on]
    out = spine.join(m, on=cond, how="left").drop(*[f"_m_{k}" for k in on])
    for c in zero_fill:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0)))
    for c, t in (cast or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    return out
