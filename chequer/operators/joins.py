"""Joins of small tables to large facts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def join_dimension(
    facts: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    car_keys: Sequence[str] = ("session_key", "driver_number"),
) -> DataFrame:
    """Join a dimension table to large facts on ``key``.

    ``car_keys`` is a finer key of the facts that includes ``key``. The
    dimension is first expanded to the distinct ``car_keys`` of the facts, a
    table far smaller than the facts, and joined on those. The facts are never
    shuffled by ``key`` alone, where one hot value would gather a large share
    of them into one task. Facts with a null part of ``car_keys`` match
    nothing.
    """
    cars = facts.select(*car_keys).distinct()
    return facts.join(cars.join(dim, key), list(car_keys), how)
