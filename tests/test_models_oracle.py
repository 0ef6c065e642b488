"""The core builds agree with their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from chequer.plans import reference_sql as ref
from chequer.plans.catalog import Tables
from tests.compare import assert_same


@pytest.fixture(scope="module")
def tables(spark, root):
    return Tables(spark, root)


def test_sessions(tables, duck):
    assert_same(tables.sessions, duck, ref.BUILT_SESSIONS)


def test_driver_seasons(tables, duck):
    assert_same(tables.driver_seasons, duck, ref.BUILT_DRIVER_SEASONS)


def test_lap_times(tables, duck):
    assert_same(tables.lap_times, duck, ref.BUILT_LAP_TIMES)


def test_driver_season_stats(tables, duck):
    assert_same(tables.driver_season_stats, duck, ref.BUILT_DRIVER_SEASON_STATS)


def test_season_pace(tables, duck):
    from chequer.plans.models import season_pace

    assert_same(season_pace(tables.lap_times, tables.sessions), duck, ref.SEASON_PACE)
