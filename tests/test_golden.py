"""Hand-checked results on the small fixture weekend."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chequer import sinks
from chequer.plans import contracts, models, refresh
from tests.fixtures import raw_tables


@pytest.fixture(scope="module")
def built(spark):
    raw = raw_tables(spark)
    sessions = models.build_sessions(raw["sessions"])
    lap_times = models.build_lap_times(raw["laps"], raw["stints"], raw["pit"], raw["race_control"], sessions)
    seasons = models.build_driver_seasons(raw["drivers"], sessions)
    stats = models.build_driver_season_stats(lap_times, sessions, seasons)
    return {"sessions": sessions, "lap_times": lap_times, "driver_seasons": seasons, "driver_season_stats": stats}


def test_sessions_unchanged(built):
    assert built["sessions"].count() == 5


def test_driver_seasons(built):
    rows = {(r.driver_number, r.year): r.team_name for r in built["driver_seasons"].collect()}
    assert rows == {
        (1, 2024): "Red Bull Racing", (44, 2024): "Mercedes",
        (1, 2023): "Oracle Red Bull Racing", (44, 2023): "Mercedes-AMG Petronas F1 Team",
    }


def test_lap_times_counts(built):
    lt = built["lap_times"]
    assert lt.count() == 36
    compounds = {r.compound: r["count"] for r in lt.groupBy("compound").count().collect()}
    assert compounds == {"SOFT": 9, "MEDIUM": 15, "HARD": 9, "UNKNOWN": 3}
    agg = lt.agg(
        F.count_if("under_safety_car").alias("sc"), F.count_if("under_vsc").alias("vsc"),
        F.count_if("is_pit_out_lap").alias("out"), F.count("pit_duration").alias("pit"),
        F.count_if(F.col("lap_duration").isNull()).alias("untimed"),
    ).first()
    assert (agg.sc, agg.vsc, agg.out, agg.pit, agg.untimed) == (6, 2, 4, 4, 2)


def test_season_stats(built):
    rows = {(r.driver_number, r.year): r for r in built["driver_season_stats"].collect()}
    d1 = rows[(1, 2024)]
    assert (d1.total_laps, d1.total_race_laps, d1.total_pit_stops) == (18, 12, 2)
    assert d1.avg_lap_duration_seconds == Decimal("92.740")
    assert d1.fastest_lap_seconds == Decimal("88.789")
    assert d1.avg_pit_duration_seconds == Decimal("24.123")  # 24.1225 rounds half up
    assert (d1.laps_under_safety_car, d1.laps_under_vsc) == (2, 1)
    assert (d1.soft_lap_count, d1.medium_lap_count, d1.hard_lap_count) == (6, 6, 0)
    d44 = rows[(44, 2024)]
    assert d44.avg_pit_duration_seconds == Decimal("24.623")
    assert (d44.soft_lap_count, d44.medium_lap_count, d44.hard_lap_count) == (0, 6, 6)
    for car in (1, 44):
        r = rows[(car, 2023)]
        assert (r.total_laps, r.total_race_laps, r.total_pit_stops, r.soft_lap_count) == (0, 0, 0, 0)
        assert r.avg_lap_duration_seconds is None and r.fastest_lap_seconds is None
        assert r.avg_pit_duration_seconds is None


def test_all_checks_pass(built):
    tables = {n: built[n] for n in ("sessions", "lap_times", "driver_season_stats")}
    report = contracts.validate_contracts(tables).collect()
    assert len(report) == 23
    assert all(r.passed for r in report), [r for r in report if not r.passed]
    tests = contracts.run_model_tests(tables).collect()
    assert len(tests) == 26
    assert all(r.failures == 0 for r in tests)
    assert contracts.contract_failing_rows(tables).count() == 0


def test_tables_that_pass_every_check_are_published(spark, tmp_path):
    raw, out = raw_tables(spark), str(tmp_path)
    version, counts = refresh.build_all(spark, raw.__getitem__, out)
    published, report = refresh.publish_gold_tables(spark, out, version, counts)
    assert all(r.passed for r in report.collect())
    assert {(r.table, r.rows, r.published) for r in published.collect()} == {
        ("sessions", 5, True), ("lap_times", 36, True), ("driver_season_stats", 4, True)
    }
    assert sinks.read_current(spark, out, "lap_times").count() == 36
    later, counts = refresh.build_all(spark, raw.__getitem__, out)
    refused, _ = refresh.publish_gold_tables(spark, out, later, counts, year_max=2023)
    assert {r.published for r in refused.collect()} == {False}
    assert sinks.current_version(spark, out) == version
