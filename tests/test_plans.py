"""Plan shape of the builds: no nested-loop join, no Python function in the
plan, filters pushed into the laps scan."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from chequer import jobs
from chequer.plans import races
from chequer.plans.catalog import Tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_lap_times_plan(spark, root):
    plan = plan_text(Tables(spark, root).lap_times)
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scans = [block for block in plan.split("\n\n") if "Scan parquet" in block and "laps.parquet" in block]
    assert scans and all("PushedFilters: [IsNotNull(session_key), IsNotNull(driver_number)]" in b for b in scans)


def test_season_stats_plan_has_no_python(spark, root):
    plan = plan_text(Tables(spark, root).driver_season_stats)
    assert "Python" not in plan and "NestedLoop" not in plan


def test_seasons_are_summed_by_car_before_sessions_join(spark, root):
    """Sessions meet one row per car, so the laps are planned once."""
    tables = Tables(spark, root)
    laps = plan_text(tables.lap_times).count("laps.parquet]")
    assert laps > 0
    assert plan_text(jobs.season_pace(spark, root)).count("laps.parquet]") <= laps
    assert plan_text(tables.driver_season_stats).count("laps.parquet]") <= laps


def test_overlapping_stints_are_not_broadcast(spark, root):
    """All stints of all cars must not gather on the driver."""
    assert "Broadcast" not in plan_text(jobs.overlapping_stints(spark, root))


def test_team_lookup_reads_each_season_once(spark, root):
    """A frame that ends at the last row is read again for every row."""
    tables = Tables(spark, root)
    plan = plan_text(races.car_teams(tables.raw("laps"), tables.raw("drivers"), tables.sessions))
    assert "last(" in plan
    assert "unboundedfollowing" not in plan.lower()


def test_well_packed_rows_spread_over_tasks(spark, root):
    """Rows that shrink in a shuffle must not gather in few tasks."""
    Tables(spark, root)
    option = "spark.sql.adaptive.coalescePartitions.parallelismFirst"
    spark.conf.set(option, "false")
    try:
        grouped = spark.range(4_000_000).groupBy("id").count()
        assert grouped.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.unset(option)
