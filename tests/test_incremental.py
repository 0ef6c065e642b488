"""Load-by-load and streamed builds equal the batch builds."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from chequer import jobs, schemas, sinks
from chequer.plans import refresh
from chequer.plans.catalog import Tables
from chequer.streaming import laps
from tests.compare import spark_rows
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def fresh() -> str:
    return tempfile.mkdtemp(prefix="chequer-inc-")


def test_incremental_lap_times_equal_batch(spark, small):
    got = jobs.incremental_lap_times(spark, small, out=fresh())
    assert spark_rows(got) == spark_rows(jobs.build_lap_times(spark, small))


def test_incremental_season_stats_equal_batch(spark, small):
    got = jobs.incremental_season_stats(spark, small, out=fresh())
    assert spark_rows(got) == spark_rows(jobs.build_driver_season_stats(spark, small))


def test_stream_lap_times_restart(spark, small):
    out = fresh()
    first = jobs.stream_lap_times(spark, small, out=out)
    again = jobs.stream_lap_times(spark, small, out=out)  # restart from the checkpoint: nothing new
    want = spark_rows(jobs.build_lap_times(spark, small))
    assert spark_rows(first) == want
    assert spark_rows(again) == want


def test_stream_flags_equal_batch(spark, small):
    got = jobs.stream_race_control_flags(spark, small, out=fresh())
    assert spark_rows(got) == spark_rows(jobs.lap_event_flags(spark, small))
    assert os.path.isdir(small)


def test_full_refresh_report_and_rerun(spark):
    root = data_dir("sf0.01")
    out = fresh()
    first = spark_rows(jobs.full_refresh(spark, root, out=out))
    assert first == spark_rows(jobs.validate_contracts(spark, root))
    assert spark_rows(jobs.full_refresh(spark, root, out=out)) == first


def test_full_refresh_loads_when_every_range_succeeds(spark, small):
    report = jobs.full_refresh(spark, small, out=fresh()).collect()
    assert len(report) == 23


def copy_of(spark, small, folder, **changed):
    """A folder with the raw tables, some of them replaced."""
    for name in schemas.RAW_FEEDS:
        changed.get(name, spark.read.parquet(f"{small}/{name}.parquet")).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_of_part_files(spark, small):
    tables = Tables(spark, small)
    one = tables.raw("race_control").agg(F.min("session_key")).first()[0]
    root = copy_of(
        spark, small, fresh() + "/tables",
        laps=tables.raw("laps").repartition(3), race_control=tables.raw("race_control").where(F.col("session_key") == one),
    )
    got = laps.stream_lap_times(spark, root, fresh(), files_per_batch=2)
    assert spark_rows(got) == spark_rows(jobs.build_lap_times(spark, root))
    flags = laps.stream_race_control_flags(spark, root, fresh())
    assert spark_rows(flags) == spark_rows(jobs.lap_event_flags(spark, root))


def test_stop_between_write_and_commit_keeps_the_old_table(spark, monkeypatch):
    path = fresh()
    old = spark.createDataFrame([(1, "a"), (2, "b")], "part int, v string")
    sinks.replace_partitions(spark, path, old, "part", old)
    new = spark.createDataFrame([(1, "c")], "part int, v string")
    with monkeypatch.context() as patched:
        patched.setattr(sinks, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            sinks.replace_partitions(spark, path, new, "part", old)
    assert spark_rows(sinks.read_partitions(spark, path)) == spark_rows(old.select("part", "v"))
    sinks.replace_partitions(spark, path, new, "part", old)  # partition 2 has no new rows and goes
    assert spark_rows(sinks.read_partitions(spark, path)) == spark_rows(new)


def test_failed_load_writes_only_its_steps(spark):
    out = fresh()
    jobs.full_refresh(spark, data_dir("sf0.01"), out=out).collect()  # this log has ranges that fail
    assert os.listdir(out) == ["steps"]


def test_load_markers_exceed_earlier_ones(spark, small):
    tables = Tables(spark, small)
    late = tables.raw("sessions").withColumn("_load_id", F.lit("9999999999.000001"))
    root = copy_of(spark, small, fresh() + "/tables", sessions=late)
    tables.raw("api_responses").write.parquet(f"{root}/api_responses.parquet")
    assert float(jobs.load_sessions_snapshot(spark, root).first()["_load_id"]) > 9999999999.000001


def test_publication_needs_passing_checks(spark, small):
    tables, out = Tables(spark, small), fresh()
    version, counts = refresh.build_all(spark, tables.raw, out)
    published, report = refresh.publish_gold_tables(spark, out, version, counts)
    passed = all(r.passed for r in report.collect())
    assert {r.published for r in published.collect()} == {passed}
    assert (sinks.current_version(spark, out) == version) == passed
    refused, _ = refresh.publish_gold_tables(spark, out, version, counts, year_max=2000)
    assert {r.published for r in refused.collect()} == {False}
