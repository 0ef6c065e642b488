"""First loads, and all raw tables reloaded from a log and from a made-up API."""

from __future__ import annotations

import json
import os
import shutil
import subprocess
import sys
import tempfile

import pytest
from pyspark.sql import functions as F

from chequer import jobs, sinks
from chequer.sources.responses import FEED_TABLES
from chequer.sources.rest import Response, TransportError
from tests.conftest import data_dir

ALL = sorted(FEED_TABLES.values())


@pytest.fixture
def log_only(tmp_path):
    """A folder that holds the response log and no raw table."""
    shutil.copy(f"{data_dir('sf0.001')}/api_responses.parquet", tmp_path)
    return str(tmp_path)


def test_a_session_starts_without_a_configured_folder():
    code = (
        "from chequer.session import local_session, work_folder; s = local_session(cores=1);"
        "s.range(3).write.parquet(work_folder(s, 'a')); print('written', work_folder(s, 'b'))"
    )
    with tempfile.TemporaryDirectory() as empty:
        run = subprocess.run(
            [sys.executable, "-c", code], capture_output=True, text=True, timeout=120,
            env={**os.environ, "SPARK_CONF_DIR": empty},
        )
    assert "written" in run.stdout, run.stderr


def test_first_loads_need_only_the_log(spark, log_only, tmp_path):
    loads = {
        "sessions": jobs.load_sessions_snapshot, "drivers": jobs.load_drivers_snapshot, "laps": jobs.load_laps_feed,
        "pit": jobs.load_pit_feed, "stints": jobs.load_stints_feed, "race_control": jobs.load_race_control_feed,
    }
    for name, load in loads.items():
        rows = load(spark, log_only, out=f"{tmp_path}/out")
        first = {r[0] for r in rows.select("_load_id").distinct().collect()}
        assert len(first) == 1 and rows.where("session_key is not null").count() > 0, name
    again = load(spark, log_only, out=f"{tmp_path}/out").first()["_load_id"]
    assert float(again) > float(first.pop())
    assert all(r.written for r in jobs.load_range_feeds(spark, log_only, out=f"{tmp_path}/feeds").collect())


def test_reload_from_the_log(spark, log_only, tmp_path):
    out = f"{tmp_path}/raw"
    report = {r.table: r for r in jobs.reload_raw_tables(spark, log_only, out=out).collect()}
    assert sorted(report) == ALL
    tables = {name: sinks.read_current(spark, out, name) for name in ALL}
    if all(r.failed == 0 for r in report.values()):
        assert all(r.written for r in report.values())
        assert {name: t.count() for name, t in tables.items()} == {name: r.records for name, r in report.items()}
        assert len({t.agg(F.max("_load_id")).first()[0] for t in tables.values()} - {None}) == 1
    else:
        assert not any(r.written for r in report.values()) and set(tables.values()) == {None}


# A made-up source: 30 sessions, so two ranges for each feed; laps fail for a while.
def get(url: str) -> Response:
    endpoint = url.split("/v1/")[1].split("?")[0]
    if endpoint == "sessions":
        return Response(200, json.dumps([{"session_key": str(k), "session_name": "Race"} for k in range(1, 31)]))
    if endpoint == "drivers":
        return Response(200, json.dumps([{"session_key": 1, "driver_number": 4}]))
    low, high = (int(part.split("&")[0]) for part in url.replace("<=", ">=").split(">=")[1:])
    if endpoint == "pit":
        return Response(404, "")
    return Response(200, json.dumps([{"session_key": low, "driver_number": 4}, {"session_key": high, "driver_number": 4}]))


def get_without_stints(url: str) -> Response:
    if "stints" in url and ">=26" in url:
        raise TransportError("connection reset")
    return get(url)


def no_sleep(seconds: float) -> None:
    return None


def test_reload_from_the_live_source(spark, tmp_path):
    out, options = f"{tmp_path}/raw", {"base_url": "http://api.invalid", "sleep": "tests.test_loads:no_sleep"}
    found = jobs.reload_raw_tables(spark, str(tmp_path), out=out, transport="tests.test_loads:get", **options)
    assert {tuple(r) for r in found.collect()} == {
        ("sessions", 1, 0, 30, True), ("drivers", 1, 0, 1, True), ("laps", 2, 0, 4, True),
        ("pit", 2, 0, 0, True), ("stints", 2, 0, 4, True), ("race_control", 2, 0, 4, True),
    }
    laps = sinks.read_current(spark, out, "laps")
    assert sorted(r.session_key for r in laps.collect()) == [1, 25, 26, 30]
    version = sinks.current_version(spark, out)
    failed = jobs.reload_raw_tables(spark, str(tmp_path), out=out, transport="tests.test_loads:get_without_stints", **options)
    assert {r.table: (r.failed, r.written) for r in failed.collect()} == {n: (int(n == "stints"), False) for n in ALL}
    assert sinks.current_version(spark, out) == version  # every earlier table stays


def test_long_gaps_in_lap_numbers(spark, tmp_path):
    laps = spark.createDataFrame([(1, 7, 2), (1, 7, 2_000_000_000), (1, 8, 1)], "session_key long, driver_number long, lap_number long")
    laps.write.parquet(f"{tmp_path}/laps.parquet")
    missing = jobs.lap_number_gaps(spark, str(tmp_path)).where("lap_number < 5 or lap_number > 1999999997")
    assert sorted(r.lap_number for r in missing.collect()) == [1, 3, 4, 1_999_999_998, 1_999_999_999]
