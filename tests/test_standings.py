"""Race results, careers and teammates on made-up races, and as whole jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from chequer import jobs
from chequer.plans import standings
from tests.conftest import data_dir


def at(seconds):
    return datetime(2024, 5, 5, 13, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def test_results_with_lapped_estimated_and_unknown_finishes(spark):
    laps = [(car, lap, 90.0) for car in (1, 2, 3, 4, 5) for lap in (1, 2)]
    laps += [(1, 3, 91.0), (2, 3, None), (3, 3, None), (6, 3, None)]
    raw = [(1, 3, at(180)), (2, 3, at(180.5)), (4, 2, at(95)), (5, 2, at(95))]
    laps = spark.createDataFrame([(1, *row, False, None, False, False) for row in laps], (
        "session_key int, driver_number int, lap_number int, lap_duration double,"
        " is_pit_out_lap boolean, pit_duration double, under_safety_car boolean, under_vsc boolean"
    ))
    raw = spark.createDataFrame([(1, *row) for row in raw], "session_key long, driver_number long, lap_number long, date_start timestamp")
    names = [(1, 1, " "), (1, 1, " Ann Arc\t"), (1, 2, None)]
    names = spark.createDataFrame(names, "session_key long, driver_number long, full_name string")
    found = {r.driver_number: tuple(r)[2:] for r in standings.race_results(laps, raw, names).collect()}
    assert found == {
        2: (None, 1, 3, 0, 0.0, True),
        1: ("Ann Arc", 2, 3, 0, 0.5, False),
        3: (None, 3, 3, 0, None, False),
        6: (None, 3, 3, 0, None, False),
        4: (None, 5, 2, 1, None, False),
        5: (None, 5, 2, 1, None, False),
    }


def test_careers_follow_names_across_numbers(spark):
    results = [(1, 7, "Ann Arc", 1), (2, 7, None, 4), (3, 8, "ANN ARC", 2), (3, 9, None, 1), (4, 7, "Bo Bay", 1), (5, 7, "Ann Arc", 1)]
    results = spark.createDataFrame(results, "session_key int, driver_number int, driver_name string, position int")
    sessions = spark.createDataFrame([(1, 2023), (2, 2023), (3, 2025), (4, 2025), (5, None)], "session_key int, year int")
    found = sorted(tuple(r) for r in standings.driver_careers(results, sessions).collect())
    assert found == [
        ("ANN ARC", 2023, [7], 2, 1, 1, 2.5, 2, 1, None),
        ("ANN ARC", 2025, [8], 1, 0, 1, 2.0, 3, 1, -0.5),
        ("BO BAY", 2025, [7], 1, 1, 1, 1.0, 1, 1, None),
    ]


def test_whole_jobs_agree(spark):
    root = data_dir("sf0.001")
    results = jobs.race_results(spark, root).collect()
    position = {(r.session_key, r.driver_number): r.position for r in results}
    assert len(position) == len(results) > 0
    pairs = jobs.teammate_comparison(spark, root).collect()
    assert pairs and all(r.driver_number < r.rival_number and r.races + r.qualifyings > 0 for r in pairs)
    assert all((r.qualifying_ratio is None) == (r.qualifyings == 0) for r in pairs)
    careers = jobs.driver_careers(spark, root).collect()
    assert 0 < sum(r.races for r in careers) <= len(results)


def test_teammates_meet_in_races_and_qualifying(spark):
    teams = [(s, car, 2024, "Red" if car < 4 else None) for s in (1, 2, 3) for car in (1, 2, 3, 4)]
    teams = spark.createDataFrame(teams, "session_key int, driver_number int, year int, team_name string")
    results = spark.createDataFrame([(1, 1, 5), (1, 2, 3), (1, 4, 1)], "session_key int, driver_number int, position int")
    laps = [(2, 1, 80.0), (2, 1, 90.0), (2, 2, 100.0), (2, 3, 0.0), (3, 1, 99.0), (3, 2, 90.0), (1, 3, 70.0)]
    laps = spark.createDataFrame(laps, "session_key int, driver_number int, lap_duration double")
    sessions = spark.createDataFrame([(1, "Race"), (2, "Qualifying"), (3, "Qualifying")], "session_key int, session_type string")
    (row,) = standings.teammate_comparison(laps, results, teams, sessions).collect()
    assert tuple(row)[:8] == (2024, "Red", 1, 2, 1, 0, 2, 1)
    assert row.qualifying_ratio == pytest.approx((0.8 + 1.1) / 2)
