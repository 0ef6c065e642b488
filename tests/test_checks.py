"""Each check kind fails on data broken for it; the report and the failing
rows agree. The broken rows are made up for the test."""

from __future__ import annotations

from decimal import Decimal

from chequer.plans import contracts


def broken_tables(spark):
    sessions = spark.createDataFrame(
        [(1, "R", "Race", None, None, 2022, "c", "x", "l"), (1, "R", "race", None, None, 2024, "c", "x", "l"),
         (None, "R", "Race", None, None, 2024, "c", "x", "l")],
        "session_key int, session_name string, session_type string, date_start timestamp, date_end timestamp, "
        "year int, circuit_short_name string, country_name string, location string",
    )
    lap_times = spark.createDataFrame(
        [(1, 1, 0, Decimal("-1.000"), None, None, None, "SOFTX", False, None, False, False),
         (1, 1, 0, None, None, None, None, "SOFT", False, None, False, False)],
        "session_key int, driver_number int, lap_number int, lap_duration decimal(10,3), "
        "duration_sector_1 decimal(10,3), duration_sector_2 decimal(10,3), duration_sector_3 decimal(10,3), "
        "compound string, is_pit_out_lap boolean, pit_duration decimal(10,3), under_safety_car boolean, under_vsc boolean",
    )
    stats = spark.createDataFrame(
        [(1, 2024, None, "T", 1, 2, Decimal("0.000"), Decimal("-1.000"), 0, None, 0, 0, 0, 0, 0)],
        "driver_number int, year int, driver_name string, team_name string, total_laps int, total_race_laps int, "
        "avg_lap_duration_seconds decimal(10,3), fastest_lap_seconds decimal(10,3), total_pit_stops int, "
        "avg_pit_duration_seconds decimal(10,3), laps_under_safety_car int, laps_under_vsc int, soft_lap_count int, "
        "medium_lap_count int, hard_lap_count int",
    )
    return {"sessions": sessions, "lap_times": lap_times, "driver_season_stats": stats}


def test_every_kind_can_fail(spark):
    tables = broken_tables(spark)
    report = {(r.table, r.check): r.violations for r in contracts.validate_contracts(tables).collect()}
    assert len(report) == 23
    expect = {
        ("sessions", "session_key_not_null"): 1, ("sessions", "date_start_not_null"): 3,
        ("sessions", "session_key_unique"): 1, ("sessions", "session_type_accepted_values"): 1,
        ("sessions", "year_in_range"): 1, ("lap_times", "composite_pk_unique"): 1,
        ("lap_times", "compound_accepted_values"): 1, ("lap_times", "lap_number_positive"): 2,
        ("lap_times", "lap_duration_positive_when_not_null"): 1,
        ("driver_season_stats", "driver_name_not_null"): 1,
        ("driver_season_stats", "total_race_laps_lte_total_laps"): 1,
        ("driver_season_stats", "avg_lap_duration_positive_when_not_null"): 1,
        ("driver_season_stats", "fastest_lap_positive_when_not_null"): 1,
    }
    for key, n in expect.items():
        assert report[key] == n, key
    assert sum(report.values()) == sum(expect.values())
    failing = contracts.contract_failing_rows(tables).groupBy("table", "check").count().collect()
    assert {(r.table, r.check): r["count"] for r in failing} == expect
    year_max = {(r.table, r.check): r.violations for r in contracts.validate_contracts(tables, year_max=2023).collect()}
    assert year_max[("sessions", "year_in_range")] == 3


def test_model_tests_count_distinct_bad_values(spark):
    tables = broken_tables(spark)
    rows = {(r.table, r.test, r.column): r.failures for r in contracts.run_model_tests(tables).collect()}
    assert len(rows) == 26
    assert rows[("sessions", "accepted_values", "session_type")] == 1
    assert rows[("lap_times", "unique_combination", "session_key,driver_number,lap_number")] == 1
    assert rows[("sessions", "unique", "session_key")] == 1


def test_schema_report(spark):
    tables = broken_tables(spark)
    tables["sessions"] = tables["sessions"].drop("location").withColumn("extra", tables["sessions"]["year"])
    rows = {(r.table, r.field): r for r in contracts.check_schema(spark, tables).collect()}
    assert not rows[("sessions", "location")].present
    assert rows[("sessions", "extra")].expected_type is None
    assert rows[("lap_times", "lap_duration")].passed
