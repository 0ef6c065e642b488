"""Edge cases of the lap and identity builds, on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from chequer import schemas
from chequer.plans import models

L = "1700000000.000000"
T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def at(sec: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=sec)


def sessions_df(spark, rows):
    full = [(k, "Race", "Race", s, e, 2024, None, c, None, "X", loc, 1, None, L) for k, s, e, c, loc in rows]
    return spark.createDataFrame(full, schemas.RAW_SESSIONS)


def laps_df(spark, rows):
    full = [(s, d, n, st, dur, None, None, None, None, None, None, None, L) for s, d, n, st, dur in rows]
    return spark.createDataFrame(full, schemas.RAW_LAPS)


def rc_df(spark, rows):
    return spark.createDataFrame([(s, t, c, None, None, None, None, None, "M", L) for s, t, c in rows], schemas.RAW_RACE_CONTROL)


def empty(spark, ddl):
    return spark.createDataFrame([], ddl)


def test_sessions_latest_start_wins_and_defaults(spark):
    raw = sessions_df(spark, [
        (1, at(0), at(100), "A", "B"), (1, at(-3600), at(100), "old", "old"), (1, None, None, "n", "n"),
        (2, at(0), None, None, None), (None, at(0), None, "z", "z"),
    ])
    rows = {r.session_key: r for r in models.build_sessions(raw).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].circuit_short_name == "A"
    assert (rows[2].circuit_short_name, rows[2].location, rows[2].country_name) == ("Unknown", "Unknown", "X")


def test_lap_flags_and_windows(spark):
    sessions = models.build_sessions(sessions_df(spark, [(1, at(0), at(1000), "c", "l"), (2, at(0), None, "c", "l")]))
    laps = laps_df(spark, [
        (1, 7, 1, at(0), 91.0), (1, 7, 1, at(0), 90.0), (1, 7, 1, at(0), None),  # repeats of one lap
        (1, 7, 2, at(100), 95.0), (1, 7, 3, None, 80.0), (1, 7, 4, at(300), 99.0),
        (1, 7, 0, at(5), 1.0), (1, 7, None, at(400), 2.0),                          # invalid rows
        (2, 8, 1, at(0), 90.0),                                                    # session without end
        (3, 9, 1, at(0), 90.0),                                                    # unknown session
    ])
    rc = rc_df(spark, [
        (1, at(100), "SafetyCar"),   # exactly at lap 2's start
        (1, at(350), "VSC"), (1, at(350), "SafetyCar"),  # both inside lap 4's window
        (1, at(1000), "VSC"),        # at the session end: no lap
        (1, at(150), "safetycar"),   # not an exact category
        (2, at(10), "SafetyCar"),    # last lap with a null session end
    ])
    lt = models.build_lap_times(laps, empty(spark, schemas.RAW_STINTS), empty(spark, schemas.RAW_PIT), rc, sessions)
    rows = {(r.session_key, r.driver_number, r.lap_number): r for r in lt.collect()}
    assert set(rows) == {(1, 7, 1), (1, 7, 2), (1, 7, 3), (1, 7, 4), (2, 8, 1), (3, 9, 1)}
    assert float(rows[(1, 7, 1)].lap_duration) == 90.0
    assert rows[(1, 7, 2)].under_safety_car and not rows[(1, 7, 1)].under_safety_car
    # lap 2's next start is null, so it runs to the session end and sees the 350 s events too
    assert rows[(1, 7, 2)].under_vsc
    assert not rows[(1, 7, 3)].under_safety_car  # null start matches nothing
    # lap 4 ends where the null-numbered row starts (400 s), so it holds both 350 s events
    assert rows[(1, 7, 4)].under_safety_car and rows[(1, 7, 4)].under_vsc
    assert not rows[(2, 8, 1)].under_safety_car
    assert rows[(3, 9, 1)].compound == "UNKNOWN" and not rows[(3, 9, 1)].under_vsc


def test_compound_lookup(spark):
    sessions = models.build_sessions(sessions_df(spark, [(1, at(0), at(1000), "c", "l")]))
    laps = laps_df(spark, [(1, 1, n, at(n * 90), 90.0) for n in range(1, 8)])
    stints = spark.createDataFrame([
        (1, 1, 1, 1, 1, "soft", 0, L), (1, 1, 2, 2, 2, " SOFT", 0, L), (1, 1, 3, 3, 3, "", 0, L),
        (1, 1, 4, 4, 4, None, 0, L), (1, 1, 5, 5, None, "HARD", 0, L),
        (1, 1, 6, 6, 7, "MEDIUM", 0, L), (1, 1, 7, 7, 7, "wet", 0, L),
    ], schemas.RAW_STINTS)
    lt = models.build_lap_times(laps, stints, empty(spark, schemas.RAW_PIT), empty(spark, schemas.RAW_RACE_CONTROL), sessions)
    got = {r.lap_number: r.compound for r in lt.collect()}
    assert got == {1: "SOFT", 2: "UNKNOWN", 3: "UNKNOWN", 4: "UNKNOWN", 5: "UNKNOWN", 6: "MEDIUM", 7: "WET"}


def test_compounds_of_a_car_with_many_stints(spark):
    """Laps are compared with the stints near them, not with all of the car's."""
    keys = spark.createDataFrame([(1, 1, n) for n in (1, 31, 32, 33, 5000, 9000, 9001)], "session_key int, driver_number int, lap_number int")
    stints = [(1, 1, n, n * 8, n * 8 + 7, "SOFT", 0, L) for n in range(1, 1000)]
    stints += [(1, 1, 2000, 33, 9000, "HARD", 0, L), (1, 1, 2001, 32, 31, "WET", 0, L), (1, 2, 1, 1, 9001, "WET", 0, L)]
    found = models.stint_lookup(keys, spark.createDataFrame(stints, schemas.RAW_STINTS))
    got = {r.lap_number: (r.stint_number, r.compound, r.matching_stints) for r in found.collect()}
    assert got == {
        1: (None, "UNKNOWN", 0), 31: (3, "SOFT", 1), 32: (4, "SOFT", 1), 33: (2000, "HARD", 2),
        5000: (2000, "HARD", 2), 9000: (2000, "HARD", 1), 9001: (None, "UNKNOWN", 0),
    }
    assert "shiftright(cast(lap_number" in found._jdf.queryExecution().toString()


def test_pit_and_orphans_in_stats(spark):
    sessions = models.build_sessions(sessions_df(spark, [(1, at(0), at(1000), "c", "l")]))
    laps = laps_df(spark, [(1, 5, 1, at(0), 0.0), (1, 5, 2, at(90), 90.0), (9, 5, 1, at(0), 50.0)])
    pit = spark.createDataFrame([(1, 5, 1, None, None, L), (1, 5, 2, None, 20.0, L)], schemas.RAW_PIT)
    drivers = spark.createDataFrame([
        (1, 1, 5, None, "A B", None, "T", None, None, None, None, L),
        (1, 1, 6, None, "C D", None, None, None, None, None, None, L),   # no team all year
    ], schemas.RAW_DRIVERS)
    lt = models.build_lap_times(laps, empty(spark, schemas.RAW_STINTS), pit, empty(spark, schemas.RAW_RACE_CONTROL), sessions)
    assert lt.where(F.col("session_key") == 9).count() == 1  # orphan lap kept
    seasons = models.build_driver_seasons(drivers, sessions)
    stats = models.build_driver_season_stats(lt, sessions, seasons).collect()
    assert len(stats) == 1
    r = stats[0]
    assert (r.total_laps, r.total_race_laps, r.total_pit_stops) == (2, 2, 1)
    assert float(r.fastest_lap_seconds) == 0.0
    strict = models.build_driver_season_stats(lt, sessions, seasons, positive_only=True).first()
    assert float(strict.fastest_lap_seconds) == 90.0 and float(strict.avg_lap_duration_seconds) == 90.0


def test_neutralised_periods(spark):
    from chequer.plans import analysis

    sessions = models.build_sessions(sessions_df(spark, [(1, at(0), at(3600), "c", "l")]))
    laps = laps_df(spark, [(1, car, n, at((n - 1) * 90), 90.0) for car in (1, 2) for n in range(1, 41)])

    def msg(t, cat, text):
        return (1, at(t), cat, None, None, None, None, None, text, L)

    rc = spark.createDataFrame([
        msg(150, "SafetyCar", "SAFETY CAR DEPLOYED"), msg(150, "SafetyCar", "SAFETY CAR DEPLOYED"),
        msg(320, "SafetyCar", "SAFETY CAR IN THIS LAP"),
        msg(1000, "SafetyCar", "VIRTUAL SAFETY CAR DEPLOYED"),   # a VSC filed under SafetyCar
        msg(1100, "VSC", "VIRTUAL SAFETY CAR ENDING"),
        msg(2000, "Safety Car", "SAFETY CAR DEPLOYED"),           # never ended: runs to the session end
        msg(2500, "Flag", "YELLOW IN SECTOR 2"),
    ], schemas.RAW_RACE_CONTROL)
    got = {(r.kind, r.period): r for r in analysis.neutralised_periods(rc, laps, sessions).collect()}
    assert set(got) == {("SafetyCar", 1), ("VSC", 1), ("SafetyCar", 2)}
    first = got[("SafetyCar", 1)]
    assert (first.deployed_at, first.ended_at, first.open) == (at(150), at(320), False)
    assert (first.laps, first.cars) == (6, 2)  # laps starting at 90, 180 and 270 s for both cars
    assert first.duration_seconds == 170.0
    assert got[("VSC", 1)].ended_at == at(1100)
    last = got[("SafetyCar", 2)]
    assert (last.ended_at, last.open) == (at(3600), True)
