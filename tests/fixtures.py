"""Small racing tables with known results: two drivers over one race weekend
and one earlier race. Drivers, teams and circuits are real names; the times are
example values."""

from __future__ import annotations

import datetime as dt

from chequer import schemas

LOAD = "1700000000.000000"


def ts(day: str, hms: str, plus: float = 0.0) -> dt.datetime:
    base = dt.datetime.fromisoformat(f"{day}T{hms}")
    return base + dt.timedelta(seconds=plus)


SESSIONS = [
    (1, "Practice 1", "Practice", ts("2024-05-24", "12:30:00"), ts("2024-05-24", "13:30:00"), 2024),
    (2, "Qualifying", "Qualifying", ts("2024-05-25", "14:00:00"), ts("2024-05-25", "15:00:00"), 2024),
    (3, "Sprint", "Sprint", ts("2024-05-25", "16:30:00"), ts("2024-05-25", "17:30:00"), 2024),
    (4, "Race", "Race", ts("2024-05-26", "13:00:00"), ts("2024-05-26", "15:00:00"), 2024),
    (5, "Race", "Race", ts("2023-07-09", "14:00:00"), ts("2023-07-09", "16:00:00"), 2023),
]

# Lap, seconds after the session start, lap time, three sector times, pit-out lap. Both cars have the same laps.
RACE_LAPS = [
    (1, 0.0, None, None, None, None, True),
    (2, 90.0, 89.456, 28.626, 31.31, 29.52, False),
    (3, 179.456, 90.123, 28.839, 31.543, 29.741, False),
    (4, 269.579, 91.234, 29.195, 31.932, 30.107, False),
    (5, 360.813, 88.789, 28.412, 31.076, 29.301, False),
    (6, 449.602, 92.045, 29.454, 32.216, 30.375, False),
    (7, 541.647, 115.234, 36.875, 40.332, 38.027, True),
    (8, 656.881, 89.901, 28.768, 31.465, 29.668, False),
    (9, 746.782, 91.033, 29.131, 31.862, 30.04, False),
    (10, 837.815, 93.267, 29.845, 32.643, 30.779, False),
    (11, 931.082, 90.045, 28.814, 31.516, 29.715, False),
    (12, 1021.127, 89.012, 28.484, 31.154, 29.374, False),
]
SPRINT_LAPS = [
    (1, 0.0, 88.012, 28.164, 30.804, 29.044, False),
    (2, 88.012, 89.234, 28.555, 31.232, 29.447, False),
    (3, 177.246, 90.056, 28.818, 31.52, 29.718, False),
    (4, 267.302, 91.345, 29.23, 31.971, 30.144, False),
    (5, 358.647, 88.678, 28.377, 31.037, 29.264, False),
    (6, 447.325, 90.234, 28.875, 31.582, 29.777, False),
]


def raw_tables(spark) -> dict:
    """The six raw tables as the loader would land them."""
    sess = [
        (k, n, t, a, b, y, None, "Monaco" if k < 5 else "Silverstone", None,
         "Monaco" if k < 5 else "United Kingdom", "Monte Carlo" if k < 5 else "Silverstone", 100 + k, None, LOAD)
        for k, n, t, a, b, y in SESSIONS
    ]
    drivers = []
    for s, teams in ((1, ("Red Bull Racing", "Mercedes")), (3, ("Red Bull Racing", "Mercedes")),
                     (5, ("Oracle Red Bull Racing", "Mercedes-AMG Petronas F1 Team"))):
        for car, name, team in ((1, "Max VERSTAPPEN", teams[0]), (44, "Lewis HAMILTON", teams[1])):
            drivers.append((s, 100 + s, car, None, name, None, team, None, None, None, None, LOAD))
    laps = [
        (session, car, lap, ts(day, start, offset), *times, None, None, None, pit_out, LOAD)
        for session, day, start, table in ((4, "2024-05-26", "13:00:00", RACE_LAPS), (3, "2024-05-25", "16:30:00", SPRINT_LAPS))
        for lap, offset, *times, pit_out in table
        for car in (1, 44)
    ]
    stints = [
        (4, 1, 1, 1, 6, "SOFT", 0, LOAD), (4, 1, 2, 7, 12, "MEDIUM", 0, LOAD),
        (4, 44, 1, 1, 6, "MEDIUM", 0, LOAD), (4, 44, 2, 7, 12, "HARD", 0, LOAD),
        (3, 1, 1, 1, 3, "SOFT", 0, LOAD), (3, 1, 2, 4, 6, "TEST_UNKNOWN", 0, LOAD),
        (3, 44, 1, 1, 3, "MEDIUM", 0, LOAD), (3, 44, 2, 4, 6, "HARD", 0, LOAD),
    ]
    pit = [
        (4, 1, 1, None, 23.456, LOAD), (4, 1, 7, None, 24.789, LOAD),
        (4, 44, 1, None, 22.901, LOAD), (4, 44, 7, None, 26.345, LOAD),
    ]
    rc = [
        (4, ts("2024-05-26", "13:06:30"), "SafetyCar", None, None, None, None, None, "SAFETY CAR DEPLOYED", LOAD),
        (4, ts("2024-05-26", "13:13:00"), "SafetyCar", None, None, None, None, None, "SAFETY CAR DEPLOYED", LOAD),
        (4, ts("2024-05-26", "13:14:00"), "VSC", None, None, None, None, None, "VIRTUAL SAFETY CAR DEPLOYED", LOAD),
        (3, ts("2024-05-25", "16:33:20"), "SafetyCar", None, None, None, None, None, "SAFETY CAR DEPLOYED", LOAD),
    ]
    return {
        "sessions": spark.createDataFrame(sess, schemas.RAW_SESSIONS),
        "drivers": spark.createDataFrame(drivers, schemas.RAW_DRIVERS),
        "laps": spark.createDataFrame(laps, schemas.RAW_LAPS),
        "stints": spark.createDataFrame(stints, schemas.RAW_STINTS),
        "pit": spark.createDataFrame(pit, schemas.RAW_PIT),
        "race_control": spark.createDataFrame(rc, schemas.RAW_RACE_CONTROL),
    }
