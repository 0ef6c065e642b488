"""Schemas of the raw feeds and of the published tables.

Raw tables are open (the loader may add fields); published tables are fixed
by their contracts. Every field is nullable in storage, so "required" is a
data check, not a schema flag.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw feed records as the loader writes them (fields the builds use or carry).
RAW_SESSIONS = (
    "session_key bigint, session_name string, session_type string, date_start timestamp, "
    "date_end timestamp, year bigint, circuit_key bigint, circuit_short_name string, "
    "country_code string, country_name string, location string, meeting_key bigint, "
    "gmt_offset string, _load_id string"
)
RAW_DRIVERS = (
    "session_key bigint, meeting_key bigint, driver_number bigint, broadcast_name string, "
    "full_name string, name_acronym string, team_name string, team_colour string, "
    "first_name string, last_name string, country_code string, _load_id string"
)
RAW_LAPS = (
    "session_key bigint, driver_number bigint, lap_number bigint, date_start timestamp, "
    "lap_duration double, duration_sector_1 double, duration_sector_2 double, "
    "duration_sector_3 double, i1_speed bigint, i2_speed bigint, st_speed bigint, "
    "is_pit_out_lap boolean, _load_id string"
)
RAW_STINTS = (
    "session_key bigint, driver_number bigint, stint_number bigint, lap_start bigint, "
    "lap_end bigint, compound string, tyre_age_at_start bigint, _load_id string"
)
RAW_PIT = (
    "session_key bigint, driver_number bigint, lap_number bigint, date timestamp, "
    "lane_duration double, _load_id string"
)
RAW_RACE_CONTROL = (
    "session_key bigint, date timestamp, category string, flag string, scope string, "
    "sector bigint, driver_number bigint, lap_number bigint, message string, _load_id string"
)
RAW_API_RESPONSES = (
    "response_id bigint, endpoint string, min_key bigint, max_key bigint, attempt bigint, "
    "requested_at timestamp, status bigint, retry_after string, error string, body string"
)

# Declared keys of the raw feeds. Under a replace load they are hints only.
RAW_KEYS = {
    "sessions": ["session_key"],
    "drivers": ["session_key", "driver_number"],
    "laps": ["session_key", "driver_number", "lap_number"],
    "stints": ["session_key", "driver_number", "stint_number"],
    "pit": ["session_key", "driver_number", "lap_number"],
    "race_control": ["session_key", "date"],
}

RAW_FEEDS = ("sessions", "drivers", "laps", "stints", "pit", "race_control")

# Published tables, columns in output order.
SESSIONS = (
    "session_key int, session_name string, session_type string, date_start timestamp, "
    "date_end timestamp, year int, circuit_short_name string, country_name string, location string"
)
LAP_TIMES = (
    "session_key int, driver_number int, lap_number int, lap_duration decimal(10,3), "
    "duration_sector_1 decimal(10,3), duration_sector_2 decimal(10,3), "
    "duration_sector_3 decimal(10,3), compound string, is_pit_out_lap boolean, "
    "pit_duration decimal(10,3), under_safety_car boolean, under_vsc boolean"
)
DRIVER_SEASONS = "driver_number int, year int, driver_name string, team_name string"
DRIVER_SEASON_STATS = (
    "driver_number int, year int, driver_name string, team_name string, total_laps int, "
    "total_race_laps int, avg_lap_duration_seconds decimal(10,3), "
    "fastest_lap_seconds decimal(10,3), total_pit_stops int, "
    "avg_pit_duration_seconds decimal(10,3), laps_under_safety_car int, laps_under_vsc int, "
    "soft_lap_count int, medium_lap_count int, hard_lap_count int"
)

LAP_KEY = ["session_key", "driver_number", "lap_number"]
CAR_KEY = ["session_key", "driver_number"]
SEASON_KEY = ["driver_number", "year"]

# Tyre compounds a stint may carry; anything else is reported as UNKNOWN.
COMPOUNDS = ("SOFT", "MEDIUM", "HARD", "INTERMEDIATE", "WET")
UNKNOWN_COMPOUND = "UNKNOWN"
# Session types the sessions contract accepts.
SESSION_TYPES = ("Practice", "Qualifying", "Race", "Sprint")


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def field_types(ddl: str) -> list[tuple[str, str]]:
    """(name, Spark DDL type) pairs of a flat schema string, in order."""
    out, depth, item = [], 0, ""
    for ch in ddl + ",":
        if ch == "," and depth == 0:
            name, _, typ = item.strip().partition(" ")
            out.append((name, typ.strip().replace(" ", "")))
            item = ""
            continue
        depth += ch == "("
        depth -= ch == ")"
        item += ch
    return out


def column_names(ddl: str) -> list[str]:
    return [name for name, _ in field_types(ddl)]
