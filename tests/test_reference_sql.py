"""Jobs agree with their reference SQL, on the sf0.01 tables and on the
small copy with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from chequer import jobs
from chequer.plans import reference_sql as ref
from tests.compare import assert_same
from tests.conftest import RAW

CASES = {
    "build_sessions": ref.BUILT_SESSIONS,
    "build_driver_seasons": ref.BUILT_DRIVER_SEASONS,
    "build_lap_times": ref.BUILT_LAP_TIMES,
    "build_driver_season_stats": ref.BUILT_DRIVER_SEASON_STATS,
    "season_pace": ref.SEASON_PACE,
    "strict_season_stats": ref.STRICT_SEASON_STATS,
    "check_not_null": ref.CHECK_NOT_NULL,
    "check_unique_keys": ref.CHECK_UNIQUE_KEYS,
    "check_accepted_values": ref.CHECK_ACCEPTED_VALUES,
    "check_ranges": ref.CHECK_RANGES,
    "check_row_rules": ref.CHECK_ROW_RULES,
    "validate_contracts": ref.VALIDATE_CONTRACTS,
    "orphan_laps": ref.ORPHAN_LAPS,
    "compound_usage_by_session": ref.COMPOUND_USAGE_BY_SESSION,
    "neutralised_laps_by_session": ref.NEUTRALISED_LAPS_BY_SESSION,
    "fastest_lap_per_session": ref.FASTEST_LAP_PER_SESSION,
    "pit_stop_summary": ref.PIT_STOP_SUMMARY,
    "unknown_compound_share": ref.UNKNOWN_COMPOUND_SHARE,
    "team_season_stats": ref.TEAM_SEASON_STATS,
    "season_stats_invariants": ref.SEASON_STATS_INVARIANTS,
    "derived_session_fields": ref.DERIVED_SESSION_FIELDS,
    "session_quarantine": ref.SESSION_QUARANTINE,
    "driver_number_reassignments": ref.DRIVER_NUMBER_REASSIGNMENTS,
    "unmapped_compounds": ref.UNMAPPED_COMPOUNDS,
    "event_category_issues": ref.EVENT_CATEGORY_ISSUES,
    "sector_sum_mismatch": ref.SECTOR_SUM_MISMATCH,
    "lap_number_gaps": ref.LAP_NUMBER_GAPS,
    "pit_without_lap": ref.PIT_WITHOUT_LAP,
    "drivers_without_laps": ref.DRIVERS_WITHOUT_LAPS,
    "orphan_feed_rows": ref.ORPHAN_FEED_ROWS,
    "load_audit": ref.LOAD_AUDIT,
    "lap_windows": ref.LAP_WINDOWS,
    "lap_event_flags": ref.LAP_EVENT_FLAGS,
    "lap_compounds": ref.LAP_COMPOUNDS,
    "overlapping_stints": ref.OVERLAPPING_STINTS,
    "key_range_batches": ref.KEY_RANGE_BATCHES,
    "keep_best_lineitem": ref.KEEP_BEST_LINEITEM,
    "event_intervals": ref.EVENT_INTERVALS,
    "tyre_age_pace": ref.TYRE_AGE_PACE,
    "load_consistency": ref.LOAD_CONSISTENCY,
    "duplicate_raw_keys": ref.DUPLICATE_RAW_KEYS,
    "raw_null_profile": ref.RAW_NULL_PROFILE,
    "mid_season_team_changes": ref.MID_SEASON_TEAM_CHANGES,
    "driver_year_quarantine": ref.DRIVER_YEAR_QUARANTINE,
    "stint_degradation": ref.STINT_DEGRADATION,
    "malformed_responses": ref.MALFORMED_RESPONSES,
    "range_fetch_outcomes": ref.RANGE_FETCH_OUTCOMES,
}


def _duck(root):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def scale(request):
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    return root, _duck(root)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, scale, name):
    root, con = scale
    assert_same(getattr(jobs, name)(spark, root), con, CASES[name])


@pytest.mark.parametrize("name", ["range_fetch_outcomes", "malformed_responses"])
def test_response_log_jobs_at_sf01(spark, name):
    """The sf0.1 response log holds the most retry cases."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    assert_same(getattr(jobs, name)(spark, root), _duck(root), CASES[name])
