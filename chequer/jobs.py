"""Job entry points: each takes a Spark session and the folder holding the
raw tables (``<root>/<table>.parquet``) and returns the job's result as a
DataFrame. Jobs that publish or load data write under the folder named by
``spark.checkpoint.dir`` unless an output folder is given."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from chequer import received, schemas, sinks
from chequer.plans import analysis, contracts, incremental, ingest, models, races, refresh, standings
from chequer.plans.catalog import Tables
from chequer.session import work_folder
from chequer.sources import drift
from chequer.sources import responses as rs

log = logging.getLogger(__name__)


def _raw_feeds(t: Tables) -> dict[str, DataFrame]:
    return {name: t.raw(name) for name in schemas.RAW_FEEDS}


def _written(spark: SparkSession, df: DataFrame, out: str | None, name: str) -> DataFrame:
    """Publish ``df`` as a new version of table ``name`` under ``out`` (a
    fresh work folder when no ``out`` is given) and read it back. The new
    version replaces the previous one as the current table; nothing is
    deleted."""
    folder = f"{out or work_folder(spark, 'built')}/{name}"
    _, counts = sinks.publish_version(spark, folder, {name: df})
    log.info("%s: %d rows written", name, counts[name])
    return sinks.read_current(spark, folder, name)


# ------------------------------------------------------------------ builds
def build_sessions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, Tables(spark, root).sessions, out, "sessions")


def build_driver_seasons(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, Tables(spark, root).driver_seasons, out, "driver_seasons")


def build_lap_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, Tables(spark, root).lap_times, out, "lap_times")


def build_driver_season_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _written(spark, Tables(spark, root).driver_season_stats, out, "driver_season_stats")


def season_pace(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.season_pace(t.lap_times, t.sessions)


def strict_season_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return models.build_driver_season_stats(t.lap_times, t.sessions, t.driver_seasons, positive_only=True)


# ------------------------------------------------------------------ checks
def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_not_null(Tables(spark, root).built())


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_unique_keys(Tables(spark, root).built())


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_accepted_values(Tables(spark, root).built())


def check_ranges(spark: SparkSession, root: str, year_max: int = contracts.YEAR_MAX) -> DataFrame:
    return contracts.check_ranges(Tables(spark, root).built(), year_max)


def check_row_rules(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_row_rules(Tables(spark, root).built())


def check_schema(spark: SparkSession, root: str) -> DataFrame:
    return contracts.check_schema(spark, Tables(spark, root).built())


def validate_contracts(spark: SparkSession, root: str, year_max: int = contracts.YEAR_MAX) -> DataFrame:
    return contracts.validate_contracts(Tables(spark, root).built(), year_max)


def contract_failing_rows(
    spark: SparkSession, root: str, year_max: int = contracts.YEAR_MAX, out: str | None = None
) -> DataFrame:
    """The failing rows, written next to the contract report. The built
    tables are written once and both outputs are computed from that copy."""
    folder = out or work_folder(spark, "validation")
    t = Tables(spark, root)
    version, _ = refresh.build_all(spark, t.raw, f"{folder}/built")
    built = refresh.published_tables(spark, f"{folder}/built", version)
    _written(spark, contracts.validate_contracts(built, year_max), folder, "contract_report")
    return _written(spark, contracts.contract_failing_rows(built, year_max), folder, "contract_failing_rows")


def run_model_tests(spark: SparkSession, root: str) -> DataFrame:
    return contracts.run_model_tests(Tables(spark, root).built())


# ---------------------------------------------------------------- profiles
def raw_null_profile(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    raw = _raw_feeds(t)
    raw["api_responses"] = t.raw("api_responses")
    return analysis.raw_null_profile(raw)


def duplicate_raw_keys(spark: SparkSession, root: str) -> DataFrame:
    return analysis.duplicate_raw_keys(_raw_feeds(Tables(spark, root)))


def load_audit(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_audit(_raw_feeds(Tables(spark, root)))


def load_consistency(spark: SparkSession, root: str) -> DataFrame:
    return analysis.load_consistency(_raw_feeds(Tables(spark, root)))


def orphan_feed_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.orphan_feed_rows(_raw_feeds(t), t.sessions)


# --------------------------------------------------------------- sessions
def derived_session_fields(spark: SparkSession, root: str) -> DataFrame:
    return analysis.derived_session_fields(Tables(spark, root).sessions)


def session_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined sessions with reasons; the accepted sessions are written
    beside them as the sessions to publish."""
    sessions = Tables(spark, root).sessions
    folder = out or work_folder(spark, "quarantine")
    _written(spark, analysis.accepted_sessions(sessions), folder, "accepted_sessions")
    return _written(spark, analysis.session_quarantine(sessions), folder, "session_quarantine")


# ---------------------------------------------------------------- drivers
def driver_year_quarantine(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    held = analysis.driver_year_quarantine(t.lap_times, t.sessions, t.driver_seasons, t.raw("drivers"))
    return _written(spark, held, out or work_folder(spark, "quarantine"), "driver_year_quarantine")


def driver_number_reassignments(spark: SparkSession, root: str) -> DataFrame:
    return analysis.driver_number_reassignments(Tables(spark, root).driver_seasons)


def mid_season_team_changes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.mid_season_team_changes(t.raw("drivers"), t.sessions)


def drivers_without_laps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.drivers_without_laps(t.raw("drivers"), t.raw("laps"), t.sessions)


def approx_distinct_drivers(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.approx_distinct_drivers(t.raw("drivers"), t.sessions)


# ------------------------------------------------------------------- laps
def orphan_laps(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Orphan lap counts per unknown session; referenced and orphan lap
    times are written as separate tables."""
    t = Tables(spark, root)
    folder = out or work_folder(spark, "orphans")
    referenced, orphans = analysis.orphan_lap_split(t.lap_times, t.sessions)
    _written(spark, referenced, folder, "lap_times_referenced")
    return analysis.orphan_laps(_written(spark, orphans, folder, "lap_times_orphan"), t.sessions)


def lap_windows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.lap_windows(t.raw("laps"), t.sessions)


def lap_event_flags(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.lap_event_flags(t.raw("laps"), t.raw("race_control"), t.sessions)


def lap_compounds(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.lap_compounds(t.raw("laps"), t.raw("stints"))


def lap_number_gaps(spark: SparkSession, root: str) -> DataFrame:
    return analysis.lap_number_gaps(Tables(spark, root).raw("laps"))


def sector_sum_mismatch(spark: SparkSession, root: str, tol: float = 0.005) -> DataFrame:
    return analysis.sector_sum_mismatch(Tables(spark, root).raw("laps"), tol)


def approx_lap_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analysis.approx_lap_quantiles(Tables(spark, root).lap_times)


def fastest_lap_per_session(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.fastest_lap_per_session(t.lap_times, t.sessions)


def neutralised_laps_by_session(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.neutralised_laps_by_session(t.lap_times, t.sessions)


def compound_usage_by_session(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.compound_usage_by_session(t.lap_times, t.sessions)


def unknown_compound_share(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.unknown_compound_share(t.lap_times, t.sessions)


# ------------------------------------------------------------------ races
def _race_laps(spark: SparkSession, t: Tables) -> DataFrame:
    """Race laps, written once: the jobs below read them several times."""
    return _written(spark, races.race_laps(t.lap_times, t.sessions), None, "race_laps")


def race_lap_chart(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return races.race_lap_chart(races.race_laps(t.lap_times, t.sessions), t.raw("laps"))


def race_tyre_strategies(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    laps = _race_laps(spark, t)
    return races.race_tyre_strategies(laps, races.race_lap_chart(laps, t.raw("laps")))


def pit_loss_by_circuit(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return races.pit_loss_by_circuit(races.race_laps(t.lap_times, t.sessions))


def driver_pace_index(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return races.driver_pace_index(races.race_laps(t.lap_times, t.sessions))


def driver_team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    laps = _written(spark, t.lap_times, None, "lap_times")
    return races.driver_team_season_stats(laps, t.raw("drivers"), t.sessions)


def race_results(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return standings.race_results(races.race_laps(t.lap_times, t.sessions), t.raw("laps"), t.raw("drivers"))


def driver_careers(spark: SparkSession, root: str) -> DataFrame:
    results = _written(spark, race_results(spark, root), None, "race_results")
    return standings.driver_careers(results, Tables(spark, root).sessions)


def teammate_comparison(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    laps = _written(spark, t.lap_times, None, "lap_times")
    results = standings.race_results(races.race_laps(laps, t.sessions), t.raw("laps"), t.raw("drivers"))
    return standings.teammate_comparison(laps, results, races.car_teams(laps, t.raw("drivers"), t.sessions), t.sessions)


# ----------------------------------------------------------- stints, pits
def unmapped_compounds(spark: SparkSession, root: str) -> DataFrame:
    return analysis.unmapped_compounds(Tables(spark, root).raw("stints"))


def overlapping_stints(spark: SparkSession, root: str) -> DataFrame:
    return analysis.overlapping_stints(Tables(spark, root).raw("stints"))


def stint_degradation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.stint_degradation(t.raw("stints"), t.lap_times)


def tyre_age_pace(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.tyre_age_pace(t.lap_times, t.raw("stints"), t.sessions)


def pit_without_lap(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.pit_without_lap(t.raw("pit"), t.raw("laps"))


def pit_stop_summary(spark: SparkSession, root: str) -> DataFrame:
    return analysis.pit_stop_summary(Tables(spark, root).lap_times)


def event_category_issues(spark: SparkSession, root: str) -> DataFrame:
    return analysis.event_category_issues(Tables(spark, root).raw("race_control"))


# ---------------------------------------------------------------- seasons
def season_stats_invariants(spark: SparkSession, root: str) -> DataFrame:
    return analysis.season_stats_invariants(Tables(spark, root).driver_season_stats)


def team_season_stats(spark: SparkSession, root: str) -> DataFrame:
    return analysis.team_season_stats(Tables(spark, root).driver_season_stats)


# ---------------------------------------------------------- generic tools
def neutralised_periods(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return analysis.neutralised_periods(t.raw("race_control"), t.raw("laps"), t.sessions)


def keep_best_lineitem(spark: SparkSession, root: str) -> DataFrame:
    return analysis.keep_best_lineitem(Tables(spark, root).raw("lineitem"))


def event_intervals(spark: SparkSession, root: str) -> DataFrame:
    return analysis.event_intervals(Tables(spark, root).raw("events"))


def key_range_batches(spark: SparkSession, root: str, size: int = 25) -> DataFrame:
    return analysis.key_range_batches(Tables(spark, root).raw("sessions"), size)


# ---------------------------------------------------------------- ingestion
def range_fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    return rs.range_fetch_outcomes(Tables(spark, root).raw("api_responses"))


def malformed_responses(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quarantined responses, also written to their own table."""
    bad = rs.malformed_responses(Tables(spark, root).raw("api_responses"))
    return _written(spark, bad, out or work_folder(spark, "quarantine"), "malformed_responses")


def feed_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    return drift.feed_schema_drift(Tables(spark, root).raw("api_responses"))


def range_extra_keys(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rs.range_extra_keys(t.raw("api_responses"), t.raw("sessions"))


def _load(spark: SparkSession, df: DataFrame, out: str | None, table: str) -> DataFrame:
    """A load replaces the raw table as its current version."""
    return _written(spark, df, out or work_folder(spark, "raw"), table)


def _next_marker(tables: Tables, out: str | None, *names: str) -> str:
    """A load marker later than every one in these raw tables, both those in
    the input folder and those that earlier loads left under ``out``."""
    loaded = [sinks.read_current(tables.spark, f"{out}/{name}", name) for name in names] if out else []
    return ingest.marker_after(*tables.earlier(*names), *loaded)


def load_sessions_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    df = ingest.snapshot_records(t.raw("api_responses"), "/v1/sessions", _next_marker(t, out, "sessions"))
    return _load(spark, df, out, "sessions")


def load_drivers_snapshot(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    df = ingest.snapshot_records(t.raw("api_responses"), "/v1/drivers", _next_marker(t, out, "drivers"))
    return _load(spark, df, out, "drivers")


def _feed(spark: SparkSession, root: str, endpoint: str, out: str | None) -> DataFrame:
    t = Tables(spark, root)
    df = ingest.range_records(t.raw("api_responses"), endpoint, _next_marker(t, out, rs.FEED_TABLES[endpoint]))
    return _load(spark, df, out, rs.FEED_TABLES[endpoint])


def load_laps_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _feed(spark, root, "/v1/laps", out)


def load_pit_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _feed(spark, root, "/v1/pit", out)


def load_stints_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _feed(spark, root, "/v1/stints", out)


def load_race_control_feed(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return _feed(spark, root, "/v1/race_control", out)


def load_range_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replaces the four range-fed raw tables together as one new version
    under ``out``, or writes nothing when a range failed."""
    t = Tables(spark, root)
    names = [rs.FEED_TABLES[endpoint] for endpoint in rs.RANGE_ENDPOINTS]
    marker = _snapshot_marker(t, out, names)
    return ingest.load_range_feeds(spark, t.raw("api_responses"), out or work_folder(spark, "raw"), marker)


def _snapshot_marker(t: Tables, out: str | None, names: list[str]) -> str:
    """A marker later than those of the input tables and of the snapshot now current under ``out``."""
    current = sinks.current_version(t.spark, out) if out else None
    return ingest.marker_after(*t.earlier(*names), *([sinks.read_version(t.spark, out, current, n) for n in names] if current else []))


def reload_raw_tables(spark: SparkSession, root: str, out: str | None = None, base_url: str | None = None, **options) -> DataFrame:
    """Replaces all six raw tables together under ``out``, from the live
    source at ``base_url`` or, without one, from the response log in ``root``."""
    t = Tables(spark, root)
    marker = _snapshot_marker(t, out, list(rs.FEED_TABLES.values()))
    replies = ingest.live_replies(spark, base_url, **options) if base_url else ingest.logged_replies(t.raw("api_responses"))
    return ingest.reload_raw_tables(spark, replies, out or work_folder(spark, "raw"), marker)


# ------------------------------------------------------ publish, refresh
def publish_gold_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the three tables when every contract check passes."""
    folder = out or work_folder(spark, "published")
    version, counts = refresh.build_all(spark, Tables(spark, root).raw, folder)
    result, _ = refresh.publish_gold_tables(spark, folder, version, counts)
    return result


def full_refresh(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return refresh.full_refresh(spark, root, out or work_folder(spark, "refresh"))


# ------------------------------------------------ incremental, streaming
def _run_folder(spark: SparkSession, out: str | None, purpose: str) -> str:
    """A folder this run creates: under ``out`` when given, else a work folder."""
    return f"{out}/{uuid.uuid4().hex}" if out else work_folder(spark, purpose)


def store_received_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Adds every load of the raw tables to the stores of received rows under
    ``out`` and reports what they hold for each session."""
    stores = received.store_loads(spark, _raw_feeds(Tables(spark, root)), out or work_folder(spark, "received"))
    return received.received_by_session(stores)


def merge_lap_loads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    return incremental.merge_loads(spark, t.raw("laps"), schemas.LAP_KEY, _run_folder(spark, out, "merged_laps"))


def incremental_lap_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    raw = {n: t.raw(n) for n in incremental.LAP_INPUTS}
    return incremental.incremental_lap_times(spark, raw, _run_folder(spark, out, "incremental_lap_times"))


def incremental_season_stats(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    raw = {n: t.raw(n) for n in incremental.STATS_INPUTS}
    return incremental.incremental_season_stats(spark, raw, _run_folder(spark, out, "incremental_season_stats"))


def stream_lap_times(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from chequer.streaming.laps import stream_lap_times as run

    Tables(spark, root)
    return run(spark, root, out or work_folder(spark, "stream_lap_times"))


def stream_race_control_flags(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    from chequer.streaming.laps import stream_race_control_flags as run

    Tables(spark, root)
    return run(spark, root, out or work_folder(spark, "stream_race_control_flags"))
