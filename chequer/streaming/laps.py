"""Lap times and lap flags maintained from streamed feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chequer.plans import analysis, models
from chequer.sources.tables import read_table
from chequer.streaming.upserts import FILES_PER_BATCH, only_sessions, run_session_upserts, stream_table


def stream_lap_times(spark: SparkSession, root: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Raw laps arrive as a stream (any order, repeats, corrections, late
    laps); stints, pit, race control and sessions are tables. When the
    stream is exhausted the result equals the batch lap-times build."""
    sessions = models.build_sessions(read_table(spark, root, "sessions"))
    stints = read_table(spark, root, "stints")
    pit = read_table(spark, root, "pit")
    race_control = read_table(spark, root, "race_control")

    def recompute(received: DataFrame, touched: DataFrame) -> DataFrame:
        return models.build_lap_times(
            received, only_sessions(stints, touched), only_sessions(pit, touched),
            only_sessions(race_control, touched), only_sessions(sessions, touched),
        )

    return run_session_upserts(spark, stream_table(spark, root, "laps", files_per_batch), out, "lap_times", "int", recompute)


def stream_race_control_flags(spark: SparkSession, root: str, out: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Race-control messages arrive as a stream (any order, repeats, long
    after their session); laps and sessions are tables. Flags only ever
    turn on, since messages accumulate. Laps of sessions without a message
    have no flag set."""
    sessions = models.build_sessions(read_table(spark, root, "sessions"))
    laps = read_table(spark, root, "laps")

    def recompute(received: DataFrame, touched: DataFrame) -> DataFrame:
        return analysis.lap_event_flags(
            only_sessions(laps, touched), received, only_sessions(sessions, touched)
        )

    messages = stream_table(spark, root, "race_control", files_per_batch)
    flagged = run_session_upserts(spark, messages, out, "lap_flags", "bigint", recompute)
    quiet = laps.join(flagged.select("session_key").distinct(), "session_key", "left_anti")
    none = read_table(spark, root, "race_control").limit(0)
    return flagged.unionByName(analysis.lap_event_flags(quiet, none, sessions))
