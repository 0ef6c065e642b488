"""Analyses and data-quality reports over the raw feeds and built tables.

Every function declares a plan over DataFrames; large inputs are only
joined on their keys, dimension tables are broadcast only after a size
check, and per-car windows never span more than one car's laps.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from chequer import schemas
from chequer.functions.columns import half_up_mean, is_blank, load_order, normalize_enum, thousandths
from chequer.operators.batching import key_batches
from chequer.operators.intervals import overlap_pairs
from chequer.operators.joins import join_dimension
from chequer.plans import models


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _session_keys(sessions: DataFrame, key_type: str = "bigint") -> DataFrame:
    return sessions.select(F.col("session_key").cast(key_type).alias("session_key"))


def _known(df: DataFrame, sessions: DataFrame, by_car: bool = False) -> DataFrame:
    """Rows whose session is a built session. With ``by_car`` (facts whose
    session and car are never null) sessions are matched per car, so that a
    session with many rows is spread over tasks."""
    keys = _session_keys(sessions, df.schema["session_key"].dataType.simpleString())
    return join_dimension(df, keys, "session_key", "left_semi") if by_car else df.join(keys, "session_key", "left_semi")


# ------------------------------------------------------------ raw profiles
def raw_null_profile(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column, rows, nulls, blanks) for every column of every raw
    table, one aggregation pass per table."""
    parts = []
    for table, df in raw.items():
        fields = df.schema.fields
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(fields):
            aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
            if isinstance(f.dataType, StringType):
                aggs.append(F.count_if(is_blank(f.name)).alias(f"_b{i}"))
        entries = [
            F.struct(
                F.lit(table).alias("table"), F.lit(f.name).alias("column"),
                F.col("_rows").cast("bigint").alias("rows"), F.col(f"_n{i}").cast("bigint").alias("nulls"),
                (F.col(f"_b{i}") if isinstance(f.dataType, StringType) else F.lit(None)).cast("bigint").alias("blanks"),
            )
            for i, f in enumerate(fields)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
    return _union(parts)


def duplicate_raw_keys(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(table, rows, duplicate_keys, rows_in_duplicates, exact_repeats):
    rows are first grouped by all columns (exact repeats collapse), then by
    the declared key, so both measures come from one pair of aggregations."""
    parts = []
    for table, key in schemas.RAW_KEYS.items():
        df = raw[table]
        exact = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        per_key = exact.groupBy(*key).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
        dup = F.col("_rows") > 1
        parts.append(
            per_key.agg(
                F.sum("_rows").alias("rows"),
                F.count_if(dup).alias("duplicate_keys"),
                F.sum(F.when(dup, F.col("_rows"))).alias("rows_in_duplicates"),
                F.sum("_distinct").alias("_distinct"),
            ).select(
                F.lit(table).alias("table"),
                F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.col("duplicate_keys").cast("bigint").alias("duplicate_keys"),
                F.coalesce(F.col("rows_in_duplicates"), F.lit(0)).cast("bigint").alias("rows_in_duplicates"),
                (F.coalesce(F.col("rows"), F.lit(0)) - F.coalesce(F.col("_distinct"), F.lit(0)))
                .cast("bigint").alias("exact_repeats"),
            )
        )
    return _union(parts)


def load_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """(table, load_id, rows, sessions) per raw table and load marker."""
    parts = []
    for table in schemas.RAW_FEEDS:
        parts.append(
            raw[table].groupBy(F.col("_load_id").alias("load_id")).agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct("session_key").alias("sessions"),
            ).select(F.lit(table).alias("table"), "load_id", "rows", "sessions")
        )
    return _union(parts)


def load_consistency(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Whether each raw table's latest load marker (compared as a number)
    equals the sessions table's, exposing mixed snapshots."""
    parts = []
    for table in schemas.RAW_FEEDS:
        loads = raw[table].select("_load_id").where(F.col("_load_id").isNotNull()).distinct()
        parts.append(
            loads.agg(
                F.max_by("_load_id", load_order("_load_id")).alias("latest_load"),
                F.count(F.lit(1)).alias("loads"),
            ).select(F.lit(table).alias("table"), "latest_load", "loads")
        )
    per_table = _union(parts)
    # Six rows: the sessions row's marker is spread to the others by a window.
    sessions_latest = F.max(F.when(F.col("table") == "sessions", F.col("latest_load"))).over(Window.partitionBy())
    out = per_table.withColumn("sessions_latest", sessions_latest)
    return out.select(
        "table", "latest_load", F.col("loads").cast("bigint").alias("loads"), "sessions_latest",
        (load_order("latest_load") == load_order("sessions_latest")).alias("matches_sessions"),
    )


def orphan_feed_rows(raw: Mapping[str, DataFrame], sessions: DataFrame) -> DataFrame:
    """(table, session_key, rows) for raw rows naming an unknown session."""
    keys = _session_keys(sessions)
    parts = []
    for table in ("drivers", "laps", "stints", "pit", "race_control"):
        df = raw[table].where(F.col("session_key").isNotNull())
        parts.append(
            df.groupBy("session_key").agg(F.count(F.lit(1)).alias("rows"))
            .join(keys, "session_key", "left_anti")
            .select(F.lit(table).alias("table"), "session_key", "rows")
        )
    return _union(parts)


# ---------------------------------------------------------------- sessions
def derived_session_fields(sessions: DataFrame) -> DataFrame:
    """Session type derived from the name and year from the start, next to
    the values the source sent."""
    name = F.lower(F.trim(F.col("session_name")))
    derived_type = (
        F.when(name.startswith("practice"), "Practice")
        .when(name == "qualifying", "Qualifying")
        .when(name.isin("sprint", "sprint shootout", "sprint qualifying"), "Sprint")
        .when(name == "race", "Race")
    )
    derived_year = F.year("date_start")
    return sessions.select(
        "session_key", "session_name", "session_type",
        derived_type.alias("derived_type"), "year", derived_year.cast("int").alias("derived_year"),
    ).select(
        "*",
        F.when(F.col("derived_type").isNotNull(),
               F.col("session_type").isNull() | (F.col("session_type") != F.col("derived_type"))).alias("type_differs"),
        F.when(F.col("derived_year").isNotNull(),
               F.col("year").isNull() | (F.col("year") != F.col("derived_year"))).alias("year_differs"),
    )


def session_quarantine_reason(sessions: DataFrame) -> Column:
    t = F.col("session_type")
    return F.when(t.isNull(), "missing_type").when(~t.isin(*schemas.SESSION_TYPES), "unknown_type")


def session_quarantine(sessions: DataFrame) -> DataFrame:
    """Built sessions held back for a missing or unknown type."""
    return sessions.select(
        "session_key", "session_name", "session_type", session_quarantine_reason(sessions).alias("reason")
    ).where(F.col("reason").isNotNull())


def accepted_sessions(sessions: DataFrame) -> DataFrame:
    """Built sessions with one of the four accepted types."""
    return sessions.where(F.col("session_type").isin(*schemas.SESSION_TYPES))


# ----------------------------------------------------------------- drivers
def driver_year_quarantine(
    lap_times: DataFrame, sessions: DataFrame, driver_seasons: DataFrame, raw_drivers: DataFrame
) -> DataFrame:
    """Driver-years with laps but no resolved identity ('no_record',
    'no_team') and resolved identities without a name ('no_name')."""
    years = sessions.select("session_key", "year")
    with_laps = (
        join_dimension(lap_times, years, "session_key")
        .groupBy("driver_number", "year").agg(F.count(F.lit(1)).alias("laps"))
    )
    ds = driver_seasons.select(F.col("driver_number").alias("_d"), F.col("year").alias("_y"), "driver_name")
    key_match = [with_laps["driver_number"].eqNullSafe(ds["_d"]), with_laps["year"].eqNullSafe(ds["_y"])]
    unresolved = with_laps.join(ds, key_match, "left_anti")
    entries = (
        raw_drivers.where(F.col("driver_number").isNotNull())
        .select(F.col("session_key").cast("int").alias("session_key"),
                F.col("driver_number").cast("int").alias("_d"), "team_name")
        .join(years, "session_key", "inner")
        .groupBy("_d", F.col("year").alias("_y"))
        .agg(F.count_if(F.col("team_name").isNotNull()).alias("_teams"))
    )
    match = [unresolved["driver_number"].eqNullSafe(entries["_d"]), unresolved["year"].eqNullSafe(entries["_y"])]
    missing = unresolved.join(entries, match, "left").select(
        "driver_number", "year",
        F.when(F.col("_d").isNull(), "no_record").otherwise("no_team").alias("reason"),
        F.col("laps").cast("bigint").alias("laps"),
    )
    no_name = ds.where(F.col("driver_name").isNull())
    nm = [no_name["_d"].eqNullSafe(with_laps["driver_number"]), no_name["_y"].eqNullSafe(with_laps["year"])]
    unnamed = no_name.join(with_laps, nm, "left").select(
        F.col("_d").alias("driver_number"), F.col("_y").alias("year"), F.lit("no_name").alias("reason"),
        F.coalesce(F.col("laps"), F.lit(0)).cast("bigint").alias("laps"),
    )
    return missing.unionByName(unnamed)


def driver_number_reassignments(driver_seasons: DataFrame) -> DataFrame:
    """Driver-season rows of car numbers that carried two or more different
    names (trimmed, case-insensitive) over the years."""
    names = (
        driver_seasons.where(F.col("driver_name").isNotNull())
        .groupBy("driver_number")
        .agg(F.count_distinct(F.lower(F.trim("driver_name"))).cast("int").alias("names"))
        .where(F.col("names") >= 2)
    )
    return driver_seasons.join(names, "driver_number", "inner").select("driver_number", "year", "driver_name", "names")


def mid_season_team_changes(raw_drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each change of (trimmed) team within a driver's season, with the
    session where the new team first appears."""
    dims = (
        sessions.where(F.col("date_start").isNotNull() & F.col("year").isNotNull())
        .select("session_key", "year", "date_start")
    )
    rows = (
        raw_drivers.where(F.col("driver_number").isNotNull() & F.col("team_name").isNotNull())
        .select(F.col("session_key").cast("int").alias("session_key"),
                F.col("driver_number").cast("int").alias("driver_number"),
                F.trim("team_name").alias("team"))
        .join(dims, "session_key", "inner")
    )
    w = Window.partitionBy("driver_number", "year").orderBy("date_start", "session_key", "team")
    prev = rows.withColumn("from_team", F.lag("team").over(w))
    return prev.where(F.col("from_team").isNotNull() & (F.col("from_team") != F.col("team"))).select(
        "driver_number", "year", "session_key", "from_team", F.col("team").alias("to_team")
    )


def drivers_without_laps(raw_drivers: DataFrame, raw_laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Driver entries of known sessions that never recorded a lap above 0."""
    entries = _known(
        raw_drivers.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()), sessions
    )
    cars = raw_laps.where(F.col("lap_number") > 0).select("session_key", "driver_number")
    return (
        entries.join(cars, ["session_key", "driver_number"], "left_anti")
        .groupBy("session_key", "driver_number")
        .agg(F.count(F.lit(1)).alias("entries"))
    )


# -------------------------------------------------------------------- laps
def orphan_lap_split(lap_times: DataFrame, sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(referenced, orphan) lap times: a semi and an anti join on the
    session key, so no row is in both."""
    keys = _session_keys(sessions, "int")
    return (
        join_dimension(lap_times, keys, "session_key", "left_semi"),
        join_dimension(lap_times, keys, "session_key", "left_anti"),
    )


def orphan_laps(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """(session_key, laps, cars) per unknown session of the lap times."""
    _, orphans = orphan_lap_split(lap_times, sessions)
    return orphans.groupBy("session_key").agg(
        F.count(F.lit(1)).alias("laps"), F.count_distinct("driver_number").alias("cars")
    )


def lap_windows(raw_laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Every raw lap row with the end of its time window."""
    return models.lap_windows(
        raw_laps.select("session_key", "driver_number", "lap_number", "date_start"), sessions
    ).select("session_key", "driver_number", "lap_number", "date_start", "window_end")


def lap_event_flags(raw_laps: DataFrame, race_control: DataFrame, sessions: DataFrame, **kw) -> DataFrame:
    """One row per valid raw lap key with its safety-car and VSC flags,
    OR-ed over the key's raw rows."""
    windows = models.lap_windows(
        raw_laps.select("session_key", "driver_number", "lap_number", "date_start"), sessions
    )
    flagged = models.event_flags(windows, race_control, **kw)
    valid = flagged.where(
        F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
        & F.col("lap_number").isNotNull() & (F.col("lap_number") > 0)
    )
    return valid.groupBy(*schemas.LAP_KEY).agg(
        F.bool_or("under_safety_car").alias("under_safety_car"), F.bool_or("under_vsc").alias("under_vsc")
    )


def lap_compounds(raw_laps: DataFrame, raw_stints: DataFrame) -> DataFrame:
    """Each valid raw lap key with its stint (highest matching number), the
    normalised compound and the number of matching stints."""
    keys = raw_laps.select(*schemas.LAP_KEY).where(
        F.col("session_key").isNotNull() & F.col("driver_number").isNotNull()
        & F.col("lap_number").isNotNull() & (F.col("lap_number") > 0)
    ).distinct()
    return models.stint_lookup(keys, raw_stints).select(
        *schemas.LAP_KEY, "stint_number", "compound", "matching_stints"
    )


GAP_PIECES = (10_000_000, 10_000, 1)  # no array gets longer than the ratio of two steps


def lap_number_gaps(raw_laps: DataFrame) -> DataFrame:
    """Lap numbers missing below each car's highest lap. Only the gaps are
    generated: each recorded lap emits the numbers between it and the
    previous recorded lap, a long gap in pieces of bounded length."""
    laps = (
        raw_laps.where(
            F.col("session_key").isNotNull() & F.col("driver_number").isNotNull() & (F.col("lap_number") > 0)
        )
        .select("session_key", "driver_number", "lap_number")
        .distinct()
    )
    w = Window.partitionBy("session_key", "driver_number").orderBy("lap_number")
    prev = F.coalesce(F.lag("lap_number").over(w), F.lit(0))
    with_prev = laps.withColumn("_prev", prev).where(F.col("lap_number") - F.col("_prev") > 1)
    missing = with_prev.select("session_key", "driver_number", (F.col("_prev") + 1).alias("_lo"), (F.col("lap_number") - 1).alias("_hi"))
    for length in GAP_PIECES:
        ends = F.least(F.col("_at") + (length - 1), F.col("_hi"))
        pieces = missing.select("*", F.explode(F.sequence("_lo", "_hi", F.lit(length))).alias("_at"))
        missing = pieces.select("session_key", "driver_number", F.col("_at").alias("_lo"), ends.alias("_hi"))
    return missing.select("session_key", "driver_number", F.col("_lo").alias("lap_number"))


def sector_sum_mismatch(raw_laps: DataFrame, tol: float = 0.005) -> DataFrame:
    """Raw lap rows whose three sectors differ from the lap time by more
    than ``tol`` seconds."""
    total = F.col("duration_sector_1") + F.col("duration_sector_2") + F.col("duration_sector_3")
    return (
        raw_laps.where(
            F.col("lap_duration").isNotNull() & F.col("duration_sector_1").isNotNull()
            & F.col("duration_sector_2").isNotNull() & F.col("duration_sector_3").isNotNull()
        )
        .select("session_key", "driver_number", "lap_number", "lap_duration", total.alias("sector_sum"))
        .withColumn("difference", F.col("sector_sum") - F.col("lap_duration"))
        .where(F.abs(F.col("difference")) > F.lit(tol))
    )


# ------------------------------------------------------------ stints, pits
def unmapped_compounds(raw_stints: DataFrame) -> DataFrame:
    """Each raw compound label (null included), what it maps to, and how
    many stints carry it."""
    mapped = normalize_enum("raw_compound", schemas.COMPOUNDS, schemas.UNKNOWN_COMPOUND)
    return (
        raw_stints.groupBy(F.col("compound").alias("raw_compound"))
        .agg(F.count(F.lit(1)).alias("stints"))
        .select(
            "raw_compound",
            mapped.alias("mapped"),
            F.coalesce(F.col("raw_compound") == mapped, F.lit(False)).alias("exact"),
            "stints",
        )
    )


def _clean_stints(raw_stints: DataFrame) -> DataFrame:
    return (
        raw_stints.distinct()
        .where(F.col("lap_start").isNotNull() & F.col("lap_end").isNotNull() & (F.col("lap_start") <= F.col("lap_end")))
    )


def overlapping_stints(raw_stints: DataFrame) -> DataFrame:
    """Pairs of stints of one car whose lap ranges overlap, with the number
    of shared laps."""
    stints = _clean_stints(raw_stints).select(
        "session_key", "driver_number", "stint_number", "lap_start", "lap_end", "compound", "tyre_age_at_start", "_load_id"
    )
    pairs = overlap_pairs(stints, ["session_key", "driver_number"], "lap_start", "lap_end", "stint_number")
    return pairs.select(
        "session_key", "driver_number",
        F.col("a_stint_number").alias("stint_a"), F.col("b_stint_number").alias("stint_b"),
        F.col("shared").cast("bigint").alias("shared_laps"),
    )


def pit_without_lap(raw_pit: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Pit keys with no lap record, the number of pit rows, and the car's
    last recorded lap in that session."""
    pits = (
        raw_pit.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull() & F.col("lap_number").isNotNull())
        .groupBy(*schemas.LAP_KEY).agg(F.count(F.lit(1)).alias("pit_rows"))
    )
    lap_keys = raw_laps.select(*schemas.LAP_KEY)
    missing = pits.join(lap_keys, schemas.LAP_KEY, "left_anti")
    last = raw_laps.groupBy("session_key", "driver_number").agg(F.max("lap_number").alias("last_lap"))
    return missing.join(last, ["session_key", "driver_number"], "left").select(
        *schemas.LAP_KEY, "pit_rows", "last_lap"
    )


def pit_stop_summary(lap_times: DataFrame) -> DataFrame:
    """Stops, total, mean and longest lane time, and first stop lap per car
    and session."""
    stops = lap_times.where(F.col("pit_duration").isNotNull())
    return stops.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("pit_duration").alias("_total"),
        F.sum(thousandths("pit_duration")).alias("_t"),
        F.max("pit_duration").alias("longest_pit_seconds"),
        F.min("lap_number").alias("first_stop_lap"),
    ).select(
        "session_key", "driver_number", F.col("_n").cast("int").alias("stops"),
        F.col("_total").cast("decimal(12,3)").alias("total_pit_seconds"),
        half_up_mean(F.col("_t"), F.col("_n")).alias("mean_pit_seconds"),
        "longest_pit_seconds", "first_stop_lap",
    )


def stint_degradation(raw_stints: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Least-squares slope of clean lap times against lap number per stint
    (seconds per lap), over stints with at least 3 clean laps."""
    stints = _clean_stints(raw_stints).select(
        "session_key", "driver_number", "stint_number", "lap_start", "lap_end", "compound"
    ).distinct()
    clean = lap_times.where(
        ~F.col("is_pit_out_lap") & F.col("pit_duration").isNull() & ~F.col("under_safety_car")
        & ~F.col("under_vsc") & F.col("lap_duration").isNotNull() & (F.col("lap_duration") > 0)
    ).select(
        F.col("session_key").cast("bigint").alias("session_key"),
        F.col("driver_number").cast("bigint").alias("driver_number"),
        F.col("lap_number").cast("bigint").alias("lap_number"),
        F.col("lap_duration").cast("double").alias("_y"),
    )
    laps = clean.select(
        F.col("session_key").alias("_s"), F.col("driver_number").alias("_d"), "lap_number", "_y"
    )
    joined = stints.join(
        laps,
        (stints["session_key"] == laps["_s"]) & (stints["driver_number"] == laps["_d"])
        & laps["lap_number"].between(stints["lap_start"], stints["lap_end"]),
        "inner",
    )
    x = F.col("lap_number").cast("double")
    return (
        joined.groupBy("session_key", "driver_number", "stint_number", "lap_start", "lap_end", "compound")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.avg("_y").alias("mean_lap"),
            F.covar_pop(x, F.col("_y")).alias("_cov"),
            F.var_pop(x).alias("_var"),
        )
        .where(F.col("_n") >= 3)
        .select(
            "session_key", "driver_number", "stint_number", "lap_start", "lap_end",
            normalize_enum("compound", schemas.COMPOUNDS, schemas.UNKNOWN_COMPOUND).alias("compound"),
            F.col("_n").cast("int").alias("laps"), "mean_lap",
            (F.col("_cov") / F.col("_var")).alias("slope"),
        )
    )


# ---------------------------------------------------------- race control
def event_category_issues(race_control: DataFrame) -> DataFrame:
    """Messages the exact-match flags would miss ('variant' spellings of
    SafetyCar or VSC) or misfile (VSC messages filed as SafetyCar)."""
    cat = F.col("category")
    squeezed = F.upper(F.regexp_replace(cat, " ", ""))
    issue = (
        F.when(~cat.isin("SafetyCar", "VSC") & squeezed.isin("SAFETYCAR", "VSC"), "variant")
        .when((cat == "SafetyCar") & F.upper(F.col("message")).contains("VIRTUAL SAFETY CAR"), "vsc_as_safetycar")
    )
    return (
        race_control.where(cat.isNotNull())
        .select("category", issue.alias("issue"))
        .where(F.col("issue").isNotNull())
        .groupBy("category", "issue")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


# ------------------------------------------------------- season roll-ups
def season_stats_invariants(stats: DataFrame) -> DataFrame:
    """(driver_number, year, rule, severity) for every broken invariant."""
    fastest, avg = F.col("fastest_lap_seconds"), F.col("avg_lap_duration_seconds")
    compounds = F.col("soft_lap_count") + F.col("medium_lap_count") + F.col("hard_lap_count")
    rules = [
        ("fastest_above_mean", "error", fastest > avg),
        ("compounds_exceed_race_laps", "error", compounds > F.col("total_race_laps")),
        ("race_laps_exceed_total", "error", F.col("total_race_laps") > F.col("total_laps")),
        ("nonpositive_lap_time", "error", (avg <= 0) | (fastest <= 0)),
        ("zero_laps", "warn", F.col("total_laps") == 0),
    ]
    tags = F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("rule"), F.lit(sev).alias("severity")))
        for name, sev, cond in rules
    ])
    return stats.select(
        "driver_number", "year", F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("_r")
    ).select("driver_number", "year", "_r.rule", "_r.severity")


def team_season_stats(stats: DataFrame) -> DataFrame:
    """Season statistics summed per (year, team name as exact text)."""
    return stats.groupBy("year", "team_name").agg(
        F.count(F.lit(1)).cast("int").alias("drivers"),
        F.sum("total_laps").cast("bigint").alias("total_laps"),
        F.sum("total_race_laps").cast("bigint").alias("total_race_laps"),
        F.sum("total_pit_stops").cast("bigint").alias("total_pit_stops"),
        F.sum("laps_under_safety_car").cast("bigint").alias("laps_under_safety_car"),
        F.min("fastest_lap_seconds").alias("fastest_lap_seconds"),
    )


def unknown_compound_share(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Share of race laps per season whose compound is UNKNOWN."""
    dims = sessions.where(F.col("session_type") == "Race").select("session_key", "year")
    return (
        join_dimension(lap_times, dims, "session_key")
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("race_laps"),
            F.count_if(F.col("compound") == schemas.UNKNOWN_COMPOUND).alias("unknown_laps"),
        )
        .withColumn("unknown_share", F.col("unknown_laps") / F.col("race_laps"))
    )


def compound_usage_by_session(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps and cars per compound in every known session."""
    return (
        _known(lap_times, sessions, by_car=True)
        .groupBy("session_key", "compound")
        .agg(F.count(F.lit(1)).alias("laps"), F.count_distinct("driver_number").alias("cars"))
    )


def neutralised_laps_by_session(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Laps under safety car or VSC per known session, and cars affected."""
    either = F.col("under_safety_car") | F.col("under_vsc")
    return (
        _known(lap_times, sessions, by_car=True)
        .groupBy("session_key")
        .agg(
            F.count(F.lit(1)).alias("laps"),
            F.count_if("under_safety_car").alias("laps_under_safety_car"),
            F.count_if("under_vsc").alias("laps_under_vsc"),
            F.count_if(either).alias("laps_neutralised"),
            F.count_distinct(F.when(either, F.col("driver_number"))).alias("cars_affected"),
        )
    )


def fastest_lap_per_session(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """The fastest positive lap of every known session, all ties kept. The
    per-session minimum is a partial aggregate joined back on (session,
    duration), so a large session is never gathered into one task. The
    minimum has one row per session; adaptive execution broadcasts it from
    its measured size (counting it first would compute the laps twice)."""
    laps = _known(lap_times, sessions, by_car=True).where(F.col("lap_duration") > 0)
    best = laps.groupBy("session_key").agg(F.min("lap_duration").alias("lap_duration"))
    return laps.join(best, ["session_key", "lap_duration"], "inner").select(
        "session_key", "driver_number", "lap_number", "lap_duration", "compound"
    )


def approx_lap_quantiles(lap_times: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate median and 90th percentile of positive lap times per car
    and session. ``percentile_approx`` returns an observed value with rank
    error at most n / accuracy, a tenth of the 1% bound."""
    laps = lap_times.where(F.col("lap_duration") > 0)
    return laps.groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("laps"),
        F.percentile_approx("lap_duration", [0.5, 0.9], accuracy).alias("_q"),
    ).select(
        "session_key", "driver_number", "laps",
        F.col("_q")[0].cast("decimal(10,3)").alias("p50"),
        F.col("_q")[1].cast("decimal(10,3)").alias("p90"),
    )


def approx_distinct_drivers(raw_drivers: DataFrame, sessions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct car numbers entered per season, estimated with HyperLogLog++
    (relative standard deviation ``rsd``), and the exact number of sessions."""
    years = sessions.select(F.col("session_key").cast("bigint").alias("session_key"), "year")
    rows = raw_drivers.where(F.col("driver_number").isNotNull()).join(years, "session_key", "inner")
    return rows.groupBy("year").agg(
        F.count_distinct("session_key").alias("sessions"),
        F.approx_count_distinct("driver_number", rsd).cast("bigint").alias("drivers_estimate"),
    )


# ------------------------------------------------------------ generic uses
def keep_best_lineitem(lineitem: DataFrame) -> DataFrame:
    """One row per order line key: the latest ship date, then the highest
    price, with the number of copies of the key."""
    from chequer.operators.dedup import keep_best

    key = ["l_orderkey", "l_linenumber"]
    counted = lineitem.withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy(*key)))
    best = keep_best(
        counted, key,
        [F.desc_nulls_last("l_shipdate"), F.desc_nulls_last("l_extendedprice"), F.asc_nulls_last("l_quantity")],
    )
    return best.select("l_orderkey", "l_linenumber", "l_shipdate", "l_extendedprice", "l_quantity", "copies")


def event_intervals(events: DataFrame) -> DataFrame:
    """Each event lasts until the same user's next event (by time, then id).
    A single user may own a large share of the events, so the rows are
    range-partitioned and a hot user is split over several tasks."""
    from chequer.operators.intervals import to_intervals_ranged

    return to_intervals_ranged(
        events.select("event_id", "user_id", "ts"), ["user_id"], ["ts", "event_id"], start="ts", out="next_ts"
    )


def key_range_batches(raw_sessions: DataFrame, size: int = 25) -> DataFrame:
    """Sorted distinct session keys in batches of ``size`` consecutive keys."""
    return key_batches(raw_sessions, "session_key", size)



def neutralised_periods(raw_race_control: DataFrame, raw_laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Safety-car and virtual-safety-car periods, from a deployment
    message to the next ending message of the same kind in the session
    (open periods run to the session end), with the laps and cars whose lap
    window overlaps the period. A deployment repeated before the ending
    belongs to the period that is already running.

    The kind comes from the message text, so a VSC deployment filed under
    SafetyCar still opens a VSC period; category spellings that differ only
    in case and spaces are accepted.
    """
    cat = F.upper(F.regexp_replace(F.col("category"), " ", ""))
    msg = F.upper(F.col("message"))
    kind = F.when(msg.contains("VIRTUAL SAFETY CAR"), "VSC").otherwise("SafetyCar")
    event = (
        F.when(msg.contains("DEPLOYED"), "deploy")
        .when(msg.contains("ENDING") | msg.contains("IN THIS LAP") | msg.contains("WITHDRAWN"), "end")
    )
    msgs = (
        raw_race_control.where(cat.isin("SAFETYCAR", "VSC") & F.col("date").isNotNull() & F.col("session_key").isNotNull())
        .select("session_key", "date", kind.alias("kind"), event.alias("event"))
        .where(F.col("event").isNotNull())
        .distinct()
    )
    w = Window.partitionBy("session_key", "kind").orderBy("date", F.desc("event"))
    running = F.coalesce(F.lag("event").over(w) == "deploy", F.lit(False))
    opens = msgs.withColumn("_opens", ((F.col("event") == "deploy") & ~running).cast("int"))
    numbered = opens.withColumn("period", F.sum("_opens").over(w))
    periods = (
        numbered.where(F.col("period") > 0)
        .groupBy("session_key", "kind", "period")
        .agg(
            F.min(F.when(F.col("event") == "deploy", F.col("date"))).alias("deployed_at"),
            F.min(F.when(F.col("event") == "end", F.col("date"))).alias("_ended"),
        )
    )
    ends = (
        sessions.select(F.col("session_key").cast("bigint").alias("session_key"), F.col("date_end").alias("_session_end"))
    )
    periods = periods.join(ends, "session_key", "left").select(
        "session_key", "kind", F.col("period").cast("int").alias("period"), "deployed_at",
        F.coalesce("_ended", "_session_end").alias("ended_at"), F.col("_ended").isNull().alias("open"),
    )
    windows = lap_windows(raw_laps, sessions).where(
        (F.col("lap_number") > 0) & F.col("date_start").isNotNull()
    ).select("session_key", "driver_number", "lap_number", F.col("date_start").alias("_ls"), F.col("window_end").alias("_le"))
    spans = periods.select("session_key", "kind", "period", "deployed_at", "ended_at")
    overlap = join_dimension(windows, spans, "session_key").where(
        (F.col("_ls") < F.col("ended_at")) & (F.col("_le") > F.col("deployed_at"))
    )
    counts = overlap.groupBy("session_key", "kind", "period").agg(
        F.count_distinct("driver_number", "lap_number").alias("laps"),
        F.count_distinct("driver_number").alias("cars"),
    )
    return periods.join(counts, ["session_key", "kind", "period"], "left").select(
        "session_key", "kind", "period", "deployed_at", "ended_at", "open",
        ((F.unix_micros("ended_at") - F.unix_micros("deployed_at")) / F.lit(1e6)).alias("duration_seconds"),
        F.coalesce("laps", F.lit(0)).alias("laps"), F.coalesce("cars", F.lit(0)).alias("cars"),
    )


def tyre_age_pace(lap_times: DataFrame, raw_stints: DataFrame, sessions: DataFrame) -> DataFrame:
    """Clean race-lap pace by season, compound and tyre age.

    A lap's tyre age is its stint's age at the stint start plus the laps run
    since the stint began (the highest matching stint number wins, as for
    the compound). Clean laps exclude pit-out laps, laps with a pit stop,
    laps under safety car or VSC, and missing or non-positive times. Among
    repeated rows of the chosen stint, one with a known age is preferred.
    Output: (year, compound, tyre_age, laps, cars, mean_lap_seconds), the
    mean rounded half up to 3 places.
    """
    per_car = (
        raw_stints.where(F.col("lap_start").isNotNull() & F.col("lap_end").isNotNull())
        .groupBy(F.col("session_key").cast("int").alias("_s"), F.col("driver_number").cast("int").alias("_d"))
        .agg(F.collect_list(F.struct(
            F.col("stint_number").alias("n"), F.col("lap_start").alias("lo"),
            F.col("lap_end").alias("hi"), F.col("tyre_age_at_start").isNotNull().alias("known"),
            F.col("tyre_age_at_start").alias("a"),
        )).alias("_stints"))
    )
    clean = lap_times.where(
        ~F.col("is_pit_out_lap") & F.col("pit_duration").isNull() & ~F.col("under_safety_car")
        & ~F.col("under_vsc") & (F.col("lap_duration") > 0)
    )
    races = sessions.where(F.col("session_type") == "Race").select("session_key", "year")
    laps = join_dimension(clean, races, "session_key")
    joined = laps.join(
        per_car, (laps["session_key"] == per_car["_s"]) & (laps["driver_number"] == per_car["_d"]), "inner"
    )
    lap = F.col("lap_number")
    best = F.array_max(F.filter("_stints", lambda x: (lap >= x["lo"]) & (lap <= x["hi"])))
    aged = joined.select(
        "year", "compound", "driver_number", "lap_duration",
        (best["a"] + (lap - best["lo"])).alias("tyre_age"),
    ).where(F.col("tyre_age").isNotNull())
    return aged.groupBy("year", "compound", "tyre_age").agg(
        F.count(F.lit(1)).alias("laps"),
        F.count_distinct("driver_number").alias("cars"),
        F.sum(thousandths("lap_duration")).alias("_t"),
    ).select(
        "year", "compound", "tyre_age", "laps", "cars",
        half_up_mean(F.col("_t"), F.col("laps")).alias("mean_lap_seconds"),
    )
