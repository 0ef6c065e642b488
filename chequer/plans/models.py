"""The four data products: sessions, driver seasons, lap times and driver
season statistics, plus the minimal season-pace slice.

Each function maps DataFrames to a DataFrame and only declares the plan;
Catalyst prunes columns, pushes filters into the Parquet scans and chooses
the join strategies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer import schemas
from chequer.functions.columns import (
    as_decimal3,
    half_up_mean,
    load_order,
    normalize_enum,
    strict_int,
    thousandths,
)
from chequer.operators.dedup import keep_best
from chequer.operators.intervals import flag_intervals
from chequer.operators.metrics import attach_metrics, count_by_value, count_where

SAFETY_CAR = "SafetyCar"
VSC = "VSC"
BLOCK_BITS = 5
LONG_STINT_BLOCKS = 128


# ---------------------------------------------------------------- sessions
def build_sessions(raw_sessions: DataFrame) -> DataFrame:
    """One typed row per session key; the record with the latest start wins
    (null starts last), then the one from the latest load. Labels are copied
    as sent; a missing circuit or location becomes 'Unknown', a missing
    country stays null."""
    rows = raw_sessions.where(F.col("session_key").isNotNull())
    best = keep_best(
        rows,
        ["session_key"],
        [
            F.desc_nulls_last("date_start"),
            load_order("_load_id").desc_nulls_last(),
            F.asc_nulls_last("session_name"),
            F.asc_nulls_last("session_type"),
            F.asc_nulls_last("date_end"),
            F.asc_nulls_last("year"),
            F.asc_nulls_last("circuit_short_name"),
            F.asc_nulls_last("country_name"),
            F.asc_nulls_last("location"),
        ],
    )
    return best.select(
        strict_int("session_key").alias("session_key"),
        F.col("session_name").cast("string").alias("session_name"),
        F.col("session_type").cast("string").alias("session_type"),
        F.col("date_start").cast("timestamp").alias("date_start"),
        F.col("date_end").cast("timestamp").alias("date_end"),
        strict_int("year").alias("year"),
        F.coalesce(F.col("circuit_short_name"), F.lit("Unknown")).alias("circuit_short_name"),
        F.col("country_name").cast("string").alias("country_name"),
        F.coalesce(F.col("location"), F.lit("Unknown")).alias("location"),
    )


# ---------------------------------------------------------- driver seasons
def build_driver_seasons(raw_drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """One name and team per (car number, season). Records with a team come
    first, then the highest session key; the name and team come from that
    one record. Driver-years whose chosen record has no team are left out."""
    years = sessions.select("session_key", "year")
    entries = (
        raw_drivers.where(F.col("driver_number").isNotNull())
        .select(
            strict_int("session_key").alias("session_key"),
            strict_int("driver_number").alias("driver_number"),
            "full_name",
            "team_name",
        )
        .join(years, "session_key", "inner")
    )
    best = keep_best(
        entries,
        ["driver_number", "year"],
        [
            F.col("team_name").isNull().asc(),
            F.desc_nulls_last("session_key"),
            F.asc_nulls_last("team_name"),
            F.asc_nulls_last("full_name"),
        ],
    )
    return best.where(F.col("team_name").isNotNull()).select(
        "driver_number",
        "year",
        F.col("full_name").alias("driver_name"),
        "team_name",
    )


# --------------------------------------------------------------- lap times
def lap_windows(raw_laps: DataFrame, sessions: DataFrame, keep_null_keys: bool = True) -> DataFrame:
    """Every raw lap row with its time window: it ends at the next row's
    start for the same session and car (ordered by lap number, nulls last,
    then start), or at the session end when there is no usable next start.

    The laps are partitioned by (session_key, driver_number) for the window
    and stay so. The session end reaches them through the small table of
    distinct cars, joined on the laps' own partitioning key, so a session
    holding a large share of the laps is never gathered into one task. With
    ``keep_null_keys`` false, rows with a null session or car are dropped
    (they form no lap).
    """
    key_type = raw_laps.schema["session_key"].dataType
    ends = sessions.select(F.col("session_key").cast(key_type).alias("session_key"), F.col("date_end").alias("_session_end"))
    laps = raw_laps
    if not keep_null_keys:
        laps = laps.where(F.col("session_key").isNotNull() & F.col("driver_number").isNotNull())
    nxt = F.lead("date_start").over(
        Window.partitionBy("session_key", "driver_number").orderBy(
            F.asc_nulls_last("lap_number"), F.asc_nulls_last("date_start")
        )
    )
    windowed = laps.withColumn("_next", nxt)
    out = windowed.where(F.col("driver_number").isNotNull()).join(
        laps.select("session_key", "driver_number").distinct().join(ends, "session_key"), ["session_key", "driver_number"], "left"
    )
    if keep_null_keys:
        out = out.unionByName(windowed.where(F.col("driver_number").isNull()).join(ends, "session_key", "left"))
    return out.withColumn("window_end", F.coalesce(F.col("_next"), F.col("_session_end"))).drop(
        "_next", "_session_end"
    )


def event_flags(windows: DataFrame, race_control: DataFrame) -> DataFrame:
    """Add under_safety_car / under_vsc to lap windows: a message of the same
    session whose category is exactly SafetyCar (VSC) lies in the window."""
    return flag_intervals(
        windows,
        race_control,
        on=["session_key"],
        start="date_start",
        end="window_end",
        at="date",
        flags={
            "under_safety_car": F.col("category") == F.lit(SAFETY_CAR),
            "under_vsc": F.col("category") == F.lit(VSC),
        },
        group_keys=["driver_number"],
    )


def lap_block(lap: Column) -> Column:
    """The block of ``2 ** BLOCK_BITS`` consecutive lap numbers that a lap is in."""
    return F.shiftright(lap.cast("long"), BLOCK_BITS)


def stint_lookup(laps: DataFrame, raw_stints: DataFrame) -> DataFrame:
    """Add to each lap (one row per lap key) the highest matching stint
    number, that stint's normalised compound (UNKNOWN without a match) and
    how many distinct stints matched (more than 1 means overlap).

    Laps meet the stints of their own block of lap numbers, gathered into one
    short array: each lap keeps one row and tests the few lap ranges near it,
    however many stints its car has. Ranges over ``LONG_STINT_BLOCKS`` blocks
    are gathered by car instead. Both joins keep the laps' partitioning by
    (session_key, driver_number). A null bound matches nothing.
    """
    first, last = lap_block(F.col("lap_start")), lap_block(F.col("lap_end"))
    stints = raw_stints.where("lap_start <= lap_end").select(
        F.col("session_key").alias("_s"),
        F.col("driver_number").alias("_d"),
        first.alias("_first"),
        last.alias("_last"),
        F.struct(
            F.col("stint_number").alias("n"),
            normalize_enum("compound", schemas.COMPOUNDS, schemas.UNKNOWN_COMPOUND).alias("c"),
            F.col("lap_start").alias("lo"),
            F.col("lap_end").alias("hi"),
        ).alias("_stint"),
    )
    is_long = F.col("_last") - F.col("_first") >= LONG_STINT_BLOCKS
    near = stints.where(~is_long).withColumn("_block", F.explode(F.sequence("_first", "_last")))
    near = near.groupBy("_s", "_d", "_block").agg(F.collect_list("_stint").alias("_near"))
    long = stints.where(is_long).groupBy(F.col("_s").alias("_ls"), F.col("_d").alias("_ld"))
    long = long.agg(F.collect_list("_stint").alias("_long"))

    session, driver, block = laps["session_key"], laps["driver_number"], lap_block(laps["lap_number"])
    joined = laps.join(near, (session == near["_s"]) & (driver == near["_d"]) & (block == near["_block"]), "left")
    joined = joined.join(long, (session == long["_ls"]) & (driver == long["_ld"]), "left")
    lap = laps["lap_number"]
    found = F.concat(F.coalesce("_near", F.array()), F.coalesce("_long", F.array()))
    matching = F.filter(found, lambda x: (lap >= x["lo"]) & (lap <= x["hi"]))
    best = F.array_max(F.transform(matching, lambda x: F.struct(x["n"].alias("n"), x["c"].alias("c"))))
    return joined.select(
        *[laps[c] for c in laps.columns],
        best["n"].alias("stint_number"),
        F.coalesce(best["c"], F.lit(schemas.UNKNOWN_COMPOUND)).alias("compound"),
        F.size(F.array_distinct(F.transform(matching, lambda x: x["n"]))).cast("int").alias("matching_stints"),
    )


def build_lap_times(
    raw_laps: DataFrame,
    raw_stints: DataFrame,
    raw_pit: DataFrame,
    raw_race_control: DataFrame,
    sessions: DataFrame,
    **flag_options,
) -> DataFrame:
    """Every lap with tyre compound, pit time and safety-car flags, one typed
    row per lap key.

    Plan: the laps are shuffled once, by (session_key, driver_number), for
    the window; the event flags use a broadcast of per-session event arrays
    when the events are few; the per-key reduction, the stint range join and
    the pit join all reuse that partitioning.
    """
    # Keys are narrowed before the window so that the window, the per-key
    # reduction and the lookups all share one partitioning of the laps.
    laps = raw_laps.select(
        strict_int("session_key").alias("session_key"),
        strict_int("driver_number").alias("driver_number"),
        strict_int("lap_number").alias("lap_number"),
        "date_start", "lap_duration",
        "duration_sector_1", "duration_sector_2", "duration_sector_3", "is_pit_out_lap",
    )
    flagged = event_flags(lap_windows(laps, sessions, keep_null_keys=False), raw_race_control, **flag_options)
    valid = flagged.where(
        F.col("session_key").isNotNull()
        & F.col("driver_number").isNotNull()
        & F.col("lap_number").isNotNull()
        & (F.col("lap_number") > 0)
    ).select(
        *schemas.LAP_KEY,
        "date_start",
        as_decimal3("lap_duration").alias("lap_duration"),
        as_decimal3("duration_sector_1").alias("duration_sector_1"),
        as_decimal3("duration_sector_2").alias("duration_sector_2"),
        as_decimal3("duration_sector_3").alias("duration_sector_3"),
        "is_pit_out_lap",
        "under_safety_car",
        "under_vsc",
    )
    fields = ["lap_duration", "duration_sector_1", "duration_sector_2", "duration_sector_3", "is_pit_out_lap"]
    # Shortest duration first, nulls last; the rest only breaks ties.
    order_key = F.struct(
        F.col("lap_duration").isNull(), F.col("lap_duration"),
        F.col("date_start").isNull(), F.col("date_start"),
        *[x for f in fields[1:] for x in (F.col(f).isNull(), F.col(f))],
    )
    best = valid.groupBy(*schemas.LAP_KEY).agg(
        F.min_by(F.struct(*fields), order_key).alias("_best"),
        F.bool_or("under_safety_car").alias("under_safety_car"),
        F.bool_or("under_vsc").alias("under_vsc"),
    ).select(*schemas.LAP_KEY, "_best.*", "under_safety_car", "under_vsc")

    stints = raw_stints.select(
        strict_int("session_key").alias("session_key"),
        strict_int("driver_number").alias("driver_number"),
        "stint_number", "lap_start", "lap_end", "compound",
    )
    with_compound = stint_lookup(best, stints).drop("stint_number", "matching_stints")
    pit = raw_pit.select(
        strict_int("session_key").alias("session_key"),
        strict_int("driver_number").alias("driver_number"),
        strict_int("lap_number").alias("lap_number"),
        "lane_duration",
    )
    out = pit_lookup(with_compound, pit)
    return out.select(
        *schemas.LAP_KEY,
        "lap_duration", "duration_sector_1", "duration_sector_2", "duration_sector_3",
        "compound",
        F.coalesce(F.col("is_pit_out_lap"), F.lit(False)).alias("is_pit_out_lap"),
        as_decimal3("_pit").alias("pit_duration"),
        F.coalesce(F.col("under_safety_car"), F.lit(False)).alias("under_safety_car"),
        F.coalesce(F.col("under_vsc"), F.lit(False)).alias("under_vsc"),
    )


def pit_lookup(laps: DataFrame, raw_pit: DataFrame) -> DataFrame:
    """Add ``_pit``: a same-key pit passage's lane time (the shortest
    recorded one when a key has several)."""
    shortest = raw_pit.where("lane_duration is not null").groupBy(*schemas.LAP_KEY).agg(F.min("lane_duration").alias("_pit"))
    return laps.join(shortest, schemas.LAP_KEY, "left").select(*laps.columns, "_pit")


# ------------------------------------------------- driver season statistics
def car_metrics(lap_times: DataFrame, positive_only: bool = False) -> DataFrame:
    """The sums behind :func:`season_metrics` for each car of each session.

    Lap times are partitioned by car already, and only one row per car goes on
    to be joined with its session. The laps are read once, and a session with
    many laps weighs no more than one with few.
    """
    dur = F.col("lap_duration")
    timed = dur.isNotNull() & (dur > 0) if positive_only else dur.isNotNull()
    pit = F.col("pit_duration")
    return lap_times.where("driver_number is not null").groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("total_laps"),
        F.sum(F.when(timed, thousandths(dur))).alias("_dur_sum"),
        count_where(timed).alias("_dur_n"),
        F.min(F.when(timed, dur)).alias("fastest_lap_seconds"),
        count_where(pit.isNotNull()).alias("total_pit_stops"),
        F.sum(thousandths(pit)).alias("_pit_sum"),
        count_where(F.col("under_safety_car")).alias("laps_under_safety_car"),
        count_where(F.col("under_vsc")).alias("laps_under_vsc"),
        *count_by_value("compound", {"soft_lap_count": "SOFT", "medium_lap_count": "MEDIUM", "hard_lap_count": "HARD"}),
    )


def season_metrics(cars: DataFrame, keys: Sequence[str] = ("driver_number", "year")) -> DataFrame:
    """The eleven metrics per driver and year, or per ``keys``, from
    :func:`car_metrics` joined with each session's year and type. All but
    ``total_laps`` cover races only."""
    race = F.col("session_type") == F.lit("Race")

    def in_races(name: str) -> Column:
        return F.sum(F.when(race, F.col(name)).otherwise(0)).alias(name)

    counts = [name for name in COUNT_COLUMNS if name not in ("total_laps", "total_race_laps")]
    return cars.groupBy(*keys).agg(
        F.sum("total_laps").alias("total_laps"),
        F.sum(F.when(race, F.col("total_laps")).otherwise(0)).alias("total_race_laps"),
        F.min(F.when(race, F.col("fastest_lap_seconds"))).alias("fastest_lap_seconds"),
        *(in_races(name) for name in ("_dur_sum", "_dur_n", "_pit_sum", *counts)),
    ).select(
        *keys, "total_laps", "total_race_laps",
        half_up_mean(F.col("_dur_sum"), F.col("_dur_n")).alias("avg_lap_duration_seconds"),
        "fastest_lap_seconds", "total_pit_stops",
        half_up_mean(F.col("_pit_sum"), F.col("total_pit_stops")).alias("avg_pit_duration_seconds"),
        "laps_under_safety_car", "laps_under_vsc",
        "soft_lap_count", "medium_lap_count", "hard_lap_count",
    )


COUNT_COLUMNS = [
    "total_laps", "total_race_laps", "total_pit_stops", "laps_under_safety_car",
    "laps_under_vsc", "soft_lap_count", "medium_lap_count", "hard_lap_count",
]


def build_driver_season_stats(
    lap_times: DataFrame, sessions: DataFrame, driver_seasons: DataFrame, positive_only: bool = False
) -> DataFrame:
    """Season statistics for every resolved driver-year; drivers without
    laps keep zero counts and null means. With ``positive_only``, only
    durations above 0 enter the mean and fastest lap."""
    return season_stats_of_cars(car_metrics(lap_times, positive_only), sessions, driver_seasons)


def season_stats_of_cars(cars: DataFrame, sessions: DataFrame, driver_seasons: DataFrame) -> DataFrame:
    """:func:`build_driver_season_stats` from :func:`car_metrics`."""
    dims = sessions.select("session_key", "year", "session_type")
    metrics = season_metrics(cars.join(dims, "session_key"))
    out = attach_metrics(
        driver_seasons, metrics, ["driver_number", "year"],
        zero_fill=COUNT_COLUMNS, cast={c: "int" for c in COUNT_COLUMNS},
    )
    return out.select(*schemas.column_names(schemas.DRIVER_SEASON_STATS))


def season_pace(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Race laps per car number and season, mean and fastest lap, with no
    identity resolution."""
    dur = F.col("lap_duration")
    cars = lap_times.where("driver_number is not null").groupBy("session_key", "driver_number").agg(
        F.count(F.lit(1)).alias("laps"),
        F.sum(thousandths(dur)).alias("_s"),
        F.count(dur).alias("_n"),
        F.min(dur).alias("fastest"),
    )
    races = sessions.where(F.col("session_type") == F.lit("Race")).select("session_key", "year")
    return cars.join(races, "session_key").groupBy("driver_number", "year").agg(
        F.sum("laps").cast("int").alias("race_laps"),
        half_up_mean(F.sum("_s"), F.sum("_n")).alias("avg_lap_duration_seconds"),
        F.min("fastest").alias("fastest_lap_seconds"),
    )


def season_pace_from_laps(laps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Season pace from lap records that are not yet one per key: per lap
    key the shortest non-null duration wins and lap numbers below 1 drop.
    ``laps`` needs session_key, driver_number, lap_number and lap_duration
    (seconds); ``sessions`` needs session_key, session_type and year."""
    best = (
        laps.where(F.col("lap_number") > 0)
        .groupBy("session_key", "driver_number", "lap_number")
        .agg(as_decimal3(F.min("lap_duration")).alias("lap_duration"))
    )
    return season_pace(best, sessions)
