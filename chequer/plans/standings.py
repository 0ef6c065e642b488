"""Results of races and what follows from them: careers and teammates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.plans.races import CAR, clean_lap, lap_ends


def _named(column: str) -> Column:
    """A name without white space at its ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(column, r"^\s+|\s+$", ""), F.lit(""))


def race_results(laps: DataFrame, raw_laps: DataFrame, raw_drivers: DataFrame) -> DataFrame:
    """The final order of every race, retired cars included.

    ``laps`` are the rows of :func:`~chequer.plans.races.race_laps`. Cars rank by
    laps, then by when their last one ended. Where that is unknown, the last
    lap is taken to have lasted as long as the car's median clean lap
    (``estimated``). Cars whose finish stays unknown come last among those with
    equal laps, and share a position.
    """
    cars = lap_ends(laps, raw_laps).groupBy(*CAR).agg(
        F.max(F.struct("lap_number", "start", "end")).alias("last"),
        F.median(F.when(clean_lap(), F.col("lap_duration"))).cast("double").alias("usual"),
    )
    guess = F.col("last.start") + F.round(F.col("usual") * 1_000_000).cast("long")
    cars = cars.select(
        *CAR,
        F.col("last.lap_number").cast("int").alias("laps"),
        F.coalesce("last.end", guess).alias("finish"),
        (F.col("last.end").isNull() & guess.isNotNull()).alias("estimated"),
    )
    names = raw_drivers.groupBy(*CAR).agg(F.min(_named("full_name")).alias("driver_name"))
    order = Window.partitionBy("session_key").orderBy(F.desc("laps"), F.asc_nulls_last("finish"))
    behind = F.first("laps").over(order) - F.col("laps")
    gap = (F.col("finish") - F.first("finish").over(order)) / 1e6
    ranked = cars.select("*", F.rank().over(order).alias("position"), behind.alias("laps_behind"), gap.alias("gap"))
    return ranked.join(names, CAR, "left").select(
        *(F.col(name).cast("int").alias(name) for name in CAR),
        "driver_name",
        "position",
        "laps",
        "laps_behind",
        F.when(F.col("laps_behind") == 0, F.col("gap")).alias("gap_seconds"),
        "estimated",
    )


def driver_careers(results: DataFrame, sessions: DataFrame) -> DataFrame:
    """Each driver's race results by year, with career totals so far.

    Car numbers pass between drivers, so a driver is a name, whatever its case.
    A result without one takes the latest name of its car number in that year;
    without any it is left out.
    """
    dated = results.join(sessions.where("year is not null").select("session_key", "year"), "session_key")
    with_name = F.when(F.col("driver_name").isNotNull(), F.col("session_key"))
    latest = F.max_by("driver_name", with_name).over(Window.partitionBy("driver_number", "year"))
    named = dated.withColumn("driver", F.upper(F.coalesce("driver_name", latest))).where("driver is not null")
    seasons = named.groupBy("driver", "year").agg(
        F.array_sort(F.collect_set("driver_number")).alias("numbers"),
        F.count("*").cast("int").alias("races"),
        F.count_if(F.col("position") == 1).cast("int").alias("wins"),
        F.count_if(F.col("position") <= 3).cast("int").alias("podiums"),
        F.avg("position").alias("mean_position"),
    )
    career = Window.partitionBy("driver").orderBy("year")
    return seasons.select(
        "*",
        F.sum("races").over(career).cast("int").alias("career_races"),
        F.sum("wins").over(career).cast("int").alias("career_wins"),
        (F.col("mean_position") - F.lag("mean_position").over(career)).alias("position_change"),
    )


def teammate_comparison(lap_times: DataFrame, results: DataFrame, teams: DataFrame, sessions: DataFrame) -> DataFrame:
    """Drivers who shared a team in a year: how often each was ahead in the
    races both ran, and their fastest laps in the qualifyings both were timed in.

    ``teams`` are the rows of :func:`~chequer.plans.races.car_teams`. Only the few
    cars of one team in one session are paired.
    """
    fastest = lap_times.where("lap_duration > 0").groupBy(*CAR).agg(F.min("lap_duration").cast("double").alias("fastest"))
    qualifying = sessions.where(F.col("session_type") == "Qualifying").select("session_key")
    fastest = fastest.join(qualifying, "session_key")
    cars = teams.where("team_name is not null").join(results.select(*CAR, "position"), CAR, "left").join(fastest, CAR, "left")
    cars = cars.where("position is not null or fastest is not null")
    rivals = cars.select(
        "session_key",
        "team_name",
        F.col("driver_number").alias("rival_number"),
        F.col("position").alias("rival_position"),
        F.col("fastest").alias("rival_fastest"),
    )
    met = cars.join(rivals, ["session_key", "team_name"]).where("driver_number < rival_number")
    met = met.where("position + rival_position is not null or fastest + rival_fastest is not null")
    return met.groupBy("year", "team_name", "driver_number", "rival_number").agg(
        F.count(F.col("position") + F.col("rival_position")).cast("int").alias("races"),
        F.count_if(F.col("position") < F.col("rival_position")).cast("int").alias("races_ahead"),
        F.count(F.col("fastest") + F.col("rival_fastest")).cast("int").alias("qualifyings"),
        F.count_if(F.col("fastest") < F.col("rival_fastest")).cast("int").alias("qualifyings_ahead"),
        F.median(F.col("fastest") / F.col("rival_fastest")).alias("qualifying_ratio"),
    )
