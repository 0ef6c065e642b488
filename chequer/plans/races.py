"""How races were run: running order, tyre strategies, the cost of pit
stops, and drivers compared over a season."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.operators.effects import unit_effects
from chequer.operators.joins import join_dimension
from chequer.plans.models import COUNT_COLUMNS, car_metrics, season_metrics

CAR = ["session_key", "driver_number"]
LAP = [*CAR, "lap_number"]


def race_laps(lap_times: DataFrame, sessions: DataFrame) -> DataFrame:
    """Lap times of sessions whose type is exactly Race, with the race's year and circuit."""
    races = sessions.where(F.col("session_type") == "Race").select("session_key", "year", "circuit_short_name")
    return join_dimension(lap_times, races, "session_key")


def clean_lap() -> Column:
    """True for a timed lap at racing speed: no pit stop, no pit-out lap, nothing neutralised."""
    slow = F.col("is_pit_out_lap") | F.col("pit_duration").isNotNull() | F.col("under_safety_car") | F.col("under_vsc")
    return ~slow & F.coalesce(F.col("lap_duration") > 0, F.lit(False))


def lap_ends(laps: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """``laps`` with the ``start`` and ``end`` of each in microseconds, null if unknown.

    A lap starts at its earliest start in the raw laps. It ends when the car's
    next lap starts, or else after its own duration.
    """
    micros = F.unix_micros(F.col("date_start").cast("timestamp"))
    starts = raw_laps.groupBy(*LAP).agg(F.min(micros).alias("start")).where("start is not null")
    following = starts.select(*CAR, (F.col("lap_number") - 1).alias("lap_number"), F.col("start").alias("next_start"))
    timed = F.when(F.col("lap_duration") > 0, F.col("start") + (F.col("lap_duration") * 1_000_000).cast("long"))
    found = laps.join(starts, LAP, "left").join(following, LAP, "left")
    return found.withColumn("end", F.coalesce("next_start", timed)).drop("next_start")


def race_lap_chart(laps: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Each car's position and gaps in seconds at the end of every race lap.

    ``laps`` are the rows of :func:`race_laps`; those without a known end (see
    :func:`lap_ends`) are left out. Cars are compared on equal lap numbers, so
    a lapped car is not ahead. Cars that end a lap at one instant share a
    position, and the gap ahead is to the last car strictly earlier.
    """
    ended = lap_ends(laps.select(*LAP, "lap_duration"), raw_laps).select(*LAP, "end").where("end is not null")
    together = Window.partitionBy("session_key", "lap_number").orderBy("end")
    earlier = F.max("end").over(together.rangeBetween(Window.unboundedPreceding, -1))
    first = F.min("end").over(together)
    return ended.select(
        *(F.col(name).cast("int").alias(name) for name in LAP),
        F.rank().over(together).alias("position"),
        ((F.col("end") - first) / 1e6).alias("gap_to_leader_seconds"),
        ((F.col("end") - earlier) / 1e6).alias("gap_ahead_seconds"),
    )


def race_tyre_strategies(laps: DataFrame, chart: DataFrame) -> DataFrame:
    """Each car's stints in a race as aligned lists of compounds, first laps
    and lap counts, with its last lap and position in the ``chart``.

    A stint starts at the car's first lap, at a pit-out lap and where the
    compound changes; a missing lap starts none.
    """
    order = Window.partitionBy(*CAR).orderBy("lap_number")
    starts = F.col("is_pit_out_lap") | ~F.lag("compound").over(order).eqNullSafe(F.col("compound"))
    numbered = laps.select(*LAP, "compound", starts.cast("int").alias("starts"))
    numbered = numbered.withColumn("stint", F.sum("starts").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    stints = numbered.groupBy(*CAR, "stint").agg(
        F.min("lap_number").alias("first_lap"), F.first("compound").alias("compound"), F.count("*").cast("int").alias("laps")
    )
    cars = stints.groupBy(*CAR).agg(F.array_sort(F.collect_list(F.struct("first_lap", "compound", "laps"))).alias("stints"))
    last = chart.groupBy(*CAR).agg(F.max(F.struct("lap_number", "position")).alias("last"))
    return cars.join(last, CAR, "left").select(
        *CAR,
        F.col("stints.compound").alias("compounds"),
        F.col("stints.first_lap").alias("first_laps"),
        F.col("stints.laps").alias("lap_counts"),
        F.col("last.lap_number").alias("last_lap"),
        F.col("last.position").alias("last_position"),
    )


def pit_loss_by_circuit(laps: DataFrame) -> DataFrame:
    """Race time that pit stops cost, by circuit and year.

    A stop's loss is its lap and the following one, less two of the car's
    median clean laps. A stop counts if both laps are timed and the car has a
    clean lap; a loss may be negative.
    """
    order = Window.partitionBy(*CAR).orderBy("lap_number")
    usual = F.median(F.when(clean_lap(), F.col("lap_duration"))).over(Window.partitionBy(*CAR))
    follows = F.lead("lap_number").over(order) == F.col("lap_number") + 1
    out_lap = F.when(follows, F.lead("lap_duration").over(order))
    stops = laps.withColumn("out", out_lap).withColumn("usual", usual).where("pit_duration is not null")
    stops = stops.where("lap_duration > 0 and out > 0 and usual is not null")
    loss = (F.col("lap_duration") + F.col("out")).cast("double") - 2 * F.col("usual")
    return stops.withColumn("loss", loss).groupBy("circuit_short_name", "year").agg(
        F.count("*").cast("int").alias("stops"), F.avg("loss").alias("mean_loss_seconds"), F.median("loss").alias("median_loss_seconds")
    )


def driver_pace_index(laps: DataFrame) -> DataFrame:
    """Each driver's race pace in a year relative to those they can be compared with.

    The logarithm of a car's median clean lap in a race is modelled as a term
    of the race plus one of the driver's year. The index is 1 on (geometric)
    average among drivers linked by shared races; below 1 is faster.
    """
    cars = laps.where(clean_lap()).groupBy(*CAR, "year").agg(F.median("lap_duration").alias("median"))
    unit = F.concat_ws("/", "driver_number", "year")  # a null year adds nothing and is a year of its own
    cars = cars.select("driver_number", "year", F.col("session_key").alias("group"), unit.alias("unit"), F.log("median").alias("value"))
    races = cars.groupBy("unit", "driver_number", "year").agg(F.count("*").cast("int").alias("races"))
    return races.join(unit_effects(cars), "unit").select("driver_number", "year", "races", F.exp("effect").alias("pace_index"))


def car_teams(lap_times: DataFrame, raw_drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """``team_name`` and ``year`` of every car and known session with laps.

    A car without a named team in a session takes that of the same number's
    nearest earlier entry of the year, else of the nearest later one.
    """
    named = F.trim("team_name")
    entries = raw_drivers.where(named != "").groupBy(*CAR).agg(F.min(named).alias("team"))
    driven = lap_times.select(*CAR).distinct().withColumn("driven", F.lit(True))
    cars = driven.join(entries, CAR, "full").join(sessions.select("session_key", "year"), "session_key")
    # Frames that only ever grow cost the same for every row; a frame up to the last row is read again for each.
    season = Window.partitionBy("driver_number", "year")
    earlier, later = (
        F.last("team", ignorenulls=True).over(season.orderBy(order).rowsBetween(Window.unboundedPreceding, 0))
        for order in (F.asc("session_key"), F.desc("session_key"))
    )
    return cars.withColumn("team_name", F.coalesce(earlier, later)).where("driven").select(
        *(F.col(name).cast("int").alias(name) for name in CAR), "year", "team_name"
    )


def driver_team_season_stats(lap_times: DataFrame, raw_drivers: DataFrame, sessions: DataFrame) -> DataFrame:
    """Season statistics of each driver, apart for every team driven for.
    Laps without any team known count under a null team."""
    cars = car_teams(lap_times, raw_drivers, sessions).join(sessions.select("session_key", "session_type"), "session_key")
    metrics = season_metrics(car_metrics(lap_times).join(cars, CAR), keys=("driver_number", "year", "team_name"))
    return metrics.withColumns({name: F.col(name).cast("int") for name in COUNT_COLUMNS})
