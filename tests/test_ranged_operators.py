"""Operators that cut a table into ordered runs, with more columns than the key."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from chequer.operators.batching import global_rank
from chequer.operators.intervals import to_intervals_ranged
from chequer.plans import analysis


def test_rank_with_another_column(spark):
    keys = spark.range(100_000).select((F.col("id") * 7).alias("k"), F.xxhash64("id").alias("other"))
    keys = keys.repartition(9, "other")
    assert global_rank(keys, "k").where("_rank <> k / 7 + 1").count() == 0


def test_intervals_match_a_window_on_large_ids(spark):
    big = 1 << 60
    events = spark.range(100_000).select(
        (F.col("id") + big).alias("event_id"),
        (F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(0) + big).alias("user_id"),
        F.timestamp_seconds(F.pmod(F.xxhash64("id"), F.lit(1_000_000))).alias("ts"),
        F.lit("x").alias("other"),
    )
    found = to_intervals_ranged(events, ["user_id"], ["ts", "event_id"], start="ts", out="next_ts")
    window = Window.partitionBy("user_id").orderBy("ts", "event_id")
    expected = events.withColumn("next_ts", F.lead("ts").over(window))
    assert found.count() == 100_000
    assert found.exceptAll(expected).count() == 0


def test_stint_repeated_with_another_tyre_age(spark):
    stints = spark.createDataFrame(
        [(1, 7, 1, 1, 4, "SOFT", 0, "1.0"), (1, 7, 1, 1, 4, "SOFT", 3, "1.0")],
        "session_key long, driver_number long, stint_number long, lap_start long, lap_end long, compound string, "
        "tyre_age_at_start long, _load_id string",
    )
    laps = spark.createDataFrame(
        [(1, 7, n, 90.0 + n) for n in range(1, 5)], "session_key int, driver_number int, lap_number int, lap_duration double"
    )
    no = F.lit(False)
    laps = laps.withColumns(
        {"is_pit_out_lap": no, "under_safety_car": no, "under_vsc": no, "pit_duration": F.lit(None).cast("double")}
    )
    (row,) = analysis.stint_degradation(stints, laps).collect()
    assert (row["laps"], round(row["slope"], 9), row["mean_lap"]) == (4, 1.0, 92.5)


def test_second_deployment_stays_in_the_running_period(spark):
    from tests.fixtures import LOAD, raw_tables, ts

    raw = raw_tables(spark)
    said = [("13:10:00", "SAFETY CAR DEPLOYED"), ("13:12:00", "SAFETY CAR DEPLOYED"), ("13:15:00", "SAFETY CAR IN THIS LAP"),
            ("13:18:00", "SAFETY CAR DEPLOYED")]
    messages = spark.createDataFrame(
        [(4, ts("2024-05-26", at), "SafetyCar", None, None, None, None, None, text, LOAD) for at, text in said],
        raw["race_control"].schema,
    )
    periods = analysis.neutralised_periods(messages, raw["laps"], raw["sessions"]).orderBy("period").collect()
    assert [(p["deployed_at"], p["ended_at"], p["open"]) for p in periods] == [
        (ts("2024-05-26", "13:10:00"), ts("2024-05-26", "13:15:00"), False),
        (ts("2024-05-26", "13:18:00"), ts("2024-05-26", "15:00:00"), True),
    ]
