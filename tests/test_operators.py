"""Generic operators against brute-force answers, including odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from chequer.operators.batching import key_batches
from chequer.operators.dedup import keep_best
from chequer.operators.intervals import flag_intervals, overlap_pairs
from tests.conftest import data_dir


def test_key_batches_cover_keys_once(spark):
    keys = [5, 1, 9, 9, None, 3, 7, 2, 8, 4, 6, 10, 11]
    df = spark.createDataFrame([(k,) for k in keys], "session_key bigint")
    got = sorted(tuple(r) for r in key_batches(df, "session_key", size=4).collect())
    distinct = sorted({k for k in keys if k is not None})
    want = [(i // 4, distinct[i], distinct[min(i + 3, len(distinct) - 1)], len(distinct[i:i + 4]))
            for i in range(0, len(distinct), 4)]
    assert got == want


def test_keep_best_ignores_input_order(spark):
    rows = [(1, 3.0, "a"), (1, 1.0, "b"), (1, None, "c"), (2, None, "d")]
    for seed in range(3):
        random.Random(seed).shuffle(rows)
        df = spark.createDataFrame(rows, "k int, v double, tag string").repartition(3)
        got = {r.k: r.tag for r in keep_best(df, ["k"], [F.asc_nulls_last("v")]).collect()}
        assert got == {1: "b", 2: "d"}


def _events_and_windows(spark):
    t0 = dt.datetime(2024, 1, 1)
    rnd = random.Random(7)
    windows = []
    for i in range(200):
        s = t0 + dt.timedelta(seconds=rnd.randint(0, 20000))
        e = s + dt.timedelta(seconds=rnd.choice([30, 90, 5000, -10, 300_000_000]))
        windows.append((rnd.choice([1, 1, 1, 2, 3]), i, s if i % 17 else None, e))
    events = [(rnd.randint(1, 3), t0 + dt.timedelta(seconds=rnd.randint(0, 26000)), rnd.choice(["A", "B", "C"]))
              for _ in range(60)]
    events.append((1, None, "A"))
    w = spark.createDataFrame(windows, "k int, id int, s timestamp, e timestamp")
    ev = spark.createDataFrame(events, "k int, t timestamp, c string")
    return windows, events, w, ev


def test_flag_intervals_equals_brute_force(spark):
    windows, events, w, ev = _events_and_windows(spark)
    flags = {"fa": F.col("c") == "A", "fb": F.col("c") == "B"}
    want = {}
    for k, i, s, e in windows:
        hit = lambda cat: any(
            ek == k and et is not None and s is not None and s <= et < e and ec == cat for ek, et, ec in events
        )
        want[i] = (hit("A"), hit("B"))
    got = {r.id: (r.fa, r.fb) for r in flag_intervals(w, ev, ["k"], "s", "e", "t", flags).collect()}
    assert got == want


def test_overlap_pairs_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for _ in range(80):
        a = rnd.randint(1, 60)
        rows.append((rnd.randint(1, 2), rnd.randint(1, 8), a, a + rnd.randint(0, 25)))
    df = spark.createDataFrame(rows, "car int, n int, lo int, hi int").distinct()
    rows = [tuple(r) for r in df.collect()]
    got = sorted(
        (r.car, r.a_n, r.b_n, r.a_lo, r.b_lo, r.shared)
        for r in overlap_pairs(df, ["car"], "lo", "hi", "n", bucket=7).collect()
    )
    want = sorted(
        (c1, n1, n2, l1, l2, min(h1, h2) - max(l1, l2) + 1)
        for c1, n1, l1, h1 in rows for c2, n2, l2, h2 in rows
        if c1 == c2 and n1 < n2 and l1 <= h2 and l2 <= h1
    )
    assert got == want


def test_ranged_intervals_split_a_hot_key(spark):
    from chequer.operators.intervals import to_intervals, to_intervals_ranged

    t0 = dt.datetime(2024, 1, 1)
    rnd = random.Random(11)
    rows = [(i, 1 if i % 3 else rnd.choice([2, 3, None]), t0 + dt.timedelta(seconds=rnd.randint(0, 500)) if i % 41 else None)
            for i in range(600)]
    df = spark.createDataFrame(rows, "id int, u int, ts timestamp")
    want = to_intervals(df, ["u"], [F.asc_nulls_last("ts"), F.asc_nulls_last("id")], "ts", out="nxt")
    got = to_intervals_ranged(df, ["u"], ["ts", "id"], "ts", out="nxt")
    assert sorted(map(tuple, got.select("id", "u", "ts", "nxt").collect()), key=lambda t: t[0]) == \
        sorted(map(tuple, want.select("id", "u", "ts", "nxt").collect()), key=lambda t: t[0])


def test_range_lookup_brute_force(spark):
    from chequer.operators.intervals import range_lookup

    rnd = random.Random(5)
    facts = [(rnd.randint(1, 3), i, rnd.randint(0, 30)) for i in range(50)]
    ranges = [(rnd.randint(1, 3), j, rnd.choice([None, rnd.randint(0, 20)]), rnd.randint(0, 35)) for j in range(15)]
    f = spark.createDataFrame(facts, "k int, id int, p int")
    r = spark.createDataFrame(ranges, "k int, rid int, lo int, hi int")
    got = [(x.id, x.rid) for x in range_lookup(f, r, ["k"], "p", "lo", "hi").collect()]
    want = []
    for k, i, p in facts:
        hits = [rid for rk, rid, lo, hi in ranges if rk == k and lo is not None and lo <= p <= hi]
        if hits:
            want.extend((i, rid) for rid in hits)
        else:
            want.append((i, None))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_approx_quantiles_within_rank_bound(spark):
    import math

    from chequer import jobs

    root = data_dir("sf0.01")
    got = {(r.session_key, r.driver_number): r for r in jobs.approx_lap_quantiles(spark, root).collect()}
    laps = jobs.build_lap_times(spark, root).where("lap_duration > 0").select(
        "session_key", "driver_number", "lap_duration"
    ).toPandas()
    assert len(got) == laps.groupby(["session_key", "driver_number"]).ngroups
    for (s, d), g in laps.groupby(["session_key", "driver_number"]):
        values = sorted(g["lap_duration"])
        n = len(values)
        r = got[(s, d)]
        assert r.laps == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (s, d, q)


def test_approx_distinct_drivers_within_five_percent(spark):
    from chequer import jobs
    from chequer.plans.catalog import Tables

    for scale in ("sf0.01", "sf0.1"):
        root = data_dir(scale)
        got = {r.year: r for r in jobs.approx_distinct_drivers(spark, root).collect()}
        sessions = jobs.build_sessions(spark, root).select("session_key", "year")
        drivers = Tables(spark, root).raw("drivers").where("driver_number is not null")
        exact = (
            drivers.join(sessions, drivers["session_key"] == sessions["session_key"].cast("bigint"))
            .groupBy("year").agg(F.count_distinct("driver_number").alias("n"), F.count_distinct(drivers["session_key"]).alias("s"))
            .collect()
        )
        assert len(got) == len(exact)
        for r in exact:
            assert got[r.year].sessions == r.s
            assert abs(got[r.year].drivers_estimate - r.n) <= round(0.05 * r.n), (scale, r.year)
