"""The store of received rows: exact rows by key, repeats, stops and growth."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from chequer import jobs, received
from chequer.received import ReceivedRows, bucket_of, split_source
from tests.compare import spark_rows
from tests.conftest import data_dir


def load(spark, number, keys, copies=1):
    rows = [(key, f"{number}-{key}", str(number)) for key in keys for _ in range(copies)]
    return spark.createDataFrame(rows, "session_key long, value string, _load_id string")


def keys_of(spark, *keys):
    return spark.createDataFrame([(key,) for key in keys], "session_key int")


def test_reading_a_key_gives_its_rows_only(spark, tmp_path):
    store = ReceivedRows(spark, str(tmp_path))
    first, second = load(spark, 1, [1, 2, None], copies=2), load(spark, 2, [2, 3])
    assert store.append(first, "1") and store.append(second.withColumn("extra", F.lit(5)), "2")
    assert not store.append(second, "2")
    assert sorted(r.value for r in store.read_keys(keys_of(spark, 2)).collect()) == ["1-2", "1-2", "2-2"]
    assert [r.value for r in store.read_keys(keys_of(spark, None)).collect()] == ["1-None"] * 2
    assert store.read_keys(keys_of(spark, 9)).count() == 0
    assert {r.value: r.extra for r in store.read().collect()} == {
        "1-1": None, "1-2": None, "1-None": None, "2-2": 5, "2-3": 5,
    }


def test_a_stopped_load_can_be_repeated(spark, tmp_path, monkeypatch):
    store = ReceivedRows(spark, str(tmp_path))
    store.append(load(spark, 1, [1]), "1")
    with monkeypatch.context() as patched:
        patched.setattr(ReceivedRows, "_commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            store.append(load(spark, 2, [1]), "2")
    assert [r.value for r in store.read().collect()] == ["1-1"]
    assert store.append(load(spark, 2, [1]), "2")
    assert sorted(r.value for r in store.read().collect()) == ["1-1", "2-1"]


def test_a_large_first_load_is_written_once(spark, tmp_path):
    store = ReceivedRows(spark, str(tmp_path), bucket_rows=40)
    store.append(load(spark, 1, range(200)), "1")
    assert store._state()["buckets"] == 5 and store.read().count() == 200
    assert len(list((tmp_path / "parts").iterdir())) == 1


def test_buckets_split_without_rewriting_the_store(spark, tmp_path):
    store = ReceivedRows(spark, str(tmp_path), bucket_rows=40, merge_parts=4)
    most_parts = 0
    for number in range(9):  # from 20 to 2,000 rows
        size = 20 if number < 2 else 280
        before = {part["folder"]: part["rows"] for part in store._state()["parts"]}
        store.append(load(spark, number, range(number * 1000, number * 1000 + size)), str(number))
        state = store._state()
        if number > 5:
            kept = {part["folder"] for part in state["parts"]} & set(before)
            assert sum(before[folder] for folder in kept) > 0.3 * sum(before.values())
        by_bucket = {}
        for part in state["parts"]:
            by_bucket.setdefault(part["bucket"], []).append(part["rows"])
        most_parts = max(most_parts, *map(len, by_bucket.values()))
        assert max(map(sum, by_bucket.values())) <= 4 * 40
    assert most_parts <= 12
    values = [r.value for r in store.read().collect()]
    assert len(values) == len(set(values)) == 2000
    assert [r.value for r in store.read_keys(keys_of(spark, 5003)).collect()] == ["5-5003"]


def test_a_new_bucket_takes_rows_from_one_other(spark):
    keys = spark.range(2000)
    for buckets in (1, 5, 8, 11):
        for more in (buckets + 1, 3 * buckets):
            moved = keys.select(bucket_of(F.col("id"), buckets).alias("old"), bucket_of(F.col("id"), more).alias("new"))
            pairs = moved.distinct().collect()
            assert {new for _, new in pairs} == set(range(more))
            assert all(old == split_source(new, buckets) for old, new in pairs)


def test_all_raw_rows_are_stored(spark, duck, tmp_path):
    root, out = data_dir("sf0.01"), str(tmp_path)
    tables = ("sessions", "drivers", "laps", "stints", "pit", "race_control")
    sql = " union all ".join(
        f"select '{name}', session_key, count(*), count(distinct _load_id),"
        f" arg_min(_load_id, _load_id::decimal(24,6)), arg_max(_load_id, _load_id::decimal(24,6)) from {name} group by session_key"
        for name in tables
    )
    want = sorted(map(repr, duck.execute(sql).fetchall()))
    assert sorted(repr(tuple(r)) for r in jobs.store_received_rows(spark, root, out=out).collect()) == want
    assert sorted(repr(tuple(r)) for r in jobs.store_received_rows(spark, root, out=out).collect()) == want
    laps = spark.read.parquet(f"{root}/laps.parquet")
    some = laps.select("session_key").distinct().orderBy("session_key").limit(2)
    got = received.ReceivedRows(spark, f"{out}/laps").read_keys(some)
    assert spark_rows(got) == spark_rows(laps.join(some, "session_key", "left_semi").select(got.columns))
