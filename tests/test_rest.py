"""The key-range source against a made-up API, with no network."""

from __future__ import annotations

import json

import pytest

from chequer.sources import rest
from tests import fake_api

PREFIX = "http://api.invalid"


class Sleeps(list):
    def __call__(self, s):
        self.append(s)


def test_retry_rules_pure():
    fake_api.CALLS.clear()
    waits = Sleeps()
    assert rest.fetch_range(fake_api.get, rest.range_url(PREFIX, "/v1/laps", 3, 4), sleep=waits) == []
    assert waits == [1.0, 2.0, 2.0]  # transport error, 429 without header, Retry-After: 2

    def always(code, header=None):
        return lambda url: rest.Response(code, "{}", header)

    with pytest.raises(rest.RangeFailed):
        rest.fetch_range(always(500), "u", sleep=Sleeps())
    with pytest.raises(rest.RangeFailed):
        rest.fetch_range(always(429, "Wed, 30 Dec 2026 23:59:00 GMT"), "u", sleep=Sleeps())

    def down(url):
        raise rest.TransportError("down")

    waits = Sleeps()
    with pytest.raises(rest.RangeFailed):
        rest.fetch_range(down, "u", sleep=waits)
    assert waits == [1.0, 2.0, 4.0, 8.0, 16.0]


def test_data_source_reads_each_range(spark):
    rest.register(spark)
    df = (
        spark.read.format("chequer_key_ranges")
        .option("base_url", PREFIX)
        .option("endpoint", "/v1/laps")
        .option("ranges", json.dumps([[1, 2], [3, 4], [5, 6]]))
        .option("transport", "tests.fake_api:get")
        .option("sleep", "tests.fake_api:no_sleep")
        .load()
    )
    rows = sorted((r.session_key, r.driver_number, r.lap_number, r.lap_duration) for r in df.collect())
    assert rows == [(1, 7, 1, 90.5), (2, 8, 2, None), (5, 9, 3, None)]


def test_fetch_ranges_from_a_dataframe(spark):
    ranges = spark.createDataFrame([(1, 2), (5, 6)], "min_key bigint, max_key bigint")
    df = rest.fetch_ranges(ranges, PREFIX, "/v1/laps", concurrency=2,
                           transport="tests.fake_api:get", sleep="tests.fake_api:no_sleep")
    assert sorted(r.session_key for r in df.collect()) == [1, 2, 5]
