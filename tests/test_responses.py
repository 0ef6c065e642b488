"""Retry rules and body decoding on a made-up response log."""

from __future__ import annotations

import datetime as dt

from chequer import schemas
from chequer.sources import responses as rs
from tests.test_plans import plan_text

T = dt.datetime(2026, 1, 1)
BODY = '[{"session_key":"10","driver_number":1,"lap_number":2,"date_start":"2024-01-01T00:00:00Z","lap_duration":90.5,"extra":{"x":1}},{"session_key":99,"lap_number":null}]'


def log(spark, rows):
    full = [(i, e, lo, hi, a, T, st, ra, None, body) for i, (e, lo, hi, a, st, ra, body) in enumerate(rows, start=1)]
    return spark.createDataFrame(full, schemas.RAW_API_RESPONSES)


def test_retry_rules(spark):
    L = "/v1/laps"
    df = log(spark, [
        (L, 1, 5, 0, 404, None, None),                      # empty
        (L, 6, 9, 0, 429, None, None), (L, 6, 9, 1, 200, None, BODY),   # retried, then rows
        (L, 10, 12, 0, 500, None, None),                    # fails at once
        *[(L, 13, 15, a, None, None, None) for a in range(5)],          # five transport errors
        (L, 16, 18, 0, 429, "Wed, 30 Dec 2026 23:59:00 GMT", None),     # date-valued retry header
        (L, 19, 20, 0, 429, "3", None), (L, 19, 20, 1, 200, None, "[]"),
        (L, 21, 22, 0, 200, None, '[{"a":1},'),             # truncated body
        (L, 23, 24, 0, None, None, None),                    # log runs out
    ])
    got = {(r.min_key): (r.outcome, r.decided_by, r.attempts, r.wait_seconds, r.records)
           for r in rs.range_fetch_outcomes(df).collect()}
    assert got[1] == ("empty", 1, 1, 0.0, 0)
    assert got[6] == ("rows", 3, 2, 1.0, 2)
    assert got[10] == ("failed", 4, 1, 0.0, None)
    assert got[13] == ("failed", None, 5, 31.0, None)
    assert got[16] == ("failed", 10, 1, 0.0, None)
    assert got[19] == ("empty", 12, 2, 3.0, 0)
    assert got[21] == ("failed", 13, 1, 0.0, None)
    assert got[23] == ("failed", None, 1, 1.0, None)


def test_decode_accepts_numeric_text_and_ignores_extra_fields(spark):
    df = log(spark, [("/v1/laps", 1, 20, 0, 200, None, BODY)])
    rows = rs.decoded_ranges(df, "/v1/laps").collect()
    assert len(rows) == 2
    first = [r for r in rows if r.session_key == 10][0]
    assert (first.driver_number, first.lap_number, first.lap_duration) == (1, 2, 90.5)
    assert first.date_start == dt.datetime(2024, 1, 1)


def test_pit_duration_fallback_and_malformed(spark):
    body = '[{"session_key":1,"lane_duration":21.5,"pit_duration":9},{"session_key":1,"pit_duration":22.0}]'
    df = log(spark, [
        ("/v1/pit", 1, 2, 0, 200, None, body), ("/v1/pit", 3, 4, 0, 200, None, '{"detail":"x"}'),
        ("/v1/pit", 5, 6, 0, 200, None, "oops"), ("/v1/pit", 7, 8, 0, 200, None, None),
    ])
    got = sorted(r.lane_duration for r in rs.decoded_ranges(df, "/v1/pit").collect())
    assert got == [21.5, 22.0]
    reasons = {r.min_key: r.reason for r in rs.malformed_responses(df).collect()}
    assert reasons == {3: "not_array", 5: "not_json", 7: "no_body"}


def test_bodies_with_odd_elements(spark):
    """Record counts equal decoded rows; only a whole JSON value is a body."""
    df = log(spark, [
        ("/v1/laps", 1, 2, 0, 200, None, '[{"session_key":5.0,"lap_number":"10.0","driver_number":1.5},7,null]'),
        ("/v1/laps", 3, 4, 0, 200, None, '[{"session_key":5}] and more'),
        ("/v1/laps", 5, 6, 0, 200, None, '[{"session_key":6,"note":1,"note":2}]'),
        ("/v1/laps", 7, 8, 0, 200, None, '[1],[2]'),
    ])
    outcomes = {r.min_key: (r.outcome, r.records) for r in rs.range_fetch_outcomes(df).collect()}
    assert outcomes == {1: ("rows", 3), 3: ("failed", None), 5: ("rows", 1), 7: ("failed", None)}
    rows = [(r.session_key, r.lap_number, r.driver_number) for r in rs.decoded_ranges(df, "/v1/laps").collect()]
    assert sorted(rows, key=str) == [(5, 10, None), (6, None, None), (None, None, None), (None, None, None)]
    assert {r.min_key: r.reason for r in rs.malformed_responses(df).collect()} == {3: "not_json", 7: "not_json"}


def test_response_bodies_are_not_shuffled(spark):
    df = log(spark, [("/v1/laps", 1, 20, 0, 200, None, BODY)])
    plan = plan_text(rs.range_fetch_outcomes(df))
    exchanges = [block for block in plan.split("\n\n") if ") Exchange" in block]
    assert exchanges and not any("body#" in block for block in exchanges)
