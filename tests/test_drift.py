"""Drift of the source's fields, on made-up replies and on a whole log."""

from __future__ import annotations

import json
from collections import Counter

from chequer import jobs
from chequer.sources.drift import feed_schema_drift
from tests.conftest import data_dir


def test_drift_of_made_up_replies(spark):
    bodies = ['[{"session_key": 1, "lap_start": "3", "Compound": null}, 5, "{}"]', '[{"session_key": null, "lap_start": 2.5}]', "[{", None, "{}"]
    rows = [("/v1/stints", 200, body) for body in bodies] + [("/v1/stints", 500, '[{"x": 1}]'), ("/v1/other", 200, '[{"x": 1}]')]
    found = feed_schema_drift(spark.createDataFrame(rows, "endpoint string, status long, body string")).collect()
    stints = {r.field: tuple(r)[2:] for r in found if r.endpoint == "/v1/stints"}
    assert stints["session_key"] == (2, 2, 1, 0, "ok")
    assert stints["lap_start"] == (2, 2, 0, 1, "retyped")
    assert stints["Compound"] == (2, 1, 1, None, "new")
    assert stints["compound"] == (2, 0, 0, 0, "missing")
    assert "x" not in stints and {r.endpoint for r in found} >= {"/v1/pit", "/v1/laps"}


def test_whole_log_equals_plain_count(spark):
    root, want = data_dir("sf0.001"), Counter()
    for r in spark.read.parquet(f"{root}/api_responses.parquet").where("status = 200").collect():
        try:
            body = json.loads(r.body or "")
        except ValueError:
            continue
        want.update((r.endpoint, name) for item in (body if isinstance(body, list) else []) if isinstance(item, dict) for name in item)
    assert {(r.endpoint, r.field): r.present for r in jobs.feed_schema_drift(spark, root).collect() if r.present} == want
