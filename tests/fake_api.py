"""A made-up key-range API for the source tests: canned responses per
range, no network. Laps are invented."""

from __future__ import annotations

import json

from chequer.sources.rest import Response, TransportError

CALLS: list[str] = []
SCRIPT = {
    "1-2": [Response(200, json.dumps([
        {"session_key": 1, "driver_number": "7", "lap_number": 1, "date_start": "2024-01-01T00:00:00Z",
         "lap_duration": 90.5, "unmodelled": {"x": 1}},
        {"session_key": 2, "driver_number": 8, "lap_number": 2, "date_start": "2024-01-01T00:01:30+00:00"},
    ]))],
    "3-4": [None, Response(429, "{}", None), Response(429, "{}", "2"), Response(404, "{}")],
    "5-6": [Response(200, json.dumps([{"session_key": 5, "driver_number": 9, "lap_number": 3}]))],
}


def get(url: str) -> Response:
    lo = url.split(">=")[1].split("&")[0]
    hi = url.split("<=")[1]
    key = f"{lo}-{hi}"
    n = sum(1 for c in CALLS if c == key)
    CALLS.append(key)
    resp = SCRIPT[key][min(n, len(SCRIPT[key]) - 1)]
    if resp is None:
        raise TransportError("connection reset")
    return resp


def no_sleep(seconds: float) -> None:
    return None
