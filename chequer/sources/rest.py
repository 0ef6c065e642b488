"""Key-range REST source: one fetch per session-key range, run on the
executors, under the feed's retry rules.

Rules per range (at most ``max_attempts`` attempts): a transport error waits
2**attempt seconds and retries; 429 waits ``Retry-After`` seconds (or
2**attempt without the header) and retries, and a non-numeric header fails
the range; 404 means no rows; any other non-200 status fails at once.
Running out of attempts fails the range.

Three entry points share the fetch logic:

* ``spark.read.format("chequer_key_ranges")`` after ``register(spark)``,
  with options ``base_url``, ``endpoint``, ``ranges`` (JSON list of
  ``[min, max]``) and optional ``transport`` / ``sleep`` (``module:function``
  paths, for tests or custom clients); one input partition per range.
* ``fetch_replies(requests_df, ...)`` keeps every reply as a row, so that a
  load can judge all of them before it writes anything.
* ``fetch_ranges(ranges_df, ...)`` when the ranges are a DataFrame (for
  example from ``key_batches``): ``mapInPandas`` fetches each range where it
  lies, so no range list passes through the driver. ``concurrency`` bounds
  the parallel requests, to respect the source's rate limit.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from chequer.sources.responses import FEED_FIELDS


@dataclass
class Response:
    status: int
    body: str
    retry_after: str | None = None


class TransportError(Exception):
    """The request did not produce an HTTP response."""


class RangeFailed(RuntimeError):
    """A key range could not be fetched under the retry rules."""


def http_get(url: str, timeout: float = 120.0) -> Response:
    """Plain HTTP GET; transport problems raise ``TransportError``."""
    try:
        with urllib.request.urlopen(url, timeout=timeout) as r:
            return Response(r.status, r.read().decode("utf-8"), r.headers.get("Retry-After"))
    except urllib.error.HTTPError as e:
        return Response(e.code, e.read().decode("utf-8", "replace"), e.headers.get("Retry-After"))
    except (urllib.error.URLError, OSError) as e:
        raise TransportError(str(e)) from e


def retry_wait(response: Response | None, attempt: int) -> float | None:
    """Seconds to wait before the next attempt, or None when the reply is
    final. ``response`` is None after a transport error."""
    asked = response.retry_after if response and response.status == 429 else None
    if asked is not None:
        try:
            return float(asked)
        except ValueError:
            return None
    return 2.0**attempt if response is None or response.status == 429 else None


def final_records(response: Response, url: str) -> list[dict]:
    """What a final reply holds; anything but records or 404 fails the range."""
    records = {200: response.body, 404: "[]"}.get(response.status)
    if records is None:
        raise RangeFailed(f"{url}: HTTP {response.status}, Retry-After {response.retry_after!r}")
    records = json.loads(records)
    if not isinstance(records, list):
        raise RangeFailed(f"{url}: body is not a JSON array")
    return records


def fetch_range(
    get: Callable[[str], Response],
    url: str,
    max_attempts: int = 5,
    sleep: Callable[[float], None] = time.sleep,
) -> list[dict]:
    """The records of one range under the retry rules."""
    problem = None
    for attempt in range(max_attempts):
        response = None
        try:
            response = get(url)
        except TransportError as error:
            problem = error
        wait = retry_wait(response, attempt)
        if response is not None and wait is None:
            return final_records(response, url)
        sleep(wait or 0.0)
    raise RangeFailed(f"{url}: no usable response after {max_attempts} attempts") from problem


def range_url(base_url: str, endpoint: str, lo: int | None, hi: int | None) -> str:
    """The address of a key range, or of all records where the bounds are None."""
    bounds = "" if lo is None else f"?session_key>={lo}&session_key<={hi}"
    return f"{base_url.rstrip('/')}{endpoint}{bounds}"


def _convert(value, typ: str):
    if value is None:
        return None
    try:
        if typ == "bigint":
            f = float(value)
            return int(f) if f.is_integer() else None
        if typ == "double":
            return float(value)
        if typ == "boolean":
            return value if isinstance(value, bool) else str(value).lower() == "true"
        if typ == "timestamp":
            t = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
            return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t
    except (TypeError, ValueError):
        return None
    return str(value)


def record_row(record: dict, endpoint: str) -> tuple:
    """A record as a tuple in the feed's field order (missing or JSON null
    gives None; other fields are ignored)."""
    out = []
    for name, typ in FEED_FIELDS[endpoint]:
        value = record.get(name)
        if endpoint == "/v1/pit" and name == "lane_duration" and "lane_duration" not in record:
            value = record.get("pit_duration")
        out.append(_convert(value, typ))
    return tuple(out)


def feed_schema(endpoint: str) -> str:
    return ", ".join(f"{n} {t}" for n, t in FEED_FIELDS[endpoint])


def _resolve(path: str | None, default):
    if not path:
        return default
    module, _, name = path.partition(":")
    return getattr(importlib.import_module(module), name)


class _Range(InputPartition):
    def __init__(self, lo: int, hi: int):
        self.lo, self.hi = lo, hi


class KeyRangeReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self):
        return [_Range(int(lo), int(hi)) for lo, hi in json.loads(self.options["ranges"])]

    def read(self, partition: _Range) -> Iterator[tuple]:
        o = self.options
        get = _resolve(o.get("transport"), http_get)
        sleep = _resolve(o.get("sleep"), time.sleep)
        url = range_url(o["base_url"], o["endpoint"], partition.lo, partition.hi)
        for record in fetch_range(get, url, int(o.get("max_attempts", 5)), sleep):
            yield record_row(record, o["endpoint"])


class KeyRangeSource(DataSource):
    """``spark.read.format("chequer_key_ranges")``: one partition per range."""

    @classmethod
    def name(cls) -> str:
        return "chequer_key_ranges"

    def schema(self) -> str:
        return feed_schema(self.options["endpoint"])

    def reader(self, schema: StructType) -> DataSourceReader:
        return KeyRangeReader(dict(self.options))


def register(spark: SparkSession) -> None:
    spark.dataSource.register(KeyRangeSource)


def fetch_ranges(
    ranges: DataFrame,
    base_url: str,
    endpoint: str,
    concurrency: int = 4,
    transport: str | None = None,
    sleep: str | None = None,
    max_attempts: int = 5,
) -> DataFrame:
    """Records of every (min_key, max_key) row of ``ranges``, fetched by
    executor tasks with at most ``concurrency`` requests in flight."""
    import pandas as pd

    fields = FEED_FIELDS[endpoint]
    names = [n for n, _ in fields]

    def fetch(batches):
        get = _resolve(transport, http_get)
        wait = _resolve(sleep, time.sleep)
        for pdf in batches:
            rows = []
            for lo, hi in zip(pdf["min_key"], pdf["max_key"]):
                url = range_url(base_url, endpoint, int(lo), int(hi))
                rows.extend(record_row(r, endpoint) for r in fetch_range(get, url, max_attempts, wait))
            yield pd.DataFrame(rows, columns=names)

    return ranges.select("min_key", "max_key").repartition(concurrency).mapInPandas(fetch, feed_schema(endpoint))


REPLY_SCHEMA = (
    "endpoint string, min_key long, max_key long, attempt long, requested_at timestamp, "
    "status long, retry_after string, error string, body string"
)


def fetch_replies(
    requests: DataFrame,
    base_url: str,
    concurrency: int = 4,
    transport: str | None = None,
    sleep: str | None = None,
    max_attempts: int = 5,
) -> DataFrame:
    """Every attempt for each row of ``requests`` (``endpoint``, ``min_key``,
    ``max_key``; null keys ask for all records) as a row of a response log.
    A request is repeated until its reply is final. Failures are rows too, so
    the caller decides what they mean. Write the result before using it twice."""
    import pyarrow as pa

    kinds = {"long": pa.int64(), "string": pa.string(), "timestamp": pa.timestamp("us", "UTC")}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, REPLY_SCHEMA.split(", "))])

    def attempts(get, wait, endpoint: str, lo: int | None, hi: int | None) -> Iterator[dict]:
        for attempt in range(max_attempts):
            row = {"endpoint": endpoint, "min_key": lo, "max_key": hi, "attempt": attempt}
            row["requested_at"] = dt.datetime.now(dt.timezone.utc)
            response = None
            try:
                response = get(range_url(base_url, endpoint, lo, hi))
                yield row | {"status": response.status, "retry_after": response.retry_after, "body": response.body}
            except TransportError as error:
                yield row | {"error": str(error)}
            pause = retry_wait(response, attempt)
            if pause is None:
                return
            if attempt + 1 < max_attempts:
                wait(pause)

    def fetch(batches):
        get, wait = _resolve(transport, http_get), _resolve(sleep, time.sleep)
        for batch in batches:
            for request in batch.to_pylist():
                rows = attempts(get, wait, request["endpoint"], request["min_key"], request["max_key"])
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    asked = requests.select("endpoint", "min_key", "max_key").repartition(concurrency)
    return asked.mapInArrow(fetch, REPLY_SCHEMA)
