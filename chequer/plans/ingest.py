"""Full-refresh loads of the raw feeds from the response log.

Snapshots (sessions, drivers) come from the latest unfiltered response;
range feeds (laps, pit, stints, race_control) from every key range whose
replayed outcome is ``rows``. Every row of a load carries one load marker,
and each raw table is replaced in full; a failed load writes nothing.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from chequer import sinks
from chequer.functions.columns import load_order
from chequer.operators.batching import key_batches
from chequer.session import work_folder
from chequer.sources import rest
from chequer.sources import responses as rs


class LoadError(RuntimeError):
    """A load found a response it cannot use; nothing was written."""


def new_load_marker(after: str | None = None) -> str:
    """Epoch seconds with microseconds, as text, later than ``after``."""
    now = time.time()
    if after is not None:
        now = max(now, float(after) + 1e-6)
    return f"{now:.6f}"


def marker_after(*tables: DataFrame | None) -> str:
    """A load marker later than every one in these raw tables; None stands
    for a table that no load has written yet."""
    latest = [t.agg(F.max(load_order("_load_id"))).first()[0] for t in tables if t is not None]
    return new_load_marker(max((str(m) for m in latest if m is not None), key=float, default=None))


def snapshot_records(responses: DataFrame, endpoint: str, marker: str) -> DataFrame:
    """Rows of the latest response of an unfiltered endpoint. Fails without
    writing when that response is not a 200 with a JSON array body."""
    latest = (
        responses.where(F.col("endpoint") == endpoint)
        .orderBy(F.desc_nulls_last("requested_at"), F.desc("response_id"))
        .limit(1)
    )
    head = latest.select("response_id", "status", rs.array_length(F.col("body")).alias("n")).collect()
    if not head:
        raise LoadError(f"no response logged for {endpoint}")
    rid, status, n = head[0]
    if status != 200 or n is None:
        raise LoadError(f"{endpoint}: response {rid} is not a 200 with a JSON array body")
    body = responses.where(F.col("response_id") == rid)
    return rs.decode_records(body, endpoint).withColumn("_load_id", F.lit(marker))


def range_records(responses: DataFrame, endpoint: str, marker: str, outcomes: DataFrame | None = None) -> DataFrame:
    """Typed rows of every successful range of a range endpoint."""
    return rs.decoded_ranges(responses, endpoint, outcomes).drop("_min", "_max").withColumn("_load_id", F.lit(marker))


def range_load_report(outcomes: DataFrame) -> DataFrame:
    """Per endpoint: ranges by outcome and decoded records of rows ranges;
    ``written`` is true only when no range of any endpoint failed."""
    per = outcomes.groupBy("endpoint").agg(
        F.count(F.lit(1)).cast("int").alias("ranges"),
        F.count_if(F.col("outcome") == rs.ROWS).cast("int").alias("with_rows"),
        F.count_if(F.col("outcome") == rs.EMPTY).cast("int").alias("empty"),
        F.count_if(F.col("outcome") == rs.FAILED).cast("int").alias("failed"),
        F.coalesce(F.sum(F.when(F.col("outcome") == rs.ROWS, F.col("records"))), F.lit(0)).cast("bigint").alias("records"),
    )
    # One row per endpoint: whether any range anywhere failed, by a window.
    nothing_failed = F.sum("failed").over(Window.partitionBy()) == 0
    return per.select(
        "endpoint", "ranges", "with_rows", "empty", "failed", "records", nothing_failed.alias("written")
    )


def load_range_feeds(spark: SparkSession, responses: DataFrame, out: str | None, marker: str) -> DataFrame:
    """Replace laps, pit, stints and race_control from their ranges; write
    nothing if any range failed. Returns the per-endpoint report."""
    outcomes = rs.range_fetch_outcomes(responses).cache()
    report = range_load_report(outcomes)
    rows = report.collect()
    if out is not None and rows and all(r["written"] for r in rows):
        tables = {
            rs.FEED_TABLES[e]: range_records(responses, e, marker, outcomes) for e in rs.RANGE_ENDPOINTS
        }
        sinks.publish_version(spark, out, tables, version=marker.replace(".", "_"))
    outcomes.unpersist()
    return spark.createDataFrame(rows, report.schema)


SNAPSHOTS = ("/v1/sessions", "/v1/drivers")
REQUEST = "endpoint string, min_key long, max_key long"


def logged_replies(responses: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """An earlier response log as the source: it answers any requests it holds."""
    return lambda requests: responses


def live_replies(spark: SparkSession, base_url: str, **options) -> Callable[[DataFrame], DataFrame]:
    """Replies of the live source to a table of requests, each fetched once and kept."""

    def ask(requests: DataFrame) -> DataFrame:
        path = work_folder(spark, "replies")
        rest.fetch_replies(requests, base_url, **options).write.parquet(path)
        kept = spark.read.schema(rest.REPLY_SCHEMA).parquet(path)
        # Numbers follow the written order and stay the same in every later plan.
        numbered = f"{path}-numbered"
        kept.withColumn("response_id", F.monotonically_increasing_id()).write.parquet(numbered)
        return spark.read.schema(f"{rest.REPLY_SCHEMA}, response_id long").parquet(numbered)

    return ask


def reload_raw_tables(
    spark: SparkSession, replies: Callable[[DataFrame], DataFrame], out: str, marker: str, size: int = 25
) -> DataFrame:
    """Replace all six raw tables under ``out`` by one snapshot of the source.

    ``replies`` maps requests (``endpoint``, ``min_key``, ``max_key``) to a
    response log that answers them, as :func:`live_replies` and
    :func:`logged_replies` do. Sessions and drivers are asked for whole. The keys
    of the sessions received, in batches of ``size``, then give the ranges asked
    of the four other endpoints. Only if every call succeeded are the tables
    written, all with one marker, and switched in by one commit. Returns a row
    for each table: ``calls``, ``failed`` ones, ``records`` of the others, and
    whether it was ``written``.
    """
    log = replies(spark.createDataFrame([(endpoint, None, None) for endpoint in SNAPSHOTS], REQUEST))
    tables: dict[str, DataFrame] = {}
    counts: dict[str, tuple[int, int, int]] = {rs.FEED_TABLES[e]: (0, 0, 0) for e in rs.RANGE_ENDPOINTS}
    for endpoint in SNAPSHOTS:
        name = rs.FEED_TABLES[endpoint]
        try:
            tables[name] = snapshot_records(log, endpoint, marker)
            counts[name] = (1, 0, tables[name].count())
        except LoadError:
            counts[name] = (1, 1, 0)
    if "sessions" in tables:
        endpoints = F.explode(F.array(*map(F.lit, rs.RANGE_ENDPOINTS))).alias("endpoint")
        asked = key_batches(tables["sessions"], "session_key", size).select(endpoints, "min_key", "max_key")
        path = work_folder(spark, "requests")
        asked.write.parquet(path)
        asked = spark.read.schema(REQUEST).parquet(path)
        log = replies(asked)
        outcomes = asked.join(rs.range_fetch_outcomes(log), ["endpoint", "min_key", "max_key"], "left")
        path = work_folder(spark, "outcomes")
        outcomes.withColumn("outcome", F.coalesce("outcome", F.lit(rs.FAILED))).write.parquet(path)
        outcomes = spark.read.schema(outcomes.schema).parquet(path)
        for row in range_load_report(outcomes).collect():  # one row for each endpoint
            counts[rs.FEED_TABLES[row["endpoint"]]] = (row["ranges"], row["failed"], row["records"])
        tables |= {rs.FEED_TABLES[e]: range_records(log, e, marker, outcomes) for e in rs.RANGE_ENDPOINTS}
    written = not any(failed for _, failed, _ in counts.values())
    if written:
        sinks.publish_version(spark, out, tables, version=marker.replace(".", "_"))
    report = [(name, *numbers, written) for name, numbers in counts.items()]
    return spark.createDataFrame(report, "table string, calls int, failed int, records bigint, written boolean")
