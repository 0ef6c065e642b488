"""Publication behind the contract checks, and the full refresh.

A full refresh loads the feeds from the response log, rebuilds the tables
in dependency order (sessions first, since lap times and driver seasons read
them), runs the model tests and contract checks, and publishes only when
every check passes. Loads and builds go to fresh folders; only a finished
step is switched in, so a rerun after a stop starts from committed state and
produces the same tables, never a mix of two loads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from chequer import sinks
from chequer.plans import contracts, ingest, models
from chequer.plans.catalog import Tables
from chequer.sources import responses as rs
from chequer.sources.tables import read_table

PUBLISHED = ("sessions", "lap_times", "driver_season_stats")


def build_all(spark: SparkSession, raw, root: str) -> tuple[str, dict[str, int]]:
    """Build sessions, lap times, driver seasons and season statistics in
    dependency order, each written once, to a new version under ``root`` that
    is not yet current. ``raw(name)`` returns a raw table. Returns the version
    and the rows written per table."""
    version, counts = sinks.stage_version(spark, root, {"sessions": models.build_sessions(raw("sessions"))})

    def built(name: str) -> DataFrame:
        return sinks.read_version(spark, root, version, name)

    def write(name: str, table: DataFrame) -> None:
        counts.update(sinks.stage_version(spark, root, {name: table}, version)[1])

    sessions = built("sessions")
    feeds = [raw(name) for name in ("laps", "stints", "pit", "race_control")]
    write("lap_times", models.build_lap_times(*feeds, sessions))
    write("driver_seasons", models.build_driver_seasons(raw("drivers"), sessions))
    write(
        "driver_season_stats",
        models.build_driver_season_stats(built("lap_times"), sessions, built("driver_seasons")),
    )
    return version, counts


def publish_gold_tables(
    spark: SparkSession, root: str, version: str, counts: dict[str, int], year_max: int = contracts.YEAR_MAX
) -> tuple[DataFrame, DataFrame]:
    """Make a version of :func:`build_all` current only when all contract
    checks pass on the written tables; otherwise the previous publication
    stays current. Returns (publication report, contract report)."""
    report = contracts.validate_contracts(published_tables(spark, root, version), year_max)
    rows = report.collect()
    ok = bool(rows) and all(r["passed"] for r in rows)
    if ok:
        sinks.commit_version(spark, root, version)
    result = spark.createDataFrame(
        [(n, counts[n], ok) for n in PUBLISHED], "table string, rows bigint, published boolean"
    )
    return result, spark.createDataFrame(rows, report.schema)


def published_tables(spark: SparkSession, root: str, version: str) -> dict[str, DataFrame]:
    return {n: sinks.read_version(spark, root, version, n) for n in PUBLISHED}


class StepLog:
    """Row counts of each step of a run, kept next to its outputs."""

    def __init__(self):
        self.rows: list[tuple[str, str, int]] = []

    def add(self, step: str, table: str, n: int) -> None:
        self.rows.append((step, table, int(n)))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, "step string, table string, rows bigint")


def _load_all(spark: SparkSession, responses: DataFrame, folder: str, marker: str, log: StepLog) -> bool:
    """Load sessions, the range feeds and drivers into ``folder``, all with one
    marker. Every load leaves its row count in ``log``. When any of them
    fails, nothing is written and the result is False."""
    tables: dict[str, DataFrame] = {}

    def snapshot(endpoint: str) -> bool:
        name = rs.FEED_TABLES[endpoint]
        try:
            tables[name] = ingest.snapshot_records(responses, endpoint, marker)
        except ingest.LoadError:
            log.add(f"load_{name}_snapshot", name, 0)
            return False
        log.add(f"load_{name}_snapshot", name, tables[name].count())
        return True

    loaded = snapshot("/v1/sessions")
    report = ingest.load_range_feeds(spark, responses, None, marker).collect()
    for row in report:
        log.add("load_range_feeds", rs.FEED_TABLES[row["endpoint"]], row["records"])
    loaded = loaded and bool(report) and all(row["written"] for row in report)
    if not (snapshot("/v1/drivers") and loaded):
        return False
    for endpoint in rs.RANGE_ENDPOINTS:
        tables[rs.FEED_TABLES[endpoint]] = ingest.range_records(responses, endpoint, marker)
    sinks.publish_version(spark, folder, tables, version=marker.replace(".", "_"))
    return True


def full_refresh(spark: SparkSession, root: str, out: str, year_max: int = contracts.YEAR_MAX) -> DataFrame:
    """One run: load, build, test, validate, publish. Returns the contract
    report of the tables the run built.

    ``root`` holds the response log and the raw tables of the previous load. A
    failed load stops the run before any build: no table is written, and the
    report is that of the previous run's tables. Without a previous run in
    ``out`` it is that of the tables which the raw tables in ``root`` give.
    Every run leaves its steps with their row counts under ``out/steps``.
    """
    log = StepLog()
    raw_root, tables, completed = f"{out}/raw", f"{out}/published", f"{out}/completed"
    given, names = Tables(spark, root), list(rs.FEED_TABLES.values())
    earlier = sinks.current_version(spark, raw_root)
    kept = [sinks.read_version(spark, raw_root, earlier, name) for name in names] if earlier else []
    marker = ingest.marker_after(*given.earlier(*names), *kept)
    loaded = _load_all(spark, given.raw("api_responses"), raw_root, marker, log)
    if loaded:
        source = f"{raw_root}/versions/{sinks.current_version(spark, raw_root)}"
        version, counts = build_all(spark, lambda name: read_table(spark, source, name), tables)
        for name, rows in counts.items():
            log.add(f"build_{name}", name, rows)
        tests = contracts.run_model_tests(published_tables(spark, tables, version)).collect()
        log.add("run_model_tests", "all", sum(1 for r in tests if r["failures"]))
        publication, report = publish_gold_tables(spark, tables, version, counts, year_max)
        for r in publication.collect():
            log.add("publish_gold_tables", r["table"], r["rows"] if r["published"] else 0)
        sinks.commit_version(spark, completed, version)
    elif previous := sinks.current_version(spark, completed):
        report = contracts.validate_contracts(published_tables(spark, tables, previous), year_max)
    else:
        report = contracts.validate_contracts({n: getattr(given, n) for n in PUBLISHED}, year_max)
    checks = report.collect()
    log.add("validate_contracts", "all", len(checks))
    log.frame(spark).coalesce(1).write.json(f"{out}/steps/{uuid.uuid4().hex}")
    return spark.createDataFrame(checks, report.schema)
