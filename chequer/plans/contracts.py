"""The published tables' contracts as data, and the jobs that evaluate them.

Contract table names (sessions, lap_times, driver_season_stats) are bound to
DataFrames explicitly by the caller, so a table's storage name never leaks
into a check. The upper year bound is a parameter, not an edit to the suite.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer import schemas
from chequer.operators.quality import (
    ACCEPTED_VALUES,
    NOT_NULL,
    RANGE,
    SQL,
    UNIQUE,
    Check,
    evaluate,
    failing_rows,
    schema_report,
)

YEAR_MIN = 2023
YEAR_MAX = 2026

TABLE_KEYS = {
    "sessions": ["session_key"],
    "lap_times": list(schemas.LAP_KEY),
    "driver_season_stats": list(schemas.SEASON_KEY),
}

EXPECTED_FIELDS = {
    "sessions": schemas.field_types(schemas.SESSIONS),
    "lap_times": schemas.field_types(schemas.LAP_TIMES),
    "driver_season_stats": schemas.field_types(schemas.DRIVER_SEASON_STATS),
}

# Columns each contract marks required.
REQUIRED = {
    "sessions": [
        "session_key", "session_name", "session_type", "date_start", "year",
        "circuit_short_name", "country_name", "location",
    ],
    "lap_times": [
        "session_key", "driver_number", "lap_number", "compound", "is_pit_out_lap",
        "under_safety_car", "under_vsc",
    ],
    "driver_season_stats": [
        "driver_number", "year", "driver_name", "team_name", "total_laps", "total_race_laps",
        "total_pit_stops", "laps_under_safety_car", "laps_under_vsc", "soft_lap_count",
        "medium_lap_count", "hard_lap_count",
    ],
}

COMPOUND_VALUES = (*schemas.COMPOUNDS, schemas.UNKNOWN_COMPOUND)


def contract_suite(year_max: int = YEAR_MAX) -> list[Check]:
    """The 23 named contract checks."""
    s, lt, dss = "sessions", "lap_times", "driver_season_stats"
    return [
        Check(s, "session_key_not_null", NOT_NULL, ("session_key",)),
        Check(s, "date_start_not_null", NOT_NULL, ("date_start",)),
        Check(s, "session_key_unique", UNIQUE, ("session_key",), skip_null_keys=True),
        Check(s, "session_type_accepted_values", ACCEPTED_VALUES, ("session_type",), values=schemas.SESSION_TYPES),
        Check(s, "year_in_range", RANGE, ("year",), min=YEAR_MIN, max=year_max),
        Check(lt, "composite_pk_unique", UNIQUE, tuple(schemas.LAP_KEY)),
        Check(lt, "session_key_not_null", NOT_NULL, ("session_key",)),
        Check(lt, "driver_number_not_null", NOT_NULL, ("driver_number",)),
        Check(lt, "lap_number_not_null", NOT_NULL, ("lap_number",)),
        Check(lt, "compound_accepted_values", ACCEPTED_VALUES, ("compound",), values=COMPOUND_VALUES),
        Check(lt, "lap_number_positive", RANGE, ("lap_number",), min=1),
        Check(lt, "lap_duration_positive_when_not_null", SQL, ("lap_duration",), rule="lap_duration > 0"),
        Check(dss, "composite_pk_unique", UNIQUE, tuple(schemas.SEASON_KEY)),
        Check(dss, "driver_number_not_null", NOT_NULL, ("driver_number",)),
        Check(dss, "year_not_null", NOT_NULL, ("year",)),
        Check(dss, "driver_name_not_null", NOT_NULL, ("driver_name",)),
        Check(dss, "team_name_not_null", NOT_NULL, ("team_name",)),
        Check(dss, "total_laps_non_negative", RANGE, ("total_laps",), min=0),
        Check(dss, "total_race_laps_non_negative", RANGE, ("total_race_laps",), min=0),
        Check(dss, "total_race_laps_lte_total_laps", SQL, ("total_race_laps", "total_laps"),
              rule="total_race_laps <= total_laps"),
        Check(dss, "avg_lap_duration_positive_when_not_null", SQL, ("avg_lap_duration_seconds",),
              rule="avg_lap_duration_seconds > 0"),
        Check(dss, "fastest_lap_positive_when_not_null", SQL, ("fastest_lap_seconds",),
              rule="fastest_lap_seconds > 0"),
        Check(dss, "year_in_range", RANGE, ("year",), min=YEAR_MIN, max=year_max),
    ]


def validate_contracts(tables: Mapping[str, DataFrame], year_max: int = YEAR_MAX) -> DataFrame:
    """(table, check, kind, violations, passed) for the 23 checks; each
    table's checks run in one aggregation pass."""
    return evaluate(tables, contract_suite(year_max))


def contract_failing_rows(tables: Mapping[str, DataFrame], year_max: int = YEAR_MAX) -> DataFrame:
    """Offending rows of every check, by key; per (table, check) the row count
    equals the check's violations."""
    return failing_rows(
        tables,
        contract_suite(year_max),
        TABLE_KEYS,
        [("session_key", "int"), ("driver_number", "int"), ("lap_number", "int"), ("year", "int")],
    )


def check_schema(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return schema_report(spark, tables, EXPECTED_FIELDS)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, column, rows, nulls, passed) for every required column."""
    parts = []
    for table, cols in REQUIRED.items():
        summary = tables[table].agg(
            F.count(F.lit(1)).alias("_rows"),
            *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)],
        )
        entries = [
            F.struct(F.lit(table).alias("table"), F.lit(c).alias("column"),
                     F.col("_rows").cast("bigint").alias("rows"), F.col(f"_n{i}").cast("bigint").alias("nulls"))
            for i, c in enumerate(cols)
        ]
        parts.append(summary.select(F.inline(F.array(*entries))))
    return _union(parts).withColumn("passed", F.col("nulls") == 0)


def check_unique_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, duplicate_keys, duplicate_rows, passed) per table; composite
    keys group nulls together, a single-column key skips nulls."""
    parts = []
    for table, key in TABLE_KEYS.items():
        g = tables[table].groupBy(*key).agg(F.count(F.lit(1)).alias("_rows"))
        dup = F.col("_rows") > 1
        if len(key) == 1:
            dup = dup & F.col(key[0]).isNotNull()
        parts.append(
            g.agg(
                F.count_if(dup).cast("bigint").alias("duplicate_keys"),
                F.coalesce(F.sum(F.when(dup, F.col("_rows"))), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            ).select(F.lit(table).alias("table"), "duplicate_keys", "duplicate_rows")
        )
    return _union(parts).withColumn("passed", F.col("duplicate_keys") == 0)


ENUMS = [
    ("sessions", "session_type", schemas.SESSION_TYPES),
    ("lap_times", "compound", COMPOUND_VALUES),
]


def check_accepted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct value outside its enumeration, with its row
    count; no rows means the checks pass."""
    parts = []
    for table, column, values in ENUMS:
        c = F.col(column)
        parts.append(
            tables[table].where(c.isNotNull() & ~c.isin(*values))
            .groupBy(c.alias("value")).agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table).alias("table"), F.lit(column).alias("column"), "value", "rows")
        )
    return _union(parts)


def range_rules(year_max: int = YEAR_MAX) -> list[tuple[str, str, int, int | None]]:
    return [
        ("sessions", "year", YEAR_MIN, year_max),
        ("lap_times", "lap_number", 1, None),
        ("driver_season_stats", "total_laps", 0, None),
        ("driver_season_stats", "total_race_laps", 0, None),
        ("driver_season_stats", "year", YEAR_MIN, year_max),
    ]


def check_ranges(tables: Mapping[str, DataFrame], year_max: int = YEAR_MAX) -> DataFrame:
    """(table, column, min_allowed, max_allowed, violations, passed) for the
    five inclusive range rules; nulls pass. One pass per table."""
    rules = range_rules(year_max)
    parts = []
    for table in dict.fromkeys(r[0] for r in rules):
        mine = [r for r in rules if r[0] == table]
        checks = [Check(table, col, RANGE, (col,), min=lo, max=hi) for _, col, lo, hi in mine]
        summary = tables[table].agg(*[F.count_if(c.violation()).alias(f"_v{i}") for i, c in enumerate(checks)])
        entries = [
            F.struct(
                F.lit(table).alias("table"), F.lit(col).alias("column"),
                F.lit(lo).cast("bigint").alias("min_allowed"), F.lit(hi).cast("bigint").alias("max_allowed"),
                F.col(f"_v{i}").cast("bigint").alias("violations"),
            )
            for i, (_, col, lo, hi) in enumerate(mine)
        ]
        parts.append(summary.select(F.inline(F.array(*entries))))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


ROW_RULES = [
    ("lap_times", "lap_duration_positive_when_not_null", "lap_duration > 0"),
    ("driver_season_stats", "total_race_laps_lte_total_laps", "total_race_laps <= total_laps"),
    ("driver_season_stats", "avg_lap_duration_positive_when_not_null", "avg_lap_duration_seconds > 0"),
    ("driver_season_stats", "fastest_lap_positive_when_not_null", "fastest_lap_seconds > 0"),
]


def check_row_rules(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, rule, violations, passed) for the four row rules; a rule that
    evaluates to null is not broken."""
    parts = []
    for table in dict.fromkeys(r[0] for r in ROW_RULES):
        mine = [r for r in ROW_RULES if r[0] == table]
        checks = [Check(table, name, SQL, rule=rule) for _, name, rule in mine]
        summary = tables[table].agg(*[F.count_if(c.violation()).alias(f"_v{i}") for i, c in enumerate(checks)])
        entries = [
            F.struct(F.lit(table).alias("table"), F.lit(name).alias("rule"),
                     F.col(f"_v{i}").cast("bigint").alias("violations"))
            for i, (_, name, _) in enumerate(mine)
        ]
        parts.append(summary.select(F.inline(F.array(*entries))))
    return _union(parts).withColumn("passed", F.col("violations") == 0)


# The 26 model tests of the built tables: (table, test, columns, values).
def model_tests() -> list[tuple[str, str, tuple[str, ...], tuple[str, ...]]]:
    tests = [
        ("sessions", "not_null", ("session_key",), ()),
        ("sessions", "unique", ("session_key",), ()),
        ("sessions", "not_null", ("date_start",), ()),
        ("sessions", "accepted_values", ("session_type",), schemas.SESSION_TYPES),
        ("sessions", "not_null", ("year",), ()),
        ("lap_times", "unique_combination", tuple(schemas.LAP_KEY), ()),
    ]
    for c in ("session_key", "driver_number", "lap_number", "is_pit_out_lap", "under_safety_car", "under_vsc"):
        tests.append(("lap_times", "not_null", (c,), ()))
    tests.append(("lap_times", "accepted_values", ("compound",), COMPOUND_VALUES))
    tests.append(("driver_season_stats", "unique_combination", tuple(schemas.SEASON_KEY), ()))
    for c in REQUIRED["driver_season_stats"]:
        tests.append(("driver_season_stats", "not_null", (c,), ()))
    return tests


def run_model_tests(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table, test, column, failures) for the 26 model tests. not_null counts
    null rows, unique tests count repeated key values, accepted_values counts
    distinct values outside the list (nulls pass). Null and enum tests of a
    table share one aggregate; each key test is one group-by."""
    tests = model_tests()
    parts = []
    for table in dict.fromkeys(t[0] for t in tests):
        df = tables[table]
        mine = [t for t in tests if t[0] == table]
        row_tests = [t for t in mine if t[1] in ("not_null", "accepted_values")]
        aggs = []
        for i, (_, test, cols, values) in enumerate(row_tests):
            c = F.col(cols[0])
            if test == "not_null":
                aggs.append(F.count_if(c.isNull()).alias(f"_f{i}"))
            else:
                aggs.append(F.count_distinct(F.when(c.isNotNull() & ~c.isin(*values), c)).alias(f"_f{i}"))
        entries = [
            F.struct(F.lit(table).alias("table"), F.lit(test).alias("test"), F.lit(",".join(cols)).alias("column"),
                     F.col(f"_f{i}").cast("bigint").alias("failures"))
            for i, (_, test, cols, _) in enumerate(row_tests)
        ]
        parts.append(df.agg(*aggs).select(F.inline(F.array(*entries))))
        for _, test, cols, _ in (t for t in mine if t[1] in ("unique", "unique_combination")):
            dup = F.col("_rows") > 1
            if test == "unique":
                dup = dup & F.col(cols[0]).isNotNull()
            g = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows"))
            parts.append(
                g.agg(F.count_if(dup).cast("bigint").alias("failures")).select(
                    F.lit(table).alias("table"), F.lit(test).alias("test"),
                    F.lit(",".join(cols)).alias("column"), "failures",
                )
            )
    return _union(parts)
