"""Declarative data-quality checks evaluated as Spark jobs.

A check is data (a ``Check``); a suite is a list of checks over named
tables. ``evaluate`` runs every check of a table in one aggregation pass:
the rows are grouped by the table's key once, row-level rules are counted in
the same aggregate, and key repeats are read off the group sizes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NOT_NULL = "not_null"
UNIQUE = "unique"
ACCEPTED_VALUES = "accepted_values"
RANGE = "range"
SQL = "sql"


@dataclass(frozen=True)
class Check:
    """One named rule over one table.

    ``kind`` is not_null, unique, accepted_values, range or sql. ``rule`` (sql
    kind) is a boolean SQL expression that holds for a good row; a row whose
    rule evaluates to null is not counted as broken.
    """

    table: str
    name: str
    kind: str
    columns: tuple[str, ...] = ()
    values: tuple[str, ...] = ()
    min: float | int | None = None
    max: float | int | None = None
    rule: str | None = None
    severity: str = "error"
    skip_null_keys: bool = False

    @property
    def column(self) -> str | None:
        return self.columns[0] if self.columns else None

    def violation(self) -> Column | None:
        """Row-level predicate, true for a failing row (None for key checks)."""
        if self.kind == NOT_NULL:
            return F.col(self.column).isNull()
        if self.kind == ACCEPTED_VALUES:
            c = F.col(self.column)
            return c.isNotNull() & ~c.isin(*self.values)
        if self.kind == RANGE:
            c = F.col(self.column)
            bad = F.lit(False)
            if self.min is not None:
                bad = bad | (c < F.lit(self.min))
            if self.max is not None:
                bad = bad | (c > F.lit(self.max))
            return c.isNotNull() & bad
        if self.kind == SQL:
            return ~F.coalesce(F.expr(self.rule), F.lit(True))
        return None


def _key_groups(df: DataFrame, keys: Sequence[str], row_checks: Sequence[Check]) -> DataFrame:
    """One row per key value with its row count and per-check failing rows."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(c.violation()).alias(f"_v{i}") for i, c in enumerate(row_checks)],
    )


def _repeated(c: Check) -> Column:
    dup = F.col("_rows") > 1
    if c.skip_null_keys:
        for k in c.columns:
            dup = dup & F.col(k).isNotNull()
    return dup


def evaluate_table(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Report rows ``(table, check, kind, violations, passed)`` for the checks
    of one table. Row checks count failing rows; unique checks count key
    values held by more than one row."""
    row_checks = [c for c in checks if c.kind != UNIQUE]
    key_checks = [c for c in checks if c.kind == UNIQUE]
    if key_checks:
        first, rest = key_checks[0], key_checks[1:]
        groups = _key_groups(df, list(first.columns), row_checks)
        aggs = [F.sum(f"_v{i}").alias(f"r{i}") for i in range(len(row_checks))]
        aggs.append(F.count_if(_repeated(first)).alias("k0"))
        summary = groups.agg(*aggs)
        names = row_checks + [first]
        cols = [f"r{i}" for i in range(len(row_checks))] + ["k0"]
        parts = [_unpivot(summary, names, cols)]
        for j, c in enumerate(rest):
            g = df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_rows"))
            s = g.agg(F.count_if(_repeated(c)).alias(f"k{j + 1}"))
            parts.append(_unpivot(s, [c], [f"k{j + 1}"]))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
    summary = df.agg(*[F.count_if(c.violation()).alias(f"r{i}") for i, c in enumerate(row_checks)])
    return _unpivot(summary, row_checks, [f"r{i}" for i in range(len(row_checks))])


def _unpivot(summary: DataFrame, checks: Sequence[Check], cols: Sequence[str]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(c.table).alias("table"),
            F.lit(c.name).alias("check"),
            F.lit(c.kind).alias("kind"),
            F.coalesce(F.col(col).cast("bigint"), F.lit(0).cast("bigint")).alias("violations"),
        )
        for c, col in zip(checks, cols)
    ]
    return summary.select(F.inline(F.array(*entries))).withColumn("passed", F.col("violations") == 0)


def evaluate(tables: Mapping[str, DataFrame], suite: Sequence[Check]) -> DataFrame:
    """The report of a suite over explicitly bound tables: contract table
    names map to DataFrames, whatever those were called when built."""
    parts = []
    for table in dict.fromkeys(c.table for c in suite):
        checks = [c for c in suite if c.table == table]
        parts.append(evaluate_table(tables[table], checks))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def failing_rows(
    tables: Mapping[str, DataFrame],
    suite: Sequence[Check],
    keys: Mapping[str, Sequence[str]],
    output_keys: Sequence[tuple[str, str]],
) -> DataFrame:
    """The offending rows of every check, identified by their table's key.

    Row checks give one row per failing table row (one pass per table, every
    check tested at once); unique checks give one row per repeated key value.
    ``output_keys`` lists the (column, type) of the union's key columns;
    columns outside a table's key are null.
    """
    parts = []

    def shape(df: DataFrame, table: str) -> DataFrame:
        own = set(keys[table])
        return df.select(
            F.lit(table).alias("table"),
            F.col("check"),
            *[
                (F.col(k).cast(t) if k in own else F.lit(None).cast(t)).alias(k)
                for k, t in output_keys
            ],
        )

    for table in dict.fromkeys(c.table for c in suite):
        df = tables[table]
        checks = [c for c in suite if c.table == table]
        row_checks = [c for c in checks if c.kind != UNIQUE]
        if row_checks:
            tags = F.array(*[F.when(c.violation(), F.lit(c.name)) for c in row_checks])
            hits = df.select(*keys[table], F.explode(F.filter(tags, lambda x: x.isNotNull())).alias("check"))
            parts.append(shape(hits, table))
        for c in (c for c in checks if c.kind == UNIQUE):
            g = df.groupBy(*c.columns).agg(F.count(F.lit(1)).alias("_rows")).where(_repeated(c))
            parts.append(shape(g.withColumn("check", F.lit(c.name)), table))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report(
    spark: SparkSession, tables: Mapping[str, DataFrame], expected: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """Field presence and type (precision and scale included) against the
    expected (name, DDL type) list of each table. Only schemas are compared,
    so no data is read."""
    rows = []
    for table, fields in expected.items():
        actual = [(f.name, f.dataType.simpleString()) for f in tables[table].schema.fields]
        actual_types = dict(actual)
        wanted = dict(fields)
        for name, t in fields:
            a = actual_types.get(name)
            ok = a is not None and a == t
            rows.append((table, name, t, a, a is not None, ok, ok))
        for name, a in actual:
            if name not in wanted:
                rows.append((table, name, None, a, True, False, False))
    return spark.createDataFrame(
        rows,
        "table string, field string, expected_type string, actual_type string, "
        "present boolean, type_ok boolean, passed boolean",
    )
