"""Interval operators: ordered rows to time windows, and point events
flagging the windows that contain them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.session import work_folder


def to_intervals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    start: str,
    fallback_end: str | None = None,
    out: str = "window_end",
) -> DataFrame:
    """Each row's window ends at the next row's ``start`` within ``keys``
    (nulls group together) under ``order``; with no next row, or a null next
    start, it ends at ``fallback_end`` (or null)."""
    nxt = F.lead(F.col(start)).over(Window.partitionBy(*keys).orderBy(*order))
    end = F.coalesce(nxt, F.col(fallback_end)) if fallback_end else nxt
    return df.withColumn(out, end)


BUCKET_SECONDS = 600
LEVELS = 24  # the widest bucket spans over a century


def flag_intervals(
    df: DataFrame,
    events: DataFrame,
    on: Sequence[str],
    start: str,
    end: str,
    at: str,
    flags: Mapping[str, Column],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add one boolean column per entry of ``flags``: true when an event of
    the same ``on`` key that satisfies the flag's predicate lies in
    ``[start, end)`` of the row. Rows with a null start or end, and events
    with a null instant, match nothing. Every row of ``df`` is kept.

    Windows and events meet on key and time bucket, so a key holding a large
    share of the rows spreads over many buckets. Bucket widths double from
    level to level: a window uses the narrowest that is as long as itself and
    so lies in at most two buckets, however long it is; an event stands in one
    bucket of every level. The result joins back on
    ``(key, group_keys, start, end)``. Passing the columns ``df`` is partitioned
    by as ``group_keys`` lets that join reuse the partitioning.
    """
    hit = [F.bool_or(F.col(f"_is_{n}")).alias(f"_hit_{n}") for n in flags]
    known = [F.col(k).isNotNull() for k in [*on, at]]
    marked = events.where(reduce(and_, known) & reduce(or_, flags.values()))
    ids = [*on, *group_keys]

    def bucket(micros: Column) -> Column:
        return F.floor(micros / (F.lit(BUCKET_SECONDS * 1_000_000) * F.pow(F.lit(2), F.col("_level"))))

    points = marked.select(
        *on,
        F.col(at).alias("_at"),
        *[p.alias(f"_is_{n}") for n, p in flags.items()],
        F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("_level"),
    ).withColumn("_bucket", bucket(F.unix_micros("_at")))
    windows = df.where(F.col(start) < F.col(end)).select(*ids, F.col(start).alias("_ws"), F.col(end).alias("_we")).distinct()
    widths = (F.unix_micros("_we") - F.unix_micros("_ws")) / F.lit(BUCKET_SECONDS * 1_000_000)
    level = F.least(F.greatest(F.ceil(F.log2(widths)), F.lit(0)), F.lit(LEVELS - 1)).cast("int")
    covered = F.sequence(bucket(F.unix_micros("_ws")), bucket(F.unix_micros("_we") - 1))
    placed = windows.withColumn("_level", level).withColumn("_bucket", F.explode(covered))
    hits = (
        placed.join(points, [*on, "_level", "_bucket"])
        .where((F.col("_at") >= F.col("_ws")) & (F.col("_at") < F.col("_we")))
        .groupBy(*ids, "_ws", "_we")
        .agg(*hit)
        .select(*[F.col(k).alias(f"_h_{k}") for k in ids], "_ws", "_we", *[f"_hit_{n}" for n in flags])
    )
    same = [F.col(k) == F.col(f"_h_{k}") for k in ids] + [F.col(start) == F.col("_ws"), F.col(end) == F.col("_we")]
    return df.join(hits, same, "left").select(
        *df.columns, *[F.coalesce(F.col(f"_hit_{n}"), F.lit(False)).alias(n) for n in flags]
    )


def range_lookup(
    facts: DataFrame,
    ranges: DataFrame,
    on: Sequence[str],
    point: str,
    lo: str,
    hi: str,
) -> DataFrame:
    """Left join of ``facts`` to the ``ranges`` of the same key whose closed
    interval ``[lo, hi]`` contains ``point``. A null bound matches nothing;
    overlapping ranges give one row each. Planned as a hash or sort-merge join
    on ``on`` with the bounds as a residual condition, never a nested loop."""
    r = ranges.select(*[F.col(k).alias(f"_r_{k}") for k in on], *[c for c in ranges.columns if c not in on])
    cond = [facts[k] == r[f"_r_{k}"] for k in on]
    cond.append(facts[point].between(r[lo], r[hi]))
    joined = facts.join(r, on=cond, how="left")
    return joined.drop(*[f"_r_{k}" for k in on])


def overlap_pairs(
    df: DataFrame,
    on: Sequence[str],
    lo: str,
    hi: str,
    ident: str,
    bucket: int = 16,
) -> DataFrame:
    """Pairs of rows of the same ``on`` key whose closed integer ranges
    ``[lo, hi]`` share at least one value, with ``a.ident < b.ident``.

    Rows meet only in the range buckets they both cover, so candidate pairs
    stay close to the overlapping ones instead of every pair of a key; a pair
    is kept in the first bucket the two share. Both sides are shuffled, never
    broadcast: a compressed table can be many times larger in memory than its
    files suggest. Output columns: ``on``, ``a_*`` and ``b_*`` copies of the
    other columns, and ``shared``.
    """
    cols = [c for c in df.columns if c not in on]
    first = F.floor(F.col(lo) / F.lit(bucket))
    last = F.floor(F.col(hi) / F.lit(bucket))
    spread = df.withColumn("_b", F.explode(F.sequence(first, last)))
    a = spread.select(*on, "_b", *[F.col(c).alias(f"a_{c}") for c in cols])
    b = spread.select(*on, "_b", *[F.col(c).alias(f"b_{c}") for c in cols])
    pairs = a.join(b.hint("merge"), on=[*on, "_b"]).where(
        (F.col(f"a_{ident}") < F.col(f"b_{ident}"))
        & (F.col(f"a_{lo}") <= F.col(f"b_{hi}"))
        & (F.col(f"b_{lo}") <= F.col(f"a_{hi}"))
    )
    start = F.greatest(F.col(f"a_{lo}"), F.col(f"b_{lo}"))
    end = F.least(F.col(f"a_{hi}"), F.col(f"b_{hi}"))
    return (
        pairs.where(F.col("_b") == F.floor(start / F.lit(bucket)))
        .withColumn("shared", end - start + 1)
        .drop("_b")
    )


def to_intervals_ranged(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: str,
    fallback_end: str | None = None,
    out: str = "window_end",
) -> DataFrame:
    """``to_intervals`` for skewed keys (ascending ``order`` columns, nulls
    last). A hash-partitioned window sends every row of a key to one task;
    here the rows are first cut into runs by (keys, order) and written, so a
    key holding a large share of the rows has several runs. The next start is
    found within each run; the last row of a run takes the first row of the
    key's next run, from a table with one row per key and run.
    """
    spark = df.sparkSession
    sort_cols = [F.asc_nulls_first(k) for k in keys] + [F.asc_nulls_last(o) for o in order]
    path = work_folder(spark, "interval-runs")
    df.repartitionByRange(*sort_cols).withColumn("_run", F.spark_partition_id()).write.parquet(path)
    runs = spark.read.parquet(path)

    within = Window.partitionBy("_run", *keys).orderBy(*[F.asc_nulls_last(o) for o in order])
    following = runs.withColumn("_next", F.lead(F.struct(F.col(start).alias("at"))).over(within))
    place = F.struct(*[x for o in order for x in (F.col(o).isNull(), F.col(o))])
    heads = runs.groupBy("_run", *keys).agg(F.min_by(F.struct(F.col(start).alias("at")), place).alias("_head"))
    later = heads.select(
        F.col("_run").alias("_of_run"),
        *[F.col(k).alias(f"_of_{k}") for k in keys],
        F.lead("_head").over(Window.partitionBy(*keys).orderBy("_run")).alias("_later"),
    ).where(F.col("_later").isNotNull())
    same = [F.col("_run") == F.col("_of_run"), *[F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]]
    end = F.coalesce("_next", "_later")["at"]
    joined = following.join(later, same, "left")
    return joined.select(*df.columns, (F.coalesce(end, F.col(fallback_end)) if fallback_end else end).alias(out))
