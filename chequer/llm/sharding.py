"""Put documents into shards of nearly equal bytes.

Documents are ordered by a hash of their text, then by id, and cut into
consecutive shards. The cuts come from histograms: count the exact bytes
between candidate boundaries, narrow each cut to the interval that holds it,
and count again inside, until every cut is within the tolerance. Only then
are the documents moved, once. Equal texts stand together, and a cut goes
through them only if they exceed the tolerance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chequer.llm.storage import saved
from chequer.session import work_folder

PROBES = 512
TOLERANCE = 1e-4  # of all bytes
_LOWEST, _HIGHEST = -(1 << 63), (1 << 63) - 1


@dataclass(frozen=True)
class Cut:
    """Rows with a key below ``key`` stand before the cut, and of those with
    this very key the ones whose second key is below ``tie``."""

    key: int
    tie: int = _LOWEST


def _histogram(rows: DataFrame, column: str, spans: list[tuple[int, int]]) -> dict:
    """Bytes per equal-width bucket of each span of ``column``, with the
    smallest value in the bucket: at most ``PROBES`` rows for each span."""
    value, span, bucket = F.col(column), F.lit(None).cast("int"), F.lit(None).cast("long")
    for i, (low, high) in enumerate(spans):
        width = max(1, -(-(high - low) // PROBES))
        inside = value.between(low, high - 1)
        place = ((value.cast("decimal(20,0)") - F.lit(low).cast("decimal(20,0)")) / F.lit(width).cast("decimal(20,0)"))
        span = F.when(inside, F.lit(i)).otherwise(span)
        bucket = F.when(inside, F.floor(place).cast("long")).otherwise(bucket)
    counted = rows.groupBy(span.alias("span"), bucket.alias("bucket")).agg(
        F.sum("size").alias("bytes"), F.min(value).alias("low"), F.max(value).alias("high")
    )
    found: dict[int, list] = {i: [] for i in range(len(spans))}
    for row in counted.where("span is not null").orderBy("span", "bucket").collect():
        found[row["span"]].append((row["bytes"], row["low"], row["high"]))
    return found


def _search(rows: DataFrame, column: str, targets: dict[int, int], slack: int) -> dict[int, tuple[int, int]]:
    """For each target, the boundary value of ``column`` with about that many
    bytes below it, and the bytes still missing there. They exceed the slack
    only where a single value holds them."""
    active = {i: ((_LOWEST, _HIGHEST + 1), left) for i, left in targets.items()}
    done: dict[int, tuple[int, int]] = {}
    while active:
        spans = sorted({span for span, _ in active.values()})
        counted = _histogram(rows, column, spans)
        following = {}
        for i, (span, left) in active.items():
            done[i] = (span[0], left)
            for size, low, high in counted[spans.index(span)]:
                if left <= slack:
                    done[i] = (low, left)
                    break
                if left < size - slack:
                    if low == high:
                        done[i] = (low, left)
                    else:
                        following[i] = ((low, high + 1), left)
                    break
                left -= size
                done[i] = (high + 1, left)
        active = following
    return done


def find_cuts(rows: DataFrame, shards: int, tolerance: float = TOLERANCE) -> list[Cut]:
    """Boundaries between ``shards`` shards of ``rows`` (``key``, ``tie``, ``size``)."""
    total = rows.agg(F.sum("size")).first()[0] or 0
    slack = int(total * tolerance)
    keys = _search(rows, "key", {i: total * i // shards for i in range(1, shards)}, slack)
    cuts = {i: Cut(key) for i, (key, _) in keys.items()}
    for key in {key for key, left in keys.values() if left > slack}:
        same = {i: left for i, (k, left) in keys.items() if k == key and left > slack}
        for i, (tie, _) in _search(rows.where(F.col("key") == key), "tie", same, slack).items():
            cuts[i] = Cut(key, tie)
    return [cuts[i] for i in range(1, shards)]


def _shard(cuts: list[Cut]) -> Column:
    """Number of cuts at or before a row."""
    key, tie = F.col("key"), F.col("tie")
    passed = [(key > c.key) | ((key == c.key) & (tie >= c.tie)) for c in cuts]
    return sum((p.cast("int") for p in passed), F.lit(0))


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write ``docs`` (``doc_id``, ``text``; more columns are kept under
    ``document``) to ``path``, partitioned by ``shard``.

    A document's ``size`` is the UTF-8 bytes of its text (null: none) plus 1.
    Shards differ in size by twice the tolerance at most, or by one document.
    Rows without an id count as the lowest id; repeated rows stay.
    """
    rows = docs.select(
        "doc_id",
        F.struct("*").alias("document"),
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.xxhash64("text").alias("key"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_LOWEST)).alias("tie"),
    )
    cuts = find_cuts(saved(rows.select("key", "tie", "size"), "shard-keys"), shards)
    placed = rows.withColumn("shard", _shard(cuts)).repartitionByRange("shard", "key", "tie")
    placed = placed.sortWithinPartitions("shard", "key", "tie")
    numbered = placed.withColumn("place", F.monotonically_increasing_id())
    numbered.drop("key", "tie").write.partitionBy("shard").parquet(path)


def read_shards(spark, path: str) -> DataFrame:
    """Rows of :func:`write_shards` with ``slot``, their place in the shard
    from 0 without gaps."""
    rows = spark.read.parquet(path).withColumn("task", F.shiftright("place", 33))
    runs = rows.groupBy("shard", "task").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("task")) - F.col("rows")
    starts = runs.select("shard", "task", (before - F.col("first")).alias("shift"))
    numbered = rows.join(F.broadcast(starts), ["shard", "task"])  # a row for each written file
    return numbered.withColumn("slot", F.col("place") + F.col("shift")).drop("task", "place", "shift")
