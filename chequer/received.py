"""Every row ever received, stored so that one key's rows are found without
reading the rest.

Rows lie in buckets by the hash of their key. A load only adds parts to the
buckets of its keys. As the store grows it gets more buckets, and each new one
takes its rows out of a single old one (linear hashing), so buckets stay
bounded while most of the store is left alone. Parts of similar size in one
bucket are merged once there are several, so a row is rewritten only as often
as its part grows by that factor.

One small commit file names the parts that count and the loads they hold. A
stop at any point leaves the last committed state, and a load that is
delivered again adds nothing. Parts that were replaced stay on disk for
readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chequer import sinks
from chequer.functions.columns import load_order

BUCKET = "_bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """Bucket of a key among ``buckets``. One more bucket takes rows from one other only."""
    full = 1 << (buckets.bit_length() - 1)
    wide = F.pmod(F.xxhash64(key), F.lit(2 * full))
    return F.when(wide < buckets, wide).otherwise(wide % full).cast("int")


def split_source(bucket: int, buckets: int) -> int:
    """Which of the first ``buckets`` buckets held the rows of a newer ``bucket``."""
    while bucket >= buckets:
        bucket -= 1 << (bucket.bit_length() - 1)
    return bucket


class ReceivedRows:
    """The rows received for one table, found by ``key``; a null key is a key
    like any other.

    ``bucket_rows`` is the mean size above which buckets are split, and
    ``merge_parts`` the number of similar parts that are merged into one. A
    later load may bring new columns, which earlier rows have as null.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str = "session_key", bucket_rows: int = 2_000_000, merge_parts: int = 8
    ):
        self.spark, self.path, self.key = spark, path, key
        self.bucket_rows, self.merge_parts = bucket_rows, merge_parts

    def _state(self) -> dict:
        text = sinks.current_version(self.spark, self.path)
        return json.loads(text) if text else {"schema": None, "buckets": 1, "loads": [], "parts": []}

    def _write(self, rows: DataFrame, buckets: int) -> list[dict]:
        """New parts with these rows. The rows of a busy key spread over several tasks."""
        folder = f"parts/{uuid.uuid4().hex}"
        placed = rows.withColumn(BUCKET, bucket_of(F.col(self.key), buckets))
        placed = placed.repartitionByRange(BUCKET, self.key, F.xxhash64(*rows.columns))
        placed.write.option("maxRecordsPerFile", self.bucket_rows).partitionBy(BUCKET).parquet(f"{self.path}/{folder}")
        written = self.spark.read.schema(placed.schema).parquet(f"{self.path}/{folder}")
        sizes = written.groupBy(BUCKET).count().collect()  # one row per bucket
        return [{"bucket": b, "folder": f"{folder}/{BUCKET}={b}", "rows": n} for b, n in sizes]

    def _read(self, state: dict, parts: list[dict]) -> DataFrame:
        schema = StructType.fromJson(state["schema"])
        if not parts:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*(f"{self.path}/{part['folder']}" for part in parts))

    def _commit(self, state: dict) -> None:
        sinks.commit_version(self.spark, self.path, json.dumps(state))

    def append(self, rows: DataFrame, load: str | None) -> bool:
        """Add one load. False, and nothing is added, if it was added before."""
        state = self._state()
        if load in state["loads"]:
            return False
        schema = StructType.fromJson(state["schema"]) if state["schema"] else StructType()
        known = {field.name: field.dataType for field in schema}
        for field in rows.schema:
            if field.name not in known:
                schema = schema.add(field.name, field.dataType)
        rows = rows.select(*(F.col(name).cast(known.get(name, kind)) for name, kind in ((f.name, f.dataType) for f in rows.schema)))
        state["schema"] = schema.jsonValue()
        if not state["parts"]:  # a large first load is written once, and not split right after
            state["buckets"] = max(state["buckets"], -(-rows.count() // self.bucket_rows))
        state["parts"] += self._write(rows, state["buckets"])
        state["loads"].append(load)
        self._commit(state)
        self._tidy(state)
        return True

    def _tidy(self, state: dict) -> None:
        """Split buckets if the store has outgrown them, and merge similar parts."""
        old = state["buckets"]
        new = max(old, -(-sum(part["rows"] for part in state["parts"]) // self.bucket_rows))
        split = {split_source(bucket, old) for bucket in range(old, new)}
        similar: dict[tuple[int, int], list[dict]] = {}
        for part in state["parts"]:
            size = 0
            while self.merge_parts ** (size + 1) <= part["rows"]:
                size += 1
            similar.setdefault((part["bucket"], size), []).append(part)
        moved = [
            part
            for (bucket, _), parts in similar.items()
            if bucket in split or len(parts) >= self.merge_parts
            for part in parts
        ]
        if moved:
            folders = {part["folder"] for part in moved}
            kept = [part for part in state["parts"] if part["folder"] not in folders]
            self._commit(state | {"buckets": new, "parts": kept + self._write(self._read(state, moved), new)})

    def read(self) -> DataFrame:
        """All rows received so far, from a store with at least one load."""
        state = self._state()
        return self._read(state, state["parts"])

    def read_keys(self, keys: DataFrame) -> DataFrame:
        """All rows received for the keys in ``keys``, from their buckets alone."""
        state = self._state()
        kind = StructType.fromJson(state["schema"])[self.key].dataType
        wanted = keys.select(F.col(self.key).cast(kind).alias("wanted")).distinct()
        hit = {row[0] for row in wanted.select(bucket_of(F.col("wanted"), state["buckets"])).distinct().collect()}
        stored = self._read(state, [part for part in state["parts"] if part["bucket"] in hit])
        return stored.join(wanted, stored[self.key].eqNullSafe(wanted["wanted"]), "left_semi")


def store_loads(spark: SparkSession, tables: Mapping[str, DataFrame], folder: str, **options) -> dict[str, ReceivedRows]:
    """Add every load of the raw tables, in load order, to a store per table
    under ``folder``. Loads that a store already holds are skipped, so a
    stopped run can be repeated."""
    stores = {name: ReceivedRows(spark, f"{folder}/{name}", **options) for name in tables}
    for name, rows in tables.items():
        markers = rows.select("_load_id").distinct().orderBy(load_order("_load_id")).collect()  # one row per load
        for (marker,) in markers:
            stores[name].append(rows.where(F.col("_load_id").eqNullSafe(F.lit(marker))), marker)
    return stores


def received_by_session(stores: Mapping[str, ReceivedRows]) -> DataFrame:
    """Rows and loads in the stores by ``table`` and ``session_key``, with the
    markers of the first and the last load."""
    result = None
    for name, store in stores.items():
        order = load_order("_load_id")
        found = store.read().groupBy("session_key").agg(
            F.count("*").alias("rows"),
            F.countDistinct("_load_id").cast("int").alias("loads"),
            F.min_by("_load_id", order).alias("first_load"),
            F.max_by("_load_id", order).alias("last_load"),
        )
        found = found.select(F.lit(name).alias("table"), "*")
        result = found if result is None else result.unionByName(found)
    return result
