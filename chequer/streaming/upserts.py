"""Micro-batch upserts of per-session results from a raw feed read as a
stream.

Every micro-batch is first added to the store of received rows under its batch
id (a replayed batch adds nothing), then the sessions it touches are recomputed
from their rows in the store plus the static tables, and only the result
buckets holding those sessions are replaced. Progress lives in the stream's
checkpoint, so a restart resumes without loss or duplicates. Messages or
laps are never dropped for lateness: there is no watermark.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chequer import sinks
from chequer.received import ReceivedRows
from chequer.sources.tables import read_table


FILES_PER_BATCH = 1000


def stream_table(spark: SparkSession, root: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """``root/name.parquet``, one file or a folder of part files, read as a
    file stream."""
    path = f"{root}/{name}.parquet"
    reader = spark.readStream.schema(read_table(spark, root, name).schema).option("maxFilesPerTrigger", files_per_batch)
    if sinks.is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


def run_session_upserts(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    table: str,
    key_type: str,
    recompute: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Drive ``stream`` to the end of its input. ``recompute(received,
    touched)`` returns the new rows of the touched sessions from every raw
    row received for them so far."""
    from chequer.plans.incremental import read_replaced, replace_sessions

    store = ReceivedRows(spark, f"{out}/received")
    result = f"{out}/result/{table}"

    def upsert(batch: DataFrame, batch_id: int) -> None:
        keys = batch.select(F.col("session_key").cast(key_type).alias("session_key")).where("session_key is not null")
        keys.distinct().write.mode("overwrite").parquet(f"{out}/touched/{batch_id}")
        touched = spark.read.parquet(f"{out}/touched/{batch_id}")
        store.append(batch, str(batch_id))
        fresh = recompute(store.read_keys(touched), touched)
        replace_sessions(spark, result, fresh, touched)

    query = (
        stream.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_replaced(spark, result)


def only_sessions(df: DataFrame, touched: DataFrame) -> DataFrame:
    """Rows of the touched sessions."""
    keys = touched.select(F.col("session_key").cast(df.schema["session_key"].dataType).alias("session_key"))
    return df.join(keys, "session_key", "left_semi")
