"""Work tables: results that several later steps read, written once to the
shared folder so that a lost executor never means computing them again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chequer.session import work_folder


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write a table to a fresh folder under ``spark.checkpoint.dir`` and
    read it back. Its later plans know its true size."""
    path = work_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_text_batches(spark: SparkSession) -> None:
    """Hand texts to Python tasks a few MB at a time. Ten thousand texts, the
    usual batch, take up to a tenth of an executor's memory in several copies."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(4 << 20))
