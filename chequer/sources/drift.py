"""Differences between the fields that the source sends and those that loads read."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chequer.sources.responses import FEED_FIELDS

JSON_TYPES = {"bigint": "number", "double": "number", "boolean": "boolean"}


def feed_schema_drift(responses: DataFrame) -> DataFrame:
    """Every field that a load reads or a record holds, by endpoint, with how
    often it is present, null, or of another JSON type than loads expect.

    Records are the objects in the JSON arrays of all bodies with status 200.
    ``status`` is ``new`` for fields that no load reads, ``missing`` for those
    that no record has, ``retyped`` or ``ok``.
    """
    expected = [(end, name, JSON_TYPES.get(kind, "string")) for end, fields in FEED_FIELDS.items() for name, kind in fields]
    expected.append(("/v1/pit", "pit_duration", "number"))  # the older name of lane_duration
    expected = responses.sparkSession.createDataFrame(expected, "endpoint string, field string, expected string")

    bodies = responses.where((F.col("status") == 200) & F.col("endpoint").isin(*FEED_FIELDS))
    items = bodies.select("endpoint", F.explode(F.from_json("body", "array<variant>")).alias("item"))
    records = items.where(F.schema_of_variant("item").startswith("OBJECT"))
    fields = records.select("endpoint", F.explode(F.try_variant_get("item", "$", "map<string,variant>")).alias("field", "value"))
    kind = F.schema_of_variant("value")
    sent = F.when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
    sent = sent.when(kind.rlike("^(BIGINT|DOUBLE|DECIMAL)"), "number").when(kind != "VOID", "nested")
    found = fields.groupBy("endpoint", "field", sent.alias("sent")).count()

    totals = records.groupBy("endpoint").agg(F.count("*").alias("records"))
    other = F.coalesce(F.sum(F.when(F.col("sent") != F.col("expected"), F.col("count"))), F.lit(0))
    counted = found.join(expected, ["endpoint", "field"], "full").groupBy("endpoint", "field", "expected").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("present"),
        F.coalesce(F.sum(F.when(F.col("sent").isNull(), F.col("count"))), F.lit(0)).alias("nulls"),
        other.alias("other"),
    )
    status = F.when(F.col("expected").isNull(), "new").when(F.col("present") == 0, "missing")
    return counted.join(totals, "endpoint", "left").select(
        "endpoint",
        "field",
        F.coalesce("records", F.lit(0)).alias("records"),
        "present",
        "nulls",
        F.when(F.col("expected").isNotNull(), F.col("other")).alias("other_type"),
        status.when(F.col("other") > 0, "retyped").otherwise("ok").alias("status"),
    )
