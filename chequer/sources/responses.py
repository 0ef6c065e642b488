"""The feed loader's response log: replaying the retry rules, decoding
response bodies into typed raw rows, and quarantining malformed bodies.

Each logged attempt is one row (``api_responses``). Range fetches are
replayed per (endpoint, min_key, max_key) with at most five attempts; only
the bounded attempt list of one range is ever gathered together. Bodies are
parsed inside the JVM (``from_json``) and exploded into one row per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

RANGE_ENDPOINTS = ("/v1/laps", "/v1/pit", "/v1/stints", "/v1/race_control")
MAX_ATTEMPTS = 5

ROWS, EMPTY, FAILED = "rows", "empty", "failed"

# Typed fields of each feed's records: (name, Spark type).
FEED_FIELDS = {
    "/v1/sessions": [
        ("session_key", "bigint"), ("session_name", "string"), ("session_type", "string"),
        ("date_start", "timestamp"), ("date_end", "timestamp"), ("year", "bigint"),
        ("circuit_short_name", "string"), ("country_name", "string"), ("location", "string"),
        ("meeting_key", "bigint"),
    ],
    "/v1/drivers": [
        ("session_key", "bigint"), ("driver_number", "bigint"), ("full_name", "string"), ("team_name", "string"),
    ],
    "/v1/laps": [
        ("session_key", "bigint"), ("driver_number", "bigint"), ("lap_number", "bigint"),
        ("date_start", "timestamp"), ("lap_duration", "double"), ("duration_sector_1", "double"),
        ("duration_sector_2", "double"), ("duration_sector_3", "double"), ("is_pit_out_lap", "boolean"),
    ],
    "/v1/pit": [
        ("session_key", "bigint"), ("driver_number", "bigint"), ("lap_number", "bigint"),
        ("date", "timestamp"), ("lane_duration", "double"),
    ],
    "/v1/stints": [
        ("session_key", "bigint"), ("driver_number", "bigint"), ("stint_number", "bigint"),
        ("lap_start", "bigint"), ("lap_end", "bigint"), ("compound", "string"), ("tyre_age_at_start", "bigint"),
    ],
    "/v1/race_control": [
        ("session_key", "bigint"), ("date", "timestamp"), ("category", "string"), ("flag", "string"),
        ("scope", "string"), ("sector", "bigint"), ("driver_number", "bigint"), ("lap_number", "bigint"),
        ("message", "string"),
    ],
}

# Raw table each endpoint loads into.
FEED_TABLES = {
    "/v1/sessions": "sessions",
    "/v1/drivers": "drivers",
    "/v1/laps": "laps",
    "/v1/pit": "pit",
    "/v1/stints": "stints",
    "/v1/race_control": "race_control",
}

def array_length(body: Column) -> Column:
    """Elements of a JSON array body; null for a body that is not a
    well-formed JSON array."""
    return F.when(is_json(body), F.json_array_length(body))


def is_json(body: Column) -> Column:
    """True when the whole body is one JSON value. A parser stops at the end
    of the first value; put into an array, alone and before another element,
    only a single whole value gives arrays of one and two elements."""
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), body, F.lit(",0]")))
    return F.coalesce((alone == 1) & (followed == 2), F.lit(False))


def attempt_decision(status: Column, retry_after: Column, attempt: Column, n_records: Column) -> tuple[Column, Column]:
    """(decision, wait) of one logged attempt. A null decision means the
    fetch goes on to the next attempt after ``wait`` seconds."""
    backoff = F.pow(F.lit(2.0), attempt.cast("double"))
    retry_secs = retry_after.try_cast("double")
    decision = (
        F.when(status.isNull(), F.lit(None))
        .when(status == 429, F.when(retry_after.isNotNull() & retry_secs.isNull(), F.lit(FAILED)))
        .when(status == 404, F.lit(EMPTY))
        .when(status == 200, F.when(n_records.isNull(), F.lit(FAILED)).when(n_records == 0, F.lit(EMPTY)).otherwise(F.lit(ROWS)))
        .otherwise(F.lit(FAILED))
    )
    wait = (
        F.when(status.isNull(), backoff)
        .when((status == 429) & retry_after.isNull(), backoff)
        .when((status == 429) & retry_secs.isNotNull(), retry_secs)
    )
    return decision.cast("string"), wait


def range_fetch_outcomes(responses: DataFrame, endpoints=RANGE_ENDPOINTS) -> DataFrame:
    """(endpoint, min_key, max_key, outcome, decided_by, attempts,
    wait_seconds, records) per logged key range."""
    rng = ["endpoint", "min_key", "max_key"]
    # Bodies are counted first and left behind, so the shuffle carries none.
    logged = responses.where(F.col("endpoint").isin(*endpoints)).select(
        *rng, "attempt", "response_id", "status", "retry_after", array_length(F.col("body")).alias("_n")
    )
    first = (
        logged.withColumn(
            "_pos", F.row_number().over(Window.partitionBy(*rng).orderBy(F.asc_nulls_last("attempt"), "response_id"))
        )
        .where(F.col("_pos") <= MAX_ATTEMPTS)
    )
    n = F.col("_n")
    decision, wait = attempt_decision(F.col("status"), F.col("retry_after"), F.col("attempt"), n)
    steps = first.select(
        *rng,
        F.struct(
            F.col("_pos").alias("pos"), F.col("response_id").alias("id"), decision.alias("decision"),
            F.coalesce(wait, F.lit(0.0)).alias("wait"), F.when(decision == ROWS, n).when(decision == EMPTY, 0).alias("records"),
        ).alias("step"),
    )
    per_range = steps.groupBy(*rng).agg(F.array_sort(F.collect_list("step")).alias("steps"))
    decided = F.filter(F.col("steps"), lambda s: s["decision"].isNotNull())
    decider = F.try_element_at(decided, F.lit(1))
    upto = F.coalesce(decider["pos"], F.size("steps"))
    waited = F.aggregate(
        F.filter(F.col("steps"), lambda s: s["pos"] < F.coalesce(decider["pos"], F.lit(MAX_ATTEMPTS + 1))),
        F.lit(0.0), lambda acc, s: acc + s["wait"],
    )
    return per_range.select(
        *rng,
        F.coalesce(decider["decision"], F.lit(FAILED)).alias("outcome"),
        decider["id"].alias("decided_by"),
        upto.cast("int").alias("attempts"),
        waited.alias("wait_seconds"),
        decider["records"].cast("int").alias("records"),
    )


def _typed(text: Column, kind: str) -> Column:
    """The text as ``kind``, or null. A whole number may be written as 10.0."""
    if kind != "bigint":
        return text if kind == "string" else text.try_cast(kind)
    number = text.try_cast("decimal(38,6)")
    return F.coalesce(text.try_cast(kind), F.when(number == F.floor(number), number.try_cast(kind)))


def decode_records(responses: DataFrame, endpoint: str, carry=()) -> DataFrame:
    """One typed row per element of each response body's JSON array. Fields
    map by name, numeric text is accepted, a missing field or JSON null gives
    null, and other fields are ignored. An element that is no object gives a
    row of nulls. ``carry`` columns are kept."""
    elements = responses.select(*carry, F.explode(F.from_json("body", "array<string>")).alias("_e"))
    recs = elements.select(*carry, F.from_json("_e", "map<string,string>").alias("_r"))
    r = F.col("_r")
    cols = []
    for name, typ in FEED_FIELDS[endpoint]:
        value = r[name]
        if endpoint == "/v1/pit" and name == "lane_duration":
            value = F.when(F.map_contains_key(r, "lane_duration"), r["lane_duration"]).otherwise(r["pit_duration"])
        cols.append(_typed(value, typ).alias(name))
    return recs.select(*carry, *cols)


def decoded_ranges(responses: DataFrame, endpoint: str, outcomes: DataFrame | None = None) -> DataFrame:
    """Records of every range of ``endpoint`` whose outcome is rows, decoded
    from the deciding attempt's body, with the range bounds attached."""
    outcomes = outcomes if outcomes is not None else range_fetch_outcomes(responses, (endpoint,))
    chosen = outcomes.where((F.col("endpoint") == endpoint) & (F.col("outcome") == ROWS)).select(
        F.col("decided_by").alias("response_id"), F.col("min_key").alias("_min"), F.col("max_key").alias("_max")
    )
    bodies = responses.where(F.col("endpoint") == endpoint).join(chosen, "response_id", "inner")
    return decode_records(bodies, endpoint, carry=("_min", "_max"))


def malformed_responses(responses: DataFrame) -> DataFrame:
    """Status-200 responses whose body is missing, not JSON, or JSON but
    not an array."""
    body = F.col("body")
    reason = (
        F.when(body.isNull(), "no_body")
        .when(~is_json(body), "not_json")
        .when(array_length(body).isNull(), "not_array")
    )
    return (
        responses.where(F.col("status") == 200)
        .select("response_id", "endpoint", "min_key", "max_key", "attempt", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def range_extra_keys(responses: DataFrame, raw_sessions: DataFrame, outcomes: DataFrame | None = None) -> DataFrame:
    """Records returned by a range for a session key outside its batch (not
    a raw session key within [min_key, max_key]), counted per key."""
    outcomes = outcomes if outcomes is not None else range_fetch_outcomes(responses)
    keys = (
        raw_sessions.select(F.col("session_key").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    )
    parts = []
    for endpoint in RANGE_ENDPOINTS:
        recs = decoded_ranges(responses, endpoint, outcomes).select(
            F.lit(endpoint).alias("endpoint"), F.col("_min").alias("min_key"), F.col("_max").alias("max_key"),
            "session_key",
        )
        inside = recs.join(
            keys,
            (recs["session_key"] == keys["_k"]) & recs["session_key"].between(recs["min_key"], recs["max_key"]),
            "left",
        )
        parts.append(inside.where(F.col("_k").isNull()).drop("_k"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("endpoint", "min_key", "max_key", "session_key").agg(F.count(F.lit(1)).alias("records"))
