"""Parsing of polled API responses, whose body encodes each aircraft state as a positional array."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField

from flightloom.functions.json_text import (
    STRICT_JSON_OPTIONS,
    STRING_MARKER,
    mark_strings,
    parse_json_object,
)
from flightloom.ingest.messages import state_payload
from flightloom.schemas import DOUBLE, STATE, STRING, record

MIN_HTTP_ERROR_STATUS = 400
_STRING_ARRAY = ArrayType(STRING)

# Leading or trailing Unicode whitespace. The lookbehind avoids rescanning long runs of inner whitespace.
TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace `body` with the poll's `outcome` and, if that is `ok`, its `states`.

    Each element of `states` is an array of strings, or null if the source element was not an array.
    Elements are split first and parsed independently, so a malformed one does not affect the others.
    """
    document = F.col("document")
    marked = F.from_json(
        mark_strings(F.col("body")),
        record(**{f"{STRING_MARKER}states": _STRING_ARRAY}),
        STRICT_JSON_OPTIONS,
    )
    # An element starting with "[" must be an array, unless the body contains a string that also starts with "[".
    marked_states = F.when(
        F.col("body").rlike(r'"(?:\[|\\u005[bB])'), marked[f"{STRING_MARKER}states"]
    )
    states = F.zip_with(
        document["states"],
        marked_states.otherwise(document["states"]),
        lambda element, raw: F.when(
            raw.startswith("["),
            F.from_json(element, _STRING_ARRAY, STRICT_JSON_OPTIONS),
        ),
    )
    success_body = F.when(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.col("body"))
    outcome = (
        F.when(F.col("http_status").isNull(), "no_response")
        .when(F.col("http_status") >= MIN_HTTP_ERROR_STATUS, "http_error")
        .when(document.isNull(), "unreadable")
        .when(F.size("states") > 0, "ok")
        .otherwise("no_data")
    )
    return (
        snapshots.select(
            "*",
            parse_json_object(success_body, record(states=_STRING_ARRAY)).alias(
                "document"
            ),
        )
        .withColumn("states", states)
        .withColumn("outcome", outcome)
        .drop("body", "document")
    )


def explode_snapshot_states(snapshots: DataFrame) -> DataFrame:
    """Return one row per non-empty state array in a valid response, with its `state_index` and 17 typed fields.

    Missing values and failed casts become null, so a malformed response cannot fail the job.
    """
    exploded = parse_snapshots(snapshots).select(
        "snapshot_id",
        "fetched_at",
        F.posexplode_outer("states").alias("state_index", "values"),
    )
    fields = (
        _cast_field(F.get("values", index), field).alias(field.name)
        for index, field in enumerate(STATE)
    )
    return exploded.filter(F.size("values") > 0).select(
        "snapshot_id", "state_index", "fetched_at", *fields
    )


def snapshots_to_messages(snapshots: DataFrame) -> DataFrame:
    """Return one message per state, with its poll timestamp and its index in the snapshot."""
    return explode_snapshot_states(snapshots).select(
        "snapshot_id",
        "state_index",
        F.col("fetched_at").alias("broker_time"),
        state_payload().alias("payload"),
    )


def _cast_field(raw_value: Column, field: StructField) -> Column:
    if field.name == "callsign":
        return F.when(raw_value != "", F.regexp_replace(raw_value, TRIM_PATTERN, ""))
    if isinstance(field.dataType, ArrayType):
        return F.from_json(raw_value, field.dataType, STRICT_JSON_OPTIONS)
    value = raw_value.try_cast(field.dataType)
    # Strings such as "NaN" cast to double, but are not valid readings and cannot be represented in JSON.
    return (
        F.when(F.abs(value) < float("inf"), value)
        if field.dataType == DOUBLE
        else value
    )
