"""State messages: one UTF-8 JSON object per aircraft state. All transformations support batch and streaming."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.functions.clock import utc_date, utc_hour
from flightloom.functions.json_text import parse_json_object, decode_utf8
from flightloom.schemas import STATE, STRING, record

# Sent by a producer on startup to check that the topic accepts messages.
CONNECTION_TEST_PAYLOAD = '{"test": "connection"}'

ACCEPTED = "accepted"


def id_columns(messages: DataFrame) -> list[str]:
    """Return the columns that identify a message: its id on the topic, or its source ids for a folder-backed topic."""
    return [
        name
        for name in ("publish_id", "message_id", "snapshot_id", "state_index")
        if name in messages.columns
    ]


def event_id(messages: DataFrame) -> Column:
    """Build a deterministic id from `id_columns` that is unique without any coordination."""
    return F.concat_ws(
        "-", *(F.lpad(F.lower(F.hex(name)), 16, "0") for name in id_columns(messages))
    )


def arrival_order(messages: DataFrame) -> Column:
    """Return a sort key that orders messages by arrival time, breaking ties by id."""
    return F.struct("broker_time", *id_columns(messages))


def state_payload() -> Column:
    """Serialize the row's 17 state fields as a JSON payload. Null fields are always included."""
    return F.to_json(F.struct(*STATE.names), {"ignoreNullFields": "false"}).cast(
        "binary"
    )


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(STATE.names)
) -> DataFrame:
    """Replace `payload` with the given state fields (all by default), returning one row per message.

    A payload that is not a single complete JSON object yields all nulls. A missing key or type mismatch
    nulls only that field; numbers are the only non-string values coerced to strings.
    """
    schema = StructType([STATE[name] for name in fields])
    other_columns = [name for name in messages.columns if name != "payload"]
    state = parse_json_object(decode_utf8(F.col("payload")), schema)
    return messages.select(*other_columns, state.alias("state")).select(
        *other_columns, "state.*"
    )


def classify_messages(
    messages: DataFrame, fields: Sequence[str] = tuple(STATE.names)
) -> DataFrame:
    """Add the decoded fields and a `route` column holding `accepted` or the rejection reason."""
    schema = record(
        test=STRING, **{name: STATE[name].dataType for name in ("icao24", *fields)}
    )
    document = F.col("document")
    route = (
        F.when(F.coalesce(F.length("payload"), F.lit(0)) == 0, "empty")
        .when(document.isNull(), "malformed")
        .when(document["test"] == "connection", "connection_test")
        .when(document["icao24"].isNull(), "no_aircraft")
        .otherwise(ACCEPTED)
    )
    parsed = messages.select(
        "*", parse_json_object(decode_utf8(F.col("payload")), schema).alias("document")
    )
    return parsed.select(
        *messages.columns,
        route.alias("route"),
        *(f"document.{name}" for name in fields),
    )


def add_ingestion_metadata(states: DataFrame) -> DataFrame:
    """Add `event_id`, plus the ingestion timestamp, date and hour derived from `broker_time`."""
    arrival_time = F.unix_seconds("broker_time")
    return states.withColumns(
        {
            "event_id": event_id(states),
            "ingestion_timestamp": arrival_time,
            "ingestion_date": utc_date(arrival_time).cast("string"),
            "ingestion_hour": utc_hour(arrival_time),
        }
    )
