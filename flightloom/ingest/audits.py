"""Audits for issues that permissive ingestion would otherwise hide: failed polls, schema drift, lost messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from flightloom.functions.clock import HOUR, floor_to, utc_date
from flightloom.functions.json_text import (
    STRING_MARKER,
    json_type,
    mark_strings,
    parse_json_object,
    decode_utf8,
)
from flightloom.ingest.snapshots import parse_snapshots
from flightloom.operators.sequences import adjacent_pairs
from flightloom.schemas import STATE, STRING

# Rows for each poller or topic partition are sorted in blocks, so a skewed key is spread across tasks.
POLL_BLOCK_SECONDS = 2 * HOUR
OFFSET_BLOCK_BITS = 14


def audit_snapshots(
    snapshots: DataFrame, keep: Sequence[str] = ("snapshot_id",)
) -> DataFrame:
    """Return each poll's outcome, its valid, skipped, short and long state counts, and its distinct aircraft count."""
    num_fields = len(STATE)
    arrays = {
        "state_count": F.col("lists"),
        "skipped_count": F.filter(
            "states", lambda values: values.isNull() | (F.size(values) == 0)
        ),
        "short_count": F.filter("lists", lambda values: F.size(values) < num_fields),
        "long_count": F.filter("lists", lambda values: F.size(values) > num_fields),
        "unique_aircraft": F.array_compact(
            F.array_distinct(F.transform("lists", lambda values: values[0]))
        ),
    }
    counts = (
        F.coalesce(F.array_size(items), F.lit(0)).cast("long").alias(name)
        for name, items in arrays.items()
    )
    return (
        parse_snapshots(snapshots)
        .withColumn("lists", F.filter("states", lambda values: F.size(values) > 0))
        .select(*keep, "outcome", *counts)
    )


def compare_snapshots(snapshots: DataFrame) -> DataFrame:
    """Count the aircraft added, removed and retained in each valid snapshot since the poller's previous one.

    `stale` counts aircraft whose last contact time is unchanged. Each snapshot is reduced to an
    array of aircraft before the shuffle, and consecutive arrays are compared within a single row.
    """
    sorted_sightings = F.col("sightings")
    sightings = F.transform(
        F.filter("states", lambda values: F.get(values, 0).isNotNull()),
        lambda values: F.struct(
            values[0].alias("icao24"),
            F.get(values, 4).try_cast("long").alias("contact"),
        ),
    )
    latest = F.filter(
        sorted_sightings,
        lambda x, i: ~x.icao24.eqNullSafe(F.get(sorted_sightings, i + 1).icao24),
    )
    fleets = (
        parse_snapshots(snapshots)
        .filter(F.col("outcome") == "ok")
        .withColumn("sightings", F.sort_array(sightings))
        .select("poller_id", "fetched_at", "snapshot_id", latest.alias("fleet"))
    )
    block = floor_to(F.unix_seconds("fetched_at"), POLL_BLOCK_SECONDS)
    pairs = adjacent_pairs(fleets, ["poller_id"], ["fetched_at", "snapshot_id"], block)
    current = F.col("fleet")
    previous = F.col("previous.fleet")
    retained_count = F.col("kept")
    unchanged = F.array_compact(
        F.array_intersect(_contact_keys(current), _contact_keys(previous))
    )
    return pairs.withColumn(
        "kept", F.size(F.array_intersect(current.icao24, previous.icao24)).cast("long")
    ).select(
        "snapshot_id",
        "poller_id",
        F.col("previous.snapshot_id").alias("previous_snapshot_id"),
        (F.size(current) - retained_count).alias("appeared"),
        (F.size(previous) - retained_count).alias("vanished"),
        "kept",
        F.size(unchanged).cast("long").alias("stale"),
    )


def _contact_keys(fleet: Column) -> Column:
    """Build (contact, icao24) string keys, null if contact is null. Spark intersects string arrays by hashing."""
    return F.transform(
        fleet,
        lambda sighting: F.concat(
            sighting.contact.cast("string"), F.lit(" "), sighting.icao24
        ),
    )


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """Count messages by day, top-level key and JSON type; absent state fields are reported as `missing`.

    Messages are pre-aggregated by schema, so only the few distinct schemas are exploded.
    """
    document = parse_json_object(
        mark_strings(decode_utf8(F.col("payload"))), MapType(STRING, STRING)
    )
    schema_counts = (
        messages.select(
            utc_date(F.unix_seconds("broker_time")).alias("message_date"),
            document.alias("keys"),
        )
        .filter(F.col("keys").isNotNull())
        .groupBy(
            "message_date",
            F.reverse(F.map_keys("keys")).alias("names"),
            F.reverse(F.transform(F.map_values("keys"), json_type)).alias("types"),
        )
        .agg(F.count("*").alias("messages"))
        .withColumn(
            "names",
            F.transform(
                "names", lambda name: F.substr(name, F.lit(len(STRING_MARKER) + 1))
            ),
        )
    )
    # The arrays are reversed, so a duplicate key resolves to its last value.
    field_index = F.array_position("names", F.col("field_name")).cast("int") - 1
    return (
        schema_counts.withColumn(
            "field_name", F.explode(F.array_union("names", F.lit(STATE.names)))
        )
        .groupBy(
            "message_date",
            "field_name",
            F.coalesce(F.get("types", field_index), F.lit("missing")).alias(
                "json_type"
            ),
            F.col("field_name").isin(STATE.names).alias("declared"),
        )
        .agg(F.sum("messages").alias("message_count"))
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Return the missing offset ranges in each topic partition, with the arrival times before and after each gap."""
    offsets = messages.groupBy("topic_partition", "msg_offset").agg(
        F.min("broker_time").alias("earliest"), F.max("broker_time").alias("latest")
    )
    prev_offset = F.col("previous.msg_offset")
    offset = F.col("msg_offset")
    block = F.shiftright(offset, OFFSET_BLOCK_BITS)
    return adjacent_pairs(
        offsets, ["topic_partition"], ["msg_offset"], block, offset - 1 > prev_offset
    ).select(
        "topic_partition",
        (prev_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - prev_offset - 1).alias("lost_count"),
        F.col("previous.latest").alias("time_before"),
        F.col("earliest").alias("time_after"),
    )
