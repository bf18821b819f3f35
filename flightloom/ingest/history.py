"""Batch conversions between archived messages and landed states."""

from pyspark.sql import DataFrame

from flightloom.functions.clock import ingestion_day
from flightloom.ingest.messages import (
    decode_messages,
    add_ingestion_metadata,
    state_payload,
)
from flightloom.operators.dedupe import distinct_events
from flightloom.operators.frames import filter_by_days
from flightloom.schemas import FLIGHT, STATE
from flightloom.sources.files import Location
from flightloom.sources.topics import Topic

PARTITION_COLUMNS = ("ingestion_date", "ingestion_hour")


def land_messages(messages: DataFrame, folder: str) -> DataFrame:
    """Write messages as states partitioned by ingestion date and hour, and return all states in the folder.

    Only events not already stored are appended, so reruns are idempotent and archives may overlap.
    The rebalance hint limits small files and splits any hourly partition that is too large for one task.
    """
    spark = messages.sparkSession
    states = add_ingestion_metadata(decode_messages(messages)).select(
        "message_id", *FLIGHT.names
    )
    reader = spark.read.schema(states.schema)
    new_df = states
    if Location(spark, folder).any_name():
        days = [
            day
            for (day,) in add_ingestion_metadata(messages)
            .select(ingestion_day())
            .dropna()
            .distinct()
            .collect()
        ]
        new_df = states.join(
            filter_by_days(reader.parquet(folder), days), "event_id", "left_anti"
        ).select(states.columns)
    new_df.hint("rebalance", *PARTITION_COLUMNS).write.parquet(
        folder, mode="append", partitionBy=list(PARTITION_COLUMNS)
    )
    return reader.parquet(folder)


def republish_states(states: DataFrame, topic: Topic) -> None:
    """Publish each landed event once, for consumers that need history beyond the topic's retention."""
    topic.publish(
        distinct_events(states, *STATE.names).select(
            "event_id", state_payload().alias("payload")
        )
    )
