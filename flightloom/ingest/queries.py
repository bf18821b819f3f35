"""Ingestion jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.ingest.audits import (
    audit_snapshots,
    compare_snapshots,
    detect_schema_drift,
    find_offset_gaps,
)
from flightloom.ingest.history import land_messages, republish_states
from flightloom.ingest.topic_usage import daily_resends, hourly_topic_load
from flightloom.schemas import BINARY, STRING, record
from flightloom.sources.inputs import (
    input_path,
    read_messages,
    read_snapshots,
    read_states,
)
from flightloom.sources.parquet import read_with_schema
from flightloom.sources.topics import FolderTopic
from flightloom.workspace import create_scratch_folder


def enrich_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every archived message as a state with an event id and arrival time."""
    return land_messages(
        read_messages(spark, data_dir), create_scratch_folder(spark, "landed")
    )


def replay_states_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every landed event and return the messages with each payload's key and null counts."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    republish_states(read_states(spark, data_dir), topic)
    return (
        spark.read.schema(record(event_id=STRING, payload=BINARY))
        .parquet(topic.path)
        .withColumn("payload", F.col("payload").cast("string"))
        .withColumn(
            "values", F.map_values(F.from_json("payload", "map<string,string>"))
        )
        .select(
            "event_id",
            "payload",
            F.size("values").alias("key_count"),
            F.size(F.filter("values", F.isnull)).alias("null_count"),
        )
    )


def read_with_named_schema(
    spark: SparkSession, data_dir: str, schema_name: str = "flight"
) -> DataFrame:
    """Read landed states and late-arriving data, whose schemas differ, as one dataset."""
    paths = [input_path(data_dir, name) for name in ("flight_states", "staged_flights")]
    return read_with_schema(spark, paths, schema_name)


def snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the outcome and state counts of each poll."""
    return audit_snapshots(read_snapshots(spark, data_dir))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report aircraft changes between each poller's consecutive snapshots."""
    return compare_snapshots(read_snapshots(spark, data_dir))


def message_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report new keys, missing keys and type mismatches in each day's messages."""
    return detect_schema_drift(read_messages(spark, data_dir))


def offset_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the offset ranges missing from the message archive."""
    return find_offset_gaps(read_messages(spark, data_dir))


def topic_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each topic partition's hourly traffic and whether a week of it fits the broker's size limit."""
    return hourly_topic_load(read_messages(spark, data_dir))


def resent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily volume of byte-identical duplicate messages."""
    return daily_resends(read_messages(spark, data_dir))
