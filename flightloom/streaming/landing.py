"""Stateless streaming jobs that publish snapshots and ingest, route and preview messages."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.ingest.messages import (
    ACCEPTED,
    CONNECTION_TEST_PAYLOAD,
    classify_messages,
    decode_messages,
    id_columns,
    add_ingestion_metadata,
)
from flightloom.ingest.snapshots import snapshots_to_messages
from flightloom.schemas import FLIGHT, STATE
from flightloom.sources.parquet import stream_files
from flightloom.sources.topics import Topic
from flightloom.streaming.runs import StreamRun, await_all, read_output
from flightloom.workspace import create_scratch_folder

POLL_INTERVAL_SECONDS = 120
PREVIEW_INTERVAL_SECONDS = 5
PREVIEW_ROWS = 10


def start_publishing(
    snapshots: DataFrame, run: StreamRun, topic: Topic
) -> StreamingQuery:
    """Publish one connection test, and then one message for each state of each snapshot.

    The test message is sent through the stream itself, so that it is committed like any other message.
    """
    spark = snapshots.sparkSession
    connection_test_path = f"{run.progress_folder}/connection_tests"
    test_message = spark.range(1, numPartitions=1).select(
        F.current_timestamp().alias("broker_time"),
        F.lit(CONNECTION_TEST_PAYLOAD).cast("binary").alias("payload"),
    )
    test_message.write.mode("append").parquet(connection_test_path)
    test_stream = spark.readStream.schema(test_message.schema).parquet(
        connection_test_path
    )
    return topic.publish_stream(
        test_stream.unionByName(
            snapshots_to_messages(snapshots), allowMissingColumns=True
        ),
        run,
    )


def start_ingest(messages: DataFrame, run: StreamRun, folder: str) -> StreamingQuery:
    """Append the 17 decoded fields of every message, including malformed ones, to a Parquet folder."""
    return run.append(decode_messages(messages.select("payload")), "ingest", folder)


def start_stamped_ingest(
    messages: DataFrame, run: StreamRun, folder: str
) -> StreamingQuery:
    """Append messages with ingestion metadata, partitioned by date for the batch jobs. Skip connection tests."""
    states = classify_messages(messages).filter(F.col("route") != "connection_test")
    return run.append(
        add_ingestion_metadata(states).select(FLIGHT.names),
        "landing",
        folder,
        ["ingestion_date"],
    )


def start_routing(messages: DataFrame, run: StreamRun, root: str) -> StreamingQuery:
    """Append valid states to `root/output=landing`, and other messages to `root/output=quarantine`.

    A quarantined message keeps its raw payload and topic position, and gets a `reason`. A single query
    writes both folders, so each message is parsed once and both outputs are committed together.
    """
    is_accepted = F.col("route") == ACCEPTED
    routed = classify_messages(messages).withColumns(
        {
            "payload": F.when(~is_accepted, F.col("payload")),
            "reason": F.when(~is_accepted, F.col("route")),
            "output": F.when(is_accepted, "landing").otherwise("quarantine"),
        }
    )
    return run.append(routed.drop("route"), "routing", root, partition_by=["output"])


def read_routed(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Return the accepted states and the quarantined messages that `start_routing` has committed."""
    routed = read_output(spark, root)
    return (
        routed.filter(F.col("output") == "landing").select(
            *id_columns(routed), "broker_time", *STATE.names
        ),
        routed.filter(F.col("output") == "quarantine").drop("output", *STATE.names),
    )


def start_fanout(
    messages: DataFrame, run: StreamRun, outputs: Mapping[str, str]
) -> list[StreamingQuery]:
    """Append every decoded message to each of the named folders.

    Only the first query reads the topic; the others stream from its committed output. Each message is
    therefore parsed once, all sinks receive the same messages, and a downstream sink can catch up after
    an outage even if the missed messages have expired from the topic.
    """
    (primary_name, primary_folder), *secondary_outputs = outputs.items()
    states = decode_messages(
        messages.select(*id_columns(messages), "broker_time", "payload")
    )
    primary_query = run.append(states, primary_name, primary_folder)
    if run.drain:
        await_all(primary_query)
    committed = stream_files(messages.sparkSession, primary_folder, states.schema)
    return [
        primary_query,
        *(run.append(committed, name, folder) for name, folder in secondary_outputs),
    ]


def start_preview(messages: DataFrame, run: StreamRun) -> StreamingQuery:
    """Print a few decoded rows, untruncated, every five seconds. Only those rows are collected to the driver."""
    return replace(run, interval_seconds=PREVIEW_INTERVAL_SECONDS).for_each_batch(
        decode_messages(messages.select("payload")),
        "preview",
        lambda batch, _: batch.show(PREVIEW_ROWS, truncate=False),
    )


def start_preview_table(
    messages: DataFrame, run: StreamRun, view: str
) -> StreamingQuery:
    """Write the first few decoded rows to a temporary view so the stream can be inspected with SQL."""
    progress_folder = create_scratch_folder(messages.sparkSession, "preview")
    sample = decode_messages(messages.select("payload")).limit(PREVIEW_ROWS)
    writer = StreamRun(progress_folder, PREVIEW_INTERVAL_SECONDS, run.drain).writer(
        sample, view
    )
    return writer.start(format="memory", queryName=view)
