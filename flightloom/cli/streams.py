"""CLI commands for streaming jobs, which run until stopped or, with `--drain`, until the backlog is processed."""

from argparse import Namespace
from dataclasses import fields
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.cli.options import Commands, option, required
from flightloom.errors import JobError
from flightloom.functions.flight import AnomalyLimits
from flightloom.ingest.messages import arrival_order
from flightloom.schemas import FLIGHT, SNAPSHOT
from flightloom.session import session_settings
from flightloom.sources.parquet import stream_files
from flightloom.sources.responses import stream_responses
from flightloom.sources.topics import open_topic
from flightloom.streaming import aircraft, alerts, landing, monitor, traffic
from flightloom.streaming.event_time import end_of_feed, max_contact_heartbeat
from flightloom.streaming.ordering import run_in_arrival_order
from flightloom.streaming.progress import await_and_log
from flightloom.streaming.runs import ROCKSDB_STATE_STORE_CONF, QueryStarter, StreamRun
from flightloom.warehouse.versions import VersionedFolder

commands = Commands()

PROGRESS_OPTIONS = (
    required("--progress", "folder for the job's checkpoints, outside its output"),
    option(
        "--drain", action="store_true", help="end after working off what has arrived"
    ),
    option(
        "--batch-bytes",
        type=int,
        help="work off a backlog in batches of about this size (default: all at once)",
    ),
)
END_OF_FEED_OPTION = option(
    "--end-of-feed",
    action="store_true",
    help="drain, then close all windows: no more will arrive",
)
TOPIC_OPTIONS = (
    required("--source", "kafka://host:port/topic, or a folder of messages"),
    option(
        "--starting-offsets",
        default="latest",
        help="where a new Kafka consumer starts (default: %(default)s)",
    ),
)
OUTPUT_OPTION = required("--output", "folder that the job writes to")
INTERVAL_OPTION = option(
    "--interval",
    type=int,
    default=0,
    help="seconds between batches (default: no pause)",
)
LIMIT_OPTIONS = [
    option(
        f"--{limit.name.replace('_', '-')}",
        type=float,
        default=limit.default,
        help="limit for anomalies",
    )
    for limit in fields(AnomalyLimits)
]

MESSAGE_JOBS = (
    "route",
    "fanout",
    "dedupe",
    "country-metrics",
    "country-summary",
    "anomalies",
    "outliers",
    "nulls",
)
ORDERED_MESSAGE_JOBS = ("dedupe", "country-metrics", "nulls")
STATE_JOBS = {
    "sliding-traffic": traffic.start_sliding_traffic,
    "sessions": aircraft.start_contact_sessions,
    "position-jumps": alerts.start_position_jumps,
    "movements": alerts.start_movements,
    "signal-loss": alerts.start_signal_loss,
    "emergencies": alerts.start_emergency_landings,
}


@commands.add(
    "publish-snapshots",
    required("--source", "location that the pollers store their responses in"),
    option(
        "--json",
        action="store_true",
        help="the source holds one JSON file per response, not Parquet files",
    ),
    required("--target", "kafka://host:port/topic, or a folder standing in for it"),
    option(
        "--interval",
        type=int,
        default=landing.POLL_INTERVAL_SECONDS,
        help="seconds (default: %(default)s)",
    ),
    *PROGRESS_OPTIONS,
)
def publish_snapshots(spark: SparkSession, options: Namespace) -> None:
    """Publish polled snapshots as one message per flight state."""
    if options.json:
        snapshots = stream_responses(spark, options.source, options.batch_bytes)
    else:
        snapshots = stream_files(spark, options.source, SNAPSHOT, options.batch_bytes)
    _run_job(
        partial(landing.start_publishing, topic=open_topic(options.target)),
        snapshots,
        options,
    )


@commands.add(
    "ingest",
    *TOPIC_OPTIONS,
    OUTPUT_OPTION,
    INTERVAL_OPTION,
    *PROGRESS_OPTIONS,
    option(
        "--stamp",
        action="store_true",
        help="add event ids and arrival times, as the batch jobs need them",
    ),
    option(
        "--debug", action="store_true", help="also print a few rows every five seconds"
    ),
)
def ingest(spark: SparkSession, options: Namespace) -> None:
    """Decode the message stream and append it to Parquet with exactly-once semantics."""
    start_ingest = (
        landing.start_stamped_ingest if options.stamp else landing.start_ingest
    )

    def start(messages: DataFrame, run: StreamRun) -> list[StreamingQuery]:
        ingest_query = start_ingest(messages, run, options.output)
        return (
            [ingest_query, landing.start_preview(messages, run)]
            if options.debug
            else [ingest_query]
        )

    _run_job(start, _read_message_stream(spark, options), options)


@commands.add(
    "watch-messages",
    option("job", choices=MESSAGE_JOBS),
    *TOPIC_OPTIONS,
    OUTPUT_OPTION,
    INTERVAL_OPTION,
    *PROGRESS_OPTIONS,
    END_OF_FEED_OPTION,
    option("--model", help="saved model for the job outliers"),
    *LIMIT_OPTIONS,
)
def watch_messages(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on the message topic. Jobs with two outputs write them to subdirectories."""
    if options.job == "outliers" and not options.model:
        raise JobError("The job outliers needs --model")
    output_dir = options.output
    limits = AnomalyLimits(
        **{limit.name: getattr(options, limit.name) for limit in fields(AnomalyLimits)}
    )
    jobs = {
        "route": partial(landing.start_routing, root=output_dir),
        "fanout": partial(
            landing.start_fanout,
            outputs={name: f"{output_dir}/{name}" for name in ("archive", "live")},
        ),
        "dedupe": partial(
            aircraft.start_deduplication,
            folder=f"{output_dir}/kept",
            set_aside=f"{output_dir}/set_aside",
        ),
        "country-metrics": partial(traffic.start_country_metrics, folder=output_dir),
        "country-summary": partial(
            traffic.start_live_country_summary,
            summary=traffic.open_live_summary_table(spark, output_dir),
        ),
        "anomalies": partial(
            alerts.start_anomaly_alerts, folder=output_dir, limits=limits
        ),
        "outliers": partial(
            alerts.start_outlier_scores, folder=output_dir, model=options.model
        ),
        "nulls": partial(
            monitor.start_null_monitor,
            counts=VersionedFolder(spark, f"{output_dir}/counts"),
            alerts_folder=f"{output_dir}/alerts",
        ),
    }
    if options.job in ORDERED_MESSAGE_JOBS:
        messages = open_topic(options.source, options.starting_offsets).read_stream(
            spark
        )
        heartbeat = (
            None
            if options.job == "nulls"
            else end_of_feed(F.unix_seconds("broker_time"))
        )
        _run_ordered_job(
            jobs[options.job], messages, arrival_order(messages), heartbeat, options
        )
    else:
        _run_job(jobs[options.job], _read_message_stream(spark, options), options)


@commands.add(
    "watch-states",
    option("job", choices=[*STATE_JOBS, "latest"]),
    required("--source", "folder that stamped states land in"),
    OUTPUT_OPTION,
    INTERVAL_OPTION,
    *PROGRESS_OPTIONS,
    END_OF_FEED_OPTION,
)
def watch_states(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job on flight states as they arrive in the landing directory."""
    if options.job == "latest":
        start = partial(
            aircraft.start_latest_state, table=VersionedFolder(spark, options.output)
        )
        _run_job(
            start,
            stream_files(spark, options.source, FLIGHT, options.batch_bytes),
            options,
        )
    else:
        start = partial(STATE_JOBS[options.job], folder=options.output)
        arrival_col = F.col("ingestion_timestamp")
        heartbeat = (
            max_contact_heartbeat()
            if options.job == "signal-loss"
            else end_of_feed(arrival_col)
        )
        _run_ordered_job(
            start,
            stream_files(spark, options.source, FLIGHT),
            arrival_col,
            heartbeat,
            options,
        )


def _read_message_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return open_topic(options.source, options.starting_offsets).read_stream(
        spark, options.batch_bytes
    )


def _build_stream_run(options: Namespace) -> StreamRun:
    return StreamRun(
        options.progress,
        options.interval,
        options.drain or getattr(options, "end_of_feed", False),
    )


def _run_job(start: QueryStarter, stream: DataFrame, options: Namespace) -> None:
    with session_settings(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
        queries = start(stream, _build_stream_run(options))
    await_and_log(queries)


def _run_ordered_job(
    start: QueryStarter,
    stream: DataFrame,
    arrival_col: Column,
    heartbeat: Column | None,
    options: Namespace,
) -> None:
    final_heartbeat = heartbeat if options.end_of_feed else None
    with session_settings(stream.sparkSession, ROCKSDB_STATE_STORE_CONF):
        run_in_arrival_order(
            stream,
            arrival_col,
            start,
            _build_stream_run(options),
            options.batch_bytes,
            final_heartbeat,
        )
