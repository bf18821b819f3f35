"""Run the streaming jobs to completion by replaying the tables in a data folder."""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.functions.clock import HOUR, floor_to
from flightloom.ingest.messages import ACCEPTED, arrival_order, decode_messages
from flightloom.learning.outliers import train_outlier_model
from flightloom.schemas import FLIGHT, MESSAGE, SNAPSHOT
from flightloom.sources.inputs import input_path, read_messages, read_states
from flightloom.sources.topics import FolderTopic
from flightloom.streaming import aircraft, alerts, landing, monitor, traffic
from flightloom.streaming.event_time import end_of_feed, max_contact_heartbeat
from flightloom.streaming.progress import count_late_rows
from flightloom.streaming.replay import FileReplay, OrderedReplay, Replay
from flightloom.streaming.runs import read_output
from flightloom.warehouse.versions import VersionedFolder
from flightloom.workspace import create_scratch_folder

log = logging.getLogger(__name__)


def snapshots_to_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the states of all polled snapshots, and return the messages as a consumer decodes them."""
    topic = FolderTopic(create_scratch_folder(spark, "topic"))
    replay = FileReplay(spark, input_path(data_dir, "api_snapshots"), SNAPSHOT)
    replay.play(partial(landing.start_publishing, topic=topic))
    published = topic.read(spark).filter(F.col("snapshot_id").isNotNull())
    return decode_messages(published.select("snapshot_id", "state_index", "payload"))


def stream_ingest_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and ingest every message exactly once, and return the output."""
    return _replay_and_read_output(
        landing.start_ingest, _build_message_replay(spark, data_dir)
    )


def route_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's route: accepted, or the reason it was quarantined."""
    root = create_scratch_folder(spark, "routed")
    _build_message_replay(spark, data_dir).play(
        partial(landing.start_routing, root=root)
    )
    accepted, quarantined = landing.read_routed(spark, root)
    accepted_routes = accepted.select(
        "message_id", F.lit(ACCEPTED).alias("route"), "icao24"
    )
    quarantined_routes = quarantined.select(
        "message_id",
        F.col("reason").alias("route"),
        F.coalesce(F.length("payload"), F.lit(0)).cast("long").alias("kept_bytes"),
    )
    return accepted_routes.unionByName(quarantined_routes, allowMissingColumns=True)


def stream_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly totals for two sinks of one stream, where the `live` sink starts late and has to catch up."""
    outputs = {name: create_scratch_folder(spark, name) for name in ("archive", "live")}
    replay = _build_message_replay(spark, data_dir)
    replay.play_next(
        partial(landing.start_fanout, outputs={"archive": outputs["archive"]})
    )
    replay.play(partial(landing.start_fanout, outputs=outputs))
    sink_dfs = (
        read_output(spark, folder).withColumn("sink", F.lit(name))
        for name, folder in outputs.items()
    )
    hour = F.timestamp_seconds(floor_to(F.unix_seconds("broker_time"), HOUR))
    return (
        reduce(DataFrame.unionByName, sink_dfs)
        .groupBy("sink", hour.alias("hour_start"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("message_id").alias("message_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
        )
    )


def stream_country_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-country metrics over five-minute windows of on-time messages."""
    folder = create_scratch_folder(spark, "country_metrics")
    replay = _build_ordered_message_replay(spark, data_dir)
    queries = replay.play(partial(traffic.start_country_metrics, folder=folder))
    log.info(
        "%d messages were set aside as late, early or without a time",
        count_late_rows(queries),
    )
    return read_output(spark, folder)


def stream_sliding_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count airborne aircraft per country over a fifteen-minute window that slides every five minutes."""
    return _replay_and_read_output(
        traffic.start_sliding_traffic,
        _build_state_replay(spark, data_dir, "origin_country", "on_ground"),
    )


def stream_approx_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live daily country summary after processing all messages."""
    summary = traffic.open_live_summary_table(
        spark, create_scratch_folder(spark, "summary")
    )
    _build_message_replay(spark, data_dir).play(
        partial(traffic.start_live_country_summary, summary=summary)
    )
    return summary.read(traffic.LIVE_COUNTRY_SUMMARY)


def stream_dedupe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate states, keeping the first on-time message for each aircraft signal."""
    start = partial(
        aircraft.start_deduplication,
        set_aside=create_scratch_folder(spark, "set_aside"),
    )
    return _replay_and_read_output(
        start, _build_ordered_message_replay(spark, data_dir)
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's latest report from the live map table after processing all states."""
    table = VersionedFolder(spark, create_scratch_folder(spark, "latest_state"))
    replay = FileReplay(spark, input_path(data_dir, "flight_states"), FLIGHT)
    replay.play(partial(aircraft.start_latest_state, table=table))
    return table.read(FLIGHT)


def stream_contact_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each aircraft's sessions of continuous contact."""
    return _replay_and_read_output(
        aircraft.start_contact_sessions,
        _build_state_replay(spark, data_dir, "on_ground", "baro_altitude"),
    )


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one anomaly row for each limit that a message violates."""
    return _replay_and_read_output(
        alerts.start_anomaly_alerts, _build_message_replay(spark, data_dir)
    )


def stream_outlier_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an outlier model on the ingested states, and score each airborne message with it."""
    model_path = f"{create_scratch_folder(spark, 'outliers')}/model"
    train_outlier_model(read_states(spark, data_dir), model_path)
    return _replay_and_read_output(
        partial(alerts.start_outlier_scores, model=model_path),
        _build_message_replay(spark, data_dir),
    )


def stream_position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for consecutive aircraft positions that imply an impossible speed."""
    replay = _build_state_replay(spark, data_dir, "event_id", "latitude", "longitude")
    return _replay_and_read_output(alerts.start_position_jumps, replay)


def stream_takeoffs_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all takeoffs and landings."""
    replay = _build_state_replay(
        spark, data_dir, "event_id", "on_ground", "callsign", "latitude", "longitude"
    )
    return _replay_and_read_output(alerts.start_movements, replay)


def stream_signal_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return signal loss alerts for airborne aircraft.

    The watermark advances only to the latest contact, so the end of the input does not trigger false alerts.
    """
    columns = (
        "event_id",
        "on_ground",
        "callsign",
        "latitude",
        "longitude",
        "baro_altitude",
    )
    replay = _build_state_replay(
        spark, data_dir, *columns, final_heartbeat=max_contact_heartbeat()
    )
    return _replay_and_read_output(alerts.start_signal_loss, replay)


def stream_emergency_landings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each emergency report with the time until the aircraft's next ground contact."""
    replay = _build_state_replay(
        spark, data_dir, "event_id", "on_ground", "callsign", "squawk"
    )
    return _replay_and_read_output(alerts.start_emergency_landings, replay)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily null counts for the message stream, with the messages that breached the thresholds."""
    counts = VersionedFolder(spark, create_scratch_folder(spark, "nulls"))
    alerts_folder = create_scratch_folder(spark, "alerts")
    start = partial(
        monitor.start_null_monitor, counts=counts, alerts_folder=alerts_folder
    )
    _build_ordered_message_replay(spark, data_dir, close_windows=False).play(start)
    return monitor.null_monitor_report(counts).drop("breach_event_id")


def _build_message_replay(spark: SparkSession, data_dir: str) -> Replay:
    return FileReplay(spark, input_path(data_dir, "flight_messages"), MESSAGE)


def _build_ordered_message_replay(
    spark: SparkSession, data_dir: str, close_windows: bool = True
) -> Replay:
    messages = read_messages(spark, data_dir)
    final_heartbeat = end_of_feed(F.unix_seconds("broker_time"))
    return OrderedReplay(
        messages, arrival_order(messages), final_heartbeat if close_windows else None
    )


def _build_state_replay(
    spark: SparkSession,
    data_dir: str,
    *columns: str,
    final_heartbeat: Column | None = None,
) -> Replay:
    """Build a replay of ingested states' `icao24`, timestamps and `columns`. By default it closes all windows."""
    arrival = F.col("ingestion_timestamp")
    states = read_states(spark, data_dir).select(
        "icao24", "last_contact", arrival, *columns
    )
    return OrderedReplay(
        states,
        arrival,
        end_of_feed(arrival) if final_heartbeat is None else final_heartbeat,
    )


def _replay_and_read_output(start: Callable, replay: Replay) -> DataFrame:
    """Run the full replay through a job that appends to a `folder`, and return its output."""
    folder = create_scratch_folder(replay.spark, "stream")
    replay.play(partial(start, folder=folder))
    return read_output(replay.spark, folder)
