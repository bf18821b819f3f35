"""Tests for streaming-specific behavior: micro-batch boundaries, crash recovery and state eviction.

All messages in this module, including the corrupted ones, are synthetic test data.
"""

import json
import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.definitions import load_sql_definition
from flightloom.errors import OutOfOrderError
from flightloom.functions.clock import DAY
from flightloom.functions.flight import AnomalyLimits
from flightloom.schemas import FLIGHT, MESSAGE, SNAPSHOT, STATE
from flightloom.sources.inputs import read_messages, read_states
from flightloom.sources.parquet import stream_files
from flightloom.sources.topics import FOLDER_RECORD, FolderTopic
from flightloom.streaming import aircraft, alerts, landing, monitor, queries, traffic
from flightloom.streaming.event_time import WATERMARK_DELAY, is_on_time_aircraft
from flightloom.streaming.progress import await_and_log, batch_report, count_late_rows
from flightloom.streaming.replay import FileReplay, OrderedReplay
from flightloom.streaming.runs import StreamRun, await_all, read_output
from flightloom.warehouse.versions import VersionedFolder
from tests.support import (
    MIDNIGHT,
    assert_matches_sql,
    assert_rows,
    data_file_mtimes,
    make_df,
    run_sql,
    make_state,
    tuples,
    utc,
)


class ManualFeed:
    """File-based test source that runs the streaming job after each batch of records is added."""

    def __init__(self, spark, folder: Path, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.output = str(folder / "output")
        (folder / "feed").mkdir()

    def deliver(self, start, *records: dict) -> list:
        if records:
            make_df(self.spark, records, self.schema).write.parquet(
                str(self.folder / "feed"), "append"
            )
        stream = self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "feed")
        )
        return await_all(
            start(stream, StreamRun(str(self.folder / "progress"), drain=True))
        )

    def lose_last_commit(self) -> None:
        """Simulate a crash after a batch writes its output but before it commits to the checkpoint."""
        for commits_dir in self.folder.glob("progress/*/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def read(self):
        return read_output(self.spark, self.output)


@pytest.fixture
def states(spark, tmp_path) -> ManualFeed:
    return ManualFeed(spark, tmp_path, FLIGHT)


@pytest.fixture
def messages(spark, tmp_path) -> ManualFeed:
    return ManualFeed(spark, tmp_path, MESSAGE)


def message(message_id: int, second: int = 0, delay: int = 0, **fields) -> dict:
    values = make_state(second, **fields)
    payload = json.dumps({name: values.get(name) for name in STATE.names}).encode()
    return {
        "message_id": message_id,
        "broker_time": utc(MIDNIGHT + second + delay),
        "payload": payload,
    }


def state_rows(finished_queries: list) -> int:
    return batch_report(finished_queries[-1].lastProgress).state_rows


@pytest.mark.parametrize(
    ("start", "definition"),
    [
        (traffic.start_sliding_traffic, "sliding_traffic"),
        (aircraft.start_contact_sessions, "contact_sessions"),
        (alerts.start_position_jumps, "position_jumps"),
        (alerts.start_movements, "takeoffs_and_landings"),
        (alerts.start_emergency_landings, "emergency_outcomes"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_output_is_independent_of_batching_and_state_is_evicted(
    spark, awkward_dir, tmp_path, start, definition
):
    replay = make_equal_batch_replay(
        read_states(spark, awkward_dir), F.max("ingestion_timestamp") + DAY
    )
    finished_queries = replay.play(partial(start, folder=str(tmp_path)))
    assert_matches_sql(
        read_output(spark, str(tmp_path)), load_sql_definition(definition), awkward_dir
    )
    assert state_rows(finished_queries) == 0


def test_signal_loss_is_independent_of_batching(spark, awkward_dir, tmp_path):
    max_event_time = F.max(F.when(is_on_time_aircraft(), F.col("last_contact")))
    replay = make_equal_batch_replay(
        read_states(spark, awkward_dir), max_event_time + WATERMARK_DELAY
    )
    replay.play(partial(alerts.start_signal_loss, folder=str(tmp_path)))
    assert_matches_sql(
        read_output(spark, str(tmp_path)),
        load_sql_definition("signal_losses"),
        awkward_dir,
    )


def make_equal_batch_replay(source_df, final_heartbeat) -> OrderedReplay:
    """Build a replay of seven equal-sized batches, so batch boundaries fall in high-traffic periods."""
    return OrderedReplay(
        source_df, F.col("ingestion_timestamp"), final_heartbeat, instalments=7
    )


def test_window_stays_open_until_allowed_lateness_expires(messages):
    start = partial(traffic.start_country_metrics, folder=messages.output)
    finished_queries = messages.deliver(
        start, message(1, 0), message(2, 899), message(3, DAY, delay=899 - DAY)
    )
    assert messages.read().isEmpty()
    finished_queries += messages.deliver(
        start, message(4, 299, delay=600), message(5, 299, delay=601), message(6, 901)
    )
    assert_rows(
        messages.read().select("window_start", "flight_count"), [(utc(MIDNIGHT), 2)]
    )
    assert count_late_rows(finished_queries) == 2 and state_rows(finished_queries) == 2


def test_deduplicates_across_restarts(spark, messages, tmp_path):
    start = partial(
        aircraft.start_deduplication,
        folder=messages.output,
        set_aside=f"{tmp_path}/aside",
    )
    messages.deliver(
        start,
        message(9, 0, delay=1),
        message(8, 0, delay=1),
        message(1, 0, delay=2),
        message(2, 600),
    )
    messages.deliver(
        start,
        message(3, 0, delay=600),
        message(4, 0, delay=601),
        message(5, 700, icao24=None),
    )
    messages.deliver(start, message(6, 5000))
    assert_rows(messages.read().select("message_id"), [(8,), (2,)])
    assert_rows(
        read_output(spark, f"{tmp_path}/aside").select("message_id"), [(4,), (5,)]
    )


def test_signal_loss_alert_fires_on_timeout(states):
    start = partial(alerts.start_signal_loss, folder=states.output)
    states.deliver(start, make_state(0), make_state(1200, icao24="other"))
    assert states.read().isEmpty()
    finished_queries = states.deliver(start, make_state(1202, icao24="other"))
    assert_rows(
        states.read().select("icao24", "alert_at"), [("abc123", utc(MIDNIGHT + 600))]
    )
    assert state_rows(finished_queries) == 1


def test_non_emergency_traffic_resolves_pending_emergencies(states):
    start = partial(alerts.start_emergency_landings, folder=states.output)
    states.deliver(
        start, make_state(898, squawk="7700"), make_state(899, squawk="7700")
    )
    states.deliver(start, make_state(8099, on_ground=True))
    states.deliver(start, make_state(9000, icao24="other"))
    outcomes_df = states.read().select("last_contact", "seconds_to_ground")
    assert_rows(outcomes_df, [(MIDNIGHT + 898, None), (MIDNIGHT + 899, 7200)])


def test_routing_is_idempotent_on_batch_retry(spark, messages):
    start = partial(landing.start_routing, root=messages.output)
    messages.deliver(
        start, message(1), message(2) | {"payload": b"\xff", "msg_offset": 77}
    )
    messages.lose_last_commit()
    messages.deliver(start)
    messages.deliver(start, message(3))
    valid_df, quarantined_df = landing.read_routed(spark, messages.output)
    assert_rows(valid_df.select("message_id"), [(1,), (3,)])
    assert_rows(
        quarantined_df.select("msg_offset", "payload", "reason"),
        [(77, b"\xff", "malformed")],
    )
    assert set(STATE.names) < set(valid_df.columns)


def test_out_of_order_source_fails_job(messages):
    start = partial(traffic.start_country_metrics, folder=messages.output)
    messages.deliver(start, message(1, DAY))
    with pytest.raises(
        OutOfOrderError, match="rows=2, set_aside=1, behind_watermark=1"
    ):
        await_and_log(messages.deliver(start, message(2, 0), message(3, 0, delay=DAY)))


def test_emergency_is_emitted_and_evicted_once_resolved(states):
    start = partial(alerts.start_emergency_landings, folder=states.output)

    def collect_outcomes_at(second: int, *records: dict) -> tuple[list, list]:
        finished_queries = states.deliver(
            start, *records, make_state(second, icao24="other")
        )
        return (
            sorted(tuples(states.read().select("icao24", "seconds_to_ground"))),
            finished_queries,
        )

    emergencies = [
        make_state(0, squawk="7700"),
        make_state(0, icao24="lost", squawk="7600"),
    ]
    assert (
        collect_outcomes_at(
            660, *emergencies, *emergencies, make_state(61, on_ground=True)
        )[0]
        == []
    )
    assert collect_outcomes_at(661, make_state(60, delay=600, on_ground=True))[0] == [
        ("abc123", 60)
    ]
    assert collect_outcomes_at(7800)[0] == [("abc123", 60)]
    outcomes, finished_queries = collect_outcomes_at(7801)
    assert (
        outcomes == [("abc123", 60), ("lost", None)]
        and state_rows(finished_queries) == 0
    )


def test_live_summary_rewrites_only_changed_partitions(spark, messages):
    summary = traffic.open_live_summary_table(spark, messages.output)
    start = partial(traffic.start_live_country_summary, summary=summary)
    messages.deliver(
        start, message(1), message(2, DAY), message(3, DAY, origin_country=None)
    )
    mtimes_before = data_file_mtimes(Path(messages.output))
    messages.deliver(start, message(4, DAY, origin_country=None))
    assert all(
        "2024-03-07" in path
        for path in data_file_mtimes(Path(messages.output)).keys()
        - mtimes_before.keys()
    )
    totals_df = summary.read(traffic.LIVE_COUNTRY_SUMMARY).select(
        "origin_country", F.day("flight_date"), "total_flights"
    )
    assert_rows(totals_df, [("Testland", 6, 1), ("Testland", 7, 1), (None, 7, 2)])


def test_breach_alert_reports_event_id_when_topic_has_no_message_ids(spark, tmp_path):
    topic = ManualFeed(spark, tmp_path, FOLDER_RECORD)
    counts = VersionedFolder(spark, f"{tmp_path}/counts")
    start = partial(
        monitor.start_null_monitor,
        counts=counts,
        alerts_folder=topic.output,
        limits={"icao24": 1},
    )
    topic.deliver(
        start,
        *(
            message(None, icao24=None) | {"snapshot_id": 5, "state_index": n}
            for n in (2, 0, 1)
        ),
    )
    assert_rows(
        spark.read.parquet(topic.output).select("breach_event_id"),
        [(f"{5:016x}-{1:016x}",)],
    )


def test_replay_batches_are_balanced_despite_skew_and_outliers(spark, tmp_path):
    records = [make_state(second // 200 * second) for second in range(400)] + [
        make_state(10_000 * DAY)
    ]
    make_df(spark, records).write.parquet(f"{tmp_path}/recording")
    replay = OrderedReplay(
        spark.read.parquet(f"{tmp_path}/recording"),
        F.col("ingestion_timestamp"),
        instalments=8,
    )
    sizes = []
    finished_queries = replay.play(
        lambda stream, run: run.for_each_batch(
            stream, "sizes", lambda df, _: sizes.append(df.count())
        )
    )
    assert (
        len(finished_queries) == 2
        and len(sizes) == 8
        and sum(sizes) == 401
        and max(sizes) <= 55
    )


def test_live_summary_is_idempotent_on_batch_retry(spark, messages):
    summary = traffic.open_live_summary_table(spark, messages.output)
    start = partial(traffic.start_live_country_summary, summary=summary)
    messages.deliver(start, message(1), message(2, icao24=""))
    messages.lose_last_commit()
    messages.deliver(start)
    messages.deliver(start, message(3, icao24=None))
    assert_rows(
        summary.read(traffic.LIVE_COUNTRY_SUMMARY).select(
            "approx_aircraft", "total_flights"
        ),
        [(2, 3)],
    )


def test_latest_state_is_unaffected_by_late_rows_and_batch_retries(spark, states):
    table = VersionedFolder(spark, states.output, keep=2)
    start = partial(aircraft.start_latest_state, table=table)
    states.deliver(start, make_state(100, callsign="NEW"))
    assert_rows(table.read(FLIGHT).select("callsign"), [("NEW",)])
    states.deliver(start, make_state(50, delay=DAY, callsign="OLD"))
    states.lose_last_commit()
    states.deliver(start)
    states.deliver(
        start,
        make_state(DAY, delay=-5, callsign="AHEAD"),
        make_state(0, icao24="other", callsign=None),
    )
    assert_rows(table.read(FLIGHT).select("callsign"), [("NEW",), (None,)])
    assert len(list(Path(states.output).iterdir())) == 2


def test_null_monitor_alerts_once_in_breaching_batch(spark, messages, tmp_path):
    counts = VersionedFolder(spark, messages.output)
    folder = f"{tmp_path}/alerts"
    start = partial(
        monitor.start_null_monitor,
        counts=counts,
        alerts_folder=folder,
        limits={"icao24": 2},
    )
    messages.deliver(start, message(1, 1, icao24=None), message(2, 2, icao24=None))
    messages.deliver(
        start, message(3, 3), message(5, 4, icao24=None), message(4, 5, icao24=None)
    )
    messages.lose_last_commit()
    messages.deliver(start)
    messages.deliver(start, message(6, 6, icao24=None))
    assert_rows(
        spark.read.parquet(folder).select("batch_id", "breach_message_id"), [(1, 5)]
    )
    report_df = monitor.null_monitor_report(counts)
    assert_rows(
        report_df.select("total_rows", "null_count", "breach_message_id"), [(6, 5, 5)]
    )


def test_anomaly_alerts_use_custom_limits_and_tolerate_timestamp_overflow(messages):
    start = partial(
        alerts.start_anomaly_alerts,
        folder=messages.output,
        limits=AnomalyLimits(max_speed=160, max_altitude=0),
    )
    messages.deliver(start, message(1, last_contact=2**62))
    anomalies_df = messages.read().select("anomaly_type", "confidence", "timestamp")
    assert_rows(
        anomalies_df, [("HIGH_SPEED", 0.25, None), ("HIGH_ALTITUDE", 1.0, None)]
    )


def test_publisher_sends_connection_test_on_each_start_and_keeps_null_fields(
    spark, tmp_path
):
    snapshots = ManualFeed(spark, tmp_path, SNAPSHOT)
    topic = FolderTopic(snapshots.output)
    start = partial(landing.start_publishing, topic=topic)
    snapshots.deliver(start, {"snapshot_id": 1, "http_status": 503}, {"snapshot_id": 2})
    snapshots.deliver(
        start, {"snapshot_id": 3, "http_status": 200, "body": '{"states": [["a"]]}'}
    )
    payloads = sorted(
        (json.loads(row.payload) for row in topic.read(spark).collect()), key=len
    )
    assert payloads == [{"test": "connection"}] * 2 + [
        dict.fromkeys(STATE.names) | {"icao24": "a"}
    ]


def test_previews_show_at_most_ten_untruncated_rows(spark, messages, capsys):
    def start(stream, run):
        return [
            landing.start_preview(stream, run),
            landing.start_preview_table(stream, run, "preview_rows"),
        ]

    messages.deliver(
        start, *(message(message_id, callsign="X" * 50) for message_id in range(15))
    )
    assert capsys.readouterr().out.count("X" * 50) == 10
    assert spark.table("preview_rows").count() == 10


def test_rejects_checkpoint_inside_output_folder(messages, tmp_path):
    with pytest.raises(ValueError, match="outside"):
        messages.deliver(partial(landing.start_ingest, folder=str(tmp_path)))


def test_query_failure_stops_other_queries(spark, messages, tmp_path):
    def start(stream, run):
        long_running_query = landing.start_ingest(
            stream, StreamRun(run.progress_folder, interval_seconds=1), messages.output
        )
        return [
            long_running_query,
            run.for_each_batch(stream, "failing", lambda *_: 1 / 0),
        ]

    with pytest.raises(StreamingQueryException):
        messages.deliver(start, message(1))
    assert not spark.streams.active


def test_live_summary_is_exact_except_for_approx_aircraft_count(spark, data_dir):
    summary_df = queries.stream_approx_country_summary(spark, data_dir)
    exact_sql = load_sql_definition("exact_message_summary")
    assert_matches_sql(
        summary_df.drop("approx_aircraft"),
        f"SELECT * EXCLUDE (unique_aircraft) FROM ({exact_sql})",
        data_dir,
    )
    exact_counts = {row[:2]: row[2] for row in tuples(run_sql(exact_sql, data_dir))}
    for country, day, approx_count, *_ in tuples(summary_df):
        exact_count = exact_counts[country, day]
        assert abs(approx_count - exact_count) <= (
            max(2, 0.05 * exact_count) if exact_count else 0
        )


def test_replay_delivers_every_row_once_and_in_order(spark, awkward_dir):
    source_df = read_messages(spark, awkward_dir)
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.agg(
                F.min("broker_time"), F.max("broker_time"), F.count("*")
            ).first()
        )

    replay = OrderedReplay(source_df, F.unix_seconds("broker_time"), instalments=12)
    replay.play(
        lambda stream, run: run.for_each_batch(stream, "notes", record_batch_stats)
    )
    bounds = [bound for stats in batch_stats for bound in stats[:2]]
    assert (
        len(batch_stats) > 5
        and bounds == sorted(bounds)
        and sum(stats[2] for stats in batch_stats) == source_df.count()
    )


def test_file_replay_reads_in_place_regardless_of_file_age(spark, tmp_path):
    source_dir = tmp_path / "recording"
    make_df(spark, [message(n) for n in range(30)], MESSAGE).repartition(
        3
    ).write.parquet(str(source_dir))
    for years, path in enumerate(
        sorted(data_file_mtimes(source_dir), key=os.path.getsize)
    ):
        os.utime(path, (MIDNIGHT, MIDNIGHT + years * 365 * DAY))
    mtimes_before = data_file_mtimes(source_dir)

    replay = FileReplay(spark, str(source_dir), MESSAGE)
    start = partial(landing.start_fanout, outputs={"copy": f"{tmp_path}/copy"})
    replay.play_next(start)
    assert 0 < read_output(spark, f"{tmp_path}/copy").count() < 30
    replay.play(start)
    assert_rows(
        read_output(spark, f"{tmp_path}/copy").select("message_id"),
        [(n,) for n in range(30)],
    )
    assert data_file_mtimes(source_dir) == mtimes_before


def test_backlog_is_processed_in_size_limited_batches(spark, tmp_path):
    for message_id in range(3):
        make_df(spark, [message(message_id)], MESSAGE).write.parquet(
            f"{tmp_path}/topic", "append"
        )
    stream = stream_files(spark, f"{tmp_path}/topic", MESSAGE, batch_bytes=1)
    (query,) = await_all(
        landing.start_ingest(
            stream, StreamRun(f"{tmp_path}/progress", drain=True), f"{tmp_path}/out"
        )
    )
    assert [batch_report(progress).rows for progress in query.recentProgress] == [
        1,
        1,
        1,
    ]
