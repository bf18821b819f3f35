"""The end-to-end pipeline as one job: snapshots, messages, landed states, metrics, warehouse, summary."""

import json
import logging
from collections import Counter
from collections.abc import Mapping
from datetime import UTC, date, datetime, time
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.analytics.traffic import flight_metrics, summarize_countries
from flightloom.errors import QualityCheckError
from flightloom.functions.clock import utc_date
from flightloom.ingest.audits import audit_snapshots
from flightloom.operators.frames import filter_by_days
from flightloom.plans.daily import METRICS_TABLE_NAME, MetricsStores
from flightloom.schemas import FLIGHT, SNAPSHOT
from flightloom.sources.files import Location
from flightloom.sources.parquet import stream_files
from flightloom.sources.topics import FolderTopic
from flightloom.streaming.landing import start_publishing, start_stamped_ingest
from flightloom.streaming.runs import BATCH_BYTES_PER_CORE, StreamRun, await_all
from flightloom.warehouse.catalog import FLIGHT_METRICS_TABLE
from flightloom.warehouse.lake import publish_days
from flightloom.warehouse.loads import load_days

log = logging.getLogger(__name__)


def run_platform(snapshots: str, stores: MetricsStores, stream_root: str) -> DataFrame:
    """Run the full pipeline on the files at `snapshots` and return the country summary for all days.

    The topic, landed states and streaming checkpoints are stored under `stream_root`. Later runs are incremental:
    they read only new snapshots, and rewrite and verify only the days with new states. Fails if any stage's
    state count differs from the snapshots' count on one of those days.
    """
    spark = stores.warehouse.spark
    run = StreamRun(f"{stream_root}/progress", drain=True)
    topic = FolderTopic(f"{stream_root}/topic")
    landing_path = f"{stream_root}/landing"
    count_tracker = _StateCountTracker(Location(spark, stream_root) / "ledger")
    batch_bytes = spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE

    snapshot_stream = stream_files(spark, snapshots, SNAPSHOT, batch_bytes)
    await_all(
        [
            start_publishing(snapshot_stream, run, topic),
            count_tracker.start_counting(snapshot_stream, run),
        ]
    )
    await_all(
        start_stamped_ingest(topic.read_stream(spark, batch_bytes), run, landing_path)
    )
    table = stores.warehouse.create_table(FLIGHT_METRICS_TABLE)
    if expected := count_tracker.unverified():
        days = sorted(expected)
        metrics = flight_metrics(
            filter_by_days(spark.read.schema(FLIGHT).parquet(landing_path), days)
        )
        stores.processed.replace_days(metrics)
        publish_days(stores.processed, stores.lake, days)
        load_days(stores.lake, days, stores.warehouse, METRICS_TABLE_NAME)
        stages = {
            "topic": _state_messages(topic.read(spark), days),
            "landing": metrics,
            "processed": stores.processed.read_days(days),
            "lake": stores.lake.read_days(days),
            "warehouse": filter_by_days(table.read(), days),
        }
        _verify_counts(expected, stages)
        count_tracker.note_verified(expected)
    return summarize_countries(table.read())


class _StateCountTracker:
    """Tracks the snapshots' daily state counts and which of them have been verified across all stages."""

    def __init__(self, folder: Location):
        self._polled = folder / "polled"
        self._verified = folder / "verified"

    def start_counting(self, snapshots: DataFrame, run: StreamRun) -> StreamingQuery:
        """Start a query that persists running totals after each micro-batch, independently of the publisher."""

        def update_totals(batch: DataFrame, batch_id: int) -> None:
            if not (self._polled / str(batch_id)).exists():
                day = utc_date(F.unix_seconds("fetched_at")).cast("string")
                counts = (
                    audit_snapshots(batch, keep=["fetched_at"])
                    .groupBy(day)
                    .sum("state_count")
                )
                totals = self._totals(batch_id - 1) + Counter(dict(counts.collect()))
                if None in totals:
                    raise QualityCheckError(
                        f"{totals[None]} states come from snapshots without a time"
                    )
                (self._polled / str(batch_id)).write_text(json.dumps(totals))

        return run.for_each_batch(snapshots, "count", update_totals)

    def unverified(self) -> dict[date, int]:
        """Return the current state counts that have not been verified, keyed by day."""
        totals = self._totals(max(map(int, self._polled.names()), default=-1))
        verified = set(self._verified.names())
        return {
            date.fromisoformat(day): count
            for day, count in totals.items()
            if f"{day}={count}" not in verified
        }

    def note_verified(self, counts: Mapping[date, int]) -> None:
        for day, count in counts.items():
            (self._verified / f"{day}={count}").write_text()

    def _totals(self, batch_id: int) -> Counter:
        return Counter(
            json.loads((self._polled / str(batch_id)).read_text())
            if batch_id >= 0
            else {}
        )


def _state_messages(messages: DataFrame, days: list[date]) -> DataFrame:
    recent_messages = messages.filter(
        F.col("broker_time") >= datetime.combine(min(days), time(), UTC)
    )
    messages_with_date = recent_messages.withColumn(
        "ingestion_date", utc_date(F.unix_seconds("broker_time"))
    )
    return filter_by_days(messages_with_date, days).filter(
        F.col("snapshot_id").isNotNull()
    )


def _verify_counts(
    expected: Mapping[date, int], stages: Mapping[str, DataFrame]
) -> None:
    """Reconcile every stage's daily state counts against `expected` in a single job."""
    combined = reduce(
        DataFrame.union,
        (df.select(F.lit(name), "ingestion_date") for name, df in stages.items()),
    )
    actual = {
        (name, day): count
        for name, day, count in combined.groupBy(combined.columns).count().collect()
    }
    for day, expected_count in expected.items():
        counts = {"snapshots": expected_count} | {
            name: actual.get((name, day), 0) for name in stages
        }
        log.info("States per stage on %s: %s", day, counts)
        if len(set(counts.values())) > 1:
            raise QualityCheckError(
                f"The stages disagree on the number of states on {day}: {counts}"
            )
