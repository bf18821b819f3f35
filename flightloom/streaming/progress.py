"""Streaming progress metrics: input rows, excluded rows, and rows dropped by the watermark."""

import logging
import time
from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from flightloom.errors import OutOfOrderError
from flightloom.streaming.event_time import ARRIVALS
from flightloom.streaming.runs import await_all

log = logging.getLogger(__name__)

# Spark retains progress for a query's last 100 batches. Those span longer than this interval, so none are missed.
LOG_INTERVAL_SECONDS = 10


class BatchReport(NamedTuple):
    """Metrics for one micro-batch. `behind_watermark` is 0 as long as the source delivers in arrival order."""

    batch_id: int
    rows: int
    set_aside: int
    behind_watermark: int
    state_rows: int


def batch_report(progress: StreamingQueryProgress) -> BatchReport:
    """Extract the batch metrics from a Spark progress report."""
    arrival_metrics = progress.observedMetrics.get(ARRIVALS)
    return BatchReport(
        batch_id=progress.batchId,
        rows=sum(source.numInputRows for source in progress.sources),
        set_aside=arrival_metrics["set_aside"] if arrival_metrics else 0,
        behind_watermark=sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ),
        state_rows=sum(operator.numRowsTotal for operator in progress.stateOperators),
    )


def count_late_rows(queries: Iterable[StreamingQuery]) -> int:
    """Count the rows excluded by the on-time filter in the recent batches of these queries."""
    return sum(
        batch_report(progress).set_aside
        for query in queries
        for progress in query.recentProgress
    )


class BatchLogger:
    """Logs each completed batch once, and raises `OutOfOrderError` if the watermark dropped any rows."""

    def __init__(self) -> None:
        self._last_logged = defaultdict(lambda: -1)

    def look_at(self, queries: Iterable[StreamingQuery]) -> None:
        """Log and check the batches that these queries have completed since the previous call."""
        for query in queries:
            # Skip progress reports from idle queries, which carry the ID of the next batch.
            completed_batches = (
                progress
                for progress in query.recentProgress
                if "addBatch" in progress.durationMs
            )
            for report in map(batch_report, completed_batches):
                if report.batch_id > self._last_logged[query.id]:
                    self._last_logged[query.id] = report.batch_id
                    log.info("%s: %s", query.id, report)
                    if report.behind_watermark:
                        raise OutOfOrderError(
                            f"Rows turned up after their windows had closed, so the output is incomplete: {report}. "
                            "The source still has them; run the job again with new output and progress folders."
                        )


def await_and_log(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for the queries to terminate, logging and checking every batch with a `BatchLogger`."""
    batch_logger = BatchLogger()
    next_log_time = defaultdict(float)

    def log_progress(query: StreamingQuery, is_terminated: bool) -> None:
        if is_terminated or time.monotonic() >= next_log_time[query.id]:
            next_log_time[query.id] = time.monotonic() + LOG_INTERVAL_SECONDS
            batch_logger.look_at([query])

    await_all(queries, log_progress)
