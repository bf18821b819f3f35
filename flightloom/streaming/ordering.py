"""Deliver rows to a streaming job in arrival order, regardless of file layout.

A watermark is only correct if micro-batches are ordered by arrival time. Spark splits a backlog by file age or
by offsets, which does not guarantee this. The backlog is therefore range-partitioned into chunks (`instalment`
partitions) of roughly equal row count, which are delivered to the job one at a time.
"""

import math
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightloom.schemas import LONG, field_types, record
from flightloom.sources.files import Location
from flightloom.sources.parquet import UNLIMITED_FILE_AGE
from flightloom.streaming.event_time import HEARTBEAT
from flightloom.streaming.progress import BatchLogger
from flightloom.streaming.runs import QueryStarter, StreamRun, as_query_list, await_all

# Estimated size of a stored state or message, and the minimum row count that justifies a micro-batch.
STORED_ROW_BYTES = 64
MIN_INSTALMENT_ROWS = 1000

_COMPLETE = "_COMPLETE"


class ArrivalFeed:
    """A staging folder of pending chunks and chunks already delivered to the job's `stream`."""

    def __init__(self, folder: Location, schema: StructType):
        self._waiting = folder / "waiting"
        self._delivered = folder / "delivered"
        self._schema = record(**field_types(schema), **{HEARTBEAT: LONG})
        self._delivered.make_folder()

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame with a `heartbeat` column."""
        reader = self._delivered.spark.readStream.schema(self._schema).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        return reader.parquet(self._delivered.path, recursiveFileLookup=True)

    def delivered(self) -> DataFrame:
        """Return all rows delivered so far as a batch DataFrame."""
        return self._delivered.spark.read.schema(self._schema).parquet(
            self._delivered.path, recursiveFileLookup=True
        )

    def cut(
        self,
        name: str,
        rows: DataFrame,
        arrival: Column,
        instalments: int,
        files_per_chunk: int,
        heartbeat: int | None = None,
    ) -> list[str]:
        """Range-partition rows by `arrival` into `instalments` chunks, and return the pending chunk paths in order.

        Boundaries are quantiles, so traffic bursts and outlier timestamps do not skew chunk sizes. A `heartbeat`
        is added to the last chunk. The write is idempotent per `name`, even after a crash.
        """
        folder = self._waiting / name
        if not (folder / _COMPLETE).exists():
            partitioned = rows.repartitionByRange(
                instalments * files_per_chunk, arrival, F.xxhash64(*rows.columns)
            )
            chunked = partitioned.withColumn(
                "instalment", F.floor(F.spark_partition_id() / files_per_chunk)
            )
            if heartbeat is not None:
                heartbeat_columns = {
                    HEARTBEAT: F.lit(heartbeat).cast("long"),
                    "instalment": F.lit(instalments - 1),
                }
                heartbeat_row = (
                    folder.spark.range(1, numPartitions=1)
                    .withColumns(heartbeat_columns)
                    .drop("id")
                )
                chunked = chunked.unionByName(heartbeat_row, allowMissingColumns=True)
            writer = chunked.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder.path, mode="overwrite", partitionBy="instalment")
            (folder / _COMPLETE).write_text()
        chunk_ids = sorted(int(entry.partition("=")[2]) for entry in folder.names())
        return [f"{name}/instalment={chunk_id}" for chunk_id in chunk_ids]

    def deliver(self, instalment: str) -> None:
        """Add a chunk to the stream. The job must have finished processing the previous chunk."""
        (self._waiting / instalment).move_to(
            self._delivered / instalment.replace("/instalment=", "-")
        )


def process_all_available(queries: Sequence[StreamingQuery]) -> None:
    """Wait for each query in turn to process all available data. Upstream queries must be listed first."""
    for query in queries:
        query.processAllAvailable()


def run_in_arrival_order(
    source: DataFrame,
    arrival: Column,
    start: QueryStarter,
    run: StreamRun,
    batch_bytes: int | None = None,
    final_heartbeat: Column | None = None,
) -> None:
    """Run an event-time job on an unordered source, and wait for it to terminate.

    All available data is read at once and delivered in batches of about `batch_bytes`. If the run drains,
    `final_heartbeat`, an aggregate over all rows, marks the end of the feed and closes the open windows. The job
    fails if rows arrive behind the watermark.
    """
    feed = ArrivalFeed(
        Location(source.sparkSession, run.progress_folder) / "feed", source.schema
    )
    downstream_run = replace(
        run, interval_seconds=min(run.interval_seconds, 1), drain=False
    )
    queries = as_query_list(start(feed.stream(), downstream_run))
    batch_logger = BatchLogger()
    max_files = source.sparkSession.sparkContext.defaultParallelism

    def process_chunks(instalments: list[str]) -> None:
        for instalment in instalments:
            feed.deliver(instalment)
            process_all_available(queries)
            batch_logger.look_at(queries)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        row_count = max(batch.count(), 1)
        rows_per_chunk = (
            max(MIN_INSTALMENT_ROWS, batch_bytes // STORED_ROW_BYTES)
            if batch_bytes
            else row_count
        )
        files_per_chunk = min(
            max_files, math.ceil(min(row_count, rows_per_chunk) / MIN_INSTALMENT_ROWS)
        )
        process_chunks(
            feed.cut(
                f"batch{batch_id}",
                batch,
                arrival,
                math.ceil(row_count / rows_per_chunk),
                files_per_chunk,
            )
        )

    try:
        process_all_available(queries)
        await_all(run.for_each_batch(source, "arrivals", process_batch))
        if (
            final_heartbeat is not None
            and (end_time := feed.delivered().agg(final_heartbeat).first()[0])
            is not None
        ):
            process_chunks(
                feed.cut(
                    f"end{end_time}", feed.delivered().limit(0), arrival, 1, 1, end_time
                )
            )
    finally:
        for query in queries:
            query.stop()
