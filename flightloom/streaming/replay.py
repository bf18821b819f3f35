"""Replay historical data through a streaming job for backfills or testing.

A replay delivers its input in chunks (instalments). It stops and restarts the job before the last chunk,
so every replay also exercises checkpoint recovery.
"""

import math
from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from flightloom.operators.frames import estimated_bytes
from flightloom.session import session_settings
from flightloom.sources.files import Location
from flightloom.sources.parquet import stream_files
from flightloom.streaming.ordering import ArrivalFeed, process_all_available
from flightloom.streaming.runs import (
    BATCH_BYTES_PER_CORE,
    MOUNTED_CHECKPOINT_CONF,
    ROCKSDB_STATE_STORE_CONF,
    QueryStarter,
    StreamRun,
    as_query_list,
    await_all,
)
from flightloom.workspace import create_scratch_folder

MEGABYTE = 1 << 20
# Input bytes per state partition: the minimum over the whole replay, and the maximum per chunk.
MIN_PARTITION_BYTES = 4 * MEGABYTE
MAX_PARTITION_BYTES = 32 * MEGABYTE
# Minimum size that justifies a separate file, and therefore a separate task, within a chunk.
MIN_FILE_BYTES = MEGABYTE // 4


class Replay(ABC):
    """Runs a job over about `size` bytes of historical data, scaling the number of state partitions to match."""

    def __init__(self, spark: SparkSession, size: int):
        self.spark = spark
        self._folder = Location(spark, create_scratch_folder(spark, "replay"))
        self._cores = spark.sparkContext.defaultParallelism
        target_partitions = max(self._cores, math.ceil(size / MIN_PARTITION_BYTES))
        self._partitions = min(
            target_partitions, int(spark.conf.get("spark.sql.shuffle.partitions"))
        )
        self._settings = {
            "spark.sql.shuffle.partitions": str(self._partitions),
            **ROCKSDB_STATE_STORE_CONF,
            **(
                MOUNTED_CHECKPOINT_CONF
                if self._folder.absolute().path.startswith("file:")
                else {}
            ),
        }
        self._pending: list[str] = []

    def play_next(self, start: QueryStarter) -> list[StreamingQuery]:
        """Deliver the next chunk, if any, and run the job until it has processed all available data."""
        stream = self._deliver(self._pending.pop(0) if self._pending else None)
        return await_all(self._start(start, stream, drain=True))

    def play(self, start: QueryStarter) -> list[StreamingQuery]:
        """Replay all remaining chunks, and return the terminated queries so their progress can be inspected."""
        queries = self._play_all_but_the_last(start) if len(self._pending) > 1 else []
        return queries + self.play_next(start)

    def _start(
        self, start: QueryStarter, stream: DataFrame, drain: bool
    ) -> list[StreamingQuery]:
        # A no-data micro-batch is only needed to emit closed windows when no later chunk would flush them.
        flush_conf = {
            "spark.sql.streaming.noDataMicroBatches.enabled": str(
                not self._pending
            ).lower()
        }
        with session_settings(self.spark, self._settings | flush_conf):
            return as_query_list(
                start(stream, StreamRun((self._folder / "progress").path, drain=drain))
            )

    @abstractmethod
    def _play_all_but_the_last(self, start: QueryStarter) -> list[StreamingQuery]:
        """Start the job once, process every pending chunk except the last, and stop it."""

    @abstractmethod
    def _deliver(self, instalment: str | None) -> DataFrame:
        """Return a stream of all chunks up to and including this one."""


class FileReplay(Replay):
    """Streams Parquet files in place, for jobs whose result does not depend on order.

    Nothing is copied and every file is read once. The first chunk is a single file, so a broken job
    fails fast; the second contains all remaining files, read in batches of bounded size.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        source_df = spark.read.schema(schema).parquet(path)
        super().__init__(spark, estimated_bytes(source_df))
        self._path, self._schema = path, schema
        self._pending = [
            *(row.file_name for row in source_df.select("_metadata.file_name").head(1)),
            "*",
        ]

    def _play_all_but_the_last(self, start: QueryStarter) -> list[StreamingQuery]:
        return self.play_next(start)

    def _deliver(self, instalment: str | None) -> DataFrame:
        batch_bytes = self._cores * BATCH_BYTES_PER_CORE
        return stream_files(
            self.spark, self._path, self._schema, batch_bytes, names=instalment or "*"
        )


class OrderedReplay(Replay):
    """Copies the input into chunks of roughly equal row count, ordered by `arrival`.

    The number of chunks scales with the input size, which keeps each batch and its state within
    cluster capacity. `final_heartbeat`, an aggregate over the input, advances the watermark at the
    end of the replay so that the job can close any open windows.
    """

    def __init__(
        self,
        source_df: DataFrame,
        arrival: Column,
        final_heartbeat: Column | None = None,
        instalments: int | None = None,
    ):
        size_bytes = estimated_bytes(source_df)
        super().__init__(source_df.sparkSession, size_bytes)
        instalments = instalments or max(
            2, math.ceil(size_bytes / (self._partitions * MAX_PARTITION_BYTES))
        )
        files_per_chunk = min(
            self._partitions, size_bytes // instalments // MIN_FILE_BYTES + 1
        )
        heartbeat = (
            None
            if final_heartbeat is None
            else source_df.agg(final_heartbeat).first()[0]
        )
        self._feed = ArrivalFeed(self._folder, source_df.schema)
        self._pending = self._feed.cut(
            "recording", source_df, arrival, instalments, files_per_chunk, heartbeat
        )

    def _play_all_but_the_last(self, start: QueryStarter) -> list[StreamingQuery]:
        queries = self._start(start, self._feed.stream(), drain=False)
        try:
            while len(self._pending) > 1:
                self._feed.deliver(self._pending.pop(0))
                process_all_available(queries)
        finally:
            for query in queries:
                query.stop()
        return queries

    def _deliver(self, instalment: str | None) -> DataFrame:
        if instalment:
            self._feed.deliver(instalment)
        return self._feed.stream()
