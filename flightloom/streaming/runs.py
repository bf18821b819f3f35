"""Streaming job execution: checkpoints, triggers and awaiting termination."""

import json
from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from flightloom.session import session_settings
from flightloom.sources.files import Location

SCHEMA_FILE = "_schema.json"
# Bytes of backlog that each core reads per micro-batch.
BATCH_BYTES_PER_CORE = 512 << 20

# Without local merging, session windows shuffle raw rows and a hot ICAO address skews a single task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}
# RocksDB lets state outgrow the executor heap. A checkpoint retains the provider it was created with.
ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, the default checkpoint file manager spawns subprocesses for every file it commits.
MOUNTED_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint and trigger settings. A job restarted with the same `progress_folder` resumes from its checkpoint.

    A micro-batch is triggered every `interval_seconds` (0: as soon as possible) until the job is stopped.
    With `drain`, the job processes all available data and then terminates.
    """

    progress_folder: str
    interval_seconds: int = 0
    drain: bool = False

    def writer(
        self, stream_df: DataFrame, name: str, mode: str = "append"
    ) -> DataStreamWriter:
        """Return a writer with this run's trigger and a dedicated checkpoint under `name`."""
        interval = f"{self.interval_seconds} seconds"
        trigger = {"availableNow": True} if self.drain else {"processingTime": interval}
        checkpoint = f"{self.progress_folder}/{name}"
        return (
            stream_df.writeStream.outputMode(mode)
            .trigger(**trigger)
            .option("checkpointLocation", checkpoint)
        )

    def append(
        self,
        stream_df: DataFrame,
        name: str,
        folder: str,
        partition_by: Sequence[str] = (),
    ) -> StreamingQuery:
        """Append the stream to a Parquet folder with exactly-once semantics."""
        if f"{self.progress_folder}/".startswith(f"{folder.rstrip('/')}/"):
            raise ValueError(
                f"Progress must be kept outside the output folder {folder}"
            )
        schema_file = Location(stream_df.sparkSession, folder) / SCHEMA_FILE
        if not schema_file.exists():
            schema_file.write_text(stream_df.schema.json())
        with session_settings(stream_df.sparkSession, LOCAL_SESSION_MERGE_CONF):
            return self.writer(stream_df, name).start(
                folder, "parquet", partitionBy=list(partition_by) or None
            )

    def state_partitions(self, spark: SparkSession) -> int:
        """Return the number of state partitions, fixed to the shuffle partition count of the job's first run."""
        metadata_file = Location(spark, self.progress_folder) / "_state_partitions"
        if not metadata_file.exists():
            metadata_file.write_text(spark.conf.get("spark.sql.shuffle.partitions"))
        return int(metadata_file.read_text())

    def for_each_batch(
        self,
        stream_df: DataFrame,
        name: str,
        process_batch: Callable[[DataFrame, int], None],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call `process_batch` on each micro-batch. It must be idempotent, as a crash can replay the last batch."""
        return self.writer(stream_df, name, mode).foreachBatch(process_batch).start()


# Starts a streaming job whose sinks are already configured.
QueryStarter = Callable[
    [DataFrame, StreamRun], StreamingQuery | Sequence[StreamingQuery]
]


def read_output(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows committed by `StreamRun.append`. Uses the saved schema, so it also works on empty output."""
    schema = StructType.fromJson(
        json.loads((Location(spark, folder) / SCHEMA_FILE).read_text())
    )
    return spark.read.schema(schema).parquet(folder)


def as_query_list(
    queries: StreamingQuery | Sequence[StreamingQuery],
) -> list[StreamingQuery]:
    """Normalize a single query or a sequence of queries to a list."""
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def await_all(
    queries: StreamingQuery | Sequence[StreamingQuery],
    on_poll: Callable[[StreamingQuery, bool], None] | None = None,
) -> list[StreamingQuery]:
    """Block until all queries terminate. If one fails, stop the others and raise its error.

    `on_poll` is called after each poll with the query and whether it has terminated.
    """
    queries = as_query_list(queries)
    try:
        running = deque(queries)
        while running:
            query = running.popleft()
            terminated = query.awaitTermination(1)
            if on_poll:
                on_poll(query, terminated)
            if not terminated:
                running.append(query)
    finally:
        for query in queries:
            query.stop()
    return queries
