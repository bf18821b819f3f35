"""Streaming source for raw API responses, saved as one JSON file per poll."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.sources.parquet import file_stream_options

# Pollers save only the responses they receive, so every file is treated as a successful request.
SAVED_HTTP_STATUS = 200


def stream_responses(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a directory of saved responses as a stream with the snapshot table's schema.

    `snapshot_id` is a hash of the file path and `poller_id` a hash of the poller's subdirectory, so both
    are stable across runs. `fetched_at` is the file's modification time.
    """
    options = file_stream_options(batch_bytes, names="*.json")
    path = F.col("_metadata.file_path")
    return spark.readStream.load(
        folder, "text", wholetext=True, recursiveFileLookup=True, **options
    ).select(
        F.xxhash64(path).alias("snapshot_id"),
        F.xxhash64(F.regexp_replace(path, "/[^/]*$", "")).alias("poller_id"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.lit(SAVED_HTTP_STATUS).alias("http_status"),
        F.col("value").alias("body"),
    )
