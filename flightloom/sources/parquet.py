"""Batch and streaming readers for Parquet files."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightloom.operators.frames import conform_to_schema
from flightloom.schemas import named_schema
from flightloom.sources.files import Location

# By default, a file stream silently skips files more than a week older than the newest file it has seen.
UNLIMITED_FILE_AGE = "36500d"


def read_with_schema(
    spark: SparkSession, paths: Sequence[str], schema_name: str
) -> DataFrame:
    """Read paths whose layouts may differ, conform each to the named schema and union the results."""
    schema = named_schema(schema_name)
    dfs = [
        conform_to_schema(spark.read.option("mergeSchema", True).parquet(path), schema)
        for path in paths
    ]
    return reduce(DataFrame.unionByName, dfs)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_bytes: int | None = None,
    names: str = "*",
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    # Spark treats a plain path as a directory, but a glob, even with a single match, can be a file or a directory.
    parent, slash, name = path.rstrip("/").rpartition("/")
    source = f"{parent}{slash}{{{name}}}" if Location(spark, path).is_file() else path
    return spark.readStream.load(
        source, "parquet", schema, **file_stream_options(batch_bytes, names)
    )


def file_stream_options(batch_bytes: int | None, names: str) -> dict[str, str]:
    """Return the options for streaming every file whose name matches the glob `names`.

    With `batch_bytes`, a backlog is processed in micro-batches of about that size, oldest files
    first, so only the last micro-batch is reprocessed after a failure.
    """
    rate_limit = {"maxBytesPerTrigger": str(batch_bytes)} if batch_bytes else {}
    return {"pathGlobFilter": names, "maxFileAge": UNLIMITED_FILE_AGE, **rate_limit}
