"""Publish, copy and list datasets in the data lake."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.errors import QualityCheckError, MissingData
from flightloom.operators.frames import empty_frame
from flightloom.schemas import LONG, STRING, TIMESTAMP, record
from flightloom.session import session_settings
from flightloom.sources.files import Location
from flightloom.warehouse.folders import DayPartitionedDataset

log = logging.getLogger(__name__)

FILE_LIST = record(path=STRING, size=LONG, modified_at=TIMESTAMP)
FOLDER_TOTALS = record(folder=STRING, file_count=LONG, total_bytes=LONG, row_count=LONG)
# Preserve partition values verbatim; type inference would turn the hour 07 into 7.
DISABLE_PARTITION_INFERENCE_CONF = {
    "spark.sql.sources.partitionColumnTypeInference.enabled": "false"
}


@dataclass(frozen=True)
class PublishResult:
    """The date, path and row count of a published partition."""

    day: date
    path: str
    rows: int


def publish_day(
    processed: DayPartitionedDataset, lake: DayPartitionedDataset, day: date
) -> PublishResult:
    """Overwrite one date partition in the lake. Fails without writing if the processed partition is empty."""
    if processed.read_days([day]).isEmpty():
        raise MissingData(
            f"Nothing to publish: {processed.day_path(day)} holds no rows"
        )
    result = PublishResult(
        day, lake.day_path(day), publish_days(processed, lake, [day])
    )
    log.info("%s", result)
    return result


def publish_days(
    processed: DayPartitionedDataset,
    lake: DayPartitionedDataset,
    days: Collection[date],
) -> int:
    """Sync the given date partitions, including empty ones, from `processed` to `lake` and return the row count."""
    return lake.replace_days(processed.read_days(days), days).rows


def copy_tree(spark: SparkSession, source: str, target: str) -> None:
    """Copy a Parquet dataset to a new location without a shuffle, preserving its partition layout.

    Fails if a task fails or if any copied partition's row count differs from the source.
    """
    root = Location(spark, source)
    if root.exists() and root.any_name() is None:
        Location(spark, target).make_folder()
        return
    with session_settings(spark, DISABLE_PARTITION_INFERENCE_CONF):
        df = spark.read.parquet(source, mergeSchema=True)
    df.write.parquet(target, mode="errorifexists", partitionBy=_partition_columns(root))
    source_counts, target_counts = (
        _count_rows_per_folder(Location(spark, path), [path])
        for path in (source, target)
    )
    if mismatch := source_counts.exceptAll(target_counts).head():
        raise QualityCheckError(f"The copy of {source} differs from it in {mismatch}")


def relative_folder(root: Location, file_uri: Column | str) -> Column:
    """Return a file's folder relative to `root`. Parses a URI per row, so aggregate to one row per file first."""
    return _parent_folder(_relative_path(root, file_uri))


def list_files(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """List the root-relative `path`, `size` and `modified_at` of each data file whose path starts with `prefix`."""
    matching_paths = _list_entries_with_prefix(Location(spark, root), prefix)
    if not matching_paths:
        return empty_frame(spark, FILE_LIST)
    files_df = spark.read.load(matching_paths, "binaryFile", recursiveFileLookup=True)
    path = _relative_path(Location(spark, root), "_metadata.file_path")
    return files_df.select(path, "length", "modificationTime").toDF(*FILE_LIST.names)


def folder_totals(spark: SparkSession, root: str, prefix: str = "") -> DataFrame:
    """Return the file count, total bytes and row count per folder for the Parquet files under `prefix`."""
    matching_paths = _list_entries_with_prefix(Location(spark, root), prefix)
    if not matching_paths:
        return empty_frame(spark, FOLDER_TOTALS)
    return (
        list_files(spark, root, prefix)
        .groupBy(_parent_folder(F.col("path")).alias("folder"))
        .agg(F.count("*").alias("file_count"), F.sum("size").alias("total_bytes"))
        .join(
            _count_rows_per_folder(Location(spark, root), matching_paths),
            "folder",
            "left",
        )
        .fillna({"row_count": 0})
    )


def _count_rows_per_folder(root: Location, paths: list[str]) -> DataFrame:
    """Return `row_count` per `folder`. The read schema is empty, so only the Parquet footers are read."""
    return (
        root.spark.read.schema(record())
        .parquet(*paths, recursiveFileLookup=True)
        .groupBy(F.col("_metadata.file_path").alias("file"))
        .count()
        .groupBy(relative_folder(root, "file").alias("folder"))
        .agg(F.sum("count").alias("row_count"))
    )


def _partition_columns(folder: Location) -> list[str]:
    """Infer a dataset's partition columns from its Hive-style folder names."""
    name = folder.any_name() or ""
    return (
        [name.partition("=")[0], *_partition_columns(folder / name)]
        if "=" in name
        else []
    )


def _list_entries_with_prefix(root: Location, prefix: str) -> list[str]:
    parent, _, name_prefix = prefix.rpartition("/")
    folder = root / parent if parent else root
    return [
        (folder / name).path for name in folder.names() if name.startswith(name_prefix)
    ]


def _relative_path(root: Location, uri: Column | str) -> Column:
    """Convert the percent-encoded file URI reported by Spark to a path relative to `root`."""
    root_path = urlsplit(root.absolute().path, allow_fragments=False).path.rstrip("/")
    path = F.url_decode(
        F.replace(F.parse_url(uri, F.lit("PATH")), F.lit("+"), F.lit("%2B"))
    )
    return F.substr(path, F.lit(len(root_path) + 2))


def _parent_folder(path: Column) -> Column:
    return F.regexp_replace(path, "(^|/)[^/]*$", "")
