"""Table maintenance: deduplication, small-file compaction and message retention."""

import math
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.errors import QualityCheckError
from flightloom.functions.clock import ingestion_day, utc_date
from flightloom.operators.dedupe import first_per_key
from flightloom.operators.frames import (
    content_checksum,
    estimated_bytes,
    first_count_mismatch,
)
from flightloom.schemas import DATE, FLIGHT, LONG, MESSAGE, field_types, record
from flightloom.sources.topics import RETENTION
from flightloom.warehouse.catalog import RAW_FLIGHTS_TABLE, Table, TableSpec, Warehouse
from flightloom.warehouse.folders import (
    NULL_PARTITION,
    DayPartitionedDataset,
    WriteResult,
)
from flightloom.warehouse.loads import split_incomplete
from flightloom.warehouse.versions import VersionedDayPartitions
from flightloom.workspace import materialize

MIN_FILE_BYTES = 2 << 20
TARGET_FILE_BYTES = 128 << 20
CLUSTER_BY = RAW_FLIGHTS_TABLE.cluster_by

DEDUPLICATED = record(**field_types(FLIGHT), copy_count=LONG)
MESSAGE_ARCHIVE_TABLE = TableSpec(
    "message_archive",
    record(**field_types(MESSAGE), message_date=DATE),
    day_column="message_date",
)


def deduplicate(
    states: DataFrame, target: DayPartitionedDataset, quarantine: str
) -> WriteResult:
    """Overwrite partitions of `target` with the first ingested row per aircraft signal, plus its `copy_count`.

    Rows with a null `icao24` or `last_contact` go to `quarantine`, which is also partitioned by date.
    """
    dedup_keys = ["icao24", "last_contact"]
    valid_df, rejected_df = split_incomplete(states, dedup_keys)
    DayPartitionedDataset(target.spark, quarantine, rejected_df.schema).replace_days(
        rejected_df.hint("rebalance", "ingestion_date")
    )
    deduplicated_df = first_per_key(
        valid_df, dedup_keys, ["ingestion_timestamp", "event_id"], count_as="copy_count"
    )
    return target.replace_days(deduplicated_df.hint("rebalance", target.day_column))


def compact(
    source_df: DataFrame,
    target: VersionedDayPartitions,
    target_file_bytes: int = TARGET_FILE_BYTES,
) -> list[str]:
    """Compact the files scanned by `source_df` into large date-partitioned files, sorted by country and aircraft.

    Rewrites only the partitions whose source files changed since the last compaction, and returns their dates. The
    new version of `target` is committed only if each partition's row count matches the source. Source files are
    not modified, so an interrupted compaction is safe to rerun.
    """
    day = F.coalesce(F.col("ingestion_date").cast("string"), F.lit(NULL_PARTITION))
    per_file_df = source_df.groupBy(day.alias("day"), "_metadata.file_path").count()
    day_stats = (
        per_file_df.groupBy("day")
        .agg(F.sum("count"), content_checksum(per_file_df).cast("string"))
        .collect()
    )
    previous_checksums = target.notes()
    changed_days = {
        day: count
        for day, count, checksum in day_stats
        if previous_checksums.get(day) != checksum
    }
    if not changed_days:
        return []

    is_changed = F.col("ingestion_date").isin(
        sorted(changed_days.keys() - {NULL_PARTITION})
    )
    changed_df = source_df.filter(
        is_changed | F.isnull("ingestion_date")
        if NULL_PARTITION in changed_days
        else is_changed
    )
    changed_bytes = (
        estimated_bytes(source_df)
        * sum(changed_days.values())
        // sum(count for _, count, _ in day_stats)
    )
    # Parallelize across cores even if the data would fit in one or two files, unless it is very small.
    parallelism = min(
        source_df.sparkSession.sparkContext.defaultParallelism,
        changed_bytes // MIN_FILE_BYTES,
    )
    num_partitions = max(math.ceil(changed_bytes / target_file_bytes), parallelism, 2)
    # Salt the range key with a trailing hash of file path and row index so that a hot aircraft key can be split.
    sort_columns = ["ingestion_date", *CLUSTER_BY]
    sorted_df = (
        changed_df.withColumn(
            "_origin", F.xxhash64("_metadata.file_path", "_metadata.row_index")
        )
        .repartitionByRange(num_partitions, *sort_columns, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_columns)
    )
    version = target.next_version()
    if mismatch := first_count_mismatch(
        changed_df, target.prepare(sorted_df, version), "ingestion_date"
    ):
        raise QualityCheckError(f"The compacted copy is incomplete: {mismatch}")
    target.commit(
        version, previous_checksums | {day: checksum for day, _, checksum in day_stats}
    )
    return sorted(changed_days)


def compaction_report(source_df: DataFrame, compacted_df: DataFrame) -> DataFrame:
    """Report daily row and event counts, file counts before and after, and whether all compacted files are sorted.

    A file is sorted if each key's last row precedes the next key's first row, so the check only shuffles
    the minimum and maximum row index of each key.
    """
    day = ingestion_day().alias("ingestion_date")
    file_path = F.col("_metadata.file_path")
    row_index = "_metadata.row_index"
    files_before_df = source_df.groupBy(day).agg(
        F.count_distinct(file_path).alias("files_before")
    )
    previous_key_end = F.lag("last", 1, -1).over(
        Window.partitionBy("file").orderBy(*CLUSTER_BY)
    )
    clustering_df = (
        compacted_df.groupBy(day, F.xxhash64(file_path).alias("file"), *CLUSTER_BY)
        .agg(F.min(row_index).alias("first"), F.max(row_index).alias("last"))
        .withColumn("in_order", previous_key_end < F.col("first"))
        .groupBy("ingestion_date")
        .agg(
            F.count_if(F.col("first") == 0).alias("files_after"),
            F.bool_and("in_order").alias("clustered"),
        )
    )
    counts_df = compacted_df.groupBy(day).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_count"),
    )
    return counts_df.join(files_before_df, "ingestion_date").join(
        clustering_df, "ingestion_date"
    )


def archive_messages(warehouse: Warehouse, messages: DataFrame) -> Table:
    """Append messages to the archive table, which is partitioned by the UTC date of `broker_time`."""
    archive = warehouse.create_table(MESSAGE_ARCHIVE_TABLE)
    archive.append(
        messages.withColumn("message_date", utc_date(F.unix_seconds("broker_time")))
    )
    return archive


def expire(
    archive: Table, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Delete archived messages older than the retention period and return `removed_count` per topic partition.

    Partitions before the cutoff date are dropped; only the partition containing the cutoff is rewritten.
    """
    cutoff = as_of.astimezone(UTC) - retention
    day = F.col("message_date")
    is_expired = F.col("broker_time") < cutoff
    expired_df = archive.read().filter((day <= cutoff.date()) & is_expired)
    removed_counts_df = materialize(
        expired_df.groupBy("topic_partition").agg(F.count("*").alias("removed_count"))
    )
    if not expired_df.filter(day == cutoff.date()).isEmpty():
        retained_df = materialize(
            archive.read().filter((day == cutoff.date()) & ~is_expired)
        )
        archive.replace_days(retained_df, [cutoff.date()])
    archive.drop_days(
        [
            partition
            for partition in archive.days()
            if partition and partition < cutoff.date()
        ]
    )
    return removed_counts_df
