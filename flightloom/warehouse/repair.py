"""Detect and reload day partitions left inconsistent by duplicate, missed or stale loads."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.operators.frames import (
    conform_to_schema,
    content_checksum,
    local_frame,
    filter_by_days,
)
from flightloom.schemas import DATE, LONG, STRING, record
from flightloom.warehouse.catalog import Table
from flightloom.warehouse.folders import DayPartitionedDataset, WriteResult

log = logging.getLogger(__name__)

REPAIR_REPORT = record(
    ingestion_date=DATE,
    status=STRING,
    lake_rows=LONG,
    rows_before=LONG,
    missing_rows=LONG,
    extra_rows=LONG,
    rows_after=LONG,
)


def repair_days(
    lake: DayPartitionedDataset,
    table: Table,
    ignore_columns: Sequence[str] = ("processing_time",),
) -> DataFrame:
    """Overwrite the table's day partitions that differ from the lake, and report on every day in either.

    Rows are matched one-to-one on all columns except `ignore_columns`. A day is `equal` if all rows match and
    `repaired` otherwise; `not_in_lake` days are left unchanged. Checksums identify the differing days without
    shuffling rows, and only those days are compared row by row. Days missing from the table need only the lake's
    row count. Partitions are overwritten in full, so an interrupted repair is safe to retry.
    """
    table_df = table.read().drop(*ignore_columns)
    lake_df = conform_to_schema(lake.read(), table_df.schema)
    lake_stats = _compute_daily_checksums(lake_df)
    table_stats = _compute_daily_checksums(table_df)
    lake_counts, table_counts = (
        {day: count for day, (count, _) in stats.items()}
        for stats in (lake_stats, table_stats)
    )

    mismatched_days = [
        day
        for day, day_stats in lake_stats.items()
        if day is not None and table_stats.get(day) != day_stats
    ]
    days_to_compare = [day for day in mismatched_days if day in table_stats]
    unmatched_counts = _count_unmatched_rows(
        filter_by_days(lake_df, days_to_compare),
        filter_by_days(table_df, days_to_compare),
    )
    unmatched_counts |= {
        day: (lake_counts[day], 0) for day in mismatched_days if day not in table_stats
    }
    counts_after = _reload_days(
        lake, table, {day: lake_counts[day] for day in unmatched_counts}, table_counts
    )
    log.info("Repaired %d days of %s", len(unmatched_counts), table.name)

    report_rows = []
    for day in lake_stats.keys() | table_stats.keys():
        lake_rows = lake_counts.get(day, 0)
        rows_before = table_counts.get(day, 0)
        status = (
            "not_in_lake"
            if not lake_rows
            else "repaired" if day in unmatched_counts else "equal"
        )
        missing, extra = unmatched_counts.get(day, (0, 0 if lake_rows else rows_before))
        report_rows.append(
            (
                day,
                status,
                lake_rows,
                rows_before,
                missing,
                extra,
                counts_after.get(day, 0),
            )
        )
    return local_frame(table.spark, report_rows, REPAIR_REPORT)


def _compute_daily_checksums(df: DataFrame) -> dict:
    """Return the row count and checksum for each day."""
    daily_stats = df.groupBy("ingestion_date").agg(F.count("*"), content_checksum(df))
    return {day: (count, checksum) for day, count, checksum in daily_stats.collect()}


def _count_unmatched_rows(lake_df: DataFrame, table_df: DataFrame) -> dict:
    """Return the (lake-only, table-only) row counts for each day with unmatched rows."""
    combined_df = lake_df.withColumn("_surplus", F.lit(1)).union(
        table_df.withColumn("_surplus", F.lit(-1))
    )
    diff_df = (
        combined_df.groupBy(table_df.columns)
        .agg(F.sum("_surplus").alias("_surplus"))
        .filter("_surplus != 0")
    )
    totals = (F.sum(F.greatest(sign * F.col("_surplus"), F.lit(0))) for sign in (1, -1))
    return {
        day: (missing, extra)
        for day, missing, extra in diff_df.groupBy("ingestion_date")
        .agg(*totals)
        .collect()
    }


def _reload_days(
    lake: DayPartitionedDataset,
    table: Table,
    expected_counts: dict,
    counts_before: dict,
) -> dict:
    """Reload the days in `expected_counts` from the lake and return the table's resulting row count per day.

    `expected_counts` holds the lake's row counts for those days; `counts_before` holds the table's for all its days.
    """
    if not expected_counts:
        return counts_before
    write_result = table.replace_days(lake.read_days(expected_counts))
    if write_result == WriteResult(
        sum(expected_counts.values()), frozenset(expected_counts)
    ):
        return counts_before | expected_counts
    # Recount if the write does not match the expected counts, e.g. because a day was republished concurrently.
    return dict(table.read().groupBy("ingestion_date").count().collect())
