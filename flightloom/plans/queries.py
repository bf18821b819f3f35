"""Entry points that run the multi-step jobs on the tables in a data directory."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.backfill import (
    CheckpointStore,
    backfill,
    backfill_report,
    date_range,
)
from flightloom.plans.daily import (
    SUMMARY_VIEW,
    MetricsStores,
    derive_daily_metrics,
    metrics_folders,
    refresh_day,
)
from flightloom.plans.end_to_end import run_platform
from flightloom.sources.inputs import input_path, read_states
from flightloom.warehouse.catalog import create_scratch_warehouse
from flightloom.workspace import create_scratch_folder

FIRST_DAY = date(2024, 3, 1)
PROCESSING_DAY = date(2024, 3, 6)
LAST_DAY = date(2024, 3, 9)


def daily_flight_metrics(
    spark: SparkSession, data_dir: str, day: date = PROCESSING_DAY
) -> DataFrame:
    """Write one day's flight metrics to its date partition and return them."""
    processed = metrics_folders(spark, create_scratch_folder(spark, "processed"))
    derive_daily_metrics(read_states(spark, data_dir), processed, [day])
    return processed.read_days([day])


def daily_warehouse_refresh(
    spark: SparkSession, data_dir: str, day: date = PROCESSING_DAY
) -> DataFrame:
    """Run the daily refresh once for the previous day and twice for `day`, then return the country summary view."""
    states = read_states(spark, data_dir)
    stores = _scratch_stores(spark)
    for processing_date in (day - timedelta(days=1), day, day):
        refresh_day(states, stores, processing_date)
    return spark.table(stores.warehouse.qualified(SUMMARY_VIEW))


def backfill_with_resume(
    spark: SparkSession,
    data_dir: str,
    first: date = FIRST_DAY,
    last: date = LAST_DAY,
    pause_on: date = PROCESSING_DAY,
) -> DataFrame:
    """Backfill a date range, pausing once `pause_on` is published and then resuming from the checkpoints."""
    states = read_states(spark, data_dir)
    stores = _scratch_stores(spark)
    days = date_range(first, last)
    checkpoints = CheckpointStore(spark, create_scratch_folder(spark, "ledger"))
    if not backfill(
        states, stores, checkpoints, days, pause_after=(pause_on, "publish")
    ):
        backfill(states, stores, checkpoints, days)
    return backfill_report(stores, days)


def snapshots_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the API snapshots and return the country summary for all days."""
    snapshots_path = input_path(data_dir, "api_snapshots")
    return run_platform(
        snapshots_path, _scratch_stores(spark), create_scratch_folder(spark, "streams")
    )


def _scratch_stores(spark: SparkSession) -> MetricsStores:
    """Create empty processed, lake and warehouse stores scoped to the application's lifetime."""
    processed, lake = (
        metrics_folders(spark, create_scratch_folder(spark, layer))
        for layer in ("processed", "lake")
    )
    return MetricsStores(processed, lake, create_scratch_warehouse(spark))
