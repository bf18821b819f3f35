"""Checkpointed backfill of a date range that can be interrupted at any point and resumed."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.analytics.traffic import flight_metrics
from flightloom.errors import QualityCheckError
from flightloom.operators.frames import first_count_mismatch, filter_by_days
from flightloom.plans.daily import METRICS_TABLE_NAME, MetricsStores
from flightloom.sources.files import Location
from flightloom.warehouse.catalog import FLIGHT_METRICS_TABLE
from flightloom.warehouse.lake import publish_days
from flightloom.warehouse.loads import load_days

STEPS = ("derive", "publish", "load", "check")


class CheckpointStore:
    """A durable record of each day's completed steps, stored as marker files at `folder/DATE/STEP`."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = Location(spark, folder)

    def is_finished(self, day: date, step: str) -> bool:
        """Return whether the step is marked as complete for the day."""
        return self._marker(day, step).exists()

    def record(self, day: date, step: str) -> None:
        """Mark the step as complete for the day."""
        self._marker(day, step).write_text()

    def _marker(self, day: date, step: str) -> Location:
        return self._folder / day.isoformat() / step


def date_range(start_date: date, end_date: date) -> list[date]:
    """Return all dates from `start_date` to `end_date`, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def backfill(
    states: DataFrame,
    stores: MetricsStores,
    checkpoints: CheckpointStore,
    days: list[date],
    days_per_pass: int = 7,
    pause_after: tuple[date, str] | None = None,
) -> bool:
    """Run all steps not yet checkpointed for `days`; return True on completion, or False if paused.

    Each step processes several days in one Spark job and overwrites their partitions, so a step interrupted
    before its checkpoint is safe to rerun. Days without states are left unchanged. `pause_after` specifies
    a day and step after which to stop, for example to inspect the lake before the table is loaded.
    """

    def get_processed_days(pending: list[date]) -> list[date]:
        return [
            day
            for (day,) in stores.processed.read_days(pending)
            .select("ingestion_date")
            .distinct()
            .collect()
        ]

    def reconcile_row_counts(pending: list[date]) -> None:
        loaded = filter_by_days(stores.table.read(), get_processed_days(pending))
        if mismatch := first_count_mismatch(
            stores.processed.read_days(pending), loaded, "ingestion_date"
        ):
            raise QualityCheckError(
                f"{stores.table.name} differs from the processed metrics: {mismatch}"
            )

    step_handlers = {
        "derive": lambda pending: stores.processed.replace_days(
            flight_metrics(filter_by_days(states, pending))
        ),
        "publish": lambda pending: publish_days(
            stores.processed, stores.lake, get_processed_days(pending)
        ),
        "load": lambda pending: load_days(
            stores.lake,
            get_processed_days(pending),
            stores.warehouse,
            METRICS_TABLE_NAME,
        ),
        "check": reconcile_row_counts,
    }
    stores.warehouse.create_table(FLIGHT_METRICS_TABLE)
    for start in range(0, len(days), days_per_pass):
        for step in STEPS:
            pending = [
                day
                for day in days[start : start + days_per_pass]
                if not checkpoints.is_finished(day, step)
            ]
            if pending:
                step_handlers[step](pending)
            for day in pending:
                checkpoints.record(day, step)
            if pause_after in ((day, step) for day in pending):
                return False
    return True


def backfill_report(stores: MetricsStores, days: list[date]) -> DataFrame:
    """Return each day's backfill status and its lake, table and anomaly row counts."""
    lake_counts = (
        stores.lake.read_days(days)
        .groupBy("ingestion_date")
        .agg(F.count("*").alias("lake_rows"))
    )
    table_counts = (
        filter_by_days(stores.table.read(), days)
        .groupBy("ingestion_date")
        .agg(
            F.count("*").alias("table_rows"),
            F.count_if("is_anomaly").alias("anomaly_rows"),
        )
    )
    date_spine = stores.lake.spark.range(1).select(
        F.explode(F.lit(days)).alias("ingestion_date")
    )
    status = (
        F.when(F.col("table_rows") > 0, "loaded")
        .when(F.col("lake_rows") > 0, "published")
        .otherwise("empty")
    )
    return (
        date_spine.join(lake_counts, "ingestion_date", "left")
        .join(table_counts, "ingestion_date", "left")
        .fillna(0)
        .select(
            "ingestion_date",
            status.alias("status"),
            "lake_rows",
            "table_rows",
            "anomaly_rows",
        )
    )
