"""The scheduled job: derive, publish and load a day's metrics, update the summary view and run quality checks."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from flightloom.analytics.traffic import flight_metrics
from flightloom.errors import QualityCheckError, MissingData
from flightloom.operators.frames import filter_by_days
from flightloom.quality.gate import enforce_gate
from flightloom.schemas import FLIGHT_METRICS
from flightloom.warehouse.catalog import FLIGHT_METRICS_TABLE, Table, Warehouse
from flightloom.warehouse.folders import DayPartitionedDataset, WriteResult
from flightloom.warehouse.lake import publish_day
from flightloom.warehouse.loads import LoadReport, load_days

METRICS_TABLE_NAME = FLIGHT_METRICS_TABLE.name
SUMMARY_VIEW = "country_summary"
SUMMARY_DAYS_NAME = "_summary_days"


@dataclass(frozen=True)
class MetricsStores:
    """The three storage layers of the daily metrics pipeline."""

    processed: DayPartitionedDataset
    lake: DayPartitionedDataset
    warehouse: Warehouse

    @property
    def table(self) -> Table:
        """The metrics table in the warehouse."""
        return self.warehouse.table(METRICS_TABLE_NAME)


def metrics_folders(spark: SparkSession, root: str) -> DayPartitionedDataset:
    """Return a storage layer's metrics dataset, partitioned as `root/flight_metrics/ingestion_date=DATE`."""
    return DayPartitionedDataset(spark, f"{root}/{METRICS_TABLE_NAME}", FLIGHT_METRICS)


def derive_daily_metrics(
    states: DataFrame, processed: DayPartitionedDataset, days: Collection[date]
) -> WriteResult:
    """Compute metrics from the landed states for `days` and overwrite those partitions of `processed`."""
    return processed.replace_days(flight_metrics(filter_by_days(states, days)), days)


def set_summary_view_day(warehouse: Warehouse, day: date) -> None:
    """Point the country summary view at one day of the metrics table, and persist that date for later sessions."""
    _create_summary_view(warehouse, day)
    (
        warehouse.location / SUMMARY_DAYS_NAME / f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
    ).write_text(day.isoformat())


def restore_summary_view(warehouse: Warehouse) -> None:
    """Recreate the summary view for its last persisted date if it is missing from the catalog."""
    history_dir = warehouse.location / SUMMARY_DAYS_NAME
    if not warehouse.table(SUMMARY_VIEW).exists() and (
        file_names := history_dir.names()
    ):
        _create_summary_view(
            warehouse, date.fromisoformat((history_dir / file_names[-1]).read_text())
        )


def refresh_day(
    states: DataFrame,
    stores: MetricsStores,
    day: date,
    gate_as_of: datetime | None = None,
) -> LoadReport:
    """Run all steps for one day, stopping at the first failure. Each overwrites its partition, so retries are safe.

    A day without states fails before anything is changed. If `gate_as_of` is set, the table's post-load contents
    must also pass the full quality gate as of that time; otherwise the run fails, but the load is not rolled back.
    """
    if not stores.processed.replace_days(
        flight_metrics(filter_by_days(states, [day]))
    ).rows:
        raise MissingData(f"No data found for date {day}")
    publish_day(stores.processed, stores.lake, day)
    report = load_days(stores.lake, [day], stores.warehouse, METRICS_TABLE_NAME)
    set_summary_view_day(stores.warehouse, day)
    if gate_as_of:
        enforce_gate(stores.table.read(), day, gate_as_of, hide_later_rows=False)
    elif filter_by_days(stores.table.read(), [day]).isEmpty():
        raise QualityCheckError(f"{stores.table.name} has no rows for {day}")
    return report


def _create_summary_view(warehouse: Warehouse, day: date) -> None:
    warehouse.replace_view(
        SUMMARY_VIEW,
        f"""
        SELECT origin_country, ingestion_date AS flight_date,
               count(DISTINCT icao24) AS unique_aircraft, count(*) AS total_flights,
               avg(altitude_km) AS avg_altitude_km, avg(speed_kmh) AS avg_speed_kmh
        FROM {warehouse.qualified(METRICS_TABLE_NAME)}
        WHERE ingestion_date = DATE '{day.isoformat()}'
        GROUP BY ALL
        """,
    )
