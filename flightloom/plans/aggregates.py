"""Dashboard datasets, rebuilt from the landed states.

Each function writes one dataset to its own directory under `root` and returns the stored dataset.
Only partitions present in the result are overwritten, so reruns are idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.analytics import anomalies, sketches, traffic
from flightloom.functions.clock import utc_date
from flightloom.schemas import COUNTRY_SUMMARY, TRAFFIC_CUBE
from flightloom.warehouse.catalog import TableSpec, Warehouse
from flightloom.warehouse.folders import DayPartitionedDataset

CUBE_TABLE = TableSpec("dashboard_cube", TRAFFIC_CUBE, day_column=None)


def summary_folders(spark: SparkSession, root: str) -> DayPartitionedDataset:
    """Return the country summary dataset that `store_summary` writes to."""
    return DayPartitionedDataset(
        spark, f"{root}/summary", COUNTRY_SUMMARY, "flight_date"
    )


def store_summary(states: DataFrame, root: str) -> DataFrame:
    """Write aircraft and report counts, mean altitude and mean speed per country and day."""
    dataset = summary_folders(states.sparkSession, root)
    dataset.replace_days(traffic.summarize_countries(traffic.flight_metrics(states)))
    return dataset.read()


def store_hourly(states: DataFrame, root: str) -> DataFrame:
    """Write metrics per country and hourly event-time window, partitioned by month.

    Late-arriving states can change old windows, so `states` must contain the full history.
    """
    events = states.dropna(subset="last_contact").withColumn(
        "event_time", F.timestamp_seconds("last_contact")
    )
    month = F.trunc(utc_date(F.unix_seconds("window_start")), "month")
    hourly_metrics = traffic.aggregate_country_windows(events, "1 hour").withColumn(
        "month", month
    )
    return _write_and_read_back(hourly_metrics, f"{root}/hourly", "month").drop("month")


def store_countries(states: DataFrame, root: str) -> DataFrame:
    """Write daily metrics per country, with the exact distinct aircraft count for the trailing week."""
    return _write_and_read_back(
        traffic.summarize_countries_with_trailing_week(states), f"{root}/country"
    )


def store_anomalies(states: DataFrame, root: str) -> DataFrame:
    """Write one anomaly record for each limit that a landed event violates, partitioned by ingestion date."""
    return _write_and_read_back(
        anomalies.detect_landed_anomalies(states), f"{root}/anomalies"
    )


def store_sketches(states: DataFrame, root: str) -> DataFrame:
    """Write a distinct-aircraft sketch per day and country. New days can be added without reading the old ones."""
    return _write_and_read_back(
        sketches.build_aircraft_sketches(states), f"{root}/sketches"
    )


def store_cube(states: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write totals for every combination of day, country and phase to a warehouse table."""
    table = warehouse.create_table(CUBE_TABLE)
    table.replace_all(traffic.traffic_cube(states))
    return table.read()


def _write_and_read_back(
    df: DataFrame, folder: str, partition_column: str = "flight_date"
) -> DataFrame:
    dataset = DayPartitionedDataset(
        df.sparkSession, folder, df.schema, partition_column
    )
    dataset.replace_days(df.hint("rebalance", partition_column))
    return dataset.read()
