"""Queries that run the quality checks and profiles on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightloom.analytics.traffic import flight_metrics
from flightloom.functions.clock import ingestion_day
from flightloom.functions.flight import altitude_km, speed_kmh
from flightloom.quality import checks, profiles
from flightloom.quality.drift import daily_drift
from flightloom.quality.gate import gate_history
from flightloom.quality.schedule import audit_loads
from flightloom.sources.inputs import (
    input_path,
    read_batch_runs,
    read_input,
    read_states,
)
from flightloom.warehouse.catalog import (
    FLIGHT_METRICS_TABLE,
    TableSpec,
    create_scratch_warehouse,
)
from flightloom.workspace import create_scratch_folder

LANDED_TABLES = ("flight_states", "staged_flights")


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked metric columns with their ingestion timestamps, then evaluate the gate for every run."""
    metrics_df = (
        read_states(spark, data_dir)
        .withColumns(
            {
                "altitude_km": altitude_km(),
                "speed_kmh": speed_kmh(),
                "ingestion_date": ingestion_day(),
            }
        )
        .select(*checks.EXPECTED_FIELDS, "ingestion_timestamp")
    )
    table = create_scratch_warehouse(spark).create_table(
        TableSpec("checked_metrics", metrics_df.schema)
    )
    table.append(metrics_df)
    return gate_history(table.read(), read_batch_runs(spark, data_dir)).drop(
        "violations"
    )


def row_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the landed and staged states have rows for each scheduled processing date."""
    tables = {name: read_input(spark, data_dir, name) for name in LANDED_TABLES}
    return checks.check_row_counts(tables, read_batch_runs(spark, data_dir))


def null_threshold_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day's nulls in the critical columns against their thresholds."""
    return checks.check_null_thresholds(read_states(spark, data_dir))


def schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the metrics table, then validate it and the two landed tables against the expected schema."""
    metrics_df = flight_metrics(read_states(spark, data_dir))
    table = create_scratch_warehouse(spark).create_table(
        TableSpec(FLIGHT_METRICS_TABLE.name, metrics_df.schema)
    )
    table.append(metrics_df)
    landed_tables = {
        name: spark.read.parquet(input_path(data_dir, name)) for name in LANDED_TABLES
    }
    return checks.check_schemas(
        spark, landed_tables | {FLIGHT_METRICS_TABLE.name: table.read()}
    )


def freshness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the age of the latest ingestion date at the start of each run."""
    return checks.check_freshness(
        read_states(spark, data_dir), read_batch_runs(spark, data_dir)
    )


def value_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-range values per day and field, and copy the affected rows to quarantine."""
    states_df = read_states(spark, data_dir)
    checks.quarantine_bad_values(states_df, create_scratch_folder(spark, "quarantine"))
    return checks.check_value_ranges(states_df)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed states per day and column."""
    return profiles.profile_columns(read_states(spark, data_dir))


def schedule_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit scheduled runs for rows they would duplicate in append mode and rows they never load."""
    return audit_loads(read_states(spark, data_dir), read_batch_runs(spark, data_dir))


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag to help choose a watermark delay."""
    return profiles.arrival_lags(read_states(spark, data_dir))


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much data the streaming country metrics would drop at each candidate watermark delay."""
    return profiles.losses_per_watermark_delay(read_states(spark, data_dir))


def reading_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure day-over-day drift in the altitude, speed and vertical rate distributions."""
    return daily_drift(read_states(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which no data was ingested from the feed."""
    return profiles.find_outages(read_states(spark, data_dir))
