"""Readers for the input tables in a data directory, each stored as `NAME.parquet` (a file or a directory)."""

from pyspark.sql import DataFrame, SparkSession

from flightloom import schemas

INPUT_SCHEMAS = {
    "flight_states": schemas.FLIGHT,
    "flight_messages": schemas.MESSAGE,
    "api_snapshots": schemas.SNAPSHOT,
    "staged_flights": schemas.DELIVERY,
    "anomaly_reviews": schemas.VERDICT,
    "batch_runs": schemas.BATCH_RUN,
}


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its explicit schema to avoid opening files for schema inference."""
    return spark.read.schema(INPUT_SCHEMAS[table_name]).parquet(
        input_path(data_dir, table_name)
    )


def read_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed aircraft states. Rows with the same `event_id` are exact duplicates."""
    return read_input(spark, data_dir, "flight_states")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived topic messages."""
    return read_input(spark, data_dir, "flight_messages")


def read_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the polled API responses, including failed requests."""
    return read_input(spark, data_dir, "api_snapshots")


def read_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the late-arriving inserts and updates staged for the raw warehouse table."""
    return read_input(spark, data_dir, "staged_flights")


def read_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the analyst reviews that label individual states as faulty or not."""
    return read_input(spark, data_dir, "anomaly_reviews")


def read_batch_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scheduled batch runs and their start times."""
    return read_input(spark, data_dir, "batch_runs")
