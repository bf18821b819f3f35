"""Individual data-quality checks. Each returns a report instead of raising on failure."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from flightloom.functions.clock import ingestion_day
from flightloom.functions.flight import has_valid_contact_time
from flightloom.operators.frames import local_frame
from flightloom.quality.schedule import with_latest_day
from flightloom.schemas import BOOLEAN, STRING, record
from flightloom.warehouse.folders import DayPartitionedDataset


class NullThreshold(NamedTuple):
    """The maximum daily null count for a column, with its names in the states and metrics schemas."""

    name: str
    state_column: str
    metrics_column: str
    threshold: int


# Thresholds are absolute row counts per day, not percentages.
NULL_THRESHOLDS = (
    NullThreshold("null_icao24", "icao24", "icao24", 5),
    NullThreshold("null_longitude", "longitude", "longitude", 10),
    NullThreshold("null_latitude", "latitude", "latitude", 10),
    NullThreshold("null_altitude", "baro_altitude", "altitude_km", 15),
)

# The fields that consumers of the metrics table rely on, with their warehouse types.
EXPECTED_FIELDS = {
    "icao24": "STRING",
    "callsign": "STRING",
    "origin_country": "STRING",
    "longitude": "FLOAT",
    "latitude": "FLOAT",
    "altitude_km": "FLOAT",
    "speed_kmh": "FLOAT",
    "ingestion_date": "DATE",
}

MAX_LAG_DAYS = 1

_WAREHOUSE_TYPES = {"double": "FLOAT", "float": "FLOAT"} | dict.fromkeys(
    ("tinyint", "smallint", "int", "bigint"), "INTEGER"
)


class FieldCheckResult(NamedTuple):
    """The schema validation result for one expected field."""

    field_name: str
    expected_type: str
    actual_type: str | None
    passed: bool
    message: str | None


def no_data_message(day: Column) -> Column:
    """Build the error message for a day with no rows."""
    return F.concat(F.lit("No data found for date "), day.cast("string"))


def null_threshold_message(limit: NullThreshold, null_count: Column) -> Column:
    """Build the error message for an exceeded null threshold, or null if the count is within it."""
    message = F.format_string(
        f"{limit.name}: %d nulls (threshold: {limit.threshold})", null_count
    )
    return F.when(null_count > limit.threshold, message)


def check_row_counts(tables: Mapping[str, DataFrame], runs: DataFrame) -> DataFrame:
    """Check that each table has rows for every `processing_date` in `runs`."""
    expected = runs.select(
        F.explode(F.lit(list(tables))).alias("table_name"), "processing_date"
    ).distinct()
    table_dates = (
        df.select(F.lit(name), ingestion_day()) for name, df in tables.items()
    )
    counts = (
        reduce(DataFrame.union, table_dates)
        .toDF(*expected.columns)
        .groupBy(expected.columns)
        .count()
    )
    passed = F.col("count").isNotNull()
    return expected.join(counts, expected.columns, "left").select(
        *expected.columns,
        F.coalesce("count", F.lit(0)).alias("row_count"),
        passed.alias("passed"),
        F.when(~passed, no_data_message(F.col("processing_date"))).alias("message"),
    )


def check_null_thresholds(states: DataFrame) -> DataFrame:
    """Check each critical column's daily null count against its threshold, in a single pass."""
    counts = states.groupBy(ingestion_day().alias("ingestion_date")).agg(
        F.count("*").alias("total_rows"),
        *(
            F.count_if(F.isnull(limit.state_column)).alias(limit.name)
            for limit in NULL_THRESHOLDS
        ),
    )
    results = [
        F.struct(
            F.lit(limit.name).alias("field_name"),
            "total_rows",
            F.col(limit.name).alias("null_count"),
            F.lit(limit.threshold).alias("threshold"),
            (F.col(limit.name) <= limit.threshold).alias("passed"),
            null_threshold_message(limit, F.col(limit.name)).alias("issue"),
        )
        for limit in NULL_THRESHOLDS
    ]
    return counts.select("ingestion_date", F.inline(F.array(results)))


def warehouse_type(data_type: DataType) -> str:
    """Map a Spark data type to its warehouse type name."""
    return _WAREHOUSE_TYPES.get(
        data_type.simpleString(), data_type.simpleString().upper()
    )


def compare_schema(
    schema: StructType, expected_fields: Mapping[str, str] = EXPECTED_FIELDS
) -> list[FieldCheckResult]:
    """Return one validation result per expected field. Names are case-sensitive; extra columns are allowed."""
    actual_types = {field.name: warehouse_type(field.dataType) for field in schema}

    def check_field(name: str, expected: str) -> FieldCheckResult:
        actual = actual_types.get(name)
        message = (
            f"Field {name} has type {actual}, expected {expected}"
            if actual
            else f"Missing field: {name}"
        )
        return FieldCheckResult(
            name,
            expected,
            actual,
            actual == expected,
            None if actual == expected else message,
        )

    return [check_field(name, expected) for name, expected in expected_fields.items()]


def check_schemas(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate each table's schema against the expected fields. Only metadata is read."""
    results = [
        (name, *result)
        for name, df in tables.items()
        for result in compare_schema(df.schema)
    ]
    report_schema = record(
        table_name=STRING,
        field_name=STRING,
        expected_type=STRING,
        actual_type=STRING,
        passed=BOOLEAN,
        message=STRING,
    )
    return local_frame(spark, results, report_schema)


def check_freshness(df: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify the data as `fresh`, `stale` or `empty` by the latest day ingested when each run started."""
    lag = F.col("lag_days")
    status = (
        F.when(lag.isNull(), "empty")
        .when(lag <= MAX_LAG_DAYS, "fresh")
        .otherwise("stale")
    )
    return with_latest_day(runs, df).select(
        "run_id", "latest_date", lag, status.alias("status")
    )


def valid_value_conditions() -> dict[str, Column]:
    """Return the validation rule for each checked field. A rule evaluates to null where its field is null."""
    return {
        "icao24": F.col("icao24").rlike(r"\A[0-9a-f]{6}\z"),
        "squawk": F.col("squawk").rlike(r"\A[0-7]{4}\z"),
        "longitude": F.col("longitude").between(-180, 180),
        "latitude": F.col("latitude").between(-90, 90),
        "velocity": F.col("velocity") >= 0,
        "true_track": F.col("true_track").between(0, 360),
        "position_source": F.col("position_source").between(0, 3),
        "last_contact": has_valid_contact_time(),
    }


def quarantine_bad_values(states: DataFrame, folder: str) -> None:
    """Copy states with invalid values to a date-partitioned dataset, listing the failed fields in `bad_fields`."""
    rules = valid_value_conditions()
    invalid_fields = F.array_compact(
        F.array([F.when(~is_valid, name) for name, is_valid in rules.items()])
    )
    invalid = states.filter(~F.least(*rules.values())).withColumn(
        "bad_fields", invalid_fields
    )
    DayPartitionedDataset(states.sparkSession, folder, invalid.schema).replace_days(
        invalid.hint("rebalance", "ingestion_date")
    )


def check_value_ranges(states: DataFrame) -> DataFrame:
    """Count the non-null and invalid values per day and checked field."""
    results = [
        F.struct(
            F.lit(name).alias("field_name"),
            F.count(name).alias("checked_count"),
            F.count_if(~is_valid).alias("bad_count"),
        )
        for name, is_valid in valid_value_conditions().items()
    ]
    daily_results = states.groupBy(ingestion_day().alias("ingestion_date")).agg(
        F.array(results).alias("findings")
    )
    return daily_results.select("ingestion_date", F.inline("findings"))
