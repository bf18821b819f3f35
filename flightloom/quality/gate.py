"""Quality gate that checks row count, nulls, schema and freshness in order, stopping at the first failure."""

from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.errors import QualityGateError
from flightloom.functions.clock import ingestion_day
from flightloom.operators.frames import filter_by_days
from flightloom.quality.checks import (
    MAX_LAG_DAYS,
    NULL_THRESHOLDS,
    compare_schema,
    no_data_message,
    null_threshold_message,
)
from flightloom.quality.schedule import with_latest_day, with_visible_row_counts


def enforce_gate(
    table: DataFrame,
    processing_date: date,
    as_of: datetime,
    hide_later_rows: bool = True,
) -> list[Row]:
    """Validate one day of a table and return the four check results, or raise `QualityGateError` on the first failure.

    With `hide_later_rows`, rows ingested after `as_of` are excluded; tables without an `ingestion_timestamp` are
    filtered by ingestion date. Only `processing_date` is read in full; other days are scanned just for the latest date.
    """
    if "ingestion_timestamp" in table.columns:
        has_arrived = F.col("ingestion_timestamp") <= int(as_of.timestamp() // 1)
    else:
        has_arrived = ingestion_day() <= as_of.astimezone(UTC).date()
    visible_df = table.filter(has_arrived) if hide_later_rows else table
    latest_date = visible_df.select(F.max(ingestion_day())).scalar()
    metrics_df = (
        filter_by_days(visible_df, [processing_date])
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in _count_conditions(table.schema).items()
            )
        )
        .withColumn("processing_date", F.lit(processing_date))
        .withColumn("latest_date", latest_date)
        .withColumn(
            "lag_days", F.datediff(F.lit(as_of.astimezone(UTC).date()), "latest_date")
        )
    )
    results = metrics_df.select(F.inline(_build_check_results(table.schema))).collect()
    for result in results:
        if result.status == "failed":
            raise QualityGateError(
                result.check_name, result.observed, result.violations
            )
    return results


def gate_history(table: DataFrame, runs: DataFrame) -> DataFrame:
    """Compute the four check results for all runs at once, each as of the run's start time."""
    metrics_df = with_latest_day(
        with_visible_row_counts(runs, table, _count_conditions(table.schema)), table
    )
    return metrics_df.select("run_id", F.inline(_build_check_results(table.schema)))


def _count_conditions(schema: StructType) -> dict[str, Column]:
    """Return the row and null count predicates. A missing column counts zero nulls; the schema check reports it."""
    null_conditions = {
        threshold.name: (
            F.isnull(threshold.metrics_column)
            if threshold.metrics_column in schema.names
            else F.lit(False)
        )
        for threshold in NULL_THRESHOLDS
    }
    return {"row_count": F.lit(True), **null_conditions}


def _build_check_results(schema: StructType) -> Column:
    """Build an array of the four check results from the counts, `processing_date`, `latest_date` and `lag_days`."""
    row_count = F.col("row_count")
    lag_days = F.col("lag_days")
    null_issues = F.array_compact(
        F.array(
            [
                null_threshold_message(threshold, F.col(threshold.name))
                for threshold in NULL_THRESHOLDS
            ]
        )
    )
    schema_issues = [
        finding.message for finding in compare_schema(schema) if not finding.passed
    ]
    stale_message = F.format_string(
        "The latest day, %s, is %d days old",
        F.col("latest_date").cast("string"),
        lag_days,
    )
    checks = [
        (
            "row_count",
            row_count,
            row_count == 0,
            no_data_message(F.col("processing_date")),
        ),
        (
            "nulls",
            F.size(null_issues),
            F.size(null_issues) > 0,
            F.array_join(null_issues, ", "),
        ),
        (
            "schema",
            F.lit(len(schema_issues)),
            F.lit(bool(schema_issues)),
            F.lit(", ".join(schema_issues)),
        ),
        ("freshness", lag_days, lag_days > MAX_LAG_DAYS, stale_message),
    ]
    results, prior_checks_passed = [], F.lit(True)
    for step, (name, observed, is_failed, violations) in enumerate(checks, start=1):
        results.append(
            F.struct(
                F.lit(step).alias("step"),
                F.lit(name).alias("check_name"),
                F.when(~prior_checks_passed, "skipped")
                .when(is_failed, "failed")
                .otherwise("passed")
                .alias("status"),
                F.when(prior_checks_passed, observed).cast("long").alias("observed"),
                F.when(prior_checks_passed & is_failed, violations).alias("violations"),
            )
        )
        prior_checks_passed = prior_checks_passed & ~is_failed
    return F.array(results)
