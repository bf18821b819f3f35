"""Point-in-time metrics for scheduled batch runs, based on the rows ingested by each run's start time.

Raw rows are never joined to runs. They are first aggregated to one row per ingestion second or date.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import ingestion_day, utc_date


def with_visible_row_counts(
    runs: DataFrame, df: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Add a column per condition, counting the matching rows of `processing_date` visible at each run's start.

    Runs are unioned with per-second counts (at most 86,400 per day) and take their totals from a running sum.
    """
    counts_df = df.groupBy(
        ingestion_day().alias("processing_date"),
        F.col("ingestion_timestamp").alias("second"),
    ).agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )
    is_run = F.col("run_id").isNotNull()
    cumulative_window = Window.partitionBy("processing_date").orderBy("second")
    return (
        runs.withColumn("second", F.unix_seconds("started_at"))
        .unionByName(counts_df, allowMissingColumns=True)
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(cumulative_window), F.lit(0))
                for name in conditions
            }
        )
        .filter(is_run)
        .drop("second")
    )


def with_latest_day(runs: DataFrame, df: DataFrame) -> DataFrame:
    """Add the latest ingestion date visible to each run (`latest_date`) and its age (`lag_days`).

    This is the run's start date if that day's first row had already arrived, otherwise the most recent
    earlier date with data. The only unpartitioned window operates on calendar days, not on rows or runs.
    """
    run_start = F.unix_seconds("started_at")
    runs = runs.withColumn("day", utc_date(run_start))
    prior_days_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    calendar_df = (
        df.select(ingestion_day().alias("day"), "ingestion_timestamp")
        .unionByName(runs.select("day"), allowMissingColumns=True)
        .groupBy("day")
        .agg(F.min("ingestion_timestamp").alias("opened"))
        .withColumn(
            "day_before",
            F.max(F.when(F.col("opened").isNotNull(), F.col("day"))).over(
                prior_days_window
            ),
        )
    )
    return (
        runs.join(calendar_df, "day")
        .withColumn(
            "latest_date",
            F.when(F.col("opened") <= run_start, F.col("day")).otherwise(
                F.col("day_before")
            ),
        )
        .withColumn("lag_days", F.datediff("day", "latest_date"))
        .drop("day", "opened", "day_before")
    )


def audit_loads(states: DataFrame, runs: DataFrame) -> DataFrame:
    """For each day, count the rows its runs would write in append mode and the rows its last run missed."""
    loads_df = (
        with_visible_row_counts(runs, states, {"loaded": F.lit(True)})
        .groupBy(F.col("processing_date").alias("ingestion_date"))
        .agg(
            F.count("*").alias("run_count"),
            F.sum("loaded").alias("appended_rows"),
            F.max("loaded").alias("replaced_rows"),
        )
    )
    return (
        states.groupBy(ingestion_day().alias("ingestion_date"))
        .agg(F.count("*").alias("landed_rows"))
        .join(loads_df, "ingestion_date", "left")
        .fillna(0)
        .withColumn("missed_rows", F.col("landed_rows") - F.col("replaced_rows"))
    )
