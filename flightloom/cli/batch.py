"""CLI commands for scheduled batch jobs."""

from argparse import Namespace
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession

from flightloom.cli.options import (
    AS_OF_OPTION,
    LAKE_OPTION,
    PROCESSED_OPTION,
    PROCESSING_DATE_OPTION,
    RESULT_OPTION,
    STATES_OPTION,
    STORE_OPTIONS,
    WAREHOUSE_OPTIONS,
    Commands,
    deliver,
    open_states,
    open_stores,
    open_warehouse,
    option,
    required,
)
from flightloom.errors import JobError
from flightloom.plans import aggregates
from flightloom.plans.backfill import (
    CheckpointStore,
    backfill,
    backfill_report,
    date_range,
)
from flightloom.plans.daily import (
    METRICS_TABLE_NAME,
    derive_daily_metrics,
    metrics_folders,
    refresh_day,
)
from flightloom.plans.end_to_end import run_platform
from flightloom.quality.checks import check_value_ranges, quarantine_bad_values
from flightloom.quality.gate import enforce_gate
from flightloom.schemas import DELIVERY
from flightloom.warehouse.lake import publish_day
from flightloom.warehouse.loads import load_days
from flightloom.warehouse.merge import refresh_summary
from flightloom.warehouse.repair import repair_days

commands = Commands()

TABLE_OPTION = option(
    "--table",
    default=METRICS_TABLE_NAME,
    help="table of the dataset (default: %(default)s)",
)
AGGREGATES_ROOT_OPTION = required("--aggregates", "root of the aggregate datasets")
AGGREGATE_JOBS = {
    "summary": aggregates.store_summary,
    "hourly": aggregates.store_hourly,
    "country": aggregates.store_countries,
    "anomalies": aggregates.store_anomalies,
    "sketches": aggregates.store_sketches,
}


@commands.add("metrics", PROCESSING_DATE_OPTION, STATES_OPTION, PROCESSED_OPTION)
def metrics(spark: SparkSession, options: Namespace) -> None:
    """Compute flight metrics for one processing date."""
    processed = metrics_folders(spark, options.processed)
    write_result = derive_daily_metrics(
        open_states(spark, options), processed, [options.processing_date]
    )
    print(f"{write_result.rows} rows written for {options.processing_date}")


@commands.add("publish", PROCESSING_DATE_OPTION, PROCESSED_OPTION, LAKE_OPTION)
def publish(spark: SparkSession, options: Namespace) -> None:
    """Publish one daily partition of processed metrics to the lake."""
    processed = metrics_folders(spark, options.processed)
    lake = metrics_folders(spark, options.lake)
    print(publish_day(processed, lake, options.processing_date))


@commands.add(
    "load-day",
    PROCESSING_DATE_OPTION,
    LAKE_OPTION,
    TABLE_OPTION,
    *WAREHOUSE_OPTIONS,
    option(
        "--append",
        action="store_true",
        help="add to what the table holds of the day, instead of replacing it",
    ),
)
def load_day(spark: SparkSession, options: Namespace) -> None:
    """Load one published daily partition into a table, creating the table from the file schema if needed."""
    lake = metrics_folders(spark, options.lake)
    warehouse = open_warehouse(spark, options)
    print(
        load_days(
            lake, [options.processing_date], warehouse, options.table, options.append
        )
    )


@commands.add(
    "refresh",
    PROCESSING_DATE_OPTION,
    STATES_OPTION,
    *STORE_OPTIONS,
    option(
        "--gate",
        action="store_true",
        help="end with all four quality checks, not only the row count",
    ),
    AS_OF_OPTION,
)
def refresh(spark: SparkSession, options: Namespace) -> None:
    """Compute, publish, load, summarize and validate the metrics for one processing date."""
    gate_as_of = (options.as_of or datetime.now(UTC)) if options.gate else None
    print(
        refresh_day(
            open_states(spark, options),
            open_stores(spark, options),
            options.processing_date,
            gate_as_of,
        )
    )


@commands.add("repair", LAKE_OPTION, TABLE_OPTION, *WAREHOUSE_OPTIONS, RESULT_OPTION)
def repair(spark: SparkSession, options: Namespace) -> None:
    """Reconcile a table with the lake and reload the daily partitions that differ."""
    table = open_warehouse(spark, options).table(options.table)
    deliver(
        repair_days(metrics_folders(spark, options.lake), table).orderBy(
            "ingestion_date"
        ),
        options,
    )


@commands.add(
    "backfill",
    required("--first", "first date", type=date.fromisoformat),
    required("--last", "last date, inclusive", type=date.fromisoformat),
    required(
        "--ledger", "folder that records finished steps; give the same one to resume"
    ),
    STATES_OPTION,
    *STORE_OPTIONS,
)
def backfill_days(spark: SparkSession, options: Namespace) -> None:
    """Backfill the daily pipeline over a date range."""
    stores = open_stores(spark, options)
    days = date_range(options.first, options.last)
    if not days:
        raise JobError("The first date is after the last")
    backfill(
        open_states(spark, options),
        stores,
        CheckpointStore(spark, options.ledger),
        days,
    )
    backfill_report(stores, days).orderBy("ingestion_date").show(len(days))


@commands.add(
    "platform",
    required("--snapshots", "Parquet location of the polled snapshots"),
    required(
        "--streams", "folder for the topic, the landed states and the streams' progress"
    ),
    *STORE_OPTIONS,
    RESULT_OPTION,
)
def platform(spark: SparkSession, options: Namespace) -> None:
    """Run the pipeline end to end, from polled snapshots to the country summary."""
    deliver(
        run_platform(options.snapshots, open_stores(spark, options), options.streams),
        options,
    )


@commands.add(
    "gate", TABLE_OPTION, PROCESSING_DATE_OPTION, AS_OF_OPTION, *WAREHOUSE_OPTIONS
)
def gate(spark: SparkSession, options: Namespace) -> None:
    """Run the four quality checks on a table for one processing date, stopping at the first failure."""
    table_df = open_warehouse(spark, options).table(options.table).read()
    for result in enforce_gate(
        table_df, options.processing_date, options.as_of or datetime.now(UTC)
    ):
        print(f"{result.check_name}: {result.status} (observed {result.observed})")


@commands.add(
    "check-values",
    STATES_OPTION,
    required("--quarantine", "folder for the rows with impossible values"),
    RESULT_OPTION,
)
def check_values(spark: SparkSession, options: Namespace) -> None:
    """Count malformed identifiers and out-of-range values, and copy the affected rows to quarantine."""
    states = open_states(spark, options)
    quarantine_bad_values(states, options.quarantine)
    deliver(check_value_ranges(states), options)


@commands.add(
    "aggregate",
    option("kinds", nargs="+", choices=AGGREGATE_JOBS),
    STATES_OPTION,
    AGGREGATES_ROOT_OPTION,
)
def aggregate(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the selected aggregate datasets, writing each to a subdirectory named after it."""
    states = open_states(spark, options)
    for kind in options.kinds:
        print(
            f"{kind}: {AGGREGATE_JOBS[kind](states, options.aggregates).count()} rows"
        )


@commands.add(
    "correct-summary",
    STATES_OPTION,
    required("--delivery", "Parquet location of a late delivery"),
    AGGREGATES_ROOT_OPTION,
)
def correct_summary(spark: SparkSession, options: Namespace) -> None:
    """Recompute the daily partitions of the country summary affected by late-arriving data."""
    summary = aggregates.summary_folders(spark, options.aggregates)
    days = refresh_summary(
        summary,
        open_states(spark, options),
        spark.read.schema(DELIVERY).parquet(options.delivery),
    )
    print(f"{len(days)} days recomputed:", *days)


@commands.add("cube", STATES_OPTION, *WAREHOUSE_OPTIONS)
def cube(spark: SparkSession, options: Namespace) -> None:
    """Rebuild the dashboard cube of totals by day, country and flight phase."""
    cube_df = aggregates.store_cube(
        open_states(spark, options), open_warehouse(spark, options)
    )
    print(f"{aggregates.CUBE_TABLE.name}: {cube_df.count()} rows")
