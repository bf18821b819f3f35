"""Command registration helpers and shared CLI options."""

from argparse import Namespace
from collections.abc import Callable
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flightloom.plans.daily import MetricsStores, metrics_folders, restore_summary_view
from flightloom.schemas import FLIGHT
from flightloom.warehouse.catalog import Warehouse

Option = tuple[tuple[str, ...], dict[str, Any]]
Handler = Callable[[SparkSession, Namespace], None]

PREVIEW_ROWS = 50


class Commands:
    """A group of CLI subcommands. Each handler's docstring is used as its help text."""

    def __init__(self) -> None:
        self._declared: list[tuple[str, tuple[Option, ...], Handler]] = []

    def add(self, name: str, *options: Option) -> Callable[[Handler], Handler]:
        """Return a decorator that registers a function as a command handler."""

        def decorator(handler: Handler) -> Handler:
            self._declared.append((name, options, handler))
            return handler

        return decorator

    def register(self, subparsers) -> None:
        """Add a subparser for each command in the group."""
        for name, options, handler in self._declared:
            parser = subparsers.add_parser(
                name, help=handler.__doc__, description=handler.__doc__
            )
            parser.set_defaults(run=handler)
            for flags, kwargs in options:
                parser.add_argument(*flags, **kwargs)


def option(*flags: str, **kwargs: Any) -> Option:
    """Define an option using the same arguments as `ArgumentParser.add_argument`."""
    return flags, kwargs


def required(flag: str, help_text: str, **kwargs: Any) -> Option:
    """Define a required option."""
    return option(flag, required=True, help=help_text, **kwargs)


def utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


PROCESSING_DATE_OPTION = option(
    "--processing-date", "--processing_date", required=True, type=date.fromisoformat
)
AS_OF_OPTION = option(
    "--as-of",
    type=utc_time,
    help="ISO time, UTC unless it says otherwise; by default now",
)
STATES_OPTION = required("--states", "Parquet location of the landed states")
PROCESSED_OPTION = required("--processed", "root of the processed area")
LAKE_OPTION = required("--lake", "root of the lake")
DATASET_OPTION = option(
    "--dataset",
    default="aviation",
    help="name of the warehouse dataset (default: %(default)s)",
)
WAREHOUSE_OPTIONS = (
    required("--warehouse", "folder of the warehouse dataset"),
    DATASET_OPTION,
)
STORE_OPTIONS = (PROCESSED_OPTION, LAKE_OPTION, *WAREHOUSE_OPTIONS)
RESULT_OPTION = option(
    "--output",
    help=f"new Parquet folder for the result; without it {PREVIEW_ROWS} rows are printed",
)


def open_states(spark: SparkSession, options: Namespace) -> DataFrame:
    """Read landed flight states from the `STATES_OPTION` path using the `FLIGHT` schema."""
    return spark.read.schema(FLIGHT).parquet(options.states)


def open_warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    """Open the dataset specified by `WAREHOUSE_OPTIONS`, restoring the tables and summary view from earlier runs."""
    warehouse = Warehouse(spark, options.dataset, options.warehouse)
    warehouse.restore_tables()
    restore_summary_view(warehouse)
    return warehouse


def open_stores(spark: SparkSession, options: Namespace) -> MetricsStores:
    """Open the processed, lake and warehouse stores specified by `STORE_OPTIONS`."""
    processed = metrics_folders(spark, options.processed)
    lake = metrics_folders(spark, options.lake)
    return MetricsStores(processed, lake, open_warehouse(spark, options))


def deliver(df: DataFrame, options: Namespace) -> None:
    """Write `df` as Parquet to the `RESULT_OPTION` path, or print a preview if no path is set."""
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
