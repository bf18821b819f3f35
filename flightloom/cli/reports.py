"""CLI commands for running ad hoc SQL and predefined queries."""

import inspect
import json
from argparse import Namespace
from typing import Any

from pyspark.sql import SparkSession

from flightloom.analytics import queries as analytics
from flightloom.cli.options import (
    DATASET_OPTION,
    RESULT_OPTION,
    Commands,
    deliver,
    open_warehouse,
    option,
    required,
)
from flightloom.ingest import queries as ingest
from flightloom.learning import queries as learning
from flightloom.plans import queries as plans
from flightloom.quality import queries as quality
from flightloom.streaming import queries as streaming
from flightloom.warehouse import queries as warehouse
from flightloom.warehouse.statements import register_inputs, run_statement

commands = Commands()

QUERIES = {
    name: function
    for module in (ingest, streaming, plans, warehouse, quality, analytics, learning)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def parameter(text: str) -> tuple[str, Any]:
    """Parse a `NAME=VALUE` parameter. The value is read as JSON, falling back to a plain string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


@commands.add(
    "sql",
    option("statement", help="SQL text; parameters are written :name"),
    option(
        "--param",
        type=parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=parameter.__doc__,
    ),
    option("--data-dir", help="make this folder's input tables available by name"),
    option("--warehouse", help="make the dataset in this folder available"),
    DATASET_OPTION,
    RESULT_OPTION,
)
def sql(spark: SparkSession, options: Namespace) -> None:
    """Run a SQL statement against the stored tables."""
    if options.data_dir:
        register_inputs(spark, options.data_dir)
    if options.warehouse:
        open_warehouse(spark, options)
    result = run_statement(spark, options.statement, dict(options.param))
    deliver(result.rows, options)
    print(f"{result.row_count} rows")


@commands.add(
    "query",
    option("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"),
    required("--data-dir", "folder with the input tables"),
    RESULT_OPTION,
)
def query(spark: SparkSession, options: Namespace) -> None:
    """Run one of the library's predefined queries."""
    deliver(QUERIES[options.name](spark, options.data_dir), options)
