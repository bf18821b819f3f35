"""Run user-supplied SQL against stored tables."""

import logging
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from flightloom.sources.files import Location
from flightloom.sources.inputs import INPUT_SCHEMAS, input_path, read_input
from flightloom.workspace import materialize

log = logging.getLogger(__name__)


class StatementResult(NamedTuple):
    """A statement's result DataFrame (not collected to the driver) and its row count."""

    rows: DataFrame
    row_count: int


def register_inputs(spark: SparkSession, data_dir: str) -> None:
    """Register each input table found in `data_dir` as a temporary view of the same name."""
    for name in INPUT_SCHEMAS:
        if Location(spark, input_path(data_dir, name)).exists():
            read_input(spark, data_dir, name).createOrReplaceTempView(name)


def run_statement(
    spark: SparkSession, statement: str, parameters: Mapping[str, Any] | None = None
) -> StatementResult:
    """Execute a statement once. Named parameters (`:name`) are bound as values, never interpolated into the SQL."""
    df = materialize(spark.sql(statement, args=dict(parameters or {})))
    result = StatementResult(df, df.count())
    log.info("The statement returned %d rows", result.row_count)
    return result
