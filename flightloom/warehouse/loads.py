"""Load files and DataFrames into warehouse tables."""

import hashlib
import logging
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from enum import Enum
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.errors import LoadRejectedError
from flightloom.operators.frames import estimated_bytes
from flightloom.schemas import DATE, field_types, record
from flightloom.warehouse.catalog import Table, TableSpec, Warehouse
from flightloom.warehouse.folders import DayPartitionedDataset

log = logging.getLogger(__name__)


class WriteMode(Enum):
    """How a load handles existing rows in the target table."""

    APPEND = "append"
    TRUNCATE = "truncate"
    IF_EMPTY = "if-empty"


@dataclass(frozen=True)
class LoadReport:
    """The target table, row count and input file size of a partition load."""

    table: str
    rows_loaded: int
    bytes_loaded: int


def split_incomplete(
    df: DataFrame, required: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows with all required fields and rejected rows with a `reason`. Both filters are pushed down."""
    missing = F.concat_ws(", ", *(F.when(F.isnull(name), name) for name in required))
    is_complete = reduce(operator.and_, map(F.isnotnull, required), F.lit(True))
    return df.filter(is_complete), df.filter(~is_complete).withColumn(
        "reason", F.concat(F.lit("missing "), missing)
    )


def load_files(
    table: Table,
    source: str,
    quarantine: str,
    mode: WriteMode = WriteMode.APPEND,
    source_schema: StructType | None = None,
) -> int:
    """Load Parquet files into an existing table and return the number of rows written.

    Files are read with `source_schema` (default: the table's schema), without schema inference. Rows missing
    a required field are quarantined in a `load` partition keyed by a hash of the table name and input file
    paths, so a retry overwrites them.
    """
    if mode is WriteMode.IF_EMPTY and not table.read().isEmpty():
        raise LoadRejectedError(f"{table.name} is not empty")
    df = table.spark.read.schema(source_schema or table.read().schema).parquet(source)
    valid_df, rejected_df = split_incomplete(df, table.required)
    load_id = hashlib.sha256(
        "\n".join([table.name, *sorted(df.inputFiles())]).encode()
    ).hexdigest()
    rejected_df.write.parquet(
        f"{quarantine}/load=files-{load_id[:16]}", mode="overwrite"
    )
    result = (
        table.replace_all(valid_df)
        if mode is WriteMode.TRUNCATE
        else table.append(valid_df)
    )
    log.info(
        "Loaded %d rows from %s into %s (%s)",
        result.rows,
        source,
        table.name,
        mode.value,
    )
    return result.rows


def load_days(
    source: DayPartitionedDataset,
    days: list[date],
    warehouse: Warehouse,
    table_name: str,
    append: bool = False,
) -> LoadReport:
    """Load date partitions into a table, creating it from the source files' schema if needed.

    By default the partitions are overwritten, which makes the load idempotent. With `append`, loading
    a partition twice duplicates its rows.
    """
    table = warehouse.table(table_name)
    paths = [source.day_path(day) for day in days if source.has_day(day)]
    report = LoadReport(table.name, 0, 0)
    if paths:
        df = source.spark.read.option("basePath", source.root).parquet(*paths)
        schema = record(**field_types(df.schema) | {source.day_column: DATE})
        warehouse.create_table(TableSpec(table_name, schema, source.day_column))
        result = table.append(df) if append else table.replace_days(df, days)
        report = LoadReport(table.name, result.rows, estimated_bytes(df))
    elif not append and table.exists():
        table.drop_days(days)
    log.info("%s", report)
    return report
