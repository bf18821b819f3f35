"""CLI commands for loading, copying and maintaining stored data."""

from argparse import Namespace
from dataclasses import replace
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from flightloom.cli.options import (
    AS_OF_OPTION,
    RESULT_OPTION,
    STATES_OPTION,
    WAREHOUSE_OPTIONS,
    Commands,
    deliver,
    open_states,
    open_warehouse,
    option,
    required,
)
from flightloom.ingest.history import land_messages, republish_states
from flightloom.operators.file_trees import copy_tree
from flightloom.schemas import DELIVERY, FLIGHT, MESSAGE
from flightloom.sources.files import Location
from flightloom.sources.topics import open_topic
from flightloom.warehouse import housekeeping, lake
from flightloom.warehouse.catalog import RAW_FLIGHTS_TABLE, TableSpec
from flightloom.warehouse.exports import FORMATS, export_table
from flightloom.warehouse.folders import DayPartitionedDataset
from flightloom.warehouse.loads import WriteMode, load_files
from flightloom.warehouse.merge import merge_delivery
from flightloom.warehouse.versions import VersionedDayPartitions

commands = Commands()

SOURCE_OPTION = required("--source", "Parquet location to read")
TABLE_OPTION = option(
    "--table",
    default=RAW_FLIGHTS_TABLE.name,
    help="table of the dataset (default: %(default)s)",
)


@commands.add(
    "land", SOURCE_OPTION, required("--target", "folder of the landed states")
)
def land(spark: SparkSession, options: Namespace) -> None:
    """Decode archived messages into flight states and append the events not already in the target."""
    landed_states = land_messages(
        spark.read.schema(MESSAGE).parquet(options.source), options.target
    )
    print(f"{options.target} holds {landed_states.count()} states")


@commands.add(
    "republish",
    STATES_OPTION,
    required("--target", "kafka://host:port/topic, or a folder standing in for it"),
)
def republish(spark: SparkSession, options: Namespace) -> None:
    """Replay landed flight states to a topic for consumers that need historical data."""
    republish_states(open_states(spark, options), open_topic(options.target))


@commands.add(
    "dedupe",
    STATES_OPTION,
    required("--target", "folder for the kept states"),
    required("--quarantine", "folder for states without an address or a signal time"),
)
def dedupe(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate flight states by aircraft and contact time, and write the result."""
    target = DayPartitionedDataset(spark, options.target, housekeeping.DEDUPLICATED)
    write_result = housekeeping.deduplicate(
        open_states(spark, options), target, options.quarantine
    )
    print(f"{write_result.rows} states kept")


@commands.add(
    "create-table",
    required("--table", "name of the new table"),
    required(
        "--columns",
        "names and types, such as 'event_id STRING NOT NULL, seen_at TIMESTAMP'",
    ),
    option("--day", help="date or timestamp column to partition by"),
    option("--cluster-by", nargs="+", default=(), help="columns to order the files by"),
    *WAREHOUSE_OPTIONS,
)
def create_table(spark: SparkSession, options: Namespace) -> None:
    """Create an empty table if it does not exist. Subsequent loads need only the table name."""
    schema = StructType.fromDDL(options.columns)
    required_columns = tuple(field.name for field in schema if not field.nullable)
    spec = TableSpec(
        options.table,
        schema.toNullable(),
        options.day,
        tuple(options.cluster_by),
        required_columns,
    )
    print(open_warehouse(spark, options).create_table(spec).name)


@commands.add(
    "load",
    SOURCE_OPTION,
    TABLE_OPTION,
    *WAREHOUSE_OPTIONS,
    required("--quarantine", "folder for rows that lack a required field"),
    option(
        "--mode",
        choices=[mode.value for mode in WriteMode],
        default=WriteMode.APPEND.value,
    ),
    option(
        "--layout",
        choices=["landed", "table"],
        help="the files' schema (default: landed for a raw table)",
    ),
)
def load(spark: SparkSession, options: Namespace) -> None:
    """Load files into a table, creating it as a raw flights table if it does not exist."""
    table = open_warehouse(spark, options).create_table(
        replace(RAW_FLIGHTS_TABLE, name=options.table)
    )
    layout = options.layout or (
        "landed" if table.spec.schema == RAW_FLIGHTS_TABLE.schema else "table"
    )
    schema = FLIGHT if layout == "landed" else None
    row_count = load_files(
        table, options.source, options.quarantine, WriteMode(options.mode), schema
    )
    print(f"{row_count} rows loaded into {table.name}")


@commands.add(
    "merge",
    SOURCE_OPTION,
    TABLE_OPTION,
    *WAREHOUSE_OPTIONS,
    required("--work", "folder for this one delivery; give the same one to resume"),
)
def merge(spark: SparkSession, options: Namespace) -> None:
    """Merge late-arriving data into the raw table by event ID."""
    table = open_warehouse(spark, options).table(options.table)
    print(
        merge_delivery(
            table, spark.read.schema(DELIVERY).parquet(options.source), options.work
        )
    )


@commands.add(
    "export",
    TABLE_OPTION,
    *WAREHOUSE_OPTIONS,
    required("--target", "new folder for the files"),
    option(
        "--format",
        default="parquet",
        help=f"{', '.join(FORMATS)}, in any case (default: %(default)s)",
    ),
)
def export(spark: SparkSession, options: Namespace) -> None:
    """Export a warehouse table as files."""
    export_table(
        open_warehouse(spark, options).table(options.table).read(),
        options.target,
        options.format,
    )


@commands.add("copy", SOURCE_OPTION, required("--target", "new folder for the copy"))
def copy(spark: SparkSession, options: Namespace) -> None:
    """Rewrite a Parquet dataset to a new location, preserving its partition layout."""
    lake.copy_tree(spark, options.source, options.target)


@commands.add(
    "mirror",
    required("--source", "folder of any files"),
    required("--target", "prefix to copy them under"),
)
def mirror(spark: SparkSession, options: Namespace) -> None:
    """Recursively copy files of any format byte for byte, preserving their relative paths."""
    print(
        f"{copy_tree(Location(spark, options.source), Location(spark, options.target))} files copied"
    )


@commands.add(
    "manifest",
    required("--root", "folder that paths are relative to"),
    option("--prefix", default="", help="list only the paths that start with this"),
    option(
        "--totals",
        action="store_true",
        help="files, bytes and rows per folder instead of single files",
    ),
    RESULT_OPTION,
)
def manifest(spark: SparkSession, options: Namespace) -> None:
    """List the stored data files."""
    build_manifest = lake.folder_totals if options.totals else lake.list_files
    deliver(build_manifest(spark, options.root, options.prefix), options)


@commands.add(
    "compact",
    SOURCE_OPTION,
    required("--target", "folder of the compacted days, in versions"),
    option(
        "--file-bytes",
        type=int,
        default=housekeeping.TARGET_FILE_BYTES,
        help="size to aim for",
    ),
)
def compact(spark: SparkSession, options: Namespace) -> None:
    """Compact and cluster the daily partitions that have newly landed files."""
    landed_states = spark.read.schema(FLIGHT).parquet(options.source)
    days = housekeeping.compact(
        landed_states, VersionedDayPartitions(spark, options.target), options.file_bytes
    )
    print(f"{len(days)} days compacted:", *days)


@commands.add("archive", SOURCE_OPTION, *WAREHOUSE_OPTIONS)
def archive(spark: SparkSession, options: Namespace) -> None:
    """Append messages to the archive table."""
    housekeeping.archive_messages(
        open_warehouse(spark, options),
        spark.read.schema(MESSAGE).parquet(options.source),
    )


@commands.add(
    "expire",
    *WAREHOUSE_OPTIONS,
    AS_OF_OPTION,
    option(
        "--hours",
        type=float,
        default=housekeeping.RETENTION / timedelta(hours=1),
        help="(default: %(default)s)",
    ),
)
def expire(spark: SparkSession, options: Namespace) -> None:
    """Apply the retention policy to the archive table."""
    table = open_warehouse(spark, options).table(
        housekeeping.MESSAGE_ARCHIVE_TABLE.name
    )
    housekeeping.expire(
        table, options.as_of or datetime.now(UTC), timedelta(hours=options.hours)
    ).show()
