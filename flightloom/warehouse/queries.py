"""Warehouse jobs that run against the input tables in a data directory."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.analytics.traffic import flight_metrics
from flightloom.errors import TableDefinitionError
from flightloom.ingest.history import PARTITION_COLUMNS
from flightloom.operators.frames import conform_to_schema, local_frame
from flightloom.plans.aggregates import store_summary, summary_folders
from flightloom.schemas import (
    BATCH_RUN,
    DATE,
    DELIVERY,
    FLIGHT,
    FLIGHT_METRICS,
    INT,
    LONG,
    RAW_FLIGHTS,
    VERDICT,
    record,
)
from flightloom.sources.files import Location
from flightloom.sources.inputs import (
    input_path,
    read_delivery,
    read_messages,
    read_states,
)
from flightloom.warehouse.catalog import (
    FLIGHT_METRICS_TABLE,
    RAW_FLIGHTS_TABLE,
    TableSpec,
    create_scratch_warehouse,
)
from flightloom.warehouse.exports import export_table, read_export
from flightloom.warehouse.folders import DayPartitionedDataset
from flightloom.warehouse.housekeeping import (
    DEDUPLICATED,
    archive_messages,
    deduplicate,
    expire,
)
from flightloom.warehouse.lake import copy_tree, relative_folder, folder_totals
from flightloom.warehouse.loads import load_days, load_files
from flightloom.warehouse.merge import merge_delivery, reconcile, refresh_summary
from flightloom.warehouse.statements import register_inputs, run_statement
from flightloom.workspace import create_scratch_folder

log = logging.getLogger(__name__)

DAYS_TO_LOAD = (date(2024, 3, 5), date(2024, 3, 6), date(2024, 3, 6))
EXPIRY_TIME = datetime(2024, 3, 9, 12, tzinfo=UTC)

# Warehouse table specs for the non-message input tables.
INPUT_TABLES = {
    "flight_states": TableSpec(
        "states", FLIGHT, None, cluster_by=("icao24", "callsign")
    ),
    "staged_flights": TableSpec(
        "deliveries", DELIVERY, "ingestion_date", required=("event_id", "icao24")
    ),
    "anomaly_reviews": TableSpec(
        "reviews",
        VERDICT,
        "reviewed_at",
        cluster_by=("event_id",),
        required=("is_fault",),
    ),
    "batch_runs": TableSpec("runs", BATCH_RUN, None),
}

POSITION_SOURCES_STATEMENT = """
SELECT CAST(ingestion_date AS DATE) AS flight_date, position_source,
       count(*) AS state_count, count(DISTINCT icao24) AS unique_aircraft,
       count_if(longitude IS NULL OR latitude IS NULL) AS unlocated_count
FROM flight_states
WHERE ingestion_date BETWEEN :first_date AND :last_date AND origin_country IS DISTINCT FROM :excluded_country
GROUP BY ALL
"""
POSITION_SOURCES_PARAMETERS = {
    "first_date": "2024-03-01",
    "last_date": "2024-03-09",
    "excluded_country": "Îles d'Elthandia",
}


def raw_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the raw table and load the landed states. Creation is idempotent, so repeating it preserves the rows."""
    warehouse = create_scratch_warehouse(spark)
    source = input_path(data_dir, "flight_states")
    table = warehouse.create_table(RAW_FLIGHTS_TABLE)
    load_files(
        table, source, create_scratch_folder(spark, "quarantine"), source_schema=FLIGHT
    )
    return warehouse.create_table(RAW_FLIGHTS_TABLE).read()


def create_declared_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, load and describe the `INPUT_TABLES`.

    Also attempts a conflicting and an invalid table definition, both of which must leave the warehouse unchanged.
    """
    warehouse = create_scratch_warehouse(spark)
    quarantine = create_scratch_folder(spark, "quarantine")
    for source, spec in INPUT_TABLES.items():
        warehouse.create_table(spec)
        load_files(
            warehouse.table(spec.name),
            input_path(data_dir, source),
            f"{quarantine}/{spec.name}",
        )
    warehouse.create_table(TableSpec("reviews", BATCH_RUN, None))
    try:
        warehouse.create_table(TableSpec("broken", BATCH_RUN, "ingestion_date"))
    except TableDefinitionError as error:
        log.warning("%s", error)
    return reduce(
        DataFrame.union,
        (warehouse.table(name).describe() for name in warehouse.table_names()),
    )


def load_day_append(
    spark: SparkSession, data_dir: str, days: Sequence[date] = DAYS_TO_LOAD
) -> DataFrame:
    """Append published metrics to a new table one day at a time, and report statistics after each load."""
    lake = DayPartitionedDataset(
        spark, create_scratch_folder(spark, "lake"), FLIGHT_METRICS
    )
    warehouse = create_scratch_warehouse(spark)
    lake.replace_days(flight_metrics(read_states(spark, data_dir)))
    table = warehouse.table(FLIGHT_METRICS_TABLE.name)
    load_stats = []
    for load_no, day in enumerate(days, start=1):
        report = load_days(
            lake, [day], warehouse, FLIGHT_METRICS_TABLE.name, append=True
        )
        count_exprs = (F.count_if(F.col("ingestion_date") == day), F.count("*"))
        day_rows, table_rows = (
            table.read().agg(*count_exprs).first() if table.exists() else (0, 0)
        )
        load_stats.append(
            (
                load_no,
                day,
                report.rows_loaded,
                report.bytes_loaded,
                day_rows,
                table_rows,
            )
        )
    schema = record(
        load_no=INT,
        ingestion_date=DATE,
        rows_loaded=LONG,
        bytes_loaded=LONG,
        day_rows=LONG,
        table_rows=LONG,
    )
    return local_frame(spark, load_stats, schema)


def copy_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the states partitioned by day and hour, copy the dataset, and summarize each partition of the copy."""
    root = create_scratch_folder(spark, "copy")
    source = f"{root}/flights"
    target = f"{root}/backup/flights"
    read_states(spark, data_dir).hint(
        "rebalance", *PARTITION_COLUMNS
    ).write.partitionBy(*PARTITION_COLUMNS).parquet(source)
    copy_tree(spark, source, target)
    copied_df = spark.read.schema(FLIGHT).parquet(target)
    files = copied_df.filter(F.col("_metadata.row_index") == 0).select(
        *PARTITION_COLUMNS, "_metadata.file_path"
    )
    folders = files.select(
        *PARTITION_COLUMNS,
        relative_folder(Location(spark, target), "file_path").alias("relative_path"),
    )
    return (
        copied_df.groupBy(*PARTITION_COLUMNS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("event_id").alias("event_count"),
            F.min("ingestion_timestamp").alias("first_ingestion"),
            F.max("ingestion_timestamp").alias("last_ingestion"),
        )
        .join(folders.distinct(), list(PARTITION_COLUMNS))
        .select(
            "relative_path",
            "row_count",
            "event_count",
            "first_ingestion",
            "last_ingestion",
        )
    )


def file_manifest(
    spark: SparkSession, data_dir: str, prefix: str = "flights/"
) -> DataFrame:
    """Write landed and delivered states to one lake, and return per-folder file totals under `prefix`."""
    root = create_scratch_folder(spark, "lake")
    DayPartitionedDataset(spark, f"{root}/flights/raw", FLIGHT).replace_days(
        read_states(spark, data_dir)
    )
    DayPartitionedDataset(spark, f"{root}/staging", DELIVERY).replace_days(
        read_delivery(spark, data_dir)
    )
    return folder_totals(spark, root, prefix)


def dedupe_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the landed states by aircraft and signal time, and store the result partitioned by day."""
    deduplicated = DayPartitionedDataset(
        spark, create_scratch_folder(spark, "deduplicated"), DEDUPLICATED
    )
    deduplicate(
        read_states(spark, data_dir),
        deduplicated,
        create_scratch_folder(spark, "quarantine"),
    )
    return deduplicated.read()


def expire_messages(
    spark: SparkSession, data_dir: str, as_of: datetime = EXPIRY_TIME
) -> DataFrame:
    """Archive the messages, apply the retention policy, and report removed and retained counts per topic partition."""
    archive = archive_messages(
        create_scratch_warehouse(spark), read_messages(spark, data_dir)
    )
    removed_stats = expire(archive, as_of)
    retained_stats = (
        archive.read()
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("kept_count"),
            F.sum(F.length("payload")).alias("kept_bytes"),
            F.min("msg_offset").alias("first_offset"),
            F.min("broker_time").alias("oldest_time"),
        )
    )
    count_columns = ["kept_count", "removed_count", "kept_bytes"]
    report = retained_stats.join(removed_stats, "topic_partition", "full").fillna(
        0, subset=count_columns
    )
    return report.select(
        "topic_partition", *count_columns, "first_offset", "oldest_time"
    )


def export_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as Parquet and read it back."""
    return _round_trip_export(_build_raw_table(spark, data_dir), "PARQUET")


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as CSV and read it back."""
    return _round_trip_export(_build_raw_table(spark, data_dir), "CSV")


def export_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw table as Avro container files and read it back."""
    return _round_trip_export(_build_raw_table(spark, data_dir), "AVRO")


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the landed states, including array columns, as JSON Lines and read them back."""
    return _round_trip_export(read_states(spark, data_dir), "JSON")


def run_sql_query(
    spark: SparkSession,
    data_dir: str,
    statement: str = POSITION_SOURCES_STATEMENT,
    parameters: Mapping[str, Any] = POSITION_SOURCES_PARAMETERS,
) -> DataFrame:
    """Run a SQL statement against the input tables. The default returns daily counts per position source."""
    register_inputs(spark, data_dir)
    return run_statement(spark, statement, parameters).rows


def reconcile_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each event in the late delivery as new, unchanged or changed, and list the changed columns."""
    return reconcile(read_states(spark, data_dir), read_delivery(spark, data_dir))


def upsert_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the deduplicated landed events into the raw table, upsert the late delivery, and return the result."""
    table = create_scratch_warehouse(spark).create_table(RAW_FLIGHTS_TABLE)
    table.append(_read_raw_rows(spark, data_dir).distinct())
    merge_delivery(
        table, read_delivery(spark, data_dir), create_scratch_folder(spark, "merge")
    )
    return table.read()


def refresh_summary_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the country summary by day, then refresh the partitions affected by the late delivery."""
    states = read_states(spark, data_dir)
    root = create_scratch_folder(spark, "aggregates")
    store_summary(states, root)
    summary = summary_folders(spark, root)
    refresh_summary(summary, states, read_delivery(spark, data_dir))
    return summary.read()


def _read_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_to_schema(
        read_states(spark, data_dir).filter(F.col("icao24").isNotNull()), RAW_FLIGHTS
    )


def _build_raw_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the raw table without clustering, since a full export does not benefit from it."""
    table = create_scratch_warehouse(spark).create_table(
        TableSpec(RAW_FLIGHTS_TABLE.name, RAW_FLIGHTS)
    )
    table.append(_read_raw_rows(spark, data_dir))
    return table.read()


def _round_trip_export(table: DataFrame, file_format: str) -> DataFrame:
    spark = table.sparkSession
    target = f"{create_scratch_folder(spark, 'export')}/{file_format.lower()}"
    export_table(table, target, file_format)
    return read_export(spark, target, table.schema, file_format)
