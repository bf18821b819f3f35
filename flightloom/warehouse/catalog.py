"""The warehouse: a dataset of Parquet tables and views in the session catalog."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from flightloom import schemas
from flightloom.errors import TableDefinitionError
from flightloom.functions.clock import utc_date
from flightloom.functions.sql_text import quoted_name, quote_string_literal
from flightloom.operators.frames import conform_to_schema
from flightloom.session import session_settings
from flightloom.sources.files import Location
from flightloom.warehouse.folders import NULL_PARTITION, WriteResult, write_with_metrics
from flightloom.workspace import materialize, create_scratch_folder

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"
DECLARATION_PROPERTY = "flightloom.declaration"
PARTITION_DAY_COLUMN = "partition_day"


@dataclass(frozen=True)
class TableSpec:
    """A table definition: schema, date partitioning, clustering columns and required (non-null) columns.

    `day_column` is a date, or a timestamp partitioned by its UTC date. An invalid spec raises `TableDefinitionError`.
    """

    name: str
    schema: StructType
    day_column: str | None = "ingestion_date"
    cluster_by: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    def __post_init__(self):
        types = schemas.field_types(self.schema)
        referenced_columns = [
            *filter(None, [self.day_column]),
            *self.cluster_by,
            *self.required,
        ]
        errors = [
            f"it has no column {name}"
            for name in referenced_columns
            if name not in types
        ]
        if not re.fullmatch(r"[^\W_]\w*", self.name, re.ASCII):
            errors.append(
                "its name must consist of letters, digits and inner underscores"
            )
        if len({name.lower() for name in [*types, PARTITION_DAY_COLUMN]}) <= len(
            self.schema
        ):
            errors.append(
                f"its column names must differ from each other and from {PARTITION_DAY_COLUMN}"
            )
        if types.get(self.day_column, schemas.DATE) not in (
            schemas.DATE,
            schemas.TIMESTAMP,
        ):
            errors.append(f"{self.day_column} is neither a date nor a timestamp")
        if not all(
            isinstance(types.get(name, schemas.DATE), AtomicType)
            for name in self.cluster_by
        ):
            errors.append("it can be clustered only by plain values")
        if not types.keys() - {self.partition_column}:
            errors.append("it needs a column besides its day")
        if errors:
            raise TableDefinitionError(
                f"Cannot declare the table {self.name}: {'; '.join(errors)}"
            )

    @property
    def partition_column(self) -> str | None:
        """The partition column: `day_column`, or a derived date column if `day_column` is a timestamp."""
        is_timestamp = (
            schemas.field_types(self.schema).get(self.day_column) == schemas.TIMESTAMP
        )
        return PARTITION_DAY_COLUMN if is_timestamp else self.day_column

    def to_json(self) -> str:
        """Serialize the spec to JSON."""
        return json.dumps(vars(self) | {"schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableSpec:
        """Deserialize a spec produced by `to_json`."""
        data = json.loads(text)
        schema = StructType.fromJson(data["schema"])
        return cls(
            data["name"],
            schema,
            data["day_column"],
            tuple(data["cluster_by"]),
            tuple(data["required"]),
        )


RAW_FLIGHTS_TABLE = TableSpec(
    "raw_flights",
    schemas.RAW_FLIGHTS,
    cluster_by=("origin_country", "icao24"),
    required=("event_id", "icao24"),
)
FLIGHT_METRICS_TABLE = TableSpec("flight_metrics", schemas.FLIGHT_METRICS)


class Warehouse:
    """A dataset (Spark database) with tables stored under `location`, created if it does not exist.

    Without a metastore, Spark's catalog lasts only as long as the session. Table specs are therefore
    also persisted in the dataset's folder so that `restore_tables` can re-register the tables.
    """

    def __init__(self, spark: SparkSession, dataset: str, location: str):
        self.spark, self.dataset = spark, dataset
        self.location = Location(spark, location).absolute()
        self._declarations = self.location / "_tables"
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted_name(dataset)} LOCATION {quote_string_literal(self.location.path)}"
        )

    def restore_tables(self) -> None:
        """Re-register tables from earlier sessions that are missing from the catalog."""
        for name in self._declarations.names():
            self.create_table(
                TableSpec.from_json((self._declarations / name).read_text())
            )

    def table_names(self) -> list[str]:
        """Return the names of the tables declared in this dataset."""
        return [name.removesuffix(".json") for name in self._declarations.names()]

    def qualified(self, name: str) -> str:
        """Return the qualified name of a table or view in this dataset, quoted for use in SQL."""
        return f"{quoted_name(self.dataset)}.{quoted_name(name)}"

    def table(self, name: str) -> Table:
        """Return a handle to a table in this dataset. The table does not have to exist yet."""
        return Table(self.spark, self.qualified(name))

    def create_table(self, spec: TableSpec) -> Table:
        """Create the table if it does not exist. A table from this or an earlier session keeps its spec and data."""
        table = self.table(spec.name)
        folder = self.location / spec.name
        spec_file = self._declarations / f"{spec.name}.json"
        if table.exists():
            return table
        if spec_file.exists():
            spec = TableSpec.from_json(spec_file.read_text())
        types = schemas.field_types(spec.schema) | (
            {spec.partition_column: schemas.DATE} if spec.day_column else {}
        )
        columns = ", ".join(
            f"{quoted_name(name)} {data_type.simpleString()}"
            for name, data_type in types.items()
        )
        partition_clause = (
            f"PARTITIONED BY ({quoted_name(spec.partition_column)})"
            if spec.day_column
            else ""
        )
        folder.make_folder()
        # Hex-encode the spec, or Spark would redact the property if a column had a name such as "token" or "url".
        properties = f"'{DECLARATION_PROPERTY}' = '{spec.to_json().encode().hex()}'"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({columns}) USING parquet {partition_clause} "
            f"LOCATION {quote_string_literal(folder.path)} TBLPROPERTIES ({properties})"
        )
        if not spec_file.exists():
            spec_file.write_text(spec.to_json())
        if spec.day_column and folder.any_name():
            self.spark.catalog.recoverPartitions(table.name)
        return table

    def replace_view(self, name: str, query: str) -> None:
        """Create or replace a view."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.qualified(name)} AS {query}")


class Table:
    """A catalog table. Writes resolve columns by name and follow the declared partitioning and clustering."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.name = spark, name

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read the table with columns in their declared order; by default Spark puts the partition column last."""
        return self.spark.table(self.name).selectExpr(
            *map(quoted_name, self.spec.schema.names)
        )

    @cached_property
    def spec(self) -> TableSpec:
        """The spec stored in the table properties. For tables created elsewhere, only the schema and partitioning."""
        if spec_hex := dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()
        ).get(DECLARATION_PROPERTY):
            return TableSpec.from_json(bytes.fromhex(spec_hex).decode())
        day_columns = (
            c.name
            for c in self.spark.catalog.listColumns(self.name)
            if c.isPartition and c.dataType == "date"
        )
        return TableSpec(
            "undeclared", self.spark.table(self.name).schema, next(day_columns, None)
        )

    @property
    def required(self) -> list[str]:
        """The columns that must be non-null for a row to be loaded. Parquet tables do not enforce this constraint."""
        return list(self.spec.required)

    @property
    def day_column(self) -> str | None:
        """The date column that the table is partitioned by, if any."""
        return self.spec.partition_column

    def days(self) -> list[date | None]:
        """List partition dates in ascending order from catalog metadata only. The null partition is last, as None."""
        values = sorted(
            row[0].partition("=")[2]
            for row in self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        )
        return [
            None if value == NULL_PARTITION else date.fromisoformat(value)
            for value in values
        ]

    def describe(self) -> DataFrame:
        """Return one row per declared column with its type, its roles in the spec and its non-null count."""
        spec = self.spec
        cluster_positions = {
            name: position for position, name in enumerate(spec.cluster_by, start=1)
        }
        column_summaries = [
            F.struct(
                F.lit(spec.name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.name in spec.required).alias("is_required"),
                F.lit(field.name == spec.day_column).alias("is_partition"),
                F.lit(cluster_positions.get(field.name))
                .cast("int")
                .alias("cluster_position"),
                F.count(quoted_name(field.name)).alias("value_count"),
            )
            for field in self.read().schema
        ]
        return (
            self.read()
            .agg(F.array(column_summaries).alias("lines"))
            .select(F.inline("lines"))
        )

    def append(self, df: DataFrame) -> WriteResult:
        """Append `df` to the table."""
        return self._insert(df, overwrite=False)

    def replace_all(self, df: DataFrame) -> WriteResult:
        """Overwrite the whole table with `df`. Existing data is preserved if evaluating `df` fails."""
        if self.day_column:
            return self.replace_days(df, self.days())
        # Materialize first, because Spark truncates an unpartitioned table before computing the new rows.
        return self._insert(materialize(df), overwrite=True)

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> WriteResult:
        """Overwrite the partitions in `df` and drop any of `days` missing from it. Other partitions are unchanged."""
        if self.day_column is None:
            raise ValueError(f"{self.name} is not partitioned by day")
        with session_settings(self.spark, {OVERWRITE_MODE: "dynamic"}):
            result = self._insert(df, overwrite=True)
        self.drop_days(set(days) - result.days)
        return result

    def drop_days(self, days: Collection[date]) -> None:
        """Drop the given date partitions. Each is truncated first, as dropping alone would leave its data files."""
        existing_days = set(days).intersection(self.days()) if days else ()
        values = ("null" if day is None else f"'{day}'" for day in existing_days)
        partitions = [
            f"PARTITION ({quoted_name(self.day_column)} = {value})" for value in values
        ]
        if not partitions:
            return
        nulls = ", ".join("NULL" for _ in self.spark.table(self.name).columns[1:])
        with session_settings(self.spark, {OVERWRITE_MODE: "static"}):
            for partition in partitions:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} {partition} SELECT {nulls} LIMIT 0"
                )
        self.spark.sql(
            f"ALTER TABLE {self.name} DROP IF EXISTS {', '.join(partitions)}"
        )

    def _insert(self, df: DataFrame, overwrite: bool) -> WriteResult:
        if self.day_column == PARTITION_DAY_COLUMN:
            timestamp = F.col(quoted_name(self.spec.day_column))
            df = conform_to_schema(df, self.spec.schema).withColumn(
                PARTITION_DAY_COLUMN, utc_date(F.unix_seconds(timestamp))
            )
        df = conform_to_schema(df, self.spark.table(self.name).schema)
        if cluster_by := self.spec.cluster_by:
            # Rebalancing co-locates rows with the same key but still splits skewed partitions.
            partition_cols = [self.day_column] if self.day_column else []
            df = df.hint(
                "rebalance", *partition_cols, cluster_by[0]
            ).sortWithinPartitions(*partition_cols, *cluster_by)
        return write_with_metrics(
            df,
            self.day_column,
            lambda out_df: out_df.write.insertInto(self.name, overwrite),
        )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty, temporary warehouse whose files last for the lifetime of the application."""
    return Warehouse(
        spark,
        f"flightloom_{uuid.uuid4().hex}",
        create_scratch_folder(spark, "warehouse"),
    )
