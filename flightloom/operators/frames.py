"""DataFrame helpers for conforming to a schema, filtering by date and building small DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from flightloom.functions.sql_text import quoted_name
from flightloom.schemas import STRING


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the schema's columns by name, casting existing columns and filling missing ones with null."""
    if df.schema.simpleString() == schema.simpleString():
        return df

    def build_cast_expr(field: StructField) -> str:
        name = quoted_name(field.name)
        return f"CAST({name if field.name in df.columns else 'NULL'} AS {field.dataType.simpleString()}) AS {name}"

    return df.selectExpr(*map(build_cast_expr, schema))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).limit(0), schema)


def filter_by_days(df: DataFrame, days: Iterable[date]) -> DataFrame:
    """Filter to the given ingestion dates. The predicate is pushed down for both string and date columns."""
    is_string = df.schema["ingestion_date"].dataType == STRING
    return df.where(
        F.col("ingestion_date").isin([str(day) if is_string else day for day in days])
    )


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a few report rows. Using Arrow avoids a Python worker for every partition."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def count_mismatches(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the `key` values whose row counts differ in `before` and `after`, with the difference as `rows_lost`."""
    deltas = before.select(key, F.lit(1).alias("rows")).union(
        after.select(key, F.lit(-1))
    )
    return (
        deltas.groupBy(key)
        .agg(F.sum("rows").alias("rows_lost"))
        .where("rows_lost != 0")
    )


def first_count_mismatch(before: DataFrame, after: DataFrame, key: str) -> Row | None:
    """Return an arbitrary row from `count_mismatches`, or None if all counts match."""
    return count_mismatches(before, after, key).head()


def content_checksum(df: DataFrame) -> Column:
    """Return an aggregate expression for an order-independent checksum of all rows, including duplicates."""
    columns = [F.col(quoted_name(name)) for name in df.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.sum(
        F.xxhash64(*columns, *(column.isNull() for column in columns)).cast(
            "decimal(38, 0)"
        )
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without reading data. For a plain scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
