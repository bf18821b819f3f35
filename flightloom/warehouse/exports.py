"""Export tables as Parquet, CSV, JSON Lines or Avro, and read the exports back."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from flightloom.errors import UnsupportedFormatError
from flightloom.schemas import INT, STRING, field_types, record

FORMATS = ("parquet", "csv", "json", "avro")

# Spark rejects the short name "avro" without spark-avro, although recent versions bundle the format class.
AVRO_SOURCE = "org.apache.spark.sql.avro.AvroFileFormat"

# RFC 4180 quoting with no whitespace trimming. Null is written as an empty field, an empty string as "".
CSV_OPTIONS = {
    "header": True,
    "sep": ",",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# By default, text formats truncate timestamps to milliseconds.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
FORMAT_OPTIONS = {"csv": CSV_OPTIONS | TIMESTAMP_OPTIONS, "json": TIMESTAMP_OPTIONS}


def export_table(rows: DataFrame, target: str, file_format: str = "parquet") -> None:
    """Write all rows to the new folder `target`. Each file contains all columns and can be read independently.

    CSV does not support nested types, so CSV exports serialize arrays, maps and structs as JSON strings.
    """
    source = _data_source(rows.sparkSession, file_format)
    if source == "csv":
        rows = rows.withColumns(
            {name: F.to_json(name) for name in _nested_fields(rows.schema)}
        )
    rows.write.save(
        target, source, mode="errorifexists", **FORMAT_OPTIONS.get(source, {})
    )


def read_export(
    spark: SparkSession, path: str, schema: StructType, file_format: str = "parquet"
) -> DataFrame:
    """Read an export written by `export_table`, restoring the original values."""
    source = _data_source(spark, file_format)
    if source != "csv":
        return spark.read.load(path, source, schema, **FORMAT_OPTIONS.get(source, {}))
    nested_columns = _nested_fields(schema)
    csv_schema = record(**field_types(schema) | dict.fromkeys(nested_columns, STRING))
    # Empty fields are always read as null. A unique nullValue stops quoted empty strings from becoming null too.
    df = spark.read.load(
        path,
        source,
        csv_schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        **FORMAT_OPTIONS[source],
    )
    return df.withColumns(
        {name: F.from_json(name, schema[name].dataType) for name in nested_columns}
    )


def _data_source(spark: SparkSession, file_format: str) -> str:
    name = file_format.lower()
    if name not in FORMATS:
        raise UnsupportedFormatError(
            f"Unknown format {file_format!r}; choose one of {', '.join(FORMATS)}"
        )
    if name != "avro":
        return name
    try:
        spark.read.load([], AVRO_SOURCE, record(probe=INT))
    except (PySparkException, Py4JJavaError) as exc:
        raise UnsupportedFormatError(
            "This Spark installation cannot write Avro; add the spark-avro package"
        ) from exc
    return AVRO_SOURCE


def _nested_fields(schema: StructType) -> list[str]:
    return [
        field.name
        for field in schema
        if isinstance(field.dataType, ArrayType | MapType | StructType)
    ]
