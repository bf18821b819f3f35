"""Parquet tables bucketed and sorted by one column, so that joins on that column avoid a shuffle."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from flightloom.functions.sql_text import quote_string_literal
from flightloom.llm.corpus import SHUFFLE_CLEANUP_CONF
from flightloom.session import session_settings
from flightloom.sources.files import Location


class BucketedTable:
    """A table that stores its bucket count alongside the data, so later sessions can open it without a metastore."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        key: str,
        buckets: int | None = None,
    ):
        """Open the table at `path`, or create it with `buckets` buckets (default: one per shuffle partition)."""
        self._spark = spark
        self._folder = Location(spark, path).absolute()
        self._columns = columns
        self._key = key
        bucket_count_file = self._folder / "_buckets"
        if not bucket_count_file.exists():
            bucket_count_file.write_text(
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            )
        self.buckets = int(bucket_count_file.read_text())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in the returned DataFrame."""
        with self._in_catalog() as table_name:
            return self._spark.table(table_name)

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table. Each task writes one sorted file per bucket for which it has rows."""
        with self._in_catalog() as table_name, session_settings(
            self._spark, SHUFFLE_CLEANUP_CONF
        ):
            df.select(self._spark.table(table_name).columns).write.insertInto(
                table_name
            )

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register the table in the catalog and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
        """
        table_name = f"bucketed_{uuid.uuid4().hex}"
        self._spark.sql(
            f"CREATE TABLE {table_name} ({self._columns}) USING parquet OPTIONS (compression 'zstd') "
            f"CLUSTERED BY ({self._key}) SORTED BY ({self._key}) INTO {self.buckets} BUCKETS "
            f"LOCATION {quote_string_literal(self._folder.path)}"
        )
        try:
            yield table_name
        finally:
            self._spark.sql(f"DROP TABLE {table_name}")
