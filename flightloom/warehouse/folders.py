"""Date-partitioned Parquet datasets."""

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.operators.frames import conform_to_schema, empty_frame
from flightloom.sources.files import Location

# Placeholder for a null value in a partition path.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteResult(NamedTuple):
    """The row count and partition dates of a completed write."""

    rows: int
    days: frozenset[date | None]


def write_with_metrics(
    df: DataFrame, day_column: str | None, write: Callable[[DataFrame], None]
) -> WriteResult:
    """Call `write` on `df`, collecting the row count and partition dates in the same pass."""
    observation = Observation()
    day = (F.col(day_column) if day_column else F.lit(None)).cast("date")
    metric_exprs = {
        "rows": F.count("*"),
        "days": F.collect_set(day),
        "undated": F.count_if(day.isNull()),
    }
    write(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    null_partition = [None] if day_column and metrics.get("undated") else []
    return WriteResult(
        metrics.get("rows", 0), frozenset([*metrics.get("days", ()), *null_partition])
    )


@dataclass(frozen=True)
class DayPartitionedDataset:
    """A dataset stored as `root/day_column=DATE/`.

    Writes do not repartition by date: each task writes its own file for every date in its input.
    """

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str = "ingestion_date"

    def day_path(self, day: date) -> str:
        """Return the partition path for `day`."""
        return self._folder(day).path

    def has_day(self, day: date) -> bool:
        """Return whether the partition for `day` contains data files."""
        return self._folder(day).any_name() is not None

    def read(self) -> DataFrame:
        """Read all partitions using the declared schema."""
        return self._read([self.root] if self._root.exists() else [])

    def read_days(self, days: Collection[date]) -> DataFrame:
        """Read the given date partitions without listing any others. Missing partitions are skipped."""
        return self._read([self.day_path(day) for day in days if self.has_day(day)])

    def replace_days(self, df: DataFrame, days: Collection[date] = ()) -> WriteResult:
        """Overwrite the partitions in `df` and truncate any of `days` missing from it. Other partitions are unchanged.

        Existing files are replaced only after all tasks have succeeded.
        """
        result = write_with_metrics(
            conform_to_schema(df, self.schema), self.day_column, self._write
        )
        for day in filter(self.has_day, set(days) - result.days):
            empty_frame(self.spark, self.schema).drop(self.day_column).write.parquet(
                self.day_path(day), "overwrite"
            )
        return result

    @cached_property
    def _root(self) -> Location:
        return Location(self.spark, self.root)

    def _folder(self, day: date) -> Location:
        return self._root / f"{self.day_column}={day.isoformat()}"

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_frame(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.root)
        return conform_to_schema(reader.parquet(*paths), self.schema)

    def _write(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.root, mode="overwrite", partitionBy=self.day_column)
