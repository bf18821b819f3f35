"""Versioned datasets that support full or per-day overwrites with concurrent readers."""

import json
from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightloom.operators.frames import empty_frame
from flightloom.sources.files import Location
from flightloom.warehouse.folders import NULL_PARTITION

COMMIT_MARKER = "_COMMITTED"


class _VersionStore:
    """A store of numbered version directories. Readers use the highest version with a commit marker.

    A partially written version is invisible to readers and is overwritten on retry.
    """

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        self._root = Location(spark, path)
        self._prefix = prefix

    def version_path(self, version: int) -> str:
        """Return the directory path of a version."""
        return self._folder(version).path

    def has(self, version: int) -> bool:
        """Return whether the version is committed."""
        return (self._folder(version) / COMMIT_MARKER).exists()

    def latest(self) -> int | None:
        """Return the highest committed version, or None if there is none."""
        suffixes = (name.removeprefix(self._prefix) for name in self._root.names())
        return next(
            filter(
                self.has,
                sorted(
                    (int(suffix) for suffix in suffixes if suffix.isdigit()),
                    reverse=True,
                ),
            ),
            None,
        )

    def next_version(self) -> int:
        """Return the highest committed version plus one, or 0 before the first commit."""
        latest = self.latest()
        return 0 if latest is None else latest + 1

    def _folder(self, version: int) -> Location:
        return self._root / f"{self._prefix}{version}"


class VersionedFolder(_VersionStore):
    """A dataset in which each version is a full snapshot.

    Only the latest `keep` versions committed by this instance are retained. Versions from earlier runs are not deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int = 5):
        super().__init__(spark, path, prefix="v")
        self._keep = keep
        self._own: list[Location] = []

    def read(self, schema: StructType) -> DataFrame:
        """Read the latest snapshot, or return an empty DataFrame before the first commit."""
        spark, version = self._root.spark, self.latest()
        if version is None:
            return empty_frame(spark, schema)
        return spark.read.schema(schema).parquet(self.version_path(version))

    def write(self, df: DataFrame, version: int) -> None:
        """Write `df` as a new version and commit it."""
        if self.has(version):
            raise FileExistsError(self.version_path(version))
        df.write.mode("overwrite").parquet(self.version_path(version))
        (self._folder(version) / COMMIT_MARKER).write_text()
        self._own.append(self._folder(version))
        while len(self._own) > self._keep:
            self._own.pop(0).remove()


class VersionedDayPartitions(_VersionStore):
    """A dataset whose versions store only changed day partitions. The commit marker maps every day to its version."""

    def __init__(
        self, spark: SparkSession, path: str, day_column: str = "ingestion_date"
    ):
        super().__init__(spark, path, prefix="version=")
        self.day_column = day_column

    def read(
        self, schema: StructType, days: Collection[date | None] | None = None
    ) -> DataFrame:
        """Read the current data, optionally limited to `days`. The result is empty before the first commit."""
        partition_versions = self._marker()["days"]
        names = (
            partition_versions
            if days is None
            else partition_versions.keys() & map(self._folder_name, days)
        )
        if not names:
            return empty_frame(self._root.spark, schema)
        reader = self._root.spark.read.schema(schema).option(
            "basePath", self._root.path
        )
        return reader.parquet(
            *((self._folder(partition_versions[name]) / name).path for name in names)
        ).select(schema.names)

    def notes(self) -> dict[str, str]:
        """Return the writer-supplied commit metadata of the current version."""
        return self._marker()["notes"]

    def write(self, df: DataFrame, version: int) -> None:
        """Atomically replace the day partitions present in `df`."""
        self.prepare(df, version)
        self.commit(version)

    def prepare(self, df: DataFrame, version: int) -> DataFrame:
        """Stage the partitions of a new version without committing it, and return the staged data."""
        if self.has(version):
            raise FileExistsError(self.version_path(version))
        writer = df.write.option("partitionOverwriteMode", "static")
        writer.parquet(
            self.version_path(version), mode="overwrite", partitionBy=self.day_column
        )
        return self._root.spark.read.schema(df.schema).parquet(
            self.version_path(version)
        )

    def commit(self, version: int, notes: Mapping[str, str] | None = None) -> None:
        """Commit a staged version, making it visible to readers."""
        partition_versions = self._marker()["days"] | dict.fromkeys(
            self._folder(version).names(), version
        )
        (self._folder(version) / COMMIT_MARKER).write_text(
            json.dumps({"days": partition_versions, "notes": notes or {}})
        )

    def _marker(self) -> dict:
        if (version := self.latest()) is None:
            return {"days": {}, "notes": {}}
        return json.loads((self._folder(version) / COMMIT_MARKER).read_text())

    def _folder_name(self, day: date | None) -> str:
        return f"{self.day_column}={day or NULL_PARTITION}"
