"""Shared scratch storage that is accessible to all executors and survives executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from flightloom.errors import JobError
from flightloom.sources.files import Location

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory configured for intermediate data.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise JobError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty scratch directory in shared storage. It is deleted when the application exits."""
    folder = Location(spark, get_shared_folder(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    folder.make_temporary_folder()
    return folder.path


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once and truncate its lineage by checkpointing it to shared storage."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return df.checkpoint()
