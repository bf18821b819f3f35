"""Tests that intermediate data is written to the cluster's configured shared storage, never to node-local disk."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from flightloom.errors import JobError
from flightloom.workspace import (
    SHARED_FOLDER_SETTING,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)


def fake_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
    """Return a stub SparkSession with a YARN master, since the tests cannot start a real cluster."""
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def local_path(uri: str) -> Path:
    return Path(urlsplit(uri).path)


def test_cluster_requires_shared_folder_setting():
    assert (
        get_shared_folder(fake_cluster_session({SHARED_FOLDER_SETTING: "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(JobError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(fake_cluster_session({}))


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first_dir, second_dir = (
        local_path(create_scratch_folder(spark, "trial")) for _ in range(2)
    )
    assert (
        first_dir != second_dir
        and first_dir.is_dir()
        and first_dir.parent == local_path(get_shared_folder(spark))
    )


def test_materialize_uses_reliable_checkpoint_and_survives_source_overwrite(
    spark, tmp_path
):
    spark.range(10).write.parquet(f"{tmp_path}/source")
    materialized_df = materialize(spark.read.parquet(f"{tmp_path}/source"))
    spark.range(1).write.parquet(f"{tmp_path}/source", mode="overwrite")
    assert (
        materialized_df.count() == 10
        and b"ReliableCheckpointRDD" in materialized_df.rdd.toDebugString()
    )
