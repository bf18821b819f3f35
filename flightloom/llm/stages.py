"""Run pipeline stages sequentially, each reading the checkpointed output of the previous stage."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightloom.errors import JobError
from flightloom.llm.corpus import SHUFFLE_CLEANUP_CONF
from flightloom.session import session_settings
from flightloom.sources.files import Location

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    stages: Sequence[tuple[str, Stage]],
    docs_df: DataFrame,
    data_dir: str,
    work_dir: str,
) -> DataFrame:
    """Run the stages in order and return the output of the last one.

    Each stage is checkpointed to `work_dir` as Parquet and skipped if it has already completed. A work directory is
    tied to one data directory; reusing it with another raises `JobError`.
    """
    spark = docs_df.sparkSession
    work_root = Location(spark, work_dir)
    data_path = Location(spark, str(data_dir)).absolute().path
    if not (work_root / "_origin").exists():
        (work_root / "_origin").write_text(data_path)
    if (work_root / "_origin").read_text() != data_path:
        raise JobError(
            f"{work_dir} holds the stages of {(work_root / '_origin').read_text()}, not of {data_path}"
        )

    for stage_number, (name, stage) in enumerate(stages, 1):
        stage_dir = work_root / f"{stage_number}-{name}"
        if not (stage_dir / "_result").exists():
            attempt = f"attempt-{len(stage_dir.names()) + 1}"
            result_df = stage(spark, docs_df, data_dir)
            with session_settings(spark, SHUFFLE_CLEANUP_CONF):
                result_df.write.parquet((stage_dir / attempt).path)
            (stage_dir / "_result").write_text(attempt)
        docs_df = spark.read.parquet(
            (stage_dir / (stage_dir / "_result").read_text()).path
        )
    return docs_df
