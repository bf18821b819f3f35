"""Monitor daily null counts on the live stream against their thresholds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType

from flightloom.functions.clock import utc_date
from flightloom.ingest.messages import decode_messages, event_id
from flightloom.quality.checks import NULL_THRESHOLDS
from flightloom.schemas import BOOLEAN, DATE, INT, LONG, STRING, TIMESTAMP, record
from flightloom.streaming.runs import StreamRun
from flightloom.warehouse.versions import VersionedFolder

STATE_NULL_LIMITS = {limit.state_column: limit.threshold for limit in NULL_THRESHOLDS}

# Per day and field: running counts, and the earliest nulls up to the one that exceeds the threshold.
NULL_COUNTS = record(
    message_date=DATE,
    field_name=STRING,
    threshold=INT,
    total_rows=LONG,
    null_count=LONG,
    was_breached=BOOLEAN,
    earliest_nulls=ArrayType(
        record(broker_time=TIMESTAMP, message_id=LONG, event_id=STRING)
    ),
)
_KEY_COLUMNS = ["message_date", "field_name", "threshold"]


def start_null_monitor(
    messages: DataFrame,
    run: StreamRun,
    counts: VersionedFolder,
    alerts_folder: str,
    limits: Mapping[str, int] = STATE_NULL_LIMITS,
) -> StreamingQuery:
    """Maintain daily null counts, and write an alert in the batch where a count first exceeds its threshold."""
    null_flags = decode_messages(messages, list(limits)).select(
        utc_date(F.unix_seconds("broker_time")).alias("message_date"),
        F.struct(
            "broker_time", "message_id", event_id(messages).alias("event_id")
        ).alias("message"),
        *(F.col(field).isNull().alias(field) for field in limits),
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not counts.has(batch_id):
            batch.persist()
            try:
                counts.write(
                    _merge_batch_counts(counts.read(NULL_COUNTS), batch, limits),
                    batch_id,
                )
            finally:
                batch.unpersist()
        is_new_breach = (F.col("null_count") > F.col("threshold")) & ~F.col(
            "was_breached"
        )
        alerts = _build_report(counts.read(NULL_COUNTS).filter(is_new_breach))
        writer = alerts.withColumn("batch_id", F.lit(batch_id)).write.option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(alerts_folder, mode="overwrite", partitionBy="batch_id")

    return run.for_each_batch(null_flags, "null_monitor", process_batch)


def null_monitor_report(counts: VersionedFolder) -> DataFrame:
    """Return the current counts per day and field, with the message that breached the threshold, if any.

    Not all topics provide message IDs; `breach_event_id` is the ID assigned at ingestion and works for any topic.
    """
    return _build_report(counts.read(NULL_COUNTS))


def _merge_batch_counts(
    previous_counts: DataFrame, batch: DataFrame, limits: Mapping[str, int]
) -> DataFrame:
    """Merge one batch into the stored counts and earliest nulls."""
    fields = F.array(
        [
            F.struct(
                F.lit(name).alias("field_name"),
                F.lit(limit).alias("threshold"),
                F.col(name).alias("null"),
            )
            for name, limit in limits.items()
        ]
    )
    unpivoted = batch.select("message_date", "message", F.inline(fields))
    totals = (
        unpivoted.select(
            *_KEY_COLUMNS, F.lit(1), F.col("null").cast("long"), F.lit(False)
        )
        .toDF(*_KEY_COLUMNS, "total_rows", "null_count", "was_breached")
        .union(
            previous_counts.select(
                *_KEY_COLUMNS,
                "total_rows",
                "null_count",
                F.col("null_count") > F.col("threshold"),
            )
        )
        .groupBy(*_KEY_COLUMNS)
        .agg(
            F.sum("total_rows").alias("total_rows"),
            F.sum("null_count").alias("null_count"),
            F.max("was_breached").alias("was_breached"),
        )
    )
    # A literal bound on the rank lets each task apply the limit before the shuffle.
    earliest_nulls = (
        unpivoted.filter(F.col("null"))
        .select(*_KEY_COLUMNS, "message")
        .union(previous_counts.select(*_KEY_COLUMNS, F.explode("earliest_nulls")))
        .withColumn(
            "place",
            F.row_number().over(Window.partitionBy(*_KEY_COLUMNS).orderBy("message")),
        )
        .filter(F.col("place") <= max(limits.values()) + 1)
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sort_array(F.collect_list("message")).alias("earliest_nulls"))
    )
    return totals.join(earliest_nulls, _KEY_COLUMNS, "left")


def _build_report(counts: DataFrame) -> DataFrame:
    breach = F.get("earliest_nulls", "threshold")
    return counts.select(
        "message_date",
        "field_name",
        "total_rows",
        "null_count",
        "threshold",
        breach["message_id"].alias("breach_message_id"),
        breach["broker_time"].alias("breach_time"),
        breach["event_id"].alias("breach_event_id"),
    )
