"""Traffic volume and duplicate payload metrics for the message topic."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import HOUR, floor_to, utc_date
from flightloom.sources.topics import RETENTION, RETENTION_BYTES


def hourly_topic_load(
    messages: DataFrame,
    retention: timedelta = RETENTION,
    retention_bytes: int = RETENTION_BYTES,
) -> DataFrame:
    """Return each topic partition's hourly traffic, share of topic traffic, and bytes retained at the end of the hour.

    When `retained_bytes` exceeds the size limit, the broker deletes messages before the retention
    period ends, and a lagging consumer silently loses them.
    """
    hour = floor_to(F.unix_seconds("broker_time"), HOUR)
    retention_seconds = int(retention.total_seconds())
    retention_window = (
        Window.partitionBy("topic_partition")
        .orderBy("hour")
        .rangeBetween(1 - retention_seconds, 0)
    )
    return (
        messages.groupBy("topic_partition", hour.alias("hour"))
        .agg(
            F.count("*").alias("message_count"),
            F.zeroifnull(F.sum(F.length("payload"))).alias("payload_bytes"),
        )
        .select(
            "topic_partition",
            F.timestamp_seconds("hour").alias("hour_start"),
            "message_count",
            "payload_bytes",
            (
                F.col("message_count")
                / F.sum("message_count").over(Window.partitionBy("hour"))
            ).alias("topic_share"),
            F.sum("payload_bytes").over(retention_window).alias("retained_bytes"),
        )
        .withColumn("over_size_limit", F.col("retained_bytes") > retention_bytes)
    )


def daily_resends(messages: DataFrame) -> DataFrame:
    """Return duplicate counts, duplicate bytes and the longest resend delay, by the day a payload was first sent.

    Payloads are compared by SHA-256, so only a 32-byte digest of each is shuffled. Empty payloads are excluded.
    """
    arrival_time = F.unix_seconds("broker_time")
    duplicate_count = F.col("copies") - 1
    return (
        messages.filter(F.length("payload") > 0)
        .groupBy(F.unhex(F.sha2("payload", 256)), F.length("payload").alias("size"))
        .agg(
            F.count("*").alias("copies"),
            F.min(arrival_time).alias("first"),
            F.max(arrival_time).alias("last"),
        )
        .groupBy(utc_date(F.col("first")).alias("message_date"))
        .agg(
            F.count("*").alias("distinct_payloads"),
            F.count_if(duplicate_count > 0).alias("resent_payloads"),
            F.sum(duplicate_count).alias("extra_messages"),
            F.sum(duplicate_count * F.col("size")).alias("extra_bytes"),
            F.max(F.col("last") - F.col("first")).alias("longest_delay_seconds"),
        )
    )
