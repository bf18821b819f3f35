"""Threshold-based anomaly detection: individual anomalies, daily rates and sustained episodes."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import (
    ingestion_day,
    epoch_to_timestamp,
    processing_timestamp,
)
from flightloom.functions.flight import DEFAULT_LIMITS, READING_COLUMNS, AnomalyLimits
from flightloom.operators.dedupe import distinct_events
from flightloom.operators.sequences import Timeline
from flightloom.operators.totals import Measure

EPISODE_GAP_SECONDS = 600


def detect_anomalies(
    states: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    keep: Sequence[str] = (),
    as_of: datetime | None = None,
) -> DataFrame:
    """Return one anomaly row per limit violation, including the `keep` columns. Supports batch and streaming."""
    return (
        states.filter(limits.any_broken())
        .select("*", F.inline(limits.broken()))
        .select(
            *keep,
            "icao24",
            "callsign",
            "origin_country",
            epoch_to_timestamp(F.col("last_contact")).alias("timestamp"),
            F.col("baro_altitude").alias("altitude"),
            F.col("velocity").alias("speed"),
            "vertical_rate",
            "anomaly_type",
            "confidence",
            processing_timestamp(as_of).alias("detection_time"),
        )
    )


def detect_landed_anomalies(
    states: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Detect anomalies in landed events, deduplicated by event id, with the ingestion date as `flight_date`."""
    events = states.filter(limits.any_broken()).dropDuplicates(["event_id"])
    return detect_anomalies(
        events.withColumn("flight_date", ingestion_day()), limits, keep=["flight_date"]
    )


def daily_anomaly_rates(
    states: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute anomaly count, distinct aircraft, anomaly rate and maximum excess per day, country and type.

    Every event is also counted under a null type, which yields the rate's denominator in the same pass.
    """
    day = ingestion_day().alias("flight_date")
    is_anomalous = limits.any_broken()
    detail_columns = (
        F.when(is_anomalous, F.col(name)).alias(name)
        for name in ("icao24", *READING_COLUMNS)
    )
    violations = F.when(is_anomalous, F.array_append(limits.broken(), None))
    total_events = F.max(F.when(F.col("anomaly_type").isNull(), F.col("anomaly_count")))
    return (
        distinct_events(states, day, "origin_country", *detail_columns)
        .select("flight_date", "origin_country", "icao24", F.inline_outer(violations))
        .groupBy("flight_date", "origin_country", "anomaly_type")
        .agg(
            F.count("*").alias("anomaly_count"),
            F.count_distinct("icao24").alias("unique_aircraft"),
            F.max("excess").alias("max_excess"),
        )
        .withColumn(
            "events",
            total_events.over(Window.partitionBy("flight_date", "origin_country")),
        )
        .filter(F.col("anomaly_type").isNotNull())
        .select(
            "flight_date",
            "origin_country",
            "anomaly_type",
            "anomaly_count",
            "unique_aircraft",
            (F.col("anomaly_count") / F.col("events")).alias("anomaly_rate"),
            "max_excess",
        )
    )


def group_episodes(
    states: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    max_gap: int = EPISODE_GAP_SECONDS,
) -> DataFrame:
    """Sessionize anomalies into episodes by address and type, so a sustained anomaly raises a single alert."""
    violations = (
        states.filter(
            limits.any_broken()
            & F.col("icao24").isNotNull()
            & F.col("last_contact").isNotNull()
        )
        .select("icao24", "last_contact", F.inline(limits.broken()))
        .groupBy("icao24", "anomaly_type", "last_contact")
        .agg(F.max("excess").alias("excess"))
    )
    timeline = Timeline(
        violations, ["icao24", "anomaly_type"], "last_contact", behind=max_gap
    )
    return timeline.runs(
        timeline.gap_before() <= max_gap, {"max_excess": Measure(F.max, "excess")}
    ).select(
        "icao24",
        "anomaly_type",
        F.col("run_start").alias("start_contact"),
        F.col("run_end").alias("end_contact"),
        F.col("point_count").alias("hit_count"),
        "max_excess",
    )
