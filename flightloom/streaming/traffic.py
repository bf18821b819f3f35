"""Streaming traffic metrics per country."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flightloom.analytics.sketches import aircraft_sketch_agg
from flightloom.analytics.traffic import aggregate_country_windows
from flightloom.functions.clock import utc_date
from flightloom.functions.flight import altitude_km, is_airborne, speed_kmh
from flightloom.ingest.messages import decode_messages
from flightloom.operators.dedupe import last_per_key
from flightloom.schemas import DATE, DOUBLE, LONG, STRING, record
from flightloom.streaming.event_time import (
    is_on_time,
    filter_on_time_aircraft,
    filter_on_time_states,
)
from flightloom.streaming.runs import StreamRun
from flightloom.warehouse.versions import VersionedDayPartitions
from flightloom.workspace import materialize

LIVE_COUNTRY_SUMMARY = record(
    origin_country=STRING,
    flight_date=DATE,
    approx_aircraft=LONG,
    total_flights=LONG,
    avg_altitude_km=DOUBLE,
    avg_speed_kmh=DOUBLE,
)


def start_country_metrics(
    messages: DataFrame, run: StreamRun, folder: str, window: str = "5 minutes"
) -> StreamingQuery:
    """Aggregate on-time messages by country and window, appending each window's metrics once it is finalized."""
    fields = ("origin_country", "baro_altitude", "velocity", "on_ground")
    states = decode_messages(messages, ("last_contact", *fields))
    on_time_df = filter_on_time_states(
        states, is_on_time(F.unix_seconds("broker_time")), *fields
    )
    return run.append(
        aggregate_country_windows(on_time_df, window), "country_metrics", folder
    )


def start_sliding_traffic(
    states: DataFrame,
    run: StreamRun,
    folder: str,
    length: str = "15 minutes",
    every: str = "5 minutes",
) -> StreamingQuery:
    """Append the exact distinct count of airborne aircraft per country and sliding window.

    Streaming does not support distinct counts, so two aggregations are chained. The first also groups by
    aircraft, which avoids storing sets in state and spreads large countries across all partitions.
    """
    windowed_df = (
        filter_on_time_aircraft(states, "origin_country", "on_ground")
        .filter(is_airborne())
        .groupBy(F.window("event_time", length, every), "origin_country", "icao24")
        .agg(F.count("*").alias("states"))
        .groupBy("window", "origin_country")
        .agg(
            F.count("*").alias("unique_aircraft"), F.sum("states").alias("state_count")
        )
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "origin_country",
            "unique_aircraft",
            "state_count",
        )
    )
    return run.append(windowed_df, "sliding_traffic", folder)


def start_live_country_summary(
    messages: DataFrame, run: StreamRun, summary: VersionedDayPartitions
) -> StreamingQuery:
    """Upsert each micro-batch into the daily country summary. Aircraft counts use a fixed-size HLL sketch."""
    totals_df = (
        decode_messages(
            messages, ("icao24", "origin_country", "baro_altitude", "velocity")
        )
        .groupBy(
            "origin_country",
            utc_date(F.unix_seconds("broker_time")).alias("flight_date"),
        )
        .agg(
            F.hll_sketch_estimate(aircraft_sketch_agg()).alias("approx_aircraft"),
            F.count("*").alias("total_flights"),
            F.avg(altitude_km()).alias("avg_altitude_km"),
            F.avg(speed_kmh()).alias("avg_speed_kmh"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Evaluate the batch even if it was already written; otherwise the aggregation does not commit its state.
        batch_df = materialize(batch_df)
        if not summary.has(batch_id):
            days = [
                day for (day,) in batch_df.select("flight_date").distinct().collect()
            ]
            existing_df = summary.read(LIVE_COUNTRY_SUMMARY, days).withColumn(
                "is_new", F.lit(False)
            )
            union_df = batch_df.withColumn("is_new", F.lit(True)).unionByName(
                existing_df
            )
            summary.write(
                last_per_key(
                    union_df, ["flight_date", "origin_country"], ["is_new"]
                ).drop("is_new"),
                batch_id,
            )

    return run.for_each_batch(totals_df, "country_summary", upsert_batch, mode="update")


def open_live_summary_table(spark: SparkSession, path: str) -> VersionedDayPartitions:
    """Open the versioned table that `start_live_country_summary` writes to."""
    return VersionedDayPartitions(spark, path, "flight_date")
