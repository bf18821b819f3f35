"""Feed profiling for issues that rule-based checks miss: distribution shifts, late data and outages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import DAY, HOUR, MINUTE, floor_to, ingestion_day
from flightloom.functions.flight import has_valid_contact_time
from flightloom.operators.percentiles import exact_percentiles
from flightloom.operators.sequences import adjacent_pairs

TEXT_COLUMNS = ("icao24", "callsign", "origin_country", "squawk")
NUMBER_COLUMNS = (
    "longitude",
    "latitude",
    "baro_altitude",
    "velocity",
    "true_track",
    "vertical_rate",
    "geo_altitude",
)

LATE_AFTER_SECONDS = 600
WATERMARK_DELAYS = (
    30,
    MINUTE,
    2 * MINUTE,
    5 * MINUTE,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
    6 * HOUR,
    DAY,
)
POLL_SECONDS = 120
OUTAGE_POLLS = 5


def profile_columns(states: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts per day and column, plus summary statistics for numeric columns.

    The summary statistics shuffle very little data. Distinct counts need a large shuffle, so they run
    in a separate pass that shuffles only the date, column index and value.
    """
    ingestion_date = ingestion_day().alias("ingestion_date")
    column_names = (*TEXT_COLUMNS, *NUMBER_COLUMNS)
    stat_funcs = {
        "min_value": F.min,
        "max_value": F.max,
        "mean_value": F.avg,
        "stddev_value": F.stddev_pop,
    }
    null_string = F.lit(None).cast("string")
    null_double = F.lit(None).cast("double")
    profiles, values = [], []
    for name in column_names:
        is_numeric = name in NUMBER_COLUMNS
        profiles.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count("*").alias("row_count"),
                F.count_if(F.isnull(name)).alias("null_count"),
                *(
                    (func(name) if is_numeric else null_double).alias(label)
                    for label, func in stat_funcs.items()
                ),
            )
        )
        string_value, numeric_value = (
            (null_string, F.col(name)) if is_numeric else (F.col(name), null_double)
        )
        values.append(
            F.struct(string_value.alias("text"), numeric_value.alias("number"))
        )
    distinct_counts_df = (
        states.select(
            ingestion_date, F.posexplode(F.array(values)).alias("place", "value")
        )
        .select("ingestion_date", "place", "value.*")
        .filter(F.col("text").isNotNull() | F.col("number").isNotNull())
        .distinct()
        .groupBy("ingestion_date", "place")
        .count()
    )
    return (
        states.groupBy(ingestion_date)
        .agg(F.array(profiles).alias("profiles"))
        .select("ingestion_date", F.posexplode("profiles").alias("place", "profile"))
        .join(distinct_counts_df, ["ingestion_date", "place"], "left")
        .select("*", "profile.*", F.coalesce("count", F.lit(0)).alias("distinct_count"))
        .select(
            "ingestion_date",
            "column_name",
            "row_count",
            "null_count",
            "distinct_count",
            *stat_funcs,
        )
    )


def arrival_lags(states: DataFrame) -> DataFrame:
    """Compute exact percentiles of ingestion lag (seconds since `last_contact`) per ingestion hour."""
    group_keys = ["ingestion_date", "ingestion_hour"]
    lags_df = states.filter(F.col("last_contact").isNotNull()).select(
        ingestion_day().alias("ingestion_date"),
        "ingestion_hour",
        (F.col("ingestion_timestamp") - F.col("last_contact")).alias("lag"),
    )
    lag, frequency = F.col("lag"), F.col("frequency")
    percentiles = {"p50_lag": 50, "p95_lag": 95, "p99_lag": 99, "max_lag": 100}
    return exact_percentiles(
        lags_df,
        group_keys,
        "lag",
        percentiles,
        F.sum(frequency).alias("state_count"),
        F.sum(F.when(lag > LATE_AFTER_SECONDS, frequency).otherwise(0)).alias(
            "late_count"
        ),
        F.sum(F.when(lag < 0, frequency).otherwise(0)).alias("early_count"),
    ).select(*group_keys, "state_count", *percentiles, "late_count", "early_count")


def losses_per_watermark_delay(
    states: DataFrame,
    delays: Sequence[int] = WATERMARK_DELAYS,
    window_seconds: int = 5 * MINUTE,
) -> DataFrame:
    """For each watermark delay, count the states a stream would drop and the country windows left incomplete.

    A longer delay drops fewer states but adds that much latency to every window. States with an invalid
    contact time are dropped regardless of the delay, so they are excluded.
    """
    lag = F.col("ingestion_timestamp") - F.col("last_contact")
    drop_counts = [
        F.struct(F.lit(d).alias("allowance_seconds"), F.count_if(lag > d).alias("lost"))
        for d in delays
    ]
    lost_states = F.sum("lost")
    incomplete_windows = F.count_if(F.col("lost") > 0)
    return (
        states.filter(has_valid_contact_time())
        .groupBy(floor_to(F.col("last_contact"), window_seconds), "origin_country")
        .agg(F.count("*").alias("states"), F.array(drop_counts).alias("losses"))
        .select("states", F.inline("losses"))
        .groupBy("allowance_seconds")
        .agg(
            lost_states.alias("lost_states"),
            incomplete_windows.alias("incomplete_windows"),
            (lost_states / F.sum("states")).alias("lost_share"),
            (incomplete_windows / F.count("*")).alias("incomplete_share"),
        )
    )


def find_outages(
    states: DataFrame,
    poll_seconds: int = POLL_SECONDS,
    max_gap_polls: int = OUTAGE_POLLS,
) -> DataFrame:
    """Find ingestion gaps longer than `max_gap_polls` polling intervals.

    Timestamps are grouped into buckets as wide as the outage threshold. An outage cannot fit within
    one bucket, so only the first and last timestamp of each bucket are shuffled.
    """
    threshold_seconds = poll_seconds * max_gap_polls
    ingestion_ts = F.col("ingestion_timestamp")
    buckets_df = states.groupBy(
        floor_to(ingestion_ts, threshold_seconds).alias("period")
    ).agg(F.min(ingestion_ts).alias("first"), F.max(ingestion_ts).alias("last"))
    start = F.col("previous.last")
    end = F.col("first")
    block = floor_to(F.col("period"), 30 * DAY)
    return adjacent_pairs(
        buckets_df, [], ["period"], block, end - start > threshold_seconds
    ).select(
        F.timestamp_seconds(start).alias("outage_start"),
        F.timestamp_seconds(end).alias("outage_end"),
        (end - start).alias("gap_seconds"),
        (F.floor((end - start) / poll_seconds) - 1).alias("missed_polls"),
    )
