"""Approximate aggregates using fixed-size sketches, which need a single pass and minimal shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.functions.clock import ingestion_day
from flightloom.functions.flight import is_airborne, normalized_callsign

# 2^14 HyperLogLog registers: about 8 kB per sketch, for a standard error of 0.8 percent.
SKETCH_PRECISION = 14

PERCENTS = (1, 25, 50, 75, 99)
# A percentile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

SKETCHES_PER_MERGE = 1000


def aircraft_sketch_agg() -> Column:
    """Return an HLL sketch aggregate of addresses. They are hashed first because the sketch skips empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col("icao24").isNotNull(), F.xxhash64("icao24")), SKETCH_PRECISION
    )


def build_aircraft_sketches(states: DataFrame) -> DataFrame:
    """Build one HLL sketch of aircraft addresses per day and country."""
    return (
        states.filter(F.col("icao24").isNotNull())
        .groupBy(ingestion_day().alias("flight_date"), "origin_country")
        .agg(aircraft_sketch_agg().alias("sketch"))
    )


def estimate_aircraft(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct aircraft per day and country, per day, per country and in total."""
    grain = F.get(
        F.lit(["day_country", "day", "country", "total"]), F.col("level").cast("int")
    )
    return (
        sketches.cube("flight_date", "origin_country")
        .agg(F.grouping_id().alias("level"), F.hll_union_agg("sketch").alias("sketch"))
        .select(
            grain.alias("grain"),
            "flight_date",
            "origin_country",
            F.hll_sketch_estimate("sketch").alias("approx_aircraft"),
        )
    )


def estimate_percentiles(
    states: DataFrame, percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate altitude and speed percentiles of airborne states per country."""
    fractions = [percentile / 100 for percentile in percentiles]
    return (
        states.filter(is_airborne())
        .unpivot("origin_country", ["baro_altitude", "velocity"], "measure", "value")
        .filter(F.col("value").isNotNull())
        .groupBy("origin_country", "measure")
        .agg(
            F.count("*").alias("value_count"),
            F.percentile_approx("value", fractions, RANK_ACCURACY).alias("estimates"),
        )
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percentiles)), "estimates")).alias(
                "percent", "estimate"
            ),
        )
        .select("origin_country", "measure", "percent", "value_count", "estimate")
    )


def frequent_callsigns(states: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return every callsign with at least `min_share` of the reports, and none with less than half of that.

    Counts come from a frequent-items sketch sized for an error below `min_share` / 4. These sketches are large,
    so the per-task sketches are merged in two stages. Callsign padding and ASCII case are ignored.
    """
    max_items_tracked = F.lit(int(20 / min_share))
    top_k = F.lit(int(2 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.col("callsign"), max_items_tracked
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    return (
        states.select(normalized_callsign().alias("callsign"))
        .filter(F.col("callsign") != "")
        .groupBy(F.floor(F.spark_partition_id() / SKETCHES_PER_MERGE))
        .agg(sketch.alias("sketch"), F.count("*").alias("total_count"))
        .groupBy(F.lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("total_count").alias("total_count"))
        .select(
            F.inline(F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)),
            "total_count",
        )
        .toDF("callsign", "approx_count", "total_count")
        .filter(F.col("approx_count") >= 0.75 * min_share * F.col("total_count"))
    )
