"""Next-day forecast of hourly state counts per country.

Per-country hourly means are noisy, since a single flight produces hours of reports. The global
hourly profile is more stable but may not match a given country. The forecast blends the two,
weighting the country's profile by how much it differs from the global one relative to its
day-to-day variance (James-Stein shrinkage).
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import ingestion_day
from flightloom.workspace import materialize

HOURS = [f"{hour:02d}" for hour in range(24)]
_FORECAST_KEYS = ["origin_country", "ingestion_hour"]


def forecast_day(states: DataFrame, day: date) -> DataFrame:
    """Return the `forecast` for `day`, based on earlier days, and the `actual_count` per country and hour.

    A day with no states is treated as an outage and excluded rather than counted as zero traffic.
    """
    counts = materialize(
        states.filter(ingestion_day() <= day)
        .groupBy(ingestion_day().alias("day"), *_FORECAST_KEYS)
        .agg(F.count_distinct("event_id").alias("events"))
    )
    is_past = F.col("day") < day
    event_count = F.col("events")
    n_days = counts.filter(is_past).select("day").distinct().count()
    totals = (
        counts.filter(F.col("origin_country").isNotNull())
        .groupBy(_FORECAST_KEYS)
        .agg(
            F.sum(F.when(is_past, event_count)).alias("total"),
            F.sum(F.when(is_past, F.pow(event_count, 2))).alias("squares"),
            F.sum(F.when(~is_past, event_count)).alias("actual_count"),
        )
    )
    country_hours = (
        totals.filter(F.col("total") > 0)
        .select("origin_country")
        .distinct()
        .withColumn("ingestion_hour", F.explode(F.lit(HOURS)))
        .join(totals, _FORECAST_KEYS, "left")
        .join(
            totals.groupBy("ingestion_hour").agg(F.sum("total").alias("everyone")),
            "ingestion_hour",
            "left",
        )
        .fillna(0)
    )
    by_country = Window.partitionBy("origin_country")
    mean, prior = F.col("own"), F.col("common")
    variance = (
        (F.col("squares") / n_days - mean * mean) / (n_days - 1)
        if n_days > 1
        else F.pow(mean - prior, 2)
    )
    weight = 1 - F.try_divide(
        F.sum(variance).over(by_country), F.sum(F.pow(mean - prior, 2)).over(by_country)
    )
    return (
        country_hours.withColumn("own", F.col("total") / n_days)
        .withColumn(
            "common",
            F.sum(mean).over(by_country)
            * F.col("everyone")
            / F.sum("everyone").over(by_country),
        )
        .withColumn("trust", F.least(F.greatest(weight, F.lit(0.0)), F.lit(1.0)))
        .select(
            *_FORECAST_KEYS,
            "actual_count",
            (prior + F.col("trust") * (mean - prior)).alias("forecast"),
        )
    )
