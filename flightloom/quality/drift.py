"""Distribution drift detection for the readings, such as a feed switching from metres to feet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import ingestion_day
from flightloom.functions.flight import DEFAULT_LIMITS, AnomalyLimits

BINS = 20
# By the usual rule of thumb, a population stability index (PSI) above this is a major shift.
MAJOR_SHIFT = 0.25

# Bin -1 holds nulls; bins 0 and `BINS + 1` hold values below and above the envelope (underflow and overflow).
_ALL_BINS = list(range(-1, BINS + 2))


def daily_drift(states: DataFrame, limits: AnomalyLimits = DEFAULT_LIMITS) -> DataFrame:
    """Compute the population stability index per day and reading, against the most recent earlier day with data.

    Only histograms are shuffled. Additive smoothing of 0.5 per bin keeps the index finite when a bin is empty.
    """
    bin_columns = (
        F.coalesce(
            F.width_bucket(name, F.lit(low), F.lit(high), BINS), F.lit(-1)
        ).alias(name)
        for name, (low, high) in limits.envelope().items()
    )
    smoothed_total = F.col("state_count") + len(_ALL_BINS) / 2
    proportions = F.transform(
        F.lit(_ALL_BINS),
        lambda idx: (F.zeroifnull(F.col("counts")[idx]) + 0.5) / smoothed_total,
    )
    psi_terms = F.zip_with(
        "shares", "shares_before", lambda curr, prev: (curr - prev) * F.ln(curr / prev)
    )
    reading_window = Window.partitionBy("reading").orderBy("ingestion_date")
    return (
        states.select(ingestion_day().alias("ingestion_date"), *bin_columns)
        .unpivot("ingestion_date", list(limits.envelope()), "reading", "bin")
        .groupBy("ingestion_date", "reading", "bin")
        .count()
        .groupBy("ingestion_date", "reading")
        .agg(
            F.sum("count").alias("state_count"),
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
        )
        .withColumn("shares", proportions)
        .withColumn("shares_before", F.lag("shares").over(reading_window))
        .withColumn("compared_date", F.lag("ingestion_date").over(reading_window))
        .filter(F.col("compared_date").isNotNull())
        .withColumn(
            "stability_index",
            F.aggregate(psi_terms, F.lit(0.0), lambda acc, term: acc + term),
        )
        .select(
            "ingestion_date",
            "reading",
            "compared_date",
            "state_count",
            "stability_index",
        )
        .withColumn("is_major_shift", F.col("stability_index") > MAJOR_SHIFT)
    )
