"""Evaluation of the fixed anomaly limits, and stricter or looser variants, against analyst labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.functions.flight import DEFAULT_LIMITS, READING_COLUMNS, AnomalyLimits
from flightloom.learning.faults import labelled_events

LIMIT_PERCENTS = (70, 85, 100, 115, 130, 160, 200)


def calibrate_limits(
    states: DataFrame,
    labels: DataFrame,
    limits: AnomalyLimits = DEFAULT_LIMITS,
    percents: Sequence[int] = LIMIT_PERCENTS,
) -> DataFrame:
    """Count the labelled events flagged for each anomaly type at each percentage of its limit.

    `precision` is the fraction of flagged events that are faults, and `recall` the fraction of all faults
    flagged. All candidate limits are evaluated in a single pass over the labelled events.
    """
    candidates = [
        F.struct(
            F.lit(rule.anomaly_type).alias("anomaly_type"),
            F.lit(percent).alias("limit_percent"),
            F.lit(rule.limit).alias("limit_value"),
            F.count_if(rule.excess > 0).alias("flagged"),
            F.count_if((rule.excess > 0) & F.col("label")).alias("confirmed"),
        )
        for percent in percents
        for rule in limits.scaled(percent).rules()
    ]
    return (
        labelled_events(states, labels, *READING_COLUMNS)
        .agg(
            F.array(candidates).alias("candidates"),
            F.count_if("label").alias("faults"),
            F.count("*").alias("judged"),
        )
        .filter(F.col("judged") > 0)
        .select(F.inline("candidates"), "faults")
        .withColumns(
            {
                "precision": F.try_divide("confirmed", "flagged"),
                "recall": F.try_divide("confirmed", "faults"),
            }
        )
        .drop("faults")
    )
