"""Exact percentiles of integer values, without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.operators.totals import with_running_total


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percents: Mapping[str, int],
    *extra_aggs: Column
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each non-null key.

    `percents` maps output column names to percentages. The rows are first aggregated into a histogram,
    whose `frequency` column is available to `extra_aggs`. A value's rank is its cumulative frequency.
    """
    histogram = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("frequency"))
    )
    percentiles = (
        F.min(
            F.when(
                F.col("running_total") * 100 >= F.col("total") * percent,
                F.col(value_col),
            )
        ).alias(name)
        for name, percent in percents.items()
    )
    return (
        with_running_total(histogram, keys, value_col, "frequency")
        .groupBy(*keys)
        .agg(*percentiles, *extra_aggs)
    )
