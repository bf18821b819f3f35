"""Skew-resistant group totals and running totals, added to each row.

A window over the whole group would send a hot key to a single task. Instead, groups are salted or
binned and pre-aggregated, and only the partial aggregates are combined per group.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SALTS = 256


class Measure(NamedTuple):
    """An aggregate whose `combine` also merges partial results, as `sum`, `min` and `max` do."""

    combine: Callable[[Column | str], Column]
    value: Column | str


def salt(row_id: str) -> Column:
    """Hash `row_id` into one of `SALTS` evenly distributed buckets. Deterministic across task retries."""
    return F.pmod(F.xxhash64(row_id), F.lit(SALTS))


def with_group_totals(
    df: DataFrame, key: str, row_id: str, measures: Mapping[str, Measure]
) -> DataFrame:
    """Add aggregates over all rows of the same non-null `key`. Groups are salted by `row_id`."""
    salted = df.withColumn("_salt", salt(row_id))
    key_window = Window.partitionBy(key)
    group_totals = (
        salted.groupBy(key, "_salt")
        .agg(
            *(
                measure.combine(measure.value).alias(name)
                for name, measure in measures.items()
            )
        )
        .withColumns(
            {
                name: measure.combine(name).over(key_window)
                for name, measure in measures.items()
            }
        )
    )
    return salted.join(group_totals, [key, "_salt"]).drop("_salt")


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, amount: str, bin_bits: int = 16
) -> DataFrame:
    """Add `running_total`, the inclusive cumulative sum of `amount` ordered by `order_by`, and the key's `total`.

    Keys must not be null, and `order_by` must be an integer that is unique per key. It is split into
    bins of `2 ** bin_bits` values, so no window partition holds more rows than that.
    """
    binned = df.withColumn("_bin", F.shiftright(order_by, bin_bits))
    key_window = Window.partitionBy(*keys)
    bin_totals = (
        binned.groupBy(*keys, "_bin")
        .agg(F.sum(amount).alias("_subtotal"))
        .select(
            *keys,
            "_bin",
            (
                F.sum("_subtotal").over(key_window.orderBy("_bin")) - F.col("_subtotal")
            ).alias("_before"),
            F.sum("_subtotal").over(key_window).alias("total"),
        )
    )
    bin_running_total = F.sum(amount).over(
        Window.partitionBy(*keys, "_bin").orderBy(order_by)
    )
    joined = binned.join(bin_totals, [*keys, "_bin"])
    return joined.withColumn(
        "running_total", F.col("_before") + bin_running_total
    ).drop("_bin", "_before")
