"""Deduplication operators. All use aggregations, so duplicates are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bloom filter size in 64-bit words. With ten million keys, the false positive rate is about 2%.
BLOOM_WORDS = 1 << 21


def first_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the first row for each key, ordered by `order_by`, optionally with the key's row count."""
    return _one_per_key(
        df, keys, F.min_by(_non_key_struct(df, keys), F.struct(*order_by)), count_as
    )


def last_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Return the last row for each key, ordered by `order_by`, optionally with the key's row count."""
    return _one_per_key(
        df, keys, F.max_by(_non_key_struct(df, keys), F.struct(*order_by)), count_as
    )


def distinct_events(states: DataFrame, *columns: Column | str) -> DataFrame:
    """Return `event_id` and the given columns once per event. Rows sharing an event id are assumed to be duplicates."""
    return states.select("event_id", *columns).distinct()


def filter_events_by_id(states: DataFrame, event_ids: DataFrame) -> DataFrame:
    """Return one row of `states` for each event whose id appears in `event_ids`.

    Deduplicating first keeps a heavily duplicated event from becoming a hot key in the join, which reuses
    the same shuffle. If `event_ids` is small enough to broadcast, the optimizer filters first instead.
    """
    return states.dropDuplicates(["event_id"]).join(
        event_ids.select("event_id").distinct(), "event_id", "left_semi"
    )


def bloom_filter_by_key(
    df: DataFrame, keys_df: DataFrame, key: str, num_words: int = BLOOM_WORDS
) -> DataFrame:
    """Return all rows whose `key` appears in `keys_df`, plus some false positives, without shuffling `df`.

    Each key sets three bits of one word. At most `num_words` rows are broadcast, regardless of the number of keys.
    """
    word_idx = F.pmod(F.xxhash64(key), F.lit(num_words))
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash({key}), {shift}) & 63)"
            for shift in (0, 6, 12)
        )
    )
    bloom = keys_df.groupBy(word_idx.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    return df.join(
        F.broadcast(bloom),
        (word_idx == F.col("_word")) & (mask.bitwiseAND(F.col("_bits")) == mask),
        "semi",
    )


def track_points(states: DataFrame, time: str, *columns: Column | str) -> DataFrame:
    """Return one point per `icao24` and second of `time`, taking the given columns from the smallest event id.

    Rows with a null address or time are dropped.
    """
    non_null = states.filter(F.col("icao24").isNotNull() & F.col(time).isNotNull())
    projected = non_null.select("icao24", time, "event_id", *columns)
    point = F.min_by(
        _non_key_struct(projected, ["icao24", time, "event_id"]), "event_id"
    )
    # This is a sort-based aggregation. Putting time first is faster, since a hot address causes many sort ties.
    return (
        projected.groupBy(time, "icao24")
        .agg(point.alias("point"))
        .select("icao24", time, "point.*")
    )


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return F.struct(*(name for name in df.columns if name not in keys))


def _one_per_key(
    df: DataFrame, keys: Sequence[str], row_selector: Column, count_as: str | None
) -> DataFrame:
    aggregates = [row_selector.alias("_chosen")]
    columns = [name if name in keys else f"_chosen.{name}" for name in df.columns]
    if count_as:
        aggregates.append(F.count("*").alias(count_as))
        columns.append(count_as)
    return df.groupBy(*keys).agg(*aggregates).select(*columns)
