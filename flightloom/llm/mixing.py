"""Mix sources to target weights by systematic sampling, using only DataFrame operations.

Each document has an expected copy count of `target / source_size`. These counts are accumulated into a
per-source prefix sum with one random offset, and a document is emitted once for each integer boundary that
its interval crosses. Its actual count is therefore the expected count rounded down or up. Documents are
sorted by size, so a source's sampled word count differs from the target by at most its longest document.

No window partition holds all of a source's documents. The prefix sum has three levels: a source's distinct
sizes (strata), about `sqrt(n)` buckets (cells) for the `n` documents of a stratum, and the documents in a bucket.
No window partition holds all sources either, since there may be as many as there are hosts in a crawl.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightloom.llm.corpus import (
    with_row_keys,
    repeat_rows,
    materialize,
    lookup_rows_by_key,
    sanitize_text,
    word_count,
)

# Expected counts are summed in fixed point (multiples of 1 / FIXED_POINT_ONE) so that sums are order-independent.
_FRACTION_BITS = 24
FIXED_POINT_ONE = 2**_FRACTION_BITS
# Weights are summed as decimals for the same reason.
_WEIGHT_DECIMAL_TYPE = "decimal(38, 18)"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and size limits for a data mix.

    `weight` is an expression over a table with one row per `source`, its `source_size` in words and its
    0-based `source_rank` in code point order, nulls last. A budget of `total_share` times the corpus word count
    is allocated by weight. Each target is capped at `max_repeats` times its source's size, and the excess is
    redistributed to the other sources. A source without a positive weight is not sampled.
    """

    weight: Column
    total_share: float = 1.0
    max_repeats: float = 2.0
    seed: int = 0


def fixed_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Build an expression that looks up each source's weight by name. The key None matches the null source."""
    named_weights = {
        source: float(weight)
        for source, weight in weights.items()
        if source is not None
    }
    weight_map = F.map_from_arrays(
        F.lit(list(named_weights)), F.lit(list(named_weights.values()))
    ).cast("map<string, double>")
    null_source_weight = F.when(F.col("source").isNull(), weights.get(None))
    return F.coalesce(
        F.try_element_at(weight_map, F.col("source")),
        null_source_weight,
        F.lit(default),
    )


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Assign the weights round-robin to the sources in code point order, nulls last."""
    return F.lit([float(weight) for weight in weights])[
        F.col("source_rank") % len(weights)
    ]


def plan_mix(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each row's `doc_id`, word counts (`size`, `source_size`, `target`, `taken`), `copies` and `source`.

    Null is treated as a regular source. Empty and null texts have size 0 and are sampled at their
    source's rate; a source with no words is not sampled. Duplicate rows, whether by id or across all
    columns, are sampled as separate documents.
    """
    rows_df = repeat_rows(_compute_sampling_intervals(docs, recipe), "rows")
    copies = _boundaries_crossed(
        F.col("start") + (F.col("repeat") - 1) * F.col("rate"), F.col("rate")
    )
    return rows_df.select(
        "key.doc_id",
        "stratum.size",
        "source_size",
        "target",
        (copies * F.col("stratum.size")).alias("taken"),
        copies.alias("copies"),
        "stratum.source",
    )


def mix_sources(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the rows of `docs` with all columns, each repeated according to its `copies` in `plan_mix`."""
    copies = _boundaries_crossed(F.col("start"), F.col("expected"))
    return lookup_rows_by_key(
        docs,
        _compute_sampling_intervals(docs, recipe).select("key", copies.alias("copies")),
    )


def source_targets(sources_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add the `target` word count to each (`source`, `source_size`) row."""
    weight = F.greatest(F.nanvl(recipe.weight.cast("double"), F.lit(0.0)), F.lit(0.0))
    weighted_df = materialize(
        _add_source_rank(sources_df).withColumn("weight", weight), "source-weights"
    )
    cap = F.col("source_size") * float(recipe.max_repeats)
    target = F.least(cap, F.col("weight") * _words_per_weight(weighted_df, recipe))
    return weighted_df.select("source", "source_size", target.alias("target"))


def _add_source_rank(sources_df: DataFrame) -> DataFrame:
    """Add `source_rank`. Sources are range-partitioned, so only the per-partition counts go to a single task."""
    order = F.asc_nulls_last("source")
    partitioned_df = materialize(
        sources_df.repartitionByRange(order).withColumn(
            "range", F.spark_partition_id()
        ),
        "source-ranges",
    )
    offsets_df = (
        partitioned_df.groupBy("range")
        .count()
        .withColumn(
            "start", _exclusive_prefix_sum(F.col("count"), Window.orderBy("range"))
        )
    )
    rank = (
        F.col("start")
        + F.row_number().over(Window.partitionBy("range").orderBy(order))
        - 1
    )
    return partitioned_df.join(offsets_df, "range").select(
        "source", "source_size", rank.alias("source_rank")
    )


def _words_per_weight(weighted_df: DataFrame, recipe: MixConfig) -> float:
    """Compute words per unit of weight by water-filling: allocate, cap and redistribute until no cap is exceeded.

    Converges quickly because each iteration at least halves either the excess or the weight of the uncapped sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > size * float(recipe.max_repeats)
        total_words, capped_words, uncapped_weight = weighted_df.agg(
            F.sum(size),
            F.sum(F.when(is_capped, size).otherwise(0)),
            F.sum(F.when(~is_capped, weight.cast(_WEIGHT_DECIMAL_TYPE))),
        ).first()
        if not uncapped_weight:
            return level
        next_level = (
            total_words * recipe.total_share - capped_words * recipe.max_repeats
        ) / float(uncapped_weight)
        if next_level <= level:
            return level
        level = next_level


def _compute_sampling_intervals(docs: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each distinct row's `expected` copies and interval `start` (prefix sum plus the source's offset)."""
    stratum = F.struct(
        F.col("row.source").cast("string").alias("source"),
        word_count(sanitize_text("row.text")).alias("size"),
    )
    sizes_df = (
        with_row_keys(docs)
        .groupBy("key", stratum.alias("stratum"))
        .agg(F.count("*").alias("rows"))
    )
    sizes_df = materialize(sizes_df, "sizes")

    row_hash = F.xxhash64("key", F.lit(recipe.seed))
    bucketed_df = sizes_df.join(_build_strata(sizes_df, recipe), "stratum").withColumns(
        {
            "cell": F.pmod(row_hash, F.col("cells")),
            "expected": F.col("rows") * F.col("rate"),
        }
    )
    cells_df = bucketed_df.groupBy("stratum", "cell").agg(
        F.sum("expected").alias("expected")
    )
    cell_start = _exclusive_prefix_sum(
        F.col("expected"), Window.partitionBy("stratum").orderBy("cell")
    )
    offset_in_cell = _exclusive_prefix_sum(
        F.col("expected"),
        Window.partitionBy("stratum", "cell").orderBy(row_hash, "key"),
    )
    return bucketed_df.join(
        cells_df.select("stratum", "cell", cell_start.alias("cell_start")),
        ["stratum", "cell"],
    ).withColumn("start", F.col("stratum_start") + F.col("cell_start") + offset_in_cell)


def _build_strata(sizes_df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute the sampling `rate`, number of `cells` and start offset of each (source, size) stratum."""
    strata_df = sizes_df.groupBy("stratum").agg(F.sum("rows").alias("rows"))
    sources_df = strata_df.groupBy("stratum.source").agg(
        F.sum(F.col("rows") * F.col("stratum.size")).alias("source_size")
    )
    rate = F.coalesce(
        F.round(F.try_divide("target", "source_size") * FIXED_POINT_ONE).cast("long"),
        F.lit(0),
    )
    offset = F.pmod(F.xxhash64("source", F.lit(recipe.seed)), F.lit(FIXED_POINT_ONE))
    prefix_sum = _exclusive_prefix_sum(
        F.col("rows") * rate, Window.partitionBy("source").orderBy("stratum.size")
    )
    targets_df = strata_df.join(
        source_targets(sources_df, recipe),
        F.col("stratum.source").eqNullSafe(F.col("source")),
    )
    return materialize(
        targets_df.select(
            "stratum",
            "source_size",
            "target",
            rate.alias("rate"),
            F.ceil(F.sqrt("rows")).alias("cells"),
            (offset + prefix_sum).alias("stratum_start"),
        ),
        "strata",
    )


def _exclusive_prefix_sum(value: Column, window: WindowSpec) -> Column:
    return F.coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def _boundaries_crossed(start: Column, length: Column) -> Column:
    return F.shiftright(start + length, _FRACTION_BITS) - F.shiftright(
        start, _FRACTION_BITS
    )
