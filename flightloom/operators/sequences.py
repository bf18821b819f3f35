"""Skew-resistant lag, lead and sessionization over each key's ordered history.

A window partitioned by the key alone sends a hot key to a single task. These operators split the
ordering into *blocks* and partition windows by key and block. Boundary rows, at most two per block,
are then resolved per key in a second stage. All rows pass through that stage, partitioned by a
secondary key (`_lane`), so the input is computed only once: resolved rows use their block as
`_lane`, and boundary rows share the key's partition where `_lane` is null.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.clock import HOUR, floor_to
from flightloom.operators.totals import Measure
from flightloom.workspace import materialize

BLOCK_SECONDS = 6 * HOUR


class Timeline:
    """Window operations over time-ordered points that are unique per non-null key and second.

    Neighbours up to `behind` seconds earlier and `ahead` seconds later are always visible, because
    points that close to a boundary are replicated into the adjacent block. Neighbours outside that
    range may appear as null, so conditions must check the time gap. Each window partition holds at
    most `block_seconds + behind + ahead` points.
    """

    def __init__(
        self,
        points: DataFrame,
        keys: Sequence[str],
        time: str,
        behind: int,
        ahead: int = 0,
        block_seconds: int = BLOCK_SECONDS,
    ):
        self._keys, self._time = list(keys), time
        time_col = F.col(time)
        blocks = F.sequence(
            floor_to(time_col - ahead, block_seconds),
            floor_to(time_col + behind, block_seconds),
            F.lit(block_seconds).cast("long"),
        )
        self._points = points.withColumn("_block", F.explode(blocks))
        self._is_own = F.col("_block") == floor_to(time_col, block_seconds)
        self._window = Window.partitionBy(*keys, "_block").orderBy(time)

    def previous(self, value: Column | str, offset: int = 1) -> Column:
        """Return `value` lagged by `offset` points."""
        return F.lag(value, offset).over(self._window)

    def following(self, value: Column | str) -> Column:
        """Return `value` at the next point."""
        return F.lead(value).over(self._window)

    def gap_before(self) -> Column:
        """Return the seconds since the previous point."""
        return F.col(self._time) - self.previous(self._time)

    def gap_after(self) -> Column:
        """Return the seconds until the next point."""
        return self.following(self._time) - F.col(self._time)

    def annotate(self, **columns: Column) -> DataFrame:
        """Return one row per point, with added columns that may reference neighbouring points."""
        return self._annotated(columns).drop("_block")

    def runs(self, continues_run: Column, measures: Mapping[str, Measure]) -> DataFrame:
        """Return one row per maximal run: the keys, `run_start`, `run_end`, `point_count` and the measures.

        A point extends the previous point's run if `continues_run` is true; otherwise it starts a new run.
        """
        measure_columns = {
            f"_{name}": _to_column(measure.value) for name, measure in measures.items()
        }
        partial_runs = (
            self._with_run_starts(continues_run, measure_columns)
            .groupBy(*self._keys, "_block", "run_start")
            .agg(
                F.max(self._time).alias("run_end"),
                F.count("*").alias("point_count"),
                F.max("_closes_block").alias("_closes_block"),
                *(
                    measure.combine(f"_{name}").alias(name)
                    for name, measure in measures.items()
                ),
            )
        )
        # Forward-fill null `run_start` values to merge partial runs across block boundaries.
        is_complete_run = F.col("run_start").isNotNull() & ~F.col("_closes_block")
        merge_window = Window.partitionBy(*self._keys, "_lane").orderBy("run_end")
        return (
            partial_runs.withColumn("_lane", F.when(is_complete_run, F.col("_block")))
            .withColumn("run_start", F.max("run_start").over(merge_window))
            .groupBy(*self._keys, "_lane", "run_start")
            .agg(
                F.max("run_end").alias("run_end"),
                F.sum("point_count").alias("point_count"),
                *(
                    measure.combine(name).alias(name)
                    for name, measure in measures.items()
                ),
            )
            .drop("_lane")
        )

    def label_runs(self, continues_run: Column) -> DataFrame:
        """Label each point with `run_start`, the time of its run's first point. The result is materialized.

        Only the points whose run began in an earlier block are shuffled again.
        """
        points = materialize(self._with_run_starts(continues_run, {}))
        is_labelled = F.col("run_start").isNotNull()
        join_keys = [*self._keys, "_block"]
        window = (
            Window.partitionBy(*self._keys)
            .orderBy("_block")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        starts = points.filter("_closes_block").select(
            *join_keys, F.max("run_start").over(window).alias("run_start")
        )
        forward_filled = materialize(
            points.filter(~is_labelled).drop("run_start").join(starts, join_keys)
        )
        return (
            points.filter(is_labelled)
            .unionByName(forward_filled)
            .drop("_block", "_closes_block")
        )

    def _annotated(self, columns: Mapping[str, Column]) -> DataFrame:
        return self._points.withColumns(dict(columns)).filter(self._is_own)

    def _with_run_starts(
        self, continues_run: Column, columns: Mapping[str, Column]
    ) -> DataFrame:
        """Add `run_start` (null if in an earlier block) and `_closes_block` (true for a block's last point)."""
        new_run_start = F.when(continues_run, None).otherwise(F.col(self._time))
        return self._annotated({"run_start": new_run_start, **columns}).withColumns(
            {
                "run_start": F.max("run_start").over(self._window),
                "_closes_block": self.following(self._time).isNull(),
            }
        )


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Add the preceding row, with unbounded lookback, as the struct `previous`; null for a key's first row.

    `order_by` must be unique within a key, and `block` must be non-decreasing in that order.
    `predicate` filters the rows that have a predecessor. It is applied early, which makes the second
    shuffle, across block boundaries, much smaller.
    """
    row_filter = (
        F.lit(True) if predicate is None else F.col("previous").isNull() | predicate
    )
    row_struct = F.struct(*(name for name in df.columns if name not in keys))
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(*order_by)
    # In the partition where `_lane` is null, a block's first row directly follows the previous block's last row.
    is_interior = F.lag(F.lit(True), 1, False).over(block_window) & F.lead(
        F.lit(True), 1, False
    ).over(block_window)
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "previous": F.lag(row_struct).over(block_window),
                "_lane": F.when(is_interior, F.col("_block")),
            }
        )
        .filter(F.col("_lane").isNull() | row_filter)
        .withColumn(
            "previous", F.coalesce("previous", F.lag(row_struct).over(merge_window))
        )
        .filter(row_filter)
        .drop("_block", "_lane")
    )


def adjacent_pairs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    predicate: Column | None = None,
) -> DataFrame:
    """Apply `with_previous` and drop each key's first row."""
    return with_previous(df, keys, order_by, block, predicate).filter(
        F.col("previous").isNotNull()
    )


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
