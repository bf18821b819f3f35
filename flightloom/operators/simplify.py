"""Douglas-Peucker line simplification using synchronized Euclidean distance (top-down time ratio).

A *span* is the segment between two retained points; spans can be simplified independently. A span
too large for one task is first split at its farthest point using aggregations and joins. The
remaining spans are simplified within tasks, in vectorized batches.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightloom.workspace import materialize

POINTS_PER_SPAN = 200_000


def simplify_lines(
    points: DataFrame,
    key: str,
    line_start: str,
    time: str,
    tolerance: float,
    max_span_points: int = POINTS_PER_SPAN,
) -> DataFrame:
    """Return the points that approximate each line within `tolerance` degrees of `latitude` and `longitude`.

    A line is identified by `key` and `line_start`, the time of its first point. Times must be unique.
    `points` is read more than once, so it should be materialized.
    """
    spans = points.withColumn("_span", F.col(line_start))
    while not (
        oversized := _find_oversized_spans(spans, key, max_span_points)
    ).isEmpty():
        spans = materialize(
            _split_at_farthest_point(spans, oversized, key, time, tolerance)
        )
    sorted_spans = spans.repartition(key, "_span").sortWithinPartitions(
        "_span", key, time
    )
    result = sorted_spans.mapInArrow(
        partial(_simplify_batches, time=time, tolerance=tolerance), sorted_spans.schema
    )
    is_duplicate_endpoint = (F.col(time) == F.col("_span")) & (
        F.col(time) != F.col(line_start)
    )
    return result.filter(~is_duplicate_endpoint).drop("_span")


def _find_oversized_spans(
    spans: DataFrame, key: str, max_span_points: int
) -> DataFrame:
    return materialize(
        spans.groupBy(key, "_span").count().filter(F.col("count") > max_span_points)
    )


def _split_at_farthest_point(
    df: DataFrame, oversized: DataFrame, key: str, time: str, tolerance: float
) -> DataFrame:
    """Split each oversized span at its farthest point, which is included in both new spans.

    A span that is already within `tolerance` is reduced to its endpoints.
    """
    keys = [key, "_span"]
    time_col = F.col(time)
    first = F.col("_first")
    last = F.col("_last")
    point = F.struct(time_col.alias("time"), "latitude", "longitude")
    span_points = df.join(oversized, keys, "left_semi")
    endpoints = materialize(
        span_points.groupBy(keys).agg(
            F.min(point).alias("_first"), F.max(point).alias("_last")
        )
    )

    time_ratio = (time_col - first["time"]) / (last["time"] - first["time"])
    dlat, dlon = (
        F.col(c) - (first[c] + (last[c] - first[c]) * time_ratio)
        for c in ("latitude", "longitude")
    )
    error = F.sqrt(dlat * dlat + dlon * dlon)
    farthest = F.min(
        F.when(
            error > tolerance, F.struct((-error).alias("rank"), time_col.alias("time"))
        )
    )
    splits = materialize(
        df.join(endpoints, keys)
        .groupBy(keys)
        .agg(farthest["time"].alias("_cut"), F.max(time).alias("_end"))
    )

    start = F.col("_span")
    split_time = F.col("_cut")
    end = F.col("_end")
    new_spans = (
        F.when(end.isNull() | (time_col < split_time), F.array(start))
        .when(time_col == split_time, F.array(start, split_time))
        .when(time_col > split_time, F.array(split_time))
        .when((time_col == start) | (time_col == end), F.array(start))
    )
    return (
        df.join(splits, keys, "left")
        .withColumn("_span", F.explode(new_spans))
        .select(df.columns)
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], time: str, tolerance: float
) -> Iterator[pa.RecordBatch]:
    """Simplify complete spans, buffering each batch's last span because it may continue in the next batch."""
    buffered = None
    for batch in batches:
        combined = batch if buffered is None else pa.concat_batches([buffered, batch])
        last_start = np.flatnonzero(
            combined[time].to_numpy() == combined["_span"].to_numpy()
        )[-1]
        if last_start:
            yield _simplify_spans(combined.slice(0, last_start), time, tolerance)
        buffered = combined.slice(last_start)
    if buffered is not None:
        yield _simplify_spans(buffered, time, tolerance)


def _simplify_spans(
    batch: pa.RecordBatch, time: str, tolerance: float
) -> pa.RecordBatch:
    """Run vectorized Douglas-Peucker on a batch, splitting each span at most once per iteration.

    `left` and `right` hold the indices of the retained points on either side of each candidate point.
    """
    seconds, lat, lon = (
        batch[name].to_numpy() for name in (time, "latitude", "longitude")
    )
    is_start = seconds == batch["_span"].to_numpy()
    keep_mask = is_start | np.roll(is_start, -1)
    anchors, candidates = np.flatnonzero(keep_mask), np.flatnonzero(~keep_mask)
    next_anchor = np.searchsorted(anchors, candidates)
    left, right = anchors[next_anchor - 1], anchors[next_anchor]
    while len(candidates):
        time_ratio = (seconds[candidates] - seconds[left]) / (
            seconds[right] - seconds[left]
        )
        dlat, dlon = (
            c[candidates] - (c[left] + (c[right] - c[left]) * time_ratio)
            for c in (lat, lon)
        )
        error = np.sqrt(dlat * dlat + dlon * dlon)
        # Find each span's maximum error and farthest point, breaking ties by earliest time.
        is_new_span = np.diff(left, prepend=-1) != 0
        offsets = np.flatnonzero(is_new_span)
        span_ids = np.cumsum(is_new_span) - 1
        max_error = np.maximum.reduceat(error, offsets)[span_ids]
        farthest = np.minimum.reduceat(
            np.where(error == max_error, candidates, len(keep_mask)), offsets
        )[span_ids]
        # The farthest point becomes an endpoint of both new spans; candidates in spans within tolerance are dropped.
        needs_split = max_error > tolerance
        keep_mask[farthest[needs_split]] = True
        left, right = np.where(candidates > farthest, farthest, left), np.where(
            candidates < farthest, farthest, right
        )
        is_candidate = needs_split & (candidates != farthest)
        candidates, left, right = (
            candidates[is_candidate],
            left[is_candidate],
            right[is_candidate],
        )
    return batch.filter(keep_mask)
