"""Single-linkage clustering of positions in space and time, without enumerating the linked pairs.

1. Points are partitioned by key into large, overlapping space-time regions, which need very little
   replication. Each region is split into tiles, with smaller tiles for denser regions.
2. Each tile is swept once in time order to find its *local components*: groups connected within the tile.
3. The few points shared between tiles are used to merge the local components into clusters.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.functions.geo import EARTH_RADIUS_KM, earth_centred_km
from flightloom.operators.components import union_labels, merge_overlapping_groups
from flightloom.operators.proximity import Axis, spread_over_cells
from flightloom.operators.totals import Measure, with_group_totals
from flightloom.workspace import materialize


class LinkRule(NamedTuple):
    """Two points are linked if they are within `max_seconds`, and within `slack_km + km_per_second * elapsed` km."""

    max_seconds: int
    slack_km: float
    km_per_second: float


# Region size and minimum tile size along each axis, in multiples of the maximum link length.
REGION_LINKS, MIN_TILE_LINKS = 64, 2
POINTS_PER_TILE = 20_000

_SPACE_TIME_COLUMNS = ["_step", "latitude", "longitude"]


def cluster_points(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    rule: LinkRule,
    points_per_tile: int = POINTS_PER_TILE,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Cluster points that have a unique `node`, a `weight`, a `latitude` and a `longitude`.

    Returns `node`, `weight` and the columns in `keep`, with the minimum node id of the point's cluster as
    `cluster` and the cluster's total weight as `cluster_weight`. Only points with equal keys are linked.
    `points_per_tile` only affects performance. `points` is read twice, so it should be materialized.
    """
    tiled = _sort_for_sweep(
        replicate_to_tiles(points, keys, time, rule, points_per_tile), keys, time, rule
    ).select(
        "node",
        "weight",
        *keep,
        (F.col("_guest") == 0).alias("_own"),
        "_shared",
        *_SPACE_TIME_COLUMNS,
    )
    output_schema = (
        tiled.drop(*_SPACE_TIME_COLUMNS)
        .withColumn("root", F.col("node"))
        .schema.toNullable()
    )
    labeled = materialize(
        tiled.mapInArrow(partial(_sweep_components, rule=rule), output_schema)
    )
    members = labeled.filter("_own")

    # Until the final join, only local components and points on tile boundaries are shuffled.
    local_components = materialize(
        members.groupBy("root").agg(F.sum("weight").alias("weight"))
    )
    roots = local_components.select(F.col("root").alias("node"), "root")
    overlaps = labeled.filter("_shared").select("node", "root").union(roots).distinct()
    components = merge_overlapping_groups(overlaps).withColumnRenamed("node", "root")
    totals = {
        "cluster": Measure(F.min, "root"),
        "cluster_weight": Measure(F.sum, "weight"),
    }
    clusters = with_group_totals(
        local_components.join(components, "root"), "component", "root", totals
    )
    return members.join(materialize(clusters.select("root", *totals)), "root").select(
        "node", "weight", *keep, *totals
    )


def replicate_to_tiles(
    points: DataFrame,
    keys: Sequence[str],
    time: str,
    rule: LinkRule,
    points_per_tile: int,
) -> DataFrame:
    """Replicate points so that any two within link range share a tile, adding the `spread_over_cells` columns.

    A region with `n` times `points_per_tile` points is split `n` ways in time and `sqrt(n)` ways along each spatial
    axis, so that it is subdivided whether its points are concentrated in space or in time.
    """
    radius_km = rule.slack_km + rule.km_per_second * rule.max_seconds
    axis_radii = [
        (axis, radius_km)
        for axis in earth_centred_km(F.col("latitude"), F.col("longitude"))
    ]
    axis_radii.append((F.col(time), rule.max_seconds))
    regions = spread_over_cells(
        points,
        [Axis(axis, radius, REGION_LINKS * radius) for axis, radius in axis_radii],
    )
    regions = regions.withColumn("_region", F.xxhash64("_cell", *keys))
    regions = regions.withColumnsRenamed(
        {"_guest": "_region_guest", "_shared": "_region_shared"}
    )

    region_loads = regions.groupBy("_region").agg(
        (F.count("*") / points_per_tile).alias("_load")
    )
    with_load = regions.join(
        materialize(region_loads.filter("_load > 1")), "_region", "left"
    )
    load = F.col("_load")
    # If a region is not split, map all its points to the origin of a single tile.
    axes = [
        Axis(
            F.nvl2(load, axis, F.lit(0)),
            radius,
            radius * F.greatest(REGION_LINKS / splits, F.lit(MIN_TILE_LINKS)),
        )
        for (axis, radius), splits in zip(
            axis_radii, [F.sqrt(load)] * 3 + [load], strict=True
        )
    ]
    return spread_over_cells(with_load, axes).select(
        *points.columns,
        F.xxhash64("_region", "_cell").alias("_cell"),
        (F.col("_guest") + F.col("_region_guest")).alias("_guest"),
        (F.col("_shared") | F.col("_region_shared")).alias("_shared"),
    )


def _sort_for_sweep(
    points: DataFrame, keys: Sequence[str], time: str, rule: LinkRule
) -> DataFrame:
    """Sort the replicated points by tile and time, adding the capped seconds since the previous point as `_step`."""
    tile = ["_cell", *keys]
    order = [time, "latitude", "longitude", "node"]
    # Each tile starts with a step longer than any link, so the sweep does not need to track tile boundaries.
    elapsed = F.col(time) - F.lag(time).over(Window.partitionBy(tile).orderBy(order))
    return points.withColumn(
        "_step", F.least(elapsed, F.lit(rule.max_seconds + 1))
    ).sortWithinPartitions(*tile, *order)


def _sweep_components(
    batches: Iterator[pa.RecordBatch], rule: LinkRule
) -> Iterator[pa.RecordBatch]:
    """Assign each point the `root` of its local component, keeping only one chunk and its lookback window in memory."""
    batches, carry_over = iter(batches), None
    for batch in batches:
        parts = [batch.slice(0, 0) if carry_over is None else carry_over, batch]
        # Fill at least half of each chunk with new points to avoid repeatedly rescanning a very dense tile.
        while sum(map(len, parts)) < 2 * len(parts[0]) and (
            next_batch := next(batches, None)
        ):
            parts.append(next_batch)
        chunk = pa.concat_batches(parts)
        times = np.cumsum(chunk["_step"].to_numpy())
        labels = _label_components(
            times, np.radians(chunk["latitude"]), np.radians(chunk["longitude"]), rule
        )
        roots = _min_node_per_label(chunk["node"], labels)
        yield chunk.drop_columns(_SPACE_TIME_COLUMNS).append_column("root", roots)
        window_start = np.searchsorted(times, times[-1] - rule.max_seconds)
        carry_over = _carry_over_points(
            chunk.slice(window_start), roots.slice(window_start)
        )


def _carry_over_points(points: pa.RecordBatch, roots: pa.Array) -> pa.RecordBatch:
    """Replicate points for the next chunk, using their roots as node ids to connect components across chunks."""
    overrides = {
        "node": roots,
        "_own": np.zeros(len(points), bool),
        "_shared": np.ones(len(points), bool),
    }
    return pa.record_batch(
        [overrides.get(name, points[name]) for name in points.schema.names],
        schema=points.schema,
    )


def _min_node_per_label(nodes: pa.Array, labels: np.ndarray) -> pa.Array:
    """For each point, return the minimum node id among the points with the same label."""
    sort_order = pc.sort_indices(nodes).to_numpy()
    min_rank = np.full(len(nodes), len(nodes))
    np.minimum.at(min_rank, labels[sort_order], np.arange(len(nodes)))
    return nodes.take(sort_order[min_rank[labels]])


def _label_components(
    times: np.ndarray, lat: np.ndarray, lon: np.ndarray, rule: LinkRule
) -> np.ndarray:
    """Label time-ordered points by connected component.

    All points scan backwards through their predecessors in lockstep, skipping runs that are already in
    their own component. A dense cluster therefore costs about one comparison per point, not one per pair.
    """
    index = np.arange(len(times))
    labels = index.copy()
    window_start = np.searchsorted(times, times - rule.max_seconds)
    current, previous = index, index - 1
    while (in_window := previous >= window_start[current]).any():
        current = current[in_window]
        previous = previous[in_window]
        haversine = (
            np.sin((lat[current] - lat[previous]) / 2) ** 2
            + np.cos(lat[current])
            * np.cos(lat[previous])
            * np.sin((lon[current] - lon[previous]) / 2) ** 2
        )
        distance = 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
        is_linked = distance <= rule.slack_km + rule.km_per_second * (
            times[current] - times[previous]
        )
        labels = union_labels(labels, current[is_linked], previous[is_linked])
        run_start = np.maximum.accumulate(
            np.where(np.diff(labels, prepend=-1) != 0, index, 0)
        )
        previous = previous - 1
        previous = np.where(
            (previous >= 0) & (labels[previous] == labels[current]),
            run_start[previous] - 1,
            previous,
        )
    return labels
