"""Verify LSH candidates without enumerating every pair in a bucket and without missing any match.

1. Select a *pivot* for each bucket and compare it with its *neighbourhood*: all texts in that pivot's buckets.
2. Most neighbourhoods then form a single cluster (`class`). In the rest, *outliers* outside the largest cluster
   (`is_stray`) may still match any neighbour. Neighbours are binned into *cells* by total weight and similarity
   to the pivot, and each outlier's candidate cells are pruned with two exact bounds: its maximum possible overlap
   with a text of that weight, and the triangle inequality.

Comparisons are exact and run in *tiles* of bounded size, which emit a spanning forest instead of every edge.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightloom.llm.arrays import iter_sorted_groups, unpack
from flightloom.llm.corpus import materialize
from flightloom.llm.weighted_minhash import WeightedSets, intersection_weights
from flightloom.operators.components import connected_components, union_labels

# Maximum number of bins per unit of similarity and per unit of ln(total weight).
_MAX_GRADES = 64
_TILES_PER_TASK, _MAX_TILE_SIZE = 16, 512


class Verifier:
    """Clusters `profiles` by linking texts whose weighted Jaccard similarity is at least `threshold`.

    A profile has a `text_no`, its `buckets`, its `total` weight, the fraction of that weight shared with any
    other text (`common`), and the packed `keys` and `weights` of the shared elements.
    """

    def __init__(self, profiles: DataFrame, threshold: float, tile_size: int):
        self._profiles = profiles
        self._threshold = threshold
        self._tile_size = tile_size

    def classes(self) -> DataFrame:
        """Return `text_no` and `class` for linked texts. Matching texts that share a bucket always share a cluster."""
        neighbours = self.neighbours()
        edges = neighbours.filter(F.col("similarity") >= self._threshold).select(
            "text_no", "pivot"
        )
        members = self.members(with_cluster_id(neighbours, _cluster_links(edges)))
        return _cluster_links(
            edges.union(self._links_of_strays(self.meetings(members), members))
        )

    def neighbours(self) -> DataFrame:
        """Return each `pivot` and `text_no` pair with its `similarity` and the text's `total` and `common`."""
        bucketed_df = self._profiles.select(
            "text_no", "common", F.explode("buckets").alias("bucket")
        )
        # The text with the highest shared fraction is the most likely to match the whole bucket.
        pivot = F.max_by("text_no", F.struct("common", "text_no")).alias("pivot")
        pivots = materialize(
            bucketed_df.groupBy("bucket")
            .agg(pivot, F.count("*").alias("size"))
            .filter("size > 1"),
            "pivots",
        )
        pairs = (
            bucketed_df.join(pivots, "bucket")
            .filter("text_no != pivot")
            .groupBy("pivot", "text_no")
        )
        pairs = pairs.agg(F.max("size").alias("size"))
        tiled_pairs = materialize(
            pairs.withColumn(
                "tile", F.xxhash64("pivot", _assign_salt("size", self._tile_size))
            ),
            "spokes",
        )
        tiled_pivots = tiled_pairs.select(
            "tile", F.col("pivot").alias("text_no")
        ).distinct()
        schema = (
            "pivot long, text_no long, similarity double, total double, common double"
        )
        return materialize(
            self._in_tiles(tiled_pivots, tiled_pairs, _compare_with_pivot, schema),
            "neighbours",
        )

    def members(self, neighbours: DataFrame) -> DataFrame:
        """Return the texts in neighbourhoods with more than one `class`, adding `is_stray`, `cell` and `reach`."""
        neighbours = materialize(neighbours, "classed-neighbours")
        pivot_stats = (
            neighbours.groupBy("pivot", "class")
            .count()
            .groupBy("pivot")
            .agg(
                F.max_by("class", F.struct("count", "class")).alias("largest"),
                F.least(
                    F.floor(F.sum("count") / self._tile_size), F.lit(_MAX_GRADES)
                ).alias("grades"),
                F.count("*").alias("classes"),
            )
        )
        is_outlier = F.col("class") != F.col("largest")
        bins = (
            F.floor(metric * F.col("grades"))
            for metric in (F.col("similarity"), F.ln("total"))
        )
        max_match_weight = F.col("total") * (
            F.col("common") * (1 + 1 / self._threshold) - 1
        )
        return neighbours.join(
            materialize(pivot_stats.filter("classes > 1"), "census"), "pivot"
        ).withColumns(
            {
                "is_stray": is_outlier,
                "cell": F.xxhash64("pivot", is_outlier, *bins),
                "reach": max_match_weight,
            }
        )

    def meetings(self, members: DataFrame) -> DataFrame:
        """Pair each outlier's `text_no` with every `cell` (and its `size`) that may hold a match in another cluster."""
        bound_exprs = [
            agg_func(name).alias(f"{agg_func.__name__}_{name}")
            for name in ("total", "reach", "similarity", "class")
            for agg_func in (F.min, F.max)
        ]
        cell_stats = materialize(
            members.groupBy("pivot", "cell").agg(
                F.count("*").alias("size"), *bound_exprs
            ),
            "cells",
        )
        max_distance = 1 - self._threshold
        return (
            members.filter("is_stray")
            .drop("cell")
            .join(cell_stats, "pivot")
            .filter(
                "min_total <= reach AND total <= max_reach AND (min_class != class OR max_class != class)"
            )
            .filter(
                F.col("similarity").between(
                    F.col("min_similarity") - max_distance,
                    F.col("max_similarity") + max_distance,
                )
            )
            .select("text_no", "cell", "size")
        )

    def _links_of_strays(self, candidates: DataFrame, members: DataFrame) -> DataFrame:
        candidates = materialize(candidates, "meetings")
        cell_counts = materialize(
            candidates.groupBy("cell", "size").agg(F.count("*").alias("guests")),
            "cell-loads",
        )
        # Larger tiles shuffle fewer copies of each profile. Scale them with the workload, keeping many tiles per task.
        num_pairs = (
            cell_counts.agg(
                F.sum(F.col("guests").cast("double") * F.col("size"))
            ).first()[0]
            or 0
        )
        num_tasks = int(
            cell_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        tile_size = max(
            self._tile_size,
            min(isqrt(int(num_pairs) // (_TILES_PER_TASK * num_tasks)), _MAX_TILE_SIZE),
        )
        outliers = candidates.drop("size").join(cell_counts, "cell")
        outliers = outliers.withColumns(
            {
                "row": _assign_salt("guests", tile_size),
                "column": _explode_salts("size", tile_size),
            }
        )
        cell_members = members.join(cell_counts, "cell")
        cell_members = cell_members.withColumns(
            {
                "row": _explode_salts("guests", tile_size),
                "column": _assign_salt("size", tile_size),
            }
        )
        tiled_dfs = (
            df.withColumn("tile", F.xxhash64("cell", "row", "column"))
            for df in (outliers, cell_members)
        )
        find_edges = partial(_spanning_links, threshold=self._threshold)
        return materialize(
            self._in_tiles(*tiled_dfs, find_edges, "source long, target long"), "links"
        )

    def _in_tiles(
        self, left: DataFrame, right: DataFrame, compare: Callable, schema: str
    ) -> DataFrame:
        """Join both sides to their profiles on `text_no` and apply `compare(left, right)` to each `tile`."""

        def compare_tiles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tile in iter_sorted_groups(batches, "tile"):
                is_left = tile["is_left"].to_numpy()
                yield from compare(
                    tile.filter(is_left), tile.filter(~is_left)
                ).to_batches()

        assignments = left.select("tile", "text_no", F.lit(True).alias("is_left"))
        assignments = assignments.union(right.select("tile", "text_no", F.lit(False)))
        tiles = assignments.join(self._profiles.drop("buckets"), "text_no")
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile", "text_no")
            .mapInArrow(compare_tiles, schema)
        )


def with_cluster_id(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add each text's cluster id as `class`. Unlinked texts form singleton clusters identified by their `text_no`."""
    return texts.join(clusters, "text_no", "left").withColumn(
        "class", F.coalesce("class", "text_no")
    )


def _assign_salt(size_col: str, rows_per_salt: int) -> Column:
    return F.pmod(F.xxhash64("text_no"), F.ceil(F.col(size_col) / rows_per_salt))


def _explode_salts(size_col: str, rows_per_salt: int) -> Column:
    return F.explode(
        F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size_col) / rows_per_salt) - 1)
    )


def _cluster_links(edges: DataFrame) -> DataFrame:
    return connected_components(
        edges.toDF("source", "target"), locality=F.col("source")
    ).toDF("text_no", "class")


def _weighted_jaccard_matrix(left: pa.Table, right: pa.Table) -> np.ndarray:
    intersections = intersection_weights(_weighted_sets(left), _weighted_sets(right))
    return intersections / (
        left["total"].to_numpy()[:, None] + right["total"].to_numpy() - intersections
    )


def _compare_with_pivot(pivot: pa.Table, neighbours: pa.Table) -> pa.Table:
    return pa.table(
        {
            "pivot": pa.repeat(pivot["text_no"][0], len(neighbours)),
            "text_no": neighbours["text_no"],
            "similarity": _weighted_jaccard_matrix(pivot, neighbours)[0],
            "total": neighbours["total"],
            "common": neighbours["common"],
        }
    )


def _spanning_links(left: pa.Table, right: pa.Table, threshold: float) -> pa.Table:
    left_indices, right_indices = np.nonzero(
        _weighted_jaccard_matrix(left, right) >= threshold
    )
    text_ids, nodes = np.unique(
        np.concatenate([left["text_no"], right["text_no"]]), return_inverse=True
    )
    roots = text_ids[
        union_labels(
            np.arange(len(text_ids)),
            nodes[left_indices],
            nodes[len(left) + right_indices],
        )
    ]
    return pa.table({"source": text_ids, "target": roots}).filter(roots != text_ids)


def _weighted_sets(profiles: pa.Table) -> WeightedSets:
    keys, offsets = unpack(profiles["keys"], np.uint64)
    return WeightedSets(keys, unpack(profiles["weights"], np.float32)[0], offsets)
