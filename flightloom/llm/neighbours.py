"""Cosine nearest-neighbour search using an inverted file (IVF) index with adaptive dimension sampling.

Each vector is assigned to the inverted list of its nearest centroid. Oversized lists are split into *parts* of
about the average list size, and parts are stored in *chunks* of bounded size. Queries are bundled and joined to
the parts. A first pass scans each query's nearest lists; its k-th best score is the threshold (`floor`) that the
second pass uses to prune most vectors early.

Input rows need a `vec_id` and an `embedding`; other columns are ignored. A row is excluded, as both query and
candidate, if its id is null or its vector is null, is zero, differs from the most common dimensionality, or
contains null or non-finite values. Rows are deduplicated by id, keeping the lexicographically greatest vector.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightloom.llm.arrays import flatten_lists, concat_ranges, runs
from flightloom.llm.corpus import bounded_sample, broadcast_model, materialize
from flightloom.llm.dimension_scan import (
    column_blocks,
    paired_cosine_similarities,
    random_rotation,
    rotate,
    filter_candidate_pairs,
)

_NEIGHBOUR_SCHEMA = "query_id long, vec_id long, score double"
_PARTS_PER_LIST = 1 << 32
_NO_SCORE_THRESHOLD = -np.inf
_ROWS_PER_BATCH = 1024


@dataclass(frozen=True)
class IndexLayout:
    """Configuration for building and scanning an index.

    The index has about `sqrt(n)` lists, capped at `max_lists`, with centroids fitted on at most `max_sample` vectors.
    Each chunk stores up to `chunk_size` vectors in column blocks of `block_width` dimensions. A higher
    `confidence` prunes less aggressively; 2.1 very rarely drops a true neighbour.
    """

    max_lists: int = 4096
    max_sample: int = 50_000
    chunk_size: int = 1024
    block_width: int = 16
    confidence: float = 2.1
    seed: int = 0


def select_valid_vectors(rows: DataFrame) -> DataFrame:
    """Return `vec_id` and a double-precision `embedding` for valid rows, deduplicated by id."""
    vectors = rows.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    valid_df = vectors.filter(
        F.col("vec_id").isNotNull() & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


class VectorIndex:
    """An IVF index over all valid rows, materialized in the shared folder for the lifetime of the application."""

    def __init__(self, rows: DataFrame, layout: IndexLayout = IndexLayout()):
        valid_df = materialize(select_valid_vectors(rows), "vectors")
        dimension_counts = valid_df.groupBy(F.size("embedding").alias("length")).count()
        self.dimensions, num_vectors = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (1, 0)
        self.vectors = valid_df.filter(F.size("embedding") == self.dimensions)
        self._layout = layout

        rotation = random_rotation(self.dimensions, layout.seed)
        sample = bounded_sample(self.vectors, layout.max_sample, "vec_id").toArrow()
        sample = rotate(_to_matrix(sample["embedding"], self.dimensions), rotation)
        centroids = _fit_centroids(sample, min(isqrt(num_vectors), layout.max_lists))
        self.lists = len(centroids)
        self._geometry = quantizer = broadcast_model(
            rows.sparkSession, _IndexQuantizer(rotation, centroids)
        )

        def assign_list(embeddings: pa.Array) -> pa.Array:
            return pa.array(quantizer.value.nearest_lists(embeddings, 1).ravel())

        self._listed = materialize(
            self.vectors.withColumn(
                "list", F.arrow_udf(assign_list, "long")("embedding")
            ),
            "listed",
        )
        # The broadcast table has at most `max_lists` rows, and splitting at most doubles the number of query bundles.
        num_parts = F.greatest(
            F.round(F.count("*") * self.lists / max(num_vectors, 1)).cast("long"),
            F.lit(1),
        )
        self._sizes = F.broadcast(
            materialize(
                self._listed.groupBy("list").agg(num_parts.alias("parts")), "list-sizes"
            )
        )
        part_id = F.col("list") * _PARTS_PER_LIST + F.pmod(
            F.xxhash64("vec_id"), F.col("parts")
        )
        salted_df = self._listed.join(self._sizes, "list").select(
            part_id.alias("part"), "vec_id", "embedding"
        )
        chunks = (
            salted_df.repartition("part")
            .sortWithinPartitions("part", "vec_id")
            .mapInArrow(
                lambda batches: _build_chunks(
                    batches, quantizer.value.rotation, layout
                ),
                "part long, ids binary, vectors binary, blocks array<binary>",
            )
        )
        self._chunks = materialize(chunks, "chunks")

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Return the top `k` neighbours found in each query's `probes` nearest lists.

        The output columns are `query_id`, `rank`, `vec_id` and `score`, the exact cosine similarity of the original
        vectors. Ties go to the smaller id, and the query's own id is excluded. A query with fewer than `k`
        results after the first pass falls back to scanning all remaining lists.
        """
        queries = self._usable(queries)
        initial_probes = min(probes, isqrt(probes) + 1)
        first_pass = materialize(
            _top_k_per_query(
                self._scan(
                    queries.withColumn("floor", F.lit(_NO_SCORE_THRESHOLD)),
                    k,
                    0,
                    initial_probes,
                ),
                k,
            ),
            "near",
        )
        thresholds = (
            first_pass.filter(F.col("rank") == k)
            .select("query_id", "score")
            .toDF("vec_id", "floor")
        )
        second_pass = self._scan(
            queries.join(thresholds, "vec_id", "left"), k, initial_probes, probes
        )
        return _top_k_per_query(first_pass.drop("rank").union(second_pass), k)

    def exact_search(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> DataFrame:
        """Compute the ground truth for `search` by brute force, on a sample of at most `max_queries` queries."""
        sample = bounded_sample(self._usable(queries), max_queries, "vec_id").toArrow()
        ids = sample["vec_id"].to_numpy()
        vectors = _to_matrix(sample["embedding"], self.dimensions)
        search_partition = partial(
            _brute_force_search, query_ids=ids, queries=vectors, k=k
        )
        return _top_k_per_query(
            self._chunks.select("ids", "vectors").mapInArrow(
                search_partition, _NEIGHBOUR_SCHEMA
            ),
            k,
        )

    def probes_for(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.97,
        max_queries: int = 256,
    ) -> int:
        """Return the fewest probes whose lists contain a `target_recall` fraction of the `exact_search` results."""
        quantizer = self._geometry

        def get_list_ranks(embeddings: pa.Array, list_ids: pa.Array) -> pa.Array:
            ranked_lists = quantizer.value.nearest_lists(
                embeddings, len(quantizer.value.centres)
            )
            return pa.array(
                (ranked_lists == list_ids.to_numpy()[:, None]).argmax(axis=1) + 1
            )

        ground_truth = self.exact_search(queries, k, max_queries).join(
            self._listed.select("vec_id", "list"), "vec_id"
        )
        truth_with_queries = ground_truth.join(
            self._usable(queries).withColumnRenamed("vec_id", "query_id"), "query_id"
        )
        list_ranks = sorted(
            truth_with_queries.select(
                F.arrow_udf(get_list_ranks, "long")("embedding", "list")
            ).collect()
        )
        return (
            list_ranks[ceil(target_recall * len(list_ranks)) - 1][0]
            if list_ranks
            else 1
        )

    def recall(
        self, queries: DataFrame, results: DataFrame, k: int, max_queries: int = 256
    ) -> float:
        """Return the fraction of `exact_search` neighbours present in `results`, or 1 if there are none to find."""
        hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
        ground_truth = self.exact_search(queries, k, max_queries).join(
            hits, ["query_id", "vec_id"], "left"
        )
        return ground_truth.agg(
            F.coalesce(F.avg(F.coalesce("hit", F.lit(0.0))), F.lit(1.0))
        ).first()[0]

    def _usable(self, queries: DataFrame) -> DataFrame:
        return select_valid_vectors(queries).filter(
            F.size("embedding") == self.dimensions
        )

    def _scan(
        self, queries: DataFrame, k: int, start_rank: int, stop_rank: int
    ) -> DataFrame:
        """Scan each query's lists ranked in `[start_rank, stop_rank)`, pruning by its `floor` score threshold.

        Queries with a null threshold scan all lists from `start_rank` onwards.
        """
        quantizer, layout = self._geometry, self._layout
        bundles = queries.mapInArrow(
            lambda batches: _bundle_queries(
                batches, quantizer.value, start_rank, stop_rank
            ),
            "list long, query_ids binary, queries binary, rotated binary, floors binary",
        )
        first_part_id = F.col("list") * _PARTS_PER_LIST
        part_ids = F.explode(
            F.sequence(first_part_id, first_part_id + F.col("parts") - 1)
        )
        pairs = (
            bundles.join(self._sizes, "list")
            .withColumn("part", part_ids)
            .join(self._chunks, "part")
        )
        return pairs.mapInArrow(
            partial(_scan_chunks, k=k, layout=layout), _NEIGHBOUR_SCHEMA
        )


@dataclass(frozen=True)
class _IndexQuantizer:
    rotation: np.ndarray
    centres: np.ndarray

    def nearest_lists(self, embeddings: pa.Array, count: int) -> np.ndarray:
        """Return the ids of the `count` nearest lists for each vector, nearest first."""
        return _nearest_centroids(
            rotate(_to_matrix(embeddings, len(self.rotation)), self.rotation),
            self.centres,
            count,
        )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return flatten_lists(embeddings)[0].reshape(-1, dimensions)


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    nearest = np.empty((len(vectors), min(count, len(centroids))), np.int64)
    for start in range(0, len(vectors), _ROWS_PER_BATCH):
        distances = (
            -vectors[start : start + _ROWS_PER_BATCH].astype(np.float64) @ centroids.T
        )
        order = (
            distances.argmin(axis=1)[:, None]
            if count == 1
            else distances.argsort(axis=1, kind="stable")
        )
        nearest[start : start + _ROWS_PER_BATCH] = order[:, :count]
    return nearest


def _fit_centroids(
    sample: np.ndarray, num_centroids: int, iterations: int = 8
) -> np.ndarray:
    """Fit spherical k-means, initialized from the first vectors of the sample. Empty clusters are dropped."""
    centroids = (
        np.unique(sample[:num_centroids], axis=0).astype(np.float64)
        if num_centroids
        else np.ones((1, sample.shape[1]))
    )
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids, 1).ravel(), sample)
        norms = np.linalg.norm(sums, axis=1)
        if norms.any():
            centroids = sums[norms > 0] / norms[norms > 0, None]
    return centroids


def _build_chunks(
    batches: Iterator[pa.RecordBatch], rotation: np.ndarray, layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part_start, part_size in zip(*runs(batch["part"].to_numpy()), strict=True):
            for start in range(part_start, part_start + part_size, layout.chunk_size):
                rows = batch[
                    start : min(start + layout.chunk_size, part_start + part_size)
                ]
                vectors = _to_matrix(rows["embedding"], len(rotation))
                blocks = column_blocks(rotate(vectors, rotation), layout.block_width)
                chunk = {
                    "part": rows["part"][0].as_py(),
                    "ids": rows["vec_id"].to_numpy().tobytes(),
                    "vectors": _downcast_if_lossless(vectors).tobytes(),
                    "blocks": [block.tobytes() for block in blocks],
                }
                yield pa.RecordBatch.from_pylist([chunk])


def _downcast_if_lossless(vectors: np.ndarray) -> np.ndarray:
    """Downcast the vectors to float32 if lossless, which halves storage and shuffle size."""
    with np.errstate(over="ignore"):
        downcast = vectors.astype(np.float32)
    return downcast if np.array_equal(downcast, vectors) else vectors


def _decode_vectors(data: bytes, rows: int, dimensions: int) -> np.ndarray:
    """Decode the serialized output of `_downcast_if_lossless` into a float64 matrix."""
    return (
        np.frombuffer(data, f"f{len(data) // rows // dimensions}")
        .reshape(rows, dimensions)
        .astype(np.float64)
    )


def _bundle_queries(
    batches: Iterator[pa.RecordBatch],
    quantizer: _IndexQuantizer,
    start_rank: int,
    stop_rank: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query batch and probed list, containing the queries that probe that list."""
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            query_batch = batch.slice(start, _ROWS_PER_BATCH)
            ids = query_batch["vec_id"].to_numpy()
            vectors = _to_matrix(query_batch["embedding"], len(quantizer.rotation))
            thresholds = query_batch["floor"].fill_null(_NO_SCORE_THRESHOLD).to_numpy()
            rotated = rotate(vectors, quantizer.rotation)
            list_ranks = _nearest_centroids(
                rotated, quantizer.centres, len(quantizer.centres)
            ).argsort(axis=1)
            needs_full_scan = (
                query_batch["floor"].is_null().to_numpy(zero_copy_only=False)[:, None]
            )
            is_probed = (list_ranks >= start_rank) & (
                (list_ranks < stop_rank) | needs_full_scan
            )
            fields = {
                "query_ids": ids,
                "queries": _downcast_if_lossless(vectors),
                "rotated": rotated,
                "floors": thresholds,
            }
            for list_id in np.flatnonzero(is_probed.any(axis=0)):
                bundle = {
                    name: values[is_probed[:, list_id]].tobytes()
                    for name, values in fields.items()
                }
                yield pa.RecordBatch.from_pylist([{"list": list_id, **bundle}])


def _scan_chunks(
    batches: Iterator[pa.RecordBatch], k: int, layout: IndexLayout
) -> Iterator[pa.RecordBatch]:
    for pair in _rows(batches):
        query_ids, ids = np.frombuffer(pair["query_ids"], np.int64), np.frombuffer(
            pair["ids"], np.int64
        )
        rotated = np.frombuffer(pair["rotated"], np.float32).reshape(len(query_ids), -1)
        queries = _decode_vectors(pair["queries"], *rotated.shape)
        vectors = _decode_vectors(pair["vectors"], len(ids), rotated.shape[1])
        blocks = [
            np.frombuffer(block, np.float32).reshape(len(ids), -1)
            for block in pair["blocks"]
        ]
        thresholds = np.frombuffer(pair["floors"])
        rows, columns = filter_candidate_pairs(
            column_blocks(rotated, layout.block_width),
            blocks,
            thresholds,
            layout.confidence,
        )
        yield _top_k_pairs(
            query_ids[rows],
            ids[columns],
            paired_cosine_similarities(queries, vectors, rows, columns),
            k,
        )


def _brute_force_search(
    batches: Iterator[pa.RecordBatch],
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact `k` nearest neighbours across all chunks in a partition."""
    top_k = _top_k_pairs(query_ids[:0], query_ids[:0], np.zeros(0), k)
    for chunk in _rows(batches):
        ids = np.frombuffer(chunk["ids"], np.int64)
        vectors = _decode_vectors(chunk["vectors"], len(ids), queries.shape[1])
        scores = (
            queries
            @ vectors.T
            / np.outer(np.linalg.norm(queries, axis=1), np.linalg.norm(vectors, axis=1))
        )
        # Keep k + 1 candidates to allow for a self-match. The tolerance is needed because the matrix product
        # rounds differently from `paired_cosine_similarities`.
        rows, columns = np.nonzero(
            scores >= np.sort(scores, axis=1)[:, [-min(k + 1, len(ids))]] - 1e-12
        )
        candidates = [
            query_ids[rows],
            ids[columns],
            paired_cosine_similarities(queries, vectors, rows, columns),
        ]
        top_k = _top_k_pairs(
            *(
                np.concatenate(arrays)
                for arrays in zip(top_k.columns, candidates, strict=True)
            ),
            k,
        )
    yield top_k


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )


def _top_k_pairs(
    query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    order = np.lexsort((ids, -scores, query_ids))
    order = order[query_ids[order] != ids[order]]
    order = order[concat_ranges(0, runs(query_ids[order])[1]) < k]
    return pa.record_batch(
        {"query_id": query_ids[order], "vec_id": ids[order], "score": scores[order]}
    )


def _top_k_per_query(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top `k` candidates per query. Spark also applies the limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )
