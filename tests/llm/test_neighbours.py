import numpy as np
import pyarrow.parquet as pq
import pytest

from flightloom.llm import queries
from flightloom.llm.dimension_scan import (
    column_blocks,
    random_rotation,
    rotate,
    filter_candidate_pairs,
)
from flightloom.llm.neighbours import IndexLayout, VectorIndex
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    vectors: dict[int, list[float]], query_ids: list[int], k: int
) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    norms, rows = np.linalg.norm(matrix, axis=1), []
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1) / (
            norms * norms[ids == query_id]
        )
        top_k = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        rows += [
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_has_high_recall_and_exact_scores(spark, samples, size):
    embedding_rows = pq.read_table(samples / size / "embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: row["embedding"] for row in embedding_rows}
    ranked = brute_force_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], len(vectors)
    )
    ground_truth = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in ranked
    }
    result_df = queries.nearest_embeddings(spark, str(samples / size))
    actual = result_df.orderBy("query_id", "rank").collect()
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert [row.rank for row in actual] == [1, 2, 3, 4, 5] * (len(vectors) // 50)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id][1], abs=1e-14)
        for row in actual
    )
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 5 for row in actual])
        >= 0.95
    )


def test_clustered_vectors_need_few_probes_for_held_out_queries(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(40, 48))[rng.integers(40, size=4000)] + 0.5 * rng.normal(
        size=(4000, 48)
    )
    vectors_df = table(spark, enumerate(matrix.tolist()), VECTOR_SCHEMA)
    index = VectorIndex(vectors_df)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    probes = index.probes_for(vectors_df.filter("vec_id % 20 = 1"), 5)
    result_df = index.search(queries_df, 5, probes)
    expected = brute_force_neighbours(
        dict(enumerate(matrix.tolist())), list(range(0, 4000, 20)), 5
    )
    hits = {(row.query_id, row.vec_id) for row in result_df.collect()} & {
        (row[0], row[2]) for row in expected
    }
    assert probes < index.lists / 8
    assert index.recall(queries_df, result_df, 5) == pytest.approx(
        len(hits) / len(expected)
    ) and len(hits) > 0.9 * len(expected)


def test_duplicate_vectors_across_chunks_break_ties_by_smallest_id(spark):
    rng = np.random.default_rng(1)
    vectors = {
        n: [0.3, 0.1, -0.7, 0.2, 0.9] if n % 3 == 0 else rng.normal(size=5).tolist()
        for n in range(900)
    }
    vectors_df = table(spark, vectors.items(), VECTOR_SCHEMA)
    index = VectorIndex(vectors_df, IndexLayout(chunk_size=16, block_width=2))
    expected = brute_force_neighbours(vectors, list(range(0, 900, 50)), 5)
    assert_rows(
        index.search(vectors_df.filter("vec_id % 50 = 0"), 5, index.lists), expected
    )
    assert_rows(index.exact_search(vectors_df.filter("vec_id % 50 = 0"), 5), expected)


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vectors = {
        1: [1.0, 0.0],
        2: [-1.0, 0.0],
        3: [3e38, 3e38],
        4: [1e-30, 0.0],
        5: [0.0, 2.0],
    }
    invalid_rows = [
        (6, None),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [np.nan, 1.0]),
        (10, [np.inf, 1.0]),
        (11, []),
    ]
    invalid_rows += [
        (12, [1.0, 1.0, 1.0]),
        (None, [1.0, 1.0]),
        (5, [0.0, 2.0]),
        (5, [-1.0, 9.0]),
    ]
    vectors_df = with_conflicting_columns(
        table(spark, [*valid_vectors.items(), *invalid_rows], VECTOR_SCHEMA)
    )
    assert_rows(
        VectorIndex(vectors_df).search(vectors_df, 5, probes=1),
        brute_force_neighbours(valid_vectors, list(valid_vectors), 5),
    )


@pytest.mark.parametrize("vectors", [[], [(0, None)], [(0, [1.0, 2.0])]])
def test_search_returns_empty_result_without_candidates(spark, vectors):
    vectors_df = table(spark, vectors, VECTOR_SCHEMA)
    index = VectorIndex(vectors_df)
    assert index.search(vectors_df, 5, index.probes_for(vectors_df, 5)).isEmpty()


def test_prunes_distant_vectors_on_first_block_and_keeps_near_neighbours():
    rng = np.random.default_rng(2)
    query = rng.normal(size=(1, 128))
    candidates = np.vstack(
        [query + 0.2 * rng.normal(size=(50, 128)), rng.normal(size=(950, 128))]
    )
    rotation = random_rotation(128, seed=0)
    query_blocks, candidate_blocks = (
        column_blocks(rotate(matrix, rotation), 32) for matrix in (query, candidates)
    )
    assert filter_candidate_pairs(
        query_blocks, candidate_blocks, np.array([0.95]), 2.1
    )[1].tolist() == list(range(50))
    # Distant vectors are pruned on the first block, even if all remaining dimensions match the query.
    best_case_blocks = [
        candidate_blocks[0],
        *(np.repeat(block, 1000, axis=0) for block in query_blocks[1:]),
    ]
    assert filter_candidate_pairs(
        query_blocks, best_case_blocks, np.array([0.95]), 2.1
    )[1].tolist() == list(range(50))
