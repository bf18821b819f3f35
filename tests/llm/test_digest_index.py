from hashlib import sha256

import duckdb
import pytest

from flightloom.definitions import load_sql_definition
from flightloom.llm import queries
from flightloom.llm.digest_index import SORTED_BUCKET_SCAN_CONF, DigestIndex
from flightloom.session import session_settings
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    get_executed_plan,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows, tuples


def reference_text_groups(documents) -> list[tuple]:
    with duckdb.connect() as conn:
        conn.register("documents", documents.toArrow())
        return tuples(
            conn.sql(load_sql_definition("equal_text_groups")).to_arrow_table()
        )


@pytest.fixture
def index(spark, tmp_path):
    return DigestIndex(spark, str(tmp_path / "index"), buckets=8)


def test_query_matches_reference_sql(spark, corpus_dir):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    assert_rows(
        queries.exact_duplicates(spark, corpus_dir), reference_text_groups(docs_df)
    )


def test_edge_cases_match_reference_sql(spark, index):
    docs_df = table(spark, [*edge_case_documents(), (20, "ÉA"), (21, "éa"), (22, "Éa")])
    assert_rows(
        index.add(with_conflicting_columns(docs_df)), reference_text_groups(docs_df)
    )


def test_deduplicates_against_earlier_batch_across_sessions(spark, index, tmp_path):
    index.add(table(spark, [(1, "old"), (2, "OLD"), (3, "other")]))
    reopened = DigestIndex(spark.newSession(), str(tmp_path / "index"), buckets=3)
    result_df = reopened.add(
        table(reopened.table.read().sparkSession, [(7, "Old"), (8, "new"), (9, "new")])
    )
    old_digest, new_digest = (sha256(text).hexdigest() for text in (b"old", b"new"))
    assert_rows(
        result_df,
        [
            (7, 2, 1, False, old_digest),
            (8, 9, 2, False, new_digest),
            (9, 9, 2, True, new_digest),
        ],
    )
    assert reopened.table.buckets == 8 and reopened.table.read().count() == 3


def test_add_is_idempotent(spark, index):
    docs_df = table(spark, edge_case_documents())
    first_result = to_multiset(index.add(docs_df))
    entry_count = index.table.read().count()
    assert (
        to_multiset(index.add(docs_df)) == first_result
        and index.table.read().count() == entry_count
    )


def test_deduplication_preserves_all_columns(spark, index):
    docs_df = with_conflicting_columns(
        table(
            spark, [(1, "a"), (2, "A"), (2, "A"), (None, "b"), (None, "b"), (3, None)]
        )
    )
    deduplicated_df = index.keep_new(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"), [(2, "A"), (None, "b"), (3, None)]
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark, index):
    index.add(table(spark, [(1, "a")]))
    plan = get_executed_plan(
        index.unseen(table(spark, [(b"x",), (b"y",)], "digest binary"))
    )
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_compaction_writes_one_sorted_file_per_bucket(spark, index, tmp_path):
    for start in (0, 30):
        index.add(
            table(spark, [(i, f"text {i % 50}") for i in range(start, start + 30)])
        )
    compacted = DigestIndex(spark, str(tmp_path / "compact"), buckets=3)
    for _ in range(2):
        compacted.absorb(index)
    assert to_multiset(compacted.table.read()) == to_multiset(index.table.read())
    assert len(list(tmp_path.glob("compact/*.parquet"))) == 3

    digests_df = table(spark, [(b"x",), (b"y",)], "digest binary")
    with session_settings(spark, SORTED_BUCKET_SCAN_CONF):
        assert [
            get_executed_plan(idx.unseen(digests_df)).count("Sort [")
            for idx in (index, compacted)
        ] == [2, 1]
    next_batch_df = table(spark, [(100 + i, f"TEXT {i}") for i in range(52)])
    assert_rows(compacted.keep_new(next_batch_df), [(150, "TEXT 50"), (151, "TEXT 51")])


def test_handles_empty_input(spark, index):
    assert (
        index.add(table(spark, [])).isEmpty()
        and index.keep_new(table(spark, [])).isEmpty()
    )
