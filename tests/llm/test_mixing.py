import math
import re
from collections import Counter, defaultdict

import pytest

from flightloom.llm import queries
from flightloom.llm.mixing import (
    MixConfig,
    fixed_weights,
    mix_sources,
    plan_mix,
    source_targets,
)
from flightloom.session import session_settings
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    get_executed_plan,
    generate_text,
    read_sample_documents,
    table,
    with_conflicting_columns,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"
SOURCE_SCHEMA = "source string, source_size long"


def compute_capped_targets(sizes: dict) -> dict:
    """Allocate targets by weight, capping sources and redistributing the excess until none exceeds its limit."""
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        if not (
            over_limit := [
                source
                for source, target in targets.items()
                if target > 2 * sizes[source]
            ]
        ):
            return capped | targets
        for source in over_limit:
            capped[source] = 2 * sizes[source]
            del weights[source]


def assert_matches_default_mix(plan_df, documents):
    expected_sizes = Counter(
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")))
        for doc_id, text, *_ in documents
    )
    assert to_multiset(plan_df, "doc_id", "size") == expected_sizes
    rows_by_source = defaultdict(list)
    for row in plan_df.collect():
        rows_by_source[row.source].append(row)
    source_sizes = {
        source: sum(row.size for row in rows) for source, rows in rows_by_source.items()
    }
    for source, target in compute_capped_targets(source_sizes).items():
        rows, rate = rows_by_source[source], target / (source_sizes[source] or 1)
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in rows
        )
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 2 for row in rows
        )
        assert all(row.taken == row.copies * row.size for row in rows)
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1.001
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) + 0.1
        )


@pytest.fixture(scope="module")
def odd_rows():
    sources = ["b", None, "é", "B", "", "\U0001f642", "￿"]
    rows = [
        (doc_id, text, sources[(doc_id or 0) % 7])
        for doc_id, text in edge_case_documents()
    ]
    return [*rows, (50, None, "wordless"), *[(60, "same row", "b")] * 9]


def test_query_matches_default_mix(spark, corpus_dir):
    plan_df = queries.source_mix(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", get_executed_plan(plan_df)
    )
    assert_matches_default_mix(plan_df, read_sample_documents(corpus_dir))


def test_edge_cases_match_default_mix(spark, odd_rows):
    docs_df = with_conflicting_columns(table(spark, odd_rows, DOCUMENT_SCHEMA))
    assert_matches_default_mix(plan_mix(docs_df, queries.standard_recipe()), odd_rows)


def test_mix_matches_plan_regardless_of_partitioning(spark, odd_rows):
    docs_df = with_conflicting_columns(table(spark, odd_rows, DOCUMENT_SCHEMA))
    planned_copies = Counter()
    for row in plan_mix(docs_df, queries.standard_recipe()).collect():
        planned_copies[row.doc_id, row.source] += row.copies
    mixed_df = mix_sources(docs_df.repartition(5), queries.standard_recipe())
    assert (
        mixed_df.columns == docs_df.columns
        and to_multiset(mixed_df, "doc_id", "source") == +planned_copies
    )


def test_fixed_weights_downsample_large_source_and_sample_depends_on_seed(spark):
    sources = ["large"] * 900 + [None] * 100 + ["unnamed"] * 10
    docs_df = table(
        spark,
        [
            (doc_id, generate_text(doc_id, 4), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCUMENT_SCHEMA,
    )
    weights = fixed_weights({"large": 1, None: 1})
    first_df, second_df = (
        mix_sources(docs_df, MixConfig(weights, total_share=600 / 1010, seed=seed))
        for seed in (0, 1)
    )
    assert (
        to_multiset(first_df, "source")
        == to_multiset(second_df, "source")
        == {("large",): 400, (None,): 200}
    )
    assert to_multiset(first_df) != to_multiset(second_df)


def test_many_sources_are_ranked_and_capped_across_partitions(spark):
    sizes = {f"host-{i}": 10**6 // i for i in range(1, 3000)} | {None: 7, "é": 0}
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        targets_df = source_targets(
            table(spark, sizes.items(), SOURCE_SCHEMA), queries.standard_recipe()
        )
    assert (
        "SinglePartition" not in get_executed_plan(targets_df)
        and len(targets_df.inputFiles()) > 1
    )
    assert dict(targets_df.select("source", "target").collect()) == pytest.approx(
        compute_capped_targets(sizes)
    )


def test_sources_without_positive_weight_are_excluded_even_when_others_are_capped(
    spark,
):
    weights = {
        "small": 0.1,
        "large": 0.7,
        "zero": 0,
        "negative": -1,
        "undefined": math.nan,
    }
    sources_df = table(spark, [(source, 10) for source in weights], SOURCE_SCHEMA)
    targets_df = source_targets(
        sources_df, MixConfig(fixed_weights(weights), total_share=3)
    ).filter("target != 0")
    assert dict(targets_df.select("source", "target").collect()) == {
        "small": 20,
        "large": 20,
    }


def test_handles_empty_input(spark):
    docs_df = table(spark, [], DOCUMENT_SCHEMA)
    assert plan_mix(docs_df, queries.standard_recipe()).isEmpty()
    assert mix_sources(docs_df, queries.standard_recipe()).isEmpty()
