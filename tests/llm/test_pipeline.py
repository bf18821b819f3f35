import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from flightloom.errors import JobError
from flightloom.llm.stages import run_stages
from tests.llm.support import (
    to_multiset,
    edge_case_documents,
    table,
    with_conflicting_columns,
)
from tests.llm.test_near_duplicates import brute_force_clusters


def read_stage_results(spark, work_dir) -> list:
    stage_dirs = [
        f"{index}-{name}" for index, (name, _) in enumerate(corpus_pipeline.STAGES, 1)
    ]
    return [
        spark.read.parquet(str(work_dir / stage_dir / "attempt-1"))
        for stage_dir in stage_dirs
    ]


def write_documents(spark, folder, documents) -> str:
    docs = table(spark, documents).withColumn(
        "source", F.when(F.col("doc_id") > 4, "web")
    )
    with_conflicting_columns(docs).drop("map").write.parquet(
        str(folder / "documents.parquet")
    )
    table(spark, [(4, 0), (None, None)], "doc_id long, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, tmp_path):
    tokens_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path))
    docs, labels_df = (
        spark.read.parquet(f"{corpus_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    non_toxic_df, exact_dedup_df, near_dedup_df, mixed_df, _ = read_stage_results(
        spark, tmp_path
    )
    for before, after in [
        (docs, non_toxic_df),
        (non_toxic_df, exact_dedup_df),
        (exact_dedup_df, near_dedup_df),
        (near_dedup_df, mixed_df),
    ]:
        assert after.schema == docs.schema and set(to_multiset(after)) < set(
            to_multiset(before)
        )

    by_label = labels_df.join(non_toxic_df, "doc_id", "left").groupBy("toxic")
    retention_rates = dict(by_label.agg(F.count("text") / F.count("*")).collect())
    assert retention_rates[0] > 0.98 and retention_rates[1] < 0.4
    assert exact_dedup_df.count() == len(
        {row.text.encode().lower() for row in non_toxic_df.collect()}
    )
    clusters = brute_force_clusters(exact_dedup_df.select("doc_id", "text").collect())
    assert {row.doc_id for row in near_dedup_df.collect()} == {
        cluster_id for _, cluster_id, *_ in clusters
    }
    before, after = (
        sum(len(row.text.split()) for row in df.collect())
        for df in (near_dedup_df, mixed_df)
    )
    assert after == pytest.approx(1.5 * before, rel=0.05)
    assert to_multiset(
        tokens_df.filter("round_trips AND n_tokens = size(token_ids)"), "doc_id"
    ) == to_multiset(mixed_df, "doc_id")


def test_all_stages_handle_edge_case_rows(spark, tmp_path):
    folder = write_documents(
        spark, tmp_path, [row for row in edge_case_documents() if row[0] != 2**40]
    )
    tokens_df = corpus_pipeline.run(spark, folder, str(tmp_path / "work"))
    *stage_outputs, _ = read_stage_results(spark, tmp_path / "work")
    assert [df.count() for df in stage_outputs[:3]] == [14, 9, 8]
    assert all(df.columns == stage_outputs[0].columns for df in stage_outputs)
    assert tokens_df.filter("round_trips").count() == stage_outputs[-1].count() > 0


def test_invalid_utf8_does_not_fail_pipeline(spark, tmp_path):
    folder = write_documents(spark, tmp_path, [])
    # The text is intentionally invalid UTF-8.
    docs = table(
        spark, [(4, b"bad \xff byte", "web")], "doc_id long, text binary, source string"
    )
    docs = docs.withColumn("text", F.col("text").cast("string"))
    tokens_df = run_stages(corpus_pipeline.STAGES, docs, folder, f"{folder}/work")
    assert {tuple(row.token_ids) for row in tokens_df.collect()} == {
        (14774, 20543, 18022)
    }


def test_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_documents(spark, tmp_path, [])).isEmpty()


def test_interrupted_run_resumes_after_last_completed_stage(spark, tmp_path):
    calls = []
    docs = table(spark, [(1, "a"), (2, "b")])

    def filter_stage(_spark, df, _folder):
        calls.append("first")
        return df.filter("doc_id = 2")

    def fail_once_stage(_spark, df, _folder):
        calls.append("second")
        return (
            df if len(calls) > 2 else df.filter(F.raise_error(F.col("text")).isNull())
        )

    stages = [("first", filter_stage), ("second", fail_once_stage)]
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        run_stages(stages, docs, "/corpus", str(tmp_path))
    assert to_multiset(run_stages(stages, docs, "/corpus", str(tmp_path))) == {
        (2, "b"): 1
    }
    assert calls == ["first", "second", "second"]
    with pytest.raises(JobError):
        run_stages(stages, docs, "/another", str(tmp_path))
