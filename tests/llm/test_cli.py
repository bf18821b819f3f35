"""End-to-end tests that chain the corpus CLI commands into pipelines. The credential in the test data is fake."""

import pytest
from pyspark.sql import functions as F

from flightloom.llm.cli import main
from flightloom.llm.encoders import tokenizer_path
from flightloom.llm.queries import BYTE_TOKENIZER
from flightloom.llm.token_files import TokenDataset
from tests.llm.support import to_multiset, generate_text, table

TEXTS = [
    generate_text(1, 200),
    generate_text(1, 200),
    generate_text(1, 199),
    f"quoted: {generate_text(1, 60)}",
    "password = not-a-real-one",
]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a runner that executes a command and returns its output; `{last}` is the previous step's output path."""
    table(spark, enumerate(TEXTS)).withColumn("source", F.lit("web")).write.parquet(
        f"{tmp_path}/step0"
    )

    def run_command(template: str):
        step = len(list(tmp_path.glob("step*")))
        command = template.format(
            last=f"{tmp_path}/step{step - 1}",
            tmp=tmp_path,
            bpe=tokenizer_path(BYTE_TOKENIZER),
        )
        assert not main([*command.split(), "--output", f"{tmp_path}/step{step}"])
        return spark.read.parquet(f"{tmp_path}/step{step}")

    return run_command


def test_pipeline_cleans_encodes_and_decodes_documents(spark, run, tmp_path):
    table(spark, [(0, 0)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels")
    assert run("drop-toxic --documents {last} --labels {tmp}/labels").count() == 5
    assert run("dedupe-exact --documents {last} --index {tmp}/index").count() == 4
    assert run("dedupe-near --documents {last}").count() == 3
    run("cut-passages --documents {last}")
    run("mix --documents {last} --weights web=1 --share 2")
    run("encode --documents {last} --tokenizer {bpe}")
    decoded_df = run("decode --tokens {last} --tokenizer {bpe}")
    assert to_multiset(decoded_df, "doc_id", "text") == {
        (1, TEXTS[1]): 2,
        (3, "quoted: "): 2,
        (4, TEXTS[4]): 2,
    }
    assert to_multiset(run("scan-secrets --documents {last}")) == {
        (4, "assign", 0, len(TEXTS[4])): 2
    }


def test_later_batch_reuses_saved_model_and_compacted_index(spark, run, tmp_path):
    table(spark, [(9, TEXTS[0])]).write.parquet(f"{tmp_path}/earlier")
    table(spark, [], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels")
    for template in (
        "fit-toxicity --documents {tmp}/earlier --labels {tmp}/labels --model {tmp}/model",
        "dedupe-exact --documents {tmp}/earlier --index {tmp}/index --output {tmp}/kept",
        "compact-index --index {tmp}/index --into {tmp}/compact --buckets 2",
    ):
        assert not main(template.format(tmp=tmp_path).split())
    assert main(f"drop-toxic --documents {tmp_path}/earlier".split()) == 1
    assert (
        main(
            f"compact-index --index {tmp_path}/mistyped --into {tmp_path}/compact".split()
        )
        == 1
    )
    assert run("drop-toxic --documents {last} --model {tmp}/model").count() == 5
    assert set(
        to_multiset(
            run("dedupe-exact --documents {last} --index {tmp}/compact"), "doc_id"
        )
    ) == {(2,), (3,), (4,)}


def test_cut_repeats_report_lists_all_affected_documents(run):
    assert set(
        to_multiset(run("cut-repeats --documents {last} --report"), "doc_id")
    ) == {(0,), (1,), (2,), (3,)}


def test_write_tokens_matches_encode_output(spark, run, tmp_path):
    path_args = f"--documents {tmp_path}/step0 --dataset {tmp_path}/tokens --tokenizer {tokenizer_path(BYTE_TOKENIZER)}"
    assert not main(f"write-tokens {path_args} --end-id 50256".split())
    stored_ids = {
        row.doc_id: row.ids
        for row in TokenDataset(spark, f"{tmp_path}/tokens").documents().collect()
    }
    encoded_rows = run("encode --documents {last} --tokenizer {bpe}").collect()
    assert stored_ids == {row.doc_id: [*row.token_ids, 50256] for row in encoded_rows}


def test_nearest_command_prints_recall(run, corpus_dir, capsys):
    vectors_path = f"{corpus_dir}/embeddings.parquet"
    assert (
        run(
            f"nearest --vectors {vectors_path} --queries {vectors_path} --count 3"
        ).count()
        == 1500
    )
    assert float(capsys.readouterr().out.split()[-1]) > 0.95
