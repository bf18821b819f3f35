import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightloom.errors import MissingData
from flightloom.llm import queries
from flightloom.llm.arrays import lengths_to_offsets
from flightloom.llm.block_max import NO_MATCH, BlockMaxIndex, SparseRows
from flightloom.llm.terms import ANY_WORD, term_frequencies
from flightloom.llm.toxicity import ToxicityModel
from flightloom.llm.voting import TrainingConfig
from tests.llm.support import (
    to_multiset,
    replace_words,
    edge_case_documents,
    generate_text,
    table,
    with_conflicting_columns,
    words,
)

# Synthetic placeholders for abusive words.
INSULTS = ["zworbl", "quaxx", "jyxvw"]
LABEL_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(dense: np.ndarray) -> SparseRows:
    return SparseRows(
        dense.nonzero()[1],
        dense[dense > 0],
        lengths_to_offsets((dense > 0).sum(axis=1)),
    )


@pytest.fixture(scope="module")
def examples():
    """Return labelled texts where every fifth has an insult, plus 40 near-duplicates of one toxic text."""
    texts = [
        (
            (f"{generate_text(n, 40)} {INSULTS[n % 3]}!", 1)
            if n % 5 == 0
            else (generate_text(n, 40), 0)
        )
        for n in range(100, 400)
    ]
    texts += [
        (" ".join([*replace_words(words(7, 300), n, seed=n), INSULTS[0]]), 1)
        for n in range(40)
    ]
    return [(1000 + index, text, toxic) for index, (text, toxic) in enumerate(texts)]


@pytest.fixture(scope="module")
def model(spark, examples):
    docs = table(spark, [row[:2] for row in examples] + edge_case_documents())
    labels = [(doc_id, toxic) for doc_id, _, toxic in examples]
    labels += [(None, 1), (4, None), (6, 0), (6, 0), (1, 0), (8, 0), (77, 1), (1000, 0)]
    return ToxicityModel.fit(
        with_conflicting_columns(docs), table(spark, labels, LABEL_SCHEMA)
    )


def test_scores_are_accurate_and_calibrated_on_held_out_labels(spark, samples):
    sample_dir = samples / "sf0.1"
    scores = queries.toxicity_scores(spark, str(sample_dir)).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.5)).all()
    assert (
        scores.held_out
        == [zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id]
    ).all()
    holdout = scores[scores.held_out].merge(
        spark.read.parquet(str(sample_dir / "labels.parquet")).toPandas()
    )
    assert (
        holdout[holdout.toxic == 1].predicted.mean() > 0.85
        and holdout[holdout.toxic == 0].predicted.mean() < 0.01
    )
    assert holdout.score.mean() == pytest.approx(holdout.toxic.mean(), abs=0.015)


def test_held_out_labels_do_not_leak_into_training(spark, corpus_dir, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{corpus_dir}/documents.parquet")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet").withColumn(
        "toxic", flipped_label
    )
    labels.repartition(3).write.parquet(str(tmp_path / "labels.parquet"))
    assert to_multiset(queries.toxicity_scores(spark, str(tmp_path))) == to_multiset(
        queries.toxicity_scores(spark, corpus_dir)
    )


def test_detects_and_explains_toxic_term_at_end_of_long_text(spark, model, examples):
    text = f"{generate_text(1, 30_000)} QUAXX."
    prediction = (
        table(spark, [(1, text)]).select(model.verdict(F.col("text"))).first()[0]
    )
    matching_ids = {doc_id for doc_id, text, _ in examples if "quaxx" in text}
    assert (
        prediction.score > 0.9
        and "quaxx" in prediction.terms
        and len(prediction.neighbours) == 10
    )
    assert all(
        neighbour.toxic
        and neighbour.doc_id in matching_ids
        and neighbour.similarity > 0.5
        for neighbour in prediction.neighbours
    )


def test_benign_terms_from_toxic_near_duplicates_score_low(model):
    assert model.jury.judge(pa.array([generate_text(7, 300)]))[0]["score"].as_py() < 0.1


def test_drop_toxic_removes_toxic_rows_and_preserves_edge_cases(spark, model):
    docs = with_conflicting_columns(
        table(
            spark, [*edge_case_documents(), (None, "jyxvw"), *[(50, "you zworbl")] * 2]
        )
    )
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.columns == docs.columns and to_multiset(
        filtered_df, "doc_id", "text"
    ) == to_multiset(table(spark, edge_case_documents()))


def test_max_examples_limits_training_sample(spark, examples):
    training_df = table(spark, examples, "doc_id long, text string, toxic int")
    assert (
        0
        < len(
            ToxicityModel.fit(
                training_df, training_df, TrainingConfig(max_examples=100)
            ).jury.voters.ids
        )
        <= 100
    )


@pytest.mark.parametrize(
    ("documents", "labels"),
    [([], []), ([(1, "a")], []), ([(1, "a"), (2, None)], [(1, 0)])],
)
def test_scores_are_zero_without_toxic_examples(spark, documents, labels):
    docs = table(spark, documents)
    prediction = ToxicityModel.fit(docs, table(spark, labels, LABEL_SCHEMA)).verdict(
        F.col("text")
    )
    assert [row[0] for row in docs.select(prediction["score"]).collect()] == [0] * len(
        documents
    )


def test_terms_are_lowercase_words_and_stems():
    texts = ["Éléphant, éléphants; ÉLÉPHANT", "", "b-a"]
    vocabulary = [ANY_WORD, "a", "élép*", "éléphant"]
    frequencies = term_frequencies(pa.array(texts), pa.array(vocabulary))
    assert (frequencies.terms.tolist(), frequencies.offsets.tolist()) == (
        [0, 2, 3, 0, 0, 1],
        [0, 3, 4, 6],
    )
    assert frequencies.weights == pytest.approx(1 + np.log([4, 3, 2, 1, 3, 1]))


@pytest.mark.parametrize(("rows", "block_size"), [(500, 8), (37, 64), (0, 4)])
def test_index_top_k_matches_brute_force(rows, block_size):
    rng = np.random.default_rng(rows)
    vectors, query_vectors = (
        rng.choice([0.0] * 15 + [0.25, 0.5, 1], (count, 30)) for count in (rows, 200)
    )
    neighbours, scores = BlockMaxIndex(to_sparse_rows(vectors), 30, block_size).nearest(
        to_sparse_rows(query_vectors), 7
    )
    for dot_products, top_rows, top_scores in zip(
        query_vectors @ vectors.T, neighbours, scores, strict=True
    ):
        expected = [
            row
            for row in np.argsort(-dot_products, kind="stable")[:7]
            if dot_products[row] > 0
        ]
        assert top_rows.tolist() == expected + [NO_MATCH] * (7 - len(expected))
        assert top_scores[: len(expected)].tolist() == dot_products[expected].tolist()


def test_index_prunes_blocks_below_top_k_threshold(monkeypatch):
    vectors = np.linspace(0.01, 1, 1024)[:, None]
    index = BlockMaxIndex(to_sparse_rows(vectors), 1, block_size=16)
    visited = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda rows, block_ids: visited.extend(block_ids)
        or score_blocks(rows, block_ids),
    )
    assert index.nearest(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist() == [
        [1023, 1022, 1021]
    ] and visited == [63]


def test_save_and_load_preserves_predictions(spark, corpus_dir, tmp_path):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    fitted_model = queries.fit_toxicity(spark, docs, corpus_dir)
    path = str(tmp_path / "model")
    with pytest.raises(MissingData):
        ToxicityModel.load(spark, path)
    fitted_model.save(path)
    predictions = docs.select(
        *(
            model.verdict(docs.text)
            for model in (fitted_model, ToxicityModel.load(spark, path))
        )
    ).collect()
    assert all(before == after for before, after in predictions) and any(
        after.score > 0.5 for _, after in predictions
    )
