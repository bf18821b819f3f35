"""Score text toxicity with a k-nearest-neighbour classifier over labelled examples.

Neighbours are ranked by exact cosine similarity of TF-IDF vectors. A few words can make a long text toxic, so the
features are limited to terms associated with the label plus one catch-all term; using every term would match
neighbours by topic instead. Document frequencies are computed over the whole corpus. Votes are weighted by squared
cosine similarity and calibrated to a probability by logistic regression on held-out examples. Scoring is map-only.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.errors import MissingData
from flightloom.llm.arrays import pack, unpack
from flightloom.llm.block_max import SparseRows
from flightloom.llm.corpus import (
    bounded_sample,
    broadcast_model,
    map_texts,
    materialize,
    sanitize_text,
)
from flightloom.llm.terms import ANY_WORD, g_statistic, distinct_terms, term_frequencies
from flightloom.llm.voting import Examples, KnnScorer, TrainingConfig
from flightloom.sources.files import Location

_PREDICTION_SCHEMA = "score double, neighbours array<struct<doc_id: long, similarity: double, toxic: boolean>>, terms array<string>"
_EXAMPLE_SCHEMA = "doc_id long, toxic boolean, terms binary, weights binary"
_TRAINING_CONFIG_FILE = "training.json"


class ToxicityModel:
    """A toxicity classifier of weighted terms and labelled examples. Create it with `fit` or `load` to score any corpus.

    Each text is scored independently, without truncation. Null or empty text is scored like any other text with
    no discriminative terms. Ties between neighbours are broken deterministically, non-toxic examples first.
    """

    def __init__(
        self,
        spark: SparkSession,
        terms: pa.Table,
        examples: pa.Table,
        config: TrainingConfig,
    ):
        self._spark = spark
        self._tables = {"terms": terms, "examples": examples}
        self._training = config
        terms = terms.sort_by("number")
        self.jury = KnnScorer(
            terms["term"].combine_chunks(),
            terms["idf"].to_numpy(),
            _examples_from_table(examples),
            config,
        )
        self._sent = broadcast_model(spark, self.jury)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> ToxicityModel:
        """Train on `docs` joined by `doc_id` to `labels`, whose `toxic` column is 0 or 1.

        Labels containing nulls are ignored. Duplicate texts become one example, which is toxic if any of its labels is.
        If texts share an id, the lexicographic maximum is used. A model with no toxic examples always scores 0.
        """
        labelled_df = materialize(
            _labelled_texts(docs, labels, config.max_examples), "examples"
        )
        vocabulary = _candidate_terms(labelled_df, config)
        idf = _inverse_document_frequencies(docs, vocabulary)
        terms = pa.table(
            {"number": np.arange(len(vocabulary)), "term": vocabulary, "idf": idf}
        )
        examples = labelled_df.mapInArrow(
            partial(_example_vectors, vocabulary=vocabulary), _EXAMPLE_SCHEMA
        ).toArrow()
        return cls(docs.sparkSession, terms, examples, config)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by `save`. It produces the same scores as the original."""
        folder = Location(spark, path)
        if not (folder / _TRAINING_CONFIG_FILE).exists():
            raise MissingData(f"{path} holds no finished toxicity model")
        terms, examples = (
            spark.read.parquet((folder / name).path).toArrow()
            for name in ("terms", "examples")
        )
        return cls(
            spark,
            terms,
            examples,
            TrainingConfig(**json.loads((folder / _TRAINING_CONFIG_FILE).read_text())),
        )

    def save(self, path: str) -> None:
        """Write two Parquet tables to a new directory, then the training config, which marks the save as complete."""
        folder = Location(self._spark, path)
        for name, table in self._tables.items():
            self._spark.createDataFrame(table).coalesce(1).write.parquet(
                (folder / name).path
            )
        (folder / _TRAINING_CONFIG_FILE).write_text(json.dumps(asdict(self._training)))

    def verdict(self, text: Column) -> Column:
        """Return a struct of the `score` (0 to 1), the nearest `neighbours` and the `terms` used to find them."""
        broadcast_scorer = self._sent
        return map_texts(
            lambda texts: broadcast_scorer.value.judge(texts), _PREDICTION_SCHEMA, text
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`, preserving all columns."""
        return docs.filter(self.verdict(F.col("text"))["score"] < threshold)


def _labelled_texts(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Return up to `limit` distinct texts with `doc_id` and `toxic`. The limit also bounds the broadcast size."""
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels.groupBy("doc_id").agg(is_toxic), limit, "doc_id")
    )
    labelled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        sampled_labels, "doc_id"
    )
    deduplicated_df = labelled_df.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return deduplicated_df.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"), is_toxic
    )


def _examples_from_table(table: pa.Table) -> Examples:
    table = table.sort_by("doc_id")
    (terms, offsets), (weights, _) = unpack(table["terms"], np.int32), unpack(
        table["weights"], np.float64
    )
    return Examples(
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
        SparseRows(terms, weights, offsets),
    )


def _candidate_terms(labelled_df: DataFrame, config: TrainingConfig) -> pa.Array:
    """Return `ANY_WORD` and the terms whose G statistic is high enough that it may reach `min_association` in a fold."""
    total_toxic, total_clean = labelled_df.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()

    def filter_by_association(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            g_scores = g_statistic(
                batch["toxic"].to_numpy(),
                batch["clean"].to_numpy(),
                total_toxic,
                total_clean,
            )
            scored_terms = pa.record_batch(
                {"term": batch["term"], "strength": g_scores}
            )
            yield scored_terms.filter(g_scores >= 0.6 * config.min_association)

    term_counts = labelled_df.mapInArrow(
        _count_terms, "term string, toxic long, clean long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    ).filter("toxic > 0")
    ranked_df = term_counts.mapInArrow(
        filter_by_association, "term string, strength double"
    ).orderBy(F.desc("strength"), "term")
    return pa.array(
        [
            ANY_WORD,
            *(
                row.term
                for row in ranked_df.head(config.max_terms)
                if row.term != ANY_WORD
            ),
        ]
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, terms in distinct_terms(batch["text"]):
            codes, is_toxic = (
                terms.indices.to_numpy(),
                batch["toxic"].to_numpy(zero_copy_only=False)[row_indices],
            )
            toxic_counts, clean_counts = (
                np.bincount(codes[mask], minlength=len(terms.dictionary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"term": terms.dictionary, "toxic": toxic_counts, "clean": clean_counts}
            )


def _inverse_document_frequencies(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            counts += np.bincount(
                term_frequencies(batch["text"], vocabulary).terms,
                minlength=len(vocabulary),
            )
        yield pa.record_batch(
            {"term": np.arange(len(vocabulary)), "documents": counts}
        ).filter(counts > 0)

    partial_counts_df = docs.select(sanitize_text().alias("text")).mapInArrow(
        count_documents, "term long, documents long"
    )
    doc_frequencies = np.zeros(len(vocabulary))
    for term, doc_count in partial_counts_df.groupBy("term").sum("documents").collect():
        doc_frequencies[term] = doc_count
    return 1 + np.log((1 + docs.count()) / (1 + doc_frequencies))


def _example_vectors(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms, weights, offsets = term_frequencies(batch["text"], vocabulary)
        vectors = {
            "terms": pack(terms.astype(np.int32), offsets),
            "weights": pack(weights, offsets),
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **vectors}
        )
