"""Shared Spark utilities for reading a corpus, generating row keys and materializing intermediate data."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.arrays import chunk_texts
from flightloom.session import session_settings
from flightloom.sources.inputs import input_path
from flightloom.workspace import create_scratch_folder

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Sentinel for a null `doc_id` when ordering by id.
MAX_ID = 2**63 - 1
# Shuffle files only waste executor disk space once the table has been written.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CHUNK_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from a data folder."""
    return spark.read.parquet(input_path(data_dir, name))


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def sha256_bytes(text: Column) -> Column:
    """Return the 32-byte SHA-256 digest of the text, for use as a join key."""
    return F.unhex(F.sha2(text, 256))


def id_to_sort_key(column: str = "doc_id") -> Column:
    """Convert an id to a non-null numeric sort key, with null ids sorting last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(MAX_ID))


def sort_key_to_id(column: str) -> Column:
    """Convert a key from `id_to_sort_key` back to a nullable id."""
    return F.nullif(F.col(column), F.lit(MAX_ID))


def with_row_keys(docs: DataFrame) -> DataFrame:
    """Wrap each row in a `row` struct and add a `key` made of its `doc_id` and a fingerprint.

    Only rows that are identical in every column share a key. Keys match in joins even when the id is null.
    """
    fingerprint = F.xxhash64("row.text", F.to_json(F.col("row").dropFields("text")))
    key = F.struct(
        F.col("row.doc_id").cast("long").alias("doc_id"),
        fingerprint.alias("fingerprint"),
    )
    return docs.select(F.struct("*").alias("row")).select(key.alias("key"), "row")


def lookup_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the row of `docs` for each `key` in `keys_df`, repeated `copies` times. Texts are shuffled only once."""
    matched_df = (
        with_row_keys(docs)
        .dropDuplicates(["key"])
        .join(keys_df.filter("copies > 0"), "key")
    )
    return repeat_rows(matched_df, "copies").select("row.*")


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times, adding a 1-based `repeat` index. Counts must be positive."""
    return df.withColumn(
        "repeat", F.explode(F.sequence(F.lit(1).cast("long"), count_col))
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Sample at most `max_rows` rows deterministically by hashing `key_cols`."""
    hash_fraction = F.pmod(F.xxhash64(*key_cols), F.lit(2**52)) / 2**52
    # Pre-filter so that each task does not send its own `max_rows` rows to the global limit.
    return (
        df.filter(hash_fraction * df.count() < 2 * max_rows + 50)
        .orderBy(hash_fraction, *key_cols)
        .limit(max_rows)
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once and store it as compressed Parquet in the shared scratch folder, to survive executor loss."""
    spark = df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def map_texts(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply `func` to the sanitized text in chunks of about 1 MB, regardless of Spark's batch size."""

    def map_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, chunk_texts(texts, _CHUNK_BYTES))
        # Spark keeps idle workers alive, so they hold on to any memory that is not released.
        pa.default_memory_pool().release_unused()

    return F.arrow_udf(map_chunks, return_type)(sanitize_text(text))


def broadcast_model(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. Each Python worker deserializes it once and reuses it across tasks."""
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


@dataclass
class _ModelPickleWrapper:
    """Unpickles as the model itself, including its class definitions; a plain broadcast pickles them by reference."""

    model: Any

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self.model),)
