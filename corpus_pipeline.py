"""Pipeline from raw documents to training tokens: toxicity filter, exact and near dedup, mixing and tokenization.

Each stage takes a SparkSession, the previous stage's output and the data directory. All but the last return
rows of `documents` and pass extra columns through unchanged. Text is never truncated, null text is treated
as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.bpe import BytePairCodec
from flightloom.llm.corpus import read_table, sanitize_text
from flightloom.llm.digest_index import DigestIndex
from flightloom.llm.encoders import tokenizer_path
from flightloom.llm.mixing import mix_sources
from flightloom.llm.near_duplicates import drop_near_duplicates
from flightloom.llm.queries import BYTE_TOKENIZER, fit_toxicity, standard_recipe
from flightloom.llm.stages import run_stages
from flightloom.workspace import create_scratch_folder


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a nearest-neighbour vote over labelled examples.

    Classification uses only the text, so duplicate rows get the same result and null ids have no effect.
    Empty text is scored like any text with no informative terms. If no example is labelled toxic, all rows are kept.
    """
    return fit_toxicity(spark, docs, sf_dir).drop_toxic(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by exact text match, ignoring ASCII case.

    Keeps the row with the highest id, with null ids ranked last. Only one row is kept among ties or duplicate
    rows. Null and empty texts are duplicates of each other.
    """
    return DigestIndex(spark, create_scratch_folder(spark, "digest-index")).keep_new(
        docs
    )


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster.

    Keeps the row with the lowest id, with null ids ranked last. Only one row is kept among ties or duplicate
    rows. Null, empty and blank texts form one cluster.
    """
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to match the target source weights.

    Upsampled copies keep their id. Null is treated as its own source, and duplicate rows are sampled as separate
    documents. Empty texts are sampled at their source's rate, and a source with no words produces no rows.
    """
    return mix_sources(docs, standard_recipe())


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether its token ids decode back to its text.

    Returns one row per input row, including duplicates and rows with a null id or source. Empty text has no
    token ids, and extra columns are dropped.
    """
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    return docs.select(
        "doc_id", "source", "text", codec.round_trip(F.col("text")).alias("trip")
    ).select(
        "doc_id",
        "source",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        F.col("trip.ids").alias("token_ids"),
        (F.col("trip.decoded") == sanitize_text()).alias("round_trips"),
    )


STAGES = [
    ("toxicity", without_toxic),
    ("exact_dedup", without_copies),
    ("near_dedup", without_near_copies),
    ("mix_sources", mixed),
    ("bpe_encode", tokenized),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` in `sf_dir`. A persistent `work_dir` lets an interrupted run resume."""
    docs = read_table(spark, sf_dir, "documents")
    return run_stages(
        STAGES, docs, sf_dir, work_dir or create_scratch_folder(spark, "pipeline")
    )
