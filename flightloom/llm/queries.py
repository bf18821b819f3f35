"""Queries that run each operator on a full table from a data directory and return a compact report."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.llm.bpe import BytePairCodec
from flightloom.llm.corpus import read_table
from flightloom.llm.digest_index import DigestIndex
from flightloom.llm.encoders import (
    LibraryEncoder,
    read_tokenizer_definition,
    tokenizer_path,
)
from flightloom.llm.markov import RandomnessModel
from flightloom.llm.mixing import MixConfig, plan_mix, cyclic_weights
from flightloom.llm.near_duplicates import near_duplicate_classes
from flightloom.llm.neighbours import VectorIndex
from flightloom.llm.passages import find_passages
from flightloom.llm.repeats import Repeats
from flightloom.llm.secret_scan import (
    MODEL_KIND,
    RULES,
    labelled_tokens,
    scan_for_secrets,
)
from flightloom.llm.token_files import TokenDataset
from flightloom.llm.toxicity import ToxicityModel
from flightloom.workspace import create_scratch_folder

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1


def is_held_out() -> Column:
    """Return a predicate for the 20% of ids whose labels are held out for testing and must not be used in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def fit_toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a toxicity model on `docs` using the labels in `data_dir`, excluding the held-out set."""
    return ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )


def standard_recipe() -> MixConfig:
    """Return the default mix: cyclic weights 3, 1 and 2, 1.5 times the corpus size, and at most two epochs per source."""
    return MixConfig(cyclic_weights([3, 1, 2]), total_share=1.5, max_repeats=2)


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the tokenized corpus as directly addressable codes, then read it back and summarize each document."""
    encoder = LibraryEncoder(
        read_tokenizer_definition(spark, tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    )
    dataset = TokenDataset(spark, create_scratch_folder(spark, "tokens"))
    dataset.write(read_table(spark, data_dir, "documents"), encoder, END_OF_DOCUMENT)
    return dataset.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def borrowed_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that exactly or approximately match an earlier document."""
    return find_passages(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix takes from each document."""
    return plan_mix(read_table(spark, data_dir, "documents"), standard_recipe())


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the `k` nearest neighbours of each embedding whose id is a multiple of `query_stride`."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = VectorIndex(embeddings)
    queries = embeddings.filter(F.col("vec_id") % query_stride == 0)
    return index.search(queries, k, index.probes_for(queries, k))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as `kind:start:end`, with counts per kind and a digest of the rule-based matches."""
    docs = read_table(spark, data_dir, "documents")
    scanned = scan_for_secrets(docs, RandomnessModel.fit(labelled_tokens(docs)))

    def filter_by_kind(kind: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(rule.kind)).cast("long").alias(f"n_{rule.kind}")
            for rule in RULES
        ),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span["kind"] != MODEL_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        F.size(filter_by_kind(MODEL_KIND)).cast("long").alias(f"n_{MODEL_KIND}"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Add the documents to a digest index (a new one by default) and report which are kept after deduplication."""
    index = DigestIndex(
        spark, index_path or create_scratch_folder(spark, "digest-index")
    )
    return index.add(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, nearest labelled examples and most indicative terms."""
    docs = read_table(spark, data_dir, "documents")
    prediction = fit_toxicity(spark, docs, data_dir).verdict(F.col("text"))
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "verdict.score",
        (F.col("verdict.score") >= 0.5).cast("int").alias("predicted"),
        F.to_json("verdict.neighbours").alias("neighbours"),
        F.array_join("verdict.terms", " ").alias("terms"),
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and report digests of its token ids and of the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER, tokenizer_dir))
    docs = read_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", codec.round_trip(F.col("text"), packed=True).alias("trip")
    ).select(
        "doc_id",
        (F.length("trip.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("trip.ids", 256).alias("ids_sha256"),
        F.sha2("trip.decoded", 256).alias("decoded_sha256"),
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing all 50-byte substrings that occur in an earlier document."""
    removed_bytes = F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        Repeats(read_table(spark, data_dir, "documents"))
        .remove_later()
        .select(
            "doc_id",
            "n_bytes",
            removed_bytes.alias("n_removed"),
            F.size("removed").cast("long").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )
