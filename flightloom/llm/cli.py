"""CLI commands for corpus processing. Each reads Parquet and writes its result to a new folder."""

from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightloom.cli import build_parser, run_command
from flightloom.cli.options import RESULT_OPTION, Commands, deliver, option, required
from flightloom.errors import JobError
from flightloom.llm.bpe import BytePairCodec
from flightloom.llm.corpus import materialize
from flightloom.llm.digest_index import DigestIndex
from flightloom.llm.encoders import LibraryEncoder, read_tokenizer_definition
from flightloom.llm.fragments import RepeatSearchConfig
from flightloom.llm.markov import RandomnessModel
from flightloom.llm.mixing import MixConfig, fixed_weights, mix_sources, plan_mix
from flightloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    near_duplicate_classes,
)
from flightloom.llm.neighbours import VectorIndex
from flightloom.llm.passages import PassageSearch, find_passages, remove_passages
from flightloom.llm.repeats import Repeats
from flightloom.llm.secret_scan import labelled_tokens, scan_for_secrets
from flightloom.llm.token_files import TokenDataset
from flightloom.llm.toxicity import ToxicityModel
from flightloom.sources.files import Location

commands = Commands()

DOCUMENTS_OPTION = required("--documents", "Parquet location with doc_id and text")
TOKENIZER_OPTION = required("--tokenizer", "JSON file of the tokenizers library")
REPORT_OPTION = option(
    "--report",
    action="store_true",
    help="give the findings instead of the documents that stay",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    return run_command(
        build_parser(
            "flightloom.llm", "Text corpora for training, on Spark.", [commands]
        ),
        argv,
    )


def source_weight(text: str) -> tuple[str, float]:
    """Parse a `SOURCE=WEIGHT` argument."""
    source, weight = text.rsplit("=", 1)
    return source, float(weight)


@commands.add(
    "dedupe-exact",
    DOCUMENTS_OPTION,
    required("--index", "folder of the digest index"),
    REPORT_OPTION,
    RESULT_OPTION,
)
def dedupe_exact(spark: SparkSession, options: Namespace) -> None:
    """Deduplicate documents against the digest index and add the new digests to it."""
    index = DigestIndex(spark, options.index)
    deliver(
        (index.add if options.report else index.keep_new)(
            _read_documents(spark, options)
        ),
        options,
    )


@commands.add(
    "compact-index",
    required("--index", "folder of the digest index"),
    required("--into", "folder of the index to use from now on"),
    option("--buckets", type=int, help="for a new index (default: as many as before)"),
)
def compact_index(spark: SparkSession, options: Namespace) -> None:
    """Merge one digest index into another. A new target index gets a single sorted file per bucket."""
    if not Location(spark, options.index).exists():
        raise JobError(f"There is no index at {options.index}")
    index = DigestIndex(spark, options.index)
    DigestIndex(spark, options.into, options.buckets or index.table.buckets).absorb(
        index
    )


@commands.add(
    "dedupe-near",
    DOCUMENTS_OPTION,
    option("--threshold", type=float, default=NearDuplicateConfig.threshold),
    REPORT_OPTION,
    RESULT_OPTION,
)
def dedupe_near(spark: SparkSession, options: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    transform = near_duplicate_classes if options.report else drop_near_duplicates
    deliver(
        transform(
            _read_documents(spark, options), NearDuplicateConfig(options.threshold)
        ),
        options,
    )


@commands.add(
    "cut-passages",
    DOCUMENTS_OPTION,
    option("--min-words", type=int, default=PassageSearch.min_words),
    REPORT_OPTION,
    RESULT_OPTION,
)
def cut_passages(spark: SparkSession, options: Namespace) -> None:
    """Remove passages that are exact or near duplicates of a passage in an earlier document."""
    transform = find_passages if options.report else remove_passages
    deliver(
        transform(_read_documents(spark, options), PassageSearch(options.min_words)),
        options,
    )


@commands.add(
    "cut-repeats",
    DOCUMENTS_OPTION,
    option("--min-bytes", type=int, default=RepeatSearchConfig.min_length),
    REPORT_OPTION,
    RESULT_OPTION,
)
def cut_repeats(spark: SparkSession, options: Namespace) -> None:
    """Remove byte sequences that also occur in an earlier document."""
    repeats = Repeats(
        _read_documents(spark, options), RepeatSearchConfig(options.min_bytes)
    )
    deliver(
        repeats.occurrences() if options.report else repeats.remove_later(), options
    )


@commands.add(
    "fit-toxicity",
    DOCUMENTS_OPTION,
    required("--labels", "Parquet location with doc_id and toxic"),
    required("--model", "new folder for the model"),
)
def fit_toxicity(spark: SparkSession, options: Namespace) -> None:
    """Train a toxicity model on the labelled documents and save it for later batches."""
    ToxicityModel.fit(
        _read_documents(spark, options), spark.read.parquet(options.labels)
    ).save(options.model)


@commands.add(
    "drop-toxic",
    DOCUMENTS_OPTION,
    option(
        "--labels",
        help="Parquet location with doc_id and toxic, to learn from these documents",
    ),
    option("--model", help="folder that fit-toxicity has written, instead of labels"),
    REPORT_OPTION,
    RESULT_OPTION,
)
def drop_toxic(spark: SparkSession, options: Namespace) -> None:
    """Drop documents classified as toxic by a vote of their nearest labelled neighbours."""
    if bool(options.labels) == bool(options.model):
        raise JobError("Give either --labels or --model")
    docs = _read_documents(spark, options)
    if options.model:
        model = ToxicityModel.load(spark, options.model)
    else:
        model = ToxicityModel.fit(docs, spark.read.parquet(options.labels))
    predictions_df = docs.select(
        "doc_id", model.verdict(F.col("text")).alias("verdict")
    ).select("doc_id", "verdict.*")
    deliver(predictions_df if options.report else model.drop_toxic(docs), options)


@commands.add(
    "scan-secrets",
    DOCUMENTS_OPTION,
    option("--samples", help="Parquet location with token and is_secret"),
    RESULT_OPTION,
)
def scan_secrets(spark: SparkSession, options: Namespace) -> None:
    """List credentials found in the documents. Training samples are derived from the corpus if none are given."""
    docs = _read_documents(spark, options)
    model = RandomnessModel.fit(
        spark.read.parquet(options.samples)
        if options.samples
        else labelled_tokens(docs)
    )
    deliver(
        scan_for_secrets(docs, model).select("doc_id", F.inline("secrets")), options
    )


@commands.add(
    "mix",
    DOCUMENTS_OPTION,
    required(
        "--weights",
        "SOURCE=WEIGHT for each source to take",
        nargs="+",
        type=source_weight,
    ),
    option(
        "--share",
        type=float,
        default=MixConfig.total_share,
        help="size of the mix as a multiple of the corpus",
    ),
    option("--max-repeats", type=float, default=MixConfig.max_repeats),
    option("--seed", type=int, default=MixConfig.seed),
    REPORT_OPTION,
    RESULT_OPTION,
)
def mix(spark: SparkSession, options: Namespace) -> None:
    """Upsample and downsample documents to match the given source weights."""
    config = MixConfig(
        fixed_weights(dict(options.weights)),
        options.share,
        options.max_repeats,
        options.seed,
    )
    deliver(
        (plan_mix if options.report else mix_sources)(
            _read_documents(spark, options), config
        ),
        options,
    )


@commands.add("encode", DOCUMENTS_OPTION, TOKENIZER_OPTION, RESULT_OPTION)
def encode(spark: SparkSession, options: Namespace) -> None:
    """Replace the text column with its byte-level BPE token_ids."""
    token_ids = BytePairCodec(spark, options.tokenizer).encode(F.col("text"))
    deliver(
        _read_documents(spark, options).withColumn("token_ids", token_ids).drop("text"),
        options,
    )


@commands.add(
    "decode",
    required("--tokens", "Parquet location with token_ids"),
    TOKENIZER_OPTION,
    RESULT_OPTION,
)
def decode(spark: SparkSession, options: Namespace) -> None:
    """Replace the token_ids column with the decoded text."""
    text = BytePairCodec(spark, options.tokenizer).decode(F.col("token_ids"))
    deliver(
        spark.read.parquet(options.tokens).withColumn("text", text).drop("token_ids"),
        options,
    )


@commands.add(
    "write-tokens",
    DOCUMENTS_OPTION,
    TOKENIZER_OPTION,
    required("--end-id", "token that follows every document", type=int),
    required("--dataset", "new folder for the token files"),
)
def write_tokens(spark: SparkSession, options: Namespace) -> None:
    """Write the corpus as a single token sequence that supports random access."""
    encoder = LibraryEncoder(read_tokenizer_definition(spark, options.tokenizer))
    TokenDataset(spark, options.dataset).write(
        _read_documents(spark, options), encoder, options.end_id
    )


@commands.add(
    "nearest",
    required("--vectors", "Parquet location with vec_id and embedding"),
    required("--queries", "Parquet location with the same columns"),
    option(
        "--count",
        type=int,
        default=5,
        help="neighbours per query (default: %(default)s)",
    ),
    option(
        "--recall",
        type=float,
        default=0.97,
        help="share of the true neighbours to aim for (default: %(default)s)",
    ),
    RESULT_OPTION,
)
def nearest(spark: SparkSession, options: Namespace) -> None:
    """Find each query's nearest neighbours and print the recall against a brute-force search."""
    index = VectorIndex(spark.read.parquet(options.vectors))
    queries_df = spark.read.parquet(options.queries)
    num_probes = index.probes_for(queries_df, options.count, options.recall)
    neighbours_df = materialize(
        index.search(queries_df, options.count, num_probes), "neighbours"
    )
    print(
        f"{num_probes} of {index.lists} lists probed, recall {index.recall(queries_df, neighbours_df, options.count):.3f}"
    )
    deliver(neighbours_df, options)


def _read_documents(spark: SparkSession, options: Namespace) -> DataFrame:
    return spark.read.parquet(options.documents)
