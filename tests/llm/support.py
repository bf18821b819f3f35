"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightloom.operators.frames import local_frame

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMN_NAMES = """
    key row rows repeat digest copies block size count class text_no first_id keep_id kept score verdict toxic
    weight target start end spans secrets token ids tie list chunk floor rank query_id a.b `odd`
""".split()


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    return local_frame(spark, rows, StructType.fromDDL(schema_ddl))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES),
        F.create_map().alias("map"),
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows, optionally projected to `columns`, into a multiset for order-independent comparison."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghiklmnoprstuéß", k=rng.randint(2, 9)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int) -> str:
    return " ".join(words(seed, count))


def replace_words(original: list[str], *indices: int, seed: int = 0) -> list[str]:
    """Return a copy of `original` with the words at `indices` replaced by new ones."""
    return [
        f"new{seed}x{index}" if index in indices else word
        for index, word in enumerate(original)
    ]


def edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents with nulls, empty, blank and very long texts, and duplicate texts, IDs and rows."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n "),
        (4, generate_text(1, 80)),
        (4, generate_text(1, 80)),
        (5, generate_text(1, 80)),
        (6, generate_text(2, 70)),
        (6, generate_text(3, 70)),
        (None, generate_text(2, 70)),
        (None, generate_text(4, 60)),
        (None, None),
        (-7, "Ünïcödé 漢字 🙂   İ ΣΑΣ é \x00 it's <|endoftext|> 12,5"),
        (8, generate_text(5, 40_000)),
        (9, "x" * 20_000),
        (2**40, generate_text(1, 80).upper()),
    ]


def order_of(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id


def read_sample_documents(folder: str) -> list[tuple[int, str]]:
    return [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{folder}/documents.parquet").to_pylist()
    ]


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
