"""Store a tokenized corpus as binary shards that support random access to individual tokens.

A dataset is a directory containing `shards`, which tasks write and read directly, and a Parquet `manifest`
that records their order. Shards are committed atomically and named by content hash, so task retries produce
the same files and manifest rows, and a lost executor leaves at most an unlisted temporary file. The directory
must be on a file system accessible to both Spark and Arrow.

Documents never span shards. Layout, little-endian: `MAGIC`; the document count and distinct token count
(8 bytes each); one `DOCUMENT` record per document; the distinct token ids in descending order of frequency
(4 bytes each); and each token's index into that list, stored as directly addressable codes.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_hexdigest

from flightloom.errors import JobError
from flightloom.llm.arrays import flatten_bytes, lists, pack, chunk_slices, unpack
from flightloom.llm.corpus import (
    broadcast_model,
    id_to_sort_key,
    sort_key_to_id,
    materialize,
    sanitize_text,
)
from flightloom.llm.direct_codes import (
    CHUNK_WIDTHS,
    UINT64_DTYPE,
    DirectCodes,
    RangeReader,
    encode_codes,
)
from flightloom.llm.encoders import CHUNK_BYTES, TOKEN_ID_DTYPE, WordEncoder
from flightloom.operators.file_trees import open_tree
from flightloom.sources.files import Location

MAGIC = b"TOKDAC01"
DOCUMENT = np.dtype([("doc_id", "<i8"), ("end", "<i8")])
TOKENS_PER_SHARD = 4 << 20
_HEADER_BYTES = len(MAGIC) + 2 * UINT64_DTYPE.itemsize
# Each task produces only a few manifest rows, so coalesce them to avoid small files.
_TASKS_PER_MANIFEST_FILE = 256


class TokenDataset:
    """A corpus stored as a single token sequence, with documents in ascending `doc_id` order."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Location(spark, path).absolute()
        self._shards, self._manifest = (
            self._folder / "shards",
            self._folder / "manifest",
        )
        self._tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def write(
        self,
        docs: DataFrame,
        encoder: WordEncoder,
        end_id: int,
        tokens_per_shard: int = TOKENS_PER_SHARD,
        chunk_widths: Sequence[int] = CHUNK_WIDTHS,
    ) -> None:
        """Tokenize and write each row as a document ending in `end_id`. Raise if the dataset already exists.

        Null or empty text produces only `end_id`. Null ids sort last, and rows with the same id are written
        consecutively in a deterministic order. A shard is closed shortly after it reaches `tokens_per_shard`.
        """
        if (self._manifest / "_SUCCESS").exists() or self._manifest.any_name():
            raise JobError(f"{self._folder.path} holds a dataset already")
        self._shards.make_folder()
        broadcast_encoder = broadcast_model(self._spark, encoder)
        folder = self._shards.path

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            token_offset = 0
            for shard in _fill_shards(
                batches, broadcast_encoder.value, end_id, tokens_per_shard
            ):
                entry = _write_shard(folder, shard, chunk_widths)
                yield pa.RecordBatch.from_pylist([{**entry, "before": token_offset}])
                token_offset += entry["n_tokens"]

        keyed_df = docs.select(
            id_to_sort_key().alias("doc_id"),
            sanitize_text().alias("text"),
            F.xxhash64("text").alias("tie"),
        )
        sorted_df = keyed_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        written_df = sorted_df.mapInArrow(
            write_shards, "file string, n_documents long, n_tokens long, before long"
        )
        num_files = ceil(self._tasks / _TASKS_PER_MANIFEST_FILE)
        shards_df = materialize(
            written_df.withColumn("task", F.spark_partition_id())
            .repartition("task")
            .coalesce(num_files),
            "shards",
        )

        token_count = F.sum("n_tokens")
        task_offsets_df = shards_df.groupBy("task").agg(
            (F.sum(token_count).over(Window.orderBy("task")) - token_count).alias(
                "task_start"
            )
        )
        start = (F.col("task_start") + F.col("before")).alias("start")
        manifest_df = shards_df.join(task_offsets_df, "task").select(
            "file", start, "n_documents", "n_tokens"
        )
        manifest_df.coalesce(num_files).write.mode("append").parquet(
            self._manifest.path
        )

    def manifest(self) -> DataFrame:
        """Return each shard's `file`, `start` (global offset of its first token), `n_documents` and `n_tokens`."""
        schema = "file string, start long, n_documents long, n_tokens long"
        return self._spark.read.schema(schema).parquet(self._manifest.path)

    def documents(self, packed: bool = False) -> DataFrame:
        """Return `doc_id`, `start`, `n_tokens` and `ids` (an array, or little-endian 32-bit binary if `packed`)."""
        docs = (
            self.manifest()
            .repartitionByRange(self._tasks, "start")
            .mapInArrow(
                partial(_read_documents, folder=self._shards.path, packed=packed),
                f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}",
            )
        )
        return docs.withColumn("doc_id", sort_key_to_id("doc_id"))

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Return `position` and `token_id` for each distinct `position`, dropping those out of range."""
        folder = self._shards.path

        def range_bin(position_expr: str) -> Column:
            return F.expr(f"({position_expr}) DIV {TOKENS_PER_SHARD}")

        def look_up_tokens(lookups: pa.Table) -> pa.Table:
            offsets = pc.subtract(lookups["position"], lookups["start"]).to_pylist()
            with open_shard(folder, lookups["file"][0].as_py()) as shard:
                ids = [shard.tokens(offset, offset + 1)[0] for offset in offsets]
            return pa.table(
                {"position": lookups["position"], "token_id": np.array(ids, np.int32)}
            )

        shard_bins = F.explode(
            F.sequence(range_bin("start"), range_bin("start + n_tokens - 1"))
        )
        matched_df = (
            positions.select(F.col("position").cast("long"))
            .distinct()
            .withColumn("stretch", range_bin("position"))
            .join(self.manifest().withColumn("stretch", shard_bins), "stretch")
            .filter("position >= start AND position < start + n_tokens")
        )
        return matched_df.groupBy("file", "start").applyInArrow(
            look_up_tokens, "position long, token_id int"
        )


class Shard:
    """Reader for one shard, backed by a `read(offset, size)` function. Training jobs can use it without Spark."""

    def __init__(self, read: RangeReader):
        header = read(0, _HEADER_BYTES)
        if not header.startswith(MAGIC):
            raise ValueError("This is not a shard of tokens")
        num_documents, num_distinct = np.frombuffer(
            header, UINT64_DTYPE, offset=len(MAGIC)
        ).tolist()
        self._read = read
        self._document_bytes = num_documents * DOCUMENT.itemsize
        self._ids = np.frombuffer(
            read(_HEADER_BYTES + self._document_bytes, 4 * num_distinct), TOKEN_ID_DTYPE
        )
        codes_offset = _HEADER_BYTES + self._document_bytes + self._ids.nbytes
        self._codes = DirectCodes(
            lambda offset, size: read(codes_offset + offset, size)
        )

    def __len__(self) -> int:
        return len(self._codes)

    def documents(self) -> np.ndarray:
        """Return each document's `doc_id` and its exclusive `end` token offset within this shard."""
        return np.frombuffer(self._read(_HEADER_BYTES, self._document_bytes), DOCUMENT)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at shard offsets `[start, stop)`."""
        return self._ids.take(self._codes.numbers(start, stop))


@contextmanager
def open_shard(folder: str, name: str) -> Iterator[Shard]:
    """Open the shard `name` under the directory URI `folder`."""
    with open_tree(folder).open_input_file(name) as file:
        yield Shard(lambda offset, size: file.read_at(size, offset))


def _fill_shards(
    batches: Iterable[pa.RecordBatch],
    encoder: WordEncoder,
    end_id: int,
    tokens_per_shard: int,
) -> Iterator[pa.Table]:
    """Tokenize documents and yield one table of `doc_id` and packed `ids` per shard."""
    end_bytes = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    buffer = []
    token_count = 0
    for batch in batches:
        for chunk in chunk_slices(
            flatten_bytes(batch["text"])[1] + np.arange(len(batch) + 1),
            min(tokens_per_shard, CHUNK_BYTES),
        ):
            ids = pc.binary_join_element_wise(
                encoder.encode(batch["text"][chunk]), end_bytes, b""
            )
            buffer.append(
                pa.record_batch({"doc_id": batch["doc_id"][chunk], "ids": ids})
            )
            token_count += ids.total_values_length // len(end_bytes)
            if token_count >= tokens_per_shard:
                yield pa.Table.from_batches(buffer)
                buffer, token_count = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _write_shard(folder: str, documents: pa.Table, chunk_widths: Sequence[int]) -> dict:
    ids, offsets = unpack(documents["ids"], TOKEN_ID_DTYPE)
    counts = np.bincount(ids)
    ids_by_frequency = np.argsort(-counts, kind="stable")
    distinct_ids = ids_by_frequency[: np.count_nonzero(counts)].astype(TOKEN_ID_DTYPE)
    sections = [
        MAGIC + np.array([len(documents), len(distinct_ids)], UINT64_DTYPE).tobytes(),
        np.rec.fromarrays(
            [documents["doc_id"].to_numpy(), offsets[1:]], DOCUMENT
        ).tobytes(),
        distinct_ids.tobytes(),
        encode_codes(
            np.argsort(ids_by_frequency).astype(np.uint32).take(ids), chunk_widths
        ),
    ]
    content = b"".join(sections)
    fs = open_tree(folder)
    temp_name = f".{uuid.uuid4().hex}"
    name = f"{xxh3_128_hexdigest(content)}.dac"
    with fs.open_output_stream(temp_name) as file:
        file.write(content)
    fs.move(temp_name, name)
    return {"file": name, "n_documents": len(documents), "n_tokens": len(ids)}


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        with open_shard(folder, entry["file"]) as shard:
            documents, ids = shard.documents(), shard.tokens(0, len(shard))
        offsets = np.append(0, documents["end"])
        yield pa.record_batch(
            {
                "doc_id": documents["doc_id"],
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": (
                    pack(ids, offsets) if packed else lists(ids.view(np.int32), offsets)
                ),
            }
        )
