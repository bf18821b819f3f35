"""Multi-pass corpus processing with access to corpus-wide statistics.

Deduplicated texts are shuffled once into *blocks* of a few megabytes and stored bucketed by block. Each pass
applies a function to one block at a time, along with its rows from earlier passes; texts are never reshuffled.

A *tally* gives a block the global aggregates for its keys, such as shingle frequencies. Each block pre-aggregates
its statistics by key and sends them to the *slot* (reduce partition) for that key range, so even a hot key
reaches its slot only once per block. Slots return results only for keys that occur in multiple blocks.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightloom.llm.arrays import (
    lists,
    lengths_to_offsets,
    lengths_to_parent_indices,
    pack,
    pack_narrow,
    concat_ranges,
    runs,
    sort_keys,
    unpack,
    unpack_narrow,
)
from flightloom.llm.bucketed import BucketedTable
from flightloom.llm.corpus import (
    id_to_sort_key,
    sha256_bytes,
    materialize,
    sanitize_text,
)
from flightloom.workspace import create_scratch_folder

BLOCK_BYTES = 6 << 20
_TEXTS_PER_BLOCK = 1 << 32
_PIECE_BYTES = 1 << 13
_BLOCKS_PER_TASK = 3

Stats = dict[str, np.ndarray]


class Block(NamedTuple):
    """A block of distinct `texts`, each with its digest, minimum document id and document count."""

    number: int
    texts: pa.Array
    digests: pa.Array
    first_ids: np.ndarray
    copies: np.ndarray

    def text_numbers(self, indices: np.ndarray) -> np.ndarray:
        """Convert block-local indices to `text_no` values, which are unique across the corpus."""
        return self.number * _TEXTS_PER_BLOCK + indices

    def indices(self, text_numbers: np.ndarray) -> np.ndarray:
        """Convert `text_no` values to block-local indices. Inverse of `text_numbers`."""
        return text_numbers - self.number * _TEXTS_PER_BLOCK


class ArrayBlock(NamedTuple):
    """Named `arrays` derived from a text block."""

    number: int
    arrays: Stats


def block_id_for_text(text_no_col: str) -> Column:
    """Return the id of the block that contains the given text number."""
    return F.expr(f"{text_no_col} DIV {_TEXTS_PER_BLOCK}").cast("int")


@dataclass(frozen=True)
class HashAggregation:
    """A two-phase aggregation keyed by 64-bit hash. `facts` maps each statistic's name to its dtype.

    `merge(stats, run_starts)` receives the statistics grouped into one run per key and returns one entry per run;
    it must be associative. Only the low `key_bytes` bytes of a key are shuffled, as the slot implies the high bits.
    """

    facts: Mapping[str, type]
    merge: Callable[[Stats, np.ndarray], Stats]
    key_bytes: int = 6

    def look_up(
        self, keys: np.ndarray, stats: Stats, global_aggregates: pa.Table
    ) -> Stats:
        """Return corpus-wide statistics for each key. `keys` and `stats` must match those passed to `ask`."""
        order, sorted_keys = sort_keys(keys)
        run_starts, run_lengths = runs(sorted_keys)
        merged = self._merged(stats, order, run_starts)
        group_ids = np.empty(len(keys), np.int32)
        group_ids[order] = np.arange(len(run_starts), dtype=np.int32).repeat(
            run_lengths
        )
        shared_indices, offsets = unpack(global_aggregates["places"], np.int32)
        for name, dtype in self.facts.items():
            merged[name][shared_indices] = unpack_narrow(
                global_aggregates[name], offsets, dtype
            )
        return {name: values.take(group_ids) for name, values in merged.items()}

    def ask(
        self, block_id: int, slots: int, keys: np.ndarray, stats: Stats
    ) -> pa.Table:
        """Pre-aggregate a block's statistics by key and pack them into one row per destination slot."""
        order, sorted_keys = sort_keys(keys)
        run_starts, _ = runs(sorted_keys)
        distinct_keys = sorted_keys[run_starts]
        merged = self._merged(stats, order, run_starts)
        slot_ids = assign_slots(distinct_keys, slots)
        run_starts, _ = runs(slot_ids)
        offsets = np.append(run_starts, len(distinct_keys))
        truncated_keys = self._low_bytes(distinct_keys.astype("<u8", copy=False))
        header = {
            "slot": slot_ids[run_starts],
            "block": np.full(len(run_starts), block_id),
            "first": run_starts,
        }
        packed = {name: pack_narrow(values, offsets) for name, values in merged.items()}
        return pa.table({**header, "keys": pack(truncated_keys, offsets), **packed})

    def answer(self, partials: pa.Table) -> pa.Table:
        """Merge a slot's partial aggregates for keys that occur in multiple blocks.

        Each output row holds the indices (`places`) of one block's shared keys and their merged statistics.
        """
        truncated_keys, offsets = unpack(partials["keys"], f"V{self.key_bytes}")
        keys = np.zeros(len(truncated_keys), "<u8")
        self._low_bytes(keys)[:] = truncated_keys
        order, sorted_keys = sort_keys(keys)
        run_starts, run_lengths = runs(sorted_keys)
        run_starts = run_starts[run_lengths > 1]
        run_lengths = run_lengths[run_lengths > 1]
        stats = {
            name: unpack_narrow(partials[name], offsets, dtype)
            for name, dtype in self.facts.items()
        }
        merged = self._merged(
            stats,
            order := order[concat_ranges(run_starts, run_lengths)],
            lengths_to_offsets(run_lengths)[:-1],
        )
        group_ids = np.full(len(keys), -1, np.int32)
        group_ids[order] = lengths_to_parent_indices(run_lengths)

        shared_indices = np.flatnonzero(group_ids >= 0)
        shared_offsets, group_ids = (
            np.searchsorted(shared_indices, offsets),
            group_ids[shared_indices],
        )
        local_indices = (
            shared_indices
            + np.repeat(
                partials["first"].to_numpy() - offsets[:-1], np.diff(shared_offsets)
            )
        ).astype(np.int32)
        packed = {
            name: pack_narrow(values.take(group_ids), shared_offsets)
            for name, values in merged.items()
        }
        return pa.table(
            {
                "block": partials["block"],
                "places": pack(local_indices, shared_offsets),
                **packed,
            }
        ).filter(np.diff(shared_offsets) > 0)

    def _merged(self, stats: Stats, order: np.ndarray, run_starts: np.ndarray) -> Stats:
        """Reorder the statistics by `order` and reduce each run to one entry."""
        merged = self.merge(
            {name: stats[name][order] for name in self.facts}, run_starts
        )
        return {
            name: merged[name].astype(dtype, copy=False)
            for name, dtype in self.facts.items()
        }

    def _low_bytes(self, keys: np.ndarray) -> np.ndarray:
        """Return a view of each key's low `key_bytes` bytes, the part that is shuffled."""
        return keys.view(
            {"names": ["low"], "formats": [f"V{self.key_bytes}"], "itemsize": 8}
        )["low"]


COUNT_AGGREGATION = HashAggregation(
    {"count": np.int64},
    lambda stats, run_starts: {"count": np.add.reduceat(stats["count"], run_starts)},
)


class Blocks(ABC):
    """Base class for running passes over a table of `count` blocks. `documents` is the source document count."""

    count: int
    documents: int
    _table: BucketedTable

    @property
    def tasks(self) -> int:
        """The number of tasks for per-block work, grouping blocks to amortise task startup overhead."""
        return max(self._table.buckets, ceil(self.count / _BLOCKS_PER_TASK))

    def map(
        self, func: Callable[..., pa.Table], schema_ddl: str, *inputs: DataFrame
    ) -> DataFrame:
        """Apply `func(block, *tables)` to every block, where each table holds one input's rows for that `block`."""
        schema = StructType.fromDDL(schema_ddl)
        arrow_schema = to_arrow_schema(schema)
        load_block = self._open
        input_names = [f"input_{i}" for i in range(len(inputs))]

        def process_block(
            block_rows: pa.Table, input_rows: pa.Table | None
        ) -> pa.Table:
            block = load_block(block_rows)
            result = func(
                block,
                *(
                    _structs_to_table(input_rows[name].combine_chunks().drop_null())
                    for name in input_names
                ),
            )
            # Release unused memory, which would otherwise stay allocated while Spark keeps the idle worker alive.
            pa.default_memory_pool().release_unused()
            return (
                result.select(arrow_schema.names).cast(arrow_schema)
                if len(result)
                else arrow_schema.empty_table()
            )

        grouped_blocks = self._table.read().groupBy("block")
        if not inputs:
            return grouped_blocks.applyInArrow(
                lambda block_rows: process_block(block_rows, None), schema
            )
        struct_dfs = [
            df.select("block", F.struct("*").alias(name))
            for df, name in zip(inputs, input_names, strict=True)
        ]
        inputs_df = reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
        )
        return grouped_blocks.cogroup(inputs_df.groupBy("block")).applyInArrow(
            process_block, schema
        )

    def tally(
        self,
        aggregation: HashAggregation,
        extract_stats: Callable[..., tuple[np.ndarray, Stats]],
        *inputs: DataFrame,
    ) -> DataFrame:
        """Aggregate the keys and statistics from `extract_stats(block, *tables)` for `HashAggregation.look_up`."""
        slots = self.count
        stats_ddl = ", ".join(f"{name} binary" for name in aggregation.facts)
        partials_df = self.map(
            lambda block, *tables: aggregation.ask(
                block.number, slots, *extract_stats(block, *tables)
            ),
            f"slot int, block int, first int, keys binary, {stats_ddl}",
            *inputs,
        )
        apply_per_slot = partials_df.groupBy("slot").applyInArrow
        return materialize(
            apply_per_slot(
                lambda partials: aggregation.answer(partials),
                f"block int, places binary, {stats_ddl}",
            ),
            "tally",
        )

    @staticmethod
    @abstractmethod
    def _open(rows: pa.Table) -> Block | ArrayBlock:
        """Deserialise a block's stored rows into the object passed to the `map` function."""


class TextBlocks(Blocks):
    """The distinct texts of `docs`, partitioned into blocks. Duplicates are combined map-side, before the shuffle."""

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        spark = docs.sparkSession
        schema_ddl = (
            "block INT, digest BINARY, first_id BIGINT, copies BIGINT, text STRING"
        )
        self._table = BucketedTable(
            spark, create_scratch_folder(spark, "text-blocks"), schema_ddl, "block"
        )
        texts_df = docs.select(
            id_to_sort_key().alias("doc_id"), sanitize_text().alias("text")
        )
        text_bytes = F.octet_length("text")
        totals_df = texts_df.agg(
            F.count("*"), F.sum(text_bytes), F.zeroifnull(F.max(text_bytes))
        )
        self.documents, total_bytes, self.longest = totals_df.first()
        # Round up to a multiple of the shuffle partition count so each block comes from a single aggregation task.
        self.count = (
            ceil((total_bytes or 1) / block_bytes / self._table.buckets)
            * self._table.buckets
        )
        distinct_df = texts_df.groupBy("text").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
        block_id = F.pmod(F.hash("text"), F.lit(self.count))
        self._table.append(
            distinct_df.withColumns(
                {"block": block_id, "digest": sha256_bytes(F.col("text"))}
            )
        )

    def texts(self) -> DataFrame:
        """Return `block`, `digest`, `first_id`, `copies` and `text` for each distinct text."""
        return self._table.read()

    def numbered(self) -> DataFrame:
        """Return `text_no`, `digest`, `first_id` and `copies` for each distinct text."""
        index = F.row_number().over(Window.partitionBy("block").orderBy("digest")) - 1
        text_no = F.col("block").cast("long") * _TEXTS_PER_BLOCK + index
        return self.texts().select(
            text_no.alias("text_no"), "digest", "first_id", "copies"
        )

    @staticmethod
    def _open(rows: pa.Table) -> Block:
        rows = rows.sort_by("digest")
        texts, digests = (rows[name].combine_chunks() for name in ("text", "digest"))
        first_ids, copies = (rows[name].to_numpy() for name in ("first_id", "copies"))
        return Block(rows["block"][0].as_py(), texts, digests, first_ids, copies)


class ArrayBlocks(Blocks):
    """Named arrays from `derive(block, *tables)`, materialised once and used instead of the texts in later passes."""

    def __init__(
        self, blocks: TextBlocks, derive: Callable[..., Stats], *inputs: DataFrame
    ):
        def derive_and_serialize(block: Block, *tables: pa.Table) -> pa.Table:
            arrays = derive(block, *tables)
            batch = pa.record_batch(
                {
                    name: lists(values, np.array([0, len(values)]))
                    for name, values in arrays.items()
                }
            )
            options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                writer.write(batch)
            data = np.frombuffer(sink.getvalue(), np.uint8)
            # Spark sizes batches by row count, so split the payload into small rows.
            starts = np.arange(0, len(data), _PIECE_BYTES)
            header = {"block": np.full(len(starts), block.number), "start": starts}
            return pa.table(
                {**header, "piece": pack(data, np.append(starts, len(data)))}
            )

        chunks_df, self.count = (
            blocks.map(
                derive_and_serialize,
                schema_ddl := "block INT, start BIGINT, piece BINARY",
                *inputs,
            ),
            blocks.count,
        )
        folder = create_scratch_folder(chunks_df.sparkSession, "array-blocks")
        self.documents = blocks.documents
        self._table = BucketedTable(
            chunks_df.sparkSession, folder, schema_ddl, "block", blocks._table.buckets
        )
        self._table.append(chunks_df)

    @staticmethod
    def _open(rows: pa.Table) -> ArrayBlock:
        data = pa.py_buffer(unpack(rows.sort_by("start")["piece"], np.uint8)[0])
        (batch,) = pa.ipc.open_stream(
            data, options=pa.ipc.IpcReadOptions(use_threads=False)
        )
        return ArrayBlock(
            rows["block"][0].as_py(),
            {name: batch[name].values.to_numpy() for name in batch.column_names},
        )


def assign_slots(keys: np.ndarray, slots: int) -> np.ndarray:
    """Range-partition the hashes into `slots` slots, preserving hash order, and return their slot ids."""
    return ((keys >> np.uint64(32)) * np.uint64(slots) >> np.uint64(32)).astype(
        np.int32
    )


def bundle(rows: pa.Table, key_col: str) -> pa.Table:
    """Group rows by `key_col` and collect each group into an `items` list. Fewer rows shuffle faster."""
    rows = rows.sort_by(key_col)
    run_starts, _ = runs(rows[key_col].to_numpy())
    payload = rows.drop_columns(key_col)
    items = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in payload.columns], payload.column_names
    )
    return pa.table(
        {
            key_col: rows[key_col].take(run_starts),
            "items": lists(items, np.append(run_starts, len(rows))),
        }
    )


def unbundle(bundles: pa.Table) -> pa.Table:
    """Explode the `items` lists into a table with one row per item."""
    return _structs_to_table(bundles["items"].combine_chunks().flatten())


def _structs_to_table(structs: pa.StructArray) -> pa.Table:
    return pa.Table.from_batches([pa.RecordBatch.from_struct_array(structs)])
