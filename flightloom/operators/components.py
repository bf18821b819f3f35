"""Connected components by iterative local contraction.

In each pass, tasks contract bounded chunks of edges to one root per local component. A node that
appears in several chunks connects their roots, and those edges form the next, smaller graph. Roots
are chosen by a hash that changes with each pass, so the graph shrinks geometrically even without
locality and the number of passes does not scale with the graph's diameter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightloom.schemas import record
from flightloom.workspace import materialize

EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, locality: Column, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return `node` and `component` for every endpoint of the undirected edges (`source`, `target`).

    `component` is the id of an arbitrary member. Edges with the same `locality`, such as a map tile,
    are contracted together first; this only affects performance.
    """
    partitioned = edges.withColumn("_place", locality).repartition("_place")
    sorted_edges = partitioned.sortWithinPartitions("_place", "source", "target")
    return merge_overlapping_groups(
        _contract(sorted_edges, 0, edges_per_chunk), edges_per_chunk
    )


def merge_overlapping_groups(
    members: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Merge the groups in `members` (`node`, `root`) that share a node, returning `node` and `component`."""
    levels = []
    for level in count(1):
        node_window = Window.partitionBy("node").orderBy(
            _priority("root", level - 1), "root"
        )
        resolved = materialize(
            members.withColumns(
                {
                    "component": F.first("root").over(node_window),
                    "_first": F.row_number().over(node_window) == 1,
                }
            )
        )
        levels.append(resolved.filter("_first").select("node", "component"))
        root_edges = resolved.filter(F.col("root") != F.col("component"))
        if root_edges.isEmpty():
            break
        members = _contract(_sorted_adjacency(root_edges), level, edges_per_chunk)

    # Each level's nodes are the previous level's roots, so propagate labels back from the last level.
    components = levels.pop()
    for finer in reversed(levels):
        coarser = components.toDF("component", "_merged")
        components = finer.join(coarser, "component", "left").select(
            "node", F.coalesce("_merged", "component").alias("component")
        )
    return components


def union_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets containing `left[i]` and `right[i]`. Input and output labels are each set's minimum index."""
    while True:
        left_labels = labels[left]
        right_labels = labels[right]
        is_disjoint = left_labels != right_labels
        if not is_disjoint.any():
            return labels
        # Union-find: link each larger label to a smaller one, then compress paths until all point to their root.
        left = left_labels[is_disjoint]
        right = right_labels[is_disjoint]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed


def _priority(node_col: str, level: int) -> Column:
    return F.xxhash64(node_col, F.lit(level))


def _sorted_adjacency(root_edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions, sorted so a node's edges are adjacent and retries produce the same chunks."""
    directions = F.array(
        F.struct(F.col("root").alias("source"), F.col("component").alias("target")),
        F.struct(F.col("component").alias("source"), F.col("root").alias("target")),
    )
    edges = (
        root_edges.select("root", "component").distinct().select(F.inline(directions))
    )
    return edges.hint("rebalance", "source").sortWithinPartitions("source", "target")


def _contract(edges: DataFrame, level: int, edges_per_chunk: int) -> DataFrame:
    """Contract the edges in chunks, returning one (`node`, `root`) row for each chunk a node appears in."""
    node_type = edges.schema["source"].dataType
    prioritized = edges.select(
        "source",
        "target",
        _priority("source", level).alias("source_priority"),
        _priority("target", level).alias("target_priority"),
    )
    return prioritized.mapInArrow(
        partial(_contract_chunks, edges_per_chunk=edges_per_chunk),
        record(node=node_type, root=node_type),
    )


def _contract_chunks(
    batches: Iterator[pa.RecordBatch], edges_per_chunk: int
) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges in fixed-size chunks, regardless of Arrow batch boundaries."""
    buffer = None
    for batch in batches:
        incoming = pa.Table.from_batches([batch])
        buffer = incoming if buffer is None else pa.concat_tables([buffer, incoming])
        while buffer.num_rows >= edges_per_chunk:
            yield _local_roots(buffer.slice(0, edges_per_chunk))
            buffer = buffer.slice(edges_per_chunk)
    if buffer is not None and buffer.num_rows:
        yield _local_roots(buffer)


def _local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Index a chunk's nodes by priority and run union-find, so each component's first node becomes its root."""
    endpoints = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(endpoints.dictionary), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["source_priority"], edges["target_priority"]]
    )
    by_priority = np.argsort(priority, kind="stable")
    sources, targets = np.split(np.argsort(by_priority)[codes], 2)
    labels = union_labels(np.arange(len(priority)), sources, targets)
    nodes = endpoints.dictionary.take(by_priority)
    return pa.record_batch({"node": nodes, "root": nodes.take(labels)})
