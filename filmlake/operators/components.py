"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.relational import skew_join
from filmlake.workspace import release_staged, staged

# Approximate number of edges that a task buffers in memory at a time.
EDGES_PER_SLICE = 500_000


def connected_components(
    edges: DataFrame, slice_edges: int = EDGES_PER_SLICE
) -> DataFrame:
    """Assign a component ``label`` to each ``node`` of a two-column edge list with string or integer IDs.

    Each task runs union-find on its own slices of edges. A node with different labels in different slices
    creates edges between those labels, which form the smaller graph for the next iteration. Labels are
    chosen by hash, so long chains shrink geometrically rather than by one edge per iteration. The edges
    of high-degree nodes are spread across slices like any others.
    """
    node_type = edges.dtypes[0][1]
    levels = []
    slices = edges.toDF("source", "target").hint("rebalance", "source")
    staged_edges = []
    while True:
        local_labels = slices.mapInArrow(
            lambda batches: _contract_edges(batches, slice_edges),
            f"node {node_type}, seen {node_type}",
        )
        local_labels = staged(local_labels, "components")
        labels = local_labels.groupBy("node").agg(F.min("seen").alias("label"))
        levels.append(labels)
        conflicts = skew_join(local_labels, labels, "node").where(
            F.col("seen") != F.col("label")
        )
        staged_edges.append(
            staged(
                conflicts.select("seen", "label").distinct().toDF("source", "target"),
                "components",
            )
        )
        if not (edge_count := staged_edges[-1].count()):
            break
        slices = (
            staged_edges[-1]
            .hint("rebalance", "source")
            .coalesce(math.ceil(edge_count / slice_edges))
        )
    release_staged(*staged_edges)

    resolved = levels.pop()
    for labels in reversed(levels):
        merged = skew_join(labels, resolved.toDF("label", "merged"), "label", "left")
        resolved = merged.select("node", F.coalesce("merged", "label").alias("label"))
    return resolved


def union_find(edges: np.ndarray, node_count: int) -> np.ndarray:
    """Return the smallest index in each node's component, given a 2 x N edge array of zero-based node indices."""
    root = np.arange(node_count)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(root, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(root, root[root]):
            root = root[root]
        edges = root[edges]
    return root


def _contract_edges(
    batches: Iterator[pa.RecordBatch], slice_edges: int
) -> Iterator[pa.RecordBatch]:
    buffer, edge_count = [], 0
    for batch in batches:
        buffer.append(batch)
        edge_count += batch.num_rows
        if edge_count >= slice_edges:
            yield _label_slice(pa.Table.from_batches(buffer))
            buffer, edge_count = [], 0
    if edge_count:
        yield _label_slice(pa.Table.from_batches(buffer))


def _label_slice(edges: pa.Table) -> pa.RecordBatch:
    """Label each node in a slice with the lowest-hash node in its local component."""
    encoded = pa.concat_arrays(
        edges["source"].chunks + edges["target"].chunks
    ).dictionary_encode()
    hash_order = np.argsort(
        hash_array(encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    )
    nodes = encoded.dictionary.take(hash_order)
    endpoints = np.argsort(hash_order)[encoded.indices.to_numpy()].reshape(2, -1)
    return pa.record_batch(
        [nodes, nodes.take(union_find(endpoints, len(nodes)))], names=["node", "seen"]
    )
