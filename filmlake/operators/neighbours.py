"""Approximate nearest neighbours for sparse vectors, using a forest of random hyperplane trees.

Each tree sorts vectors by which side they fall on of random hyperplanes through their mean (Bawa, Condie and
Ganesan, 2005), then splits them into equal-sized leaves regardless of local density. Vectors are only compared
within a leaf. Trees are added until most neighbours appear in more than one tree, at which point the Good-Turing
estimate implies that few are still missing. The number of trees thus depends on the data's difficulty, not its size.

Vectors are shuffled once per tree, so they are compressed first. Leaves only emit pairs that reach the current top k.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.numbering import numbered
from filmlake.operators.packed_vectors import pack, unpack
from filmlake.operators.relational import create_literal_df, top_n_per_group
from filmlake.operators.vectors import SparseRows, aggregate_matrix
from filmlake.session import get_shuffle_partitions
from filmlake.workspace import release_staged, staged

LEAF_SIZE = 1_000
INITIAL_TREES = 6

PAIRS_SCHEMA = "id bigint, other bigint, similarity double, finds bigint"


def find_nearest_neighbours(
    vectors: DataFrame, count: int, target_recall: float = 0.8, leaf: int = LEAF_SIZE
) -> DataFrame:
    """Return ``id, other, similarity, position`` for materialized rows of a bigint ``id`` and sparse, non-zero ``vector``.

    Each ID gets ``count`` neighbours (or all available) with their exact cosine similarity. The search stops once
    the fraction found at least twice reaches ``target_recall``; that fraction is a conservative estimate of recall.
    """
    vectors = staged(
        vectors.select("id", F.arrow_udf(pack, "binary")("vector").alias("vector")),
        "vectors",
    )
    row_count = vectors.count()
    neighbours = create_literal_df(
        vectors.sparkSession, [], f"{PAIRS_SCHEMA}, position int"
    )
    leaf_count = max(min(math.ceil(row_count / leaf), row_count // (count + 1)), 1)
    trees = range(INITIAL_TREES)
    while row_count > 1:
        thresholds = neighbours.where(F.col("position") == count).select(
            "id", F.col("similarity").alias("floor")
        )
        leaf_vectors = _in_leaves(vectors, row_count, trees, leaf_count).join(
            vectors.join(thresholds, "id", "left"), "id"
        )
        candidates = (
            neighbours.drop("position")
            .union(_find_leaf_neighbours(leaf_vectors, count))
            .repartition("id")
        )
        pairs = (
            candidates.groupBy("id", "other")
            .agg(F.max("similarity"), F.sum("finds"))
            .toDF(*candidates.columns)
        )
        previous = neighbours
        neighbours = staged(
            top_n_per_group(pairs, ["id"], [F.desc("similarity"), "other"], count),
            "pairs",
        )
        release_staged(previous)
        if (
            neighbours.agg(F.avg((F.col("finds") > 1).cast("int"))).first()[0]
            >= target_recall
        ):
            break
        trees = range(trees.stop, trees.stop + max(trees.stop // 2, INITIAL_TREES))
    release_staged(vectors)
    return neighbours.drop("finds")


def _normalize_vectors(vectors: pa.Array) -> SparseRows:
    """Unpack the vectors and scale them to unit L2 norm."""
    entries = unpack(vectors)
    norms = np.sqrt(np.bincount(entries.rows, entries.values**2))
    return entries._replace(values=entries.values / norms[entries.rows])


def _project_vectors(vectors: pa.Array, trees: range) -> np.ndarray:
    """Project each vector onto each tree's random directions, whose signs come from the slot hash bits."""

    def build_directions(slots: np.ndarray) -> np.ndarray:
        hashes = hash_array(
            np.add.outer(hash_array(slots), np.array(trees, np.uint64) + 1).ravel()
        )
        return np.unpackbits(hashes.view(np.uint8)).reshape(len(slots), -1) - 0.5

    return sum(
        matrix @ build_directions(slots)
        for slots, matrix in _normalize_vectors(vectors).dense_parts()
    )


def _in_leaves(vectors: DataFrame, rows: int, trees: range, leaves: int) -> DataFrame:
    """Assign each ``id`` to one ``leaf`` per tree."""
    _, totals = aggregate_matrix(
        vectors,
        lambda batch: (
            np.zeros(len(batch), int),
            _project_vectors(batch["vector"], trees),
        ),
    )

    def compute_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = (
                np.packbits(_project_vectors(batch["vector"], trees) > totals / rows)
                .view(">i8")
                .astype(np.int64)
            )
            ids = np.repeat(batch["id"].to_numpy(), len(trees))
            yield pa.record_batch(
                {"id": ids, "tree": np.tile(trees, len(batch)), "path": paths}
            )

    paths = vectors.mapInArrow(compute_paths, "id bigint, tree bigint, path bigint")
    ordered, _ = numbered(paths, "place", ["tree", "path", F.xxhash64("id", "tree")])
    leaf = F.expr(f"CAST(place AS DECIMAL(20)) * {leaves} DIV {rows}").alias("leaf")
    return ordered.select("id", leaf)


def _find_leaf_neighbours(leaf_vectors: DataFrame, count: int) -> DataFrame:
    def score_leaf(leaf: pa.Table) -> pa.Table:
        leaf = leaf.sort_by("id")
        # Round so that equal similarities still tie despite floating-point error across matrix products.
        similarity = (
            _normalize_vectors(leaf["vector"])
            .products(slice(None), slice(None))
            .round(12)
        )
        np.fill_diagonal(similarity, -np.inf)
        row_idx, col_idx = top_k_per_row(similarity, count)
        meets_threshold = (
            similarity[row_idx, col_idx]
            >= leaf["floor"].fill_null(-np.inf).to_numpy()[row_idx]
        )
        row_idx = row_idx[meets_threshold]
        col_idx = col_idx[meets_threshold]
        ids = leaf["id"].to_numpy()
        columns = [
            ids[row_idx],
            ids[col_idx],
            similarity[row_idx, col_idx],
            np.ones(len(row_idx), np.int64),
        ]
        return pa.table(columns, names=["id", "other", "similarity", "finds"])

    # Scoring is CPU-intensive relative to its input size, so use all shuffle partitions.
    repartitioned = leaf_vectors.repartition(
        get_shuffle_partitions(leaf_vectors.sparkSession), "leaf"
    )
    return repartitioned.groupBy("leaf").applyInArrow(score_leaf, PAIRS_SCHEMA)


def top_k_per_row(scores: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``count`` finite scores. Ties go to the lowest column."""
    count = min(count, scores.shape[1])
    kth_score = np.partition(scores, -count, axis=1)[:, [-count]]
    is_above = scores > kth_score
    is_tied = scores == kth_score
    is_top_k = is_above | (
        is_tied
        & (is_tied.cumsum(axis=1) <= count - is_above.sum(axis=1, keepdims=True))
    )
    return np.nonzero(is_top_k & np.isfinite(scores))
