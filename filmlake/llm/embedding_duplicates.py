"""Exact near-duplicate detection for embeddings, using tiled int8 matrix products with rigorous error bounds.

A unit vector ``x`` is quantised to int8 codes and a scale, leaving a residual with known norm ``e(x)``.
By the Cauchy-Schwarz inequality, the dot product of two quantised vectors is within ``e(x) + e(y) + e(x) e(y)``
of their cosine similarity. Only the codes are replicated to all tiles. Full vectors are joined in for the few
rows with a candidate match in a tile, and only pairs the bound cannot decide are recomputed in double precision.

A vector's codes are replicated once per block of its label. Blocks are therefore as large as possible while
still giving every shuffle partition some tiles and staying within ``BLOCK_BYTES``.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm import arrays
from filmlake.llm.arrays import RaggedArray
from filmlake.llm.grouping import (
    replicate_to_tiles,
    split_tile_blocks,
    with_component_representatives,
)
from filmlake.operators.components import union_find
from filmlake.operators.relational import broadcast_if_small, skew_join
from filmlake.session import get_shuffle_partitions
from filmlake.workspace import release_staged, staged

# Vectors per side of each matrix multiplication. Also the minimum target block size, except for very wide vectors.
BLOCK_VECTORS = 1_024
# Approximate size limit for a block's codes, including ROW_BYTES of overhead per vector.
BLOCK_BYTES, ROW_BYTES = 4 << 20, 64
TILES_PER_PARTITION = 2
# Tolerance for single-precision rounding error when comparing estimates with their bounds.
ROUNDING_MARGIN = 1e-5
PAIRS_PER_STEP = 4_096
TILE_KEYS = ["space", "low", "high"]


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float,
    within: str | None = None,
    block_vectors: int = BLOCK_VECTORS,
) -> DataFrame:
    """Cluster rows by ``embedding`` similarity, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least ``threshold`` and they have the same non-null value
    in the ``within`` column, if given. ``n_links`` is the number of directly linked rows, ``component_id`` is the
    smallest id in the connected component, and rows with that id are marked ``kept``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. Every input row, including duplicates, is counted and returned. ``component_id`` is
    null only if all ids in the component are null. Empty input gives empty output, and other columns are ignored.
    ``block_vectors`` controls how the work is partitioned and does not affect the result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("A cosine lies between -1 and 1.")
    hashed_vectors = _with_digests(vectors, within)
    nodes = staged(_deduplicate_vectors(hashed_vectors), "vectors")
    tile_links = staged(_tile_links(nodes, threshold, block_vectors), "links")

    links = (
        tile_links.filter(F.col("node") != F.col("root"))
        .select("root", "node")
        .distinct()
    )
    components = with_component_representatives(nodes.drop("embedding"), links)
    components = components.join(
        tile_links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    n_links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    components = staged(
        components.select("digest", n_links.alias("n_links"), "leader"), "groups"
    )
    release_staged(nodes, tile_links)

    component_id = F.coalesce("leader", "vec_id")
    return skew_join(
        hashed_vectors.select("vec_id", "digest"), components, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def quantise(vectors: RaggedArray) -> tuple[RaggedArray, np.ndarray, np.ndarray]:
    """Normalise and quantise non-zero vectors, returning their int8 codes, scales and residual norms."""
    sizes = vectors.sizes()
    starts = vectors.offsets[:-1]
    scaled = 127 * (
        vectors.values
        / np.repeat(np.maximum.reduceat(np.abs(vectors.values), starts), sizes)
    )
    codes = np.rint(scaled)
    scales = 1 / np.sqrt(np.add.reduceat(scaled**2, starts))
    errors = scales * np.sqrt(np.add.reduceat((scaled - codes) ** 2, starts))
    return RaggedArray(codes.astype(np.int8), vectors.offsets), scales, errors


def compute_block_counts(
    nodes: DataFrame, block_vectors: int = BLOCK_VECTORS
) -> DataFrame:
    """Compute the number of ``blocks`` per embedding ``space`` that balances the work across tiles."""
    sizes = nodes.groupBy("space").agg(
        F.count("*").alias("vectors"), F.max(F.size("embedding")).alias("width")
    )
    target_tiles = TILES_PER_PARTITION * get_shuffle_partitions(nodes.sparkSession)
    balanced_size = sizes.agg(
        F.sqrt(F.sum(F.pow("vectors", 2) / 2) / target_tiles)
    ).scalar()
    block_size = F.least(
        F.greatest(balanced_size, F.lit(block_vectors)),
        BLOCK_BYTES / (F.col("width") + ROW_BYTES),
    )
    return sizes.select("space", F.ceil(F.col("vectors") / block_size).alias("blocks"))


def _with_digests(vectors: DataFrame, within: str | None) -> DataFrame:
    """Add a 128-bit ``digest`` for exact deduplication, or null for rows that cannot be linked."""
    rows = vectors.select(
        "vec_id", "embedding", (F.col(within) if within else F.lit(0)).alias("within")
    )
    is_finite = F.forall(
        "embedding", lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col("within").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = [F.xxhash64(F.lit(salt), "within", "embedding") for salt in range(2)]
    return rows.withColumn("digest", F.when(is_valid, F.concat_ws(":", *hashes)))


def _deduplicate_vectors(hashed_vectors: DataFrame) -> DataFrame:
    """Return one row per distinct vector, with a ``node`` id and the ``space`` it is compared within."""
    nodes = (
        hashed_vectors.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            F.any_value(
                F.concat_ws(":", F.size("embedding"), F.col("within").cast("string"))
            ).alias("space"),
            F.any_value("embedding").alias("embedding"),
        )
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _tile_links(nodes: DataFrame, threshold: float, block_vectors: int) -> DataFrame:
    """Return the linked row count (``links``) and tile-local component ``root`` for each tile and linked ``node``."""

    def quantise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, scales, errors = quantise(_to_float64_ragged(batch["embedding"]))
            columns = [
                batch["space"],
                batch["node"],
                arrays.to_binary_column(codes),
                scales,
                errors,
            ]
            yield pa.record_batch(
                columns, names=["space", "node", "codes", "scale", "error"]
            )

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for left, right, candidate_mask, _ in _iter_candidate_masks(
            tile, threshold, block_vectors
        ):
            is_candidate[left[candidate_mask.any(axis=1)]] = is_candidate[
                right[candidate_mask.any(axis=0)]
            ] = True
        return tile.filter(is_candidate)

    def find_links(tile: pa.Table) -> pa.Table:
        node_ids = tile["node"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        for pairs in _iter_similar_pairs(tile, threshold, block_vectors):
            np.add.at(
                link_counts, pairs.reshape(-1), copy_counts[pairs[::-1].reshape(-1)]
            )
            if (needs_merge := roots[pairs[0]] != roots[pairs[1]]).any():
                roots = union_find(roots[pairs[:, needs_merge]], len(tile))[roots]
        return pa.table(
            {"node": node_ids, "links": link_counts, "root": node_ids[roots]}
        ).filter(link_counts > 0)

    quantised = nodes.select("space", "node", "embedding")
    quantised = quantised.mapInArrow(
        quantise_batches,
        "space string, node long, codes binary, scale double, error double",
    )
    blocked = skew_join(
        quantised,
        broadcast_if_small(
            staged(compute_block_counts(nodes, block_vectors), "spaces")
        ),
        "space",
    )
    blocked = blocked.withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    tiles = replicate_to_tiles(blocked, F.col("blocks")).drop("blocks")

    candidates = tiles.groupBy(TILE_KEYS).applyInArrow(filter_candidates, tiles.schema)
    candidates = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    return candidates.groupBy(TILE_KEYS).applyInArrow(
        find_links, "node long, links long, root long"
    )


def _iter_candidate_masks(
    tile: pa.Table, threshold: float, chunk_size: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the row indices, column indices, candidate mask and definite-match mask for each chunk of a tile."""
    left, right, same_block = split_tile_blocks(tile)
    codes = (
        arrays.from_binary_column(tile["codes"].combine_chunks())
        .values.view(np.int8)
        .reshape(len(tile), -1)
    )
    # Floats represent these integer sums exactly and, unlike integers, use fast BLAS matrix multiplication.
    codes = codes.astype(np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64)
    scales, errors = (
        tile[name].to_numpy().astype(np.float32) for name in ("scale", "error")
    )

    def compute_bounds(left_errors: np.ndarray, right_errors: np.ndarray) -> np.ndarray:
        return np.multiply.outer(1 + left_errors, 1 + right_errors) - (
            1 - ROUNDING_MARGIN
        )

    for left_start in range(0, len(left), chunk_size):
        for right_start in range(
            left_start if same_block else 0, len(right), chunk_size
        ):
            rows = left[left_start : left_start + chunk_size]
            columns = right[right_start : right_start + chunk_size]
            products = codes[rows] @ codes[columns].T
            products *= scales[columns]
            if same_block and left_start == right_start:
                products[np.tri(len(rows), dtype=bool)] = -np.inf
            # Most rows can be pruned entirely using their maximum dot product and worst-case error bound.
            may_match = products.max(axis=1) * scales[
                rows
            ] - threshold >= -compute_bounds(errors[rows], errors[columns].max())
            if (rows := rows[may_match]).size:
                margins = products[may_match] * scales[rows, None] - threshold
                error_bounds = compute_bounds(errors[rows], errors[columns])
                yield rows, columns, margins >= -error_bounds, margins >= error_bounds


def _iter_similar_pairs(
    tile: pa.Table, threshold: float, chunk_size: int
) -> Iterator[np.ndarray]:
    """Yield each chunk's matching pairs as a (2, n) index array, verifying borderline pairs in double precision."""
    vectors = _to_float64_ragged(tile["embedding"].combine_chunks()).values.reshape(
        len(tile), -1
    )
    # Scaling by powers of two is lossless and prevents overflow when squaring extreme values.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)

    for left, right, candidate_mask, match_mask in _iter_candidate_masks(
        tile, threshold, chunk_size
    ):
        rows, columns = np.nonzero(candidate_mask)
        pairs = np.stack([left[rows], right[columns]])
        is_match = match_mask[rows, columns]
        borderline_indices = np.flatnonzero(~is_match)
        for start in range(0, len(borderline_indices), PAIRS_PER_STEP):
            batch = borderline_indices[start : start + PAIRS_PER_STEP]
            left_rows, right_rows = pairs[:, batch]
            products = np.einsum("ij,ij->i", vectors[left_rows], vectors[right_rows])
            is_match[batch] = (
                products / np.sqrt(squared_norms[left_rows] * squared_norms[right_rows])
                >= threshold
            )
        yield pairs[:, is_match]


def _to_float64_ragged(embeddings: pa.Array) -> RaggedArray:
    sizes = embeddings.value_lengths().to_numpy()
    return RaggedArray(
        embeddings.flatten().cast(pa.float64()).to_numpy(),
        arrays.sizes_to_offsets(sizes),
    )
