"""Near-duplicate document detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Only the connected components are needed, so the pairs in a bucket are never materialised:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is compared with the centre node of its buckets. This connects a near-duplicate cluster of any
   size with one comparison per member.
3. Buckets that still contain multiple components are split into tiles, where all cross-component pairs are
   resolved exactly: a rigorous bound prunes most of them, and the rest are verified on their full shingle sets
   unless they are already connected by then.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm import arrays, superminhash
from filmlake.llm.corpus import (
    row_key,
    semi_join_keys,
    anti_join_keys,
    configure_arrow_batch_size,
)
from filmlake.llm.grouping import (
    replicate_to_tiles,
    split_tile_blocks,
    with_component_labels,
    with_component_representatives,
)
from filmlake.operators.relational import broadcast_if_small, skew_join
from filmlake.workspace import release_staged, staged

BATCH_BYTES = 1 << 20
BANDS, MAX_BAND_ROWS = 32, 8
# Maximum probability that a pair exactly at the threshold shares no band. It is far lower for more similar pairs.
FALSE_NEGATIVE_RATE = 1e-5
PARITY_BITS = 4_096
# Approximate number of shingles per bucket block. Each document counts as at least 1/1000 of a block.
BLOCK_SHINGLES = 1_000_000
TILE_KEYS = ["bucket", "low", "high"]


@dataclass(frozen=True)
class _SimilarityCriterion:
    """The Jaccard similarity criterion for linking two documents. Set comparisons use integer arithmetic."""

    threshold: Fraction
    shingle_words: int

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and self.band_rows()):
            raise ValueError("The similarity threshold must lie between 0.31 and 1.")

    def band_rows(self) -> int:
        """Return the most rows per band that satisfy ``FALSE_NEGATIVE_RATE``, to minimise false positives."""
        return sum(
            (1 - float(self.threshold) ** rows) ** BANDS <= FALSE_NEGATIVE_RATE
            for rows in range(1, MAX_BAND_ROWS + 1)
        )

    def bands(self, shingle_sets: arrays.RaggedArray) -> pa.Array:
        signatures = superminhash.compute_signatures(
            shingle_sets, BANDS * self.band_rows()
        )
        return arrays.to_list_column(
            arrays.matrix_to_ragged(superminhash.compute_band_keys(signatures, BANDS))
        )

    def allows(self, difference_size: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether two sets meet the threshold, given their symmetric difference size and summed sizes."""
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        return difference_size * (denominator + numerator) <= total_size * (
            denominator - numerator
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        total_size = len(left) + len(right)
        return bool(
            self.allows(
                total_size - 2 * len(np.intersect1d(left, right, assume_unique=True)),
                total_size,
            )
        )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        for rows in arrays.slice_by_text_bytes(texts, BATCH_BYTES):
            shingle_sets = superminhash.build_shingle_sets(
                texts[rows], self.shingle_words
            )
            yield from map(shingle_sets.row, range(rows.stop - rows.start))


def near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key``.

    Text is split on ASCII whitespace, with A to Z lower-cased. Each document becomes a set of shingles of
    ``shingle_words`` words, or a single shingle if it has fewer words. Documents are linked if the Jaccard
    similarity of their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and the document with that id is marked ``kept``.

    Null and blank texts have no shingles, are never linked and are always kept. Returns one row per input row.
    Null ids sort last, only one text is kept per component even if several share an id, and exact duplicate rows
    get the same result. Empty input gives empty output, and other columns are ignored. ``block_shingles``
    controls how the work is partitioned and does not affect the result.
    """
    configure_arrow_batch_size(docs.sparkSession)
    similarity = _SimilarityCriterion(
        Fraction(str(threshold)).limit_denominator(10**6), shingle_words
    )
    sketches = staged(_compute_sketches(docs, similarity), "sketches")
    nodes = staged(_deduplicate_shingle_sets(sketches), "sets")
    members = staged(_find_bucket_collisions(nodes), "buckets")
    candidates = staged(_get_candidate_texts(docs, nodes, members, similarity), "texts")
    texts = candidates.select("node", "text")

    centre_links = staged(
        _verify_pairs(_pair_with_bucket_centres(members), texts, similarity), "links"
    )
    tiles = _build_unresolved_tiles(members, candidates, centre_links, block_shingles)
    links = centre_links.union(_tile_links(tiles, texts, similarity))
    representatives = staged(
        with_component_representatives(
            nodes.select("node", "digest", "first"), links
        ).select("digest", "leader"),
        "groups",
    )
    release_staged(nodes, members, candidates, centre_links)

    clustered = skew_join(
        sketches.select("doc_id", "row_key", "n_shingles", "digest"),
        representatives,
        "digest",
        "left",
    )
    is_empty = F.col("n_shingles") == 0
    return clustered.select(
        "doc_id",
        "n_shingles",
        F.when(is_empty, F.col("doc_id"))
        .otherwise(F.col("leader.doc_id"))
        .alias("component_id"),
        (is_empty | (F.col("row_key") == F.col("leader.row_key"))).alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document per ``near_duplicates`` component, preserving all columns. Also drops exact duplicates."""
    result_counts = (
        near_duplicates(docs, threshold, shingle_words)
        .groupBy("row_key", "kept")
        .count()
    )
    duplicate_keys = staged(
        result_counts.filter(~F.col("kept") | (F.col("count") > 1)), "duplicates"
    )
    deduplicated = semi_join_keys(docs, duplicate_keys.filter("kept")).dropDuplicates(
        ["doc_id", "text"]
    )
    return anti_join_keys(docs, duplicate_keys).union(deduplicated)


def _compute_sketches(docs: DataFrame, similarity: _SimilarityCriterion) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
            shingle_sets = superminhash.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "n_shingles": shingle_sets.sizes(),
                    "digest": arrays.to_binary_column(
                        arrays.matrix_to_ragged(
                            superminhash.compute_set_digests(shingle_sets)
                        )
                    ),
                    "bands": similarity.bands(shingle_sets),
                }
            )

    texts = docs.select("doc_id", row_key(), "text")
    schema_fields = "row_key string, n_shingles long, digest binary, bands array<long>"
    return texts.mapInArrow(
        sketch_batches, f"doc_id {texts.dtypes[0][1]}, {schema_fields}"
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a ``node`` id and its ``first`` document by id."""
    first_doc = F.min(
        F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    ).alias("first")
    nodes = (
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(first_doc, F.any_value("bands").alias("bands"))
    )
    return nodes.withColumn("node", F.monotonically_increasing_id())


def _find_bucket_collisions(nodes: DataFrame) -> DataFrame:
    """Return a row per ``node`` and ``bucket`` for buckets with multiple members, with the bucket size as ``count``."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    return skew_join(
        members, members.groupBy("bucket").count().filter(F.col("count") > 1), "bucket"
    )


def _get_candidate_texts(
    docs: DataFrame,
    nodes: DataFrame,
    members: DataFrame,
    similarity: _SimilarityCriterion,
) -> DataFrame:
    """Return one ``text`` per ``node`` that shares a bucket, with its shingle count, band keys and parity bitmap."""

    def add_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.split_batches_by_bytes(batches, BATCH_BYTES):
            shingle_sets = superminhash.build_shingle_sets(
                batch["text"], similarity.shingle_words
            )
            parity = arrays.to_binary_column(
                arrays.matrix_to_ragged(
                    superminhash.build_parity_bitmaps(shingle_sets, PARITY_BITS)
                )
            )
            columns = [
                *batch.columns,
                shingle_sets.sizes(),
                similarity.bands(shingle_sets),
                parity,
            ]
            yield pa.record_batch(
                columns, names=["node", "text", "n_shingles", "bands", "parity"]
            )

    candidates = nodes.join(members.select("node").distinct(), "node").select(
        "node", "first.row_key"
    )
    texts = docs.select(row_key(), "text").join(
        broadcast_if_small(staged(candidates, "candidates")), "row_key"
    )
    texts = texts.groupBy("node").agg(F.any_value("text").alias("text"))
    return texts.mapInArrow(
        add_features,
        "node long, text string, n_shingles long, bands array<long>, parity binary",
    )


def _pair_with_bucket_centres(members: DataFrame) -> DataFrame:
    """Pair each ``node`` with the most frequent ``centre`` among its buckets, excluding itself.

    A bucket's centre is the member with the most collisions across all bands. This is typically the original
    document of a near-duplicate cluster, or the copy most similar to it.
    """
    collisions = members.groupBy("node").agg(F.sum("count").alias("meetings"))
    centres = (
        members.join(collisions, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("meetings", "node")).alias("centre"))
    )
    pairs = skew_join(members.drop("count"), centres, "bucket").filter(
        F.col("node") != F.col("centre.node")
    )
    most_frequent_centre = F.max(F.struct("count", "centre"))["centre"]["node"].alias(
        "centre"
    )
    return (
        pairs.groupBy("node", "centre")
        .count()
        .groupBy("node")
        .agg(most_frequent_centre)
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: _SimilarityCriterion
) -> DataFrame:
    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = map(
                similarity.links,
                similarity.sets(batch["text"]),
                similarity.sets(batch["centre_text"]),
            )
            yield batch.select(["centre", "node"]).filter(
                pa.array(is_match, pa.bool_())
            )

    text_pairs = skew_join(
        pairs.join(texts, "node"), texts.toDF("centre", "centre_text"), "centre"
    )
    return text_pairs.mapInArrow(verify_batches, "centre long, node long")


def _build_unresolved_tiles(
    members: DataFrame, nodes: DataFrame, links: DataFrame, block_shingles: int
) -> DataFrame:
    """Split buckets that contain multiple components into tiles covering every cross-component pair.

    A bucket's largest component gets dedicated blocks if it fills at least one. These are never paired together.
    """
    weight = F.greatest(F.col("n_shingles") / block_shingles, F.lit(0.001)).alias(
        "weight"
    )
    labelled = with_component_labels(nodes.select("node", weight), links)
    members = staged(members.drop("count").join(labelled, "node"), "buckets")

    components = members.groupBy("bucket", "label").agg(
        F.sum(F.col("weight").cast("decimal(20,3)")).alias("weight")
    )
    largest = F.max(F.struct("weight", "label")).alias("main")
    buckets = (
        components.groupBy("bucket")
        .agg(largest, F.sum("weight").alias("total"))
        .filter("total > main.weight")
    )
    buckets = buckets.select(
        "bucket",
        F.col("main.label").alias("main_label"),
        F.floor("main.weight").cast("long").alias("main_blocks"),
        F.ceil(F.col("total") - F.col("main.weight"))
        .cast("long")
        .alias("mixed_blocks"),
    )

    main_blocks = F.col("main_blocks")
    mixed_blocks = F.col("mixed_blocks")
    node_hash = F.xxhash64("node")
    in_main_block = (F.col("label") == F.col("main_label")) & (main_blocks > 0)
    block = F.when(
        in_main_block, mixed_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, mixed_blocks))
    blocked = skew_join(members, buckets, "bucket").withColumn("block", block)
    blocked = blocked.join(
        nodes.select("node", "n_shingles", "bands", "parity"), "node"
    )
    tiles = replicate_to_tiles(
        blocked,
        F.when(in_main_block, mixed_blocks).otherwise(mixed_blocks + main_blocks),
    )
    return tiles.select(
        *TILE_KEYS, "block", "node", "label", "n_shingles", "bands", "parity"
    )


def _tile_links(
    tiles: DataFrame, texts: DataFrame, similarity: _SimilarityCriterion
) -> DataFrame:
    """Find links between component labels, joining in texts only for rows with a candidate match in their tile."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for row, candidate_rows in _iter_candidate_matches(tile, similarity):
            is_candidate[row] = is_candidate[candidate_rows] = True
        return tile.filter(is_candidate)

    def find_links(tile: pa.Table) -> pa.Table:
        shingle_sets = list(similarity.sets(tile["text"].combine_chunks()))
        labels = tile["label"].to_numpy().copy()
        links = []
        for row, candidate_rows in _iter_candidate_matches(tile, similarity):
            while (
                candidate_rows := candidate_rows[labels[candidate_rows] != labels[row]]
            ).size:
                candidate = candidate_rows[0]
                candidate_rows = candidate_rows[1:]
                if similarity.links(shingle_sets[row], shingle_sets[candidate]):
                    links.append((labels[row], labels[candidate]))
                    labels[labels == labels[candidate]] = labels[row]
        return pa.table(
            list(np.array(links, np.int64).reshape(-1, 2).T), names=["source", "target"]
        )

    candidates = tiles.groupBy(TILE_KEYS).applyInArrow(filter_candidates, tiles.schema)
    return (
        candidates.join(texts, "node")
        .groupBy(TILE_KEYS)
        .applyInArrow(find_links, "source long, target long")
    )


def _iter_candidate_matches(
    tile: pa.Table, similarity: _SimilarityCriterion
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield row indices with their cross-component candidates that pass the size and parity filters, nearest first.

    A pair that shares multiple bands is only considered in the bucket of the first shared band.
    """
    left, right, same_block = split_tile_blocks(tile)
    labels = tile["label"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    parity = (
        arrays.from_binary_column(tile["parity"].combine_chunks())
        .values.view(np.uint64)
        .reshape(len(tile), -1)
    )
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    earlier_bands = bands[:, : np.argmax(bands[0] == tile["bucket"][0].as_py())]
    for row in left:
        candidates = right[right > row] if same_block else right
        passes_size_filter = similarity.allows(
            np.abs(sizes[candidates] - sizes[row]), sizes[candidates] + sizes[row]
        )
        candidates = candidates[
            passes_size_filter & (labels[candidates] != labels[row])
        ]
        if not candidates.size:
            continue
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[row]).any(axis=1)
        ]
        hamming_distances = np.bitwise_count(parity[candidates] ^ parity[row]).sum(
            axis=1, dtype=np.int64
        )
        may_match = similarity.allows(hamming_distances, sizes[candidates] + sizes[row])
        if may_match.any():
            yield row, candidates[may_match][
                np.argsort(hamming_distances[may_match], kind="stable")
            ]
