"""Batch computation of shingle sets and their SuperMinHash signatures (Ertl, 2017)."""

import numpy as np
import pyarrow as pa

from filmlake.llm import arrays
from filmlake.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix

UNSET = np.iinfo(np.uint64).max
LOW_32_BITS_MASK = 2**32 - 1


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` produces a single shingle.
    """
    data, text_offsets = arrays.encode_texts(texts, arrays.ASCII_LOWER)
    starts, ends = arrays.find_word_spans(data)
    word_hashes = RaggedArray(
        arrays.hash_spans(data, starts, ends), np.searchsorted(starts, text_offsets)
    )

    # Zero-pad each text so that short texts still produce one full shingle.
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], shingle_words), 0
    )
    num_windows = len(padded) - shingle_words + 1
    shingles = padded[:num_windows]
    for shift in range(1, shingle_words):
        shingles = (shingles ^ (shingles >> 29)) * GOLDEN_GAMMA + padded[
            shift : shift + num_windows
        ]
    shingles = mix(shingles)

    counts = np.maximum(
        word_hashes.sizes() - shingle_words + 1, word_hashes.sizes() > 0
    )
    text_starts = word_hashes.offsets[:-1] + shingle_words * np.arange(len(counts))
    sorted_shingles = np.concatenate(
        [
            np.sort(shingles[start : start + count])
            for start, count in zip(text_starts, counts)
        ]
    )
    offsets = arrays.sizes_to_offsets(counts)
    is_first_occurrence = sorted_shingles != np.roll(sorted_shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return RaggedArray(
        sorted_shingles[is_first_occurrence],
        arrays.sizes_to_offsets(is_first_occurrence)[offsets],
    )


def compute_signatures(sets: RaggedArray, num_hashes: int) -> np.ndarray:
    """Compute one signature row of ``num_hashes`` values per set.

    The probability that two signatures match in a column equals the Jaccard similarity of their sets.

    Each element generates its own permutation of the columns, one Fisher-Yates step at a time. Its hash for
    the column at rank ``j`` is ``j`` plus a random fraction, and each column keeps the minimum. An element
    uses each rank only once, which correlates the columns negatively and gives lower variance than MinHash.
    Later ranks always produce larger values, so a set terminates early once all its columns are filled.
    """
    signatures = np.full((len(sets.offsets) - 1, num_hashes), UNSET, np.uint64)
    rng_states = sets.values
    set_indices = sets.owners()
    permutations = None
    for rank in range(num_hashes):
        rng_states = rng_states + GOLDEN_GAMMA
        random_bits = mix(rng_states)
        swap_indices = rank + (
            ((random_bits & LOW_32_BITS_MASK) * (num_hashes - rank)) >> 32
        ).view(np.int64)
        if permutations is None:
            column = swap_indices
        else:
            column = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        np.minimum.at(
            signatures.reshape(-1),
            set_indices * num_hashes + column,
            (random_bits >> 32) | (rank << 32),
        )

        is_active = (signatures == UNSET).any(axis=1)[set_indices]
        rng_states = rng_states[is_active]
        set_indices = set_indices[is_active]
        if not set_indices.size:
            break
        if permutations is None:
            # Allocate permutations lazily: large sets finish at rank 0 and never need them materialized.
            row_offsets = np.arange(len(set_indices)) * num_hashes
            permutations = np.tile(
                np.arange(num_hashes, dtype=np.min_scalar_type(num_hashes - 1)),
                len(set_indices),
            )
            permutations[row_offsets + swap_indices[is_active]] = 0
        else:
            row_offsets = row_offsets[is_active]
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band to a key. Keys are salted so that all bands can share one key space."""
    salts = mix(np.arange(1, signatures.shape[1] + 1, dtype=np.uint64))
    return (
        mix(signatures + salts)
        .reshape(len(signatures), num_bands, -1)
        .sum(axis=2)
        .view(np.int64)
    )


def compute_set_digests(sets: RaggedArray) -> np.ndarray:
    """Compute an order-independent 128-bit digest of each set."""
    return np.stack(
        [sets.sums(), RaggedArray(mix(sets.values), sets.offsets).sums()], axis=1
    )


def build_parity_bitmaps(sets: RaggedArray, num_bits: int) -> np.ndarray:
    """Build a byte-packed bitmap for each set, in which every element toggles one bit.

    Shared elements cancel out, so the Hamming distance between two bitmaps is a lower bound on the size of the
    sets' symmetric difference.
    """
    flip_counts = np.zeros((len(sets.offsets) - 1, num_bits), np.uint8)
    np.add.at(
        flip_counts.reshape(-1),
        sets.owners() * num_bits + (sets.values % num_bits).view(np.int64),
        np.uint8(1),
    )
    return np.packbits(flip_counts & 1, axis=1)
