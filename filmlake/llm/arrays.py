"""NumPy views of Arrow batches for vectorised text splitting and hashing."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

ASCII_LOWER = bytes.maketrans(
    string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
)


class RaggedArray(NamedTuple):
    """Variable-length lists in one flat array: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        non_empty = self.sizes() > 0
        totals = np.zeros(len(non_empty), dtype or self.values.dtype)
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def positions_within_lists(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position in its list: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def slice_by_text_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text each. An oversized text gets its own slice.

    Each row counts as at least 256 bytes, which also bounds the number of rows per slice.
    """
    offsets = sizes_to_offsets(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), 256)
    )
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying ``slice_by_text_bytes`` to its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_text_bytes(batch["text"], max_bytes)
    )


def encode_texts(texts: pa.Array, table: bytes | None = None) -> RaggedArray:
    """Encode each text as UTF-8 with a trailing space, then apply the optional translation table.

    Nulls are treated as empty strings.
    """
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, offsets = from_binary_column(terminated)
    return RaggedArray(translate_bytes(data, table) if table else data, offsets)


def from_binary_column(column: pa.Array) -> RaggedArray:
    """Convert a binary column without nulls to a ragged array of bytes."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_column(ragged: RaggedArray) -> pa.Array:
    """Build a binary column from the raw bytes of each list."""
    offsets = (ragged.offsets * ragged.values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(ragged.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_ragged(matrix: np.ndarray) -> RaggedArray:
    return RaggedArray(matrix.reshape(-1), np.arange(len(matrix) + 1) * matrix.shape[1])


def to_list_column(ragged: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(ragged.offsets, pa.int32()), ragged.values)


def translate_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def ascii_char_mask(data: np.ndarray, characters: str) -> np.ndarray:
    """Return a boolean mask of the bytes that match any of the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode())] = True
    return translate_bytes(data, table.tobytes()).view(bool)


def find_word_spans(
    data: np.ndarray, split_after: np.ndarray | bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace, in bytes from ``encode_texts``.

    Where ``split_after[i]`` is set, there is also a word boundary after byte ``i``.
    """
    is_space = ascii_char_mask(data, string.whitespace)
    boundaries = np.flatnonzero(
        np.concatenate([[True], (is_space[1:] != is_space[:-1]) | split_after])
    )
    word_indices = np.flatnonzero(~is_space[boundaries])
    return boundaries[word_indices], boundaries[word_indices + 1]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span by mixing each eight-byte chunk with its offset."""
    lengths = ends - starts
    hashes = (
        mix(pack_leading_bytes(data, starts, lengths))
        + lengths.view(np.uint64) * GOLDEN_GAMMA
    )
    long_spans = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_spans] - 1) // 8
    spans = np.repeat(long_spans, tail_counts)
    offsets = 8 * (positions_within_lists(tail_counts) + 1)
    tails = pack_leading_bytes(
        data, starts[spans] + offsets, lengths[spans] - offsets
    ) + mix(offsets.view(np.uint64))
    hashes[long_spans] += RaggedArray(mix(tails), sizes_to_offsets(tail_counts)).sums()
    return mix(hashes)


def pack_leading_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to eight leading bytes of each non-empty span into one integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_windows = np.ndarray(len(data), "<u8", padded, strides=(1,))
    return sliding_windows[starts] << (64 - 8 * np.minimum(lengths, 8)).view(np.uint64)
