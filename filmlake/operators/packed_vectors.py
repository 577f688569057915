"""Compact, lossless binary encoding of sparse vectors, for jobs that shuffle each vector many times."""

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from filmlake.operators.vectors import SparseRows

MAX_DECIMAL_PLACES = 9
# Sentinel scale for values stored as raw float64 bits.
RAW_BITS = 0


def pack(vectors: pa.Array) -> pa.Array:
    """Serialize each vector to bytes. All doubles round-trip exactly; those with few decimal places compress best."""

    def encode_rows(entries: SparseRows) -> Iterator[bytes]:
        for start, stop in itertools.pairwise(
            np.searchsorted(entries.rows, np.arange(entries.count + 1))
        ):
            scale, step, integers = _encode_as_integers(entries.values[start:stop])
            words = np.concatenate(
                [[scale, step], np.diff(entries.slots[start:stop], prepend=0), integers]
            )
            # Group bytes by significance so that small integers produce long, compressible runs of zeros.
            yield zlib.compress(
                words.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes()
            )

    return pa.array(encode_rows(SparseRows.of(vectors)), pa.binary())


def unpack(payloads: pa.Array | pa.ChunkedArray) -> SparseRows:
    """Deserialize one or more vectors encoded by ``pack``."""
    slots, values = [], []
    for payload in payloads.to_pylist():
        words = (
            np.frombuffer(zlib.decompress(payload), np.uint8)
            .reshape(8, -1)
            .T.ravel()
            .view("<i8")
        )
        scale = words[0]
        step = words[1]
        values_offset = len(words) // 2 + 1
        slots.append(words[2:values_offset].cumsum())
        values.append(
            words[values_offset:].view("<f8")
            if scale == RAW_BITS
            else words[values_offset:] * step / scale
        )
    row_idx = np.repeat(np.arange(len(slots)), [len(row_slots) for row_slots in slots])
    return SparseRows(
        len(slots), row_idx, np.concatenate(slots), np.concatenate(values)
    )


def _encode_as_integers(values: np.ndarray) -> tuple[int, int, np.ndarray]:
    """Return ``(scale, step, integers)`` where ``integers * step / scale == values``, falling back to raw bits."""
    scale = 10**MAX_DECIMAL_PLACES
    if (np.abs(values) < 2**53 / scale).all():
        integers = np.rint(values * scale).astype(np.int64)
        if (integers / scale == values).all():
            step = max(np.gcd.reduce(integers), 1)
            return scale, step, integers // step
    return RAW_BITS, 1, values.view(np.int64)
