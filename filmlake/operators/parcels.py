"""Lossless packing of IDs and doubles into compressed messages, for jobs that shuffle many narrow rows.

Spark shuffles, sorts and caches one row per message, which takes far less space than the individual rows.
"""

import itertools
import struct
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

MESSAGE_SCHEMA = "kind int, address int, content binary"

_ARROW_SCHEMA = pa.schema(
    {"kind": pa.int32(), "address": pa.int32(), "content": pa.binary()}
)
_HEADER_FORMAT = "<IHH"


class MessageGroup(NamedTuple):
    """Decoded rows for one kind and address. ``ids`` is indexed by column, and ``values`` by row."""

    kind: int
    address: int
    ids: np.ndarray
    values: np.ndarray


def pack_messages(
    kind: int, addresses: np.ndarray, ids: Sequence[np.ndarray], *values: np.ndarray
) -> pa.RecordBatch:
    """Pack ID columns and columns or matrices of doubles into one ``MESSAGE_SCHEMA`` row per address."""
    order = np.argsort(addresses, kind="stable")
    unique_addresses, offsets = np.unique(addresses[order], return_index=True)
    words = np.column_stack([*ids, *(doubles.view(np.int64) for doubles in values)])
    words = np.ascontiguousarray(words, "<i8").take(order, axis=0)
    payloads = [
        _pack(words[start:stop], len(ids))
        for start, stop in itertools.pairwise([*offsets, len(words)])
    ]
    return pa.record_batch(
        [[kind] * len(payloads), unique_addresses, payloads], schema=_ARROW_SCHEMA
    )


def unpack_messages(batches: Iterable[pa.RecordBatch]) -> Iterator[MessageGroup]:
    """Decode messages into one group per kind and address. The input must be sorted by those columns."""
    rows = (
        zip(batch["kind"].to_pylist(), batch["address"].to_pylist(), batch["content"])
        for batch in batches
    )
    for key, group in itertools.groupby(
        itertools.chain.from_iterable(rows), key=lambda row: row[:2]
    ):
        yield MessageGroup(*key, *_unpack(payload.as_py() for *_, payload in group))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[list[np.ndarray]]:
    """Combine batches into NumPy columns of about ``target_rows`` rows to avoid producing small messages."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= target_rows:
            yield _columns(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield _columns(buffer)


def _columns(batches: list[pa.RecordBatch]) -> list[np.ndarray]:
    return [column.to_numpy() for column in pa.Table.from_batches(batches).columns]


def _pack(words: np.ndarray, id_column_count: int) -> bytes:
    # Group bytes by significance, then by column: the high bytes of IDs and doubles vary little and compress well.
    byte_planes = words.T.ravel().view(np.uint8).reshape(-1, 8).T.ravel()
    return struct.pack(_HEADER_FORMAT, *words.shape, id_column_count) + pa.compress(
        byte_planes, "zstd", asbytes=True
    )


def _unpack(payloads: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    ids = bytearray()
    values = bytearray()
    total_rows = 0
    for payload in payloads:
        row_count, width, id_column_count = struct.unpack_from(_HEADER_FORMAT, payload)
        byte_planes = np.frombuffer(
            pa.decompress(
                payload[struct.calcsize(_HEADER_FORMAT) :],
                8 * width * row_count,
                "zstd",
            ),
            np.uint8,
        )
        words = (
            np.stack(byte_planes.reshape(8, -1), axis=1)
            .view("<i8")
            .reshape(width, row_count)
            .T
        )
        ids += words[:, :id_column_count].ravel().data
        values += words[:, id_column_count:].ravel().data
        total_rows += row_count
    return np.frombuffer(ids, "<i8").reshape(total_rows, -1).T, np.frombuffer(
        values, "<f8"
    ).reshape(total_rows, -1)
