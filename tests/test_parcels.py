"""Tests for packing rows of IDs and doubles into messages and coalescing Arrow batches."""

import numpy as np
import pyarrow as pa

from filmlake.operators.parcels import unpack_messages, pack_messages, coalesce_batches


def test_pack_unpack_round_trip_is_bit_exact_and_grouped_by_address():
    ids = np.array([-(2**63), 2**63 - 1, 0, 7])
    addresses = np.array([5, 2, 5, 2])
    values = np.array([[0.1, -0.0], [np.nan, np.inf], [5e-324, 1e308], [1 / 3, -2.5]])
    packed = [
        pack_messages(1, addresses[chunk], [ids[chunk]], values[chunk])
        for chunk in (slice(0, 3), slice(3, 3), slice(3, 4))
    ]
    unpacked = list(
        unpack_messages(pa.Table.from_batches(packed).sort_by("address").to_batches(1))
    )
    assert [message[:2] for message in unpacked] == [(1, 2), (1, 5)]
    for message in unpacked:
        assert message.ids.tolist() == [ids[addresses == message.address].tolist()]
        assert (
            message.values.tobytes() == values[addresses == message.address].tobytes()
        )


def test_coalesce_batches_emits_final_partial_batch():
    batches = pa.table({"id": range(7)}).to_batches(2)
    assert [ids.tolist() for (ids,) in coalesce_batches(batches, 4)] == [
        [0, 1, 2, 3],
        [4, 5, 6],
    ]
