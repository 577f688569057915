"""Test the shuffle volume of nearest-neighbour search."""

import numpy as np
import pyarrow as pa

from filmlake.operators import neighbours
from filmlake.operators.packed_vectors import pack, unpack
from filmlake.operators.relational import create_literal_df
from filmlake.operators.vectors import SparseRows
from filmlake.workspace import staged
from tests.scaling.traffic import track_shuffle_metrics


def test_vector_packing_is_lossless():
    values = [
        [0.05475, -0.2, 3.0],
        [1 / 3, np.pi],
        [],
        [1e300, 5e-324],
        [0.0],
        [8_999_999.123456789, 0.1],
    ]
    vectors = pa.array(
        [
            [{"slot": 7**14 * i, "value": value} for i, value in enumerate(row)]
            for row in values
        ]
    )
    assert all(map(np.array_equal, unpack(pack(vectors)), SparseRows.of(vectors)))


def test_shuffle_bytes_per_tree_are_below_float64_vector_size(spark, monkeypatch):
    matrix = np.random.default_rng(0).random((300, 128)).round(4)
    rows = [
        (vector_id, list(enumerate(values)))
        for vector_id, values in enumerate(matrix.tolist())
    ]
    vectors = staged(
        create_literal_df(
            spark, rows, "id bigint, vector array<struct<slot: bigint, value: double>>"
        )
    )
    shuffle_metrics = track_shuffle_metrics(monkeypatch, neighbours, "staged")
    assert neighbours.find_nearest_neighbours(vectors, 10).count() == 3_000
    assert 0 < shuffle_metrics["bytes"] < 0.7 * neighbours.INITIAL_TREES * matrix.nbytes
