"""Test that the Feistel shuffle is bijective, invertible, well mixed and independent of partitioning."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from filmlake.llm import queries
from filmlake.llm.sharding import FeistelPermutation, assign_shards, write_shards
from filmlake.session import SHUFFLE_PARTITIONS_KEY, settings
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import rows_of


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert sorted(positions) == list(indices) == list(permutation.backward(positions))


def test_permutation_supports_random_access_over_trillions_of_indices():
    permutation = FeistelPermutation(3 * 10**12)
    indices = np.array([0, 1, 3 * 10**12 - 1])
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ValueError):
        permutation.forward(np.array([3 * 10**12]))


def test_positions_are_uncorrelated_with_row_order_neighbours_and_other_seeds():
    indices = np.arange(50_000)
    positions = FeistelPermutation(50_000, 0).forward(indices)
    reseeded = FeistelPermutation(50_000, 1).forward(indices)
    assert all(
        abs(np.corrcoef(positions, other)[0, 1]) < 0.02
        for other in (indices, np.roll(positions, 1), reseeded)
    )


def test_shard_assignment_follows_permutation_regardless_of_partitioning(spark):
    ids = [None, None, 5, 5, 5, *range(995)]
    texts = ["a", None, "b", "b", "c", *["hot"] * 995]
    docs = with_conflicting_columns(documents(spark, texts, ids))
    columns = ["slot", "shard", "row_number", "doc_id", "text", "rank"]
    rows = rows_of(assign_shards(docs, 7, seed=4).select(columns))
    assert [row[:2] for row in rows] == [
        divmod(position, 7) for position in range(1_000)
    ]
    assert [row[2] for row in rows] == list(
        FeistelPermutation(1_000, 4).backward(np.arange(1_000))
    )
    assert Counter(row[3:] for row in rows) == Counter(
        zip(ids, texts, ["extra"] * 1_000)
    )
    with settings(spark, {SHUFFLE_PARTITIONS_KEY: "3"}):
        assert (
            rows_of(assign_shards(docs.repartition(5), 7, seed=4).select(columns))
            == rows
        )


def test_assign_shards_accepts_empty_input_and_rejects_zero_shards(spark):
    assert rows_of(assign_shards(documents(spark, []), 24)) == []
    with pytest.raises(ValueError):
        assign_shards(documents(spark, []), 0)


def test_write_shards_partitions_and_orders_rows_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(documents(spark, ["text"] * 50), 2),
        f"{tmp_path}/shards",
        slots_per_part=10,
    )
    (part_file,) = (tmp_path / "shards" / "shard=1" / "part=2").glob("*.parquet")
    assert pq.ParquetFile(part_file).read()["slot"].to_pylist() == [20, 21, 22, 23, 24]


def test_query_reports_size_and_checksum_of_full_text(spark, tmp_path):
    texts = [*EDGE_CASE_TEXTS * 4, "é" * 2_000_000]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = rows_of(queries.document_shards(spark, str(tmp_path)))
    encoded = [(text or "").encode() for text in texts]
    assert [row[1:4] for row in rows] == [
        (len(data) + 8, zlib.crc32(data), "rows") for data in encoded
    ]
    assert sorted(24 * slot + shard for *_, shard, slot, _ in rows) == list(
        range(len(texts))
    )
    assert {row[6] for row in rows} == {None}
