"""Deterministic shuffling and sharding using a Feistel permutation of the global row numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.arrays import GOLDEN_GAMMA, mix
from filmlake.llm.numbering import rank_by_key_hash, flatten_row_struct

FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed, invertible permutation of ``range(size)`` that needs no lookup table.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range results are permuted
    again (cycle walking), which takes fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to their shuffled positions."""
        return self._walk(
            row_numbers, lambda values: self._network(values, self._keys())
        )

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to their row numbers."""
        return self._walk(
            positions, lambda values: self._network(values, self._keys()[::-1])
        )

    def _keys(self) -> np.ndarray:
        seed = mix(np.array([self.seed % 2**64], np.uint64))
        return mix(
            seed + np.arange(1, FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_GAMMA
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = max(((self.size - 1).bit_length() + 1) // 2, 1)
        mask = (1 << half_bits) - 1
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix(right + key) & mask)
        return (right << half_bits) | left

    def _walk(
        self, indices: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the numbers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while pending.size:
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, keys: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add or replace the ``row_number``, ``shard`` and ``slot`` columns.

    The row at shuffled position ``p`` goes to shard ``p % num_shards``, slot ``p // num_shards``, so shard row
    counts differ by at most one and slots are contiguous from 0. ``FeistelPermutation.backward`` recovers the
    row number in a slot. The same rows and seed give the same result on any cluster.

    Every row gets its own slot regardless of its text: null keys are treated as ordinary values, and rows with
    duplicate keys get consecutive row numbers. Empty input produces an empty result.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    permutation = FeistelPermutation(df.count(), seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    permuted_df = rank_by_key_hash(
        df, keys, F.lit(0), ranges_per_partition=8
    ).withColumn("place", permute("rank"))
    shard = (F.col("place") % num_shards).cast("int")
    slot = F.expr(f"place div {num_shards:d}")
    return flatten_row_struct(
        permuted_df, {"row_number": F.col("rank"), "shard": shard, "slot": slot}
    )


def write_shards(
    sharded_df: DataFrame, path: str, slots_per_part: int = 100_000
) -> None:
    """Write ``assign_shards`` output to new ``shard=S/part=P`` partitions, each a single file sorted by slot.

    Slot ``n`` is row ``n % slots_per_part`` of part ``n // slots_per_part``, so a loader can resume from any slot
    and multiple tasks can write one shard in parallel. Any existing ``part`` column is replaced.
    """
    partitioned_df = sharded_df.withColumn(
        "part", F.expr(f"slot div {slots_per_part:d}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)
