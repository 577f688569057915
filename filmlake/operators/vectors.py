"""Sparse vector utilities. Vectors are sorted (``slot``, ``value``) arrays in Spark and matrices within tasks."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.functions.parsing import column

# Maximum number of cells a task materializes at once when converting sparse rows to a dense matrix.
MAX_DENSE_CELLS = 4_000_000
AGGREGATION_GROUPS = 64

# Indexed matrix rows, as (unique row indices, row values).
MatrixRows = tuple[np.ndarray, np.ndarray]
MATRIX_SCHEMA = "number long, values array<double>"


class SparseRows(NamedTuple):
    """A batch of ``count`` sparse vectors in coordinate (COO) format, sorted by row."""

    count: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    @staticmethod
    def of(vectors: pa.Array | pa.ChunkedArray) -> "SparseRows":
        if isinstance(vectors, pa.ChunkedArray):
            vectors = vectors.combine_chunks()
        slots, values = (field.to_numpy() for field in vectors.flatten().flatten())
        return SparseRows(
            len(vectors), pc.list_parent_indices(vectors).to_numpy(), slots, values
        )

    def dense_parts(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the populated slots in blocks, each with a dense matrix of all rows' values for those slots."""
        slots, col_indices = np.unique(self.slots, return_inverse=True)
        block_size = max(MAX_DENSE_CELLS // self.count, 1)
        for start in range(0, len(slots), block_size):
            block_slots = slots[start : start + block_size]
            mask = (col_indices >= start) & (col_indices < start + block_size)
            matrix = np.zeros((self.count, len(block_slots)))
            matrix[self.rows[mask], col_indices[mask] - start] = self.values[mask]
            yield block_slots, matrix

    def products(
        self, left: np.ndarray | slice, right: np.ndarray | slice
    ) -> np.ndarray:
        """Compute pairwise dot products between the rows selected by ``left`` and ``right``."""
        return sum(matrix[left] @ matrix[right].T for _, matrix in self.dense_parts())


def collect_sparse_vector(slot: Column | str, value: Column | str) -> Column:
    """Aggregate a group's non-zero values into a ``vector`` column. Slots must be unique within the group."""
    entry = F.struct(
        column(slot).cast("long").alias("slot"),
        column(value).cast("double").alias("value"),
    )
    return F.sort_array(F.collect_list(F.when(column(value) != 0, entry))).alias(
        "vector"
    )


def to_ml_vector(vector: Column, size: int) -> Column:
    """Convert to an MLlib sparse vector via JSON, the only conversion that needs no Python worker."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": vector["slot"],
        "values": vector["value"],
    }
    vector_json = F.to_json(
        F.struct(
            F.struct(*(field.alias(name) for name, field in fields.items())).alias(
                "vector"
            )
        )
    )
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def build_kmeans(
    num_clusters: int, iterations: int, seed: int = 0, **options: str
) -> KMeans:
    """Build a seeded KMeans with the row solver, as the block solver fails with fewer vectors than clusters."""
    return KMeans(
        k=num_clusters, maxIter=iterations, seed=seed, solver="row", **options
    )


def sum_rows_by_index(indices: np.ndarray, values: np.ndarray) -> MatrixRows:
    """Sum the matrix rows that share a row index."""
    sort_order = np.argsort(indices, kind="stable")
    unique_indices, offsets = np.unique(indices[sort_order], return_index=True)
    return unique_indices, np.add.reduceat(values[sort_order], offsets)


def aggregate_matrix(
    df: DataFrame, compute_partial: Callable[[pa.RecordBatch], MatrixRows]
) -> MatrixRows:
    """Sum per-batch partials into a bounded-size matrix, such as model statistics. ``df`` must not be empty.

    Each task pre-aggregates its own batches, then groups of matrix rows are merged in parallel.
    """
    partials = df.mapInArrow(
        lambda batches: sum_partition_matrices(map(compute_partial, batches)),
        MATRIX_SCHEMA,
    )
    return matrix_rows(merge_partial_matrices(partials).toArrow().sort_by("number"))


def merge_partial_matrices(partials: DataFrame) -> DataFrame:
    """Sum ``MATRIX_SCHEMA`` rows by row index without collecting the result to the driver."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return sum_partition_matrices(map(matrix_rows, batches))

    grouped = partials.withColumn(
        "group", F.col("number") % AGGREGATION_GROUPS
    ).groupBy("group")
    return grouped.applyInArrow(sum_batches, MATRIX_SCHEMA)


def sum_partition_matrices(partials: Iterable[MatrixRows]) -> Iterator[pa.RecordBatch]:
    """Yield the sum of a task's partial matrices as one ``MATRIX_SCHEMA`` batch, or nothing for empty input."""
    acc = None
    for partial in partials:
        acc = sum_rows_by_index(
            *(partial if acc is None else map(np.concatenate, zip(acc, partial)))
        )
    if acc is not None:
        indices, matrix = acc
        values = pa.FixedSizeListArray.from_arrays(
            matrix.ravel(), matrix.shape[1]
        ).cast(pa.list_(pa.float64()))
        yield pa.record_batch({"number": indices, "values": values})


def matrix_rows(part: pa.RecordBatch | pa.Table) -> MatrixRows:
    """Convert a non-empty ``MATRIX_SCHEMA`` batch or table to NumPy arrays of row indices and values."""
    return part["number"].to_numpy(), pc.list_flatten(
        part["values"]
    ).to_numpy().reshape(len(part), -1)
