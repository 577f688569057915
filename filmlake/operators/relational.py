"""Reusable union, join and window helpers shared across jobs."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BROADCAST_THRESHOLD_BYTES = 32 << 20


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small, possibly empty, local relation, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_labels(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a ``label_col`` column that holds each DataFrame's label."""
    return union_all(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``position`` column.

    Spark pushes limits of up to 1,000 down into each input task, so a task shuffles at most
    ``limit`` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(F.col("position") <= limit)


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``left.join(right, on, how)`` for a skewed left side. Supports inner, left, semi and anti joins.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small. Otherwise it splits skewed
    partitions, but only if both sides come directly from a shuffle and nothing downstream needs the partitioning.
    That excludes the common case of joining rows to their own per-key aggregates. Adding the key hash to the
    join condition forces dedicated shuffles, so skew splitting always applies.
    """
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_right_{key}" for key in keys]
    conditions = [
        F.col(key) == F.col(right_key) for key, right_key in zip(keys, right_keys)
    ]
    if all(left.schema[key].dataType == right.schema[key].dataType for key in keys):
        conditions.append(F.hash(*keys) == F.hash(*right_keys))
    renamed_right = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed_right, reduce(operator.and_, conditions), how).drop(
        *right_keys
    )


def broadcast_if_small(
    df: DataFrame, max_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its estimated size is at most ``max_bytes``.

    This avoids shuffling the much larger side, which AQE would start doing before it knows
    both sizes. Above the threshold, the join shuffles as usual.
    """
    row_bytes = F.octet_length(F.to_json(F.struct("*"))) + 8 * (len(df.columns) + 1)
    return (
        F.broadcast(df)
        if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= max_bytes
        else df
    )


def replicate_to_tiles(
    df: DataFrame, item_col: str, hash_axis: str, replica_axis: str
) -> DataFrame:
    """Replicate one side of a many-to-many join across a grid, so each pair lands in exactly one tile.

    The ``hash_axis`` and ``replica_axis`` columns hold grid dimensions on input and tile coordinates on output.
    Each row is hashed to one index along ``hash_axis`` and replicated to every index along ``replica_axis``.
    """
    bucketed_df = df.withColumn(
        hash_axis, F.pmod(F.xxhash64(item_col), F.col(hash_axis))
    )
    return bucketed_df.withColumn(
        replica_axis, F.explode(F.sequence(F.lit(0), F.col(replica_axis) - 1))
    )
