"""Physical table layout: range partitioning for lookups and bucketing for shuffle-free joins."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.session import get_shuffle_partitions
from filmlake.sources.parquet import overwrite_table

RANGE_COLUMN = "range_no"

# With this many sampled keys per range, each range is typically within 3% of its target size.
SAMPLES_PER_RANGE = 1_000
MIN_ROWS_PER_WRITER = 50_000


def estimate_range_boundaries(
    df: DataFrame, keys: Sequence[str], num_ranges: int, row_count: int
) -> list[tuple]:
    """Estimate the inclusive upper bound of every range except the last by sampling the string key columns."""
    sample = (
        df.select(*keys)
        .sample(min(1.0, SAMPLES_PER_RANGE * num_ranges / max(row_count, 1)), seed=0)
        .collect()
    )
    sample.sort(key=lambda row: [(value is not None, value or "") for value in row])
    return (
        [
            tuple(sample[(len(sample) - 1) * i // num_ranges])
            for i in range(1, num_ranges)
        ]
        if sample
        else []
    )


def range_number(keys: Sequence[str], boundaries: Sequence[tuple]) -> Column:
    """Return a row's 1-based range number. It depends only on the key, so equal keys share a range; nulls sort first."""
    range_expr = F.lit(1)
    for boundary in boundaries:
        upper_bound = F.struct(
            *[
                F.lit(value).cast("string").alias(key)
                for key, value in zip(keys, boundary)
            ]
        )
        range_expr += (F.struct(*keys) > upper_bound).cast("int")
    return range_expr


def write_range_partitioned(
    df: DataFrame, path: str, keys: Sequence[str], num_ranges: int
) -> None:
    """Overwrite a Parquet table, partitioned by key range with each file sorted by key.

    Each range is written by multiple tasks that each cover a narrow key interval, so lookups can skip most files.
    Salting spreads a hot key across several tasks. ``df`` is scanned repeatedly and should be materialised.
    """
    row_count = df.count()
    num_writers = max(
        num_ranges,
        min(
            get_shuffle_partitions(df.sparkSession),
            math.ceil(row_count / MIN_ROWS_PER_WRITER),
        ),
    )
    salted_df = df.withColumn("_salt", F.xxhash64(F.monotonically_increasing_id()))
    partitioned_df = salted_df.repartitionByRange(num_writers, *keys, "_salt").drop(
        "_salt"
    )
    partitioned_df = partitioned_df.withColumn(
        RANGE_COLUMN,
        range_number(keys, estimate_range_boundaries(df, keys, num_ranges, row_count)),
    )
    overwrite_table(
        partitioned_df.sortWithinPartitions(RANGE_COLUMN, *keys), path, RANGE_COLUMN
    )


def describe_ranges(df: DataFrame, keys: Sequence[str], num_ranges: int) -> DataFrame:
    """Return the row count and the min and max fully non-null key of each range, including empty ranges."""
    non_null_key = F.when(F.concat(*keys).isNotNull(), F.array(*keys))
    stats_df = df.groupBy(RANGE_COLUMN).agg(
        F.count("*").alias("row_count"),
        F.array_join(F.min(non_null_key), "/").alias("low_key"),
        F.array_join(F.max(non_null_key), "/").alias("high_key"),
    )
    ranges_df = df.sparkSession.range(1, num_ranges + 1, numPartitions=1)
    ranges_df = ranges_df.select(F.col("id").cast("int").alias(RANGE_COLUMN))
    summary_df = ranges_df.join(stats_df, RANGE_COLUMN, "left").fillna({"row_count": 0})
    return summary_df.withColumn("table_rows", df.agg(F.count("*")).scalar())


def write_bucketed_table(
    df: DataFrame, table: str, path: str, key: str, num_buckets: int
) -> None:
    """Overwrite a catalog table, bucketed by ``key``. Identically bucketed tables join on it without a shuffle.

    Rebalancing by bucket produces about one file per bucket while still letting Spark split a skewed bucket.
    """
    rebalanced_df = df.withColumn(
        "_bucket", F.pmod(F.hash(key), F.lit(num_buckets))
    ).hint("rebalance", "_bucket")
    rebalanced_df.drop("_bucket").write.bucketBy(num_buckets, key).sortBy(
        key
    ).saveAsTable(table, format="parquet", mode="overwrite", path=path)
