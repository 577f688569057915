"""Distributed global row numbering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.operators.relational import create_literal_df
from filmlake.workspace import staged

# monotonically_increasing_id() stores the row number in this many low bits, and the partition ID above them.
ROW_BITS = 33


def numbered(
    df: DataFrame, index_col: str, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based row number in ``index_col``, ordered by ``order_by``, and the row count.

    An unpartitioned window would sort all rows in a single task. Instead, range partitions are sorted in
    parallel and only their row counts, one per shuffle partition, are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = staged(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id()), "numbered"
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright(index_col, ROW_BITS))
    offsets, row_count = [], 0
    for partition_id, partition_size in sorted(
        sorted_df.groupBy("_range").count().collect()
    ):
        offsets.append((partition_id, row_count - (partition_id << ROW_BITS)))
        row_count += partition_size
    joined_df = sorted_df.join(
        F.broadcast(
            create_literal_df(df.sparkSession, offsets, "_range long, _shift long")
        ),
        "_range",
    )
    return (
        joined_df.withColumn(index_col, F.col(index_col) + F.col("_shift")).drop(
            "_range", "_shift"
        ),
        row_count,
    )
