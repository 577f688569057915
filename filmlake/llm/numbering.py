"""Contiguous row numbering without shuffling an entire group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, VariantType

from filmlake.session import get_shuffle_partitions


def rank_by_key_hash(
    df: DataFrame, keys: Sequence[str], group_col: Column, ranges_per_partition: int
) -> DataFrame:
    """Return each row as a ``row`` struct with its non-null ``group`` and contiguous, zero-based ``rank`` in it.

    Rows are ordered by key hash with ties broken by column values, so ranks are independent of input order and
    partitioning. The hash space is split into ranges that are ranked in parallel, each offset by the cumulative
    row count of the preceding ranges. More ranges distribute a single group more evenly; with many groups, a few
    are enough. The input is scanned twice, with the first scan reading only the keys and group.
    """
    range_bits = (
        ranges_per_partition * get_shuffle_partitions(df.sparkSession)
    ).bit_length()
    hashed_df = df.select(
        F.struct("*").alias("row"),
        group_col.alias("group"),
        F.xxhash64(*keys).alias("hash"),
    )
    hashed_df = hashed_df.withColumn(
        "range", F.shiftrightunsigned("hash", 64 - range_bits)
    )

    range_offset = F.sum("count").over(
        Window.partitionBy("group").orderBy("range")
    ) - F.col("count")
    offsets_df = (
        hashed_df.groupBy("group", "range")
        .count()
        .select("group", "range", range_offset.alias("earlier"))
    )

    atomic_fields = [
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    tiebreakers = [
        F.col("row")[field.name]
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]
    range_row_number = F.row_number().over(
        Window.partitionBy("group", "range").orderBy("hash", *tiebreakers)
    )
    rank = F.col("earlier") + range_row_number - 1
    return hashed_df.join(offsets_df.hint("shuffle_hash"), ["group", "range"]).select(
        "row", "group", rank.alias("rank")
    )


def flatten_row_struct(df: DataFrame, extra_columns: dict[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing any fields with the same name."""
    retained_names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    fields = [F.col("row")[name].alias(name) for name in retained_names]
    return df.select(
        *fields, *(column.alias(name) for name, column in extra_columns.items())
    )
