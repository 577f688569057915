"""Helpers for writing plain Parquet tables."""

from pyspark.sql import DataFrame


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the table at ``path``, including all existing partitions, and read it back."""
    df.write.option("partitionOverwriteMode", "static").partitionBy(
        list(partition_by)
    ).parquet(path, "overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str) -> None:
    """Overwrite only the partitions present in ``df``. They are swapped in on commit, so a failed job changes none."""
    df.write.option("partitionOverwriteMode", "dynamic").partitionBy(
        partition_by
    ).parquet(path, "overwrite")
