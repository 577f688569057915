"""Data profiling for raw tables: row previews, value counts and column statistics."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import total
from filmlake.functions.parsing import NULL_MARKER
from filmlake.operators.relational import union_with_labels, union_all


def filter_by_values(df: DataFrame, **filters: str | int) -> DataFrame:
    """Return the rows matching all given column values. The predicates are pushed down to Parquet scans."""
    for column, value in filters.items():
        df = df.filter(F.col(column) == value)
    return df


def take_ordered_rows(df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows sorted by all columns, left to right. Deterministic, unlike a plain limit."""
    return df.orderBy(*df.columns).limit(limit)


def preview(df: DataFrame, limit: int) -> DataFrame:
    """Format ``take_ordered_rows`` as numbered, tab-delimited lines, so different schemas fit in one report."""
    collected = take_ordered_rows(df, limit).agg(
        F.sort_array(F.collect_list(F.struct(*df.columns))).alias("leading")
    )
    fields = [
        F.coalesce(F.col("row")[name].cast("string"), F.lit("")) for name in df.columns
    ]
    return collected.select(F.posexplode("leading").alias("index", "row")).select(
        (F.col("index") + 1).alias("position"), F.concat_ws("\t", *fields).alias("line")
    )


def unpivot_to_cells(df: DataFrame) -> DataFrame:
    """Unpivot a small DataFrame of strings to one row per cell, with 1-based row ``position`` and ``column_no``."""
    indexed_rows = df.agg(F.collect_list(F.array("*")).alias("rows")).select(
        F.posexplode("rows").alias("row", "cells")
    )
    return indexed_rows.select(
        "row", F.posexplode("cells").alias("column", "value")
    ).select(
        (F.col("row") + 1).alias("position"),
        (F.col("column") + 1).alias("column_no"),
        F.lit(df.columns)[F.col("column")].alias("column_name"),
        "value",
    )


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Return each distinct ``value`` of a column, including null, with its ``row_count``."""
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    counts = {
        name: df.agg(F.count("*").alias("row_count")) for name, df in tables.items()
    }
    return union_with_labels("table_name", counts)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute each column's null count, null marker count, exact distinct count and maximum length.

    Each table is scanned once and unpivoted, and value counts are partially aggregated before the shuffle.
    """
    columns = [(source, name) for source, df in tables.items() for name in df.columns]
    cells = union_all(
        df.select(
            F.posexplode(
                F.array(*[F.col(name).cast("string") for name in df.columns])
            ).alias("column_no", "value")
        ).withColumn(
            "column_no", F.col("column_no") + columns.index((source, df.columns[0]))
        )
        for source, df in tables.items()
    )
    # Add a zero-count row per column so that empty tables still appear in the report.
    placeholders = cells.sparkSession.range(0, len(columns), numPartitions=1).select(
        F.col("id").cast("int").alias("column_no"), F.lit(0).alias("count")
    )
    counts = (
        cells.groupBy("column_no", "value")
        .count()
        .unionByName(placeholders, allowMissingColumns=True)
    )
    profile = counts.groupBy("column_no").agg(
        F.sum("count").alias("row_count"),
        total(F.when(F.col("value").isNull(), F.col("count"))).alias("null_count"),
        total(F.when(F.col("value") == NULL_MARKER, F.col("count"))).alias(
            "marker_count"
        ),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )
    source, column_name = (
        F.lit(list(labels))[F.col("column_no")] for labels in zip(*columns)
    )
    return profile.select(
        source.alias("source"), column_name.alias("column_name"), *profile.columns[1:]
    )


def compute_content_metrics(df: DataFrame, key: str) -> DataFrame:
    """Return one row of metrics for comparing builds: row count, distinct keys, character count and value sum."""
    lengths = [
        F.coalesce(F.length(name), F.lit(0))
        for name, dtype in df.dtypes
        if dtype == "string"
    ]
    value_column = next(
        (F.col(name) for name, dtype in df.dtypes if dtype in ("double", "float")),
        F.lit(None),
    )
    return df.agg(
        F.count("*").alias("row_count"),
        F.count_distinct(key).alias("key_count"),
        total(sum(lengths, F.lit(0).cast("bigint"))).alias("text_chars"),
        F.sum(value_column.cast("double")).alias("value_sum"),
    )
