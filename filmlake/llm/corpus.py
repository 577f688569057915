"""Helpers for reading, sampling and filtering corpus tables, using a row key to join results back to documents."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.operators.relational import broadcast_if_small, skew_join, top_n_per_group
from filmlake.workspace import staged

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table from ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the session's Arrow batches to 4 MB, unless a limit is already configured.

    Long texts fill Spark's default 64 MB batches, and executors hold several copies of each batch off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, "4m")


def row_key() -> Column:
    """Build a compact, non-null key from the id and text hash, to distinguish different texts with the same id."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text")).alias("row_key")


def semi_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in the materialised ``keys``, preserving all columns."""
    return _join_on_row_key(docs, keys, "left_semi")


def anti_join_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in the materialised ``keys``, preserving all columns."""
    return _join_on_row_key(docs, keys, "left_anti")


def text_sampling_hash() -> Column:
    """Return the text hash used for deterministic sampling, or null if the text is null or empty."""
    return F.when(F.col("text") != "", F.xxhash64("text")).alias("draw")


def sample_texts_by_label(
    docs: DataFrame, hashes: DataFrame, per_label: int
) -> DataFrame:
    """Sample up to ``per_label`` distinct texts per label, returning ``label``, 1-based ``position`` and ``text``.

    ``hashes`` holds each document's ``label`` and ``text_sampling_hash``; rows with a null are dropped. The sample
    is independent of ids and partitioning, duplicates count once, and only the sampled texts are shuffled.
    """
    hashes = staged(hashes.select("label", "draw").dropna().distinct(), "draws")
    # Hashes are uniform, so each label's count gives a prefilter cutoff, with a margin of six standard deviations.
    oversample_size = per_label + 6 * math.sqrt(per_label) + 36
    is_below_cutoff = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "count"
    ) <= oversample_size
    label_counts = broadcast_if_small(staged(hashes.groupBy("label").count(), "labels"))
    hashes = (
        skew_join(hashes, label_counts, "label").filter(is_below_cutoff).drop("count")
    )
    sampled = staged(top_n_per_group(hashes, ["label"], ["draw"], per_label), "sample")
    return (
        docs.select(text_sampling_hash(), "text")
        .join(broadcast_if_small(sampled), "draw")
        .drop("draw")
        .distinct()
    )


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    keyed_docs = docs.select(row_key(), F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(keys.select("row_key")), "row_key", how
    ).select("row.*")
