"""Fuzzy join for strings within edit distance 1, implemented as an equi-join on blocking keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.workspace import staged

# Short strings are masked one character at a time. For long strings, this cap keeps the cost linear in length.
MAX_SEGMENTS = 16


def fuzzy_join_one_edit(
    left: DataFrame,
    right: DataFrame,
    left_col: str,
    right_col: str,
    on: Sequence[str] = (),
) -> DataFrame:
    """Join rows that match on the ``on`` columns and whose strings differ by at most one code point edit.

    A single edit affects one segment of the right string, leaving the prefix and suffix around it unchanged.
    Each string therefore gets one blocking key per segment, a hash of that prefix and suffix, so only
    near-identical strings are compared. Both inputs must have distinct rows and non-empty strings. Pass the
    smaller input as ``left``, which generates three times as many keys. Returns both sides' columns and ``edits``.
    """
    length = F.length(left_col)
    probes = left.withColumn(
        "_length", F.explode(F.sequence(F.greatest(length - 1, F.lit(1)), length + 1))
    )
    targets = right.withColumn("_length", F.length(right_col))
    # Spark estimates a generator's output at the size of its input, so it might broadcast an oversized side.
    # Staging gives the optimizer accurate size statistics.
    probes = _explode_blocking_keys(probes, left_col)
    targets = _explode_blocking_keys(targets, right_col)
    candidates = (
        staged(probes, "keys").join(staged(targets, "keys"), ["_key", *on]).drop("_key")
    )
    return (
        candidates.withColumn("edits", F.levenshtein(left_col, right_col, 1))
        .filter(F.col("edits") >= 0)
        .distinct()
    )


def _explode_blocking_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per segment of a ``_length``-character string, keyed by the prefix and suffix around it."""
    length = F.col("_length").cast("bigint")
    segment = F.col("_segment")
    segment_count = F.least(length, F.lit(MAX_SEGMENTS))
    prefix = F.left(
        F.col(text_col), F.floor(segment * length / segment_count).cast("int")
    )
    suffix = F.right(
        F.col(text_col),
        (length - F.floor((segment + 1) * length / segment_count)).cast("int"),
    )
    return (
        df.withColumn("_segment", F.explode(F.sequence(F.lit(0), segment_count - 1)))
        .withColumn("_key", F.xxhash64(length, segment, prefix, suffix))
        .drop("_length", "_segment")
    )
