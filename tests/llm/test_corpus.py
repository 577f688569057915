"""Test training data sampling and Arrow batch size configuration."""

from collections import Counter

from pyspark.sql import functions as F

from filmlake.llm.corpus import (
    ARROW_BATCH_BYTES_CONF,
    sample_texts_by_label,
    text_sampling_hash,
    configure_arrow_batch_size,
)
from filmlake.operators.relational import top_n_per_group
from tests.support import assert_same


def test_samples_distinct_texts_with_lowest_hashes_per_label(spark):
    label = (
        F.when(F.col("id") < 3, "rare").when(F.col("id") > 9, "common").alias("label")
    )
    text = (
        F.when(F.col("id") % 3 == 0, "hot copy")
        .otherwise(F.col("id").cast("string"))
        .alias("text")
    )
    docs = spark.range(20_000).select(label, text)
    sample = sample_texts_by_label(
        docs, docs.select("label", text_sampling_hash()), 50
    ).select("label", "text", "position")
    assert Counter(row.label for row in sample.collect()) == {"common": 50, "rare": 3}
    assert_same(
        sample,
        top_n_per_group(docs.dropna().distinct(), ["label"], [F.xxhash64("text")], 50),
    )


def test_preserves_user_configured_arrow_batch_size(spark):
    session = spark.newSession()
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "4m"
    session.conf.set(ARROW_BATCH_BYTES_CONF, "32m")
    configure_arrow_batch_size(session)
    assert session.conf.get(ARROW_BATCH_BYTES_CONF) == "32m"
