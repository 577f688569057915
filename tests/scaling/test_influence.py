"""Test the shuffle volume of influence iterations over the credit graph."""

import pytest
from pyspark.sql import functions as F

from filmlake.network import influence
from filmlake.session import SHUFFLE_PARTITIONS_KEY, settings
from tests.scaling.traffic import track_shuffle_metrics


def test_iteration_shuffles_two_rows_per_credit_regardless_of_partition_count(
    spark, monkeypatch
):
    title_id = F.floor(F.col("id") / 10).cast("string")
    person_id = (F.col("id") * 7 % 997).cast("string")
    credits = spark.range(10_000).select(
        title_id.alias("tconst"), person_id.alias("nconst")
    )
    shuffle_metrics = track_shuffle_metrics(monkeypatch, influence, "checkpointed")
    with settings(
        spark, {SHUFFLE_PARTITIONS_KEY: str(spark.sparkContext.defaultParallelism + 5)}
    ):
        scores = influence.influence(credits, iterations=2)
    assert scores.agg(F.sum("influence")).first()[0] == pytest.approx(997)
    assert 0 < shuffle_metrics["rows"] < 2 * 2.2 * 10_000
