"""Test the shuffle volume of matrix factorisation for recommendations."""

from pyspark.sql import functions as F

from filmlake.learning import tastes
from filmlake.learning.recommend import recommend
from filmlake.workspace import staged
from tests.scaling.traffic import track_shuffle_metrics


def test_ratings_are_not_shuffled_in_every_iteration(spark, monkeypatch):
    pairs = spark.range(30_000).filter(F.col("id") % 7 > 1)
    ratings = pairs.select(
        F.floor(F.col("id") / 100),
        F.col("id") % 100,
        F.pmod(F.hash("id"), F.lit(5)) + 1.0,
    )
    ratings = staged(ratings.toDF("userid", "movieid", "rating"))
    shuffle_metrics = track_shuffle_metrics(monkeypatch, tastes, "checkpointed")
    assert recommend(ratings).count() == 3_000
    assert 0 < shuffle_metrics["rows"] < 2 * ratings.count()
