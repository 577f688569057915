"""Test matrix factorisation on packed blocks: shuffle volume and invariance to how the work is partitioned."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.learning import rating_blocks, tastes
from filmlake.workspace import staged
from tests.scaling.traffic import track_shuffle_metrics
from tests.support import assert_same


def generate_sparse_ratings(
    spark: SparkSession, num_samples: int, users: int, films: int
) -> DataFrame:
    user_id, film_id, rating = (
        F.pmod(F.xxhash64("id", F.lit(size)), F.lit(size)) for size in (users, films, 5)
    )
    pairs = spark.range(num_samples).groupBy(
        user_id.alias("userid"), film_id.alias("movieid")
    )
    return pairs.agg(F.max(rating + 1.0).alias("rating"))


def test_weights_and_sums_are_shuffled_in_packed_blocks(spark, monkeypatch):
    ratings = staged(
        generate_sparse_ratings(spark, 200_000, users=20_000, films=10_000)
    )
    shuffle_metrics = track_shuffle_metrics(monkeypatch, tastes, "checkpointed")
    assert (
        tastes.fit_matrix_factorisation(ratings).films.agg(F.sum("ratings")).first()[0]
        == ratings.count()
    )
    assert 0 < shuffle_metrics["rows"] < 1.5 * ratings.count()


def test_fit_is_invariant_to_slicing_and_hub_handling_with_null_ids(spark, monkeypatch):
    # The null user and the null film are each paired with an ID that appears in no other rating.
    edge_cases = spark.createDataFrame(
        [
            (None, 1, 2.0),
            (None, -1, 3.0),
            (1, None, 4.0),
            (-1, None, 1.0),
            (2**62, 1, 3.3),
        ]
    )
    hub_ratings = spark.range(1_000).select(F.lit(-7), "id", F.col("id") % 5 + 0.5)
    ratings = staged(
        generate_sparse_ratings(spark, 600, users=60, films=40)
        .union(edge_cases)
        .union(hub_ratings)
    )
    monkeypatch.setattr(rating_blocks, "SOLVING_GROUPS_PER_BLOCK", 2)
    baseline_model = tastes.fit_matrix_factorisation(ratings, iterations=3)

    for name, size in {
        "RATINGS_PER_SLICE": 50,
        "RATINGS_AT_ONCE": 7,
        "MIN_HUB_EDGES": 100,
    }.items():
        monkeypatch.setattr(rating_blocks, name, size)
    sliced_model = tastes.fit_matrix_factorisation(ratings, iterations=3)
    assert (baseline_model.users.count(), baseline_model.films.count()) == (63, 1_001)
    assert_same(sliced_model.users, baseline_model.users)
    assert_same(sliced_model.films, baseline_model.films)
