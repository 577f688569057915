"""Top-N recommendations of unseen films without scoring every user-film pair."""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.scales import LIKED_THRESHOLD
from filmlake.learning.tastes import MatrixFactorisationModel, fit_matrix_factorisation
from filmlake.model.actions import USER_MOVIE_KEYS
from filmlake.operators.relational import (
    broadcast_if_small,
    create_literal_df,
    skew_join,
    top_n_per_group,
)
from filmlake.operators.timelines import Timelines
from filmlake.operators.vectors import build_kmeans
from filmlake.session import get_shuffle_partitions
from filmlake.workspace import checkpointed, staged

SCHEMA = "userid bigint, position int, movieid bigint, score double"

# Ratings use half-star steps, so a prediction a quarter star below the threshold has a 50% chance of being a like.
EVEN_ODDS_RATING = LIKED_THRESHOLD - 0.25
# The log-odds of a like per star of predicted rating; this suits a prediction error of about 0.6 stars.
LOG_ODDS_PER_STAR = 3.0
BUCKETS_PER_DOUBLING = 16


def recommend(
    ratings: DataFrame, top_n: int = 10, min_ratings: int = 5, num_segments: int = 32
) -> DataFrame:
    """Return the top unseen films for each user with at least ``min_ratings`` ratings.

    Expects materialised input with one rating per user and film.

    Users are clustered into segments by their bias and factors, and each segment ranks all films by expected likes:
    a film's rating count times the probability that a user in the segment likes it. The best unseen films for a
    user who has seen n are among the segment's first n + ``top_n``, so the results are exact for this model and
    the number of candidates grows only linearly with the number of ratings.
    """
    model = fit_matrix_factorisation(ratings)
    users = model.users.filter(F.col("ratings") >= min_ratings)
    max_seen = users.agg(F.max("ratings")).first()[0]
    if max_seen is None:
        return create_literal_df(ratings.sparkSession, [], SCHEMA)

    # K-means initialisation depends on row order, so fix the order to make the segments reproducible.
    users = users.repartition(
        get_shuffle_partitions(ratings.sparkSession), "userid"
    ).sortWithinPartitions("userid")
    users = checkpointed(users).withColumn(
        "features", array_to_vector(F.array("offset", *model.factors))
    )
    kmeans = build_kmeans(
        num_segments, iterations=8, initMode="random", predictionCol="segment"
    ).fit(users)
    rankings = _rank_films_by_segment(
        model, [centre.tolist() for centre in kmeans.clusterCenters()], max_seen + top_n
    )

    # Only ratings of ranked films can exclude a candidate. Scores are joined back after the top-N filter.
    rankings = broadcast_if_small(rankings)
    rank_keys = ["segment", "place"]
    seen = skew_join(ratings, rankings, "movieid", "left_semi")
    candidates = _explode_candidate_ranks(kmeans.transform(users), top_n).join(
        rankings, rank_keys
    )
    unseen = skew_join(candidates, seen, USER_MOVIE_KEYS, "left_anti").select(
        "userid", *rank_keys
    )
    recommendations = top_n_per_group(unseen, ["userid"], ["place"], top_n)
    return recommendations.join(rankings, rank_keys).select(
        "userid", "position", "movieid", "score"
    )


def contenders(scored: DataFrame, top_n: int) -> DataFrame:
    """Keep the rows whose non-negative ``score`` may be in the ``top_n`` of their ``segment``, including ties.

    A score histogram gives each segment's cutoff bucket, so rows in lower buckets are never sorted.
    """
    bucketed = scored.withColumn(
        "band", F.floor(BUCKETS_PER_DOUBLING * F.log2(F.col("score") + 1e-9))
    )
    num_above = F.sum("count").over(
        Window.partitionBy("segment").orderBy(F.desc("band"))
    ) - F.col("count")
    buckets = (
        bucketed.groupBy("segment", "band")
        .count()
        .withColumn("ahead", num_above)
        .filter(F.col("ahead") < top_n)
    )
    cutoffs = buckets.groupBy("segment").agg(F.min("band").alias("last_band"))
    return (
        bucketed.join(F.broadcast(cutoffs), "segment")
        .filter("band >= last_band")
        .select(scored.columns)
    )


def _rank_films_by_segment(
    model: MatrixFactorisationModel, centres: list[list[float]], top_n: int
) -> DataFrame:
    """Return each segment's ``top_n`` films with their 1-based rank (``place``) and ``score``."""
    films = model.films.select(
        "*", F.posexplode(F.lit(centres)).alias("segment", "taste")
    )
    centre = F.col("taste")
    predicted = model.mean + F.col("offset") + centre[0]
    for index, factor in enumerate(model.factors, start=1):
        predicted += F.col(factor) * centre[index]
    score = F.round(
        F.col("ratings")
        / (1 + F.exp(LOG_ODDS_PER_STAR * (EVEN_ODDS_RATING - predicted))),
        9,
    )
    scored = contenders(films.select("segment", "movieid", score.alias("score")), top_n)
    scored = staged(scored.withColumn("descending", -F.col("score")), "contenders")
    rankings = Timelines(scored, ["segment"], "descending").with_position(
        scored, "place", then_by=[F.col("movieid")]
    )
    return staged(rankings.filter(F.col("place") <= top_n).drop("descending"), "charts")


def _explode_candidate_ranks(
    users: DataFrame, top_n: int, chunk_size: int = 1_000
) -> DataFrame:
    """Return one row per user and candidate rank, exploding in chunks to spread heavy users across tasks."""
    max_rank = F.col("ratings") + top_n
    chunks = users.withColumn(
        "start", F.explode(F.sequence(F.lit(1), max_rank, F.lit(chunk_size)))
    )
    ranks = F.sequence(
        F.col("start"), F.least(F.col("start") + chunk_size - 1, max_rank)
    )
    return chunks.repartition("userid", "start").select(
        "userid", "segment", F.explode(ranks).alias("place")
    )
