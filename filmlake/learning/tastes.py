"""Biased matrix factorisation of ratings: a global mean, user and film biases, and latent factors.

The model is fitted by alternating least squares. MLlib's ALS is not used because it has no bias terms, supports only
32-bit ids and gathers all ratings of a film in one task. Here each user's and film's normal equations are
plain sums, so even a film with a third of all ratings is partially aggregated across many tasks and then merged.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import sum_columns
from filmlake.functions.scales import SITE_SCALE, clip
from filmlake.learning.rating_blocks import (
    RatingBlocks,
    RidgeRegression,
    restore_key_column,
)
from filmlake.model.actions import USER_MOVIE_KEYS, mean_rating_expr
from filmlake.operators.adjacency import both_directions
from filmlake.operators.relational import skew_join
from filmlake.session import cached
from filmlake.workspace import checkpointed


@dataclass(frozen=True)
class MatrixFactorisationModel:
    """``users`` and ``films`` hold the id, ``ratings``, ``mean_rating``, the bias (``offset``) and the ``factors``."""

    mean: float
    factors: list[str]
    users: DataFrame
    films: DataFrame

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add the ``predicted`` rating to user-film pairs. Unknown users and films get zero bias and factors."""
        joined = pairs
        for name, key, weights in (
            ("user", "userid", self.users),
            ("film", "movieid", self.films),
        ):
            joined = skew_join(
                joined,
                weights.select(key, F.struct("offset", *self.factors).alias(name)),
                key,
                "left",
            )
        user, film = F.col("user"), F.col("film")
        terms = [
            user["offset"],
            film["offset"],
            *[user[factor] * film[factor] for factor in self.factors],
        ]
        predicted = sum(
            (F.coalesce(term, F.lit(0.0)) for term in terms), F.lit(self.mean)
        )
        return joined.select(
            *pairs.columns, clip(predicted, SITE_SCALE).alias("predicted")
        )


def fit_matrix_factorisation(
    ratings: DataFrame, rank: int = 6, iterations: int = 4, damping: float = 5.0
) -> MatrixFactorisationModel:
    """Fit the model on materialised ratings, one per user and film. Each iteration refits all films, then all users.

    ``damping`` regularises each estimate as if that many average ratings were added. With ``rank`` 0 only
    biases are fitted, and no Python runs on the executors.
    """
    ratings = ratings.select(*USER_MOVIE_KEYS, "rating")
    mean = ratings.agg(F.avg("rating")).first()[0] or sum(SITE_SCALE) / 2
    if not rank:
        return _fit_biases(ratings, mean, iterations, damping)
    factors = [f"factor_{index}" for index in range(rank)]
    blocks = RatingBlocks(ratings, RidgeRegression(mean, ["offset", *factors], damping))
    with cached(blocks.ratings):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialised.
        blocks.ratings.count()
        films = checkpointed(blocks.first_films())
        for _ in range(iterations - 1):
            films = checkpointed(blocks.next_films(films))
        users = checkpointed(blocks.users(films))
    return MatrixFactorisationModel(
        mean,
        factors,
        restore_key_column(users, "userid"),
        restore_key_column(films.drop("blocks"), "movieid"),
    )


def compute_bias_adjusted_ratings(
    ratings: DataFrame, iterations: int = 5, damping: float = 5.0
) -> DataFrame:
    """Return each film's mean rating, both raw and adjusted for the biases of its raters."""
    model = fit_matrix_factorisation(
        ratings, rank=0, iterations=iterations, damping=damping
    )
    adjusted = (model.mean + F.col("offset")).alias("adjusted_rating")
    return model.films.select(
        "movieid", F.col("ratings").alias("raters"), "mean_rating", adjusted
    )


def _fit_biases(
    ratings: DataFrame, mean: float, iterations: int, damping: float
) -> MatrixFactorisationModel:
    with both_directions(ratings, *USER_MOVIE_KEYS) as (by_user, by_film):
        ratings_with_bias = by_film.edges.withColumn("offset", F.lit(0.0))
        for _ in range(iterations):
            films = checkpointed(
                _estimate_biases(ratings_with_bias, "movieid", mean, damping)
            )
            users = _estimate_biases(
                by_film.attach(films.select("movieid", "offset")),
                "userid",
                mean,
                damping,
            )
            ratings_with_bias = by_user.attach(users.select("userid", "offset"))
        return MatrixFactorisationModel(mean, [], checkpointed(users), films)


def _estimate_biases(
    ratings_with_bias: DataFrame, key: str, mean: float, damping: float
) -> DataFrame:
    """Estimate each key's bias as its damped mean residual after removing ``mean`` and the other side's ``offset``."""
    terms = {
        "ratings": F.lit(1),
        "rating_sum": "rating",
        "residual": F.col("rating") - mean - F.col("offset"),
    }
    bias = (F.col("residual") / (F.col("ratings") + damping)).alias("offset")
    return (
        ratings_with_bias.groupBy(key)
        .agg(*sum_columns(terms))
        .select(key, "ratings", mean_rating_expr(), bias)
    )
