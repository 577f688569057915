"""Estimate attribute scores for unscored films from their genres, tags and ratings.

One multi-output ridge regression fits all attributes. Its normal equations are aggregated in a single pass, and
feature hashing keeps the model size independent of the number of films and the vocabulary size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.analysis.tags import normal_form
from filmlake.functions.parsing import projection_barrier, number
from filmlake.model.actions import (
    USER_MOVIE_KEYS,
    site_genres,
    aggregate_ratings,
    valid_ratings,
)
from filmlake.operators.relational import create_literal_df, skew_join, union_all
from filmlake.operators.vectors import (
    MatrixRows,
    SparseRows,
    collect_sparse_vector,
    aggregate_matrix,
)
from filmlake.sources.tables import Sources
from filmlake.workspace import staged

SCHEMA = "movieid bigint, tagid bigint, actual double, predicted double"
NUM_HASH_FEATURES = 1_024
CONSTANT, MEAN_RATING, AUDIENCE, FIRST_HASHED = range(4)
# Prior mean and pseudo-count for Bayesian smoothing of each film's mean rating.
USUAL_RATING, USUAL_RATINGS = 3.5, 3
RIDGE_PENALTIES = np.geomspace(0.01, 1_000, 26)


def estimate_scores(sources: Sources, held_out: Column) -> DataFrame:
    """Return a ``predicted`` score in [0, 1] for each trained attribute of every film outside the training set.

    The model is trained on the scored films that do not match ``held_out``. ``actual`` is the observed
    score where available, so predictions can be evaluated on the held-out films.
    """
    scores = sources["genome_scores"].select(
        "movieid", "tagid", projection_barrier(actual=number("relevance"))
    )
    scores = scores.filter(F.col("actual").between(0, 1)).join(
        sources["genome_tags"], "tagid", "left_semi"
    )
    scores = staged(
        scores.join(sources["site_movies"], "movieid", "left_semi"), "scores"
    )
    train_scores = scores.filter(~held_out)
    # Safe to collect: one row per site attribute, regardless of the number of films.
    attribute_means = sorted(train_scores.groupBy("tagid").avg("actual").collect())
    if not attribute_means:
        return create_literal_df(scores.sparkSession, [], SCHEMA)
    tagids, means = map(np.array, zip(*attribute_means))

    profiles = train_scores.groupBy("movieid").agg(
        F.collect_list(F.struct("tagid", "actual")).alias("scores")
    )
    films = staged(
        _build_features(sources).join(profiles, "movieid", "left"), "features"
    )
    weights = _fit_weights(films.filter(F.col("scores").isNotNull()), tagids, means)

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        offsets = sum(
            matrix @ weights[indices]
            for indices, matrix in SparseRows.of(vectors).dense_parts()
        )
        return pa.array(list(np.clip(means + offsets, 0, 1)))

    unlabelled = films.filter(F.col("scores").isNull())
    tag_scores = F.explode_outer(
        F.map_from_arrays(F.lit(tagids), predict("vector"))
    ).alias("tagid", "predicted")
    predictions = unlabelled.select("movieid", tag_scores).join(
        scores.filter(held_out), ["movieid", "tagid"], "left"
    )
    return predictions.select("movieid", "tagid", "actual", "predicted")


def _build_features(sources: Sources) -> DataFrame:
    """Build each film's sparse feature ``vector``, with its tag features normalised to unit L2 norm."""

    def hash_index(name: str) -> Column:
        return FIRST_HASHED + F.pmod(
            F.xxhash64(F.lit(name), name), F.lit(NUM_HASH_FEATURES - FIRST_HASHED)
        )

    def select_feature(
        df: DataFrame, index: Column | int, value: Column | float
    ) -> DataFrame:
        return df.select(
            "movieid", F.lit(index).alias("slot"), F.lit(value).alias("value")
        )

    user_tags = (
        sources["site_tags"]
        .select(*USER_MOVIE_KEYS, projection_barrier(tag=normal_form("tag")))
        .filter(F.col("tag") != "")
    )
    tag_counts = (
        user_tags.distinct().groupBy("movieid", hash_index("tag").alias("slot")).count()
    )
    tag_counts = skew_join(
        tag_counts,
        tag_counts.groupBy("movieid").agg(F.sum("count").alias("uses")),
        "movieid",
    )
    ratings = aggregate_ratings(valid_ratings(sources["site_ratings"]), "movieid")
    centred_mean = (F.col("rating_sum") - USUAL_RATING * F.col("ratings")) / (
        F.col("ratings") + USUAL_RATINGS
    )
    rating_features = F.stack(
        F.lit(2), F.lit(MEAN_RATING), centred_mean, F.lit(AUDIENCE), F.log10("ratings")
    )
    entries = union_all(
        [
            select_feature(sources["site_movies"], CONSTANT, 1.0),
            select_feature(
                site_genres(sources["site_movies"]), hash_index("genre"), 1.0
            ),
            select_feature(
                tag_counts, F.col("slot"), F.sqrt(F.col("count") / F.col("uses"))
            ),
            ratings.select("movieid", rating_features.alias("slot", "value")),
        ]
    )
    entries = entries.groupBy("movieid", "slot").agg(F.sum("value").alias("value"))
    vectors = entries.groupBy("movieid").agg(collect_sparse_vector("slot", "value"))
    return vectors.join(sources["site_movies"].select("movieid"), "movieid")


def _fit_weights(
    examples: DataFrame, tagids: np.ndarray, means: np.ndarray
) -> np.ndarray:
    """Fit the feature-by-attribute ridge weights on mean-centred scores, imputing missing scores with the mean."""

    def build_normal_equations(batch: pa.RecordBatch) -> MatrixRows:
        features = SparseRows.of(batch["vector"])
        scores = SparseRows.of(batch["scores"])
        inputs = np.zeros((len(batch), NUM_HASH_FEATURES))
        targets = np.zeros((len(batch), len(tagids)))
        inputs[features.rows, features.slots] = features.values
        attribute_indices = np.searchsorted(tagids, scores.slots)
        targets[scores.rows, attribute_indices] = (
            scores.values - means[attribute_indices]
        )
        return np.arange(NUM_HASH_FEATURES), inputs.T @ np.column_stack(
            [inputs, targets, (targets**2).sum(axis=1)]
        )

    gram, moments, sum_sq = np.split(
        aggregate_matrix(examples, build_normal_equations)[1],
        [NUM_HASH_FEATURES, -1],
        axis=1,
    )
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    eigenvalues, moments = np.maximum(eigenvalues, 0), eigenvectors.T @ moments

    def compute_gcv_error(penalty: float) -> float:
        """Compute the generalised cross-validation error, which needs no extra pass over the data."""
        explained_sum_sq = (moments**2).sum(axis=1) @ (
            (eigenvalues + 2 * penalty) / (eigenvalues + penalty) ** 2
        )
        residual_dof = (
            gram[CONSTANT, CONSTANT] - (eigenvalues / (eigenvalues + penalty)).sum()
        )
        return (sum_sq[CONSTANT, 0] - explained_sum_sq) / residual_dof**2

    return eigenvectors @ (
        moments / (eigenvalues + min(RIDGE_PENALTIES, key=compute_gcv_error))[:, None]
    )
