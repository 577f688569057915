"""Queries that train models on a directory of source tables and apply them to unseen rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.learning.attributes import estimate_scores
from filmlake.learning.prerelease import predict_ratings, get_rated_movies
from filmlake.learning.profiles import (
    cluster_films,
    build_film_profiles,
    find_similar_films,
    predict_genres,
)
from filmlake.learning.recommend import recommend
from filmlake.learning.tastes import (
    compute_bias_adjusted_ratings,
    fit_matrix_factorisation,
)
from filmlake.learning.topics import infer_film_topics
from filmlake.model.actions import (
    get_latest_ratings,
    partition_ratings_by_user_movie,
    site_genres,
)
from filmlake.sources.tables import read_parquet_sources, read_source
from filmlake.workspace import staged

# Train/test cutoff (2018-07-01 00:00 UTC). Models are trained on earlier ratings and evaluated on the rest.
SPLIT_EPOCH_SECONDS = 1_530_403_200

# The site's placeholder for a missing genre.
NO_GENRE = "(none given)"


def rater_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's mean rating, adjusted for user bias."""
    return compute_bias_adjusted_ratings(_load_latest_ratings(spark, data_dir))


def predict_user_ratings(
    spark: SparkSession, data_dir: str, split: int = SPLIT_EPOCH_SECONDS
) -> DataFrame:
    """Return actual and predicted ratings from ``split`` onwards, training on the earlier ratings."""
    ratings = _load_latest_ratings(spark, data_dir)
    model = fit_matrix_factorisation(ratings.filter(F.col("rated_at") < split))
    return model.predict(ratings.filter(F.col("rated_at") >= split).drop("rated_at"))


def recommend_films(
    spark: SparkSession, data_dir: str, split: int = SPLIT_EPOCH_SECONDS
) -> DataFrame:
    """Recommend ten unseen films for each active user, as of ``split``."""
    return recommend(
        _load_latest_ratings(spark, data_dir).filter(F.col("rated_at") < split)
    )


def predict_film_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict catalogue ratings for a 20% holdout set of movies, using only pre-release features."""
    sources = read_parquet_sources(spark, data_dir)
    movies = get_rated_movies(sources["title_basics"], sources["title_ratings"])
    held_out = F.col("tconst").endswith("0") | F.col("tconst").endswith("5")
    return predict_ratings(movies, sources["title_principals"], held_out)


def infer_film_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre from attribute scores for films without one and for a 20% holdout set."""
    sources = read_parquet_sources(spark, data_dir)
    genres = site_genres(sources["site_movies"], NO_GENRE)
    return predict_genres(
        build_film_profiles(sources["genome_scores"]),
        genres,
        held_out=F.col("movieid") % 5 == 0,
    )


def film_clusters(spark: SparkSession, data_dir: str, clusters: int = 10) -> DataFrame:
    """Cluster films by attribute profile to find market segments beyond genre."""
    return cluster_films(
        build_film_profiles(read_source(spark, data_dir, "genome_scores")), clusters
    )


def approx_similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's ten approximate nearest neighbours by attribute profile, without comparing all pairs."""
    return find_similar_films(
        build_film_profiles(read_source(spark, data_dir, "genome_scores"))
    )


def estimate_genome_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attribute scores from genres, tags and ratings for unscored films and for a 20% holdout set."""
    return estimate_scores(
        read_parquet_sources(spark, data_dir), held_out=F.col("movieid") % 5 == 0
    )


def tag_topics(spark: SparkSession, data_dir: str, topics: int = 12) -> DataFrame:
    """Fit a topic model on user tags and return each film's topic distribution."""
    return infer_film_topics(read_source(spark, data_dir, "site_tags"), topics)


def _load_latest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(
        get_latest_ratings(
            partition_ratings_by_user_movie(
                read_source(spark, data_dir, "site_ratings")
            )
        ),
        "ratings",
    )
