"""Cast and crew analyses: career summaries, frequent collaborators and credits by genre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import argmax_label, total
from filmlake.model.tables import DIRECTOR, ACTOR_CATEGORIES
from filmlake.operators.overlap import MEASURES, count_shared_baskets
from filmlake.operators.relational import skew_join
from filmlake.workspace import staged

# Pairs are not enumerated for casts with roughly this many directors and performers or more.
LARGE_CAST_THRESHOLD = 100


def count_credits_by_genre(
    movie: DataFrame, moviegenre: DataFrame, castcrew: DataFrame
) -> DataFrame:
    """Count credits and distinct movies per genre and credit category.

    Pre-aggregating by title avoids fanning out a large cast across its genres and removes the need for a
    distinct count. On tables bucketed by ``imdb_id``, only the final aggregation requires a shuffle.
    """
    movie_counts = movie.groupBy("imdb_id").agg(F.count("*").alias("movie_rows"))
    credit_counts = castcrew.groupBy("imdb_id", "category").agg(
        F.count("*").alias("credit_rows")
    )
    return (
        movie_counts.join(moviegenre, "imdb_id")
        .join(credit_counts, "imdb_id")
        .groupBy("genre", "category")
        .agg(
            F.sum(F.col("movie_rows") * F.col("credit_rows")).alias("credits"),
            F.count("*").alias("films"),
        )
    )


def summarise_careers(
    typed_movies: DataFrame, castcrew: DataFrame, name: DataFrame
) -> DataFrame:
    """Return the movie count, first and last year, mean rating and top-rated movie per person and role."""
    # Pre-aggregate by imdb_id so that duplicate movie rows do not fan out the credits in the join.
    title_stats = typed_movies.groupBy("imdb_id").agg(
        F.count("*").alias("films"),
        F.min("release_year").alias("first_year"),
        F.max("release_year").alias("last_year"),
        F.count("average_rating").alias("rated"),
        F.sum("average_rating").alias("rating_sum"),
        F.max("average_rating").alias("best_rating"),
    )
    credits = skew_join(castcrew.distinct(), title_stats, "imdb_id")
    role_stats = credits.groupBy("name_id", "category").agg(
        F.sum("films").alias("films"),
        F.min("first_year").alias("first_year"),
        F.max("last_year").alias("last_year"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        argmax_label("imdb_id", "best_rating").alias("best_imdb_id"),
    )
    names = name.groupBy("name_id").agg(F.min("name").alias("name"))
    return role_stats.join(names, "name_id", "left").select(
        "name_id", "category", "name", *role_stats.columns[2:]
    )


def find_collaborators(
    typed_movies: DataFrame, castcrew: DataFrame, min_films: int = 2
) -> DataFrame:
    """Find director-performer pairs who share at least ``min_films`` movies, with those movies' mean rating."""
    # Movie rows with a duplicate id count separately; aggregate them into weights to avoid duplicating the cast.
    measures = [F.count("*"), F.count("average_rating"), total("average_rating")]
    title_stats = (
        typed_movies.groupBy("imdb_id").agg(*measures).toDF("basket", *MEASURES)
    )
    credits = castcrew.filter(F.col("category").isin(DIRECTOR, *ACTOR_CATEGORIES))
    credits = credits.select("imdb_id", "name_id", F.col("category") == DIRECTOR).toDF(
        "basket", "item", "directs"
    )
    credits = staged(skew_join(credits.distinct(), title_stats, "basket"), "credits")
    not_self_pair = F.col("left_item") != F.col("right_item")
    pairs = count_shared_baskets(
        credits.filter("directs"),
        credits.filter(~F.col("directs")),
        min_films,
        LARGE_CAST_THRESHOLD,
        not_self_pair,
    )
    return pairs.toDF("director_id", "performer_id", "films", "mean_rating")
