"""Movie, genre and tag rankings. Ties are broken by key, so results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import rounded_mean
from filmlake.functions.scales import TOP_RATED_THRESHOLD
from filmlake.operators.relational import skew_join, top_n_per_group

# Spark SQL over the six model tables: count the movies with each kind of metadata per release year.
DESCRIPTION_COVERAGE_SQL = """
    SELECT release_year,
           count(*) AS films,
           count(genres.imdb_id) AS with_genre,
           count(tags.imdb_id) AS with_usertag,
           count(scores.imdb_id) AS with_genome,
           count(directed.imdb_id) AS with_director
    FROM movie
    LEFT JOIN (SELECT DISTINCT imdb_id FROM moviegenre) genres ON genres.imdb_id = movie.imdb_id
    LEFT JOIN (SELECT DISTINCT imdb_id FROM usertag) tags ON tags.imdb_id = movie.imdb_id
    LEFT JOIN (SELECT DISTINCT imdb_id FROM genometag) scores ON scores.imdb_id = movie.imdb_id
    LEFT JOIN (
        SELECT DISTINCT imdb_id FROM castcrew LEFT SEMI JOIN name USING (name_id) WHERE category = 'director'
    ) directed ON directed.imdb_id = movie.imdb_id
    GROUP BY release_year
"""


def get_top_movies(movie: DataFrame, year: int, limit: int) -> DataFrame:
    """Return the top-rated movies of a release year, regardless of vote count."""
    rated_movies = movie.filter(
        (F.col("release_year") == str(year)) & F.col("average_rating").isNotNull()
    )
    ranked = rated_movies.orderBy(F.desc("average_rating"), "imdb_id", "title").limit(
        limit
    )
    return ranked.select("imdb_id", "title", "release_year", "average_rating")


def compute_genre_means(
    movie: DataFrame, moviegenre: DataFrame, year: int | None = None
) -> DataFrame:
    """Compute each genre's unweighted mean movie rating, optionally filtered to one release year."""
    if year is not None:
        movie = movie.filter(F.col("release_year") == str(year))
    return (
        movie.join(moviegenre, "imdb_id")
        .groupBy("genre")
        .agg(rounded_mean("average_rating").alias("avg_rating"))
    )


def get_top_genres(
    movie: DataFrame, moviegenre: DataFrame, limit: int, year: int | None = None
) -> DataFrame:
    """Return the top genres from ``compute_genre_means``; genres with no rated movies sort last."""
    return (
        compute_genre_means(movie, moviegenre, year)
        .orderBy(F.desc_nulls_last("avg_rating"), "genre")
        .limit(limit)
    )


def count_top_movie_tags(
    movie: DataFrame, usertag: DataFrame, min_rating: float = TOP_RATED_THRESHOLD
) -> DataFrame:
    """Count each tag's uses on movies rated at least ``min_rating``, most frequent first."""
    top_movies = (
        movie.filter(F.col("average_rating") >= min_rating).groupBy("imdb_id").count()
    )
    tag_counts = (
        skew_join(usertag, top_movies, "imdb_id")
        .groupBy("tag")
        .agg(F.sum("count").alias("tag_count"))
    )
    return tag_counts.orderBy(F.desc("tag_count"), "tag")


def rank_movies_by_year(
    typed_movies: DataFrame, min_votes: int = 100, top_n: int = 10
) -> DataFrame:
    """Return each release year's ``top_n`` movies by rating among those with at least ``min_votes`` votes."""
    eligible = typed_movies.filter(
        F.col("release_year").isNotNull() & (F.col("votes") >= min_votes)
    )
    order_by = [F.desc("average_rating"), F.desc("votes"), "imdb_id", "title"]
    ranked = top_n_per_group(eligible, ["release_year"], order_by, top_n)
    return ranked.select(
        "release_year", "position", "imdb_id", "title", "average_rating", "votes"
    )
