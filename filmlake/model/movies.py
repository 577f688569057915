"""Build the movie table: catalogue movies with a blended rating from both sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import (
    digits,
    parse_boolean,
    parse_int,
    number,
    null_if_missing,
    parse_unsigned,
)
from filmlake.functions.scales import blend
from filmlake.model.actions import compute_mean_ratings, compute_rating_totals
from filmlake.model.cleaning import filter_titles_by_type
from filmlake.sources.tables import Sources

# Maps catalogue column names to model column names.
MOVIE_COLUMN_MAPPING = {
    "primarytitle": "title",
    "startyear": "release_year",
    "runtimeminutes": "length_minutes",
    "isadult": "is_adult",
}
MOVIE_BASE_COLUMNS = ["imdb_id", *MOVIE_COLUMN_MAPPING.values()]
BLEND_INPUT_COLUMNS = [
    "imdb_avg_rating",
    "imdb_num_ratings",
    "ml_avg_rating",
    "ml_num_ratings",
]


def select_catalogue_movies(title_basics: DataFrame) -> DataFrame:
    """Select catalogue movies with the model's column names. Values remain strings, including null markers."""
    renamed_columns = [
        F.col(source).alias(target) for source, target in MOVIE_COLUMN_MAPPING.items()
    ]
    return filter_titles_by_type(title_basics).select(
        digits("tconst").alias("imdb_id"), *renamed_columns
    )


def compute_site_blend_inputs(totals: DataFrame) -> DataFrame:
    """Return the site's mean rating and vote count per ``movieid`` from ``compute_rating_totals`` output."""
    return compute_mean_ratings(totals).toDF(
        "movieid", "ml_avg_rating", "ml_num_ratings"
    )


def join_blend_inputs(sources: Sources, totals: DataFrame) -> DataFrame:
    """Join each movie to both sources' blend inputs and its site ``movieid``.

    Join keys are compared as strings, so an unpadded link id does not match. A link to a movie missing from
    ``site_movies`` gives a null ``movieid``. Two links to one movie produce two rows, which the key checks report.
    """
    catalogue_ratings = sources["title_ratings"].select(
        digits("tconst").alias("imdb_id"),
        number("averagerating").alias("imdb_avg_rating"),
        parse_int("numvotes").alias("imdb_num_ratings"),
    )
    # Join the site tables first so that the wide movie rows are shuffled only once, and never by the
    # site id, which is null for most of them.
    site_movies = (
        sources["site_movies"]
        .select("movieid")
        .join(compute_site_blend_inputs(totals), "movieid", "left")
    )
    links = sources["site_links"].select("imdbid", "movieid").toDF("imdb_id", "target")
    site_inputs = links.join(
        site_movies, F.col("target") == F.col("movieid"), "left"
    ).drop("target")
    return (
        select_catalogue_movies(sources["title_basics"])
        .join(catalogue_ratings, "imdb_id", "left")
        .join(site_inputs, "imdb_id", "left")
    )


def build_rating_inputs(sources: Sources) -> DataFrame:
    """Return each movie with its four blend inputs. Ratings are aggregated per movie before any join."""
    return join_blend_inputs(
        sources, compute_rating_totals(sources["site_ratings"])
    ).select(*MOVIE_BASE_COLUMNS, *BLEND_INPUT_COLUMNS)


def cast_site_count_to_int(df: DataFrame) -> DataFrame:
    """Cast the site's vote count to a 32-bit integer to match the catalogue's. Blending uses the full count."""
    return df.withColumn("ml_num_ratings", F.col("ml_num_ratings").try_cast("int"))


def blended_rating(*, one_scale: bool = False) -> Column:
    """Return the ``average_rating`` expression over the four blend input columns."""
    return blend(*map(F.col, BLEND_INPUT_COLUMNS), one_scale=one_scale).alias(
        "average_rating"
    )


def build_movie(sources: Sources, *, one_scale: bool = False) -> DataFrame:
    """Build the movie table. With ``one_scale``, movies rated only on the site also use the ten-point scale."""
    return build_rating_inputs(sources).select(
        *MOVIE_BASE_COLUMNS, blended_rating(one_scale=one_scale)
    )


def build_typed_movie(sources: Sources) -> DataFrame:
    """Build the typed movie table for analysis, with nulls for missing values, one rating scale and a vote count."""
    votes = F.coalesce("imdb_num_ratings", F.lit(0)) + F.coalesce(
        "ml_num_ratings", F.lit(0)
    )
    movies = build_rating_inputs(sources).select("*", blended_rating(one_scale=True))
    return movies.select(
        "imdb_id",
        null_if_missing("title").alias("title"),
        parse_unsigned("release_year").alias("release_year"),
        parse_unsigned("length_minutes").alias("length_minutes"),
        parse_boolean("is_adult").alias("is_adult"),
        "average_rating",
        F.when(F.col("average_rating").isNotNull(), votes).alias("votes"),
    )
