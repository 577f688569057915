"""Validate, deduplicate and aggregate the site's rating and tagging events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import projection_barrier, split_set
from filmlake.functions.scales import SITE_SCALE, parse_site_rating
from filmlake.functions.times import parse_epoch_seconds
from filmlake.model.cleaning import SITE_LIST_DELIMITER
from filmlake.session import get_partition_count_for_rows

USER_MOVIE_KEYS = ["userid", "movieid"]


def compute_rating_totals(site_ratings: DataFrame) -> DataFrame:
    """Return each movie's row count, numeric rating count and rating sum. Totals are additive across files."""
    parsed = site_ratings.select("movieid", parse_site_rating("rating").alias("rating"))
    return parsed.groupBy("movieid").agg(
        F.count("movieid").alias("ratings"),
        F.count("rating").alias("numeric_ratings"),
        F.sum("rating").alias("rating_sum"),
    )


def compute_mean_ratings(totals: DataFrame) -> DataFrame:
    """Return each movie's mean numeric rating and vote count. Non-numeric ratings also count as votes."""
    return totals.select(
        "movieid",
        F.try_divide("rating_sum", "numeric_ratings").alias("average_rating"),
        "ratings",
    )


def valid_ratings(site_ratings: DataFrame) -> DataFrame:
    """Return in-range ratings with a valid timestamp as ``userid, movieid, rating, rated_at``."""
    parsed_columns = projection_barrier(
        rating=parse_site_rating("rating"), rated_at=parse_epoch_seconds("timestamp")
    )
    return site_ratings.select(*USER_MOVIE_KEYS, parsed_columns).filter(
        F.col("rating").between(*SITE_SCALE) & F.col("rated_at").isNotNull()
    )


def partition_ratings_by_user_movie(site_ratings: DataFrame) -> DataFrame:
    """Repartition the ``valid_ratings`` of a stored log by user and movie into partitions of bounded size.

    Few user-movie pairs have multiple rows, so map-side aggregation would save nothing and hold a whole input
    split in memory. After this shuffle, any grouping that includes both keys needs no further shuffle.
    """
    num_partitions = get_partition_count_for_rows(
        site_ratings.sparkSession, site_ratings.count()
    )
    return valid_ratings(site_ratings).repartition(num_partitions, *USER_MOVIE_KEYS)


def get_valid_tags(site_tags: DataFrame) -> DataFrame:
    """Return tagging events with a non-null tag and a valid timestamp as ``userid, movieid, tag, tagged_at``."""
    parsed = site_tags.select(
        *USER_MOVIE_KEYS,
        "tag",
        projection_barrier(tagged_at=parse_epoch_seconds("timestamp"))
    )
    return parsed.filter(F.col("tag").isNotNull() & F.col("tagged_at").isNotNull())


def get_latest_ratings(ratings: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Return the latest valid rating per user and movie, with any extra aggregates.

    Ties within the same second go to the higher rating.
    """
    # Pack the timestamp and rating into one exact number, which unlike a struct avoids a sort-based aggregation.
    # Every double from 0.5 to 5 is an integer multiple of 2 ** -53.
    ordering_key = F.col("rated_at").cast("decimal(19,0)") * 2**56 + (
        F.col("rating") * 2.0**53
    ).cast("long")
    latest_aggregates = [
        F.max_by("rating", ordering_key).alias("rating"),
        F.max("rated_at").alias("rated_at"),
    ]
    return ratings.groupBy(USER_MOVIE_KEYS).agg(*latest_aggregates, *extra_aggregates)


def get_latest_ratings_with_version_count(ratings: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, with the count of distinct (rating, timestamp) versions."""
    return get_latest_ratings(ratings.distinct(), F.count("*").alias("versions"))


def aggregate_ratings(ratings: DataFrame, *group_keys: Column | str) -> DataFrame:
    """Count and sum valid ratings per group.

    Pre-aggregating avoids skew by reducing even the most popular movie to one row per period.
    """
    return ratings.groupBy(*group_keys).agg(
        F.count("*").alias("ratings"), F.sum("rating").alias("rating_sum")
    )


def roll_up_rating_aggregates(
    aggregates: DataFrame, *group_keys: Column | str
) -> DataFrame:
    """Roll up the output of ``aggregate_ratings`` to a coarser grain."""
    return aggregates.groupBy(*group_keys).agg(
        F.sum("ratings").alias("ratings"), F.sum("rating_sum").alias("rating_sum")
    )


def mean_rating_expr() -> Column:
    """Return the ``mean_rating`` expression for the output of ``aggregate_ratings``."""
    return F.try_divide("rating_sum", "ratings").alias("mean_rating")


def site_genres(site_movies: DataFrame, *placeholders: str) -> DataFrame:
    """Return one row per site movie and distinct, non-empty genre."""
    genres = split_set("genres", SITE_LIST_DELIMITER, *placeholders)
    return site_movies.select("movieid", F.explode(genres).alias("genre"))
