"""Queries that replay the logs in a folder of source tables through a streaming job and return its final result."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.sources.tables import read_parquet_sources
from filmlake.streaming.job import replay
from filmlake.streaming.ratings import (
    CurrentRatings,
    DailyFilmRatings,
    GenreTrends,
    RatingBlend,
)
from filmlake.streaming.sessions import RatingSessions
from filmlake.streaming.tags import TagRatingPairs, UserTagIngest
from filmlake.workspace import create_scratch_folder


def stream_rating_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blended movie ratings, updated incrementally from the rating stream."""
    sources = read_parquet_sources(spark, data_dir)
    return replay(
        RatingBlend(spark, create_scratch_folder(spark, "blend"), sources), sources
    )


def stream_usertag_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usertag table, built by appending incoming tag files exactly once."""
    sources = read_parquet_sources(spark, data_dir)
    return replay(
        UserTagIngest(spark, create_scratch_folder(spark, "usertag"), sources), sources
    )


def stream_current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's mean rating, using only the latest rating from each user."""
    return replay(
        CurrentRatings(spark, create_scratch_folder(spark, "standing")),
        read_parquet_sources(spark, data_dir),
    )


def stream_daily_film_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate deduplicated ratings per film and day, assigning late rows to their event date."""
    return replay(
        DailyFilmRatings(spark, create_scratch_folder(spark, "days")),
        read_parquet_sources(spark, data_dir),
    )


def stream_genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's rating count and mean over four-week sliding windows."""
    sources = read_parquet_sources(spark, data_dir)
    return replay(
        GenreTrends(spark, create_scratch_folder(spark, "trends"), sources), sources
    )


def stream_rating_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each user's ratings into sessions to distinguish bulk rating from rating after a viewing."""
    return replay(
        RatingSessions(spark, create_scratch_folder(spark, "sessions")),
        read_parquet_sources(spark, data_dir),
    )


def stream_tag_rating_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each tag to the same user's ratings of that film made at around the same time."""
    return replay(
        TagRatingPairs(spark, create_scratch_folder(spark, "pairs")),
        read_parquet_sources(spark, data_dir),
    )
