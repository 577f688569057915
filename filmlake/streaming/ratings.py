"""Streaming jobs for rating events. By default, none of them drops late data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.functions.times import utc_day, utc_week
from filmlake.model.actions import (
    USER_MOVIE_KEYS,
    roll_up_rating_aggregates,
    get_latest_ratings,
    site_genres,
    aggregate_ratings,
    mean_rating_expr,
    valid_ratings,
)
from filmlake.operators.relational import create_literal_df
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.session import get_partition_count_for_rows, cached
from filmlake.sources.batch_table import BatchTable, LogTable
from filmlake.sources.tables import SCHEMAS, Sources
from filmlake.streaming.job import StreamJob, foreach_labelled_batch

RATING_AGGREGATE_SCHEMA = "ratings bigint, rating_sum double"


class RatingBlend(StreamJob):
    """Maintains each movie's blended rating by merging every batch into a ``RatingLedger``."""

    def __init__(self, spark: SparkSession, folder: str, sources: Sources):
        super().__init__(spark, folder)
        self.ledger = RatingLedger(spark, folder)
        self.ledger.open(
            sources.replacing(
                site_ratings=create_literal_df(spark, [], SCHEMAS["site_ratings"])
            )
        )

    def writer(self, site_ratings: DataFrame) -> DataStreamWriter:
        return foreach_labelled_batch(site_ratings, self.ledger.merge)

    def result(self) -> DataFrame:
        return self.ledger.ratings().select(
            "imdb_id", "ml_num_ratings", "average_rating"
        )


class CurrentRatings(StreamJob):
    """Maintains each film's mean rating, using only the latest rating from each user.

    A newer rating retracts the one it replaces, so film totals are updated with deltas and a popular film's
    ratings never need to be re-aggregated.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.standing = BatchTable(
            spark,
            f"{folder}/standing",
            "userid bigint, movieid bigint, rating double, rated_at bigint",
            USER_MOVIE_KEYS,
        )
        self.films = BatchTable(
            spark,
            f"{folder}/films",
            f"movieid bigint, {RATING_AGGREGATE_SCHEMA}, rated_at bigint",
            ["movieid"],
        )

    def writer(self, site_ratings: DataFrame) -> DataStreamWriter:
        return foreach_labelled_batch(valid_ratings(site_ratings), self.merge)

    def merge(self, label: str, ratings_df: DataFrame) -> None:
        """Upsert a batch of valid ratings and update the film totals.

        The ``standing`` table of current ratings is committed last, so a retried batch computes the same deltas.
        """
        incoming_df = get_latest_ratings(
            ratings_df.repartition(
                get_partition_count_for_rows(self.spark, ratings_df.count()),
                *USER_MOVIE_KEYS,
            )
        )
        with cached(incoming_df):
            version = F.struct("rated_at", "rating")
            existing_df = self.standing.lookup(
                incoming_df.select(USER_MOVIE_KEYS)
            ).select(*USER_MOVIE_KEYS, version.alias("held"))
            is_newer = F.col("held").isNull() | (version > F.col("held"))
            self._store_changes(
                label,
                incoming_df.join(existing_df, USER_MOVIE_KEYS, "left").filter(is_newer),
            )

    def _store_changes(self, label: str, changes_df: DataFrame) -> None:
        with cached(changes_df):
            deltas_df = changes_df.select(
                "movieid",
                F.col("held").isNull().cast("bigint").alias("ratings"),
                (F.col("rating") - F.coalesce("held.rating", F.lit(0.0))).alias(
                    "rating_sum"
                ),
                "rated_at",
            )
            existing_df = self.films.lookup(changes_df.select("movieid").distinct())
            by_film = existing_df.unionByName(deltas_df).groupBy("movieid")
            updated_df = by_film.agg(
                F.sum("ratings"), F.sum("rating_sum"), F.max("rated_at")
            ).toDF(*existing_df.columns)
            self.films.write(label, updated_df)
            self.standing.write(label, changes_df)

    def result(self) -> DataFrame:
        films_df = self.films.read().select(
            "movieid", "ratings", mean_rating_expr(), "rated_at"
        )
        return films_df.withColumnsRenamed(
            {"ratings": "raters", "rated_at": "last_rated_at"}
        )


class DailyFilmRatings(StreamJob):
    """Counts each film's distinct ratings per UTC day, assigning late rows to their event date.

    Deduplication requires retaining every rating. Ratings are stored in a table keyed by day, and each batch is
    aggregated with the stored ratings for its days, which is much cheaper than a state store lookup per row.
    If lateness is bounded, set ``max_lateness``, such as ``"60 days"``, to deduplicate with a watermark instead.
    This bounds the size of Spark's state, and rows older than the watermark are dropped.
    """

    def __init__(
        self, spark: SparkSession, folder: str, max_lateness: str | None = None
    ):
        super().__init__(spark, folder)
        self.max_lateness = max_lateness
        self.days = BatchTable(
            spark,
            f"{folder}/days",
            f"movieid bigint, day date, {RATING_AGGREGATE_SCHEMA}",
            ["movieid", "day"],
        )
        self.seen = LogTable(
            spark,
            f"{folder}/seen",
            "userid bigint, movieid bigint, rating double, rated_at bigint, day date",
            ["day"],
        )

    def writer(self, site_ratings: DataFrame) -> DataStreamWriter:
        ratings_df = valid_ratings(site_ratings).withColumn("day", utc_day("rated_at"))
        if not self.max_lateness:
            return foreach_labelled_batch(ratings_df, self.merge)
        timestamped_df = ratings_df.withColumn(
            "rated_at", F.timestamp_seconds("rated_at")
        )
        return foreach_labelled_batch(
            timestamped_df.withWatermark(
                "rated_at", self.max_lateness
            ).dropDuplicates(),
            self.add,
        )

    def merge(self, label: str, ratings_df: DataFrame) -> None:
        """Merge a batch of valid ratings with a ``day`` column, deduplicating within and across batches.

        The ``seen`` table is committed last, so a retried batch identifies the same ratings as new.
        """
        counts_by_day = dict(ratings_df.groupBy("day").count().collect())
        if not counts_by_day or self.seen.has(label):
            return
        # Safe to broadcast: ten-digit epoch seconds span fewer than 116,000 days.
        days_df = F.broadcast(
            create_literal_df(self.spark, [(day,) for day in counts_by_day], "day date")
        )
        existing_df = self.seen.lookup(
            days_df, F.col("day").between(min(counts_by_day), max(counts_by_day))
        )
        combined_df = existing_df.withColumn("is_new", F.lit(False)).unionByName(
            ratings_df.withColumn("is_new", F.lit(True))
        )
        num_partitions = get_partition_count_for_rows(
            self.spark, sum(counts_by_day.values()) + existing_df.count()
        )
        partitioned_df = combined_df.repartition(
            num_partitions, *USER_MOVIE_KEYS, "rated_at"
        )
        deduplicated_df = partitioned_df.groupBy(
            *USER_MOVIE_KEYS, "rating", "rated_at"
        ).agg(F.min("is_new").alias("is_new"))
        with cached(deduplicated_df):
            with_day_df = deduplicated_df.withColumn("day", utc_day("rated_at"))
            daily_totals_df = with_day_df.groupBy(self.days.keys).agg(
                F.count("*").alias("ratings"),
                F.sum("rating").alias("rating_sum"),
                F.max("is_new").alias("changed"),
            )
            self.days.write(label, daily_totals_df.filter("changed"))
            self.seen.write(label, with_day_df.filter("is_new"))

    def add(self, label: str, ratings_df: DataFrame) -> None:
        """Add a batch of deduplicated ratings to the daily totals.

        A batch committed before a restart is still evaluated so that the streaming state advances.
        """
        deltas_df = aggregate_ratings(ratings_df, *self.days.keys)
        with cached(deltas_df):
            deltas_df.count()
            existing_df = self.days.lookup(deltas_df.select(self.days.keys))
            self.days.write(
                label,
                roll_up_rating_aggregates(
                    existing_df.unionByName(deltas_df), *self.days.keys
                ),
            )

    def result(self) -> DataFrame:
        return self.days.read().select("movieid", "day", "ratings", mean_rating_expr())


class GenreTrends(StreamJob):
    """Maintains each site genre's rating count and mean over sliding windows of ``window_weeks``, starting every Monday.

    Each batch is pre-aggregated by film and week before it fans out to genres and windows. A streaming join would
    instead send all ratings for a hot film key to one task, since stateful queries do not adapt to skew.
    """

    def __init__(
        self, spark: SparkSession, folder: str, sources: Sources, window_weeks: int = 4
    ):
        super().__init__(spark, folder)
        self.genres = site_genres(sources["site_movies"])
        self.weeks = window_weeks
        self.windows = BatchTable(
            spark,
            f"{folder}/windows",
            f"window_start date, genre string, {RATING_AGGREGATE_SCHEMA}",
            ["window_start", "genre"],
        )

    def writer(self, site_ratings: DataFrame) -> DataStreamWriter:
        return foreach_labelled_batch(valid_ratings(site_ratings), self.merge)

    def merge(self, label: str, ratings_df: DataFrame) -> None:
        """Add a batch of valid ratings to the totals of the windows that contain them."""
        weekly_film_df = aggregate_ratings(
            ratings_df, "movieid", utc_week("rated_at").alias("week")
        )
        weekly_genre_df = roll_up_rating_aggregates(
            weekly_film_df.join(self.genres, "movieid"), "genre", "week"
        )
        window_starts = F.array(
            *[F.date_sub("week", 7 * week_offset) for week_offset in range(self.weeks)]
        )
        deltas_df = weekly_genre_df.withColumn(
            "window_start", F.explode(window_starts)
        ).drop("week")
        with cached(deltas_df):
            existing_df = self.windows.lookup(deltas_df.select(self.windows.keys))
            self.windows.write(
                label,
                roll_up_rating_aggregates(
                    existing_df.unionByName(deltas_df), *self.windows.keys
                ),
            )

    def result(self) -> DataFrame:
        return self.windows.read().select(
            "window_start", "genre", "ratings", mean_rating_expr()
        )
