"""Streaming sessionisation of each user's ratings, with support for arbitrarily late events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.model.actions import mean_rating_expr, valid_ratings
from filmlake.session import cached
from filmlake.sources.batch_table import BatchTable
from filmlake.streaming.job import StreamJob, foreach_labelled_batch

SCHEMA = "userid bigint, started_at bigint, ended_at bigint, ratings bigint, rating_sum double"
SESSION_GAP_SECONDS = 1_800


class RatingSessions(StreamJob):
    """Maintains a table of user sessions in which consecutive ratings are at most ``gap_seconds`` apart.

    Spark's ``session_window`` either emits a session only after the watermark closes it or rewrites all sessions
    in every batch. This job merges each batch with the stored sessions of its users instead, so open sessions are
    visible immediately, a late rating can still merge two sessions, and only changed sessions are written.
    """

    def __init__(
        self, spark: SparkSession, folder: str, gap_seconds: int = SESSION_GAP_SECONDS
    ):
        super().__init__(spark, folder)
        self.gap = gap_seconds
        self.sessions = BatchTable(
            spark, f"{folder}/sessions", SCHEMA, ["userid", "started_at"]
        )

    def writer(self, site_ratings: DataFrame) -> DataStreamWriter:
        return foreach_labelled_batch(valid_ratings(site_ratings), self.merge)

    def result(self) -> DataFrame:
        sessions_df = self.sessions.read().filter(F.col("ratings") > 0)
        return sessions_df.select(
            "userid", "started_at", "ended_at", "ratings", mean_rating_expr()
        )

    def merge(self, label: str, ratings_df: DataFrame) -> None:
        """Merge a batch of valid ratings into the stored sessions."""
        incoming_df = self._spans(ratings_df).withColumn("is_new", F.lit(True))
        with cached(incoming_df):
            # File statistics let the scan skip files whose sessions are all too old to merge. A late rating
            # widens the scan, but only that user's older sessions are included in the merge.
            cutoffs_df = incoming_df.groupBy("userid").agg(
                (F.min("started_at") - self.gap).alias("reach")
            )
            scan_filter = F.col("ended_at") >= (
                cutoffs_df.agg(F.min("reach")).first()[0] or 0
            )
            existing_df = self.sessions.lookup(
                cutoffs_df.select("userid"), scan_filter
            ).join(cutoffs_df, "userid")
            existing_df = existing_df.filter(
                (F.col("ratings") > 0) & (F.col("ended_at") >= F.col("reach"))
            ).drop("reach")
            intervals_df = self._with_session(
                existing_df.withColumn("is_new", F.lit(False)).unionByName(incoming_df)
            )
            self._store_changes(label, intervals_df)

    def _store_changes(self, label: str, intervals_df: DataFrame) -> None:
        """Upsert sessions with new intervals. A session merged into another gets a tombstone with zero ratings."""
        with cached(intervals_df):
            sessions_df = intervals_df.groupBy("userid", "session").agg(
                *_session_merge_aggregates(), F.bool_or("is_new").alias("is_new")
            )
            tombstones_df = intervals_df.filter(
                ~F.col("is_new") & (F.col("started_at") != F.col("session"))
            )
            tombstones_df = tombstones_df.withColumns(
                {"ratings": F.lit(0), "rating_sum": F.lit(0.0)}
            )
            self.sessions.write(
                label, sessions_df.filter("is_new").unionByName(tombstones_df)
            )

    def _spans(self, ratings_df: DataFrame) -> DataFrame:
        """Pre-aggregate ratings into one interval per user and time bucket of ``self.gap`` seconds.

        A user's ratings within a bucket always share a session. This limits even the most active user to one
        row per bucket for the window functions in ``_with_session``.
        """
        events_df = ratings_df.select(
            "userid", "rated_at", "rated_at", F.lit(1), "rating"
        )
        events_df = events_df.toDF(
            "userid", "started_at", "ended_at", "ratings", "rating_sum"
        )
        time_bucket = F.floor(F.col("started_at") / self.gap).alias("slot")
        return (
            events_df.groupBy("userid", time_bucket)
            .agg(*_session_merge_aggregates())
            .drop("slot")
        )

    def _with_session(self, intervals_df: DataFrame) -> DataFrame:
        """Add a ``session`` column containing the start time of each interval's session."""
        user_window = Window.partitionBy("userid").orderBy("started_at")
        previous_max_end = F.max("ended_at").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = previous_max_end.isNull() | (
            F.col("started_at") - previous_max_end > self.gap
        )
        intervals_df = intervals_df.withColumn(
            "session", F.when(is_session_start, F.col("started_at"))
        )
        return intervals_df.withColumn("session", F.max("session").over(user_window))


def _session_merge_aggregates() -> list[Column]:
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("ratings").alias("ratings"),
        F.sum("rating_sum").alias("rating_sum"),
    ]
