"""Structured Streaming jobs for tag events."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from filmlake.model.actions import USER_MOVIE_KEYS, get_valid_tags, valid_ratings
from filmlake.model.tables import map_to_catalogue_ids
from filmlake.session import run_concurrently
from filmlake.sources.batch_table import BatchTable
from filmlake.sources.model_store import MODEL_SCHEMAS
from filmlake.sources.tables import SCHEMAS, Sources
from filmlake.streaming.job import StreamJob, foreach_labelled_batch

PAIRS_SCHEMA = "userid bigint, movieid bigint, tag string, tagged_at bigint, rating double, rated_at bigint"
PAIR_WINDOW_SECONDS = 3_600


class UserTagIngest(StreamJob):
    """Append incoming tags to the ``usertag`` table, routing tags with no catalogue link to ``unlinked``."""

    inputs = ("site_tags",)

    def __init__(self, spark: SparkSession, folder: str, sources: Sources):
        super().__init__(spark, folder)
        self.links = sources["site_links"]
        self.usertag = BatchTable(spark, f"{folder}/usertag", MODEL_SCHEMAS["usertag"])
        self.unlinked = BatchTable(spark, f"{folder}/unlinked", SCHEMAS["site_tags"])

    def writer(self, site_tags: DataFrame) -> DataStreamWriter:
        return foreach_labelled_batch(site_tags, self.append)

    def append(self, batch_label: str, tags: DataFrame) -> None:
        """Write a micro-batch to both tables. Writes are idempotent per label, so partial failures can be retried."""
        batches = {
            self.usertag: map_to_catalogue_ids(tags, self.links),
            self.unlinked: tags.join(self.links, "movieid", "left_anti"),
        }
        run_concurrently(
            self.spark, lambda table: table.write(batch_label, batches[table]), batches
        )

    def result(self) -> DataFrame:
        return self.usertag.read()


class TagRatingPairs(StreamJob):
    """Stream-stream join of tags and ratings for the same user and movie, at most ``within`` seconds apart.

    Both sides are kept in state to match late-arriving rows. If lateness is bounded, set ``max_lateness``
    (e.g. ``"60 days"``) to add a watermark: older state is then evicted, and rows arriving later are dropped.
    """

    inputs = ("site_tags", "site_ratings")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        within: int = PAIR_WINDOW_SECONDS,
        max_lateness: str | None = None,
    ):
        super().__init__(spark, folder)
        self.within = within
        self.max_lateness = max_lateness
        self.path = f"{folder}/pairs"

    def writer(self, site_tags: DataFrame, site_ratings: DataFrame) -> DataStreamWriter:
        tags = self._with_event_time(
            _deduplicate_with_counts(get_valid_tags(site_tags)), "tagged_at"
        )
        ratings = self._with_event_time(
            _deduplicate_with_counts(valid_ratings(site_ratings)), "rated_at"
        )

        # Adding a time bucket to the join key spreads a hot (user, movie) key across tasks and avoids comparing
        # each row with that key's full history. A tag's join window overlaps exactly two buckets.
        bucket_seconds = 2 * self.within
        first_bucket = F.floor((F.col("tagged_at") - self.within) / bucket_seconds)
        tags = tags.withColumn(
            "slot", F.explode(F.array(first_bucket, first_bucket + 1))
        ).alias("tags")
        ratings = ratings.withColumn(
            "slot", F.floor(F.col("rated_at") / bucket_seconds)
        ).alias("ratings")

        interval = F.expr(f"INTERVAL {self.within} SECONDS")
        key_conditions = [
            F.col(f"tags.{name}") == F.col(f"ratings.{name}")
            for name in (*USER_MOVIE_KEYS, "slot")
        ]
        time_condition = F.col("ratings.time").between(
            F.col("tags.time") - interval, F.col("tags.time") + interval
        )
        pairs = tags.join(ratings, [*key_conditions, time_condition])
        for side in ("tags", "ratings"):
            pairs = pairs.withColumn(
                f"{side}_copy", F.explode(F.sequence(F.lit(1), F.col(f"{side}.copies")))
            )
        pairs = pairs.select(
            "tags.userid", "tags.movieid", "tag", "tagged_at", "rating", "rated_at"
        )
        return pairs.writeStream.format("parquet").option("path", self.path)

    def result(self) -> DataFrame:
        return self.spark.read.schema(PAIRS_SCHEMA).parquet(self.path)

    def _with_event_time(self, df: DataFrame, epoch_seconds_col: str) -> DataFrame:
        df = df.withColumn("time", F.timestamp_seconds(epoch_seconds_col))
        return df.withWatermark("time", self.max_lateness) if self.max_lateness else df


def _deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows within each Arrow batch, recording the number of occurrences in ``copies``.

    Identical rows always share a join key, so a burst of duplicates would skew state onto a single task.
    A streaming aggregation is not an option because it would delay output until the watermark passes.
    """
    columns = df.columns

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(columns, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.select([*columns, "count_all"]).rename_columns(
                [*columns, "copies"]
            ).to_batches()

    return df.mapInArrow(
        deduplicate_batches,
        ", ".join(
            f"{name} {dtype}" for name, dtype in [*df.dtypes, ("copies", "bigint")]
        ),
    )
