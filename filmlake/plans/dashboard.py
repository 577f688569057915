"""Build and publish the dashboard table of daily rating activity by genre."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from filmlake.functions.times import utc_day
from filmlake.model.actions import aggregate_ratings, mean_rating_expr, valid_ratings
from filmlake.model.tables import build_moviegenre
from filmlake.plans.rating_archive import RatingArchive
from filmlake.session import get_partition_count_for_rows, get_shuffle_partitions
from filmlake.sources.files import Folder
from filmlake.sources.parquet import replace_partitions, overwrite_table
from filmlake.sources.tables import Sources, parse_column_names
from filmlake.workspace import release_staged, staged

SCHEMA = (
    "day date, genre string, ratings bigint, raters bigint, mean_rating double, "
    "week_ratings bigint, week_mean double"
)
TRAILING_DAYS = 6


def film_genres(sources: Sources) -> DataFrame:
    """Map each site ``movieid`` to every ``genre`` of its linked title in the model."""
    genres = sources["site_links"].join(
        build_moviegenre(sources), F.col("imdbid") == F.col("imdb_id")
    )
    return genres.select(F.col("movieid").try_cast("bigint"), "genre")


def compute_genre_activity(site_ratings: DataFrame, genres: DataFrame) -> DataFrame:
    """Compute rating count, distinct raters and mean per UTC day and genre, plus a rolling 7-day count and mean."""
    ratings = valid_ratings(site_ratings).withColumn("day", utc_day("rated_at"))
    # A hash join builds on the much smaller genres and streams the ratings; sort-merge would buffer and sort them.
    genre_ratings = ratings.join(genres.hint("shuffle_hash"), "movieid")
    # Most raters have one row per day and genre, so shuffle into bounded-size partitions before aggregating.
    num_partitions = get_partition_count_for_rows(
        site_ratings.sparkSession, site_ratings.count()
    )
    rater_totals = aggregate_ratings(
        genre_ratings.repartition(num_partitions, "day", "userid"),
        "day",
        "genre",
        "userid",
    )
    daily_totals = rater_totals.groupBy("day", "genre").agg(
        F.sum("ratings").alias("ratings"),
        F.count("*").alias("raters"),
        F.sum("rating_sum").alias("rating_sum"),
    )
    week_window = (
        Window.partitionBy("genre")
        .orderBy(F.unix_date("day"))
        .rangeBetween(-TRAILING_DAYS, 0)
    )
    return daily_totals.select(
        "day",
        "genre",
        "ratings",
        "raters",
        mean_rating_expr(),
        F.sum("ratings").over(week_window).alias("week_ratings"),
        (
            F.sum("rating_sum").over(week_window) / F.sum("ratings").over(week_window)
        ).alias("week_mean"),
    )


class Dashboard:
    """The published ``days`` table, partitioned by day, and the ``film_genres`` lookup used to aggregate ratings."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._genres = Folder(spark, f"{path}/film_genres")

    def use_genres(self, sources: Sources) -> None:
        """Overwrite the genre lookup from ``sources`` for use in subsequent publishes."""
        overwrite_table(film_genres(sources), self._genres.path)

    def publish_all(self, site_ratings: DataFrame) -> None:
        """Recompute and overwrite all day partitions."""
        activity_df = compute_genre_activity(site_ratings, self._stored_genres())
        overwrite_table(
            activity_df.repartition(get_shuffle_partitions(self.spark), "day"),
            f"{self.path}/days",
            "day",
        )

    def publish_day(self, archive: RatingArchive, day: date) -> None:
        """Rebuild one day's partition from its trailing week in the archive, e.g. after late-arriving ratings."""
        week_ratings = archive.read(
            [day - timedelta(offset) for offset in range(TRAILING_DAYS + 1)]
        )
        activity_df = compute_genre_activity(
            week_ratings, self._stored_genres()
        ).filter(F.col("day") == day)
        activity_df = staged(activity_df.hint("rebalance"), "dashboard")
        if activity_df.isEmpty():
            overwrite_table(activity_df.drop("day"), f"{self.path}/days/day={day}")
        else:
            replace_partitions(activity_df, f"{self.path}/days", "day")
        release_staged(activity_df)

    def last_day(self) -> date | None:
        days = Folder(self.spark, f"{self.path}/days").partitions("day")
        return date.fromisoformat(max(days)) if days else None

    def read(self) -> DataFrame:
        return (
            self.spark.read.schema(SCHEMA)
            .parquet(f"{self.path}/days")
            .select(parse_column_names(SCHEMA))
        )

    def _stored_genres(self) -> DataFrame:
        return self.spark.read.schema("movieid bigint, genre string").parquet(
            self._genres.path
        )
