"""Incrementally update the blended movie ratings from batches of new ratings."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.aggregates import sum_columns
from filmlake.model.actions import compute_rating_totals
from filmlake.model.movies import (
    BLEND_INPUT_COLUMNS,
    blended_rating,
    join_blend_inputs,
    compute_site_blend_inputs,
    cast_site_count_to_int,
)
from filmlake.session import cached
from filmlake.sources.batch_table import BatchTable
from filmlake.sources.model_store import MODEL_SCHEMAS
from filmlake.sources.tables import Sources
from filmlake.workspace import release_staged, staged

TOTALS_SCHEMA = (
    "movieid bigint, ratings bigint, numeric_ratings bigint, rating_sum double"
)
MOVIES_SCHEMA = (
    f"movieid bigint, row_id bigint, {MODEL_SCHEMAS['movie']}, "
    "imdb_avg_rating double, imdb_num_ratings int, ml_avg_rating double, ml_num_ratings bigint"
)
INITIAL_BATCH_LABEL = "opening balance"


class FilmTotals(BatchTable):
    """Per-film output of ``compute_rating_totals``. Sums and counts are additive, so old ratings are never reread."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, TOTALS_SCHEMA, keys=["movieid"])

    @staticmethod
    def of(site_ratings: DataFrame) -> DataFrame:
        """Aggregate ratings into per-film totals."""
        return _with_integer_ids(compute_rating_totals(site_ratings))

    def add(self, batch_label: str, totals: DataFrame) -> None:
        """Add a batch's totals to the stored per-film totals. No-op if the batch was already applied."""
        combined_df = self.lookup(totals.select("movieid")).unionByName(totals)
        self.write(
            batch_label,
            combined_df.groupBy("movieid").agg(
                *sum_columns({name: name for name in totals.columns[1:]})
            ),
        )


class RatingLedger:
    """Per-film rating totals, plus a movie table holding each blended rating and its inputs from both sources.

    Merging a batch needs only its rows and the stored totals, and reads and writes only the affected
    films. The result matches a full rebuild over all ratings.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.totals = FilmTotals(spark, f"{base_path}/film_totals")
        self.movies = BatchTable(
            spark,
            f"{base_path}/movie_ratings",
            MOVIES_SCHEMA,
            keys=["movieid", "row_id"],
        )

    def open(self, sources: Sources) -> None:
        """Initialize the ledger with a full load from ``sources``. No-op if already initialized."""
        self.totals.write(INITIAL_BATCH_LABEL, FilmTotals.of(sources["site_ratings"]))
        if self.movies.has(INITIAL_BATCH_LABEL):
            return
        movies = _with_integer_ids(join_blend_inputs(sources, self.totals.read()))
        # Rows may be exact duplicates before the key checks, so add a surrogate key and stage it to keep it stable.
        movies = staged(
            movies.select(
                "*", F.monotonically_increasing_id().alias("row_id"), blended_rating()
            ),
            "movies",
        )
        self.movies.write(INITIAL_BATCH_LABEL, movies)
        release_staged(movies)

    def merge(self, batch_label: str, site_ratings: DataFrame) -> bool:
        """Merge a batch of ratings. Return False without changes if ``batch_label`` was already merged.

        Totals are committed first and blended ratings are derived from them, so retrying a merge that was
        interrupted between the two steps completes it without double counting.
        """
        if not self.movies.has(INITIAL_BATCH_LABEL):
            raise RuntimeError("Open the ledger before merging into it.")
        if self.movies.has(batch_label):
            return False
        batch_totals = FilmTotals.of(site_ratings)
        with cached(batch_totals):
            self.totals.add(batch_label, batch_totals)
            return self._blend_again(batch_label, batch_totals.select("movieid"))

    def restate(self, movie_ids: DataFrame, site_ratings: DataFrame) -> None:
        """Overwrite the totals for the materialized ``movie_ids`` from ``site_ratings``, which may be empty."""
        batch_label = f"restatement {uuid.uuid4()}"
        totals = movie_ids.join(FilmTotals.of(site_ratings), "movieid", "left").fillna(
            0, ["ratings", "numeric_ratings"]
        )
        self.totals.write(batch_label, totals)
        self._blend_again(batch_label, movie_ids)

    def _blend_again(self, batch_label: str, movie_ids: DataFrame) -> bool:
        blend_inputs = compute_site_blend_inputs(
            self.totals.lookup(movie_ids).filter(F.col("ratings") > 0)
        )
        affected_movies = self.movies.lookup(movie_ids).drop(
            "ml_avg_rating", "ml_num_ratings", "average_rating"
        )
        return self.movies.write(
            batch_label,
            affected_movies.join(blend_inputs, "movieid", "left").select(
                "*", blended_rating()
            ),
        )

    def ratings(self) -> DataFrame:
        """Return the ID, the four blend inputs and the blended rating for each row of the movie table."""
        return cast_site_count_to_int(
            self.movies.read().select("imdb_id", *BLEND_INPUT_COLUMNS, "average_rating")
        )


def _with_integer_ids(df: DataFrame) -> DataFrame:
    """Cast ``movieid`` to bigint, since site IDs read from delimited files are strings."""
    return df.withColumn("movieid", F.col("movieid").try_cast("bigint"))
