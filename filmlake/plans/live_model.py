"""Incrementally update the movie and genre tables from title changes and new ratings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import digits
from filmlake.model.movies import MOVIE_BASE_COLUMNS, blended_rating, join_blend_inputs
from filmlake.model.tables import build_moviegenre
from filmlake.plans.rating_ledger import FilmTotals
from filmlake.plans.title_changes import TitleCatalogue, has_valid_id
from filmlake.session import run_concurrently
from filmlake.sources.batch_table import BatchTable, UpsertTable
from filmlake.sources.model_store import MODEL_SCHEMAS
from filmlake.sources.tables import SCHEMAS, Sources, conform_to_schema
from filmlake.workspace import release_staged, staged

INITIAL_BATCH_LABEL = "full build"
FILMS_SCHEMA = "imdb_id string, movieid bigint, genres string, listed boolean"


class IncrementalModel:
    """Incrementally maintained ``movie`` and ``moviegenre`` tables, stored with all of their inputs.

    Each batch updates the stored titles and per-film rating totals. Only the affected titles are then
    rebuilt, using the same code as a full refresh, and their rows are replaced in both tables.
    """

    def __init__(self, spark: SparkSession, base_path: str):
        self.spark = spark
        self.catalogue = TitleCatalogue(spark, base_path)
        self.totals = FilmTotals(spark, f"{base_path}/film_totals")
        self.votes = UpsertTable(
            spark,
            f"{base_path}/votes",
            f"imdb_id string, {SCHEMAS['title_ratings']}",
            "imdb_id",
        )
        self.films = UpsertTable(spark, f"{base_path}/films", FILMS_SCHEMA, "imdb_id")
        self.links = BatchTable(
            spark, f"{base_path}/links", SCHEMAS["site_links"], ["movieid"]
        )
        self.movie = UpsertTable(
            spark, f"{base_path}/movie", MODEL_SCHEMAS["movie"], "imdb_id"
        )
        self.moviegenre = UpsertTable(
            spark, f"{base_path}/moviegenre", MODEL_SCHEMAS["moviegenre"], "imdb_id"
        )

    def open(self, sources: Sources) -> None:
        """Initialize the model with a full load from ``sources``. No-op if already initialized."""
        links = conform_to_schema(sources["site_links"], "site_links")
        site_movies = conform_to_schema(sources["site_movies"], "site_movies")
        films = links.join(
            site_movies.withColumn("listed", F.lit(True)), "movieid", "left"
        )
        self._together(
            lambda: self.catalogue.open(sources["title_basics"]),
            lambda: self.totals.add(
                INITIAL_BATCH_LABEL, FilmTotals.of(sources["site_ratings"])
            ),
            lambda: self.votes.write(
                INITIAL_BATCH_LABEL,
                sources["title_ratings"].withColumn("imdb_id", digits("tconst")),
            ),
            lambda: self.films.write(
                INITIAL_BATCH_LABEL, films.withColumnRenamed("imdbid", "imdb_id")
            ),
            lambda: self.links.write(INITIAL_BATCH_LABEL, links),
        )
        self._store(INITIAL_BATCH_LABEL, sources, self.totals.read())

    def apply(
        self, batch_label: str, title_updates: DataFrame, site_ratings: DataFrame
    ) -> bool:
        """Apply a batch to the tables. Return False without changes if ``batch_label`` was already applied.

        Each table commits a label only once, so retrying a partially applied batch completes it.
        """
        if not self._holds(INITIAL_BATCH_LABEL):
            raise RuntimeError("Open the model before applying a batch to it.")
        if self._holds(batch_label):
            return False
        batch_totals = staged(FilmTotals.of(site_ratings), "totals")
        rated_ids = (
            self.links.lookup(batch_totals.select("movieid")).select("imdbid").dropna()
        )
        changed_ids = title_updates.filter(has_valid_id()).select(
            digits("tconst").alias("imdb_id")
        )
        affected_ids, *_ = self._together(
            lambda: staged(changed_ids.union(rated_ids).distinct(), "titles"),
            lambda: self.catalogue.merge(batch_label, title_updates),
            lambda: self.totals.add(batch_label, batch_totals),
        )

        films, titles, votes = self._together(
            lambda: staged(self.films.lookup(affected_ids), "films"),
            lambda: staged(
                self.catalogue.titles.lookup(affected_ids).drop("imdb_id"), "titles"
            ),
            lambda: self.votes.lookup(affected_ids),
        )
        inputs = {
            "title_basics": titles,
            "title_ratings": votes,
            "site_links": films.select("movieid", F.col("imdb_id").alias("imdbid")),
            "site_movies": films.filter("listed").select("movieid", "genres"),
        }
        self._store(
            batch_label,
            Sources(inputs.__getitem__),
            self.totals.lookup(films.select("movieid")),
            affected_ids,
        )
        release_staged(batch_totals, affected_ids, films, titles)
        return True

    def _holds(self, batch_label: str) -> bool:
        return self.movie.has(batch_label) and self.moviegenre.has(batch_label)

    def _store(
        self,
        batch_label: str,
        sources: Sources,
        totals: DataFrame,
        replaced_ids: DataFrame | None = None,
    ) -> None:
        movies = join_blend_inputs(sources, totals).select(
            *MOVIE_BASE_COLUMNS, blended_rating()
        )
        self._together(
            lambda: self.movie.write(batch_label, movies, replaced_ids),
            lambda: self.moviegenre.write(
                batch_label, build_moviegenre(sources), replaced_ids
            ),
        )

    def _together(self, *actions: Callable[[], object]) -> list:
        return list(
            run_concurrently(self.spark, lambda action: action(), actions).values()
        )
