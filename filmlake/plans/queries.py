"""Entry points for the write jobs. Each reads a directory of source tables and reads its result back from storage.

If ``output`` is omitted, a job writes to scratch storage that lasts until the application ends.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.analysis import stored
from filmlake.analysis.people import count_credits_by_genre
from filmlake.model.movies import build_movie, build_typed_movie, cast_site_count_to_int
from filmlake.model.tables import build_castcrew, build_model, build_moviegenre
from filmlake.operators.relational import union_with_labels, create_literal_df
from filmlake.plans.campaigns import find_campaign_accounts, purge_accounts
from filmlake.plans.dashboard import Dashboard
from filmlake.plans.mart import film_mart
from filmlake.plans.rating_archive import RatingArchive
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.plans.refresh import refresh_model
from filmlake.plans.title_changes import (
    TitleCatalogue,
    find_changed_movies,
    build_title_history,
)
from filmlake.plans.validation import validate_ratings
from filmlake.quality.checks import QualityError
from filmlake.session import run_concurrently
from filmlake.sources.model_store import (
    ModelStore,
    write_colocated_tables,
    stage_tables,
)
from filmlake.sources.parquet import overwrite_table
from filmlake.sources.tables import read_parquet_sources, read_source
from filmlake.workspace import release_staged, create_scratch_folder

FULL_LOG_LABEL = "whole log"


def parquet_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the movie table to the model store and read it back."""
    store = ModelStore(spark, output or create_scratch_folder(spark, "model"))
    store.write(
        stage_tables(spark, movie=build_movie(read_parquet_sources(spark, data_dir)))
    )
    return store.read("movie")


def range_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the model and report each table's three key ranges, computed from the output files."""
    store = ModelStore(spark, output or create_scratch_folder(spark, "model"))
    tables = stage_tables(spark, **build_model(read_parquet_sources(spark, data_dir)))
    store.write(tables)
    release_staged(*tables.values())
    return union_with_labels(
        "table_name", {name: store.describe_ranges(name) for name in tables}
    )


def stored_model_analyses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored model and run the four standard analyses on it. Return no rows if a quality check fails."""
    output_dir = output or create_scratch_folder(spark, "model")
    try:
        refresh_model(
            read_parquet_sources(spark, data_dir), ModelStore(spark, output_dir)
        )
    except QualityError:
        return create_literal_df(spark, [], stored.REPORT_SCHEMA)
    return stored.build_combined_report(ModelStore(spark, output_dir))


def colocated_model_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count credits by genre and category using colocated tables that join on title without a shuffle."""
    sources = read_parquet_sources(spark, data_dir)
    tables = {
        "movie": build_movie(sources),
        "moviegenre": build_moviegenre(sources),
        "castcrew": build_castcrew(sources),
    }
    return count_credits_by_genre(
        **write_colocated_tables(
            spark, tables, output or create_scratch_folder(spark, "colocated")
        )
    )


def rating_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid ratings with typed columns and return the quarantined ratings with their rejection reasons."""
    site_ratings = read_source(spark, data_dir, "site_ratings")
    return validate_ratings(
        site_ratings, output or create_scratch_folder(spark, "ratings")
    )["quarantine"]


def purge_campaign_ratings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Purge the accounts behind rating bursts and return each stored movie's rating before and after."""
    sources = read_parquet_sources(spark, data_dir)
    output_dir = output or create_scratch_folder(spark, "purge")
    archive = RatingArchive(spark, f"{output_dir}/archive")
    ledger = RatingLedger(spark, f"{output_dir}/ledger")
    archive.append(FULL_LOG_LABEL, sources["site_ratings"])
    ledger.open(sources)
    pre_purge_df = ledger.movies.read().select(
        "row_id", "ml_num_ratings", "average_rating"
    )
    purge_accounts(find_campaign_accounts(sources["site_ratings"]), archive, ledger)

    movies = ledger.movies.read().join(
        pre_purge_df.toDF("row_id", "old_count", "old_rating"), "row_id"
    )
    removed_count = F.zeroifnull("old_count") - F.zeroifnull("ml_num_ratings")
    movies = cast_site_count_to_int(movies.withColumn("removed_ratings", removed_count))
    return movies.select(
        "imdb_id", "removed_ratings", "ml_num_ratings", "old_rating", "average_rating"
    )


def weekly_title_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge all weekly change batches into the stored catalogue and return its movies."""
    sources = read_parquet_sources(spark, data_dir)
    catalogue = TitleCatalogue(
        spark, output or create_scratch_folder(spark, "catalogue")
    )
    catalogue.open(sources["title_basics"])
    catalogue.merge_deliveries(sources["title_updates"])
    return catalogue.movies()


def title_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return every version of each title with its validity period."""
    sources = read_parquet_sources(spark, data_dir)
    versions = build_title_history(sources["title_basics"], sources["title_updates"])
    return overwrite_table(
        versions,
        f"{output or create_scratch_folder(spark, 'history')}/title_history.parquet",
    )


def catalogue_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movies inserted, deleted or updated by the weekly batches."""
    sources = read_parquet_sources(spark, data_dir)
    return find_changed_movies(sources["title_basics"], sources["title_updates"])


def daily_dashboard(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish all daily rating activity by genre, then republish the last day, which may be incomplete."""
    sources = read_parquet_sources(spark, data_dir)
    output_dir = output or create_scratch_folder(spark, "dashboard")
    archive = RatingArchive(spark, f"{output_dir}/archive")
    dashboard = Dashboard(spark, f"{output_dir}/dashboard")
    dashboard.use_genres(sources)
    writers = [partial(archive.append, FULL_LOG_LABEL), dashboard.publish_all]
    run_concurrently(spark, lambda write: write(sources["site_ratings"]), writers)
    if last_day := dashboard.last_day():
        dashboard.publish_day(archive, last_day)
    return dashboard.read()


def film_mart_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export one denormalized row per movie for the warehouse, with its genres, directors and top tags."""
    sources = read_parquet_sources(spark, data_dir)
    mart = film_mart(build_typed_movie(sources), build_model(sources))
    return overwrite_table(
        mart, f"{output or create_scratch_folder(spark, 'mart')}/film_mart.parquet"
    )
