"""Profiling, validation and audit queries over a directory of source tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.functions.parsing import digits
from filmlake.model.movies import build_movie
from filmlake.model.tables import DIRECTOR, build_model, build_name
from filmlake.operators.relational import union_with_labels
from filmlake.quality import checks, integrity, links, profiling
from filmlake.sources.tables import (
    CATALOGUE_SCHEMAS,
    SITE_SCHEMAS,
    SOURCE_TABLES,
    Sources,
    read_parquet_sources,
)

# Columns whose distinct values show the title types and each source's rating scale.
CATEGORICAL_COLUMNS = [
    ("title_basics", "titletype"),
    ("title_ratings", "averagerating"),
    ("site_ratings", "rating"),
]


def source_preview(
    spark: SparkSession, data_dir: str, catalogue_rows: int = 10, site_rows: int = 5
) -> DataFrame:
    """Return a deterministic preview of every source table."""
    sources = read_parquet_sources(spark, data_dir)
    row_limits = {
        name: catalogue_rows if name in CATALOGUE_SCHEMAS else site_rows
        for name in SOURCE_TABLES
    }
    return union_with_labels(
        "source",
        {
            name: profiling.preview(sources[name], row_limits[name])
            for name in row_limits
        },
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the title type and both rating columns."""
    sources = read_parquet_sources(spark, data_dir)
    counts = {
        f"{table}.{name}": profiling.value_counts(sources[table], name)
        for table, name in CATEGORICAL_COLUMNS
    }
    return union_with_labels("source_column", counts)


def point_lookup(
    spark: SparkSession,
    data_dir: str,
    tconst: str = "tt0000001",
    category: str = DIRECTOR,
) -> DataFrame:
    """Spot-check one title's credits across the tables of both sources."""
    return links.trace_credits(read_parquet_sources(spark, data_dir), tconst, category)


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, null markers, distinct values and maximum length for every source column."""
    sources = read_parquet_sources(spark, data_dir)
    return profiling.profile_columns({name: sources[name] for name in SOURCE_TABLES})


def check_blank_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies and people with a null or empty ID."""
    return _run_check_per_table(
        read_parquet_sources(spark, data_dir), checks.blank_keys
    )


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct movie and person IDs that have duplicates."""
    return _run_check_per_table(
        read_parquet_sources(spark, data_dir), checks.key_summary
    ).drop("blank_rows")


def check_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the row counts of the movie and name tables against their sources."""
    sources = read_parquet_sources(spark, data_dir)
    tables = _build_checked_tables(sources)
    source_dfs = checks.get_source_rows(sources)
    counts = {
        name: checks.compare_row_counts(tables[name], source_dfs[name])
        for name in tables
    }
    return union_with_labels("table_name", counts)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the six quality checks that must pass before the model is written."""
    sources = read_parquet_sources(spark, data_dir)
    return checks.check_model(_build_checked_tables(sources), sources)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find blank and duplicate source IDs that would fail the checks or cause join fan-out in the model."""
    sources = read_parquet_sources(spark, data_dir)
    keys = {
        "title_basics": digits("tconst"),
        "title_ratings": digits("tconst"),
        "title_updates": digits("tconst"),
        "name_basics": digits("nconst"),
        "site_links": F.col("imdbid"),
    }
    return checks.find_invalid_keys(
        {name: sources[name].select(key) for name, key in keys.items()}
    )


def orphan_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model rows that reference a missing movie or person, and orphan source rows that the build drops."""
    sources = read_parquet_sources(spark, data_dir)
    return integrity.count_orphans(
        build_model(sources) | {name: sources[name] for name in SITE_SCHEMAS}
    )


def crew_credit_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the credits file and the crew file, which the model ignores."""
    sources = read_parquet_sources(spark, data_dir)
    return integrity.compare_crew_with_credits(
        sources["title_crew"], sources["title_principals"], sources["title_basics"]
    )


def link_agreement_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each link refers to the same film in both sources."""
    sources = read_parquet_sources(spark, data_dir)
    return links.audit_links(
        sources["site_links"], sources["site_movies"], sources["title_basics"]
    )


def match_unlinked_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose catalogue IDs for unlinked site films by fuzzy matching on title and year."""
    sources = read_parquet_sources(spark, data_dir)
    return links.propose_links(
        sources["site_links"], sources["site_movies"], sources["title_basics"]
    )


def _build_checked_tables(sources: Sources) -> dict[str, DataFrame]:
    return {"movie": build_movie(sources), "name": build_name(sources)}


def _run_check_per_table(
    sources: Sources, check: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    tables = _build_checked_tables(sources)
    return union_with_labels(
        "table_name",
        {name: check(tables[name], key) for name, key in checks.PRIMARY_KEYS.items()},
    )
