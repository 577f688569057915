"""Schemas and Parquet I/O for the raw tables of the two sources: a film catalogue and a rating site."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from filmlake.session import run_concurrently
from filmlake.sources.parquet import overwrite_table

TITLE_SCHEMA = (
    "tconst string, titletype string, primarytitle string, originaltitle string, isadult string, "
    "startyear string, endyear string, runtimeminutes string, genres string"
)

CATALOGUE_SCHEMAS = {
    "title_basics": TITLE_SCHEMA,
    "title_ratings": "tconst string, averagerating string, numvotes string",
    "title_principals": (
        "tconst string, ordering string, nconst string, category string, job string, characters string"
    ),
    "title_crew": "tconst string, directors string, writers string",
    "name_basics": (
        "nconst string, primaryname string, birthyear string, deathyear string, "
        "primaryprofession string, knownfortitles string"
    ),
}

SITE_SCHEMAS = {
    "site_movies": "movieid bigint, title string, genres string",
    "site_links": "movieid bigint, imdbid string",
    "site_ratings": "userid bigint, movieid bigint, rating string, timestamp string",
    "site_tags": "userid bigint, movieid bigint, tag string, timestamp string",
    "genome_scores": "movieid bigint, tagid bigint, relevance string",
    "genome_tags": "tagid bigint, tag string",
}

# The eleven tables in a full load. Weekly title updates are delivered separately.
SOURCE_TABLES = [*CATALOGUE_SCHEMAS, *SITE_SCHEMAS]

SCHEMAS = {
    **CATALOGUE_SCHEMAS,
    **SITE_SCHEMAS,
    "title_updates": f"updateid bigint, delivered date, changed timestamp, {TITLE_SCHEMA}",
}


def parse_column_names(schema: str) -> list[str]:
    """Return the column names from a flat DDL schema string such as those above."""
    return [field.split()[0] for field in schema.split(",")]


class Sources:
    """Provides the raw tables by name. Tables are loaded lazily, so a job requires only those it reads."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> "Sources":
        """Return a copy of these sources with the named tables overridden."""
        return Sources(
            lambda name: overrides[name] if name in overrides else self[name]
        )


def read_source(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a raw table from ``<folder>/<name>.parquet``. The explicit schema avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_parquet_sources(spark: SparkSession, folder: str) -> Sources:
    """Return the raw tables stored as Parquet in ``folder``."""
    return Sources(lambda name: read_source(spark, folder, name))


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast columns to match a raw table's schema, filling missing columns with nulls."""
    schema = StructType.fromDDL(SCHEMAS[name])
    df = df.withColumns(
        {column: F.lit(None) for column in schema.names if column not in df.columns}
    )
    return df.select(
        [
            F.col(field.name).try_cast(field.dataType).alias(field.name)
            for field in schema
        ]
    )


def write_parquet_sources(spark: SparkSession, sources: Sources, folder: str) -> None:
    """Write the tables of a full load as Parquet for ``read_parquet_sources``."""

    def write_table(name: str) -> None:
        overwrite_table(
            conform_to_schema(sources[name], name), f"{folder}/{name}.parquet"
        )

    run_concurrently(spark, write_table, SOURCE_TABLES)
