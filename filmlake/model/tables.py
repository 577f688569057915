"""Build the five tables related to ``movie`` and assemble the full model.

These tables are not restricted to the ids in ``movie``: credits cover all title types, and site rows only need
a match in the link table. Strings are never trimmed, case-folded or standardised.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import (
    NULL_MARKER,
    digits,
    number,
    null_if_missing,
    parse_unsigned,
)
from filmlake.functions.times import parse_epoch_seconds
from filmlake.model.cleaning import (
    CATALOGUE_LIST_DELIMITER,
    SITE_LIST_DELIMITER,
    filter_titles_by_type,
    normalize_ids,
    split_genres,
)
from filmlake.model.movies import build_movie
from filmlake.sources.tables import Sources

DIRECTOR = "director"
ACTOR_CATEGORIES = ["actor", "actress"]


def explode_catalogue_genres(title_basics: DataFrame) -> DataFrame:
    """Explode each catalogue movie's genre list into one row per item."""
    movies = split_genres(filter_titles_by_type(title_basics), CATALOGUE_LIST_DELIMITER)
    return movies.withColumn("imdb_id", digits("tconst")).select(
        "imdb_id", F.explode("genres").alias("genre")
    )


def map_to_catalogue_ids(df: DataFrame, site_links: DataFrame) -> DataFrame:
    """Join site rows to the link table to add ``imdb_id``, dropping unmatched rows."""
    return df.join(
        site_links.select("movieid", F.col("imdbid").alias("imdb_id")), "movieid"
    )


def build_moviegenre(sources: Sources) -> DataFrame:
    """Build the moviegenre table, with each title's distinct genres from both sources."""
    site_movies = split_genres(sources["site_movies"], SITE_LIST_DELIMITER)
    site_genres = map_to_catalogue_ids(site_movies, sources["site_links"]).select(
        "imdb_id", F.explode("genres").alias("genre")
    )
    return (
        explode_catalogue_genres(sources["title_basics"])
        .unionByName(site_genres)
        .filter(F.col("genre") != NULL_MARKER)
        .distinct()
    )


def build_name(sources: Sources) -> DataFrame:
    """Build the name table, with one row per person in the catalogue."""
    people = normalize_ids(sources["name_basics"], "nconst")
    return people.select("nconst", "primaryname", "birthyear", "deathyear").toDF(
        "name_id", "name", "birth_year", "death_year"
    )


def build_castcrew(sources: Sources) -> DataFrame:
    """Build the castcrew table, with one row per credit. A person credited twice on a title appears twice."""
    credits = normalize_ids(sources["title_principals"], "nconst", "tconst")
    return credits.select("nconst", "tconst", "category").toDF(
        "name_id", "imdb_id", "category"
    )


def build_usertag(sources: Sources) -> DataFrame:
    """Build the usertag table, with one row per tagging event on a linked movie."""
    return map_to_catalogue_ids(sources["site_tags"], sources["site_links"]).select(
        "imdb_id", "tag", "timestamp"
    )


def build_genometag(sources: Sources) -> DataFrame:
    """Build the genometag table, with one row per labelled relevance score of a linked movie and no minimum score."""
    scores = sources["genome_scores"].withColumn(
        "relevance", number("relevance", "float")
    )
    # Join the labels last so that the link table join only shuffles narrow rows.
    linked_scores = map_to_catalogue_ids(scores, sources["site_links"])
    return linked_scores.join(sources["genome_tags"], "tagid").select(
        "imdb_id", "tag", "relevance"
    )


def build_model(sources: Sources, *, one_scale: bool = False) -> dict[str, DataFrame]:
    """Return all six tables as lazy DataFrames, keyed by table name."""
    return {
        "movie": build_movie(sources, one_scale=one_scale),
        "moviegenre": build_moviegenre(sources),
        "name": build_name(sources),
        "castcrew": build_castcrew(sources),
        "usertag": build_usertag(sources),
        "genometag": build_genometag(sources),
    }


def cast_name_columns(df: DataFrame) -> DataFrame:
    """Cast the name table's years to integers and convert missing values to null."""
    year_columns = {
        column: parse_unsigned(column) for column in ("birth_year", "death_year")
    }
    return df.withColumns({"name": null_if_missing("name"), **year_columns})


def cast_usertag_columns(df: DataFrame) -> DataFrame:
    """Convert the usertag table's epoch seconds to timestamps. Invalid values become null."""
    return df.withColumn(
        "timestamp", F.timestamp_seconds(parse_epoch_seconds("timestamp"))
    )
