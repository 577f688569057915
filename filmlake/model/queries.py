"""Queries that build the model's tables and intermediate results from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmlake.model import actions, cleaning, movies, tables
from filmlake.operators.relational import union_all
from filmlake.sources.tables import Sources, read_parquet_sources, read_source


def filter_title_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue movies, excluding shorts, episodes and other title types."""
    return cleaning.filter_titles_by_type(read_source(spark, data_dir, "title_basics"))


def movie_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return catalogue movies with the model's ids and column names, before ratings are joined."""
    return movies.select_catalogue_movies(read_source(spark, data_dir, "title_basics"))


def split_title_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split site titles such as ``Name (1995)`` into title and year using both the loose and strict rules."""
    return cleaning.parse_site_titles(read_source(spark, data_dir, "site_movies"))


def split_genres_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each site movie's genre list into rows with zero-based positions."""
    site_movies = cleaning.split_genres(
        read_source(spark, data_dir, "site_movies"), cleaning.SITE_LIST_DELIMITER
    )
    return site_movies.select(
        "movieid", F.posexplode("genres").alias("item_no", "genre")
    )


def split_genres_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each catalogue title's genre list into rows with zero-based positions."""
    titles = read_source(spark, data_dir, "title_basics")
    titles = cleaning.split_genres(titles, cleaning.CATALOGUE_LIST_DELIMITER)
    return titles.select("tconst", F.posexplode("genres").alias("item_no", "genre"))


def explode_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per catalogue movie and listed genre, before the site's genres are merged in."""
    return tables.explode_catalogue_genres(read_source(spark, data_dir, "title_basics"))


def normalize_title_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every title id in the title, credit and rating tables to its digits-only join key."""
    table_names = ["title_basics", "title_principals", "title_ratings"]
    return _build_id_mapping(
        read_parquet_sources(spark, data_dir), table_names, "tconst", "imdb_id"
    )


def normalize_name_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map every person id in the name and credit tables to its digits-only join key."""
    table_names = ["name_basics", "title_principals"]
    return _build_id_mapping(
        read_parquet_sources(spark, data_dir), table_names, "nconst", "name_id"
    )


def rating_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean rating and rating count for each site movie."""
    return actions.compute_mean_ratings(
        actions.compute_rating_totals(read_source(spark, data_dir, "site_ratings"))
    )


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid rating per user and movie, with its version count."""
    ratings = actions.partition_ratings_by_user_movie(
        read_source(spark, data_dir, "site_ratings")
    )
    return actions.get_latest_ratings_with_version_count(ratings)


def movie_rating_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie with the inputs to its blended rating: both sources' mean ratings and vote counts."""
    return movies.cast_site_count_to_int(
        movies.build_rating_inputs(read_parquet_sources(spark, data_dir))
    )


def movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie table, with a vote-weighted blend of both sources' ratings."""
    return movies.build_movie(read_parquet_sources(spark, data_dir))


def moviegenre_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genres from both sources, merged by catalogue id."""
    return tables.build_moviegenre(read_parquet_sources(spark, data_dir))


def name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name table, with one row per person."""
    return tables.build_name(read_parquet_sources(spark, data_dir))


def castcrew_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credits that link people to titles."""
    return tables.build_castcrew(read_parquet_sources(spark, data_dir))


def usertag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's tagging events, mapped to catalogue ids."""
    return tables.build_usertag(read_parquet_sources(spark, data_dir))


def genometag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the site's tag relevance scores and labels, mapped to catalogue ids."""
    return tables.build_genometag(read_parquet_sources(spark, data_dir))


def typed_movie_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie table with typed columns, nulls for missing values, one rating scale and a vote count."""
    return movies.build_typed_movie(read_parquet_sources(spark, data_dir))


def typed_name_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name table with integer years and nulls for missing values."""
    return tables.cast_name_columns(name_table(spark, data_dir))


def typed_usertag_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usertag table with epoch seconds converted to timestamps."""
    return tables.cast_usertag_columns(usertag_table(spark, data_dir))


def _build_id_mapping(
    sources: Sources, table_names: list[str], raw_column: str, key_column: str
) -> DataFrame:
    ids = union_all(
        sources[name].select(F.lit(name).alias("source"), raw_column)
        for name in table_names
    )
    return cleaning.normalize_ids(
        ids.withColumn(key_column, F.col(raw_column)), key_column
    )
