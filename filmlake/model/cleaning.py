"""Cleaning transformations for source tables. None requires a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions import titles
from filmlake.functions.parsing import digits, split_list

MOVIE_TITLE_TYPE = "movie"
CATALOGUE_LIST_DELIMITER = ","
SITE_LIST_DELIMITER = "|"


def filter_titles_by_type(
    title_basics: DataFrame, title_type: str = MOVIE_TITLE_TYPE
) -> DataFrame:
    """Filter catalogue titles by an exact, case-sensitive match on title type."""
    return title_basics.filter(F.col("titletype") == title_type)


def normalize_ids(df: DataFrame, *id_columns: str) -> DataFrame:
    """Reduce catalogue ids to their digits to match the format of the site's link table."""
    return df.withColumns({name: digits(name) for name in id_columns})


def split_genres(df: DataFrame, delimiter: str) -> DataFrame:
    """Split the delimited ``genres`` string into an array."""
    return df.withColumn("genres", split_list("genres", delimiter))


def parse_site_titles(site_movies: DataFrame) -> DataFrame:
    """Parse each site movie's title and year using both the loose and strict rules."""
    return site_movies.select(
        "movieid",
        titles.loose_title("title").alias("title"),
        titles.loose_year("title").alias("year"),
        titles.strict_title("title").alias("strict_title"),
        titles.strict_year("title").alias("strict_year"),
    )
