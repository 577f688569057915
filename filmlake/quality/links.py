"""Record linkage between site films and catalogue titles: spot checks, link audits and fuzzy matching."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import digits, projection_barrier, parse_unsigned
from filmlake.functions.titles import title_match_key, strict_year
from filmlake.model.cleaning import MOVIE_TITLE_TYPE, filter_titles_by_type
from filmlake.operators.edit_join import fuzzy_join_one_edit
from filmlake.operators.relational import skew_join, top_n_per_group
from filmlake.quality.profiling import filter_by_values
from filmlake.sources.tables import Sources
from filmlake.workspace import staged


def trace_credits(sources: Sources, tconst: str, category: str) -> DataFrame:
    """Return a title's credits in one category, enriched with title and person details from the other tables.

    The ID filter is pushed down to each scan. The credits are staged first, so that Spark has accurate size
    statistics and uses them to filter the name table instead of shuffling it.
    """
    credits = filter_by_values(
        sources["title_principals"], tconst=tconst, category=category
    )
    credits = staged(
        credits.select(
            "tconst", "ordering", "nconst", digits("tconst").alias("imdbid")
        ),
        "credits",
    )
    links = filter_by_values(sources["site_links"], imdbid=re.sub("[^0-9]", "", tconst))
    films = links.join(
        sources["site_movies"].join(links, "movieid", "left_semi"), "movieid", "left"
    )
    return (
        credits.join(
            sources["name_basics"].join(credits, "nconst", "left_semi"),
            "nconst",
            "left",
        )
        .join(
            filter_by_values(sources["title_basics"], tconst=tconst), "tconst", "left"
        )
        .join(filter_by_values(sources["title_crew"], tconst=tconst), "tconst", "left")
        .join(films.withColumnRenamed("title", "site_title"), "imdbid", "left")
        .select(
            "ordering",
            "nconst",
            "primaryname",
            "primarytitle",
            "directors",
            "movieid",
            "site_title",
        )
    )


def audit_links(
    site_links: DataFrame, site_movies: DataFrame, title_basics: DataFrame
) -> DataFrame:
    """Return each link's catalogue title and the first mismatch, if any, between the two sources."""
    titles = _build_catalogue_match_keys(title_basics).withColumn(
        "imdbid", digits("tconst")
    )
    titles = top_n_per_group(titles, ["imdbid"], ["tconst"], 1)
    films = _build_site_match_keys(site_movies).withColumn("listed", F.lit(True))
    joined = skew_join(
        site_links.join(films, "movieid", "left"), titles, "imdbid", "left"
    )
    match_status = (
        F.when(F.col("tconst").isNull(), "no_title")
        .when(F.col("listed").isNull(), "no_site_film")
        .when(
            F.coalesce(F.col("site_form") != F.col("form"), F.lit(True)),
            "title_differs",
        )
        .when(F.col("site_year") != F.col("year"), "year_differs")
        .when(~F.col("titletype").eqNullSafe(MOVIE_TITLE_TYPE), "not_a_movie")
        .otherwise("agrees")
    )
    return joined.select("movieid", "tconst", match_status.alias("verdict"))


def propose_links(
    site_links: DataFrame,
    site_movies: DataFrame,
    title_basics: DataFrame,
    max_year_gap: int = 1,
) -> DataFrame:
    """Match each unlinked site film to the best catalogue movie within edit distance 1 and ``max_year_gap`` years.

    Both sides are deduplicated by normalized title and year first, so a title shared by thousands of films is
    compared only once.
    """
    existing_links = site_links.filter(F.col("imdbid").isNotNull())
    unlinked_films = _build_site_match_keys(
        site_movies.join(existing_links, "movieid", "left_anti")
    )
    unlinked_films = unlinked_films.filter(
        F.col("site_year").isNotNull() & (F.col("site_form") != "")
    )
    year_range = F.sequence(
        F.col("site_year") - max_year_gap, F.col("site_year") + max_year_gap
    )
    site_keys = (
        unlinked_films.select("site_form", "site_year")
        .distinct()
        .withColumn("year", F.explode(year_range))
    )
    catalogue_keys = (
        _build_catalogue_match_keys(filter_titles_by_type(title_basics))
        .filter(F.col("year").isNotNull() & (F.col("form") != ""))
        .groupBy("form", "year")
        .agg(F.min("tconst").alias("tconst"), F.count("*").alias("titles"))
    )
    closest_match = F.min(
        F.struct(
            "edits",
            F.abs(F.col("year") - F.col("site_year")).alias("year_gap"),
            "tconst",
        )
    )
    best_matches = (
        fuzzy_join_one_edit(site_keys, catalogue_keys, "site_form", "form", on=["year"])
        .groupBy("site_form", "site_year")
        .agg(closest_match.alias("best"), F.sum("titles").alias("candidates"))
    )
    return skew_join(unlinked_films, best_matches, ["site_form", "site_year"]).select(
        "movieid", "best.tconst", "best.edits", "best.year_gap", "candidates"
    )


def _build_site_match_keys(site_movies: DataFrame) -> DataFrame:
    return site_movies.select(
        "movieid",
        projection_barrier(
            site_form=title_match_key("title"), site_year=strict_year("title")
        ),
    )


def _build_catalogue_match_keys(title_basics: DataFrame) -> DataFrame:
    match_keys = projection_barrier(
        form=title_match_key("primarytitle"),
        year=parse_unsigned("startyear", shortest=4, longest=4),
    )
    return title_basics.select("tconst", "titletype", match_keys)
