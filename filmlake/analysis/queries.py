"""Report entry points, each computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.analysis import (
    activity,
    attributes,
    genres,
    people,
    rankings,
    sketches,
    tags,
)
from filmlake.functions.scales import TOP_RATED_THRESHOLD
from filmlake.model.actions import partition_ratings_by_user_movie, valid_ratings
from filmlake.model.movies import build_movie, build_typed_movie, build_rating_inputs
from filmlake.model.tables import (
    build_castcrew,
    build_genometag,
    build_model,
    build_moviegenre,
    build_name,
    build_usertag,
)
from filmlake.quality.profiling import count_table_rows
from filmlake.sources.model_store import run_sql_on_tables, stage_tables
from filmlake.sources.tables import read_parquet_sources, read_source
from filmlake.workspace import staged


def top_movies(
    spark: SparkSession, data_dir: str, year: int = 2017, limit: int = 100
) -> DataFrame:
    """Return the top-rated movies of a year from a staged movie table."""
    tables = stage_tables(
        spark, movie=build_movie(read_parquet_sources(spark, data_dir))
    )
    return rankings.get_top_movies(tables["movie"], year, limit)


def genre_ratings(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Compute the mean movie rating per genre."""
    sources = read_parquet_sources(spark, data_dir)
    return rankings.compute_genre_means(
        build_movie(sources), build_moviegenre(sources), year
    )


def top_genres(
    spark: SparkSession, data_dir: str, year: int | None = None, limit: int = 20
) -> DataFrame:
    """Return the genres with the highest mean movie rating from staged tables."""
    sources = read_parquet_sources(spark, data_dir)
    tables = stage_tables(
        spark, movie=build_movie(sources), moviegenre=build_moviegenre(sources)
    )
    return rankings.get_top_genres(tables["movie"], tables["moviegenre"], limit, year)


def top_rated_tags(
    spark: SparkSession, data_dir: str, min_rating: float = TOP_RATED_THRESHOLD
) -> DataFrame:
    """Count each tag's uses on top-rated movies from staged tables."""
    sources = read_parquet_sources(spark, data_dir)
    tables = stage_tables(
        spark, movie=build_movie(sources), usertag=build_usertag(sources)
    )
    return rankings.count_top_movie_tags(tables["movie"], tables["usertag"], min_rating)


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in the staged ``usertag``, ``movie`` and ``name`` tables."""
    sources = read_parquet_sources(spark, data_dir)
    return count_table_rows(
        stage_tables(
            spark,
            usertag=build_usertag(sources),
            movie=build_movie(sources),
            name=build_name(sources),
        )
    )


def sql_over_model(
    spark: SparkSession,
    data_dir: str,
    statement: str = rankings.DESCRIPTION_COVERAGE_SQL,
) -> DataFrame:
    """Run SQL against the six staged model tables; the default query reports metadata coverage by year."""
    return run_sql_on_tables(
        spark,
        stage_tables(spark, **build_model(read_parquet_sources(spark, data_dir))),
        statement,
    )


def yearly_film_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten top-rated movies per release year among those with at least 100 votes."""
    return rankings.rank_movies_by_year(
        build_typed_movie(read_parquet_sources(spark, data_dir))
    )


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank genres by mean rating within each release year and include the previous year's mean."""
    sources = read_parquet_sources(spark, data_dir)
    return genres.compute_yearly_trends(
        build_typed_movie(sources), build_moviegenre(sources)
    )


def genre_decade_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate movies, votes and ratings by genre and decade, with subtotals that count each movie once."""
    sources = read_parquet_sources(spark, data_dir)
    return genres.compute_decade_totals(
        build_typed_movie(sources), build_moviegenre(sources)
    )


def source_rating_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare catalogue and site ratings per genre on a common scale."""
    sources = read_parquet_sources(spark, data_dir)
    return genres.compare_source_ratings(
        build_rating_inputs(sources), build_moviegenre(sources)
    )


def genre_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each site genre to the closest catalogue genre."""
    sources = read_parquet_sources(spark, data_dir)
    return genres.build_genre_crosswalk(
        sources["title_basics"], sources["site_movies"], sources["site_links"]
    )


def person_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movie count, active years, mean rating and top-rated movie per person and role."""
    sources = read_parquet_sources(spark, data_dir)
    return people.summarise_careers(
        build_typed_movie(sources), build_castcrew(sources), build_name(sources)
    )


def frequent_collaborators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring director-performer pairs and the mean rating of their shared movies."""
    sources = read_parquet_sources(spark, data_dir)
    return people.find_collaborators(
        build_typed_movie(sources), build_castcrew(sources)
    )


def tag_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spelling variants of user tags under a canonical label."""
    return tags.build_tag_vocabulary(read_source(spark, data_dir, "site_tags"))


def genre_signature_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genre's ten most distinctive user tags, ranked by lift."""
    sources = read_parquet_sources(spark, data_dir)
    return tags.rank_genre_tags_by_lift(
        build_usertag(sources), build_moviegenre(sources)
    )


def tag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tag's sentiment from its users' film ratings at the time of tagging."""
    sources = read_parquet_sources(spark, data_dir)
    return tags.compute_tag_sentiment(sources["site_tags"], sources["site_ratings"])


def frequent_tag_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of tags that users frequently apply to a film together."""
    return tags.find_frequent_itemsets(read_source(spark, data_dir, "site_tags"))


def genome_rating_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each attribute's relevance scores with movie ratings."""
    sources = read_parquet_sources(spark, data_dir)
    return attributes.compute_attribute_rating_stats(
        build_genometag(sources), build_typed_movie(sources)
    )


def film_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's monthly and cumulative rating count and mean."""
    return activity.compute_monthly_rating_history(
        valid_ratings(read_source(spark, data_dir, "site_ratings"))
    )


def trending_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten films by week-over-week increase in rating count."""
    sources = read_parquet_sources(spark, data_dir)
    return activity.rank_weekly_trending_films(
        valid_ratings(sources["site_ratings"]), sources["site_movies"]
    )


def rating_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in rating volume that could distort a film's average."""
    return activity.bursts(valid_ratings(read_source(spark, data_dir, "site_ratings")))


def co_liked_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each film's ten most similar films by overlap of the users who liked them."""
    return activity.find_co_liked_films(
        partition_ratings_by_user_movie(read_source(spark, data_dir, "site_ratings"))
    )


def approx_audience_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each genre's monthly and all-time distinct users from staged sketches."""
    sources = read_parquet_sources(spark, data_dir)
    reach_sketches = sketches.build_reach_sketches(
        valid_ratings(sources["site_ratings"]), sources["site_movies"]
    )
    return sketches.reach(staged(reach_sketches, "reach"))


def approx_relevance_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each attribute's p50, p90 and p99 relevance scores for choosing tagging thresholds."""
    sources = read_parquet_sources(spark, data_dir)
    return sketches.estimate_relevance_quantiles(
        sources["genome_scores"], sources["genome_tags"]
    )


def approx_frequent_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent tags and their counts, with memory use independent of vocabulary size."""
    return sketches.estimate_frequent_tags(read_source(spark, data_dir, "site_tags"))
