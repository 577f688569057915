"""Genre trends over time and genre-level comparisons between the catalogue and the rating site."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.aggregates import pearson_correlation, rounded_mean, total
from filmlake.functions.parsing import NULL_MARKER
from filmlake.functions.scales import SITE_TO_CATALOGUE_FACTOR
from filmlake.model.actions import site_genres
from filmlake.model.movies import select_catalogue_movies
from filmlake.model.tables import explode_catalogue_genres
from filmlake.operators.relational import skew_join, top_n_per_group


def compute_yearly_trends(typed_movies: DataFrame, moviegenre: DataFrame) -> DataFrame:
    """Compute each genre's mean rating per release year, its rank in that year and its previous-year mean."""
    rated_movies = typed_movies.dropna(subset=["release_year", "average_rating"]).join(
        moviegenre, "imdb_id"
    )
    yearly_stats = rated_movies.groupBy("genre", "release_year").agg(
        F.count("*").alias("films"), rounded_mean("average_rating").alias("avg_rating")
    )
    rank_window = Window.partitionBy("release_year").orderBy(F.desc("avg_rating"))
    previous_year_window = (
        Window.partitionBy("genre").orderBy("release_year").rangeBetween(-1, -1)
    )
    return yearly_stats.withColumns(
        {
            "year_rank": F.rank().over(rank_window),
            "previous_avg": F.max("avg_rating").over(previous_year_window),
        }
    )


def compute_decade_totals(typed_movies: DataFrame, moviegenre: DataFrame) -> DataFrame:
    """Aggregate movie count, votes and mean rating by genre and decade, by genre, by decade and overall.

    A plain cube would count a movie once per genre in the last two levels, so those skip the genre join.
    """
    movies = typed_movies.withColumn(
        "decade", F.col("release_year") - F.col("release_year") % 10
    )

    def roll_up_decades(
        df: DataFrame, group_cols: list[str], detail_level: str, subtotal_level: str
    ) -> DataFrame:
        decade_stats = df.groupBy(*group_cols, "decade").agg(
            F.count("*").alias("movies"),
            total("votes").alias("vote_sum"),
            F.count("average_rating").alias("rated"),
            F.sum("average_rating").alias("rating_sum"),
        )
        return decade_stats.groupingSets(
            [[*group_cols, "decade"], group_cols], *group_cols, "decade"
        ).agg(
            F.when(F.grouping("decade") == 0, detail_level)
            .otherwise(subtotal_level)
            .alias("level"),
            F.sum("movies").alias("films"),
            F.sum("vote_sum").alias("votes"),
            F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
        )

    by_genre = roll_up_decades(
        movies.join(moviegenre, "imdb_id", "left"), ["genre"], "genre_decade", "genre"
    )
    all_levels = by_genre.unionByName(
        roll_up_decades(movies, [], "decade", "all"), allowMissingColumns=True
    )
    return all_levels.filter(F.col("films") > 0).select(
        "level", "genre", "decade", "films", "votes", "mean_rating"
    )


def compare_source_ratings(
    rating_inputs: DataFrame, moviegenre: DataFrame
) -> DataFrame:
    """Compare catalogue and site mean ratings of the same movies per genre, on a ten-point scale."""
    catalogue_rating = F.col("imdb_avg_rating")
    site_rating = F.col("ml_avg_rating") * SITE_TO_CATALOGUE_FACTOR
    rating_pairs = rating_inputs.filter(
        catalogue_rating.isNotNull() & site_rating.isNotNull()
    ).join(moviegenre, "imdb_id")
    return rating_pairs.groupBy("genre").agg(
        F.count("*").alias("films"),
        F.avg(catalogue_rating).alias("catalogue_mean"),
        F.avg(site_rating).alias("site_mean"),
        F.avg(F.abs(catalogue_rating - site_rating)).alias("mean_abs_gap"),
        pearson_correlation(catalogue_rating, site_rating).alias("correlation"),
    )


def build_genre_crosswalk(
    title_basics: DataFrame, site_movies: DataFrame, site_links: DataFrame
) -> DataFrame:
    """Map each site genre to the closest catalogue genre by Jaccard similarity of their linked movies."""
    links = site_links.withColumnRenamed("imdbid", "imdb_id").join(
        site_movies, "movieid", "left_semi"
    )
    movie_links = links.join(
        select_catalogue_movies(title_basics), "imdb_id", "left_semi"
    )
    site_df = site_genres(
        site_movies.join(movie_links, "movieid", "left_semi"), NULL_MARKER
    ).toDF("movieid", "site_genre")
    catalogue_df = (
        links.join(
            explode_catalogue_genres(title_basics).filter(
                ~F.col("genre").isin("", NULL_MARKER)
            ),
            "imdb_id",
        )
        .select("movieid", F.col("genre").alias("catalogue_genre"))
        .distinct()
    )
    pairs = (
        site_df.join(catalogue_df, "movieid")
        .groupBy("site_genre", "catalogue_genre")
        .agg(F.count("*").alias("shared"))
    )
    for df, genre_col in ((site_df, "site_genre"), (catalogue_df, "catalogue_genre")):
        pairs = skew_join(
            pairs,
            df.groupBy(genre_col).agg(F.count("*").alias(f"{genre_col}_films")),
            genre_col,
        )
    union_size = (
        F.col("site_genre_films") + F.col("catalogue_genre_films") - F.col("shared")
    )
    scored_pairs = pairs.withColumn("jaccard", F.col("shared") / union_size)
    best_matches = top_n_per_group(
        scored_pairs, ["site_genre"], [F.desc("jaccard"), "catalogue_genre"], 1
    )
    return best_matches.select("site_genre", "catalogue_genre", "shared", "jaccard")
