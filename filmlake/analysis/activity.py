"""Rating activity over time and audience overlap between films.

All functions take the output of ``valid_ratings``. Window functions run over per-period aggregates rather than
individual ratings, so each window partition is bounded by the number of calendar periods.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.scales import LIKED_THRESHOLD
from filmlake.functions.times import utc_day, utc_month, utc_week
from filmlake.model.actions import (
    get_latest_ratings,
    aggregate_ratings,
    mean_rating_expr,
)
from filmlake.operators.overlap import top_k_by_jaccard
from filmlake.operators.relational import skew_join, top_n_per_group
from filmlake.workspace import staged


def compute_monthly_rating_history(ratings: DataFrame) -> DataFrame:
    """Compute each film's monthly and cumulative rating count and mean."""
    monthly_stats = aggregate_ratings(
        ratings, "movieid", utc_month("rated_at").alias("month_start")
    )
    running_window = (
        Window.partitionBy("movieid")
        .orderBy("month_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return monthly_stats.select(
        "movieid",
        "month_start",
        "ratings",
        mean_rating_expr(),
        F.sum("ratings").over(running_window).alias("total_ratings"),
        (
            F.sum("rating_sum").over(running_window)
            / F.sum("ratings").over(running_window)
        ).alias("running_mean"),
    )


def rank_weekly_trending_films(
    ratings: DataFrame, site_movies: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's ``top_n`` films by week-over-week increase in rating count."""
    weekly_stats = aggregate_ratings(
        ratings, "movieid", utc_week("rated_at").alias("week_start")
    )
    weekly_stats = weekly_stats.withColumn(
        "previous_ratings", _trailing_rating_count("week_start", days=7)
    )
    increase = F.col("ratings") - F.col("previous_ratings")
    trending = top_n_per_group(
        weekly_stats.filter(increase > 0),
        ["week_start"],
        [increase.desc(), "movieid"],
        top_n,
    )
    return trending.join(site_movies, "movieid", "left").select(
        "week_start",
        "position",
        "movieid",
        "title",
        "ratings",
        "previous_ratings",
        mean_rating_expr(),
    )


def detect_rating_bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Return staged daily aggregates for the days on which a film's rating count spiked.

    A burst has at least ``min_ratings`` ratings and at least ``factor`` times the film's daily average over
    the preceding ``prior_days`` days.
    """
    daily_stats = staged(
        aggregate_ratings(ratings, "movieid", utc_day("rated_at").alias("day")), "days"
    )
    is_high_volume = F.col("ratings") >= min_ratings
    is_spike = F.col("ratings") * prior_days >= F.col("prior_ratings") * factor
    # Few films ever have a high-volume day, so filter to those before the window sort.
    daily_stats = daily_stats.join(
        staged(daily_stats.filter(is_high_volume).select("movieid").distinct()),
        "movieid",
        "left_semi",
    )
    return staged(
        daily_stats.withColumn(
            "prior_ratings", _trailing_rating_count("day", prior_days)
        ).filter(is_high_volume & is_spike),
        "bursts",
    )


def bursts(
    ratings: DataFrame, min_ratings: int = 20, factor: int = 5, prior_days: int = 28
) -> DataFrame:
    """Report the days found by ``detect_rating_bursts`` with their mean rating.

    ``one_film_ratings`` counts ratings from users who never rated another film, a sign of a coordinated campaign.
    """
    film_day_keys = ["movieid", "day"]
    burst_days = detect_rating_bursts(ratings, min_ratings, factor, prior_days)
    ratings = ratings.withColumn("day", utc_day("rated_at"))
    users = ratings.groupBy("userid").agg(
        (F.min("movieid") == F.max("movieid")).alias("one_film")
    )
    burst_raters = (
        ratings.join(burst_days, film_day_keys, "left_semi")
        .groupBy(*film_day_keys, "userid")
        .count()
    )
    one_film_counts = skew_join(
        burst_raters, users.filter("one_film"), "userid", "left_semi"
    )
    one_film_counts = one_film_counts.groupBy(film_day_keys).agg(
        F.sum("count").alias("one_film_ratings")
    )
    report = burst_days.join(one_film_counts, film_day_keys, "left").fillna(
        {"one_film_ratings": 0}
    )
    return report.select(
        *film_day_keys,
        "ratings",
        "prior_ratings",
        mean_rating_expr(),
        "one_film_ratings"
    )


def find_co_liked_films(
    ratings: DataFrame, min_shared: int = 3, top_n: int = 10
) -> DataFrame:
    """Find each film's ``top_n`` most similar films by exact Jaccard similarity of the users who liked them."""
    likes = get_latest_ratings(ratings).filter(F.col("rating") >= LIKED_THRESHOLD)
    likes = staged(
        likes.select(F.col("userid").alias("basket"), F.col("movieid").alias("item")),
        "likes",
    )
    similar_films = top_k_by_jaccard(likes, min_shared, top_n)
    return similar_films.withColumnsRenamed(
        {"item": "movieid", "other": "other_movieid"}
    )


def _trailing_rating_count(date_col: str, days: int) -> Column:
    """Sum a film's rating counts over the preceding ``days`` days, excluding the current row's date."""
    trailing_window = (
        Window.partitionBy("movieid")
        .orderBy(F.unix_date(date_col))
        .rangeBetween(-days, -1)
    )
    return F.coalesce(F.sum("ratings").over(trailing_window), F.lit(0))
