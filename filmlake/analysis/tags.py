"""Analyses of free-text user tags: vocabulary, genre lift, sentiment and frequent itemsets."""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import argmax_label
from filmlake.functions.parsing import projection_barrier
from filmlake.model.actions import USER_MOVIE_KEYS, get_valid_tags, valid_ratings
from filmlake.operators.itemsets import frequent_itemsets
from filmlake.operators.relational import skew_join, top_n_per_group
from filmlake.operators.timelines import MAX_SLICE_ROWS, Timelines
from filmlake.workspace import staged


def normal_form(tag: Column | str) -> Column:
    """Normalise a tag by lowercasing it and collapsing and trimming whitespace."""
    return F.trim(F.regexp_replace(F.lower(tag), r"\s+", " "))


def build_tag_vocabulary(site_tags: DataFrame) -> DataFrame:
    """Return one row per normalised tag, with usage counts and its most frequent spelling as ``label``."""
    tags = site_tags.select(
        *USER_MOVIE_KEYS, "tag", projection_barrier(normal_form=normal_form("tag"))
    )
    tags = tags.filter(F.col("normal_form") != "")
    # Grouping sets find distinct spellings, films and users in one scan and spread hot keys across tasks.
    dimensions = ["tag", "movieid", "userid"]
    value_counts = tags.groupingSets(
        [["normal_form", dim] for dim in dimensions], "normal_form", *dimensions
    ).count()
    spelling_uses = F.when(F.col("tag").isNotNull(), F.col("count"))
    return value_counts.groupBy("normal_form").agg(
        argmax_label("tag", spelling_uses).alias("label"),
        F.count("tag").alias("spellings"),
        F.sum(spelling_uses).alias("uses"),
        F.count("movieid").alias("films"),
        F.count("userid").alias("taggers"),
    )


def rank_genre_tags_by_lift(
    usertag: DataFrame, moviegenre: DataFrame, min_films: int = 3, top_n: int = 10
) -> DataFrame:
    """Return each genre's ``top_n`` tags by lift, P(tag | genre) / P(tag), over films with both a tag and a genre."""
    film_tags = skew_join(
        usertag.select("imdb_id", "tag").dropna().distinct(),
        moviegenre,
        "imdb_id",
        "left_semi",
    )
    film_tags = staged(film_tags, "film-tags")
    tagged_films = film_tags.select("imdb_id").distinct()
    film_genres = moviegenre.join(tagged_films, "imdb_id", "left_semi")

    tag_counts = (
        film_tags.groupBy("tag")
        .agg(F.count("*").alias("tag_films"))
        .filter(F.col("tag_films") >= min_films)
    )
    pair_counts = (
        skew_join(film_tags, moviegenre, "imdb_id")
        .groupBy("genre", "tag")
        .agg(F.count("*").alias("films"))
    )
    pair_counts = pair_counts.filter(F.col("films") >= min_films).join(
        tag_counts, "tag"
    )
    # Within a genre, lift is proportional to this ratio. Ranking on a single division makes equal lifts tie exactly.
    share = F.col("films") / F.col("tag_films")
    top_tags = top_n_per_group(
        pair_counts, ["genre"], [share.desc(), F.desc("films"), "tag"], top_n
    )

    genre_counts = film_genres.groupBy("genre").agg(F.count("*").alias("genre_films"))
    lift = share * tagged_films.agg(F.count("*")).scalar() / F.col("genre_films")
    return top_tags.join(genre_counts, "genre").select(
        "genre", "position", "tag", "films", lift.alias("lift")
    )


def compute_tag_sentiment(
    site_tags: DataFrame, site_ratings: DataFrame, max_rows: int = MAX_SLICE_ROWS
) -> DataFrame:
    """Compute each tag's usage counts and the mean of its users' film ratings at the time of tagging.

    This is an as-of join. Tags and ratings are unioned into one timeline per user and film, and each tag takes
    the latest rating at or before its timestamp, which avoids an intermediate many-to-many join.
    """
    tags = get_valid_tags(site_tags).withColumnRenamed("tagged_at", "time").distinct()
    ratings = skew_join(
        valid_ratings(site_ratings),
        site_tags.select(USER_MOVIE_KEYS).distinct(),
        USER_MOVIE_KEYS,
        "left_semi",
    )
    ratings = ratings.groupBy(*USER_MOVIE_KEYS, F.col("rated_at").alias("time")).agg(
        F.max("rating").alias("rating")
    )
    events = staged(tags.unionByName(ratings, allowMissingColumns=True), "events")
    enriched_events = Timelines(
        events, USER_MOVIE_KEYS, "time", max_rows
    ).with_preceding(
        events, "standing", F.col("rating"), then_by=[F.col("rating").isNull()]
    )
    tag_events = enriched_events.filter(F.col("tag").isNotNull())
    return tag_events.groupBy("tag").agg(
        F.count("*").alias("uses"),
        F.count("standing").alias("rated_uses"),
        F.avg("standing").alias("mean_rating"),
    )


def find_frequent_itemsets(
    site_tags: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 5000),
) -> DataFrame:
    """Find frequent itemsets of two or more tags, where a basket holds the tags one user applied to one film."""
    items = site_tags.select(
        F.concat_ws(" ", *USER_MOVIE_KEYS).alias("basket"), F.col("tag").alias("item")
    )
    items = staged(items.dropna().distinct(), "items")
    basket_count = items.select("basket").distinct().count()
    return frequent_itemsets(
        items, max(min_baskets, math.ceil(basket_count * min_support))
    ).select(
        F.array_join("items", "|").alias("tag_set"),
        F.size("items").alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(basket_count)).alias("support"),
    )
