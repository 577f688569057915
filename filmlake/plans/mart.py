"""Build a denormalized data mart with one row per movie, for loading into a warehouse."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import argmax_label
from filmlake.model.tables import DIRECTOR
from filmlake.operators.relational import skew_join, top_n_per_group

LIST_SEPARATOR = "|"


def film_mart(
    typed_movies: DataFrame, model: Mapping[str, DataFrame], num_attributes: int = 3
) -> DataFrame:
    """Enrich each movie with its genres, directors, tag count, most frequent tag and most relevant attributes.

    Each child table is first aggregated to one row per title, so all joins are one-to-one on the same key.
    """
    movie_ids = typed_movies.select("imdb_id").distinct()
    director_credits = skew_join(
        model["castcrew"].filter(F.col("category") == DIRECTOR),
        movie_ids,
        "imdb_id",
        "left_semi",
    )
    directors = director_credits.join(
        model["name"].filter(F.col("name").isNotNull()), "name_id"
    )
    aggregate_dfs = [
        model["moviegenre"]
        .groupBy("imdb_id")
        .agg(_concat_sorted_distinct("genre").alias("genres")),
        directors.groupBy("imdb_id").agg(
            _concat_sorted_distinct("name").alias("directors")
        ),
        _aggregate_user_tags(model["usertag"]),
        _aggregate_top_attributes(model["genometag"], num_attributes),
    ]
    mart = typed_movies.select(
        "imdb_id", "title", "release_year", "average_rating", "votes"
    )
    for aggregate_df in aggregate_dfs:
        mart = mart.join(aggregate_df, "imdb_id", "left")
    return mart.fillna({"tag_count": 0})


def _concat_sorted_distinct(col_name: str) -> Column:
    return F.array_join(F.sort_array(F.collect_set(col_name)), LIST_SEPARATOR)


def _aggregate_user_tags(usertag: DataFrame) -> DataFrame:
    tag_counts = usertag.groupBy("imdb_id", "tag").count()
    return tag_counts.groupBy("imdb_id").agg(
        F.sum("count").alias("tag_count"),
        argmax_label("tag", F.when(F.col("tag").isNotNull(), F.col("count"))).alias(
            "top_tag"
        ),
    )


def _aggregate_top_attributes(genometag: DataFrame, limit: int) -> DataFrame:
    scored_tags = genometag.filter(F.col("relevance").isNotNull())
    top_tags = top_n_per_group(
        scored_tags, ["imdb_id"], [F.desc("relevance"), "tag"], limit
    )
    sorted_tags = F.sort_array(F.collect_list(F.struct("position", "tag")))["tag"]
    return top_tags.groupBy("imdb_id").agg(
        F.array_join(sorted_tags, LIST_SEPARATOR).alias("top_attributes")
    )
