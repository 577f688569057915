"""Correlation between the site's scored attributes (genome tags) and movie ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmlake.functions.aggregates import MIN_CORRELATION_PAIRS
from filmlake.functions.scales import TOP_RATED_THRESHOLD
from filmlake.operators.relational import skew_join


def compute_attribute_rating_stats(
    genometag: DataFrame,
    typed_movies: DataFrame,
    top_rated_threshold: float = TOP_RATED_THRESHOLD,
) -> DataFrame:
    """Compute each attribute's relevance-rating correlation and its mean relevance for top-rated and other movies.

    Each score counts once per rated movie row with the same ``imdb_id``. Multiple links to one id duplicate the
    join key on both sides, so scores are weighted by movie row count to avoid a many-to-many join.
    """
    rating = F.col("average_rating")
    title_stats = (
        typed_movies.filter(rating.isNotNull())
        .groupBy("imdb_id")
        .agg(
            F.count("*").alias("weight"),
            F.count_if(rating >= top_rated_threshold).alias("top_weight"),
            F.avg(rating).alias("y"),
            F.var_pop(rating).alias("var_y"),
            F.min(rating).alias("min_y"),
            F.max(rating).alias("max_y"),
        )
    )
    scores = genometag.select(
        "imdb_id", "tag", F.col("relevance").cast("double").alias("x")
    ).dropna(subset="x")
    moments = _compute_moments_by_weight(skew_join(scores, title_stats, "imdb_id"))

    film_count = F.col("films")
    dx = F.col("dx")
    dy = F.col("dy")

    def pooled_sum(within: str, between: Column) -> Column:
        return F.sum(film_count * (F.col(within) + between))

    correlation = F.try_divide(
        pooled_sum("cov", dx * dy),
        F.sqrt(pooled_sum("var_x", dx * dx) * pooled_sum("var_y", dy * dy)),
    )
    has_variance = (F.min("min_x") < F.max("max_x")) & (F.min("min_y") < F.max("max_y"))
    return moments.groupBy("tag").agg(
        F.sum(film_count).alias("films"),
        F.when(
            has_variance & (F.sum(film_count) >= MIN_CORRELATION_PAIRS), correlation
        ).alias("correlation"),
        F.try_divide(F.sum("top_sum"), F.sum("top_films")).alias("top_relevance"),
        F.try_divide(F.sum("other_sum"), F.sum(film_count - F.col("top_films"))).alias(
            "other_relevance"
        ),
    )


def _compute_moments_by_weight(weighted_scores: DataFrame) -> DataFrame:
    """Compute moments per tag and weight, since Spark's numerically stable aggregates do not support weights.

    ``dx`` and ``dy`` are the deviations of each group's means from the tag's overall weighted means.
    """
    x = F.col("x")
    weight = F.col("weight")
    top_weight = F.col("top_weight")
    moments = weighted_scores.groupBy("tag", "weight").agg(
        F.sum(weight).alias("films"),
        F.avg(x).alias("mean_x"),
        F.avg("y").alias("mean_y"),
        F.var_pop(x).alias("var_x"),
        (F.var_pop("y") + F.avg("var_y")).alias("var_y"),
        F.covar_pop(x, "y").alias("cov"),
        F.min(x).alias("min_x"),
        F.max(x).alias("max_x"),
        F.min("min_y").alias("min_y"),
        F.max("max_y").alias("max_y"),
        F.sum(top_weight).alias("top_films"),
        F.sum(x * top_weight).alias("top_sum"),
        F.sum(x * (weight - top_weight)).alias("other_sum"),
    )
    tag_window = Window.partitionBy("tag")

    def deviation(mean_col: str) -> Column:
        return F.col(mean_col) - F.sum(F.col(mean_col) * F.col("films")).over(
            tag_window
        ) / F.sum("films").over(tag_window)

    return moments.withColumns({"dx": deviation("mean_x"), "dy": deviation("mean_y")})
