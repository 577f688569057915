"""Approximate aggregations using bounded-size sketches, where exact results would shuffle every distinct value."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import projection_barrier, number
from filmlake.functions.times import utc_month
from filmlake.model.actions import site_genres

# 2**13 HyperLogLog registers: 4 KB per sketch and a standard error of about 1.2%.
HLL_PRECISION = 13

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-task frequent-items sketches are first merged in this many groups, so no single task receives all of them.
MERGE_GROUPS = 256


def build_reach_sketches(ratings: DataFrame, site_movies: DataFrame) -> DataFrame:
    """Count valid ratings and build a HyperLogLog sketch of user ids per site genre and month."""
    genre_ratings = ratings.withColumn("month", utc_month("rated_at")).join(
        site_genres(site_movies), "movieid"
    )
    return genre_ratings.groupBy("genre", "month").agg(
        F.count("*").alias("ratings"),
        F.hll_sketch_agg("userid", HLL_PRECISION).alias("viewers"),
    )


def reach(reach_sketches: DataFrame) -> DataFrame:
    """Estimate each genre's distinct users per month, and for the ``all`` period by merging its monthly sketches."""
    monthly = reach_sketches.withColumn("period", F.date_format("month", "yyyy-MM"))
    overall = reach_sketches.groupBy("genre").agg(
        F.sum("ratings").alias("ratings"),
        F.hll_union_agg("viewers").alias("viewers"),
        F.lit("all").alias("period"),
    )
    all_periods = monthly.drop("month").unionByName(overall)
    return all_periods.select(
        "genre", "period", "ratings", F.hll_sketch_estimate("viewers").alias("raters")
    )


def estimate_relevance_quantiles(
    genome_scores: DataFrame, genome_tags: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate each attribute's p50, p90 and p99 relevance, with a relative rank error of at most ``rank_error``."""
    scores = genome_scores.select(
        "tagid", projection_barrier(score=number("relevance"))
    ).filter(F.col("score").isNotNull())
    estimates = F.percentile_approx(
        "score", list(QUANTILES.values()), math.ceil(1 / rank_error)
    )
    tag_quantiles = scores.groupBy("tagid").agg(
        F.count("*").alias("scores"),
        *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)]
    )
    return tag_quantiles.join(genome_tags, "tagid", "left").select(
        "tagid", "tag", "scores", *QUANTILES
    )


def estimate_frequent_tags(
    site_tags: DataFrame, min_share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find tags with at least ``min_share`` of all uses in a single pass, using a frequent-items sketch.

    Count error is at most ``error`` times the total uses. There are no false negatives, and no reported tag
    has a true share below ``min_share - 2 * error``.
    """
    if not 0 < 2 * error < min_share:
        raise ValueError("The error must be positive and under half the share.")
    # A sketch that tracks m items has a count error of at most 3.5 / m times the row count.
    max_items_tracked = math.ceil(3.5 / error)
    top_k = math.ceil(1 / (min_share - 2 * error))
    tags = site_tags.filter(F.col("tag").isNotNull()).withColumn(
        "group", F.spark_partition_id() % MERGE_GROUPS
    )
    partial_sketches = tags.groupBy("group").agg(
        F.call_function(
            "approx_top_k_accumulate", F.col("tag"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    # Group by a constant so that empty input produces no rows rather than an unusable sketch.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
        ).alias("sketch"),
        F.sum("rows").alias("total_uses"),
    )
    estimates = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    top_tags = merged_sketch.select(
        F.inline(estimates).alias("tag", "uses"), "total_uses"
    )
    return top_tags.filter(F.col("uses") >= (min_share - error) * F.col("total_uses"))
