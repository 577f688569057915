"""Split raw ratings into a typed table of valid rows and a quarantine table of rejected rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import projection_barrier
from filmlake.functions.scales import SITE_SCALE, parse_site_rating
from filmlake.functions.times import parse_epoch_seconds
from filmlake.model.actions import valid_ratings
from filmlake.session import run_concurrently
from filmlake.sources.parquet import overwrite_table


def get_rejected_ratings(site_ratings: DataFrame) -> DataFrame:
    """Return the invalid rows with their raw values and the first applicable rejection ``reason``."""
    reason = (
        F.when(F.col("rating").isNull(), "missing_rating")
        .when(F.col("stars").isNull(), "bad_rating")
        .when(~F.col("stars").between(*SITE_SCALE), "off_scale")
        .when(F.col("seconds").isNull(), "bad_time")
    )
    parsed = site_ratings.select(
        "*",
        projection_barrier(
            stars=parse_site_rating("rating"), seconds=parse_epoch_seconds("timestamp")
        ),
    )
    return parsed.select(*site_ratings.columns, reason.alias("reason")).filter(
        F.col("reason").isNotNull()
    )


def validate_ratings(site_ratings: DataFrame, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite and return the ``valid`` and ``quarantine`` tables. Every input row goes to one of them."""
    outputs = {
        "valid": valid_ratings(site_ratings).withColumn(
            "rated_at", F.timestamp_seconds("rated_at")
        ),
        "quarantine": get_rejected_ratings(site_ratings),
    }
    spark = site_ratings.sparkSession
    return run_concurrently(
        spark,
        lambda name: overwrite_table(outputs[name], f"{output_dir}/{name}"),
        outputs,
    )
