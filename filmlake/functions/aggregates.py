"""Aggregate expressions. All use fixed-size buffers, so Spark partially aggregates them before the shuffle."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.parsing import column

# Any two points are collinear, so their correlation is meaningless.
MIN_CORRELATION_PAIRS = 3


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_columns(expressions: Mapping[str, Column | str]) -> list[Column]:
    """Return the sum of each expression, aliased to its key."""
    return [F.sum(expr).alias(name) for name, expr in expressions.items()]


def argmax_label(label: Column | str, score: Column | str) -> Column:
    """Return the label with the highest non-null score, breaking ties by the smallest label."""
    sort_key = F.struct((-column(score)).alias("score"), column(label).alias("label"))
    return F.min(F.when(column(score).isNotNull(), sort_key))["label"]


def rounded_mean(rating: Column | str) -> Column:
    """Return the mean of one-decimal ratings, rounded half up to two decimal places.

    Uses a decimal sum and division with remainder, because a sum of doubles depends on row order and a rounded
    quotient can cause double rounding. Falls back to ``avg`` from 10^23 up, where doubles have no fractional digits.
    """
    decimal_rating = column(rating).try_cast("decimal(24,1)")
    hundredths = (F.sum(decimal_rating) * 100).cast("decimal(36)")
    count = F.nullif(F.count(decimal_rating), F.lit(0))
    rem = hundredths % count
    mean = (
        (hundredths - rem) / count
        + F.when(2 * F.abs(rem) >= count, F.sign(rem)).otherwise(0)
    ) / 100
    return F.when(F.count(decimal_rating) == F.count(rating), mean).otherwise(
        F.avg(rating)
    )


def pearson_correlation(x: Column | str, y: Column | str) -> Column:
    """Return the correlation of two non-null columns, or null if there are too few pairs or either is constant."""
    is_defined = (
        (F.count("*") >= MIN_CORRELATION_PAIRS)
        & (F.min(x) < F.max(x))
        & (F.min(y) < F.max(y))
    )
    return F.when(
        is_defined, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )
