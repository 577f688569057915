"""Site and catalogue rating scales, and the blended rating that combines both sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.functions.parsing import column, number

SITE_SCALE = (0.5, 5.0)
CATALOGUE_SCALE = (1.0, 10.0)
SITE_TO_CATALOGUE_FACTOR = 2
HALF_STAR_RATINGS = [step / 2 for step in range(1, 11)]

# Minimum site rating for a film to count as liked by the user.
LIKED_THRESHOLD = 4.0
# Minimum blended rating for a movie to count as top-rated.
TOP_RATED_THRESHOLD = 9.0


def parse_site_rating(text: Column | str) -> Column:
    """Parse a rating without validating its range. The ten half-star values use a map lookup as a fast path."""
    lookup = F.map_from_arrays(
        F.lit([str(rating) for rating in HALF_STAR_RATINGS]), F.lit(HALF_STAR_RATINGS)
    )
    return F.coalesce(F.try_element_at(lookup, column(text)), number(text))


def clip(value: Column, scale: tuple[float, float]) -> Column:
    """Clamp a value to the bounds of the scale."""
    return F.least(F.greatest(value, F.lit(scale[0])), F.lit(scale[1]))


def blend(
    catalogue_mean: Column,
    catalogue_votes: Column,
    site_mean: Column,
    site_votes: Column,
    *,
    one_scale: bool = False,
) -> Column:
    """Return the vote-weighted mean of both sources on the ten-point scale, rounded half up to one decimal place.

    The result is null if a source has a mean without a vote count, or a vote count without a mean.
    A film rated only on the site keeps its five-point mean unless ``one_scale`` is set.
    """
    rescaled = site_mean * SITE_TO_CATALOGUE_FACTOR
    votes = catalogue_votes.cast("bigint") + site_votes
    # Compute the weights first. Dividing last changes the least significant bit, altering 1 in 200 rounded results.
    weighted = catalogue_mean * F.try_divide(
        catalogue_votes, votes
    ) + rescaled * F.try_divide(site_votes, votes)
    site_only = F.when(site_votes.isNotNull(), rescaled if one_scale else site_mean)
    catalogue_only = F.when(catalogue_votes.isNotNull(), catalogue_mean)
    return F.round(
        F.when(F.coalesce(site_mean, site_votes).isNull(), catalogue_only)
        .when(F.coalesce(catalogue_mean, catalogue_votes).isNull(), site_only)
        .otherwise(weighted),
        1,
    )
