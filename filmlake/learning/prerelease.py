"""Predict a movie's catalogue rating from features available before its release."""

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import total
from filmlake.functions.parsing import (
    NULL_MARKER,
    projection_barrier,
    number,
    split_set,
    parse_unsigned,
)
from filmlake.functions.scales import CATALOGUE_SCALE, clip
from filmlake.model.cleaning import CATALOGUE_LIST_DELIMITER, filter_titles_by_type
from filmlake.model.tables import DIRECTOR, ACTOR_CATEGORIES
from filmlake.operators.relational import skew_join
from filmlake.workspace import staged

# Roles with a dedicated feature; all others are grouped as "crew".
ROLES = {"directors": [DIRECTOR], "writers": ["writer"], "cast": ACTOR_CATEGORIES}
OTHER_ROLE = "crew"

# Values outside these bounds are source data errors and are treated as missing.
VALID_RANGES = {"startyear": (1870, 2100), "runtimeminutes": (1, 400)}

NUM_GENRE_FEATURES = 256
# Pseudo-count of average-rated movies that shrinks each person's encoding towards the global mean.
TARGET_ENCODING_SMOOTHING = 3.0


def get_rated_movies(title_basics: DataFrame, title_ratings: DataFrame) -> DataFrame:
    """Return the catalogue movies that have a numeric rating, with the rating in ``actual``."""
    ratings = title_ratings.select(
        "tconst", projection_barrier(actual=number("averagerating"))
    )
    return filter_titles_by_type(title_basics).join(
        ratings.filter(F.col("actual").isNotNull()), "tconst"
    )


def predict_ratings(
    movies: DataFrame, title_principals: DataFrame, held_out: Column
) -> DataFrame:
    """Return ``tconst, actual, predicted`` for the movies matching ``held_out``, training on the rest.

    The model is a ridge regression on genres, year, runtime and target-encoded cast and crew.
    """
    label = F.when(~held_out, clip(F.col("actual"), CATALOGUE_SCALE))
    movies = staged(
        movies.select(
            "tconst", "actual", label.alias("label"), *_movie_feature_columns()
        ),
        "movies",
    )
    mean, stddev = movies.agg(F.avg("label"), F.stddev_pop("label")).first()
    if not stddev:
        baseline = F.lit(mean or sum(CATALOGUE_SCALE) / 2)
        return movies.filter(F.col("label").isNull()).select(
            "tconst", "actual", baseline.alias("predicted")
        )

    encoded = _target_encode_people(
        title_principals,
        movies.select("tconst", (F.col("label") - mean).alias("excess")),
    )
    examples = staged(
        movies.join(encoded, "tconst", "left").fillna(0.0, encoded.columns[1:]),
        "examples",
    )
    numeric_columns = [
        name
        for name in examples.columns
        if name not in ("tconst", "actual", "label", "genres")
    ]
    pipeline = Pipeline(
        stages=[
            HashingTF(
                inputCol="genres",
                outputCol="genre_slots",
                numFeatures=NUM_GENRE_FEATURES,
                binary=True,
            ),
            VectorAssembler(
                inputCols=[*numeric_columns, "genre_slots"], outputCol="features"
            ),
            LinearRegression(regParam=0.05, solver="normal"),
        ]
    )
    model = pipeline.fit(examples.filter(F.col("label").isNotNull()))
    predictions = model.transform(examples.filter(F.col("label").isNull()))
    return predictions.select(
        "tconst",
        "actual",
        clip(F.col("prediction"), CATALOGUE_SCALE).alias("predicted"),
    )


def _movie_feature_columns() -> list[Column]:
    genres = split_set(
        F.replace(F.coalesce("genres", F.lit("")), F.lit(" ")),
        CATALOGUE_LIST_DELIMITER,
        NULL_MARKER,
    )
    features = [
        genres.alias("genres"),
        F.col("isadult").eqNullSafe("1").alias("is_adult"),
    ]
    for name, bounds in VALID_RANGES.items():
        value = F.when(parse_unsigned(name).between(*bounds), parse_unsigned(name))
        features += [
            F.coalesce(value, F.lit(sum(bounds) / 2)).alias(name),
            value.isNull().alias(f"no_{name}"),
        ]
    return features


def _target_encode_people(title_principals: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute leave-one-out target encodings of cast and crew, averaged per movie and role.

    A person's encoding is the smoothed average of the mean-centred ratings of their other training movies.
    The movie's own rating is excluded to prevent target leakage, as it is unavailable before release.
    """
    role = F.coalesce(
        *[F.when(F.col("category").isin(ROLES[name]), name) for name in ROLES],
        F.lit(OTHER_ROLE),
    )
    credits = skew_join(
        title_principals.select("tconst", "nconst", role.alias("role")),
        movies,
        "tconst",
    ).distinct()
    person_stats = credits.groupBy("nconst", "role").agg(
        total("excess").alias("sum"), F.count("excess").alias("count")
    )
    other_sum = F.col("sum") - F.coalesce("excess", F.lit(0.0))
    other_count = F.col("count") - F.col("excess").isNotNull().cast("int")
    encoding = other_sum / (other_count + TARGET_ENCODING_SMOOTHING)
    return (
        skew_join(credits, person_stats, ["nconst", "role"])
        .groupBy("tconst")
        .agg(
            F.log1p(F.count("*")).alias("credits"),
            *[
                F.avg(F.when(F.col("role") == name, encoding)).alias(name)
                for name in (*ROLES, OTHER_ROLE)
            ],
        )
    )
