"""Film feature vectors built from attribute scores, for similarity search, clustering and genre prediction."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.parsing import projection_barrier, number
from filmlake.operators.neighbours import find_nearest_neighbours
from filmlake.operators.numbering import numbered
from filmlake.operators.relational import skew_join
from filmlake.operators.vectors import build_kmeans, to_ml_vector, collect_sparse_vector
from filmlake.session import cached, run_concurrently
from filmlake.workspace import staged


@dataclass(frozen=True)
class FilmProfiles:
    """Each film's ``scores`` in long format, and as a materialised sparse ``vector`` with its ``norm``.

    Each of the ``width`` attributes has its own vector index; there is no feature hashing.
    """

    scores: DataFrame
    vectors: DataFrame
    width: int

    def features(self) -> DataFrame:
        return self.vectors.select(
            "movieid", to_ml_vector(F.col("vector"), self.width).alias("features")
        )


def build_film_profiles(genome_scores: DataFrame) -> FilmProfiles:
    """Build a profile for every scored film. Missing or unparseable scores default to 0."""
    scores = genome_scores.select(
        "movieid", "tagid", projection_barrier(score=number("relevance"))
    )
    scores = scores.withColumn(
        "score", F.when(F.abs("score") < float("inf"), F.col("score")).otherwise(0.0)
    )
    indices, num_features = numbered(
        genome_scores.select("tagid").distinct(), "slot", ["tagid"]
    )
    norm = F.sqrt(F.sum(F.col("score") ** 2)).alias("norm")
    vectors = (
        skew_join(scores, indices, "tagid")
        .groupBy("movieid")
        .agg(collect_sparse_vector("slot", "score"), norm)
    )
    return FilmProfiles(scores, staged(vectors, "profiles"), num_features)


def find_similar_films(profiles: FilmProfiles, top_k: int = 10) -> DataFrame:
    """Find approximate nearest neighbours for each film with a non-zero score, with exact cosine similarities."""
    vectors = profiles.vectors.filter(F.col("norm") > 0).select(
        F.col("movieid").alias("id"), "vector"
    )
    pairs = find_nearest_neighbours(vectors, top_k).withColumnsRenamed(
        {"id": "movieid", "other": "other_movieid"}
    )
    return pairs.select("movieid", "position", "other_movieid", "similarity")


def cluster_films(
    profiles: FilmProfiles, num_clusters: int = 10, num_runs: int = 4
) -> DataFrame:
    """Return each film's ``cluster`` and ``distance`` to its centroid, using the best of several k-means runs."""
    features = profiles.features()
    if features.isEmpty():
        return features.select(
            "movieid", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance")
        )

    def fit(seed: int) -> KMeansModel:
        return build_kmeans(
            num_clusters, iterations=40, seed=seed, predictionCol="cluster"
        ).fit(features)

    with cached(features):
        models = run_concurrently(features.sparkSession, fit, range(num_runs))
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    assignments = staged(best_model.transform(features).drop("features"), "clusters")
    if empty_clusters := [
        cluster
        for cluster, size in enumerate(best_model.summary.clusterSizes)
        if not size
    ]:
        assignments = _reseed_empty_clusters(
            _with_centroid_distance(assignments, profiles.scores), empty_clusters
        )
    return _with_centroid_distance(assignments, profiles.scores)


def predict_genres(
    profiles: FilmProfiles, genres: DataFrame, held_out: Column
) -> DataFrame:
    """Return a ``predicted_genre`` for films without ``genres`` and for those matching ``held_out``.

    A multinomial logistic regression is trained on the remaining films, with each film's sample weight split
    equally across its genres. ``is_test`` flags films with known genres so the predictions can be evaluated.
    """
    features = profiles.features()
    examples = features.filter(~held_out).join(genres, "movieid")
    genre_counts = genres.groupBy("movieid").count()
    films = features.join(genre_counts, "movieid", "left").withColumn(
        "is_test", F.col("count").isNotNull()
    )
    films = films.filter(held_out | ~F.col("is_test"))

    classes, num_classes = numbered(
        examples.select("genre").distinct(), "label", ["genre"]
    )
    if num_classes < 2:
        predictions = films.withColumn("prediction", F.lit(0))
    else:
        examples = skew_join(examples.join(genre_counts, "movieid"), classes, "genre")
        classifier = LogisticRegression(
            family="multinomial", weightCol="weight", regParam=0.05, maxIter=25
        )
        predictions = classifier.fit(
            examples.withColumn("weight", 1 / F.col("count"))
        ).transform(films)
    labelled = predictions.select(
        "movieid", "is_test", F.col("prediction").cast("bigint").alias("label")
    )
    return (
        skew_join(labelled, classes, "label", "left")
        .drop("label")
        .withColumnRenamed("genre", "predicted_genre")
    )


def _with_centroid_distance(assignments: DataFrame, scores: DataFrame) -> DataFrame:
    """Add each film's Euclidean distance to its cluster centroid.

    The squared distance is the centroid's squared norm plus one correction term for each of the film's scores.
    """
    scored = skew_join(scores, assignments, "movieid")
    sums = scored.groupBy("cluster", "tagid").agg(F.sum("score").alias("sum"))
    centroids = skew_join(sums, assignments.groupBy("cluster").count(), "cluster")
    centroids = centroids.select(
        "cluster", "tagid", (F.col("sum") / F.col("count")).alias("mean")
    )
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.col("mean") ** 2).alias("length")
    )
    correction = F.sum(F.col("score") * (F.col("score") - 2 * F.col("mean"))).alias(
        "correction"
    )
    films = (
        skew_join(scored, centroids, ["cluster", "tagid"])
        .groupBy("movieid", "cluster")
        .agg(correction)
    )
    distance = F.sqrt(
        F.greatest(F.round(F.col("length") + F.col("correction"), 12), F.lit(0.0))
    )
    return skew_join(films, squared_norms, "cluster").select(
        "movieid", "cluster", distance.alias("distance")
    )


def _reseed_empty_clusters(assignments: DataFrame, empty_ids: list[int]) -> DataFrame:
    """Reseed empty clusters with the films farthest from their centroids, without emptying another cluster."""
    reserved = assignments.groupBy("cluster").agg(F.min("movieid").alias("movieid"))
    outliers = (
        assignments.join(reserved, "movieid", "left_anti")
        .orderBy(F.desc("distance"), "movieid")
        .limit(len(empty_ids))
    )
    cluster = F.col("cluster")
    for film, cluster_id in zip(outliers.collect(), empty_ids):
        cluster = F.when(F.col("movieid") == film.movieid, cluster_id).otherwise(
            cluster
        )
    return staged(assignments.select("movieid", cluster.alias("cluster")), "clusters")
