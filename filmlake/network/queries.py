"""Queries that analyse the collaboration network from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from filmlake.network.communities import detect_communities
from filmlake.network.influence import influence
from filmlake.network.reach import components, distances
from filmlake.sources.tables import read_source


def collaboration_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's connected component in the collaboration network."""
    return components(read_source(spark, data_dir, "title_principals"))


def collaboration_distance(
    spark: SparkSession, data_dir: str, centre: str | None = None
) -> DataFrame:
    """Return each person's degrees of separation from ``centre``, by default the most credited person."""
    return distances(read_source(spark, data_dir, "title_principals"), centre)


def person_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's PageRank centrality in the collaboration network."""
    return influence(read_source(spark, data_dir, "title_principals"))


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of people who mostly work with each other."""
    return detect_communities(read_source(spark, data_dir, "title_principals"))
