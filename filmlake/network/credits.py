"""Build the edge list of the collaboration network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.relational import skew_join
from filmlake.workspace import staged


def build_credit_edges(title_principals: DataFrame) -> DataFrame:
    """Return distinct ``tconst, nconst`` pairs across all credit categories and title types, staged for reuse."""
    return staged(title_principals.select("tconst", "nconst").distinct(), "credits")


def relabel_groups_by_min_id(person_labels: DataFrame, output_column: str) -> DataFrame:
    """Replace ``label`` with the group's minimum person id in ``output_column``, and add its size as ``members``."""
    groups = person_labels.groupBy("label").agg(
        F.min("nconst").alias(output_column), F.count("*").alias("members")
    )
    return skew_join(person_labels, groups, "label").drop("label")
