"""Detect communities of people who mostly work with each other.

Label propagation over people and titles maximises Barber's bipartite modularity, which measures the excess of
intra-community edges over the number expected by chance. With one side's labels fixed, each node on the other
side can choose its best label independently, so they all update synchronously without oscillating. Propagation
alone stalls in a local optimum with many small communities, so whole communities are merged between updates,
following Liu and Murata (2010).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import argmax_label, total
from filmlake.network.credits import build_credit_edges, relabel_groups_by_min_id
from filmlake.operators.adjacency import Adjacency, both_directions
from filmlake.operators.relational import skew_join
from filmlake.workspace import release_staged, staged

DEGREE_COLUMNS = {"nconst": "titles", "tconst": "people"}


def detect_communities(
    title_principals: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """Return each person's ``community``, identified by its minimum person id, and its number of ``members``.

    ``inside_share`` is the fraction of the person's titles that belong to their community. There is no iteration
    limit: the loop ends when merging would increase modularity, which is at most 1, by less than ``min_gain``,
    or when the last iteration did not increase it.
    """
    edges = staged(_with_degrees(build_credit_edges(title_principals)), "credits")
    num_edges = max(edges.count(), 1)
    scaled_modularity = -math.inf
    with both_directions(edges, "nconst", "tconst") as (by_person, by_title):
        # Initialise each title with the label of its highest-degree person.
        initial_label = argmax_label(F.xxhash64("nconst"), "titles").alias("label")
        title_labels = staged(
            by_title.edges.groupBy("tconst").agg(
                initial_label, F.count("*").alias("degree")
            )
        )
        while True:
            label_links = staged(_count_label_links(by_title, title_labels, "nconst"))
            person_labels = staged(
                _select_best_labels(label_links, "nconst", num_edges)
            )
            merges = staged(
                _find_community_merges(label_links, person_labels, num_edges)
            )
            previous_modularity, scaled_modularity = scaled_modularity, round(
                person_labels.agg(total("surplus")).first()[0], 3
            )
            if (
                scaled_modularity <= previous_modularity
                or merges.agg(total("gain")).first()[0] < min_gain * num_edges
            ):
                break
            merged_labels = skew_join(
                person_labels, merges, "label", "left"
            ).withColumn("label", F.coalesce("into", "label"))
            previous_labels, title_labels = title_labels, staged(
                _select_best_labels(
                    _count_label_links(by_person, merged_labels, "tconst"),
                    "tconst",
                    num_edges,
                )
            )
            release_staged(previous_labels, label_links, person_labels, merges)
    release_staged(edges, title_labels, label_links, merges)
    communities = relabel_groups_by_min_id(person_labels, "community")
    return communities.select(
        "nconst",
        "community",
        "members",
        (F.col("inside") / F.col("degree")).alias("inside_share"),
    )


def _with_degrees(edges: DataFrame) -> DataFrame:
    """Add the person's degree (``titles``) and the title's degree (``people``) to each edge."""
    person_degrees, title_degrees = (
        edges.groupBy(node).agg(F.count("*").alias(degree))
        for node, degree in DEGREE_COLUMNS.items()
    )
    return skew_join(
        skew_join(edges, person_degrees, "nconst"), title_degrees, "tconst"
    )


def _count_label_links(
    adjacency: Adjacency, node_labels: DataFrame, node_column: str
) -> DataFrame:
    """Count the ``links`` from each opposite-side node to each label, with the label's total degree as ``volume``."""
    volumes = node_labels.groupBy("label").agg(F.sum("degree").alias("volume"))
    labelled_edges = adjacency.attach(
        skew_join(node_labels.select(adjacency.node, "label"), volumes, "label")
    )
    return labelled_edges.groupBy(node_column, "label").agg(
        F.count("*").alias("links"),
        F.max("volume").alias("volume"),
        F.max(DEGREE_COLUMNS[node_column]).alias("degree"),
    )


def _select_best_labels(
    label_links: DataFrame, node_column: str, num_edges: int
) -> DataFrame:
    """Select the label that maximises each node's observed minus expected link count."""
    excess_links = F.col("links") - F.col("degree") / num_edges * F.col("volume")
    best = argmax_label(F.struct("label", "links"), excess_links)
    return label_links.groupBy(node_column).agg(
        best["label"].alias("label"),
        best["links"].alias("inside"),
        F.max("degree").alias("degree"),
        F.max(excess_links).alias("surplus"),
    )


def _find_community_merges(
    label_links: DataFrame, person_labels: DataFrame, num_edges: int
) -> DataFrame:
    """Return each ``label`` to merge, its target (``into``) and the modularity ``gain`` scaled by the edge count.

    A community merges into its best candidate only if that candidate is larger, which prevents cycles, and is
    not itself merging into another community.
    """
    person_links = skew_join(
        label_links,
        person_labels.select("nconst", F.col("label").alias("own")),
        "nconst",
    )
    cross_community_links = person_links.filter(F.col("label") != F.col("own"))
    symmetric_pairs = F.stack(F.lit(2), "label", "own", "own", "label").alias(
        "label", "into"
    )
    pairs = (
        cross_community_links.select(symmetric_pairs, "links")
        .groupBy("label", "into")
        .agg(F.sum("links").alias("links"))
    )

    endpoint_counts = person_labels.select("label", "degree").unionByName(
        label_links.select("label", "links"), allowMissingColumns=True
    )
    volumes = endpoint_counts.groupBy("label").agg(
        F.struct(total("degree").alias("people"), total("links").alias("titles"))
    )
    pairs = skew_join(
        skew_join(pairs, volumes.toDF("label", "this"), "label"),
        volumes.toDF("into", "other"),
        "into",
    )

    source, target = F.col("this"), F.col("other")
    gain = (
        F.col("links")
        - source.people / num_edges * target.titles
        - target.people / num_edges * source.titles
    )
    is_larger = F.array(target.people + target.titles, "into") > F.array(
        source.people + source.titles, "label"
    )
    best = argmax_label(F.struct("into", is_larger.alias("is_larger")), gain)
    candidates = (
        pairs.filter(gain > 0)
        .groupBy("label")
        .agg(best.alias("best"), F.max(gain).alias("gain"))
    )
    merges = candidates.filter("best.is_larger").select("label", "best.into", "gain")
    return skew_join(
        merges, merges.select(F.col("label").alias("into")), "into", "left_anti"
    )
