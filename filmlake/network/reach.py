"""Compute connected components and shortest-path distances in the collaboration network."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.credits import build_credit_edges, relabel_groups_by_min_id
from filmlake.operators.components import connected_components
from filmlake.operators.hops import compute_hop_distances
from filmlake.operators.relational import skew_join
from filmlake.workspace import staged

# Node id prefixes that prevent collisions between person and title ids.
PERSON, TITLE = "p", "t"


def components(title_principals: DataFrame) -> DataFrame:
    """Return each person's connected ``component``, linking people transitively through shared titles."""
    return relabel_groups_by_min_id(
        _select_person_nodes(
            connected_components(_build_bipartite_graph(title_principals))
        ),
        "component",
    )


def distances(title_principals: DataFrame, centre: str | None = None) -> DataFrame:
    """Return each person's shortest-path ``distance`` from ``centre``, by default the person with the most titles.

    ``via`` is the minimum id among collaborators one hop closer. Both columns are null for unreachable people.
    The search has no depth limit and runs on the bipartite graph, so its cost is linear in cast size, not quadratic.
    """
    edges = build_credit_edges(title_principals)
    person_degrees = edges.groupBy("nconst").count()
    if centre is None:
        centre = next(
            (
                row.nconst
                for row in person_degrees.orderBy(F.desc("count"), "nconst").take(1)
            ),
            "",
        )
    reachable = _select_person_nodes(
        compute_hop_distances(_build_bipartite_graph(edges), PERSON + centre)
    )
    reachable = staged(
        reachable.select("nconst", (F.col("hops") / 2).cast("int").alias("distance")),
        "distances",
    )

    nearest_per_title = (
        skew_join(edges, reachable, "nconst")
        .groupBy("tconst")
        .agg(F.min(F.struct("distance", "nconst")))
    )
    predecessors = skew_join(
        edges, nearest_per_title.toDF("tconst", "nearest"), "tconst", "left"
    ).groupBy("nconst")
    predecessors = predecessors.agg(F.min("nearest").alias("nearest"))
    via = F.when(F.col("distance") > 0, F.col("nearest.nconst")).alias("via")
    return predecessors.join(reachable, "nconst", "left").select(
        "nconst", "distance", via
    )


def _build_bipartite_graph(credits: DataFrame) -> DataFrame:
    return credits.select(
        F.concat(F.lit(TITLE), "tconst"), F.concat(F.lit(PERSON), "nconst")
    ).toDF("title", "person")


def _select_person_nodes(nodes: DataFrame) -> DataFrame:
    people = nodes.filter(F.col("node").startswith(PERSON))
    return people.select(F.substr("node", F.lit(2)).alias("nconst"), *nodes.columns[1:])
