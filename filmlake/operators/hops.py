"""Single-source hop distances on a large graph, in few iterations even when it has long chains.

Leaves and chains of degree-2 nodes are contracted first: pointer jumping finds both endpoints of a chain in
O(log length) iterations. Distances are then relaxed over the remaining junction nodes, with each chain as one
weighted edge. Every contracted node takes the shortest distance through an endpoint of its chain.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.adjacency import Adjacency
from filmlake.operators.relational import skew_join, union_all
from filmlake.session import cached
from filmlake.workspace import release_staged, staged


def compute_hop_distances(edges: DataFrame, source: str) -> DataFrame:
    """Return the minimum ``hops`` from ``source`` to each reachable ``node``, given distinct two-column string edges."""
    src_col, dst_col = edges.columns
    arcs = edges.select(
        F.stack(F.lit(2), src_col, dst_col, dst_col, src_col).alias("node", "next")
    )
    is_not_source = F.col("node") != source

    leaves = arcs.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("next").alias("end")
    )
    leaves = staged(
        leaves.filter(is_not_source & (F.col("degree") == 1)).select(
            "node", "end", F.lit(1).alias("length")
        )
    )
    inner_arcs = skew_join(arcs, leaves.select("node"), "node", "left_anti")
    inner_arcs = staged(
        skew_join(
            inner_arcs, leaves.select(F.col("node").alias("next")), "next", "left_anti"
        ),
        "arcs",
    )

    chain_nodes = (
        inner_arcs.groupBy("node")
        .count()
        .filter(is_not_source & (F.col("count") == 2))
        .select("node", F.lit(True))
    )
    flagged_arcs = skew_join(
        inner_arcs, chain_nodes.toDF("node", "from_link"), "node", "left"
    )
    flagged_arcs = staged(
        skew_join(
            flagged_arcs, chain_nodes.toDF("next", "open"), "next", "left"
        ).fillna(False),
        "arcs",
    )
    chain_paths = _find_chain_endpoints(flagged_arcs.filter("from_link"))

    # The path from a chain's first node away from the adjacent junction spans the whole chain.
    junction_arcs = flagged_arcs.filter(~F.col("from_link"))
    entry_arcs = (
        junction_arcs.filter("open").select("node", "next").toDF("junction", "node")
    )
    full_chains = entry_arcs.join(chain_paths, "node").filter(
        F.col("next") != F.col("junction")
    )
    weighted_arcs = full_chains.select("junction", "end", F.col("length") + 1).toDF(
        "node", "next", "length"
    )
    weighted_arcs = weighted_arcs.union(
        junction_arcs.filter(~F.col("open")).select("node", "next", F.lit(1))
    )
    junction_hops = _compute_shortest_distances(
        weighted_arcs, flagged_arcs.count(), source
    )
    release_staged(inner_arcs, flagged_arcs)

    contracted_hops = skew_join(
        leaves.unionByName(chain_paths.drop("next")),
        junction_hops.toDF("end", "hops"),
        "end",
    )
    contracted_hops = contracted_hops.groupBy("node").agg(
        F.min(F.col("hops") + F.col("length")).alias("hops")
    )
    chain_leaf_hops = skew_join(
        leaves, contracted_hops.toDF("end", "hops"), "end"
    ).select("node", F.col("hops") + 1)
    return junction_hops.union(contracted_hops).union(chain_leaf_hops)


def _find_chain_endpoints(arcs: DataFrame) -> DataFrame:
    """Find the ``end`` junction and path ``length`` from each chain ``node`` via its ``next`` neighbour.

    Uses pointer jumping: an ``open`` path, one that still ends at a chain node, is extended by that node's onward
    path. If an iteration closes no paths, only cycles without a junction remain, and those are unreachable.
    """
    columns = ["node", "next", "behind", "end", "length", "open"]
    iterations = [
        staged(
            arcs.select("node", "next", "node", "next", F.lit(1), "open").toDF(
                *columns
            ),
            "ways",
        )
    ]
    while len(iterations[-1].select("open").distinct().collect()) == 2:
        known_paths = union_all(
            [
                iterations[-1],
                *(paths.filter(~F.col("open")) for paths in iterations[:-1]),
            ]
        )
        next_paths = known_paths.toDF(
            "end", "turn", "new_behind", "new_end", "more", "new_open"
        )
        extended = (
            iterations[-1]
            .filter("open")
            .join(next_paths, "end")
            .filter(F.col("turn") != F.col("behind"))
        )
        extended = extended.select(
            "node",
            "next",
            "new_behind",
            "new_end",
            F.col("length") + F.col("more"),
            "new_open",
        )
        iterations.append(staged(extended.toDF(*columns), "ways"))
    return (
        union_all(iterations)
        .filter(~F.col("open"))
        .select("node", "next", "end", "length")
    )


def _compute_shortest_distances(
    arcs: DataFrame, arc_count: int, source: str
) -> DataFrame:
    """Compute weighted shortest distances with Bellman-Ford, relaxing only arcs from newly updated nodes."""
    adjacency = Adjacency(arcs, "node", arc_count)
    initial = arcs.sparkSession.range(1, numPartitions=1).select(
        F.lit(source), F.lit(0), F.lit(False)
    )
    distances = initial.toDF("node", "hops", "settled")
    with cached(adjacency.edges):
        while not (frontier := distances.filter(~F.col("settled"))).isEmpty():
            candidates = adjacency.attach(frontier).select(
                "next", F.col("hops") + F.col("length"), F.lit(None)
            )
            grouped = (
                distances.select("node", "hops", F.col("hops").alias("before"))
                .union(candidates)
                .groupBy("node")
            )
            updated = grouped.agg(
                F.min("hops").alias("hops"),
                F.min("hops").eqNullSafe(F.min("before")).alias("settled"),
            )
            previous, distances = distances, staged(updated, "hops")
            release_staged(previous)
    return distances.drop("settled")
