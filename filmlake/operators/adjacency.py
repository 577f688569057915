"""Pre-partitioned edge lists for iterative message passing without reshuffling the edges."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import sum_columns
from filmlake.session import cached, get_capped_partition_count, run_concurrently

# Nodes below this degree are not worth sharding, regardless of graph size.
MIN_HUB_EDGES = 50_000
EDGES_PER_PARTITION = 500_000


class Adjacency:
    """Edges partitioned and sorted by one endpoint, ``node``. Cache ``edges`` while it is in use.

    To limit skew, each hub (a node with more than half an average partition's edges) is salted into shards of
    that size. There are at most twice as many hubs as partitions, which bounds the hub list in the query plan.
    """

    def __init__(
        self,
        edges: DataFrame,
        node: str,
        edge_count: int,
        min_hub_edges: int = MIN_HUB_EDGES,
    ):
        self._partitions = get_capped_partition_count(
            edges.sparkSession, edge_count / EDGES_PER_PARTITION
        )
        edges_per_shard = max(edge_count // (2 * self._partitions), min_hub_edges)
        hub_degrees = (
            edges.groupBy(node).count().filter(F.col("count") > edges_per_shard)
        )
        hubs = (
            sorted(hub_degrees.collect(), key=lambda hub: -hub["count"])
            if edge_count > edges_per_shard
            else []
        )
        self.node = node
        self.shards = {hub: math.ceil(degree / edges_per_shard) for hub, degree in hubs}
        self._node_type = edges.schema[node].dataType.simpleString()
        self._keys = [node, "_shard"] if hubs else [node]
        self._edge_columns = edges.columns
        self.edges = self._partitioned(edges).sortWithinPartitions(*self._keys)

    def attach(self, node_values: DataFrame) -> DataFrame:
        """Inner-join the edges with ``node_values`` on the node column. Only ``node_values`` is shuffled."""
        if self.shards:
            node_values = node_values.withColumn(
                "_shard", F.explode(F.sequence(F.lit(0), self._shard_count() - 1))
            )
        # Match the edge partitioning. If the values had more partitions, Spark would reshuffle the edges.
        node_values = node_values.repartition(self._partitions, *self._keys)
        return self.edges.join(node_values.hint("merge"), self._keys).drop("_shard")

    def sum_wide(self, edges: DataFrame, terms: Mapping[str, Column]) -> DataFrame:
        """Sum ``terms`` per node. Intended for terms that are much wider than the input edge rows.

        On a sparse graph, Spark's map-side aggregation would shuffle a full set of terms for nearly every edge.
        Repartitioning first shuffles the narrow rows instead, and only hubs have multiple partial sums to merge.
        """
        sums = self._partitioned(edges).groupBy(self._keys).agg(*sum_columns(terms))
        return (
            sums.groupBy(self.node).agg(*sum_columns({name: name for name in terms}))
            if self.shards
            else sums
        )

    def _partitioned(self, edges: DataFrame) -> DataFrame:
        if self.shards:
            edges = edges.withColumn(
                "_shard", F.pmod(F.hash(*self._edge_columns), self._shard_count())
            )
        return edges.repartition(self._partitions, *self._keys)

    def _shard_count(self) -> Column:
        hubs = F.lit(list(self.shards)).cast(f"array<{self._node_type}>")
        shard_counts = F.map_from_arrays(hubs, F.lit(list(self.shards.values())))
        return F.when(
            F.col(self.node).isin(*self.shards), shard_counts[F.col(self.node)]
        ).otherwise(1)


@contextmanager
def both_directions(
    edges: DataFrame, first: str, second: str, min_hub_edges: int = MIN_HUB_EDGES
) -> Iterator[tuple[Adjacency, Adjacency]]:
    """Yield an ``Adjacency`` per endpoint of a materialized bipartite edge list, cached until the context exits."""
    spark = edges.sparkSession
    edge_count = edges.count()
    sides = run_concurrently(
        spark,
        lambda node: Adjacency(edges, node, edge_count, min_hub_edges),
        [first, second],
    )
    with cached(sides[first].edges, sides[second].edges):
        # Spark only uses a cached DataFrame's partitioning once the cache is materialized.
        run_concurrently(spark, lambda node: sides[node].edges.count(), [first, second])
        yield sides[first], sides[second]
