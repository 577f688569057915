"""Exact counts of the baskets that two items share, without listing the pairs of a giant basket.

Ordinary baskets list their pairs. Giants do not: each item carries the list of the giants that hold it, and a
pair's shared giants are the intersection of two lists. Pairs that giants alone make are searched for among the
items that are in enough of them.

A basket is a giant if its size exceeds both a tile and the number of giants. That number thus adapts to the
data, stays below the square root of the rows, and no list is longer than the pairs that it saves.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmlake.functions.aggregates import sum_columns
from filmlake.operators.neighbours import top_k_per_row
from filmlake.operators.numbering import numbered
from filmlake.operators.relational import replicate_to_tiles, skew_join, top_n_per_group
from filmlake.operators.vectors import SparseRows
from filmlake.session import get_shuffle_partitions
from filmlake.workspace import staged

# One join key yields about TILE * TILE pairs at most. Larger baskets are giants, or are cut into such tiles.
TILE_SIZE = 500
# What a basket adds to each of its pairs: how many times it counts, and the number and sum of its values.
MEASURES = ["shared", "values", "value_sum"]


class Baskets(NamedTuple):
    """The numbered ``giants``, smallest first, and the other baskets that need tiles; None where there are none."""

    giants: DataFrame | None
    tiled: DataFrame | None

    @staticmethod
    def of(left: DataFrame, right: DataFrame, tile: int) -> "Baskets":
        large = staged(_plan_tile_grids(left, right, ["basket"], tile), "baskets")
        sizes = sorted(large.groupBy("size").count().collect(), reverse=True)
        least, larger = None, 0
        for size, baskets in sizes:
            larger += baskets
            if size > max(tile, larger):
                least = size
        if least is None:
            return Baskets(None, large if sizes else None)
        giants, _ = numbered(
            large.filter(F.col("size") >= least), "giant", ["size", "basket"]
        )
        tiled = (
            large.filter(F.col("size") < least) if sizes[-1]["size"] < least else None
        )
        return Baskets(giants.select("basket", "giant"), tiled)

    def ordinary(self, items: DataFrame) -> DataFrame:
        """The rows outside the giants."""
        return (
            items
            if self.giants is None
            else skew_join(items, self.giants, "basket", "left_anti")
        )

    def giant_lists(self, items: DataFrame, entry: Column | str = "giant") -> DataFrame:
        """For each item in a giant, ``giants``: one sorted entry per giant that holds it."""
        held = skew_join(items, self.giants, "basket").groupBy("item")
        return staged(
            held.agg(F.sort_array(F.collect_list(entry)).alias("giants")), "giants"
        )

    def listed_pairs(
        self, left: DataFrame, right: DataFrame, condition: Column
    ) -> DataFrame:
        """One row per ``left_item``, ``right_item`` and ordinary basket that they meet in."""
        sides = self.ordinary(left), self.ordinary(right.select("basket", "item"))
        return _tiled_join(*sides, ["basket"], self.tiled).filter(condition)


def count_shared_baskets(
    left: DataFrame,
    right: DataFrame,
    min_shared: int,
    tile: int = TILE_SIZE,
    condition: Column | None = None,
) -> DataFrame:
    """The pairs of a left and a right item that share at least ``min_shared`` baskets and meet the condition.

    Each side holds stored, distinct ``basket, item`` rows with the basket's ``MEASURES``. The result has
    ``left_item, right_item, shared`` and the shared baskets' ``mean_value``.
    """
    baskets = Baskets.of(left, right, tile)
    condition = F.lit(True) if condition is None else condition
    pair = ["left_item", "right_item"]
    sums = sum_columns({name: name for name in MEASURES})
    met = baskets.listed_pairs(left, right, condition).select(*pair, *MEASURES)
    if baskets.giants is None:
        pairs = met.groupBy(pair).agg(*sums)
    else:
        lists = [
            baskets.giant_lists(side, F.struct("giant", *MEASURES))
            for side in (left, right)
        ]
        proposed = met.unionByName(
            _find_large_basket_pairs(*lists, min_shared, tile, condition),
            allowMissingColumns=True,
        )
        pairs = _with_shared_large_baskets(
            proposed.groupBy(pair).agg(*sums), *lists
        ).fillna(0, MEASURES)
        pairs = pairs.withColumns(
            {name: _array_sum(F.col("common")[name], F.col(name)) for name in MEASURES}
        )
    mean_value = F.try_divide("value_sum", "values").alias("mean_value")
    return pairs.filter(F.col("shared") >= min_shared).select(
        *pair, "shared", mean_value
    )


def top_k_by_jaccard(
    items: DataFrame, min_shared: int, count: int, tile: int = TILE_SIZE
) -> DataFrame:
    """Each item's ``count`` most similar others, among those that share at least ``min_shared`` baskets.

    The input holds stored, distinct ``basket, item`` rows. The result has ``item, position, other, shared,
    jaccard``, and is exact; ties go to the lesser ``other``.
    """

    def best_of(partners: DataFrame) -> DataFrame:
        best = top_n_per_group(partners, ["item"], [F.desc("jaccard"), "other"], count)
        return best.select("item", "position", "other", "shared", "jaccard")

    sizes = (
        items.groupBy("item")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") >= min_shared)
    )
    items = skew_join(items.select("basket", "item"), sizes, "item", "left_semi")
    baskets = Baskets.of(items, items, tile)
    pairs = baskets.listed_pairs(items, items, F.col("left_item") < F.col("right_item"))
    pairs = pairs.groupBy("left_item", "right_item").agg(F.count("*").alias("shared"))
    if baskets.giants is not None:
        lists = baskets.giant_lists(items)
        pairs = _with_shared_large_baskets(pairs, lists, lists).withColumn(
            "shared", F.col("shared") + F.size("common")
        )
    pairs = pairs.filter(F.col("shared") >= min_shared)
    for side in ("left", "right"):
        pairs = skew_join(
            pairs, sizes.toDF(f"{side}_item", f"{side}_size"), f"{side}_item"
        )

    jaccard = F.col("shared") / (
        F.col("left_size") + F.col("right_size") - F.col("shared")
    )
    both_ways = F.stack(
        F.lit(2), "left_item", "right_item", "right_item", "left_item"
    ).alias("item", "other")
    best = best_of(pairs.select(both_ways, "shared", jaccard.alias("jaccard")))
    if baskets.giants is None:
        return best

    best = staged(best, "partners")
    to_beat = best.filter(F.col("position") == count).select(
        "item", F.col("jaccard").alias("to_beat")
    )
    holders = (
        lists.filter(F.size("giants") >= min_shared)
        .join(sizes, "item")
        .join(to_beat, "item", "left")
    )
    rivals = _top_k_by_large_baskets(
        staged(holders.fillna(0.0, "to_beat"), "holders"), min_shared, count, tile
    )
    # A pair that both searches found has its full count from the first.
    both = best.drop("position").unionByName(rivals).groupBy("item", "other")
    return best_of(
        both.agg(F.max("shared").alias("shared"), F.max("jaccard").alias("jaccard"))
    )


def _plan_tile_grids(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile: int
) -> DataFrame:
    """The keys whose pairs exceed a tile: their ``rows`` and ``columns`` of tiles, and their ``size``.

    The size is the harmonic mean of both sides' rows, so a lopsided key counts by its pairs per row.
    """
    if left is right:
        both = left.withColumn("right_item", F.col("item"))
    else:
        both = left.unionByName(
            right.withColumnRenamed("item", "right_item"), allowMissingColumns=True
        )
    lefts = F.count("item").cast("double")
    rights = F.count("right_item")
    grids = both.groupBy(*keys).agg(
        F.ceil(2 * lefts * rights / (lefts + rights)).alias("size"),
        F.ceil(lefts / tile).alias("rows"),
        F.ceil(rights / tile).alias("columns"),
    )
    return grids.filter(F.col("rows") * F.col("columns") > 1)


def _tile_join_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grids: DataFrame
) -> list[DataFrame]:
    sides = (
        skew_join(side, grids.drop("size"), keys, "left").fillna(1, ["rows", "columns"])
        for side in (left, right)
    )
    return [
        replicate_to_tiles(next(sides), "item", "rows", "columns"),
        replicate_to_tiles(next(sides), "item", "columns", "rows"),
    ]


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], grids: DataFrame | None
) -> DataFrame:
    """Join both sides on the keys, with their items as ``left_item`` and ``right_item``."""
    if grids is not None:
        (left, right), keys = _tile_join_sides(left, right, keys, grids), [
            *keys,
            "rows",
            "columns",
        ]
    # The join's output far exceeds its input, so it is given every partition rather than sized by bytes.
    partitions = get_shuffle_partitions(left.sparkSession)
    left = left.withColumnRenamed("item", "left_item")
    right = right.withColumnRenamed("item", "right_item")
    return left.repartition(partitions, *keys).join(
        right.repartition(partitions, *keys), list(keys)
    )


def _array_sum(values: Column, start: Column | None = None) -> Column:
    return F.aggregate(
        values,
        F.lit(0).cast("long") if start is None else start,
        lambda total, value: total + value,
    )


def _with_shared_large_baskets(
    pairs: DataFrame, left_lists: DataFrame, right_lists: DataFrame
) -> DataFrame:
    for side, lists in (("left", left_lists), ("right", right_lists)):
        pairs = skew_join(
            pairs, lists.toDF(f"{side}_item", f"{side}_giants"), f"{side}_item", "left"
        )
    common = F.coalesce(F.array_intersect("left_giants", "right_giants"), F.array())
    return pairs.withColumn("common", common).drop("left_giants", "right_giants")


def _find_large_basket_pairs(
    left: DataFrame, right: DataFrame, min_shared: int, tile: int, condition: Column
) -> DataFrame:
    """Once each, the pairs that giants alone make: they meet on the first two giants that they share.

    A giant that counts enough by itself stands for both.
    """

    def keyed(lists: DataFrame, name: str) -> DataFrame:
        enough = lists.filter(_array_sum(F.col("giants.shared")) >= min_shared).select(
            "*", F.explode("giants").alias("one")
        )
        later = F.filter("giants.giant", lambda giant: giant > F.col("one.giant"))
        seconds = F.when(
            F.col("one.shared") >= min_shared, F.array("one.giant")
        ).otherwise(later)
        keys = [F.col("one.giant").alias("first"), F.explode(seconds).alias("second")]
        return enough.select("item", F.col("giants").alias(name), *keys)

    left = keyed(left, "left_giants")
    right = keyed(right, "right_giants")
    keys = ["first", "second"]
    common = F.array_intersect("left_giants", "right_giants")
    earliest = F.slice(
        common["giant"], 1, F.size(F.array_distinct(F.array(*keys)))
    ) == F.array_distinct(F.array(*keys))
    met = _tiled_join(left, right, keys, _plan_tile_grids(left, right, keys, tile))
    return met.filter(
        condition & earliest & (_array_sum(common["shared"]) >= min_shared)
    ).select("left_item", "right_item")


def _top_k_by_large_baskets(
    holders: DataFrame, min_shared: int, count: int, tile: int
) -> DataFrame:
    """Each item's best partners if only shared giants counted, found by matrix products that list no pairs.

    Items with the same giants and size have the same partners and search once, and of those with the same
    giants only the smallest few can be anyone's best. Two items meet in the first giant that they share. So
    an item stays out of its last ``min_shared - 1``, and searches only in those from which on it has enough
    left to reach the similarity that it has ``to_beat``.
    """
    alike = ["giants", "size"]
    seekers = holders.groupBy(alike).agg(
        F.min("item").alias("item"), F.min("to_beat").alias("to_beat")
    )
    targets = top_n_per_group(
        holders, ["giants"], ["size", "item"], count + 1
    ).withColumn("to_beat", F.lit(0.0))

    def in_giants(side: DataFrame, seeks: bool) -> DataFrame:
        left = F.size("giants") - F.col("place")
        rows = side.select("*", F.posexplode("giants").alias("place", "giant"))
        rows = rows.filter(
            (left >= min_shared) & (left / F.col("size") >= F.col("to_beat"))
        )
        vector = F.transform(
            "giants",
            lambda giant: F.struct(giant.alias("slot"), F.lit(1.0).alias("value")),
        )
        return rows.select(
            "giant", "item", "size", vector.alias("vector"), F.lit(seeks).alias("seeks")
        )

    def compare(members: pa.Table) -> pa.Table:
        members = members.sort_by("item")
        seeks = members["seeks"].to_numpy()
        sizes = members["size"].to_numpy()
        if seeks.all() or not seeks.any():
            return pa.table({})
        shared = (
            SparseRows.of(members["vector"]).products(seeks, ~seeks).astype(np.int64)
        )
        jaccard = np.where(
            shared >= min_shared,
            shared / (np.add.outer(sizes[seeks], sizes[~seeks]) - shared),
            -np.inf,
        )
        best = top_k_per_row(jaccard, count + 1)
        ends = members["item"].filter(seeks).take(best[0]), members["item"].filter(
            ~seeks
        ).take(best[1])
        return pa.table(
            [*ends, shared[best], jaccard[best]],
            names=["seeker", "other", "shared", "jaccard"],
        )

    sides = (in_giants(seekers, True), in_giants(targets, False))
    keys = ["giant", "rows", "columns"]
    left, right = _tile_join_sides(
        *sides, ["giant"], staged(_plan_tile_grids(*sides, ["giant"], tile), "grids")
    )
    tiles = (
        left.unionByName(right)
        .repartition(get_shuffle_partitions(holders.sparkSession), *keys)
        .groupBy(keys)
    )
    kind = holders.schema["item"].dataType.simpleString()
    found = tiles.applyInArrow(
        compare, f"seeker {kind}, other {kind}, shared long, jaccard double"
    ).distinct()
    found = top_n_per_group(found, ["seeker"], [F.desc("jaccard"), "other"], count + 1)

    members = skew_join(
        holders, seekers.select(*alike, F.col("item").alias("seeker")), alike
    )
    partners = skew_join(members.select("item", "seeker"), found, "seeker").filter(
        F.col("item") != F.col("other")
    )
    return partners.select("item", "other", "shared", "jaccard")
