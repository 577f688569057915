"""Level-wise frequent itemset mining.

MLlib's FP-growth builds each item's conditional tree in a single task's memory and traverses it recursively,
so one basket with a few thousand items overflows the stack. Here each step is a join of narrow rows and a
grouped count. Subsets of large baskets are never enumerated: each itemset tracks the large baskets containing it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.operators.overlap import MEASURES, Baskets, count_shared_baskets
from filmlake.operators.relational import skew_join, union_all
from filmlake.workspace import release_staged, staged

LARGE_BASKET_THRESHOLD = 100


def frequent_itemsets(
    items: DataFrame,
    min_support: int,
    large_basket_threshold: int = LARGE_BASKET_THRESHOLD,
) -> DataFrame:
    """Return each sorted set of two or more ``items`` whose ``baskets`` count is at least ``min_support``.

    The input must be materialized, distinct ``basket, item`` rows. An itemset is only extended by items that form
    a frequent pair with its last item. ``large_basket_threshold`` affects performance but not the result.
    """
    frequent_items = items.groupBy("item").count().filter(F.col("count") >= min_support)
    items = staged(skew_join(items, frequent_items, "item", "left_semi"), "items")
    weighted = items.withColumns(dict.fromkeys(MEASURES, F.lit(1)))
    pairs = count_shared_baskets(
        weighted,
        weighted,
        min_support,
        large_basket_threshold,
        F.col("left_item") < F.col("right_item"),
    )
    pairs = staged(
        pairs.select("left_item", "right_item", "shared").toDF(
            "last", "item", "baskets"
        ),
        "itemsets",
    )

    baskets = Baskets.of(items, items, large_basket_threshold)
    itemsets = pairs.select(F.array("last", "item").alias("items"), "baskets")
    large_counter = (
        None
        if baskets.giants is None
        else _LargeBasketCounter(baskets.giant_lists(items), itemsets, min_support)
    )
    regular_items = baskets.ordinary(items)

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        candidates = baskets.listed_pairs(
            occurrences, regular_items, F.col("left_item") < F.col("right_item")
        )
        candidates = candidates.select(
            "basket", "items", "left_item", "right_item"
        ).toDF("basket", "items", "last", "item")
        candidates = skew_join(
            candidates, pairs.drop("baskets"), ["last", "item"], "left_semi"
        )
        return staged(
            candidates.select(
                "basket", "item", F.array_append("items", F.col("item")).alias("items")
            ),
            "holdings",
        )

    levels, occurrences = [itemsets], extend_itemsets(
        regular_items.withColumn("items", F.array("item"))
    )
    while not levels[-1].isEmpty():
        previous, occurrences = occurrences, extend_itemsets(
            skew_join(occurrences, levels[-1], "items", "left_semi")
        )
        itemsets = occurrences.groupBy("items").agg(F.count("*").alias("baskets"))
        if large_counter is not None:
            itemsets = large_counter.added_to(itemsets, levels[-1])
        levels.append(
            staged(itemsets.filter(F.col("baskets") >= min_support), "itemsets")
        )
        release_staged(previous)
    release_staged(items, occurrences)
    return union_all(levels)


class _LargeBasketCounter:
    """Computes the contribution of large baskets to itemset support counts."""

    def __init__(self, basket_lists: DataFrame, pairs: DataFrame, min_support: int):
        self._lists = basket_lists
        self._min_baskets = min_support
        frequent_pairs = self._holding(pairs).filter(F.size("giants") >= min_support)
        frequent_pairs = frequent_pairs.select(
            F.col("items")[0], F.col("items")[1], "giants"
        )
        self._own_pairs = staged(
            frequent_pairs.toDF("last", "item", "more"), "itemsets"
        )

    def added_to(self, counts: DataFrame, previous_level: DataFrame) -> DataFrame:
        """Add large-basket support to the regular counts, including itemsets frequent in large baskets alone."""
        candidates = self._holding(previous_level).filter(
            F.size("giants") >= self._min_baskets
        )
        candidates = skew_join(
            candidates.withColumn("last", F.element_at("items", -1)),
            self._own_pairs,
            "last",
        )
        candidates = candidates.filter(
            F.size(F.array_intersect("giants", "more")) >= self._min_baskets
        )
        candidates = candidates.select(F.array_append("items", F.col("item")), F.lit(0))
        counts = (
            counts.union(candidates)
            .groupBy("items")
            .agg(F.sum("baskets").alias("baskets"))
        )
        joined = counts.join(self._holding(counts), "items")
        return joined.select(
            "items", (F.col("baskets") + F.size("giants")).alias("baskets")
        )

    def _holding(self, itemsets: DataFrame) -> DataFrame:
        """Return the large baskets (``giants``) that contain all ``items`` of each itemset."""
        basket_lists = skew_join(
            itemsets.select("items", F.explode("items").alias("item")),
            self._lists,
            "item",
            "left",
        )
        arrays = F.collect_list(F.coalesce("giants", F.array()))
        return basket_lists.groupBy("items").agg(
            F.aggregate(arrays, arrays[0], F.array_intersect).alias("giants")
        )
