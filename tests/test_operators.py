"""Tests for the skew-resistant operators against brute force, with low thresholds so small inputs count as skewed."""

import itertools
import random
from collections import Counter, defaultdict
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from filmlake.analysis.tags import compute_tag_sentiment
from filmlake.definitions import build_definition_sql
from filmlake.operators import neighbours
from filmlake.operators.adjacency import both_directions
from filmlake.operators.components import connected_components
from filmlake.operators.edit_join import fuzzy_join_one_edit
from filmlake.operators.itemsets import frequent_itemsets
from filmlake.operators.numbering import numbered
from filmlake.operators.overlap import top_k_by_jaccard, count_shared_baskets
from filmlake.operators.relational import create_literal_df, skew_join
from filmlake.operators.timelines import Timelines
from filmlake.session import settings
from filmlake.sources.tables import read_parquet_sources
from filmlake.workspace import staged
from tests.support import assert_same, final_plan, rows_of, max_output_rows, run_sql

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left_df = create_literal_df(
        spark, [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "key bigint, x string"
    )
    for key_type in ("bigint", "int"):
        right_df = create_literal_df(
            spark, [(1, "p"), (1, "q"), (None, "r")], f"key {key_type}, y string"
        )
        assert_same(
            skew_join(left_df, right_df, "key", how), left_df.join(right_df, "key", how)
        )


def test_skew_join_triggers_aqe_split_when_standard_join_does_not(spark):
    skewed_key = F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id"))
    skewed_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key.alias("key"), F.xxhash64("id").alias("payload")
    )
    counts_df = skewed_df.groupBy("key").count()
    with settings(spark, SKEW_JOIN_CONF):
        assert "skew=true" not in final_plan(skewed_df.join(counts_df, "key"))
        assert "skew=true" in final_plan(skew_join(skewed_df, counts_df, "key"))


@pytest.mark.parametrize("max_rows", [7, 10_000])
def test_timelines_match_standard_window_functions(spark, max_rows):
    rng = random.Random(0)
    events = [
        (
            rng.choice(["hot", str(time % 40)]),
            time,
            time if rng.random() < 0.1 else None,
        )
        for time in range(300)
    ]
    events_df = create_literal_df(
        spark, events, "key string, time bigint, value bigint"
    )
    timelines = Timelines(events_df, ["key"], "time", max_rows)
    value = F.col("value")
    assert timelines.is_cut == (max_rows == 7)

    windowed_df = timelines.with_following(
        timelines.with_preceding(events_df, "before", value), "after", value
    )
    window = Window.partitionBy("key").orderBy("time")
    expected = {
        "before": F.lag(value).over(window),
        "after": F.first(value, True).over(
            window.rowsBetween(1, Window.unboundedFollowing)
        ),
        "position": F.row_number().over(window).cast("bigint"),
    }
    expected = events_df.withColumns(expected).withColumn(
        "before", F.last("before", True).over(window)
    )
    assert_same(timelines.with_position(windowed_df, "position"), expected)


def test_tag_sentiment_is_unchanged_when_hot_keys_are_split(spark, awkward_dir):
    sources = read_parquet_sources(spark, awkward_dir)
    sentiment_df = compute_tag_sentiment(
        sources["site_tags"], sources["site_ratings"], max_rows=3
    )
    assert_same(
        sentiment_df, run_sql(build_definition_sql("tag_sentiment"), awkward_dir)
    )


WITH_TILE_SIZES = pytest.mark.parametrize(
    "tile", [2, 12, 500], ids=["giants and tiled baskets", "giants", "neither"]
)


def generate_random_baskets(rng: random.Random) -> list[list[int]]:
    return [
        rng.sample(range(45), size)
        for size in [40, 35, 30, 20, *rng.choices(range(1, 7), k=130)]
    ]


def create_baskets_df(spark, baskets: list, values: list | None = None):
    rows = [
        (basket, item, values and values[basket])
        for basket, items in enumerate(baskets)
        for item in items
    ]
    measures = {
        "shared": F.lit(1),
        "values": F.isnotnull("value").cast("int"),
        "value_sum": F.zeroifnull("value"),
    }
    return create_literal_df(
        spark, rows, "basket bigint, item int, value double"
    ).withColumns(measures)


def brute_force_top_neighbours(
    baskets: list, num_items: int, min_shared: int, k: int
) -> list[tuple]:
    incidence = np.array(
        [np.isin(np.arange(num_items), basket) for basket in baskets], float
    )
    cooccurrence = (incidence.T @ incidence).astype(int)
    jaccard = cooccurrence / np.maximum(
        np.add.outer(cooccurrence.diagonal(), cooccurrence.diagonal()) - cooccurrence, 1
    )
    jaccard[(cooccurrence < min_shared) | np.eye(num_items, dtype=bool)] = 0
    top_k = np.argsort(-jaccard, axis=1, kind="stable")[:, :k]
    ranked = [
        (item, rank + 1, neighbour)
        for (item, rank), neighbour in np.ndenumerate(top_k)
        if jaccard[item, neighbour]
    ]
    return [
        (item, rank, neighbour, cooccurrence[item, neighbour], jaccard[item, neighbour])
        for item, rank, neighbour in ranked
    ]


@WITH_TILE_SIZES
@pytest.mark.parametrize("min_shared", [1, 2])
def test_count_shared_baskets_matches_brute_force(spark, tile, min_shared):
    rng = random.Random(1)
    left = generate_random_baskets(rng)
    right = generate_random_baskets(rng)
    values = [rng.choice([None, 1.0, 2.5, 8.0]) for _ in left]
    values_by_pair = defaultdict(list)
    for value, left_items, right_items in zip(values, left, right):
        for pair in itertools.product(left_items, right_items):
            values_by_pair[pair].append(value)
    expected = [
        (
            *pair,
            len(pair_values),
            (
                pytest.approx(mean(filter(None, pair_values)))
                if any(pair_values)
                else None
            ),
        )
        for pair, pair_values in sorted(values_by_pair.items())
        if len(pair_values) >= min_shared
    ]
    pairs_df = count_shared_baskets(
        create_baskets_df(spark, left, values),
        create_baskets_df(spark, right, values),
        min_shared,
        tile,
    )
    assert rows_of(pairs_df) == expected


@WITH_TILE_SIZES
@pytest.mark.parametrize(("min_shared", "count"), [(3, 2), (3, 50), (1, 50)])
def test_top_k_by_jaccard_matches_brute_force(spark, tile, min_shared, count):
    baskets = generate_random_baskets(random.Random(1))
    expected = brute_force_top_neighbours(baskets, 45, min_shared, count)
    assert (
        rows_of(
            top_k_by_jaccard(create_baskets_df(spark, baskets), min_shared, count, tile)
        )
        == expected
    )


def test_basket_with_all_items_is_not_expanded_into_pairs(spark):
    baskets_df = create_baskets_df(spark, [range(20_000), [10]])
    pairs_df = count_shared_baskets(baskets_df, baskets_df, min_shared=2)
    assert pairs_df.collect() == [(10, 10, 2, None)]
    assert max_output_rows(pairs_df) < 25_000


def test_top_k_by_jaccard_row_count_is_linear_when_baskets_contain_all_items(spark):
    neighbours_df = top_k_by_jaccard(
        create_baskets_df(spark, [range(10_000)] * 3), min_shared=3, count=1
    )
    assert sorted(neighbours_df.collect()) == [
        (item, 1, int(item == 0), 3, 1.0) for item in range(10_000)
    ]
    assert max_output_rows(neighbours_df) <= 20 * 10_000


@pytest.mark.parametrize(("giants", "size"), [(12, 1_200), (70, 600)])
def test_top_k_by_jaccard_avoids_pair_explosion_on_overlapping_large_baskets(
    spark, giants, size
):
    rng = random.Random(giants)
    baskets = [
        rng.sample(range(2_400), length) for length in [size] * giants + [4] * 300
    ]
    neighbours_df = top_k_by_jaccard(
        staged(create_baskets_df(spark, baskets)), min_shared=3, count=10
    )
    assert sorted(neighbours_df.collect()) == brute_force_top_neighbours(
        baskets, 2_400, 3, 10
    )
    assert max_output_rows(neighbours_df) < giants * size * size / 2 / 12


@pytest.mark.parametrize("giants", [3, 70])
def test_large_baskets_generate_only_pairs_meeting_min_shared(spark, giants):
    rng = random.Random(giants)
    left, right = (
        [rng.sample(range(300 * giants), 300) for _ in range(giants)] for _ in range(2)
    )
    expected_pairs = set()
    for i, j in itertools.combinations(range(giants), 2):
        expected_pairs.update(
            itertools.product(*(set(side[i]) & set(side[j]) for side in (left, right)))
        )
    pairs_df = count_shared_baskets(
        staged(create_baskets_df(spark, left)),
        staged(create_baskets_df(spark, right)),
        2,
        tile=100,
    )
    assert sorted(row[:2] for row in pairs_df.collect()) == sorted(expected_pairs)
    assert max_output_rows(pairs_df) <= max(len(expected_pairs), 3 * 300 * giants)


def test_frequent_itemsets_handles_many_large_baskets_without_expansion(spark):
    # Each item appears in a unique combination of 3 of the 71 large baskets, except items 0-2, which share one.
    basket_triples = random.Random(0).sample(
        list(itertools.combinations(range(71), 3)), 4_000
    )
    rows = [
        (basket, item)
        for item, triple in enumerate([basket_triples[0]] * 2 + basket_triples)
        for basket in triple
    ]
    itemsets_df = frequent_itemsets(
        staged(create_literal_df(spark, rows, "basket int, item int")), 3
    )
    assert rows_of(itemsets_df) == [
        ([0, 1], 3),
        ([0, 1, 2], 3),
        ([0, 2], 3),
        ([1, 2], 3),
    ]


@pytest.mark.parametrize("giant_basket", [7, 100])
def test_frequent_itemsets_matches_brute_force(spark, giant_basket):
    rng = random.Random(5)
    baskets = [
        sorted(rng.sample(range(12), size))
        for size in [11, 10, 9, 8, *rng.choices(range(1, 6), k=40)]
    ]
    support_counts = Counter(
        itemset
        for items in baskets
        for size in range(2, 12)
        for itemset in itertools.combinations(items, size)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    itemsets_df = frequent_itemsets(
        create_literal_df(spark, rows, "basket int, item int"), 4, giant_basket
    )
    assert rows_of(itemsets_df) == sorted(
        (list(items), count) for items, count in support_counts.items() if count >= 4
    )


def test_frequent_itemsets_handles_basket_with_thousands_of_frequent_items(spark):
    rows = [
        (basket, item)
        for item in range(20_000)
        for basket in (-1, item // 2, 20_000 + item // 2)
    ]
    itemsets_df = frequent_itemsets(
        staged(create_literal_df(spark, rows, "basket int, item int")), 3
    )
    assert rows_of(itemsets_df) == [
        ([item, item + 1], 3) for item in range(0, 20_000, 2)
    ]


def test_fuzzy_join_matches_brute_force(spark):
    rng = random.Random(2)
    texts = set()
    for length in [1, 2, 3, 15, 16, 17, 18, 33, 100]:
        base = "".join(rng.choices("aé水🎬", k=length))
        for _ in range(20):
            pos = rng.randint(0, length)
            texts |= {
                base,
                base[:pos]
                + rng.choice(["", "a", "è", "🎬"])
                + base[pos + rng.randint(0, 1) :],
            }
    texts_df = create_literal_df(
        spark, [(text,) for text in texts if text], "text string"
    )

    def is_within_one_edit(left: str, right: str) -> bool:
        prefix_length = sum(
            1
            for _ in itertools.takewhile(
                lambda pair: pair[0] == pair[1], zip(left, right)
            )
        )
        return any(
            left[prefix_length + i :] == right[prefix_length + j :]
            for i, j in [(0, 1), (1, 0), (1, 1)]
        )

    expected = [
        (a, b, int(a != b))
        for a, b in itertools.product(sorted(texts - {""}), repeat=2)
        if is_within_one_edit(a, b)
    ]
    assert (
        rows_of(fuzzy_join_one_edit(texts_df.toDF("a"), texts_df.toDF("b"), "a", "b"))
        == expected
    )


def test_connected_components_handles_chains_and_hubs_across_small_batches(spark):
    edges = [(f"chain {i}", f"chain {i + 1}") for i in range(400)]
    edges += [("star hub", f"star {leaf}") for leaf in range(300)]
    edges += [(f"ring {i}", f"ring {(i + 1) % 9}") for i in range(9)] * 2 + [
        ("loop 0", "loop 0")
    ]
    random.Random(3).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "25"}):
        labels = rows_of(
            connected_components(
                create_literal_df(spark, edges, "a string, b string"), slice_edges=50
            )
        )
    component_sizes = Counter((node.split()[0], label) for node, label in labels)
    assert sorted(component_sizes.values()) == [1, 9, 301, 401]
    assert len({label for _, label in component_sizes}) == 4


def test_adjacency_shards_hub_and_joins_without_reshuffling_edges(spark):
    edges_df = staged(
        spark.range(3_000).select(
            F.greatest(F.col("id") - 1_000, F.lit(0)).alias("film"), "id"
        )
    )
    values_df = spark.range(2_000).select(
        F.col("id").alias("film"), (F.col("id") + 0.5).alias("value")
    )
    with both_directions(edges_df, "film", "id", min_hub_edges=10) as (by_film, by_id):
        assert list(by_film.shards) == [0] and not by_id.shards
        assert (
            by_film.edges.where("film = 0")
            .select(F.spark_partition_id())
            .distinct()
            .count()
            > 2
        )
        assert_same(by_film.attach(values_df), edges_df.join(values_df, "film"))
        edge_side_plan = final_plan(by_film.attach(values_df)).split(
            "InMemoryTableScan"
        )[0]
    assert "Exchange" not in edge_side_plan and "Sort " not in edge_side_plan


def test_rows_are_numbered_in_order_across_partitions(spark):
    keys_df = spark.range(5_000).select((F.col("id") * 7_919 % 5_000).alias("key"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df, row_count = numbered(keys_df, "place", [F.desc("key")])
    assert row_count == 5_000 and rows_of(numbered_df) == [
        (key, 4_999 - key) for key in range(5_000)
    ]


def compute_neighbour_recall(spark, matrix: np.ndarray, leaf: int) -> float:
    """Validate all returned cosine similarities and return nearest-neighbour recall for the first 900 vectors."""
    matrix = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    rows = [
        (vector_id, list(enumerate(values)))
        for vector_id, values in enumerate(matrix.tolist())
    ]
    vectors_df = create_literal_df(
        spark, rows, "id bigint, vector array<struct<slot: bigint, value: double>>"
    )
    result_pdf = (
        neighbours.find_nearest_neighbours(staged(vectors_df), 10, leaf=leaf)
        .toArrow()
        .to_pandas()
    )

    k = min(10, len(matrix) - 1)
    assert (
        len(result_pdf)
        == len(result_pdf.drop_duplicates(["id", "other"]))
        == k * len(matrix)
    )
    assert np.allclose(
        result_pdf.similarity,
        (matrix[result_pdf.id] * matrix[result_pdf.other]).sum(axis=1),
    )
    assert (result_pdf.id != result_pdf.other).all()
    result_pdf = result_pdf[result_pdf.id < 900]
    kth_similarity = np.sort(matrix[:900] @ matrix.T)[:, -k - 1]
    return (result_pdf.similarity >= kth_similarity[result_pdf.id] - 1e-9).mean()


@pytest.mark.parametrize(
    "shape", ["no structure", "a third are copies", "fewer than asked"]
)
def test_nearest_neighbours_have_high_recall(spark, shape):
    matrix = np.random.default_rng(4).normal(
        size=(4 if shape == "fewer than asked" else 900, 12)
    )
    if shape == "a third are copies":
        matrix[:300] = matrix[0]
    assert compute_neighbour_recall(spark, matrix, leaf=40) >= 0.9


def test_comparisons_per_vector_grow_sublinearly_with_catalogue_size(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    tree_counts = {}
    original_in_leaves = neighbours._in_leaves

    def record_tree_count(vectors, num_rows, new_trees, leaves):
        tree_counts[num_rows] = new_trees.stop
        return original_in_leaves(vectors, num_rows, new_trees, leaves)

    monkeypatch.setattr(neighbours, "_in_leaves", record_tree_count)
    centroids = rng.random((10, 32))
    latent_factors = rng.normal(0, 0.05, (6, 32))
    for size in (2_000, 16_000):
        matrix = (
            centroids[rng.integers(0, 10, size)]
            + rng.normal(size=(size, 6)) @ latent_factors
        )
        assert compute_neighbour_recall(spark, matrix, leaf=200) >= 0.9
    assert tree_counts[16_000] <= 2 * tree_counts[2_000]
