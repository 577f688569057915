"""Test SuperMinHash against the published algorithm, and near-duplicate groups against a brute-force comparison."""

import itertools
import random

import numpy as np
import pytest

from filmlake.llm import near_duplicates as operator
from filmlake.llm import queries
from filmlake.llm.arrays import GOLDEN_GAMMA, RaggedArray, mix, sizes_to_offsets
from filmlake.llm.near_duplicates import drop_near_duplicates, near_duplicates
from filmlake.llm.superminhash import UNSET, build_parity_bitmaps, compute_signatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    run_reference_sql,
    documents,
    with_conflicting_columns,
    words,
)
from tests.support import assert_same, rows_of


def make_ragged(sets: list[np.ndarray]) -> RaggedArray:
    return RaggedArray(
        np.concatenate(sets), sizes_to_offsets([len(elements) for elements in sets])
    )


def random_elements(seed: int, shape) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**64, shape, np.uint64)


def apply_random_edits(
    rng: random.Random, tokens: list[str], num_edits: int
) -> list[str]:
    edited = list(tokens)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{rng.random()}"
    return edited


def brute_force_duplicate_groups(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    token_lists = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        (
            {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
            if tokens
            else set()
        )
        for tokens in token_lists
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 100 * len(a & b) >= threshold_percent * len(a | b)
    ]
    groups = reference_components(range(len(texts)), edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in groups.items()
    ]


def test_early_stopping_matches_full_permutation_signature():
    size = 24
    sets = [random_elements(count, count) for count in (1, 0, 2, 7, 40, 300)]

    def compute_reference_signature(elements: np.ndarray) -> list[int]:
        signature = [int(UNSET)] * size
        for element in elements:
            permutation = list(range(size))
            for rank, hash_value in enumerate(
                mix(
                    element + np.arange(1, size + 1, dtype=np.uint64) * GOLDEN_GAMMA
                ).tolist()
            ):
                swap_index = rank + (hash_value % 2**32 * (size - rank) >> 32)
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], (rank << 32) + (hash_value >> 32)
                )
        return signature

    assert compute_signatures(make_ragged(sets), size).tolist() == list(
        map(compute_reference_signature, sets)
    )


def test_similarity_estimates_are_unbiased_with_lower_variance_than_minhash():
    pools, size = random_elements(0, (1_500, 40)), 128
    left, right = (
        compute_signatures(make_ragged(list(subsets)), size)
        for subsets in (pools[:, :30], pools[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.5 * 0.5 / size


def test_parity_bitmaps_never_overestimate_symmetric_difference():
    pool = random_elements(1, 3_000)
    bitmaps = build_parity_bitmaps(
        make_ragged([pool[shift : shift + 2_000] for shift in range(0, 1_000, 25)]),
        1_024,
    )
    assert (
        np.bitwise_count(bitmaps ^ bitmaps[0]).sum(axis=1) <= np.arange(0, 2_000, 50)
    ).all()


@pytest.mark.parametrize(
    ("percent", "block_shingles"),
    [(85, 1_000_000), (80, 1_500)],
    ids=["whole", "tiled"],
)
def test_groups_match_brute_force(spark, percent, block_shingles):
    rng = random.Random(percent)
    base_text = words(rng, 120)
    shared_prefix = words(rng, 80)
    long_text = words(rng, 200_000)
    boundary_text = words(rng, 104)
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda tokens, _: apply_random_edits(rng, tokens, 1),
            initial=words(rng, 90),
        )
    )
    token_lists = [
        apply_random_edits(rng, base_text, rng.randint(0, 4)) for _ in range(90)
    ] + edit_chain
    token_lists += [shared_prefix + words(rng, rng.randint(2, 25)) for _ in range(50)]
    token_lists += [
        boundary_text,
        boundary_text[: percent + 4],
        boundary_text[101 - percent :],
        ["a", "b"],
        ["A", "b"],
        ["a", "b", "c"],
        ["x"] * 50,
    ]
    texts = [" ".join(tokens) for tokens in token_lists] + [
        "x x\tx\nx  x",
        "é",
        "É",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    expected = brute_force_duplicate_groups(texts, percent)

    # Add two very long near-duplicates and a third document that shares only its first half with them.
    first_id = len(texts)
    texts += [
        " ".join(tokens)
        for tokens in (
            long_text,
            long_text[:-1_000],
            long_text[:100_000] + words(rng, 100_000),
        )
    ]
    expected += [
        (first_id, 199_996, first_id, True),
        (first_id + 1, 198_996, first_id, False),
    ]
    expected += [(first_id + 2, 199_996, first_id + 2, True)]
    result = near_duplicates(
        with_conflicting_columns(documents(spark, texts)),
        percent / 100,
        5,
        block_shingles,
    )
    assert rows_of(result.drop("row_key")) == expected


def test_large_duplicate_group_needs_one_comparison_per_member(spark, monkeypatch):
    rng, tile_row_counts = random.Random(0), []
    base_text = words(rng, 100)
    texts = [" ".join(apply_random_edits(rng, base_text, 1)) for _ in range(3_000)] + [
        " ".join(base_text)
    ] * 2_000
    original_tile_links = operator._tile_links

    def tile_links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_tile_links(tiles, *args)

    monkeypatch.setattr(operator, "_tile_links", tile_links_spy)
    group_sizes = (
        near_duplicates(documents(spark, texts), 0.85).groupBy("component_id").count()
    )
    assert rows_of(group_sizes) == [(0, 5_000)]
    assert tile_row_counts == [0]


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b"),
        (7, "A  b"),
        (7, "A  b"),
        (9, "a b"),
        (9, "other"),
        (None, "alone"),
        (3, None),
        (4, ""),
    ]
    docs = with_conflicting_columns(
        documents(spark, [text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row[:2] for row in rows_of(deduplicated)] == [
        (None, "alone"),
        (3, None),
        (4, ""),
        (7, "A  b"),
        (9, "other"),
    ]


def test_rejects_threshold_too_low_for_lsh_banding(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_duplicates(documents(spark, []), 0.1)


def test_query_matches_reference_sql(spark, sample_dir):
    assert_same(
        queries.near_duplicate_groups(spark, sample_dir),
        run_reference_sql("near_duplicate_groups", sample_dir),
    )
