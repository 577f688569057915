"""Tests for the credit network algorithms on graphs with known structure."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from filmlake.network import queries
from filmlake.network.communities import detect_communities
from filmlake.network.reach import components, distances
from filmlake.operators.hops import compute_hop_distances
from filmlake.operators.relational import create_literal_df
from tests.support import rows_of, run_sql


def credits(spark, casts: dict[str, list[str]]):
    rows = [(title, person) for title, people in casts.items() for person in people]
    return create_literal_df(spark, rows, "tconst string, nconst string")


def test_title_and_person_with_same_id_are_not_connected(spark):
    casts = {"x": ["a", ""], "y": ["x"]}
    assert rows_of(components(credits(spark, casts))) == [
        ("", "", 2),
        ("a", "", 2),
        ("x", "x", 1),
    ]


def test_distances_from_given_source_person(spark):
    casts = {
        "t1": ["a", "b", "c"],
        "t2": ["c", "b", "d"],
        "t3": ["d", "e", "e"],
        "t4": ["z"],
    }
    assert rows_of(distances(credits(spark, casts), centre="e")) == [
        ("a", 3, "b"),
        ("b", 2, "d"),
        ("c", 2, "d"),
        ("d", 1, "e"),
        ("e", 0, None),
        ("z", None, None),
    ]


def test_distances_traverse_chain_with_thousands_of_hops(spark):
    casts = {f"t{i}": [f"{i:04d}", f"{i + 1:04d}"] for i in range(3_000)} | {
        "apart": ["z"]
    }
    expected_chain = [(f"{i:04d}", i, f"{i - 1:04d}") for i in range(1, 3_001)]
    distances_df = distances(credits(spark, casts), centre="0000")
    assert rows_of(distances_df) == [
        ("0000", 0, None),
        *expected_chain,
        ("z", None, None),
    ]


def test_hop_distances_match_bfs_on_chains_cycles_and_leaves(spark):
    rng = random.Random(0)
    paths = [
        ["ring 0", "ring 1", "ring 2", "ring 0"],
        ["pair 0", "pair 1"],
        ["j0", "loop 0", "loop 1", "j0"],
    ]
    for chain_id in range(45):
        chain_nodes = [
            f"c{chain_id}-{i}" for i in range(rng.choice([1, 1, 2, 3, 9, 20]))
        ]
        paths += [
            [f"j{rng.randrange(12)}", *chain_nodes, f"j{rng.randrange(20)}"],
            [rng.choice(chain_nodes), f"leaf {chain_id}"],
        ]
    edges = [
        edge
        for path in [*paths, ["j1", "j2", "j3"]]
        for edge in itertools.pairwise(path)
    ]

    expected, queue = {"c3-0": 0}, ["c3-0"]
    for node in queue:
        for neighbour in {
            endpoint for edge in edges if node in edge for endpoint in edge
        } - expected.keys():
            expected[neighbour] = expected[node] + 1
            queue.append(neighbour)
    assert rows_of(
        compute_hop_distances(
            create_literal_df(spark, edges, "a string, b string"), "c3-0"
        )
    ) == sorted(expected.items())


def test_distances_are_null_for_unknown_source_person(spark):
    assert rows_of(distances(credits(spark, {"t1": ["a"]}), centre="nobody")) == [
        ("a", None, None)
    ]


def test_detects_planted_communities_despite_noise_edges_and_hub(spark):
    rng = random.Random(0)
    planted_groups = [
        [f"{group}-{member}" for member in range(25)] for group in range(6)
    ]
    casts = {"solo": ["loner", "loner"]}
    for title in range(600):
        guests = [rng.choice(rng.choice(planted_groups))] * (rng.random() < 0.2) + [
            "star"
        ] * (rng.random() < 0.3)
        casts[f"title {title}"] = rng.sample(planted_groups[title % 6], 4) + guests
    community_by_person = {
        row.nconst: row.community
        for row in detect_communities(credits(spark, casts)).collect()
    }

    majority_labels = [
        Counter(community_by_person[member] for member in group).most_common(1)[0]
        for group in planted_groups
    ]
    assert len({label for label, _ in majority_labels}) == 6
    assert all(member_count >= 23 for _, member_count in majority_labels)
    assert community_by_person["loner"] == "loner"


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir", "empty_dir"])
def test_assigns_one_community_per_person_with_high_modularity(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    edges = rows_of(
        run_sql("SELECT DISTINCT tconst, nconst FROM title_principals", data_dir)
    )
    report = queries.collaboration_communities(spark, data_dir).collect()
    assert sorted(row.nconst for row in report) == sorted(
        {person for _, person in edges}
    )

    members = defaultdict(list)
    for row in report:
        members[row.community].append(row.nconst)
    assert {(row.community, row.members) for row in report} == {
        (min(ids), len(ids)) for ids in members.values()
    }

    if dataset == "sample_dir":
        community_by_person = {row.nconst: row.community for row in report}
        cast_sizes = Counter(title for title, _ in edges)
        title_community_counts = Counter((t, community_by_person[p]) for t, p in edges)
        internal_fractions = [
            (title_community_counts[t, community_by_person[p]] - 1)
            / (cast_sizes[t] - 1)
            for t, p in edges
            if cast_sizes[t] > 1
        ]
        random_baseline = sum(
            (size / len(edges)) ** 2
            for size in Counter(community_by_person[p] for _, p in edges).values()
        )
        assert sum(internal_fractions) / len(internal_fractions) - random_baseline > 0.7
