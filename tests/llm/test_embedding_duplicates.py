"""Test quantised near-duplicate embedding search against a brute-force comparison in double precision."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.llm import queries
from filmlake.llm.arrays import matrix_to_ragged
from filmlake.llm.embedding_duplicates import (
    BLOCK_BYTES,
    compute_block_counts,
    find_embedding_duplicates,
    quantise,
)
from filmlake.operators.relational import create_literal_df
from tests.llm.corpora import (
    reference_components,
    run_reference_sql,
    with_conflicting_columns,
)
from tests.support import assert_same, rows_of

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def generate_near_threshold_vectors(seed: int, count: int) -> np.ndarray:
    """Generate clustered vectors of varying magnitude, many with cosine similarity near 0.98. A third are identical."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(size=(6, 24))[rng.integers(0, 6, count)] + rng.normal(
        0, 0.17, (count, 24)
    )
    vectors *= 10.0 ** rng.integers(-20, 20, (count, 1))
    vectors[::3] = vectors[0]
    return vectors.astype(np.float32)


def test_quantisation_error_bound_holds_with_outlier_components():
    vectors = np.random.default_rng(0).standard_cauchy((300, 48))
    codes, scales, errors = quantise(matrix_to_ragged(vectors))
    dequantised = codes.values.reshape(vectors.shape) * scales[:, None]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    assert codes.values.dtype == np.int8 and errors == pytest.approx(
        np.linalg.norm(unit_vectors - dequantised, axis=1)
    )
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantised @ dequantised.T)
        <= np.outer(1 + errors, 1 + errors) - 1
    ).all()


@pytest.mark.parametrize(
    "block_vectors", [1_024, 30, 7], ids=["whole", "tiled", "many squares a tile"]
)
def test_neighbour_counts_and_groups_match_brute_force(spark, block_vectors):
    vectors = generate_near_threshold_vectors(0, 450)
    labels = np.arange(450) % 2
    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(450, dtype=bool)
    )
    groups = reference_components(range(450), np.argwhere(adjacency).tolist())

    df = create_literal_df(
        spark, list(zip(range(450), vectors.tolist(), labels.tolist())), VECTORS_SCHEMA
    )
    result = find_embedding_duplicates(
        with_conflicting_columns(df), 0.98, "label", block_vectors
    )
    assert rows_of(result) == [
        (vec_id, adjacency[vec_id].sum(), group, vec_id == group)
        for vec_id, group in groups.items()
    ]


def test_replication_factor_is_constant_until_block_size_limit(spark):
    def count_blocks(num_vectors: int, dimensions: int) -> int:
        columns = [
            F.lit("one").alias("space"),
            F.array_repeat(F.lit(1.0), dimensions).alias("embedding"),
        ]
        return (
            compute_block_counts(spark.range(num_vectors).select(columns))
            .first()
            .blocks
        )

    assert count_blocks(1_000, 64) == 1
    # Six blocks is the minimum that yields two tiles for each of the session's eight partitions.
    assert count_blocks(8_000, 64) == count_blocks(120_000, 64) == 6
    assert 120_000 * 4_096 / count_blocks(120_000, 4_096) <= BLOCK_BYTES


def test_handles_null_and_duplicate_ids_and_extreme_doubles_without_labels(spark):
    rows = [
        (None, [1e300, 0.0]),
        (4, [1e-300, 0.0]),
        (4, [1e-300, 0.0]),
        (None, [0.0, 1.0]),
        (5, [-1.0, 0.0]),
    ]
    result = find_embedding_duplicates(
        create_literal_df(spark, rows, "vec_id bigint, embedding array<double>"), 1.0
    )
    assert rows_of(result) == [
        (None, 0, None, True),
        (None, 2, 4, False),
        *[(4, 2, 4, True)] * 2,
        (5, 0, 5, True),
    ]


@pytest.mark.parametrize("count", [120, 0])
def test_query_matches_reference_sql(spark, tmp_path, count):
    edge_cases = [
        (vector, 1) for vector in [*INVALID_EMBEDDINGS, [1.0, 0.0], [1.0, 0.0, 0.0]] * 2
    ] + [([1.0, 0.0], None)] * 2
    labelled_vectors = [
        *edge_cases,
        *((vector, 1) for vector in generate_near_threshold_vectors(1, 120).tolist()),
    ][:count]
    rows = [
        (vec_id, *labelled_vector)
        for vec_id, labelled_vector in enumerate(labelled_vectors)
    ]
    create_literal_df(spark, rows, VECTORS_SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = run_reference_sql("embedding_duplicate_groups", str(tmp_path))
    assert_same(queries.embedding_duplicate_groups(spark, str(tmp_path)), expected)
