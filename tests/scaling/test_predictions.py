"""Test blocked matrix factorisation predictions against a reference alternating least squares (ALS) fit."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from filmlake.learning import tastes
from filmlake.operators.relational import create_literal_df
from filmlake.workspace import staged
from tests.scaling.traffic import track_shuffle_metrics
from tests.support import rows_of


def refit(rating_matrix: np.ndarray, fixed_factors: np.ndarray) -> np.ndarray:
    """Solve for each row's bias and factors from its ratings above 0, holding the column biases and factors fixed."""
    solutions = []
    global_mean = rating_matrix[rating_matrix > 0].mean()
    for row in rating_matrix:
        features = np.column_stack([np.ones(len(fixed_factors)), fixed_factors[:, 1:]])[
            row > 0
        ]
        gram = features.T @ features + 5 * np.eye(fixed_factors.shape[1])
        solutions.append(
            np.linalg.solve(
                gram, features.T @ (row - global_mean - fixed_factors[:, 0])[row > 0]
            )
        )
    return np.array(solutions)


@pytest.mark.parametrize("has_hub", [False, True])
def test_predictions_match_reference_als_with_bounded_shuffle(
    spark, monkeypatch, has_hub
):
    rng = np.random.default_rng(0)
    rating_matrix = rng.integers(0, 6, (200, 2_000 if has_hub else 50)).astype(float)
    if has_hub:
        rating_matrix[1:, 50:], rating_matrix[0] = 0, np.maximum(rating_matrix[0], 1)
        monkeypatch.setattr("filmlake.learning.rating_blocks.MIN_HUB_EDGES", 100)
        monkeypatch.setattr("filmlake.learning.rating_blocks.RATINGS_PER_BLOCK", 1_500)
        monkeypatch.setattr(
            "filmlake.learning.rating_blocks.SOLVING_GROUPS_PER_BLOCK", 2
        )
    rows = [
        (user, film, float(rating_matrix[user, film]))
        for user, film in np.argwhere(rating_matrix).tolist()
    ]
    ratings = staged(
        create_literal_df(spark, rows, "userid bigint, movieid bigint, rating double")
    )

    initial_factors = [F.hash("id", F.lit(f"factor_{i}")) / 2**32 for i in range(6)]
    user_factors = np.array(
        spark.range(len(rating_matrix)).select(F.lit(0.0), *initial_factors).collect()
    )
    for _ in range(4):
        film_factors = refit(rating_matrix.T, user_factors)
        user_factors = refit(rating_matrix, film_factors)
    expected = (
        rating_matrix[rating_matrix > 0].mean()
        + user_factors[:, :1]
        + film_factors[:, 0]
        + user_factors[:, 1:] @ film_factors[:, 1:].T
    )

    shuffle_metrics = track_shuffle_metrics(monkeypatch, tastes, "checkpointed")
    predicted = [
        row[-1]
        for row in rows_of(tastes.fit_matrix_factorisation(ratings).predict(ratings))
    ]
    assert predicted == pytest.approx(
        expected[rating_matrix > 0].clip(0.5, 5), abs=1e-9
    )
    assert 0 < shuffle_metrics["rows"] < 6 * len(rows)
