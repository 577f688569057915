"""Gradient-boosted trees that are fitted on a small sample and applied as a Spark expression.

The trees are oblivious: all nodes of a level share one split, so the split outcomes form the bits of the leaf index.
"""

import json
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmlake.llm.calibration import logistic

SPLITS_PER_FEATURE = 31
LEAF_L2_PENALTY = 1.0
TREES_SCHEMA = "array<struct<tests: array<struct<feature: int, cut: double>>, leaves: array<double>>>"


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble. Each tree has ``feature > cut`` splits in ``tests``, root first, and values in ``leaves``."""

    trees: list[dict]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of features."""
        return sum(
            np.array(tree["leaves"])[_compute_leaf_indices(features, tree["tests"])]
            for tree in self.trees
        )

    def margin(self, features: Column) -> Column:
        """Build a Spark expression that computes the log-odds from an array column of features."""

        def apply_split(leaf_index: Column, split: Column) -> Column:
            return 2 * leaf_index + (
                F.get(features, split["feature"]) > split["cut"]
            ).cast("int")

        def add_leaf_value(acc: Column, tree: Column) -> Column:
            return acc + F.get(
                tree["leaves"], F.aggregate(tree["tests"], F.lit(0), apply_split)
            )

        return F.aggregate(
            F.from_json(F.lit(json.dumps(self.trees)), TREES_SCHEMA),
            F.lit(0.0),
            add_leaf_value,
        )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int = 50,
    depth: int = 4,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the logistic loss, choosing splits from per-feature quantile histograms."""
    quantiles = np.linspace(0, 1, SPLITS_PER_FEATURE)
    thresholds = np.stack(
        [
            np.quantile(np.unique(column), quantiles, method="lower")
            for column in features.T
        ]
    )
    bins = np.stack(
        [
            np.searchsorted(bin_edges, column)
            for bin_edges, column in zip(thresholds, features.T)
        ]
    )
    global_bins = bins + (SPLITS_PER_FEATURE + 1) * np.arange(len(thresholds))[:, None]

    fitted_trees, margins = [], np.zeros(len(labels))
    for _ in range(trees):
        predicted = logistic(margins)
        residuals, hessians = labels - predicted, predicted * (1 - predicted)
        splits, leaf_ids = [], np.zeros(len(labels), int)
        for level in range(depth):
            gains = _compute_split_gains(
                global_bins, leaf_ids, 2**level, residuals, hessians
            )
            feature, bin_index = np.unravel_index(gains.argmax(), gains.shape)
            splits.append(
                {"feature": int(feature), "cut": float(thresholds[feature, bin_index])}
            )
            leaf_ids = _compute_leaf_indices(features, splits)
        residual_sums, hessian_sums = (
            np.bincount(leaf_ids, values, 2**depth) for values in (residuals, hessians)
        )
        values = np.round(
            learning_rate * residual_sums / (hessian_sums + LEAF_L2_PENALTY), 4
        )
        fitted_trees.append({"tests": splits, "leaves": values.tolist()})
        margins += values[leaf_ids]
    return BoostedTrees(fitted_trees)


def _compute_split_gains(
    global_bins: np.ndarray,
    leaf_ids: np.ndarray,
    num_leaves: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Return the split gain for each feature and threshold, summed over all leaves of the current level."""
    shape = (len(global_bins), SPLITS_PER_FEATURE + 1, num_leaves)
    histogram_indices = (global_bins * num_leaves + leaf_ids).reshape(-1)
    cum_residual, cum_hessian = (
        np.bincount(
            histogram_indices, np.tile(values, len(global_bins)), np.prod(shape)
        )
        .reshape(shape)
        .cumsum(axis=1)
        for values in (residuals, hessians)
    )
    left_gain = cum_residual**2 / (cum_hessian + LEAF_L2_PENALTY)
    right_gain = (cum_residual[:, -1:] - cum_residual) ** 2 / (
        cum_hessian[:, -1:] - cum_hessian + LEAF_L2_PENALTY
    )
    return (left_gain + right_gain).sum(axis=2)[:, :-1]


def _compute_leaf_indices(features: np.ndarray, splits: list[dict]) -> np.ndarray:
    leaf_ids = np.zeros(len(features), int)
    for split in splits:
        leaf_ids = 2 * leaf_ids + (features[:, split["feature"]] > split["cut"])
    return leaf_ids
