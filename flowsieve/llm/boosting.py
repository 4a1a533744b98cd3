"""Gradient-boosted oblivious trees for binary classification.

All nodes on a level share the same split, so a row's leaf index is formed from one comparison bit per level and
scoring is vectorized. Based on Friedman, "Greedy Function Approximation" (2001), with Newton steps.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Features are binned at ``bins`` quantiles; each level samples ``feature_share`` of them."""

    trees: int = 50
    depth: int = 6
    bins: int = 24
    feature_share: float = 0.4
    learning_rate: float = 0.35
    l2: float = 2.0
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble, stored as each tree's per-level split features and thresholds and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample. ``columns`` has shape (n_features, n_samples)."""
        margins = np.zeros(columns.shape[1])
        for features, thresholds, leaf_values in zip(
            self.features, self.thresholds, self.leaves, strict=True
        ):
            leaf_ids = np.zeros(columns.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds, strict=True):
                leaf_ids += leaf_ids + (columns[feature] > threshold)
            margins += leaf_values.take(leaf_ids)
        return margins


def fit_boosted_trees(
    columns: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by minimizing logistic loss. ``columns`` has shape (n_features, n_samples), with at least one sample."""
    quantiles = np.linspace(0, 1, settings.bins, endpoint=False)
    bin_edges = [
        np.unique(np.quantile(column, quantiles, method="lower")) for column in columns
    ]
    binned = [
        np.searchsorted(edges, column)
        for edges, column in zip(bin_edges, columns, strict=True)
    ]
    rng = np.random.default_rng(settings.seed)
    max_features = max(1, round(settings.feature_share * len(columns)))
    shape = settings.trees, settings.depth
    model = BoostedTrees(
        np.zeros(shape, int),
        np.zeros(shape, columns.dtype),
        np.zeros((shape[0], 1 << shape[1])),
    )

    margins = np.zeros(len(labels))
    for tree in range(settings.trees):
        probs = 0.5 + 0.5 * np.tanh(margins / 2)
        derivatives, leaf_ids = (labels - probs, probs * (1 - probs)), np.zeros(
            len(labels), np.intp
        )
        for level in range(settings.depth):
            leaf_offsets = leaf_ids * (settings.bins + 1)
            _, split_bin, feature = max(
                (
                    *_find_best_split(
                        leaf_offsets + binned[feature],
                        derivatives,
                        1 << level,
                        len(bin_edges[feature]),
                        settings,
                    ),
                    feature,
                )
                for feature in rng.choice(len(columns), max_features, replace=False)
            )
            model.features[tree, level], model.thresholds[tree, level] = (
                feature,
                bin_edges[feature][split_bin],
            )
            leaf_ids += leaf_ids + (binned[feature] > split_bin)
        gradient, hessian = (
            np.bincount(leaf_ids, values, 1 << settings.depth) for values in derivatives
        )
        model.leaves[tree] = settings.learning_rate * gradient / (hessian + settings.l2)
        margins += model.leaves[tree][leaf_ids]
    return model


def _find_best_split(
    hist_indices: np.ndarray,
    derivatives: tuple[np.ndarray, np.ndarray],
    num_leaves: int,
    num_splits: int,
    settings: BoostingSettings,
) -> tuple[float, int]:
    """Return the gain and bin index of a feature's best split across all leaves, using a leaf-by-bin histogram."""
    gradient, hessian = (
        np.bincount(hist_indices, values, num_leaves * (settings.bins + 1))
        .reshape(num_leaves, -1)
        .cumsum(axis=1)
        for values in derivatives
    )
    left_gain = gradient**2 / (hessian + settings.l2)
    right_gain = (gradient[:, -1:] - gradient) ** 2 / (
        hessian[:, -1:] - hessian + settings.l2
    )
    gains = (left_gain + right_gain).sum(axis=0)[:num_splits]
    return float(gains.max()), int(gains.argmax())
