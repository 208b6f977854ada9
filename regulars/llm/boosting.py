"""Gradient-boosted trees with monotonic constraints, stored as flat node arrays.

MLlib's trees do not support these constraints. Here the child values of a split on a constrained feature must
satisfy the constraint, and their midpoint bounds all descendant leaves, so the whole tree is monotonic.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble stored as flat node arrays.

    A row goes to `left[node]`, or to `left[node] + 1` if its feature value exceeds the threshold. A leaf is its
    own left child and has an infinite threshold, so rows that reach it early stay there.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int
    prior: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities with a level-by-level traversal, vectorized over rows and trees."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = self.left[nodes] + (feature_values > self.threshold[nodes])
        return sigmoid(self.prior + self.value[nodes].sum(axis=1))


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient boosting with logistic loss."""

    n_trees: int = 60
    max_depth: int = 4
    learning_rate: float = 0.2
    n_bins: int = 64
    min_leaf_rows: int = 3
    ridge: float = 1.0

    def fit(
        self, features: np.ndarray, labels: np.ndarray, constraints: Sequence[int]
    ) -> FlatTrees:
        """Fit the ensemble with per-feature monotonic `constraints`: +1 increasing, -1 decreasing, 0 unconstrained."""
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        builder = _TreeBuilder(self, features, np.array(constraints))
        log_odds = np.full(len(labels), prior)
        for _ in range(self.n_trees):
            probs = sigmoid(log_odds)
            log_odds += builder.add_tree(labels - probs, probs * (1 - probs))
        return FlatTrees(
            *map(np.array, zip(*builder.nodes)),
            np.array(builder.roots),
            self.max_depth,
            prior
        )


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Select bin edges from the midpoints of adjacent distinct values, at even quantiles and in the widest gaps."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    n_gaps = n_bins // 8
    quantiles = np.linspace(0, 1, n_bins - n_gaps, endpoint=False)[1:]
    quantile_indices = np.minimum(
        np.searchsorted(midpoints, np.quantile(values, quantiles)), len(midpoints) - 1
    )
    return midpoints[
        np.union1d(quantile_indices, np.argsort(-np.diff(distinct))[:n_gaps])
    ]


class _TreeBuilder:
    """Builds trees on binned features and appends their nodes as `(feature, threshold, left, value)`."""

    def __init__(
        self, params: BoostingParams, features: np.ndarray, constraints: np.ndarray
    ):
        self.nodes, self.roots = [], []
        self._settings = params
        self._directions = constraints
        self._cuts = [
            _compute_bin_edges(column, params.n_bins) for column in features.T
        ]
        self._bins = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self._cuts, features.T)
            ]
        )

    def add_tree(self, residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        """Fit one tree using Newton steps and return the log-odds update for each row."""
        updates = np.zeros(len(residuals))
        self.roots.append(len(self.nodes))
        self.nodes.append(None)
        stack = [(self.roots[-1], np.arange(len(residuals)), 0, (-np.inf, np.inf))]
        while stack:
            node, rows, depth, bounds = stack.pop()
            node_stats = residuals[rows], hessians[rows]
            split = (
                self._best_split(rows, *node_stats, bounds)
                if depth < self._settings.max_depth
                else None
            )
            if split is None:
                value = (
                    self._settings.learning_rate
                    * self._leaf(node_stats[0].sum(), node_stats[1].sum(), bounds)[0]
                )
                self.nodes[node], updates[rows] = (0, np.inf, node, value), value
                continue
            feature, split_bin, midpoint = split
            left = len(self.nodes)
            left_mask = self._bins[feature, rows] <= split_bin
            self.nodes[node] = (feature, self._cuts[feature][split_bin], left, 0.0)
            self.nodes += [None, None]
            direction = self._directions[feature]
            child_bounds = (
                [(bounds[0], midpoint), (midpoint, bounds[1])][::direction]
                if direction
                else [bounds, bounds]
            )
            stack += [
                (left, rows[left_mask], depth + 1, child_bounds[0]),
                (left + 1, rows[~left_mask], depth + 1, child_bounds[1]),
            ]
        return updates

    def _leaf(
        self,
        residual_sum: np.ndarray,
        hessian_sum: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple:
        """Return the optimal leaf value within `bounds` and its gain (loss reduction)."""
        regularized_hessian = hessian_sum + self._settings.ridge
        value = np.clip(residual_sum / regularized_hessian, *bounds)
        return value, value * (residual_sum - 0.5 * regularized_hessian * value)

    def _best_split(
        self,
        rows: np.ndarray,
        residuals: np.ndarray,
        hessians: np.ndarray,
        bounds: tuple[float, float],
    ) -> tuple[int, int, float] | None:
        """Return the feature, bin and child value midpoint of the best valid split, or None if its gain is too low."""
        bins = self._bins[:, rows]
        n_bins = self._settings.n_bins
        histograms = [
            [np.bincount(feature_bins, weights, n_bins) for feature_bins in bins]
            for weights in (residuals, hessians, None)
        ]
        left_stats = np.cumsum(histograms, axis=2)
        right_stats = left_stats[:, :, -1:] - left_stats
        (left_value, left_gain), (right_value, right_gain) = (
            self._leaf(stats[0], stats[1], bounds)
            for stats in (left_stats, right_stats)
        )
        has_min_rows = (
            np.minimum(left_stats[2], right_stats[2]) >= self._settings.min_leaf_rows
        )
        is_valid = has_min_rows & (
            self._directions[:, None] * (right_value - left_value) >= 0
        )
        gains = np.where(is_valid, left_gain + right_gain - left_gain[:, -1:], 0)
        feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (
                feature,
                split_bin,
                (left_value[feature, split_bin] + right_value[feature, split_bin]) / 2,
            )
            if gains[feature, split_bin] > 1e-6
            else None
        )
