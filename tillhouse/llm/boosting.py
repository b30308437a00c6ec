"""Gradient-boosted trees for binary classification with monotonic constraints, stored as flat node arrays."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tillhouse.llm.arrays import sigmoid


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters. `penalty` is the L2 weight on leaf values, and `bins` caps the histogram bins per feature."""

    trees: int = 60
    depth: int = 3
    learning_rate: float = 0.3
    penalty: float = 1.0
    min_leaf_rows: int = 2
    min_gain: float = 0.01
    bins: int = 128


@dataclass(frozen=True)
class TreeEnsemble:
    """Fitted trees. At each node a row goes `left` if its `feature` is at most the `threshold`, otherwise `right`.

    Both children of a leaf point to the leaf itself, so all rows can traverse all trees in `depth` vectorized steps.
    """

    roots: np.ndarray
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            left_mask = (
                np.take_along_axis(features, self.feature[nodes], axis=1)
                <= self.threshold[nodes]
            )
            nodes = np.where(left_mask, self.left[nodes], self.right[nodes])
        return sigmoid(self.value[nodes].sum(axis=1))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    constraints: Sequence[int],
    config: BoostingConfig,
) -> TreeEnsemble:
    """Fit trees by minimizing the weighted log loss with Newton steps. With no training rows, every probability is 0.5.

    The probability is non-decreasing in features with monotonic constraint 1, and non-increasing in those with -1.
    """
    builder = _TreeBuilder(features, np.array(constraints), config)
    roots = []
    for _ in range(config.trees):
        probs = sigmoid(builder.logits)
        roots.append(
            builder.add_tree(weights * (probs - labels), weights * probs * (1 - probs))
        )
    return TreeEnsemble(
        np.array(roots), config.depth, *map(np.array, zip(*builder.nodes))
    )


class _TreeBuilder:
    """Grows trees on binned features and keeps the training rows' `logits` up to date."""

    def __init__(
        self, features: np.ndarray, constraints: np.ndarray, config: BoostingConfig
    ):
        self.nodes: list[tuple[int, float, int, int, float]] = []
        self.logits = np.zeros(len(features))
        self._features = features
        self._trends = constraints
        self._settings = config
        self._bins = np.array(
            [_bin_values(column, config.bins) for column in features.T]
        )

    def add_tree(self, gradients: np.ndarray, hessians: np.ndarray) -> int:
        return self._grow(
            np.arange(len(gradients)),
            np.array([gradients, hessians]),
            0,
            -np.inf,
            np.inf,
        )

    def _grow(
        self,
        rows: np.ndarray,
        grad_hess: np.ndarray,
        depth: int,
        lower: float,
        upper: float,
    ) -> int:
        """Build the subtree for `rows` and return its root index. Leaf values are bounded by `lower` and `upper`."""
        node = len(self.nodes)
        leaf_value = (
            self._settings.learning_rate
            * self._best_value(*grad_hess.sum(axis=1), lower, upper)[0]
        )
        self.nodes.append((0, 0.0, node, node, leaf_value))
        if depth == self._settings.depth or not (
            split := self._best_split(rows, grad_hess, lower, upper)
        ):
            self.logits[rows] += leaf_value
            return node
        feature, split_bin, mid = split
        left_mask = self._bins[feature, rows] <= split_bin
        # Bounding both subtrees at the midpoint enforces the monotonic constraint across the whole tree.
        child_bounds = {
            0: [(lower, upper)] * 2,
            1: [(lower, mid), (mid, upper)],
            -1: [(mid, upper), (lower, mid)],
        }
        left, right = (
            self._grow(rows[mask], grad_hess[:, mask], depth + 1, *bounds)
            for mask, bounds in zip(
                (left_mask, ~left_mask), child_bounds[self._trends[feature]]
            )
        )
        values = self._features[rows, feature]
        self.nodes[node] = (
            feature,
            (values[left_mask].max() + values[~left_mask].min()) / 2,
            left,
            right,
            0.0,
        )
        return node

    def _best_value(
        self, gradient, hessian, lower: float, upper: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the optimal leaf value within the bounds and its loss reduction."""
        curvature = hessian + self._settings.penalty
        value = np.clip(-gradient / curvature, lower, upper)
        return value, -value * (gradient + value * curvature / 2)

    def _best_split(
        self, rows: np.ndarray, grad_hess: np.ndarray, lower: float, upper: float
    ) -> tuple | None:
        """Return the best split as (feature, last left bin, midpoint of child values), or None if none qualifies."""
        histograms = [
            [
                np.bincount(bins, weights, self._settings.bins)
                for bins in self._bins[:, rows]
            ]
            for weights in (*grad_hess, None)
        ]
        left_sums = np.cumsum(histograms, axis=2)
        right_sums = left_sums[:, :, -1:] - left_sums
        (left, left_gain), (right, right_gain) = (
            self._best_value(*sums[:2], lower, upper)
            for sums in (left_sums, right_sums)
        )
        gains = (
            left_gain
            + right_gain
            - self._best_value(*grad_hess.sum(axis=1), lower, upper)[1]
        )
        gains[
            np.minimum(left_sums[2], right_sums[2]) < self._settings.min_leaf_rows
        ] = 0
        gains[self._trends[:, None] * (right - left) < 0] = 0
        best = np.unravel_index(gains.argmax(), gains.shape)
        return (
            (*best, (left[best] + right[best]) / 2)
            if gains[best] > self._settings.min_gain
            else None
        )


def _bin_values(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Assign each value to a bin based on its rank among the distinct values."""
    distinct, ranks = np.unique(values, return_inverse=True)
    return ranks * max_bins // max(len(distinct), max_bins)
