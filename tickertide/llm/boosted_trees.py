"""Gradient-boosted decision trees on binned features, for a sample that fits in memory."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tickertide.llm.training import log_odds, quantile_edges, sigmoid, to_bins

NUM_TREES = 40
TREE_DEPTH = 5
NUM_BINS = 32
LEARNING_RATE = 0.3

_L2_REGULARIZATION = 2.0


@dataclass(frozen=True)
class _Tree:
    """A complete binary tree, stored per level as each node's split feature and last left bin."""

    levels: list[tuple[np.ndarray, np.ndarray]]
    values: np.ndarray

    @staticmethod
    def descend(bins: np.ndarray, nodes: np.ndarray, level: tuple) -> np.ndarray:
        features, thresholds = level
        flat_indices = (features * len(nodes)).take(nodes) + np.arange(len(nodes))
        return 2 * nodes + (bins.ravel().take(flat_indices) > thresholds.take(nodes))

    @classmethod
    def grow(
        cls,
        bins: np.ndarray,
        feature_ids: np.ndarray,
        gradient: np.ndarray,
        hessian: np.ndarray,
    ) -> _Tree:
        nodes, levels = np.zeros(len(gradient), np.intp), []
        for num_nodes in 2 ** np.arange(TREE_DEPTH):
            hist_indices = nodes * NUM_BINS + bins[feature_ids]
            histograms = [
                [np.bincount(row, values, num_nodes * NUM_BINS) for row in hist_indices]
                for values in (gradient, hessian)
            ]
            left_grad, left_hess = np.reshape(
                histograms, (2, -1, num_nodes, NUM_BINS)
            ).cumsum(axis=-1)
            right_grad = left_grad[..., -1:] - left_grad
            right_hess = left_hess[..., -1:] - left_hess
            gains = left_grad**2 / (
                left_hess + _L2_REGULARIZATION
            ) + right_grad**2 / (right_hess + _L2_REGULARIZATION)
            features, thresholds = np.divmod(
                gains.transpose(1, 0, 2).reshape(num_nodes, -1).argmax(1), NUM_BINS
            )
            levels.append((feature_ids[features], thresholds))
            nodes = cls.descend(bins, nodes, levels[-1])
        leaf_grad, leaf_hess = (
            np.bincount(nodes, values, 2**TREE_DEPTH) for values in (gradient, hessian)
        )
        return cls(levels, LEARNING_RATE * leaf_grad / (leaf_hess + _L2_REGULARIZATION))

    def predict(self, bins: np.ndarray) -> np.ndarray:
        nodes = np.zeros(bins.shape[1], np.intp)
        for level in self.levels:
            nodes = self.descend(bins, nodes, level)
        return self.values.take(nodes)


@dataclass(frozen=True)
class BoostedTrees:
    """A binary classifier whose log-odds are an intercept plus one leaf value from each tree."""

    intercept: float
    edges: list[np.ndarray]
    trees: list[_Tree]

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, num_trees: int = NUM_TREES
    ) -> BoostedTrees:
        """Fit 0/1 labels by Newton boosting. Each tree uses a seeded random half of the features."""
        model = cls(log_odds(labels), quantile_edges(features, NUM_BINS), [])
        bins = to_bins(features, model.edges)
        logits = np.full(len(labels), model.intercept)
        rng = np.random.default_rng(0)
        for _ in range(num_trees):
            probs = sigmoid(logits)
            feature_ids = rng.permutation(len(bins))[len(bins) // 2 :]
            model.trees.append(
                _Tree.grow(bins, feature_ids, labels - probs, probs * (1 - probs))
            )
            logits += model.trees[-1].predict(bins)
        return model

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each row."""
        bins = to_bins(features, self.edges)
        return self.intercept + sum(tree.predict(bins) for tree in self.trees)
