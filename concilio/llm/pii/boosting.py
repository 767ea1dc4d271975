"""Histogram-based gradient-boosted trees for binary classification, grown level by level (Friedman 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from concilio.llm.calibration import sigmoid

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``n`` routes values above its threshold to ``2n + 1``, else ``2n``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 60,
        depth: int = 5,
        learning_rate: float = 0.4,
    ) -> BoostedTrees:
        """Fit the ensemble by minimising the logistic loss with Newton steps."""
        bin_edges = np.array([_compute_bin_edges(column) for column in examples.T])
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, examples.T)
            ]
        )
        shape = (n_trees, 1 << depth)
        trees = cls(np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape))
        margins = np.zeros(labels.size)
        rows = np.arange(labels.size)
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            node_indices = np.zeros(labels.size, np.int64)
            for n_nodes in (1 << level for level in range(depth)):
                features, bins = _find_best_splits(
                    binned, node_indices, n_nodes, gradients, hessians
                )
                trees.features[tree, n_nodes : 2 * n_nodes] = features
                trees.thresholds[tree, n_nodes : 2 * n_nodes] = bin_edges[
                    features, bins
                ]
                node_indices = 2 * node_indices + (
                    binned[features[node_indices], rows] > bins[node_indices]
                )
            grad_sum, hess_sum = (
                np.bincount(node_indices, values, 1 << depth)
                for values in (gradients, hessians)
            )
            trees.leaves[tree] = -learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
            margins += trees.leaves[tree, node_indices]
        return trees

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the predicted log-odds for each example."""
        margins = np.zeros(len(examples))
        rows = np.arange(len(examples))
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            nodes = np.ones(len(examples), np.int64)
            for _ in range(leaves.size.bit_length() - 1):
                nodes = 2 * nodes + (
                    examples[rows, features[nodes]] > thresholds[nodes]
                )
            margins += leaves[nodes - leaves.size]
        return margins


def _compute_bin_edges(column: np.ndarray) -> np.ndarray:
    """Return a feature's upper bin edges, at evenly spaced quantiles of its distinct values."""
    return np.append(
        np.quantile(
            np.unique(column), np.linspace(0, 1, _NUM_BINS - 1), method="lower"
        ),
        np.inf,
    )


def _find_best_splits(
    binned: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node in a level, return the best feature to split on and the last bin that goes to the left child."""
    histogram_indices = binned + node_indices * _NUM_BINS
    grad_sum, hess_sum = (
        np.stack(
            [
                np.bincount(indices, values, n_nodes * _NUM_BINS).reshape(
                    n_nodes, _NUM_BINS
                )
                for indices in histogram_indices
            ],
            1,
        ).cumsum(2)
        for values in (gradients, hessians)
    )
    gains = grad_sum**2 / (hess_sum + _L2_PENALTY) + (
        grad_sum[..., -1:] - grad_sum
    ) ** 2 / (hess_sum[..., -1:] - hess_sum + _L2_PENALTY)
    return np.divmod(gains.reshape(n_nodes, -1).argmax(1), _NUM_BINS)
