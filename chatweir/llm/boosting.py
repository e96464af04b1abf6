"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

from chatweir.llm.labelled import prior_log_odds, sigmoid


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees of equal depth, with one row per tree in each array.

    Node ``n`` routes an example to ``2n + 2`` if its value of ``features[n]`` exceeds ``thresholds[n]``,
    and to ``2n + 1`` otherwise. A node that does not split has an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def predict(self, examples: np.ndarray) -> np.ndarray:
        """Return the positive-class probability. Traversal is vectorized over examples and trees, level by level."""
        tree_idx = np.arange(len(self.leaves))
        num_internal_nodes = self.features.shape[1]
        nodes = np.zeros((len(examples), len(tree_idx)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(
                examples, self.features[tree_idx, nodes], axis=1
            )
            nodes = 2 * nodes + 1 + (values > self.thresholds[tree_idx, nodes])
        return sigmoid(
            self.base + self.leaves[tree_idx, nodes - num_internal_nodes].sum(axis=1)
        )


@dataclass(frozen=True)
class Boosting:
    """Newton boosting with logistic loss. Candidate splits come from ``bins`` quantiles of each feature."""

    trees: int = 80
    depth: int = 4
    bins: int = 128
    learning_rate: float = 0.2
    l2: float = 1.0
    min_gain: float = 0.5

    def fit(self, examples: np.ndarray, labels: np.ndarray) -> Forest:
        """Fit on the feature matrix ``examples``. With empty or single-class input, the trees have no splits."""
        edges = self._edges(examples)
        binned = np.stack(
            [
                np.searchsorted(feature_edges, values)
                for feature_edges, values in zip(edges, examples.T)
            ]
        )
        base_margin = prior_log_odds(labels)
        margins = np.full(len(labels), base_margin)
        fitted_trees = []
        for _ in range(self.trees):
            probs = sigmoid(margins)
            features, split_bins, leaves, leaf_idx = self._grow(
                binned, probs - labels, probs * (1 - probs)
            )
            margins += leaves[leaf_idx]
            fitted_trees.append((features, edges[features, split_bins], leaves))
        return Forest(base_margin, *map(np.stack, zip(*fitted_trees)))

    def _edges(self, examples: np.ndarray) -> np.ndarray:
        """Compute each feature's upper bin edges as midpoints between adjacent distinct values."""
        edges = np.full((examples.shape[1], self.bins), np.inf)
        for feature, values in enumerate(examples.T.astype(float)):
            distinct = np.unique(values)
            if len(distinct) > 1:
                quantiles = np.quantile(
                    values, np.arange(1, self.bins) / self.bins, method="lower"
                )
                lower_idx = np.unique(
                    np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
                )
                edges[feature, : len(lower_idx)] = (
                    distinct[lower_idx] + distinct[lower_idx + 1]
                ) / 2
        return edges

    def _grow(
        self, binned: np.ndarray, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Grow one tree level by level.

        Return its split features, split bins (the last bin routed left), leaf values and each example's leaf index.
        """
        nodes, features, split_bins = np.zeros(len(gradients), np.intp), [], []
        for level in range(self.depth):
            gains = np.hstack(
                [
                    self._gains(nodes * self.bins + bins, 2**level, gradients, hessians)
                    for bins in binned
                ]
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), self.bins)
            split_bin[gains.max(axis=1) < self.min_gain] = self.bins - 1
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
            features.append(feature)
            split_bins.append(split_bin)
        grad_sum, hess_sum = (
            np.bincount(nodes, values, 2**self.depth)
            for values in (gradients, hessians)
        )
        return (
            np.hstack(features),
            np.hstack(split_bins),
            -self.learning_rate * grad_sum / (hess_sum + self.l2),
            nodes,
        )

    def _gains(
        self,
        histogram_idx: np.ndarray,
        num_nodes: int,
        gradients: np.ndarray,
        hessians: np.ndarray,
    ) -> np.ndarray:
        """Compute each node's gain from splitting after each bin of one feature, using gradient and Hessian histograms."""
        cum_grad, cum_hess = (
            np.bincount(histogram_idx, values, num_nodes * self.bins)
            .reshape(num_nodes, self.bins)
            .cumsum(axis=1)
            for values in (gradients, hessians)
        )
        left_score = cum_grad**2 / (cum_hess + self.l2)
        right_score = (cum_grad[:, -1:] - cum_grad) ** 2 / (
            cum_hess[:, -1:] - cum_hess + self.l2
        )
        return left_score + right_score - left_score[:, -1:]
