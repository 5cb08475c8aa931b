"""Histogram-based gradient-boosted trees for binary classification, stored and evaluated as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``feature_share`` is the fraction of features randomly sampled per tree."""

    n_trees: int = 80
    depth: int = 3
    n_bins: int = 128
    learning_rate: float = 0.1
    l2_penalty: float = 1.0
    min_gain: float = 1.0
    min_leaf_share: float = 0.005
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node ``i`` has children ``2i + 1`` and ``2i + 2``.

    A sample goes right if its ``feature`` value exceeds the ``threshold``, which is infinite for nodes that
    do not split. This allows branchless traversal, vectorised over all samples and trees.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray
    prior_log_odds: float

    @classmethod
    def fit(
        cls,
        samples: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> "Forest":
        """Fit the ensemble by minimising log loss with Newton steps on gradient histograms."""
        bin_edges = np.array(
            [_compute_bin_edges(column, params.n_bins) for column in samples.T]
        )
        binned = np.array(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(bin_edges, samples.T)
            ]
        )
        prior = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        log_odds = np.full(len(labels), prior)
        rng = np.random.default_rng(params.seed)
        trees = []
        for _ in range(params.n_trees):
            feature_subset = rng.permutation(len(bin_edges))[
                : max(round(params.feature_share * len(bin_edges)), 1)
            ]
            probs = _sigmoid(log_odds)
            feature, last_left_bin, leaf_values, leaf_indices = _grow_tree(
                binned[feature_subset], labels - probs, probs * (1 - probs), params
            )
            log_odds += leaf_values[leaf_indices]
            trees.append(
                (
                    feature_subset[feature],
                    bin_edges[feature_subset[feature], last_left_bin],
                    leaf_values,
                )
            )
        return cls(*map(np.array, zip(*trees)), prior)

    def probability(self, samples: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of ``samples``."""
        n_trees, n_internal_nodes = self.feature.shape
        tree_indices = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                samples, self.feature[tree_indices, node], axis=1
            )
            node = 2 * node + 1 + (feature_values > self.threshold[tree_indices, node])
        return _sigmoid(
            self.prior_log_odds
            + self.leaf_value[tree_indices, node - n_internal_nodes].sum(axis=1)
        )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the upper bin edges, placing half at quantiles and half in the widest gaps between values."""
    values = np.unique(column).astype(np.float64)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(midpoints) >= n_bins:
        quantile_indices = np.linspace(0, len(midpoints) - 1, n_bins // 2).astype(int)
        widest_gap_indices = np.argsort(-np.diff(values), kind="stable")[
            : (n_bins - 1) // 2
        ]
        midpoints = midpoints[np.union1d(quantile_indices, widest_gap_indices)]
    return np.concatenate([midpoints, np.full(n_bins - len(midpoints), np.inf)])


def _grow_tree(
    binned: np.ndarray,
    residual: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
):
    """Grow one tree level-wise and return its split features, split bins, leaf values and each sample's leaf."""
    n_bins, n_samples = params.n_bins, binned.shape[1]
    min_samples_leaf = max(params.min_leaf_share * n_samples, 1)

    def score_node(sums: np.ndarray) -> np.ndarray:
        return sums[0] ** 2 / (sums[1] + params.l2_penalty)

    node = np.zeros(n_samples, np.intp)
    split_features, split_bins = [], []
    for level in range(params.depth):
        bin_ids = node * n_bins + binned
        histograms = [
            [np.bincount(row, weights, n_bins << level) for row in bin_ids]
            for weights in (residual, hessian, None)
        ]
        left = (
            np.reshape(histograms, (3, len(binned), 1 << level, n_bins))
            .swapaxes(1, 2)
            .cumsum(axis=-1)
        )
        parent = left[..., -1:]
        gain = score_node(left) + score_node(parent - left) - score_node(parent)
        gain = np.where(
            np.minimum(left[2], parent[2] - left[2]) >= min_samples_leaf, gain, 0
        ).reshape(1 << level, -1)
        best_split = np.where(
            gain.max(axis=1) > params.min_gain, gain.argmax(axis=1), n_bins - 1
        )
        feature, last_left_bin = np.divmod(best_split, n_bins)
        node = 2 * node + (
            binned[feature[node], np.arange(n_samples)] > last_left_bin[node]
        )
        split_features.append(feature)
        split_bins.append(last_left_bin)

    n_leaves = 1 << params.depth
    newton_steps = np.bincount(node, residual, n_leaves) / (
        np.bincount(node, hessian, n_leaves) + params.l2_penalty
    )
    return (
        np.concatenate(split_features),
        np.concatenate(split_bins),
        params.learning_rate * newton_steps,
        node,
    )
