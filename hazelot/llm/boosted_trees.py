"""Histogram-based gradient boosting for binary classification, with trees stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for ensemble size, tree depth, binning and regularization."""

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.25
    l2: float = 1.0
    min_child_weight: float = 0.1


@dataclass(frozen=True, eq=False)
class BoostedTrees:
    """An ensemble of complete binary trees, stored one per array row with nodes in level order.

    Node i has children 2i + 1 and 2i + 2. Nodes without a split have an infinite threshold.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of class 1 for each sample. Traversal is vectorized over samples and trees."""
        n_trees, n_internal = self.features.shape
        root_offsets = np.arange(n_trees) * n_internal
        nodes = np.zeros((len(samples), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(
                samples, self.features.take(root_offsets + nodes), axis=1
            )
            nodes = (
                2 * nodes + 1 + (values > self.thresholds.take(root_offsets + nodes))
            )
        return _sigmoid(
            self.base + self.leaves[np.arange(n_trees), nodes - n_internal].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> BoostedTrees:
    """Fit trees to 0/1 ``labels`` using Newton steps on the logistic loss. With no samples, the model predicts 0.5."""
    bin_edges = np.array(
        [_compute_bin_edges(column, params.bins) for column in samples.T]
    )
    bin_indices = np.column_stack(
        [
            np.searchsorted(edges, column)
            for edges, column in zip(bin_edges, samples.T, strict=True)
        ]
    )
    base_margin = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))

    n_internal = 2**params.depth - 1
    features = np.zeros((params.trees, n_internal), np.intp)
    thresholds = np.zeros((params.trees, n_internal))
    leaves = np.zeros((params.trees, n_internal + 1))
    margins = np.full(len(samples), base_margin)
    sample_indices = np.arange(len(samples))
    for tree in range(params.trees):
        probabilities = _sigmoid(margins)
        residuals = labels - probabilities
        hessians = probabilities * (1 - probabilities)
        nodes = np.zeros(len(samples), np.intp)
        for n_nodes in (2**level for level in range(params.depth)):
            split_features, split_bins = _find_best_splits(
                bin_indices, nodes, n_nodes, residuals, hessians, params
            )
            features[tree, n_nodes - 1 : 2 * n_nodes - 1] = split_features
            thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = bin_edges[
                split_features, split_bins
            ]
            nodes = 2 * nodes + (
                bin_indices[sample_indices, split_features[nodes]] > split_bins[nodes]
            )
        newton_steps = np.bincount(nodes, residuals, n_internal + 1) / (
            np.bincount(nodes, hessians, n_internal + 1) + params.l2
        )
        leaves[tree] = params.learning_rate * newton_steps
        margins += leaves[tree, nodes]
    return BoostedTrees(base_margin, features, thresholds, leaves)


def _compute_bin_edges(column: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute upper bin edges as midpoints between quantiles. The last edge and any unused edges are infinite."""
    quantiles = (
        np.unique(np.quantile(column, np.linspace(0, 1, n_bins), method="nearest"))
        if len(column)
        else column
    )
    midpoints = (quantiles[:-1] + quantiles[1:]) / 2
    return np.pad(midpoints, (0, n_bins - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    bin_indices: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's highest bin for each node in a tree level."""
    shape = (n_nodes, bin_indices.shape[1], params.bins)
    histogram_indices = (
        (nodes[:, None] * shape[1] + np.arange(shape[1])) * params.bins + bin_indices
    ).ravel()

    def compute_split_sums(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left_sums = (
            np.bincount(histogram_indices, np.repeat(values, shape[1]), np.prod(shape))
            .reshape(shape)
            .cumsum(axis=2)
        )
        return left_sums, left_sums[:, :, -1:] - left_sums

    (left_residual, right_residual), (left_hessian, right_hessian) = compute_split_sums(
        residuals
    ), compute_split_sums(hessians)
    scores = left_residual**2 / (left_hessian + params.l2) + right_residual**2 / (
        right_hessian + params.l2
    )
    is_valid_split = np.minimum(left_hessian, right_hessian) >= params.min_child_weight
    gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(n_nodes, -1)
    split_features, split_bins = np.divmod(gains.argmax(axis=1), params.bins)
    return split_features, np.where(
        gains.max(axis=1) > 1e-9, split_bins, params.bins - 1
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
