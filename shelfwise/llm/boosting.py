"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np

BINS = 256


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. Each tree samples a random ``feature_share`` of the features."""

    n_trees: int = 80
    depth: int = 4
    learning_rate: float = 0.2
    regularization: float = 1.0
    feature_share: float = 0.5
    seed: int = 42


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row; node ``n`` has the children ``2n`` and ``2n + 1``.

    The root is node 1. A row goes right if its ``feature`` exceeds the node's ``threshold``.
    """

    prior: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict positive-class probabilities, traversing all trees at once, level by level."""
        n_trees, n_leaves = self.leaf.shape
        trees = np.arange(n_trees)
        node = np.ones((len(rows), n_trees), np.int64)
        for _ in range(n_leaves.bit_length() - 1):
            values = np.take_along_axis(rows, self.feature[trees, node], axis=1)
            node = 2 * node + (values > self.threshold[trees, node])
        return _sigmoid(self.prior + self.leaf[trees, node - n_leaves].sum(axis=1))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, settings: BoostingSettings
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss. With no training rows, predictions are 0.5."""
    shape = (settings.n_trees if len(rows) else 0, 2**settings.depth)
    prior = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    model = BoostedTrees(
        prior, np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape)
    )
    if not len(rows):
        return model
    bins = np.column_stack([_bin_indices(values) for values in rows.T])
    margins = np.full(len(rows), prior)
    rng = np.random.default_rng(settings.seed)
    n_sampled = max(1, round(settings.feature_share * rows.shape[1]))
    row_indices = np.arange(len(rows))
    for tree in range(settings.n_trees):
        predicted = _sigmoid(margins)
        grad_hess = labels - predicted, predicted * (1 - predicted)
        sampled_features = rng.permutation(rows.shape[1])[:n_sampled]
        flat_bins = bins[:, sampled_features] + BINS * np.arange(n_sampled)
        node = np.zeros(len(rows), np.int64)
        for width in 2 ** np.arange(settings.depth):
            best, split_bin = _best_splits(
                flat_bins, node, width, grad_hess, settings.regularization
            )
            feature = sampled_features[best]
            goes_right = bins[row_indices, feature[node]] > split_bin[node]
            node, values = 2 * node + goes_right, rows[row_indices, feature[node]]
            model.feature[tree, width : 2 * width] = feature
            model.threshold[tree, width : 2 * width] = _split_thresholds(
                values, node, width
            )
        neg_grad, hess = (
            np.bincount(node, derivative, shape[1]) for derivative in grad_hess
        )
        model.leaf[tree] = (
            settings.learning_rate * neg_grad / (hess + settings.regularization)
        )
        margins += model.leaf[tree, node]
    return model


def _bin_indices(values: np.ndarray) -> np.ndarray:
    """Bin ``values``. Half the edges are quantiles; the rest are uniform, to separate outliers."""
    steps = np.linspace(0, 1, BINS // 2 - 1)
    edges = np.union1d(
        np.quantile(values, steps), values.min() + steps * np.ptp(values)
    )
    return np.searchsorted(edges, values).astype(np.uint8)


def _best_splits(
    flat_bins: np.ndarray,
    node: np.ndarray,
    width: int,
    grad_hess: tuple,
    regularization: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature and last left bin. If no split has gain, all bins go left."""
    n_features = flat_bins.shape[1]
    hist_indices = (flat_bins + (node * n_features * BINS)[:, None]).ravel()
    neg_grad, hess = (
        np.bincount(
            hist_indices, np.repeat(derivative, n_features), width * n_features * BINS
        )
        .reshape(width, n_features, BINS)
        .cumsum(axis=2)
        for derivative in grad_hess
    )
    left_score = neg_grad**2 / (hess + regularization)
    right_score = (neg_grad[..., -1:] - neg_grad) ** 2 / (
        hess[..., -1:] - hess + regularization
    )
    gain = (left_score + right_score - left_score[..., -1:]).reshape(width, -1)
    return np.divmod(
        np.where(gain.max(axis=1) > 1e-9, gain.argmax(axis=1), BINS - 1), BINS
    )


def _split_thresholds(values: np.ndarray, child: np.ndarray, width: int) -> np.ndarray:
    """Return the midpoint between each pair of children, or infinity if the right one is empty."""
    child_max = np.full(2 * width, values.min())
    child_min = np.full(2 * width, np.inf)
    np.maximum.at(child_max, child, values)
    np.minimum.at(child_min, child, values)
    return (child_max[::2] + child_min[1::2]) / 2


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
