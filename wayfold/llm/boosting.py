"""Gradient-boosted trees for binary classification, and isotonic calibration of their margins."""

from typing import NamedTuple

import numpy as np

from wayfold.llm.arrays import sigmoid

_BINS = 32
_RIDGE = 1.0
_MIN_SPLIT_GAIN = 3.0


class BoostedTrees(NamedTuple):
    """Complete binary trees in heap order, one per row. Values above a node's threshold go to the right child."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Predict the log-odds of each sample."""
        n_trees, n_splits = self.feature.shape
        tree = np.arange(n_trees)
        node = np.zeros((len(samples), n_trees), np.int64)
        for _ in range(n_splits.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return self.leaf[tree, node - n_splits].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray | float = 1.0,
    n_trees: int = 50,
    depth: int = 3,
    learning_rate: float = 0.2,
) -> BoostedTrees:
    """Fit trees by Newton boosting on the weighted logistic loss, using histogram-based splits.

    Splits must meet a minimum gain and a monotonic constraint: higher feature values get the higher margin.
    This limits overfitting when there are few labels.
    """
    edges = np.array([_bin_edges(column) for column in samples.T])
    bins = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ],
        axis=1,
    )
    base_margin = np.log(
        (np.sum(weights * labels) + 0.5) / (np.sum(weights * (1 - labels)) + 0.5)
    )
    margins = np.full(len(labels), base_margin)
    trees = []
    for _ in range(n_trees):
        probability = sigmoid(margins)
        residual = weights * (labels - probability)
        hessian = weights * probability * (1 - probability)
        node = np.zeros(len(labels), np.int64)
        features = []
        thresholds = []
        for level in range(depth):
            feature, split_bin = _best_splits(bins, node, 2**level, residual, hessian)
            features.extend(feature)
            thresholds.extend(edges[feature, split_bin])
            node = 2 * node + (
                bins[np.arange(len(node)), feature[node]] > split_bin[node]
            )
        leaf = (
            learning_rate
            * np.bincount(node, residual, 2**depth)
            / (np.bincount(node, hessian, 2**depth) + _RIDGE)
        )
        margins += leaf[node]
        trees.append((features, thresholds, leaf + base_margin / n_trees))
    return BoostedTrees(*map(np.array, zip(*trees)))


def average_models(models: list[BoostedTrees]) -> BoostedTrees:
    """Combine models into a single ensemble that predicts their mean margin."""
    feature, threshold, leaf = map(np.concatenate, zip(*models))
    return BoostedTrees(feature, threshold, leaf / len(models))


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the upper bin edges, spread over the distinct values because most features are sparse."""
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    edges = midpoints[
        np.linspace(0, len(midpoints) - 1, min(len(midpoints), _BINS - 1)).astype(int)
    ]
    return np.concatenate([edges, np.full(_BINS - len(edges), np.inf)])


def _best_splits(
    bins: np.ndarray,
    node: np.ndarray,
    n_nodes: int,
    residual: np.ndarray,
    hessian: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and last left-child bin of the highest-gain split for each node in a level."""
    histogram_indices = (node[:, None] * _BINS + bins).T

    def sum_by_child(weights: np.ndarray) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, n_nodes * _BINS).reshape(n_nodes, _BINS)
                for indices in histogram_indices
            ],
            1,
        )
        left_sums = histograms.cumsum(axis=2)
        return np.stack([left_sums, left_sums[:, :, -1:] - left_sums])

    residual_sums = sum_by_child(residual)
    newton_step = residual_sums / (sum_by_child(hessian) + _RIDGE)
    gain = np.where(
        newton_step[1] > newton_step[0],
        (residual_sums * newton_step).sum(axis=0) - _MIN_SPLIT_GAIN,
        -np.inf,
    )
    # Splitting after the last bin is equivalent to not splitting the node.
    gain[:, :, -1] = (residual_sums * newton_step)[0, :, :, -1]
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _BINS)


class Calibration(NamedTuple):
    """A non-decreasing map from margins to probabilities, linear between knots and constant outside their range."""

    margins: np.ndarray
    chances: np.ndarray

    def apply(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.chances)


def fit_isotonic(
    margins: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
) -> Calibration:
    """Fit an isotonic regression by pooling adjacent violators. With no labels, every margin maps to probability 0."""
    unique_margins, group_ids = np.unique(margins, return_inverse=True)
    pools: list[tuple] = []
    weights = np.broadcast_to(weights, len(labels))
    for margin, positives, count in zip(
        unique_margins,
        np.bincount(group_ids, weights * labels),
        np.bincount(group_ids, weights),
    ):
        low = margin
        while pools and pools[-1][2] * count >= positives * pools[-1][3]:
            low, _, pooled_positives, pooled_count = pools.pop()
            positives, count = positives + pooled_positives, count + pooled_count
        pools.append((low, margin, positives, count))
    knots = {
        bound: positives / count
        for low, high, positives, count in pools
        for bound in (low, high)
    } or {0.0: 0.0}
    return Calibration(np.array(list(knots)), np.array(list(knots.values())))
