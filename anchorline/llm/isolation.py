"""Isolation forest (Liu, Ting and Zhou, 2008). Outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np

_POINTS_PER_BATCH = 1024


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees stored one per row, where node `n` has children `2n + 1` and `2n + 2`.

    `lengths` holds the path length for each node in the last level. A branch that terminates early
    routes all points to its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    lengths: np.ndarray
    typical_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, trees: int, tree_size: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on an independent subsample of up to `tree_size` points."""
        rng = np.random.default_rng(seed)
        tree_size = min(tree_size, len(points))
        max_depth = max(tree_size - 1, 1).bit_length()
        features = np.zeros((trees, 2**max_depth - 1), np.intp)
        thresholds = np.full(features.shape, np.inf)
        path_lengths = np.zeros((trees, 2**max_depth))

        def split_node(tree: int, node: int, depth: int, samples: np.ndarray) -> None:
            nonconstant_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == max_depth or not len(nonconstant_features):
                leftmost_leaf = ((node + 1) << (max_depth - depth)) - 2**max_depth
                path_lengths[tree, leftmost_leaf] = depth + _average_path_length(
                    len(samples)
                )
                return
            feature = features[tree, node] = rng.choice(nonconstant_features)
            values = samples[:, feature]
            threshold = thresholds[tree, node] = rng.uniform(values.min(), values.max())
            split_node(tree, 2 * node + 1, depth + 1, samples[values <= threshold])
            split_node(tree, 2 * node + 2, depth + 1, samples[values > threshold])

        for tree in range(trees):
            split_node(
                tree, 0, 0, points[rng.choice(len(points), tree_size, replace=False)]
            )
        return cls(
            features,
            thresholds,
            path_lengths,
            max(_average_path_length(tree_size), 1.0),
        )

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score in [0, 1]. Scores well above 0.5 indicate outliers."""
        batches = np.split(
            points, range(_POINTS_PER_BATCH, len(points), _POINTS_PER_BATCH)
        )
        path_lengths = np.concatenate([self._mean_lengths(batch) for batch in batches])
        return 2 ** (-path_lengths / self.typical_length)

    def _mean_lengths(self, points: np.ndarray) -> np.ndarray:
        tree_ids = np.arange(len(self.cuts))
        num_internal_nodes = self.cuts.shape[1]
        nodes = np.zeros((len(points), len(tree_ids)), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(points, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[tree_ids, nodes])
        return (
            self.lengths[tree_ids, nodes - num_internal_nodes].mean(axis=1).clip(min=1)
        )


def _average_path_length(num_samples: int) -> float:
    """Return the expected number of splits needed to isolate one of `num_samples` points."""
    if num_samples <= 2:
        return max(num_samples - 1.0, 0.0)
    return (
        2 * (math.log(num_samples - 1) + np.euler_gamma)
        - 2 * (num_samples - 1) / num_samples
    )
