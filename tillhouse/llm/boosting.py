"""Gradient-boosted trees for binary classification, small enough to serialise with every task.

The trees are oblivious: all nodes of a level share the same split, so a tree is applied to a whole batch with one
comparison per level. Feature matrices have shape ``(n_features, n_examples)``.
"""

from dataclasses import dataclass

import numpy as np

_NUM_BINS = 32
_L2_PENALTY = 2.0
_EXAMPLES_PER_TREE = 12_000


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of oblivious trees, each stored as one (feature, threshold) split per level and its leaf values."""

    trees: list[tuple[list[tuple[int, float]], np.ndarray]]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds of the positive class for each example."""
        return sum(
            (
                leaf_values[_get_leaf_indices(splits, features)]
                for splits, leaf_values in self.trees
            ),
            np.zeros(features.shape[1]),
        )

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 200,
        depth: int = 6,
        learning_rate: float = 0.15,
    ) -> "BoostedTrees":
        """Fit the ensemble by Newton boosting of the logistic loss.

        Each tree chooses its splits from half the features, on examples sampled by gradient magnitude, and computes
        its leaf values from all examples. Sampling is seeded, so training is reproducible.
        """
        if not len(labels):
            return cls([])
        bin_edges = [
            np.unique(
                np.quantile(row, np.arange(1, _NUM_BINS) / _NUM_BINS, method="lower")
            )
            for row in features
        ]
        binned = np.array(
            [
                np.searchsorted(edges, row)
                for edges, row in zip(bin_edges, features, strict=True)
            ],
            np.uint8,
        )
        rng = np.random.default_rng(0)
        scores = np.zeros(len(labels))
        trees = []
        for _ in range(n_trees):
            probs = (1 + np.tanh(scores / 2)) / 2
            residuals = labels - probs
            hessians = probs * (1 - probs)
            sample_probs = np.minimum(
                1,
                (np.abs(residuals) + 1e-3)
                * _EXAMPLES_PER_TREE
                / (np.abs(residuals) + 1e-3).sum(),
            )
            sample_ids = np.flatnonzero(rng.random(len(labels)) < sample_probs)
            feature_ids = rng.permutation(len(features))[: (len(features) + 1) // 2]
            bin_splits = _find_best_splits(
                binned[np.ix_(feature_ids, sample_ids)],
                (residuals / sample_probs)[sample_ids],
                (hessians / sample_probs)[sample_ids],
                depth,
            )
            splits = [
                (
                    feature_ids[row],
                    bin_edges[feature_ids[row]].take(split_bin, mode="clip"),
                )
                for row, split_bin in bin_splits
            ]
            leaf_indices = _get_leaf_indices(splits, features)
            leaf_values = (
                learning_rate
                * np.bincount(leaf_indices, residuals, 1 << depth)
                / (np.bincount(leaf_indices, hessians, 1 << depth) + _L2_PENALTY)
            )
            scores += leaf_values[leaf_indices]
            trees.append((splits, leaf_values))
        return cls(trees)


def _get_leaf_indices(
    splits: list[tuple[int, float]], features: np.ndarray
) -> np.ndarray:
    leaf_indices = np.zeros(features.shape[1], np.uint16)
    for feature, threshold in splits:
        leaf_indices += leaf_indices + (features[feature] > threshold)
    return leaf_indices


def _find_best_splits(
    binned: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> list[tuple[int, int]]:
    """Greedily pick each level's split with the highest gain over all leaves, as (feature, last bin on the left)."""
    leaf_indices = np.zeros(len(residuals), np.int64)
    splits = []
    for level in range(depth):
        histogram_indices = leaf_indices * _NUM_BINS + binned
        histograms = np.array(
            [
                [
                    np.bincount(row, weights, _NUM_BINS << level)
                    for row in histogram_indices
                ]
                for weights in (residuals, hessians)
            ]
        )
        left_sums = histograms.reshape(2, len(binned), -1, _NUM_BINS).cumsum(axis=3)
        gains = sum(
            residual_sums**2 / (hessian_sums + _L2_PENALTY)
            for residual_sums, hessian_sums in (
                left_sums,
                left_sums[..., -1:] - left_sums,
            )
        ).sum(axis=1)
        row, split_bin = np.unravel_index(gains.argmax(), gains.shape)
        leaf_indices += leaf_indices + (binned[row] > split_bin)
        splits.append((row, split_bin))
    return splits
