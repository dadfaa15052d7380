"""Tests for random forest training, storage and traversal."""

import numpy as np
import pytest

from tabulith.ml import splits
from tabulith.ml.forest import ForestLearner

ROWS = 12_000
LEARNER = ForestLearner(trees=12, rows_per_task=3000)


def reference_leaf_probabilities(
    bins: np.ndarray, weights: np.ndarray, labels: np.ndarray, depth: int
) -> np.ndarray:
    """Return each training row's leaf probability, using an exhaustive split search at each node."""
    probs = np.full(len(bins), np.average(labels, weights=weights))
    left_masks = [
        column <= threshold for column in bins.T for threshold in np.unique(column)[:-1]
    ]
    if depth and left_masks and 0 < probs[0] < 1:
        scores = [
            sum(
                (weights * labels @ mask) ** 2 / (weights @ mask)
                for mask in (left, ~left)
            )
            for left in left_masks
        ]
        left = left_masks[np.argmax(scores)]
        for mask in (left, ~left):
            probs[mask] = reference_leaf_probabilities(
                bins[mask], weights[mask], labels[mask], depth - 1
            )
    return probs


@pytest.mark.parametrize("depth", [0, 3, 30])
def test_subtree_matches_recursive_reference(depth):
    rng = np.random.default_rng(0)
    bins = rng.choice([0, 1, 7, 90, 200, 254, 255], (900, 3)).astype(np.uint8)
    weights = rng.integers(1, 11, 900)
    labels = rng.integers(0, 2, 900)
    rows = np.column_stack([bins, 2 * weights + labels]).astype(np.uint8)
    subtree = splits.grow_subtree(
        rows, 1, depth, lambda nodes: np.tile([0, 1, 2], (len(nodes), 1))
    )
    actual = splits.predict_leaf_probabilities(*subtree, bins.T, np.arange(900))
    np.testing.assert_array_equal(
        actual, reference_leaf_probabilities(bins, weights, labels, depth)
    )
