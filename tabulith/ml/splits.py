"""Decision tree split selection and traversal. The root is node 1, and node n has children 2n and 2n + 1."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

BINS = 256
LEAF = -1

# Nodes are stored in record arrays of this type, sorted by node ID. `share` is the fraction of `weight` with label 1.
NODE_DTYPE = np.dtype(
    [
        ("node", "<i8"),
        ("feature", "<i2"),
        ("cut", "<i2"),
        ("share", "<f8"),
        ("weight", "<f8"),
    ]
)
# Subtrees are stored in level order without node IDs: the children of the n-th split (1-based) are at indices 2n - 1
# and 2n. A leaf's `cut` is its label, or _IMPURE if it has both labels and its probability is stored separately.
SUBTREE_NODE_DTYPE = np.dtype([("feature", "<i2"), ("cut", "u1")])
_IMPURE = 2

# Each training row holds its bin codes followed by a tag, encoded as 2 * weight + label, where weight < 16.
_NUM_TAGS = 32
# Pack each tag's weight into the low 32 bits and its positive-class weight into the high 32, so one sum totals both.
_PACKED_TAG_WEIGHTS = np.array(
    [tag // 2 * (1 + (tag % 2 << 32)) for tag in range(_NUM_TAGS)]
)


class Cells(NamedTuple):
    """Non-empty histogram bins, with cumulative total weight (`weight`) and positive-class weight (`positive`).

    Bins are sorted by `key`, which is `(node_index * num_candidate_features + feature_index) * BINS + bin`.
    """

    key: np.ndarray
    weight: np.ndarray
    positive: np.ndarray

    @classmethod
    def of_histogram(cls, counts: np.ndarray) -> "Cells":
        negative, positive = counts.reshape(-1, 2).T
        weight = negative + positive
        key = np.flatnonzero(weight > 0)
        return cls(
            key, weight[key].cumsum(dtype=float), positive[key].cumsum(dtype=float)
        )

    @classmethod
    def of_rows(cls, keys: np.ndarray, tags: np.ndarray, num_bins: int) -> "Cells":
        """Build cells from a (candidate features, rows) array of keys below `num_bins`.

        Uses a dense histogram, or sorts the keys if most bins are empty.
        """
        if num_bins <= keys.size:
            return cls.of_histogram(histogram(keys, tags, num_bins))
        tagged = (
            keys.astype(np.uint32 if num_bins * _NUM_TAGS <= 2**32 else np.uint64)
            * _NUM_TAGS
            + tags
        ).ravel()
        tagged.sort()
        ends = _run_ends(sorted_keys := tagged // _NUM_TAGS)
        cumsum = _PACKED_TAG_WEIGHTS.take(tagged & (_NUM_TAGS - 1)).cumsum().take(ends)
        return cls(
            sorted_keys.take(ends).astype(int),
            (cumsum & 0xFFFFFFFF).astype(float),
            (cumsum >> 32).astype(float),
        )


class Splits(NamedTuple):
    """The best split per node: its `feature` (or LEAF) and threshold (`cut`).

    `weight` and `positive` have shape (nodes, 2) and hold each child's total and positive-class weight.
    """

    feature: np.ndarray
    cut: np.ndarray
    weight: np.ndarray
    positive: np.ndarray


def _run_ends(sorted_values: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(sorted_values[1:] != sorted_values[:-1], True))


def histogram(keys: np.ndarray, tags: np.ndarray, num_bins: int) -> np.ndarray:
    """Sum the weights of labels 0 and 1 for each key below `num_bins`. `keys` has shape (candidate features, rows)."""
    labels = tags & 1
    weights = (tags >> 1).astype(float)
    return sum(
        np.bincount(2 * feature_keys + labels, weights, 2 * num_bins)
        for feature_keys in keys
    )


def choose_splits(cells: Cells, candidate_features: np.ndarray) -> Splits:
    """Find the split that minimises Gini impurity over each node's candidate features. Ties go to the first split."""
    run_ids = cells.key // BINS
    num_candidates = candidate_features.shape[1]
    run_ends = _run_ends(run_ids)
    node_starts = np.append(0, run_ends[num_candidates - 1 : -1 : num_candidates] + 1)

    def split_weights(cumsum: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.append(0, cumsum.take(run_ends))
        return cumsum - bounds.take(run_ids), bounds[1:].take(run_ids) - cumsum

    (left, right), (left_positive, right_positive) = split_weights(
        cells.weight
    ), split_weights(cells.positive)
    # Maximising this score minimises the weighted impurity of the two children.
    scores = left_positive**2 / left + right_positive**2 / np.maximum(right, 1)
    scores[run_ends] = -1
    max_idx = np.flatnonzero(
        scores
        == np.maximum.reduceat(scores, node_starts).repeat(num_candidates).take(run_ids)
    )
    best = max_idx[np.append(0, _run_ends(run_ids[max_idx] // num_candidates)[:-1] + 1)]

    weight = np.array([left[best], right[best]])
    positive = np.array([left_positive[best], right_positive[best]])
    is_split = (scores[best] >= 0) & _is_impure(
        weight.sum(axis=0), positive.sum(axis=0)
    )
    bin_midpoints = (cells.key[best] + cells.key[best + is_split]) // 2 % BINS
    return Splits(
        np.where(is_split, candidate_features.take(run_ids[best]), LEAF),
        bin_midpoints,
        weight.T,
        positive.T,
    )


def _is_impure(weight: np.ndarray, positive: np.ndarray) -> np.ndarray:
    return (positive > 0) & (positive < weight)


def grow_subtree(
    rows: np.ndarray,
    root: int,
    max_depth: int,
    get_candidate_features: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray]:
    """Grow a subtree from `root` on the training rows, limiting the overall tree to `max_depth`.

    Returns the subtree and the positive-class probabilities of its impure leaves.
    """
    values = rows.ravel()
    offsets = np.arange(0, rows.size, rows.shape[1])
    tags = rows[:, -1].copy()
    nodes = np.array([root])
    node_idx = np.zeros(len(rows), int)
    levels = []
    impure_probs = []
    weight, positive = np.array(
        [[(tags >> 1).sum()], [((tags >> 1) * (tags & 1)).sum()]], dtype=float
    )
    while len(nodes):
        is_impure = _is_impure(weight, positive)
        probs = positive / weight
        level = np.empty(len(nodes), SUBTREE_NODE_DTYPE)
        level["feature"], level["cut"] = LEAF, np.where(is_impure, _IMPURE, probs)
        is_active = is_impure & (nodes < 1 << max_depth)
        # Rows that already reached a leaf use the two sentinel indices after this level's nodes.
        node_idx = np.append(
            np.where(is_active, is_active.cumsum() - 1, -1), [-1, -1]
        ).take(node_idx)
        if len(active_rows := np.flatnonzero(node_idx >= 0)) < len(node_idx):
            node_idx = node_idx.take(active_rows)
            offsets = offsets.take(active_rows)
            tags = tags.take(active_rows)
        if len(nodes := nodes[is_active]):
            candidates = get_candidate_features(nodes)
            keys = (
                node_idx * (candidates.shape[1] * BINS)
                + np.arange(candidates.shape[1])[:, None] * BINS
            )
            for feature_keys, features in zip(keys, candidates.T):
                feature_keys += values.take(offsets + features.take(node_idx))
            best = choose_splits(
                Cells.of_rows(keys, tags, candidates.size * BINS), candidates
            )
            is_split = best.feature != LEAF
            level["feature"][is_active], level["cut"][is_active] = (
                best.feature,
                np.where(is_split, best.cut, _IMPURE),
            )
            goes_right = values.take(
                offsets + best.feature.take(node_idx)
            ) > best.cut.astype("u1").take(node_idx)
            node_idx = (
                2 * np.where(is_split, is_split.cumsum() - 1, is_split.sum())
            ).take(node_idx) + goes_right
            nodes = (2 * nodes[is_split, None] + [0, 1]).ravel()
            weight, positive = (
                totals.compress(is_split, axis=0).ravel()
                for totals in (best.weight, best.positive)
            )
        levels.append(level)
        impure_probs.append(probs[is_impure & (level["feature"] == LEAF)])
    return np.concatenate(levels), np.concatenate(impure_probs)


def traverse_tree(
    nodes: np.ndarray, codes: np.ndarray, row_idx: np.ndarray
) -> Iterator[tuple[int, float | None, np.ndarray]]:
    """Route rows from the root through a small array of nodes. `row_idx` indexes the (features, rows) array `codes`.

    Yields (node, probability, row indices) for each node where rows stop. The probability is that of the positive
    class for a leaf, or None if the node is missing from `nodes`.
    """
    nodes_by_id = {node: fields for node, *fields, _ in nodes.tolist()}
    stack = [(1, row_idx)]
    while stack:
        node, row_idx = stack.pop()
        feature, threshold, prob = nodes_by_id.get(node, (LEAF, 0, None))
        if feature != LEAF:
            goes_right = codes[feature].take(row_idx) > threshold
            stack += [
                (2 * node, row_idx.compress(~goes_right)),
                (2 * node + 1, row_idx.compress(goes_right)),
            ]
        elif len(row_idx):
            yield node, prob, row_idx


def predict_leaf_probabilities(
    subtree: np.ndarray,
    impure_probs: np.ndarray,
    codes: np.ndarray,
    row_idx: np.ndarray,
) -> np.ndarray:
    """Return the positive-class probability of the leaf that each row reaches from the subtree's root."""
    is_split = subtree["feature"] != LEAF
    probs = subtree["cut"].astype(float)
    probs[~is_split & (subtree["cut"] == _IMPURE)] = impure_probs
    # Make each leaf its own left child and always route left, so rows stay at a leaf once they reach it.
    left_child = np.where(is_split, 2 * is_split.cumsum() - 1, np.arange(len(subtree)))
    cuts = np.where(is_split, subtree["cut"], BINS - 1)
    offsets = subtree["feature"].astype(int) * is_split * len(row_idx)
    values = codes.take(row_idx, axis=1)
    col_idx = np.arange(len(row_idx))
    node_idx = np.zeros(len(row_idx), int)
    while True:
        next_idx = left_child.take(node_idx) + (
            values.take(offsets.take(node_idx) + col_idx) > cuts.take(node_idx)
        )
        if np.array_equal(next_idx, node_idx):
            return probs.take(node_idx)
        node_idx = next_idx
