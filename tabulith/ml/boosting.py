"""Gradient-boosted trees that train all trials together, with one pass over the data per tree level in each stage."""

import functools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from tabulith.ml.examples import (
    Arrays,
    Block,
    Examples,
    Model,
    add_up,
    binned,
    decide_on_sum,
    is_training,
)

# A stage holds one tree per trial, as `feature`, `cut` and `value` arrays of shape (trials, nodes). The root is node 1,
# and node n has children 2n and 2n + 1.
Stage = dict[str, np.ndarray]
_STAGE_TYPES = {"feature": np.int32, "cut": np.uint8, "value": np.float32}

# Cached margins are refreshed every few stages; newer stages are applied on the fly.
_STAGES_PER_REFRESH = 4
_STAGES_PER_CHECKPOINT = 10 * _STAGES_PER_REFRESH


def _split_stages(trees: Arrays) -> list[Stage]:
    """Split the stacked tree arrays into per-stage views."""
    return [
        {name: trees[name][index] for name in _STAGE_TYPES}
        for index in range(len(trees["cut"]))
    ]


def _node_indices(bin_indices: np.ndarray, stage: Stage, level: int) -> np.ndarray:
    """Return the node each row reaches at `level`, as an array of shape (trials, rows)."""
    node = np.ones((len(stage["feature"]), bin_indices.shape[1]), dtype=np.uint8)
    for depth in range(level):
        goes_right = np.zeros(node.shape, dtype=bool)
        for parent in range(1 << depth, 2 << depth):
            goes_right |= (node == parent) & (
                bin_indices[stage["feature"][:, parent]] > stage["cut"][:, parent, None]
            )
        node = 2 * node + goes_right
    return node


@dataclass(frozen=True)
class BoostingLearner:
    """Log-loss boosting with Newton steps on binned features. `depth` may be up to 7 and `bins` up to 256."""

    stages: int = 100
    depth: int = 3
    rate: float = 0.1
    bins: int = 64
    leaf_penalty: float = 1.0

    def _started(self, block: Block, arrays: Arrays) -> Block:
        return {
            "codes": binned(block["x"], arrays["edges"]),
            "y": block["y"].astype(np.float32),
            "training": np.ascontiguousarray(is_training(block, arrays).T),
            "margin": np.repeat(arrays["prior"][:, None], len(block["y"]), axis=1),
        }

    def _advanced(self, block: Block, stages: Sequence[Stage]) -> Block:
        margin = block["margin"].copy()
        for stage in stages:
            for trial, leaves in enumerate(
                _node_indices(block["codes"], stage, self.depth)
            ):
                margin[trial] += stage["value"][trial].take(leaves)
        return {**block, "margin": margin}

    def _histograms(
        self, block: Block, context: tuple[Sequence[Stage], Stage, int]
    ) -> np.ndarray:
        """Sum gradients and Hessians by trial, node, feature and bin for one tree level."""
        pending_stages, stage, level = context
        probability = 1 / (1 + np.exp(-self._advanced(block, pending_stages)["margin"]))
        derivatives = [
            (derivative * block["training"]).astype(float).ravel()
            for derivative in (
                block["y"] - probability,
                probability * (1 - probability),
            )
        ]
        num_trials = len(probability)
        num_nodes = 1 << level
        bin_indices = block["codes"]
        bin_offsets = (
            (np.arange(num_trials)[:, None] - 1) * num_nodes
            + _node_indices(bin_indices, stage, level)
        ) * self.bins
        histograms = np.zeros((2, num_trials, num_nodes, len(bin_indices), self.bins))
        for feature, feature_bins in enumerate(bin_indices):
            flat_indices = (bin_offsets + feature_bins).ravel()
            for derivative_index, derivative in enumerate(derivatives):
                bin_sums = np.bincount(
                    flat_indices, derivative, num_trials * num_nodes * self.bins
                )
                histograms[derivative_index, :, :, feature] = bin_sums.reshape(
                    num_trials, num_nodes, self.bins
                )
        return histograms

    def _best_splits(
        self, feature_mask: np.ndarray, histograms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the best split's feature, threshold and child values for each trial and node at one level."""
        left_sums = histograms.cumsum(axis=-1)
        gradient, hessian = np.stack(
            [left_sums, left_sums[..., -1:] - left_sums], axis=-1
        )
        values = gradient / (hessian + self.leaf_penalty)
        gain = np.where(
            feature_mask[:, None, :, None], (gradient * values).sum(axis=-1), -1.0
        )
        feature, threshold = np.divmod(
            gain.reshape(*gain.shape[:2], -1).argmax(axis=-1), self.bins
        )
        return (
            feature,
            threshold,
            self.rate
            * values[*np.indices(threshold.shape), feature, threshold].reshape(
                len(threshold), -1
            ),
        )

    def _split(
        self,
        blocks: RDD,
        pending_stages: Sequence[Stage],
        stage: Stage,
        level: int,
        feature_mask: np.ndarray,
    ) -> None:
        """Update `stage` in place with the best split and child values for each node at `level`."""
        find_splits = functools.partial(self._best_splits, feature_mask)
        feature, threshold, values = decide_on_sum(
            blocks, self._histograms, (pending_stages, stage, level), find_splits
        )
        nodes = slice(1 << level, 2 << level)
        children = slice(2 << level, 4 << level)
        (
            stage["feature"][:, nodes],
            stage["cut"][:, nodes],
            stage["value"][:, children],
        ) = (feature, threshold, values)

    def _cached(self, blocks: RDD, stages: Sequence[Stage]) -> RDD:
        return blocks.map(lambda block: self._advanced(block, stages)).persist(
            StorageLevel.MEMORY_AND_DISK
        )

    def fit(self, examples: Examples, trials: Arrays) -> Model:
        def count_labels(block: Block, trials: Arrays) -> np.ndarray:
            return np.array([block["y"], 1.0 - block["y"]]) @ is_training(block, trials)

        positives, negatives = add_up(examples.blocks, count_labels, trials) + 0.5
        prior = np.log(positives / negatives).astype(np.float32)
        arrays = {**trials, "edges": examples.bin_edges(self.bins), "prior": prior}
        shape = (self.stages, len(prior), 2 << self.depth)
        trees = {name: np.zeros(shape, dtype) for name, dtype in _STAGE_TYPES.items()}

        prev_blocks = examples.blocks.map(lambda block: self._started(block, arrays))
        pending_stages = []
        for start in range(0, self.stages, _STAGES_PER_REFRESH):
            blocks = self._cached(prev_blocks, pending_stages)
            pending_stages = []
            if start and start % _STAGES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            for stage in _split_stages(trees)[start : start + _STAGES_PER_REFRESH]:
                for level in range(self.depth):
                    self._split(blocks, pending_stages, stage, level, trials["columns"])
                pending_stages.append(stage)
            prev_blocks.unpersist()
            prev_blocks = blocks
        prev_blocks.unpersist()
        return Model({**arrays, **trees})

    def predict(
        self, model: Model, examples: Examples, held_out_only: bool = True
    ) -> DataFrame:
        def compute_margins(block: Block, arrays: Arrays) -> np.ndarray:
            return self._advanced(self._started(block, arrays), _split_stages(arrays))[
                "margin"
            ].T

        return examples.predictions(compute_margins, model.arrays, held_out_only)
