"""Deep decision trees and random forests using Gini impurity, grown as in PLANET (Panda et al., VLDB 2009).

Upper nodes, which have too many rows for one task, are split level by level from histograms aggregated by Spark. Below
them, rows are shuffled by node and one task builds each subtree. Subtrees stay in a DataFrame because fully grown trees
are as large as their training data. Prediction cogroups each chunk of rows with each small group of trees in one task.
"""

import math
from collections.abc import Container, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, try_divide, zeroifnull

from tabulith.ml.examples import (
    MAX_ROWS_PER_TASK,
    Arrays,
    Block,
    Examples,
    Model,
    add_up,
    binned,
    is_training,
)
from tabulith.ml.splits import (
    BINS,
    LEAF,
    NODE_DTYPE,
    SUBTREE_NODE_DTYPE,
    Cells,
    choose_splits,
    traverse_tree,
    grow_subtree,
    histogram,
    predict_leaf_probabilities,
)
from tabulith.runtime import checkpoint_frame

_SUBTREES_PER_TASK = 16
_TREES_PER_GROUP = 10
_VOTES_PER_TASK = 250_000
_SUBTREE_KEYS = ["trial", "tree", "root"]
_SUBTREE_KEY_SCHEMA = "trial int, tree int, root bigint"
_SCORING_KEYS = ["trial", "grove", "chunk"]
_NODE_SCHEMA = """tree_key bigint, node bigint, feature bigint, cut bigint, share double, weight double,
    crowded array<bigint>"""
_VOTE_SCHEMA = (
    "trial int, row_id bigint, held_out boolean, label int, shares double, trees int"
)
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(10)])


def _scoring_row_dtype(num_features: int) -> np.dtype:
    return np.dtype(
        [
            ("row_id", "<i8"),
            ("held_out", "?"),
            ("label", "i1"),
            ("codes", "u1", (num_features,)),
        ]
    )


def _hash_to_uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Hash each key with the salt to a deterministic uniform value in [0, 1] using the SplitMix64 mixer."""
    bits = keys.astype(np.uint64) + np.uint64(salt * 0x9E3779B97F4A7C15 % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return bits / 2.0**64


def _tree_key(trial: int, tree: int) -> int:
    return (trial << 32) + tree


def _upper_nodes(arrays: Arrays, trial: int, tree: int) -> np.ndarray:
    start, end = np.searchsorted(
        arrays["upper_trees"], [_tree_key(trial, tree), _tree_key(trial, tree + 1)]
    )
    return arrays["upper_nodes"][start:end]


def _concat_buffers(buffers: pa.ChunkedArray, dtype: np.dtype | str) -> np.ndarray:
    """Deserialize binary values into one array. Arrays are packed as binary to reduce the number of shuffle records."""
    return np.frombuffer(b"".join(buffers.to_pylist()), dtype)


def _replicate_rows(df: DataFrame, index_col: str, num_copies: int) -> DataFrame:
    return df.withColumn(index_col, explode(sequence(lit(0), lit(num_copies - 1))))


@dataclass(frozen=True)
class ForestLearner:
    """A random forest with bootstrap sampling and sqrt(d) features per node, or a plain decision tree if `trees` is 1.

    Inputs over `max_fit_rows` are trained on a seeded sample of about that size; prediction is not sampled. This limit
    also bounds the size of each tree group and the number of upper nodes, which are sent to every task: about two per
    tree for every `rows_per_task` rows.
    """

    trees: int = 100
    depth: int = 30
    seed: int = 23
    rows_per_task: int = 250_000
    max_fit_rows: int = 2_000_000

    def _bootstrap_weights(self, row_ids: np.ndarray, tree: int) -> np.ndarray:
        if self.trees == 1:
            return np.ones(len(row_ids), np.uint8)
        uniforms = _hash_to_uniform(row_ids, 2 * (self.seed * self.trees + tree))
        return (uniforms > _POISSON_CDF[:, None]).sum(axis=0, dtype=np.uint8)

    def _tried_features(
        self, nodes: np.ndarray, feature_mask: np.ndarray, tree: int
    ) -> np.ndarray:
        allowed = np.flatnonzero(feature_mask)
        uniforms = _hash_to_uniform(
            nodes[:, None] * len(feature_mask) + allowed,
            2 * (self.seed * self.trees + tree) + 1,
        )
        sampled = uniforms.argsort(axis=1, stable=True)[
            :, : len(allowed) if self.trees == 1 else math.isqrt(len(allowed))
        ]
        return allowed.take(np.sort(sampled, axis=1, stable=True))

    def _open_rows(
        self,
        block: Block,
        arrays: Arrays,
        node_filter: Mapping[int, Container[int]] | None = None,
    ) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """Yield (trial, tree, node, rows) for the block's training rows at each node directly below the upper nodes.

        `node_filter` optionally maps tree keys to the nodes to include.
        """
        bin_indices = binned(block["x"], arrays["edges"])
        labels = block["y"].astype(np.uint8)
        train_mask = np.ascontiguousarray(is_training(block, arrays).T)
        packed_rows = np.column_stack([*bin_indices, labels])
        for tree in range(self.trees):
            trials = [
                trial
                for trial in range(len(train_mask))
                if node_filter is None or _tree_key(trial, tree) in node_filter
            ]
            if not trials:
                continue
            weights = self._bootstrap_weights(block["row_id"], tree)
            packed_rows[:, -1] = 2 * weights + labels
            for trial in trials:
                in_bag = np.flatnonzero(train_mask[trial] & (weights > 0))
                for node, prob, row_indices in traverse_tree(
                    _upper_nodes(arrays, trial, tree), bin_indices, in_bag
                ):
                    if prob is None and (
                        node_filter is None
                        or node in node_filter[_tree_key(trial, tree)]
                    ):
                        yield trial, tree, node, packed_rows.take(row_indices, axis=0)

    def _next_upper_level(
        self, examples: Examples, arrays: Arrays, frontier: Mapping[int, list[int]]
    ) -> pd.DataFrame:
        """Split each tree's `frontier` nodes. The `crowded` column lists children still too large for one task."""

        def sample_features(trial: int, tree: int, node: int) -> np.ndarray:
            return self._tried_features(
                np.array([node]), arrays["columns"][trial], tree
            )

        def build_histograms(block: Block) -> Iterator[dict]:
            for trial, tree, node, rows in self._open_rows(block, arrays, frontier):
                (features,) = sample_features(trial, tree, node)
                keys = (
                    np.array([rows[:, feature] for feature in features])
                    + np.arange(len(features))[:, None] * BINS
                )
                counts = histogram(
                    keys, rows[:, -1].copy(), len(features) * BINS
                ).astype("<u4")
                yield {
                    "trial": [trial],
                    "tree": [tree],
                    "root": [node],
                    "counts": [counts.tobytes()],
                }

        def split_node(group_key: tuple, partials: pd.DataFrame) -> pd.DataFrame:
            trial, tree, node = map(int, group_key)
            counts = sum(
                np.frombuffer(partial, "<u4").astype(int)
                for partial in partials["counts"]
            )
            best_split = choose_splits(
                Cells.of_histogram(counts), sample_features(trial, tree, node)
            )
            (feature,), (threshold,), (weight,), (positive_weight,) = best_split
            large_children = 2 * node + np.flatnonzero(
                (weight > self.rows_per_task) & (feature != LEAF)
            )
            prob = positive_weight.sum() / weight.sum()
            return pd.DataFrame(
                [
                    (
                        _tree_key(trial, tree),
                        node,
                        feature,
                        threshold,
                        prob,
                        weight.sum(),
                        large_children,
                    )
                ]
            )

        histograms = examples.map_blocks(
            build_histograms, f"{_SUBTREE_KEY_SCHEMA}, counts binary", whole_tasks=True
        )
        nodes = histograms.groupBy(*_SUBTREE_KEYS).applyInPandas(
            split_node, _NODE_SCHEMA
        )
        return nodes.where(col("weight") > self.rows_per_task).toArrow().to_pandas()

    def _with_upper_nodes(self, examples: Examples, arrays: Arrays) -> Arrays:
        arrays = {
            **arrays,
            "upper_trees": np.zeros(0, int),
            "upper_nodes": np.zeros(0, NODE_DTYPE),
        }
        frontier = {
            _tree_key(trial, tree): [1]
            for trial, tree in np.ndindex(len(arrays["held_out"]), self.trees)
        }
        for _ in range(self.depth if examples.count > self.rows_per_task else 0):
            level = self._next_upper_level(examples, arrays, frontier)
            tree_keys = np.append(arrays["upper_trees"], level["tree_key"])
            nodes = np.append(
                arrays["upper_nodes"],
                level[list(NODE_DTYPE.names)]
                .to_records(index=False)
                .astype(NODE_DTYPE),
            )
            order = np.lexsort([nodes["node"], tree_keys])
            arrays = {
                **arrays,
                "upper_trees": tree_keys[order],
                "upper_nodes": nodes[order],
            }
            frontier = {
                key: children.tolist()
                for key, children in zip(level["tree_key"], level["crowded"])
                if len(children)
            }
            if not frontier:
                break
        return arrays

    def _subtrees(
        self, examples: Examples, arrays: Arrays, num_partitions: int
    ) -> DataFrame:
        def serialize_rows(block: Block) -> Iterator[dict]:
            for trial, tree, node, rows in self._open_rows(block, arrays):
                yield {
                    "trial": [trial],
                    "tree": [tree],
                    "root": [node],
                    "rows": [rows.tobytes()],
                }

        def fit_subtree(
            group_key: tuple[pa.Scalar, ...], row_batches: pa.Table
        ) -> pa.Table:
            trial, tree, root = (part.as_py() for part in group_key)
            feature_mask = arrays["columns"][trial]
            rows = _concat_buffers(row_batches["rows"], "u1").reshape(
                -1, len(feature_mask) + 1
            )
            nodes, probs = grow_subtree(
                rows,
                root,
                self.depth,
                lambda node_ids: self._tried_features(node_ids, feature_mask, tree),
            )
            subtree = {"nodes": [nodes.tobytes()], "mixed_shares": [probs.tobytes()]}
            return pa.table(
                {**{name: row_batches[name][:1] for name in _SUBTREE_KEYS}, **subtree}
            )

        row_batches = examples.map_blocks(
            serialize_rows, f"{_SUBTREE_KEY_SCHEMA}, rows binary", whole_tasks=True
        )
        by_subtree = row_batches.repartition(num_partitions, *_SUBTREE_KEYS).groupBy(
            *_SUBTREE_KEYS
        )
        return checkpoint_frame(
            by_subtree.applyInArrow(
                fit_subtree, f"{_SUBTREE_KEY_SCHEMA}, nodes binary, mixed_shares binary"
            )
        )

    def fit(self, examples: Examples, trials: Arrays) -> Model:
        examples = examples.sample(self.max_fit_rows, self.seed)
        estimated_subtrees = (
            len(trials["held_out"]) * self.trees * examples.count / self.rows_per_task
        )
        arrays = self._with_upper_nodes(
            examples, {**trials, "edges": examples.bin_edges(BINS)}
        )
        # Set the partition count explicitly: growing subtrees costs far more per byte than AQE assumes.
        num_partitions = max(
            examples.spark.sparkContext.defaultParallelism,
            math.ceil(estimated_subtrees / _SUBTREES_PER_TASK),
        )
        return Model(
            arrays, {"subtrees": self._subtrees(examples, arrays, num_partitions)}
        )

    def _grove_votes(
        self,
        arrays: Arrays,
        trial: int,
        tree_group: int,
        rows: np.ndarray,
        subtrees: pa.Table,
    ) -> pa.Table:
        """Return each row's summed leaf probabilities and the number of contributing trees for one tree group."""
        subtree_lookup = {
            (subtree["tree"], subtree["root"]): subtree
            for subtree in subtrees.to_pylist()
        }
        bin_indices = np.ascontiguousarray(rows["codes"].T)
        prob_sums = np.zeros(len(rows))
        tree_counts = np.zeros(len(rows), np.int32)
        for tree in range(self.trees)[
            tree_group * _TREES_PER_GROUP : (tree_group + 1) * _TREES_PER_GROUP
        ]:
            for node, prob, row_indices in traverse_tree(
                _upper_nodes(arrays, trial, tree), bin_indices, np.arange(len(rows))
            ):
                if subtree := subtree_lookup.get((tree, node)):
                    nodes = np.frombuffer(subtree["nodes"], SUBTREE_NODE_DTYPE)
                    prob = predict_leaf_probabilities(
                        nodes,
                        np.frombuffer(subtree["mixed_shares"]),
                        bin_indices,
                        row_indices,
                    )
                if prob is not None:
                    prob_sums[row_indices] += prob
                    tree_counts[row_indices] += 1
        row_metadata = {
            "row_id": rows["row_id"],
            "held_out": rows["held_out"],
            "label": rows["label"].astype(np.int32),
        }
        return pa.table(
            {
                "trial": np.full(len(rows), trial, np.int32),
                **row_metadata,
                "shares": prob_sums,
                "trees": tree_counts,
            }
        )

    def predict(
        self, model: Model, examples: Examples, held_out_only: bool = True
    ) -> DataFrame:
        arrays = model.arrays
        row_dtype = _scoring_row_dtype(examples.width)
        subtrees = model.tables["subtrees"].select(
            *_SUBTREE_KEYS, "nodes", "mixed_shares"
        )

        def should_score(block: Block) -> np.ndarray:
            held_out = block["fold"][:, None] == arrays["held_out"]
            return held_out if held_out_only else held_out | is_training(block, arrays)

        rows_per_trial = (
            add_up(
                examples.blocks, lambda block, _: should_score(block).sum(axis=0), None
            )
            if examples.count
            else [0]
        )
        num_chunks = max(math.ceil(max(rows_per_trial) / MAX_ROWS_PER_TASK), 1)
        num_tree_groups = math.ceil(self.trees / _TREES_PER_GROUP)

        def serialize_rows(block: Block) -> Iterator[dict]:
            rows = np.zeros(len(block["y"]), row_dtype)
            rows["row_id"], rows["label"] = block["row_id"], block["y"]
            rows["codes"] = binned(block["x"], arrays["edges"]).T
            chunk = (
                int(_hash_to_uniform(block["row_id"][:1], 1)[0] * num_chunks)
                % num_chunks
            )
            for trial, trial_mask in enumerate(should_score(block).T):
                rows["held_out"] = block["fold"] == arrays["held_out"][trial]
                yield {
                    "trial": [trial],
                    "chunk": [chunk],
                    "rows": [rows[trial_mask].tobytes()],
                }

        def score_chunk(
            group_key: tuple[pa.Scalar, ...],
            row_batches: pa.Table,
            group_subtrees: pa.Table,
        ) -> pa.Table:
            trial, tree_group, _ = (part.as_py() for part in group_key)
            return self._grove_votes(
                arrays,
                trial,
                tree_group,
                _concat_buffers(row_batches["rows"], row_dtype),
                group_subtrees,
            )

        row_batches = _replicate_rows(
            examples.map_blocks(serialize_rows, "trial int, chunk int, rows binary"),
            "grove",
            num_tree_groups,
        )
        replicated_subtrees = _replicate_rows(
            subtrees.withColumn("grove", (col("tree") / _TREES_PER_GROUP).cast("int")),
            "chunk",
            num_chunks,
        )
        num_partitions = max(
            examples.spark.sparkContext.defaultParallelism,
            math.ceil(sum(rows_per_trial) * num_tree_groups / _VOTES_PER_TASK),
        )
        grouped_rows, grouped_trees = (
            df.repartition(num_partitions, *_SCORING_KEYS).groupBy(*_SCORING_KEYS)
            for df in (row_batches, replicated_subtrees)
        )
        votes = grouped_rows.cogroup(grouped_trees).applyInArrow(
            score_chunk, _VOTE_SCHEMA
        )
        mean_prob = zeroifnull(try_divide(F.sum("shares"), F.sum("trees")))
        by_row = votes.groupBy("trial", "row_id", "held_out", "label")
        return by_row.agg((F.round(mean_prob, 9) > 0.5).cast("int").alias("prediction"))
