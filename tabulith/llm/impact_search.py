"""Exact top-k inner-product search with an impact-ordered index, traversed score-at-a-time.

A posting's impact is its vector component, quantised to a few levels. Postings with the same dimension and impact form
a segment, and segments are accumulated in descending impact order. The residual r of a vector is the part not yet
accumulated, including quantisation error, and it can change a score by at most |q| |r|. A query terminates early once
this bound rules out all but a few top-k candidates, which are then rescored exactly in integer arithmetic.

Rows are partitioned into shards and queries into blocks, both of bounded size. One task searches each shard-block pair.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from tabulith.functions import ColumnOrName
from tabulith.llm.arrays import from_lists
from tabulith.llm.batches import prepare_session
from tabulith.operators.ordering import top_k_per_group

IMPACT_LEVELS = 31
ROWS_PER_SHARD = 4096
QUERIES_PER_BLOCK = 4096
QUERY_BATCH_SIZE = 128
# A query terminates early when at most this fraction of a shard can still be in its top k.
RESCORE_FRACTION = 0.03
# Fraction of the postings to accumulate between early-termination checks.
TERMINATION_CHECK_INTERVAL = 0.1


class Segment(NamedTuple):
    dimension: int
    impact: int
    rows: np.ndarray


class Tier(NamedTuple):
    """Consecutive segments in impact order, with each row's residual norm after they are accumulated."""

    segments: list[Segment]
    residual_lengths: np.ndarray


class Hits(NamedTuple):
    """One query's top-k results in a shard, by descending score, with search cost metrics."""

    query: int
    ids: np.ndarray
    scores: np.ndarray
    postings_read: int
    rows_rescored: int


class ImpactIndex:
    """An impact-ordered index over one shard of integer vectors."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, levels: int = IMPACT_LEVELS
    ):
        self._ids, self._vectors = ids, vectors
        residuals = vectors.astype(float)
        self._longest = np.linalg.norm(residuals, axis=1).max(initial=0)
        step = max(1, math.ceil(np.abs(residuals).max(initial=0) / levels))
        quantised = np.rint(residuals / step).astype(np.int16)
        self.tiers, pending = [], []
        for level in range(levels, 0, -1):
            for signed in (level, -level):
                dimensions, rows = np.nonzero(quantised.T == signed)
                residuals[rows, dimensions] -= signed * step
                unique, starts = np.unique(dimensions, return_index=True)
                pending += [
                    Segment(dim, signed * step, part)
                    for dim, part in zip(unique, np.split(rows, starts[1:]))
                ]
            if level == 1 or sum(
                len(segment.rows) for segment in pending
            ) >= TERMINATION_CHECK_INTERVAL * np.count_nonzero(quantised):
                # Add a safety margin well above the rounding error of double-precision sums.
                self.tiers.append(
                    Tier(
                        pending,
                        np.linalg.norm(residuals, axis=1) + 1e-9 * self._longest,
                    )
                )
                pending = []

    def search(
        self, queries: np.ndarray, k: int, excluded_ids: np.ndarray | None = None
    ) -> Iterator[Hits]:
        """Yield each query's top-k hits, skipping its entry in `excluded_ids` and breaking ties by smaller id."""
        weights = queries.T.astype(float, order="C")
        query_norms = np.linalg.norm(weights, axis=0)
        pending = np.arange(len(queries))
        if query_norms.max() * self._longest >= 2.0**63:
            raise OverflowError(
                "These vectors' inner products may not fit 64 bits. Quantise them more coarsely."
            )
        accumulators = np.zeros((len(self._ids), len(queries)))
        postings_read = 0
        if excluded_ids is not None:
            accumulators[self._ids[:, None] == excluded_ids] = -np.inf
        for tier in self.tiers:
            for dimension, impact, rows in tier.segments:
                accumulators[rows] += impact * weights[dimension]
                postings_read += len(rows)
            scores = accumulators.T.copy()
            max_error = np.outer(query_norms[pending], tier.residual_lengths)
            candidates = (
                scores + max_error >= self._score_to_beat(scores, queries[pending], k)
            ) & np.isfinite(scores)
            done = (
                candidates.sum(axis=1) <= max(2 * k, RESCORE_FRACTION * len(self._ids))
            ) | (tier is self.tiers[-1])
            for query, mask in zip(pending[done], candidates[done]):
                ids = self._ids[mask]
                exact_scores = self._vectors[mask] @ queries[query]
                top_k = np.lexsort((ids, -exact_scores))[:k]
                yield Hits(
                    query, ids[top_k], exact_scores[top_k], postings_read, len(ids)
                )
            pending = pending[~done]
            weights = weights[:, ~done]
            accumulators = accumulators.compress(~done, 1)
            if not len(pending):
                return

    def _score_to_beat(
        self, scores: np.ndarray, queries: np.ndarray, k: int
    ) -> np.ndarray:
        """Return a lower bound on each query's top-k scores: the minimum exact score of its current k best rows."""
        k = min(k, len(self._ids))
        top_k = np.argpartition(scores, -k, axis=1)[:, -k:]
        exact = np.einsum("qkd,qd->qk", self._vectors[top_k], queries)
        return np.where(
            np.isfinite(np.take_along_axis(scores, top_k, 1)), exact, -np.inf
        ).min(axis=1, keepdims=True)


def quantise(vector: ColumnOrName, scale: int = 256) -> Column:
    """Quantise each component x to floor(scale * x). Returns null if any component is null or not finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return when(
        all_finite, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k_by_inner_product(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_own_id: bool = True,
    rows_per_shard: int = ROWS_PER_SHARD,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to k top-scoring rows per query as `query_id`, `rank` (1-based), `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`; other columns are ignored. Ties are broken by smaller id. Rows
    with a null id or vector are dropped, and missing or null components count as 0. Duplicate rows remain separate
    candidates, while queries are deduplicated. Different queries with the same id share a single top-k result.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors.sparkSession
    prepare_session(spark)
    columns = col("vec_id").cast("long"), col("vector").cast("array<long>")
    vectors = vectors.select(*columns).dropna()
    queries = queries.select(*columns).dropna()
    num_shards = max(1, math.ceil(vectors.count() / rows_per_shard))
    num_blocks = max(1, math.ceil(queries.count() / queries_per_block))
    num_partitions = min(
        num_shards * num_blocks,
        max(num_shards, 16 * spark.sparkContext.defaultParallelism),
    )

    def partition_grid(
        df: DataFrame, hash_axis: tuple[str, int], replica_axis: tuple[str, int]
    ) -> DataFrame:
        bucketed = df.withColumn(
            hash_axis[0],
            pmod(xxhash64("vec_id", "vector"), lit(hash_axis[1])).cast("int"),
        )
        replicated = bucketed.withColumn(
            replica_axis[0], explode(sequence(lit(0), lit(replica_axis[1] - 1)))
        )
        return replicated.repartition(num_partitions, "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [np.zeros((3, 0), np.int64)]
        if len(shard) and len(block):
            shard_vectors, query_vectors = _to_padded_matrices(
                shard["vector"], block["vector"]
            )
            index = ImpactIndex(shard["vec_id"].to_numpy(), shard_vectors)
            query_ids = block["vec_id"].to_numpy()
            for start in range(0, len(block), QUERY_BATCH_SIZE):
                ids = query_ids[start : start + QUERY_BATCH_SIZE]
                for hits in index.search(
                    query_vectors[start : start + len(ids)],
                    k,
                    ids if exclude_own_id else None,
                ):
                    results.append(
                        np.stack(
                            [
                                np.full_like(hits.ids, ids[hits.query]),
                                hits.ids,
                                hits.scores,
                            ]
                        )
                    )
        return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])

    # Duplicate rows hash to the same shard. Keep at most k copies, since no result can contain more.
    candidates = top_k_per_group(vectors, ["vec_id", "vector"], ["vec_id"], k).select(
        "vec_id", "vector"
    )
    shards = partition_grid(
        candidates, ("shard", num_shards), ("block", num_blocks)
    ).groupBy("shard", "block")
    blocks = partition_grid(
        queries.distinct(), ("block", num_blocks), ("shard", num_shards)
    ).groupBy("shard", "block")
    hits = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id long, vec_id long, score long"
    )
    top_k = top_k_per_group(hits, ["query_id"], [desc("score"), "vec_id"], k, "rank")
    return top_k.select("query_id", "rank", "vec_id", "score")


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    """Convert integer list columns to zero-padded matrices of the same width."""
    ragged = [from_lists(column.combine_chunks()) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in ragged)
    for values, offsets in ragged:
        matrix = np.zeros((len(offsets) - 1, width), np.int64)
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
        yield matrix
