"""Distributed connected components for edge lists of any size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, zeroifnull

from tabulith.llm.batches import prepare_session
from tabulith.operators.joins import join_salted
from tabulith.runtime import store

LINKS_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Map each non-root `node` of a two-column edge list to `root`, the smallest id in its component.

    Each iteration reduces partitions of about `links_per_task` edges to star graphs, then repoints every node to its
    root's root (pointer jumping). The first iteration partitions round-robin, which leaves a high-degree node with one
    edge per task. Later iterations partition by node to colocate its roots, and never by root, which may be a hot key.
    Every iteration is materialised to shared storage.
    """
    prepare_session(edges.sparkSession)
    edges, num_edges, partition_cols = edges.toDF("node", "root"), edges.count(), []
    while True:
        partitioned = edges.repartition(
            max(1, math.ceil(num_edges / links_per_task)), *partition_cols
        )
        star_edges = store(
            partitioned.mapInArrow(_link_to_local_roots, "node long, root long"),
            "stars",
        )
        num_edges, num_unconverged = _convergence_counts(star_edges)
        if not num_unconverged:
            return star_edges
        min_roots = star_edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
        joined = join_salted(star_edges, min_roots, ["root"], "node", "left")
        edges = joined.select("node", coalesce("least", "root").alias("root"))
        partition_cols = ["node"]


def _convergence_counts(star_edges: DataFrame) -> tuple[int, int]:
    """Count the edges and the unconverged nodes, which have multiple roots or also appear as a root."""
    endpoints = star_edges.selectExpr(
        "stack(2, node, true, root, false) AS (id, is_node)"
    )
    degrees = endpoints.groupBy("id").agg(
        count_if("is_node").alias("as_node"), count("*").alias("uses")
    )
    return (
        degrees.filter("as_node > 0")
        .agg(zeroifnull(F.sum("as_node")), count_if(col("uses") > 1))
        .first()
    )


def _link_to_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node to the smallest node in its partition-local component."""
    edges = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if not edges:
        return
    nodes, edges = np.unique(np.hstack(edges), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    non_root = nodes != nodes[parent]
    yield pa.record_batch({"node": nodes[non_root], "root": nodes[parent[non_root]]})
