"""K-means over a whole table, and per-group 2-means that scales to a large number of groups."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bit_xor,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tabulith.operators.joins import join_skewed
from tabulith.runtime import checkpoint_frame, ship_package

MAX_ITERATIONS = 300
ROWS_PER_TASK = 500_000
KMEANS_ROWS_PER_TASK = 50_000
MAX_KMEANS_TASKS = 10_000
MAX_BROADCAST_GROUPS = 100_000


def _squared_distance(
    point: Sequence[Column], centroid: Sequence[Column | float]
) -> Column:
    return sum((x - c) * (x - c) for x, c in zip(point, centroid))


def fit_centres(
    df: DataFrame, key: str, point: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means and return the centroids in ascending order; fewer than k if there are fewer distinct points."""
    num_rows = df.count()
    if not num_rows:
        return []
    # Seeded initialization depends on partitioning and row order, so repartition and sort by key for reproducibility.
    num_partitions = min(math.ceil(num_rows / KMEANS_ROWS_PER_TASK), MAX_KMEANS_TASKS)
    partitioned = df.repartition(num_partitions, key).sortWithinPartitions(key)
    vectors = checkpoint_frame(
        partitioned.select(array_to_vector(array(*point)).alias("features"))
    )
    model = KMeans(k=k, seed=seed, maxIter=MAX_ITERATIONS, tol=1e-5).fit(vectors)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())


def nearest_centre(
    point: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the Euclidean `distance` to the nearest centroid and its `cluster` index."""
    candidates = [
        struct(sqrt(_squared_distance(point, centroid)), lit(index))
        for index, centroid in enumerate(centroids)
    ]
    return array_min(
        array(*candidates).cast("array<struct<distance: double, cluster: int>>")
    )


def _join_per_group(
    df: DataFrame, group_df: DataFrame, group_col: str, num_groups: int
) -> DataFrame:
    if num_groups <= MAX_BROADCAST_GROUPS:
        return df.join(broadcast(group_df), group_col)
    return join_skewed(df, group_df, group_col)


def two_means_per_group(
    df: DataFrame,
    group_col: str,
    key: str,
    feature_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run 2-means per group and return each row's `distance` to its nearest centroid. Features are min-max scaled per group.

    Centroids are initialized to the rows with the minimum and maximum first feature, breaking ties by smallest key.
    Groups that fit in one task are clustered locally in batches. Larger groups use iterative joins and aggregations.
    """
    first_feature = col(feature_cols[0])
    group_stats = checkpoint_frame(
        df.groupBy(group_col).agg(
            count("*").alias("size"),
            F.min(struct(first_feature, key))[key].alias("first_start"),
            F.min(struct(-first_feature, key))[key].alias("second_start"),
            array(*map(F.min, feature_cols)).alias("low"),
            array(*[F.max(name) - F.min(name) for name in feature_cols]).alias("span"),
        )
    )
    is_large = col("size") > rows_per_task
    num_small_rows, num_small_groups, num_large_groups = group_stats.agg(
        zeroifnull(F.sum(when(~is_large, col("size")))),
        count_if(~is_large),
        count_if(is_large),
    ).first()

    def prepare_points(group_filter: Column, num_groups: int) -> DataFrame:
        scaled = [
            zeroifnull(
                try_divide(col(name) - col("low")[index], col("span")[index])
            ).alias(name)
            for index, name in enumerate(feature_cols)
        ]
        init_flags = [
            (col(key) == col(init_col)).alias(init_col)
            for init_col in ("first_start", "second_start")
        ]
        return _join_per_group(
            df, group_stats.where(group_filter), group_col, num_groups
        ).select(key, group_col, *scaled, *init_flags)

    num_batches = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(num_small_rows / rows_per_task),
    )
    distances = _cluster_locally(
        prepare_points(~is_large, num_small_groups),
        group_col,
        key,
        feature_cols,
        num_batches,
    )
    if num_large_groups:
        large_points = checkpoint_frame(prepare_points(is_large, num_large_groups))
        distances = distances.union(
            _cluster_distributed(
                large_points, group_col, key, feature_cols, num_large_groups
            )
        )
    return distances


def _cluster_locally(
    points: DataFrame,
    group_col: str,
    key: str,
    feature_cols: Sequence[str],
    num_batches: int,
) -> DataFrame:
    def cluster_batch(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.sort_values(key)
        group_ids, group_keys = pd.factorize(batch[group_col])
        x = batch[list(feature_cols)].to_numpy()
        centroids = np.empty((len(group_keys), 2, len(feature_cols)))
        for cluster, init_mask in enumerate(
            batch[["first_start", "second_start"]].to_numpy().T
        ):
            centroids[group_ids[init_mask], cluster] = x[init_mask]

        def squared_distances(indices: np.ndarray | slice) -> np.ndarray:
            return ((x[indices, None] - centroids[group_ids[indices]]) ** 2).sum(axis=2)

        labels = np.full(len(x), -1)
        active_rows = np.arange(len(x))
        for _ in range(MAX_ITERATIONS):
            new_labels = squared_distances(active_rows).argmin(axis=1)
            group_changed = (
                np.bincount(
                    group_ids[active_rows],
                    new_labels != labels[active_rows],
                    len(group_keys),
                )
                > 0
            )
            labels[active_rows] = new_labels
            active_rows = active_rows[group_changed[group_ids[active_rows]]]
            if not len(active_rows):
                break
            means = (
                pd.DataFrame(x[active_rows])
                .groupby(2 * group_ids[active_rows] + labels[active_rows])
                .mean()
            )
            centroids[np.divmod(means.index.to_numpy(), 2)] = means.to_numpy()
        return batch[[key, group_col]].assign(
            distance=np.sqrt(squared_distances(slice(None)).min(axis=1))
        )

    ship_package(points.sparkSession)
    schema = points.select(key, group_col, lit(0.0).alias("distance")).schema
    return points.groupBy(pmod(xxhash64(group_col), lit(num_batches))).applyInPandas(
        cluster_batch, schema
    )


def _cluster_distributed(
    points: DataFrame,
    group_col: str,
    key: str,
    feature_cols: Sequence[str],
    num_groups: int,
) -> DataFrame:
    point = [col(name) for name in feature_cols]
    first, second = (
        [col(centroid)[index] for index in range(len(point))]
        for centroid in ("first", "second")
    )
    sq_dist_first = _squared_distance(point, first)
    sq_dist_second = _squared_distance(point, second)
    in_second = col("in_second")

    def compute_mean(condition: Column) -> list[Column]:
        return [avg(when(condition, x)) for x in point]

    def update_centroid(centroid: list[Column], is_member: Column) -> Column:
        return array(
            *[
                coalesce(new, F.max(old))
                for new, old in zip(compute_mean(is_member), centroid)
            ]
        )

    # Hash the second cluster's keys to detect whether any cluster assignment changed.
    membership_hash = bit_xor(when(in_second, xxhash64(key)).otherwise(0))
    update_exprs = [
        update_centroid(first, ~in_second).alias("first"),
        update_centroid(second, in_second).alias("second"),
        membership_hash.alias("members"),
        membership_hash.eqNullSafe(F.max("members")).alias("settled"),
    ]
    init_exprs = [
        array(*compute_mean(col(f"{centroid}_start"))).alias(centroid)
        for centroid in ("first", "second")
    ]
    centroids = points.groupBy(group_col).agg(
        *init_exprs, lit(None).cast("bigint").alias("members")
    )
    for _ in range(MAX_ITERATIONS):
        assigned = _join_per_group(points, centroids, group_col, num_groups).withColumn(
            "in_second", sq_dist_second < sq_dist_first
        )
        centroids = checkpoint_frame(assigned.groupBy(group_col).agg(*update_exprs))
        if centroids.where("NOT settled").isEmpty():
            break
    distance = sqrt(least(sq_dist_first, sq_dist_second)).alias("distance")
    return _join_per_group(points, centroids, group_col, num_groups).select(
        key, group_col, distance
    )
