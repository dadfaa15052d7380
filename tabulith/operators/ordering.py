"""Row numbering, running totals and top-k without moving a whole table or group into a single task.

Every `order_by` must end in tie-breaker columns that uniquely identify a row, or ties are broken arbitrarily.
"""

import itertools
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
    struct,
    zeroifnull,
)

from tabulith.functions import ColumnOrName
from tabulith.functions.logic import recode
from tabulith.operators.joins import join_salted
from tabulith.runtime import checkpoint_frame

# monotonically_increasing_id() stores the row's position in this many low bits and the partition id above them.
_POSITION_BITS = 33
# Offsets for up to this many groups are inlined in the plan as literals to avoid a join.
MAX_LISTED_GROUPS = 100


class NumberedRows(NamedTuple):
    rows: DataFrame
    total: int


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "serial_no"
) -> NumberedRows:
    """Add consecutive row numbers starting at 1. The result is globally sorted in that order.

    Each range partition numbers its own rows, and only the partition counts are collected to compute offsets.
    The sort is checkpointed first because its range boundaries are sampled and would differ on recomputation.
    """
    sorted_df = checkpoint_frame(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = [sizes.get(index, 0) for index in range(max(sizes, default=0))]
    offsets = from_json(
        lit(str(list(itertools.accumulate(ordered_sizes, initial=1)))), "array<bigint>"
    )
    position = F.col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    return NumberedRows(
        sorted_df.withColumn(output_col, get(offsets, partition_id) + position),
        sum(sizes.values()),
    )


def add_group_row_numbers(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, using one sort regardless of group size. The group key must not be null."""
    numbered = add_row_numbers(df, [group_col, *order_by], output_col).rows
    offsets_df = numbered.groupBy(group_col).agg(
        (F.min(output_col) - 1).alias("_before")
    )
    if len(offsets := offsets_df.take(MAX_LISTED_GROUPS + 1)) <= MAX_LISTED_GROUPS:
        return (
            numbered.withColumn(
                output_col, F.col(output_col) - recode(group_col, dict(offsets))
            )
            if offsets
            else numbered
        )
    renumbered = join_salted(numbered, offsets_df, [group_col], output_col).withColumn(
        output_col, F.col(output_col) - F.col("_before")
    )
    return renumbered.select(*numbered.columns)


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    totals: Mapping[str, ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add cumulative sums that include the current row and reset for each `within` group.

    Large groups are range-partitioned. Each partition sums its own rows and adds the preceding partitions' subtotals.
    """
    partitioned = checkpoint_frame(
        df.repartitionByRange(*within, *order_by).withColumns(
            {"_group": struct(lit(0), *within), "_range": spark_partition_id()}
        )
    )
    subtotals = partitioned.groupBy("_group", "_range").agg(
        *[F.sum(col).alias(name) for name, col in totals.items()]
    )
    prior_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = subtotals.select(
        "_group",
        "_range",
        struct(*[F.sum(name).over(prior_window).alias(name) for name in totals]).alias(
            "_carried"
        ),
    )
    local_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {
        name: zeroifnull(F.sum(col).over(local_window)) + zeroifnull(f"_carried.{name}")
        for name, col in totals.items()
    }
    return (
        partitioned.join(offsets, ["_group", "_range"])
        .withColumns(sums)
        .drop("_group", "_range", "_carried")
    )


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, rank_col: str = "place"
) -> DataFrame:
    """Return the top k rows, ranked from 1. Each task keeps only its local top k, avoiding a full sort."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
    )


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the top k rows of each group, ranked from 1.

    For k up to `spark.sql.optimizer.windowGroupLimitThreshold`, Spark limits each group to k rows per task before the
    shuffle, so a skewed group costs no more than any other.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return ranked.filter(F.col(rank_col) <= k)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], sequence_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by `sequence_cols` with nulls treated as oldest."""
    return top_k_per_group(
        df, keys, [desc(column) for column in sequence_cols], 1, "_place"
    ).drop("_place")
