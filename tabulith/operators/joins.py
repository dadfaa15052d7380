"""Joins for skewed data, where a single key may account for a large share of the rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tabulith.functions import ColumnOrName
from tabulith.runtime import is_broadcastable

# Salt buckets per key, chosen so that one 64-bit mask can record which buckets a key uses.
NUM_SALT_BUCKETS = 64


def join_skewed(
    df: DataFrame, other: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a hot key only if both sides come directly from a shuffle and the next operator does not rely on the
    join's partitioning. Next to an aggregation or another join on the same keys, it skips that shuffle instead and
    processes the hot key in one task. Adding a hash of the keys as a join key gives the join its own partitioning.
    A small side is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_hash = F.hash(*[col(key).try_cast(df.schema[key].dataType) for key in keys])
    left, right = (side.withColumn("_route", key_hash) for side in (df, other))
    return left.join(right, [*keys, "_route"], how).drop("_route")


def join_salted(
    df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    how: str = "inner",
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join, salting every key of `df` with a hash of `salt_by`.

    Rows of `other` are replicated only to the salts their key uses, so rare keys cost no more than in a plain join.
    AQE may split the salted keys further. `df` is scanned twice, unless `other` is within the session's broadcast
    threshold, in which case `df` is not shuffled at all.
    """
    if is_broadcastable(other):
        return df.join(broadcast(other), list(keys), how)
    salted = _add_salt(df, salt_by)
    other_with_masks = (
        salted.groupBy(*keys).agg(_salt_bitmask()).join(other, list(keys))
    )
    return salted.join(_explode_salts(other_with_masks), [*keys, "_salt"], how).drop(
        "_salt"
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    aggregates: Mapping[str, Column],
    having: Column | None = None,
) -> DataFrame:
    """Add group aggregates to every row, like a window function but without moving a whole group into one task.

    Rows with a null key and groups whose aggregates fail `having` are dropped. `df` is scanned twice.
    """
    salted = _add_salt(df, salt_by)
    groups = salted.groupBy(*keys).agg(
        _salt_bitmask(), *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return salted.join(
        _explode_salts(groups if having is None else groups.filter(having)),
        [*keys, "_salt"],
    ).drop("_salt")


def _add_salt(df: DataFrame, salt_by: ColumnOrName) -> DataFrame:
    return df.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(NUM_SALT_BUCKETS)).cast("int")
    )


def _salt_bitmask() -> Column:
    return F.expr("bit_or(shiftleft(1L, _salt))").alias("_salts")


def _explode_salts(groups: DataFrame) -> DataFrame:
    salts = F.filter(
        sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)),
        lambda salt: bit_get("_salts", salt) == 1,
    )
    return groups.withColumn("_salt", explode(salts)).drop("_salts")
