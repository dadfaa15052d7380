"""Inserts, updates, deletes and SCD Type 2 merges. Each function returns the updated table without saving it."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    first,
    inline,
    lit,
    raise_error,
    struct,
    when,
)

from tabulith.functions import quoted
from tabulith.functions.logic import any_of, holds
from tabulith.operators.joins import join_skewed
from tabulith.runtime import store


def append_rows(table: DataFrame, source: DataFrame) -> DataFrame:
    """Append rows, cast to the table's schema. Missing columns are set to null; unknown columns raise ValueError."""
    if unknown_cols := set(source.columns) - set(table.columns):
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}.")
    cast_df = source.withColumns(
        {
            name: col(quoted(name)).cast(table.schema[name].dataType)
            for name in source.columns
        }
    )
    return table.unionByName(cast_df, allowMissingColumns=True)


def add_columns(table: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Add any columns in `dtypes` that are missing from the table, filled with nulls."""
    missing_cols = {
        name: data_type
        for name, data_type in dtypes.items()
        if name not in table.columns
    }
    return table.withColumns(
        {name: lit(None).cast(data_type) for name, data_type in missing_cols.items()}
    )


def update_where(
    table: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set columns to literals or expressions where the condition is true. All are evaluated on the original row."""
    return table.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Delete rows where the condition is true. Rows where it evaluates to null are kept."""
    return table.filter(~holds(condition))


def overwrite_by_key(
    table: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key: replace all rows whose key appears in the source, and keep the rest."""
    return join_skewed(
        table, source.select(*keys).distinct(), keys, "left_anti"
    ).unionByName(source)


def _merge_columns(
    table: DataFrame,
    source: DataFrame,
    key: str,
    resolve: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    """Merge each non-key source column into the table as `resolve(old_value, source_value, matched)`.

    Columns missing from the table are added. The job fails if a row matches multiple source rows.
    """
    dtypes = {name: data_type for name, data_type in source.dtypes if name != key}
    grouped_source_df = source.groupBy(key).agg(
        count("*").alias("_matches"),
        struct(*[first(name).alias(name) for name in dtypes]).alias("_source"),
    )
    match_error = raise_error(
        concat(lit(f"Several source rows match {key} "), col(key).cast("string"))
    )
    matched = col("_matches").isNotNull()
    updates = {
        name: when(col("_matches") > 1, match_error).otherwise(
            resolve(col(name), col("_source")[name], matched)
        )
        for name in dtypes
    }
    target_df = add_columns(table, dtypes)
    return (
        join_skewed(target_df, grouped_source_df, key, "left")
        .withColumns(updates)
        .select(*target_df.columns)
    )


def overwrite_matched(table: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Update matched rows with source values, including nulls. Unmatched rows are unchanged."""
    return _merge_columns(
        table, source, key, lambda old, new, matched: when(matched, new).otherwise(old)
    )


def fill_missing(table: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Fill nulls with values from the matching source row."""
    return _merge_columns(
        table, source, key, lambda old, new, matched: coalesce(old, new)
    )


def overwrite_all(table: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Update matched rows with source values, and set those columns to null in unmatched rows."""
    return _merge_columns(table, source, key, lambda old, new, matched: new)


@dataclass(frozen=True)
class Scd2MergeResult:
    merged: DataFrame
    changes: int


def merge_scd2(
    history_df: DataFrame,
    stage_fn: Callable[[DataFrame], DataFrame],
    tracked_cols: Sequence[str],
    now: datetime,
) -> Scd2MergeResult:
    """Expire each current version in which a tracked column changes from null to non-null, and append a new version.

    `history_df` must have the columns `effective_time`, `discontinue_time` and `status_flag`. `stage_fn` must return
    one staged row per input row and pass through unknown columns, as the merge functions above do. It is called once,
    on current versions only. A version expires one second before the next one takes effect.
    """

    def to_time_literal(timestamp: datetime) -> Column:
        return lit(timestamp.isoformat()).cast(
            history_df.schema["effective_time"].dataType
        )

    # Keep the original version in a struct on its staged row, so duplicate versions need no unique join key.
    staged_df = stage_fn(
        history_df.filter("status_flag").withColumn("_before", struct("*"))
    )
    original = col("_before")
    is_changed = any_of(
        original[column].isNull() & col(column).isNotNull() for column in tracked_cols
    )
    expired_version = original.withField(
        "discontinue_time", to_time_literal(now - timedelta(seconds=1))
    ).withField("status_flag", lit(False))
    new_version = (
        struct(*history_df.columns)
        .withField("effective_time", to_time_literal(now))
        .withField(
            "discontinue_time",
            lit(None).cast(history_df.schema["discontinue_time"].dataType),
        )
    )
    versions = when(is_changed, array(expired_version, new_version)).otherwise(
        array(original)
    )
    versions_df = store(
        staged_df.select(is_changed.alias("changed"), versions.alias("versions")),
        "staged_versions",
    )
    merged_df = delete_where(history_df, col("status_flag")).unionByName(
        versions_df.select(inline("versions"))
    )
    return Scd2MergeResult(merged_df, versions_df.filter("changed").count())
