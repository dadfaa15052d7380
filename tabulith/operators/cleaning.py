"""Detect and remove duplicate rows, incomplete rows and rare values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    sequence,
    sha2,
    struct,
    substr,
    unhex,
)

from tabulith.functions import quoted
from tabulith.functions.logic import all_of, any_of
from tabulith.functions.numbers import is_finite
from tabulith.operators.joins import join_skewed
from tabulith.runtime import checkpoint_frame


def is_complete(
    df: DataFrame, columns: Sequence[str] | None = None, *, how: str = "all"
) -> Column:
    """Check that all columns or nested fields (at least one with `how="any"`) are non-null and finite."""
    paths = list(columns or map(quoted, df.columns))
    conditions = [
        is_finite(path) if data_type in ("float", "double") else col(path).isNotNull()
        for path, (_, data_type) in zip(paths, df.select(*paths).dtypes)
    ]
    return {"all": all_of, "any": any_of}[how](conditions)


def distinct_complete_rows(df: DataFrame) -> DataFrame:
    """Return the distinct rows that have no null, NaN or infinite values."""
    return df.filter(is_complete(df)).distinct()


def deduplicate_ignoring_serial(df: DataFrame, serial_col: str) -> DataFrame:
    """Deduplicate on all columns except `serial_col`, keeping the lowest serial number."""
    dedup_cols = [quoted(column) for column in df.columns if column != serial_col]
    return (
        df.groupBy(*dedup_cols)
        .agg(F.min(quoted(serial_col)).alias(serial_col))
        .select(*map(quoted, df.columns))
    )


def audit_duplicates(
    df: DataFrame, serial_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count exact duplicates and additional duplicates that differ only in `serial_col`. Nulls compare as equal."""
    dedup_cols = [quoted(column) for column in df.columns if column != serial_col]
    exact_counts_df = df.groupBy(*dedup_cols, quoted(serial_col)).agg(
        count("*").alias("_copies")
    )
    groups_df = exact_counts_df.groupBy(*dedup_cols).agg(
        F.sum("_copies").alias("_rows"), count("*").alias("_serials")
    )
    return groups_df.groupBy(*by).agg(
        F.sum("_rows").alias("row_count"),
        F.sum(col("_rows") - col("_serials")).alias("exact_duplicates"),
        F.sum(col("_serials") - 1).alias("hidden_duplicates"),
        count("*").alias("distinct_rows"),
        F.max("_rows").alias("largest_group"),
    )


def flag_containing(
    df: DataFrame,
    patterns_df: DataFrame,
    column: str,
    group_cols: Sequence[str],
    flag_col: str,
) -> DataFrame:
    """Flag rows whose `column` contains, as a literal substring, a pattern with the same `group_cols` values.

    To avoid pairwise comparisons, each string is exploded into substrings of the same lengths as its group's
    patterns. These are matched with an equi-join, which distributes a skewed group across all tasks.
    """
    group_key = struct(lit(0), *group_cols).alias("_group")
    lookup_df = patterns_df.select(group_key, col(column).alias("_piece")).distinct()
    lengths_df = lookup_df.groupBy("_group").agg(
        collect_set(length("_piece")).alias("_lengths")
    )
    # Identify each string by its hash to avoid shuffling the full text once per substring.
    hashed_df = df.select("*", group_key, unhex(sha2(column, 256)).alias("_digest"))
    substrings_df = (
        join_skewed(hashed_df, lengths_df, "_group")
        .select("_group", "_digest", column, explode("_lengths").alias("_length"))
        .filter(col("_length") <= length(column))
        .withColumn(
            "_start", explode(sequence(lit(1), length(column) - col("_length") + 1))
        )
        .select(
            "_group", "_digest", substr(column, "_start", "_length").alias("_piece")
        )
    )
    matches_df = (
        substrings_df.join(lookup_df, ["_group", "_piece"], "left_semi")
        .select("_group", "_digest")
        .distinct()
    )
    flagged_df = hashed_df.join(
        matches_df.withColumn(flag_col, lit(True)), ["_group", "_digest"], "left"
    )
    return flagged_df.select(*df.columns, col(flag_col).isNotNull().alias(flag_col))


def find_frequent_names(
    df: DataFrame, name_col: str, group_cols: Sequence[str] = (), min_count: int = 3
) -> DataFrame:
    """Return names with at least `min_count` rows in their group, with `row_count` and a `contains_rare` flag."""
    counts_df = checkpoint_frame(
        df.groupBy(*group_cols, name_col).agg(count("*").alias("row_count"))
    )
    is_rare = col("row_count") < min_count
    return flag_containing(
        counts_df.filter(~is_rare),
        counts_df.filter(is_rare),
        name_col,
        group_cols,
        "contains_rare",
    )


def exclude_rare(
    df: DataFrame,
    name_col: str,
    group_cols: Sequence[str] = (),
    min_count: int = 3,
    *,
    by_substring: bool = False
) -> DataFrame:
    """Drop rows with a null or rare name. With `by_substring`, also drop names that contain a rare name."""
    if by_substring:
        frequent_df = find_frequent_names(df, name_col, group_cols, min_count).filter(
            "NOT contains_rare"
        )
    else:
        frequent_df = (
            df.groupBy(*group_cols, name_col)
            .agg(count("*").alias("row_count"))
            .filter(col("row_count") >= min_count)
        )
    return join_skewed(df, frequent_df, [*group_cols, name_col], "left_semi").select(
        *df.columns
    )
