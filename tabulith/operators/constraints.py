"""Database-style constraints that file-based tables do not enforce: keys, nullability, length and precision."""

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tabulith.errors import DataQualityError
from tabulith.functions.logic import all_of
from tabulith.operators.joins import join_skewed
from tabulith.runtime import union_all

# A rule takes a DataFrame and returns the rows that violate the constraint.
Rule = Callable[[DataFrame], DataFrame]


def find_duplicate_keys(
    df: DataFrame, columns: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their row count as `copies` and any extra aggregates. Keys with nulls are ignored."""
    non_null_df = df.filter(all_of(col(column).isNotNull() for column in columns))
    return (
        non_null_df.groupBy(*columns)
        .agg(count("*").alias("copies"), *extra_aggs)
        .filter("copies > 1")
    )


def unique(*columns: str) -> Rule:
    """Build a rule that reports every row with a duplicate key. Keys containing a null are allowed."""
    return lambda df: join_skewed(
        df, find_duplicate_keys(df, columns), columns, "left_semi"
    )


def not_null(column: str) -> Rule:
    return lambda df: df.filter(col(column).isNull())


def primary_key(column: str) -> Rule:
    return lambda df: not_null(column)(df).unionByName(unique(column)(df))


def foreign_key(
    column: str, parent_df: DataFrame, parent_column: str | None = None
) -> Rule:
    """Build a rule that reports rows with no matching key in the parent table. Nulls are allowed."""
    parent_keys_df = parent_df.select(col(parent_column or column).alias(column))
    return lambda df: join_skewed(
        df.filter(col(column).isNotNull()), parent_keys_df, column, "left_anti"
    )


def max_length(column: str, max_code_points: int) -> Rule:
    return lambda df: df.filter(length(column) > max_code_points)


def fits_decimal(column: str, precision: int, scale: int) -> Rule:
    """Build a rule that reports NaN and values that overflow `decimal(precision, scale)` after rounding."""
    overflow_threshold = float(
        10 ** (precision - scale) - Decimal(5).scaleb(-scale - 1)
    )
    return lambda df: df.filter(F.abs(column) >= overflow_threshold)


def find_violations(df: DataFrame, rules: Mapping[str, Rule]) -> DataFrame:
    """Return each invalid row once per violated rule, with the rule name in the `rule` column."""
    return union_all(
        rule(df).select(lit(name).alias("rule"), *df.columns)
        for name, rule in rules.items()
    )


def count_violations(
    df: DataFrame, violations_df: DataFrame, rules: Mapping[str, Rule]
) -> DataFrame:
    """Return the `checked` and `violations` row counts for each rule, including rules with no violations."""
    row_count = df.agg(count("*")).scalar()
    rule_counts = [
        struct(
            lit(name).alias("rule"), count_if(col("rule") == name).alias("violations")
        )
        for name in rules
    ]
    counts_df = violations_df.agg(array(*rule_counts).alias("lines")).select(
        inline("lines")
    )
    return counts_df.select("rule", row_count.alias("checked"), "violations")


def require_primary_key(df: DataFrame, column: str, table_name: str) -> int:
    """Raise DataQualityError if the column has nulls or duplicates. Return the row count, computed in the same pass."""
    key_counts_df = df.groupBy(column).agg(count("*").alias("copies"))
    is_invalid = col(column).isNull() | (col("copies") > 1)
    row_count, num_invalid, example = key_counts_df.agg(
        zeroifnull(F.sum("copies")),
        count_if(is_invalid),
        F.min(when(is_invalid, col(column))),
    ).first()
    if num_invalid:
        raise DataQualityError(
            f"{table_name}.{column} has {num_invalid} null or repeated keys, such as {example!r}."
        )
    return row_count


def require_row_count(df: DataFrame, expected: int, table_name: str) -> None:
    if (actual := df.count()) != expected:
        raise DataQualityError(
            f"{table_name} holds {actual} rows where {expected} were expected."
        )
