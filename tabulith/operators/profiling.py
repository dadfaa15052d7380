"""Table profiling: shape, completeness, value frequencies, distributions and correlations."""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    covar_pop,
    desc_nulls_last,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tabulith.functions import quoted
from tabulith.functions.logic import any_of
from tabulith.functions.numbers import is_finite
from tabulith.operators.joins import join_skewed
from tabulith.operators.ordering import add_running_totals
from tabulith.runtime import create_small_frame

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def aggregate_report_rows(
    df: DataFrame, row_specs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one report row per mapping of named aggregates in a single pass, even if the input is empty."""
    structs = [
        struct(*[expr.alias(name) for name, expr in spec.items()]) for spec in row_specs
    ]
    return df.agg(array(*structs).alias("lines")).select(inline("lines"))


def get_table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with `row_count`, `column_count`, `column_names` and `null_cells`."""
    non_null_cells = sum(count(quoted(name)) for name in df.columns)
    return df.agg(
        count("*").alias("row_count"),
        lit(len(df.columns)).alias("column_count"),
        lit(",".join(df.columns)).alias("column_names"),
        (count("*") * len(df.columns) - non_null_cells).alias("null_cells"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's type, count of `present` (non-null, non-NaN) values, and their exact distinct count.

    `total_length` is the total number of code points in a string column and is null for other types.
    """
    # Unpivot into one value column per data type so that all columns share a single narrow aggregation.
    types = list(dict.fromkeys(["string", *(data_type for _, data_type in df.dtypes)]))
    value_columns = [f"value_{index}" for index in range(len(types))]

    def build_stack_args(position: int, name: str, data_type: str) -> str:
        value = (
            f"nanvl({quoted(name)}, NULL)"
            if data_type in ("float", "double")
            else quoted(name)
        )
        return ", ".join(
            [
                str(position),
                *(value if t == data_type else f"CAST(NULL AS {t})" for t in types),
            ]
        )

    stack_args = ", ".join(
        build_stack_args(position, *column) for position, column in enumerate(df.dtypes)
    )
    unpivoted = df.selectExpr(
        f"stack({len(df.columns)}, {stack_args}) AS (position, {', '.join(value_columns)})"
    )
    is_present = any_of(col(name).isNotNull() for name in value_columns)
    counts = (
        unpivoted.groupBy("position", *value_columns)
        .count()
        .groupBy("position")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_present, col("count"))).alias("present"),
            count_if(is_present).alias("distinct_count"),
            F.sum(length(value_columns[0]) * col("count")).alias("total_length"),
        )
    )
    schema_rows = [(position, *column) for position, column in enumerate(df.dtypes)]
    schema_df = create_small_frame(
        df.sparkSession,
        schema_rows,
        "position int, column_name string, data_type string",
    )
    profile = schema_df.join(counts, "position", "left").drop("position").fillna(0)
    return profile.withColumn(
        "total_length", when(col("data_type") == "string", col("total_length"))
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each non-null value per column in a single scan, returning `column_name`, `value` and `n`."""
    string_df = df.select(
        *[col(quoted(name)).cast("string").alias(name) for name in columns]
    )
    unpivoted = string_df.unpivot([], None, "column_name", "value").filter(
        "value IS NOT NULL"
    )
    return unpivoted.groupBy("column_name", "value").agg(count("*").alias("n"))


def unpivot_finite_values(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot numeric columns into `measure` and `value`, keeping only finite values."""
    numeric_df = df.select(
        *[col(quoted(name)).cast("double").alias(name) for name in measures]
    )
    return numeric_df.unpivot([], None, "measure", "value").filter(is_finite("value"))


def compute_exact_quantiles(
    df: DataFrame, group_key: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute linearly interpolated quantiles of `value` for each group.

    Spark's `percentile` collects all distinct values of a group in one task. This keeps them distributed and uses a
    cumulative count to find the values at the required positions.
    """
    counts = df.groupBy(group_key, "value").agg(count("*").alias("copies"))
    cumulative_counts = add_running_totals(
        counts, ["value"], {"passed": "copies"}, within=[group_key]
    )
    group_sizes = cumulative_counts.groupBy(group_key).agg(F.sum("copies").alias("n"))

    def value_at(position: Column) -> Column:
        return F.min(when(col("passed") > position, col("value")))

    def interpolate_quantile(fraction: float) -> Column:
        position = (col("n") - 1) * fraction
        low = value_at(floor(position))
        high = value_at(ceil(position))
        return low + (high - low) * (position - floor(position))

    quantile_exprs = [
        interpolate_quantile(fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    return (
        join_skewed(cumulative_counts, group_sizes, group_key)
        .groupBy(group_key, "n")
        .agg(*quantile_exprs)
        .drop("n")
    )


def describe(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Summarise each measure's finite values: count, mean, sample standard deviation, min, max and exact quartiles."""

    def build_aggregates(name: str) -> dict[str, Column]:
        value = when(is_finite(quoted(name)), col(quoted(name)).cast("double"))
        return {
            "measure": lit(name),
            "n": count(value),
            "mean": avg(value),
            "std": stddev_samp(value),
            "minimum": F.min(value),
            "maximum": F.max(value),
        }

    stats = aggregate_report_rows(df, [build_aggregates(name) for name in measures])
    quartiles = compute_exact_quantiles(
        unpivot_finite_values(df, measures), "measure", QUARTILES
    )
    return stats.join(quartiles, "measure", "left").select(
        "measure", "n", "mean", "std", "minimum", *QUARTILES, "maximum"
    )


def compute_histogram(
    df: DataFrame, measures: Sequence[str], bins: int = 10
) -> DataFrame:
    """Count each measure's finite values in equal-width bins, keeping empty bins. The last bin is right-inclusive."""
    values = unpivot_finite_values(df, measures)
    padding = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    ranges = values.groupBy("measure").agg(
        (F.min("value") - padding).alias("low"),
        (F.max("value") + padding).alias("high"),
    )
    low = col("low")
    width = col("high") - col("low")
    bin_index = least(
        floor(try_divide(col("value") - low, width) * bins), lit(bins - 1)
    ).cast("int")
    # Safe to broadcast: `ranges` has one row per measure regardless of input size.
    counts = (
        values.join(broadcast(ranges), "measure")
        .groupBy("measure", bin_index.alias("bin"))
        .count()
    )
    all_bins = ranges.withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
    return all_bins.join(counts, ["measure", "bin"], "left").select(
        "measure",
        "bin",
        (low + width * col("bin") / bins).alias("lower_edge"),
        (low + width * (col("bin") + 1) / bins).alias("upper_edge"),
        zeroifnull("count").alias("n"),
    )


def pearson(left: Column, right: Column) -> Column:
    """Aggregate the Pearson correlation of two non-null columns. A constant column yields null instead of an error."""
    r = covar_pop(left, right) / (stddev_pop(left) * stddev_pop(right))
    both_vary = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
    return when(both_vary, greatest(lit(-1.0), least(lit(1.0), r)))


def compute_correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return `target`, `feature` and `r` for every ordered pair of measures in one pass. Assumes no missing values."""
    columns = {name: col(quoted(name)) for name in measures}
    r = {
        (name, name): when(F.min(column) < F.max(column), 1.0)
        for name, column in columns.items()
    }
    for left, right in itertools.combinations(measures, 2):
        r[left, right] = r[right, left] = pearson(columns[left], columns[right])
    row_specs = [
        {"target": lit(target), "feature": lit(feature), "r": r[target, feature]}
        for target, feature in r
    ]
    return aggregate_report_rows(df, row_specs)


def rank_correlations(matrix: DataFrame) -> DataFrame:
    """Add `place`, each feature's rank within its target by descending signed correlation."""
    rank_window = Window.partitionBy("target").orderBy(desc_nulls_last("r"), "feature")
    return matrix.withColumn("place", row_number().over(rank_window))
