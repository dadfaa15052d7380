"""Numeric column expressions that safely handle NaN, infinities and division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    isnan,
    lit,
    nanvl,
    translate,
    try_divide,
)

from tabulith.functions import ColumnOrName, as_column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for either infinity and for NaN, which Spark orders above infinity. Null input returns null."""
    return F.abs(value) < float("inf")


def nan_to_null(value: ColumnOrName) -> Column:
    return nanvl(value, lit(None))


def is_greater_than(value: ColumnOrName, bound: float | Column) -> Column:
    """Check whether value > bound. Unlike a plain Spark comparison, this returns false for NaN."""
    return (as_column(value) > bound) & ~isnan(value)


def inside(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Check whether a value is strictly between the bounds, returning false for NaN."""
    value = as_column(value)
    return (value > lower_bound) & (value < upper_bound)


def threshold_label(score: ColumnOrName, threshold: float = 0.5) -> Column:
    """Binarise a score: 1 if strictly above the threshold, null if null, otherwise 0."""
    return is_greater_than(score, threshold).cast("int")


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return numerator / denominator, or 0 if the denominator is zero or either input is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the percentage, rounded half to even. Multiplying before dividing keeps ties exact: 23 of 40 gives 58."""
    return bround(try_divide(as_column(numerator) * 100, denominator)).cast("int")


def parse_number(
    text: ColumnOrName, data_type: str = "bigint", marks: str = ",<"
) -> Column:
    """Remove the characters in `marks` from text such as '1,234' or '<10' and cast it. Fails if still non-numeric."""
    return translate(text, marks, "").cast(data_type)
