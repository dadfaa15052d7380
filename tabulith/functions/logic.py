"""Column expressions for combining predicates and mapping values to labels."""

import functools
import operator
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    create_map,
    lit,
    try_element_at,
    when,
)

from tabulith.functions import ColumnOrName, as_column


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions, lit(False))


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def recode(
    value: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up a value in `mapping`, returning `default` for null or unmapped values."""
    lookup_map = create_map(*[lit(item) for pair in mapping.items() for item in pair])
    return coalesce(try_element_at(lookup_map, as_column(value)), lit(default))


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true. Explode it to process overlapping slices in one scan."""
    return array_compact(
        array(*[when(condition, name) for name, condition in conditions.items()])
    )
