"""Query, project and update collections of nested documents.

Predicates are ordinary Column expressions. A missing field is null, so a comparison on it never matches.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count,
    count_if,
    get,
    inline,
    lit,
    struct,
    to_variant_object,
    when,
)
from pyspark.sql.types import DataType, NumericType, StructType, VariantType

from tabulith.functions import quoted
from tabulith.functions.logic import any_of, holds
from tabulith.functions.numbers import inside, nan_to_null
from tabulith.operators.changes import delete_where
from tabulith.operators.joins import join_salted
from tabulith.operators.ordering import top_k_per_group
from tabulith.runtime import create_small_frame, union_all


def at(path: str) -> Column:
    """Return the value at a dotted path like 'geo.coordinates.0', or null if a level or array element is missing."""
    root, *segments = path.split(".")
    value = col(root)
    for segment in segments:
        value = get(value, int(segment)) if segment.isdigit() else value[segment]
    return value


def in_bounding_box(
    coordinates: str, longitudes: tuple[float, float], latitudes: tuple[float, float]
) -> Column:
    """Check whether a [longitude, latitude] array lies strictly inside a bounding box."""
    return inside(at(f"{coordinates}.0"), *longitudes) & inside(
        at(f"{coordinates}.1"), *latitudes
    )


@dataclass(frozen=True)
class Search:
    where: Column
    sort_by: str | None = None


def run_searches(
    documents: DataFrame, key: str, searches: Mapping[str, Search], limit: int = 3
) -> DataFrame:
    """Run several searches together, returning the first `limit` results and the total `matches` count for each.

    Results are ordered by numeric `sort_value`, with null and NaN first, and then by key.
    """

    def build_hit(name: str, search: Search) -> Column:
        value = nan_to_null(at(search.sort_by)) if search.sort_by else lit(None)
        return when(
            search.where,
            struct(lit(name).alias("search"), value.cast("double").alias("sort_value")),
        )

    hits = (
        documents.filter(any_of(search.where for search in searches.values()))
        .select(
            key,
            inline(
                array(*[build_hit(name, search) for name, search in searches.items()])
            ),
        )
        .filter("search IS NOT NULL")
    )
    hit_counts = hits.groupBy("search").agg(count("*").alias("matches"))
    top_hits = top_k_per_group(hits, ["search"], ["sort_value", key], limit)
    return top_hits.join(hit_counts, "search").select(
        "search", "place", key, "sort_value", "matches"
    )


def select_paths(documents: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Select the fields at the given dotted paths, preserving their nesting. A null parent stays null."""

    def select_fields(
        get_field: Callable[[str], Column], paths: Sequence[str]
    ) -> list[Column]:
        subpaths_by_root: dict[str, list[str]] = {}
        for path in paths:
            root, _, subpath = path.partition(".")
            subpaths_by_root.setdefault(root, []).append(subpath)
        return [
            prune_struct(get_field(root), subpaths).alias(root)
            for root, subpaths in subpaths_by_root.items()
        ]

    def prune_struct(value: Column, paths: Sequence[str]) -> Column:
        return (
            value
            if "" in paths
            else when(value.isNotNull(), struct(*select_fields(value.getField, paths)))
        )

    return documents.select(*select_fields(col, paths))


@dataclass(frozen=True)
class Collection:
    """Documents identified by `key`, with named subcollections whose documents reference their parent's key.

    Each child is a separate document, so no single row or task has to hold all of a parent's children.
    """

    documents: DataFrame
    key: str
    subcollections: Mapping[str, DataFrame]


def nest_children(
    parents: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> Collection:
    """Attach each child table as a subcollection, keeping parents without children and dropping orphan rows."""
    subcollections = {
        name: join_salted(
            child_df, parents.select(key), [key], struct(*child_df.columns), "left_semi"
        )
        for name, child_df in children.items()
    }
    return Collection(parents, key, subcollections)


def observe_count(documents: DataFrame, observation: Observation) -> DataFrame:
    """Attach an observation that counts the documents during the first action."""
    return documents.observe(observation, count("*").alias("documents"))


def count_nested(
    collection: Collection, observations: Mapping[str, Observation] | None = None
) -> DataFrame:
    """Return one row with a `parents` count and a count column named after each subcollection.

    If `observations` has a completed observation (see `observe_count`) for each of those names, nothing is rescanned.
    """
    if observations:
        counts = {
            name: observations[name].get["documents"]
            for name in ["parents", *collection.subcollections]
        }
        schema = ", ".join(f"{quoted(name)} bigint" for name in counts)
        return create_small_frame(
            collection.documents.sparkSession, [list(counts.values())], schema
        )
    child_counts = [
        df.agg(count("*")).scalar().alias(name)
        for name, df in collection.subcollections.items()
    ]
    return collection.documents.agg(count("*").alias("parents")).select(
        "parents", *child_counts
    )


def _assign(
    old: Column,
    old_type: DataType | None,
    path: Sequence[str],
    condition: Column,
    new: Column,
    new_type: DataType,
) -> Column:
    """Set the field at `path` in `old` where the condition is true. `old_type` is None if `old` does not exist yet."""
    if not path:
        both_numeric = isinstance(old_type, NumericType) and isinstance(
            new_type, NumericType
        )
        if (
            old_type
            and old_type.typeName() != new_type.typeName() != "void"
            and not both_numeric
        ):
            old, new = _as_variant(old, old_type), _as_variant(new, new_type)
        return when(condition, new).otherwise(old)
    if old_type and not isinstance(old_type, StructType):
        raise ValueError(
            f"Cannot set the field {path[0]!r} inside a value of type {old_type.simpleString()}."
        )
    field_types = {field.name: field.dataType for field in old_type or ()}
    fields = {name: old[name] for name in field_types}
    name, *subpath = path
    fields[name] = _assign(
        fields.get(name, lit(None)),
        field_types.get(name),
        subpath,
        condition,
        new,
        new_type,
    )
    return when(
        condition | old.isNotNull(),
        struct(*[value.alias(name) for name, value in fields.items()]),
    )


def _as_variant(value: Column, data_type: DataType) -> Column:
    is_nested = data_type.typeName() in ("struct", "array", "map")
    return to_variant_object(value) if is_nested else value.cast(VariantType())


def set_fields(
    documents: DataFrame, condition: Column, values: Mapping[str, Any]
) -> DataFrame:
    """Set fields at dotted paths in all matching documents, creating missing fields and their parents.

    A field assigned a value of a different type becomes a variant, so each document keeps its own type.
    """
    updated = documents.withColumn("_matched", condition)
    for path, value in values.items():
        root, *subpath = path.split(".")
        types = {field.name: field.dataType for field in updated.schema}
        new = lit(value)
        old = col(root) if root in types else lit(None)
        new_type = updated.select(new).schema[0].dataType
        updated = updated.withColumn(
            root, _assign(old, types.get(root), subpath, col("_matched"), new, new_type)
        )
    return updated.drop("_matched")


def append_to_array(array_path: str, value: Any) -> Column:
    """Append a value to the array at a dotted path, creating the array if it is null."""
    return coalesce(array_append(at(array_path), value), array(lit(value)))


def restrict_to_first_match(
    documents: DataFrame, key: str, condition: Column
) -> Column:
    """Return a predicate that selects only the matching document with the smallest key."""
    (min_key,) = documents.filter(condition).agg(F.min(key)).first()
    return col(key) == lit(min_key)


@dataclass(frozen=True)
class Insert:
    documents: DataFrame


@dataclass(frozen=True)
class Update:
    where: Column
    values: Mapping[str, Any]
    first_only: bool = False


@dataclass(frozen=True)
class Delete:
    where: Column
    first_only: bool = False


Change = Insert | Update | Delete


@dataclass(frozen=True)
class AppliedChanges:
    """All documents, including deleted ones, with one flag column per change marking the documents it affected."""

    flagged: DataFrame
    changes: Sequence[str]

    def documents(self, observation: Observation | None = None) -> DataFrame:
        """Return the updated documents. An `observation` collects the flag counts, saving `report` a scan."""
        df = (
            self.flagged.observe(observation, *self._counts())
            if observation
            else self.flagged
        )
        return delete_where(df, col("_deleted")).drop("_deleted", *self._flags())

    def report(self, observation: Observation | None = None) -> DataFrame:
        """Count affected `documents` per `step` and `change`, using a completed observation or a single scan."""
        if observation:
            counts = self.flagged.sparkSession.range(1).withColumns(
                {flag: lit(n) for flag, n in observation.get.items()}
            )
        else:
            counts = self.flagged.agg(*self._counts())
        report_rows = [
            struct(lit(step), lit(name), flag).cast(
                "struct<step: int, change: string, documents: bigint>"
            )
            for step, (name, flag) in enumerate(zip(self.changes, self._flags()), 1)
        ]
        return counts.select(inline(array(*report_rows)))

    def _flags(self) -> list[str]:
        return [_change_flag_name(step) for step in range(len(self.changes))]

    def _counts(self) -> list[Column]:
        return [count_if(flag).alias(flag) for flag in self._flags()]


def _change_flag_name(step: int) -> str:
    return f"_touched_{step}"


def apply_changes(
    documents: DataFrame, key: str, changes: Mapping[str, Change]
) -> AppliedChanges:
    """Apply named changes in order in a single pass. Each `first_only` change runs a key lookup beforehand."""
    documents = documents.withColumn("_deleted", lit(False))
    not_deleted = ~holds(col("_deleted"))
    for step, change in enumerate(changes.values()):
        if isinstance(change, Insert):
            documents = union_all(
                [
                    documents,
                    change.documents.withColumn(_change_flag_name(step), lit(True)),
                ]
            )
            continue
        condition = change.where & not_deleted
        if change.first_only:
            condition = restrict_to_first_match(documents, key, condition) & not_deleted
        documents = documents.withColumn(_change_flag_name(step), condition)
        values = change.values if isinstance(change, Update) else {"_deleted": True}
        documents = set_fields(documents, col(_change_flag_name(step)), values)
    return AppliedChanges(documents, list(changes))
