"""A property graph stored as two DataFrames, using joins for fixed-length pattern matching and bulk updates.

Nodes have `element_id`, `node_labels` and `node_name`; relationships have `element_id`, `rel_type`, `start_id` and
`end_id`. Any other column is a property. Nodes are selected with Column predicates, such as those built by `node`.
High-degree nodes are only joined to their relationships many-to-one, so adaptive query execution can handle the skew.
"""

import functools
import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    when,
)

from tabulith.functions.logic import any_of, holds, matching_condition_names
from tabulith.operators.changes import append_rows, update_where
from tabulith.operators.constraints import find_duplicate_keys
from tabulith.operators.joins import join_skewed
from tabulith.runtime import checkpoint_frame, checkpoint_join_keys, store, union_all

_ENDPOINT_COLUMNS = ["start_id", "end_id"]
_IDS_PER_PARTITION = 1 << 33
_ID_HEADROOM = 1 << 60


def node(label: str | None = None, name: str | None = None) -> Column:
    """Build a predicate that matches nodes by label, name, or both."""
    has_label = array_contains("node_labels", label) if label else lit(True)
    return has_label if name is None else has_label & (col("node_name") == name)


def label_set() -> Column:
    """Return a node's distinct labels, sorted and joined by ':', or an empty string if it has none."""
    return concat_ws(":", sort_array(array_distinct("node_labels")))


class NeighbourPattern(NamedTuple):
    """A single hop from a node. Without a `neighbour` predicate, the other endpoint does not have to exist."""

    rel_type: str
    neighbour: Column | None = None
    incoming: bool = False


def _matches_relationship(hop: NeighbourPattern) -> Column:
    return (col("rel_type") == hop.rel_type) & (col("incoming") == hop.incoming)


class RelationshipPattern(NamedTuple):
    """A relationship type with predicates on its start and end nodes."""

    start: Column
    rel_type: str
    end: Column


@dataclass(frozen=True)
class PropertyGraph:
    nodes: DataFrame
    relationships: DataFrame
    # Exported rows that are neither nodes nor relationships, passed through unchanged.
    others: DataFrame
    next_id: int | None = None

    @classmethod
    def from_elements(cls, elements: DataFrame) -> "PropertyGraph":
        """Build a graph from an export with one row per element, splitting on `kind`."""
        kind = col("kind")
        is_known = kind.isin("node", "relationship")
        return cls(
            elements.filter(kind == "node"),
            elements.filter(kind == "relationship"),
            elements.filter(~is_known),
        )

    def elements(self) -> DataFrame:
        return union_all([self.nodes, self.relationships, self.others])

    def census(self) -> DataFrame:
        """Return the count `n` of nodes per label set and of relationships per type."""
        node_items = self.nodes.select("kind", label_set().alias("item"))
        relationship_items = self.relationships.select(
            "kind", coalesce("rel_type", lit("")).alias("item")
        )
        return (
            node_items.union(relationship_items)
            .groupBy("kind", "item")
            .agg(count("*").alias("n"))
        )

    def _ids(self, condition: Column, name: str) -> DataFrame:
        return self.nodes.filter(condition).select(col("element_id").alias(name))

    def find(self, pattern: RelationshipPattern) -> DataFrame:
        """Return the relationships that match a pattern, including parallel relationships."""
        by_type = self.relationships.filter(col("rel_type") == pattern.rel_type)
        start_matches = by_type.join(
            self._ids(pattern.start, "start_id"), "start_id", "left_semi"
        )
        return start_matches.join(
            self._ids(pattern.end, "end_id"), "end_id", "left_semi"
        ).select(*by_type.columns)

    def _oriented(self, hops: Sequence[NeighbourPattern]) -> DataFrame:
        """Return relationships of the hops' types, oriented from the centre node to its neighbour."""

        def orient(incoming: bool) -> DataFrame:
            centre_col, neighbour_col = (
                reversed(_ENDPOINT_COLUMNS) if incoming else _ENDPOINT_COLUMNS
            )
            types = sorted({hop.rel_type for hop in hops if hop.incoming == incoming})
            return self.relationships.filter(col("rel_type").isin(types)).select(
                col(centre_col).alias("element_id"),
                col(neighbour_col).alias("neighbour_id"),
                "rel_type",
                lit(incoming).alias("incoming"),
            )

        return union_all(
            orient(incoming) for incoming in {hop.incoming for hop in hops}
        )

    def neighbours(self, hop: NeighbourPattern) -> DataFrame:
        """Return the node's `element_id`, `neighbour_id` and `neighbour_name` for each relationship matching a hop."""
        candidates = (
            self.nodes if hop.neighbour is None else self.nodes.filter(hop.neighbour)
        )
        names = candidates.selectExpr(
            "element_id AS neighbour_id", "node_name AS neighbour_name"
        )
        return (
            self._oriented([hop])
            .join(names, "neighbour_id")
            .select("element_id", "neighbour_id", "neighbour_name")
        )

    def degrees(
        self, centre: Column, hops: Mapping[str, NeighbourPattern]
    ) -> DataFrame:
        """Return the centre nodes with a relationship count column named after each hop.

        All hops share one join and one aggregation, so pattern bindings are counted without being enumerated.
        """
        filters = {
            name: hop.neighbour
            for name, hop in hops.items()
            if hop.neighbour is not None
        }
        candidates = self.nodes.filter(any_of(filters.values())).select(
            col("element_id").alias("neighbour_id"),
            *[cond.alias(name) for name, cond in filters.items()],
        )
        adjacency = self._oriented(list(hops.values())).join(
            candidates, "neighbour_id", "inner" if len(filters) == len(hops) else "left"
        )

        def count_matches(name: str, hop: NeighbourPattern) -> Column:
            return count_if(
                _matches_relationship(hop) & col(name)
                if name in filters
                else _matches_relationship(hop)
            ).alias(name)

        counts = adjacency.groupBy("element_id").agg(
            *[count_matches(name, hop) for name, hop in hops.items()]
        )
        return (
            self.nodes.filter(centre)
            .join(counts, "element_id", "left")
            .fillna(0, list(hops))
        )

    def match(
        self, centre: Column, patterns: Mapping[str, Sequence[NeighbourPattern]]
    ) -> DataFrame:
        """Return the centre nodes that match every hop of a `pattern`, with the match count in `bindings`."""
        names = {
            pattern: [f"{pattern}_{index}" for index in range(len(hops))]
            for pattern, hops in patterns.items()
        }
        hops = {
            name: hop
            for pattern in patterns
            for name, hop in zip(names[pattern], patterns[pattern])
        }
        binding_counts = {
            pattern: functools.reduce(operator.mul, map(col, names[pattern]))
            for pattern in patterns
        }
        counts = self.degrees(centre, hops).withColumns(binding_counts)
        return counts.unpivot(
            self.nodes.columns, list(patterns), "pattern", "bindings"
        ).filter("bindings > 0")

    def match_any(
        self,
        centre: Column,
        hops: Mapping[str, NeighbourPattern],
        predicates: Mapping[str, Column],
    ) -> DataFrame:
        """Return each combination of one neighbour per hop in which at least one satisfies its hop's predicate.

        Predicates are evaluated on the neighbour's name, held in a column named after the hop. All hops are resolved
        in one join, and only nodes with a matching neighbour are expanded. Each combination is generated by the first
        predicate it satisfies, so combinations that satisfy none are never built.
        """
        filters = {
            name: lit(True) if hop.neighbour is None else hop.neighbour
            for name, hop in hops.items()
        }
        candidates = self.nodes.filter(any_of(filters.values())).select(
            col("element_id").alias("neighbour_id"),
            "node_name",
            *[cond.alias(name) for name, cond in filters.items()],
        )
        matched_hops = matching_condition_names(
            {name: _matches_relationship(hop) & col(name) for name, hop in hops.items()}
        )
        adjacency = self._oriented(list(hops.values())).join(candidates, "neighbour_id")
        adjacency = store(
            adjacency.select(
                "element_id", "node_name", explode(matched_hops).alias("_arm")
            ),
            "arms",
        )
        is_match = any_of(
            (col("_arm") == name) & predicate for name, predicate in predicates.items()
        )
        matched_ids = (
            adjacency.withColumns(dict.fromkeys(hops, col("node_name")))
            .filter(is_match)
            .select("element_id")
        )
        pruned = store(
            join_skewed(adjacency, matched_ids.distinct(), "element_id", "left_semi"),
            "arms",
        )
        hop_dfs = {
            name: pruned.filter(col("_arm") == name).select(
                "element_id", col("node_name").alias(name)
            )
            for name in hops
        }
        branches = []
        for name, predicate in predicates.items():
            join_inputs = [
                hop_dfs[name].filter(predicate),
                *[df for other, df in hop_dfs.items() if other != name],
            ]
            branches.append(
                functools.reduce(
                    lambda acc, df: join_skewed(acc, df, "element_id"), join_inputs
                )
            )
            hop_dfs[name] = hop_dfs[name].filter(~holds(predicate))
        return join_skewed(union_all(branches), self.nodes.filter(centre), "element_id")

    def shared_property_values(
        self, name: str, labels: Sequence[str] = (), types: Sequence[str] = ()
    ) -> DataFrame:
        """Find duplicate values of a property within each `scope` (a node label or relationship type)."""
        scopes = {label: self.nodes.filter(node(label)) for label in labels}
        scopes.update(
            {
                rel_type: self.relationships.filter(col("rel_type") == rel_type)
                for rel_type in types
            }
        )
        elements = union_all(
            df.withColumn("scope", lit(scope)) for scope, df in scopes.items()
        )
        id_bounds = F.min("element_id").alias("first_id"), F.max("element_id").alias(
            "last_id"
        )
        return find_duplicate_keys(
            elements, ["scope", name], *id_bounds
        ).withColumnRenamed("copies", "elements")

    def _first_unused_id(self) -> int:
        if self.next_id is not None:
            return self.next_id
        min_id, max_id = (
            self.elements()
            .agg(F.min("element_id"), F.max("element_id"))
            .fillna(0)
            .first()
        )
        if max_id < (1 << 63) - _ID_HEADROOM:
            return max_id + 1
        if min_id > _ID_HEADROOM - (1 << 63):
            return min_id - _ID_HEADROOM
        raise OverflowError(
            "No unused element ids are left above or below those of the graph."
        )

    def _with_ids(self, df: DataFrame, kind: str) -> tuple[DataFrame, int]:
        """Assign unused ids without a shuffle, and checkpoint the rows so the ids stay stable across retries."""
        first_id = self._first_unused_id()
        created = checkpoint_frame(
            df.withColumns(
                {
                    "kind": lit(kind),
                    "element_id": monotonically_increasing_id() + first_id,
                }
            )
        )
        return created, first_id + created.rdd.getNumPartitions() * _IDS_PER_PARTITION

    def add_nodes(self, df: DataFrame) -> "PropertyGraph":
        """Create a node for each row of labels and properties, even if an identical node exists."""
        created, next_id = self._with_ids(df, "node")
        return replace(self, nodes=append_rows(self.nodes, created), next_id=next_id)

    def add_relationships(self, df: DataFrame) -> "PropertyGraph":
        """Create a relationship from each row's type, endpoints and properties."""
        created, next_id = self._with_ids(df, "relationship")
        return replace(
            self,
            relationships=append_rows(self.relationships, created),
            next_id=next_id,
        )

    def _wanted(self, patterns: Sequence[RelationshipPattern]) -> DataFrame:
        """Build candidate relationships as the Cartesian product of each pattern's start and end nodes.

        The product is partitioned on a grid with about one cell per core. Start nodes are replicated across a row and
        end nodes across a column, so large products are distributed and neither side has to fit in a single task.
        """
        size = math.isqrt(self.nodes.sparkSession.sparkContext.defaultParallelism) + 1

        def replicate_nodes(
            conditions: Sequence[Column], name: str, hash_axis: str, replica_axis: str
        ) -> DataFrame:
            pattern_indices = array_compact(
                array(*[when(cond, index) for index, cond in enumerate(conditions)])
            )
            bucketed = self.nodes.filter(any_of(conditions)).select(
                col("element_id").alias(name),
                explode(pattern_indices).alias("link"),
                pmod(F.hash("element_id"), lit(size)).alias(hash_axis),
            )
            return bucketed.withColumn(
                replica_axis, explode(sequence(lit(0), lit(size - 1)))
            )

        starts = replicate_nodes(
            [pattern.start for pattern in patterns],
            "start_id",
            "grid_row",
            "grid_column",
        )
        ends = replicate_nodes(
            [pattern.end for pattern in patterns], "end_id", "grid_column", "grid_row"
        )
        # A few nodes can produce many pairs, so partitions must not be coalesced based on input size.
        join_keys = ["link", "grid_row", "grid_column"]
        pairs = starts.repartition(size * size, *join_keys).join(
            ends.repartition(size * size, *join_keys), join_keys
        )
        return pairs.select(
            get(lit([pattern.rel_type for pattern in patterns]), col("link")).alias(
                "rel_type"
            ),
            *_ENDPOINT_COLUMNS,
        )

    def connect(self, *patterns: RelationshipPattern) -> "PropertyGraph":
        """Create a relationship from every start node to every end node of each pattern, even if one exists."""
        return self.add_relationships(self._wanted(patterns))

    def merge(
        self, pattern: RelationshipPattern, on_match: Mapping[str, Any]
    ) -> "PropertyGraph":
        """Upsert the pattern's relationships, setting the `on_match` properties only on those that already exist."""
        existing = checkpoint_frame(
            self.find(pattern).select("element_id", *_ENDPOINT_COLUMNS)
        )
        match_flags = existing.select("element_id", lit(True).alias("_existed"))
        updated = update_where(
            self.relationships.join(match_flags, "element_id", "left"),
            col("_existed"),
            on_match,
        )
        missing = self._wanted([pattern]).join(
            existing.select(*_ENDPOINT_COLUMNS).distinct(),
            _ENDPOINT_COLUMNS,
            "left_anti",
        )
        graph = replace(
            self,
            relationships=updated.drop("_existed"),
            next_id=self._first_unused_id(),
        )
        return graph.add_relationships(missing)

    def set_properties(
        self, condition: Column, values: Mapping[str, Any]
    ) -> "PropertyGraph":
        return replace(self, nodes=update_where(self.nodes, condition, values))

    def add_label(self, condition: Column, label: str) -> "PropertyGraph":
        labels = array_append(coalesce("node_labels", array()), label)
        return self.set_properties(
            condition & ~holds(node(label)), {"node_labels": labels}
        )

    def _without(self, relationships: DataFrame) -> "PropertyGraph":
        delete_ids = checkpoint_join_keys(relationships.select("element_id"))
        return replace(
            self,
            relationships=self.relationships.join(
                delete_ids, "element_id", "left_anti"
            ),
        )

    def disconnect(self, pattern: RelationshipPattern) -> "PropertyGraph":
        """Delete the relationships that match a pattern, keeping their nodes."""
        return self._without(self.find(pattern))

    def rename(self, pattern: RelationshipPattern, new_type: str) -> "PropertyGraph":
        """Replace matches with one `new_type` relationship, without properties, per node pair that lacks one."""
        matched = checkpoint_frame(
            self.find(pattern).select("element_id", *_ENDPOINT_COLUMNS)
        )
        existing_pairs = (
            self.relationships.filter(col("rel_type") == new_type)
            .select(*_ENDPOINT_COLUMNS)
            .distinct()
        )
        missing_pairs = (
            matched.select(*_ENDPOINT_COLUMNS)
            .distinct()
            .join(existing_pairs, _ENDPOINT_COLUMNS, "left_anti")
        )
        graph = self.add_relationships(
            missing_pairs.withColumn("rel_type", lit(new_type))
        )
        return replace(
            graph,
            relationships=graph.relationships.join(matched, "element_id", "left_anti"),
        )

    def detach_delete(self, nodes: DataFrame) -> "PropertyGraph":
        """Delete nodes together with all of their incoming and outgoing relationships."""
        delete_ids = checkpoint_join_keys(nodes.select("element_id"))
        relationships = self.relationships
        for endpoint in _ENDPOINT_COLUMNS:
            relationships = relationships.join(
                delete_ids.toDF(endpoint), endpoint, "left_anti"
            )
        return replace(
            self,
            nodes=self.nodes.join(delete_ids, "element_id", "left_anti"),
            relationships=relationships,
        )
