"""Editorial changes to the recipe graph, applied individually or as a single script."""

import logging

from pyspark.sql import DataFrame

from tabulith.operators.graph import (
    NeighbourPattern,
    RelationshipPattern,
    PropertyGraph,
    node,
)
from tabulith.plans.recipes.searches import authorship
from tabulith.runtime import create_small_frame
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

GRAPH_TABLE = "recipe_graph"
NEW_NODES = {
    "Recipe": "Coffee cake",
    "Ingredient": "chocolate",
    "Collection": "Birthday",
    "Author": "New Cook",
    "DietType": "Nut-free",
}
MAX_PRUNED_INGREDIENTS = 8


def add_elements(graph: PropertyGraph) -> PropertyGraph:
    """Create one node per label, and link 'House stew' to a collection, a diet type, an ingredient and an author."""
    rows = [([label], name) for label, name in NEW_NODES.items()]
    stew = node("Recipe", "House stew")
    new_nodes = create_small_frame(
        graph.nodes.sparkSession, rows, "node_labels array<string>, node_name string"
    )
    return graph.add_nodes(new_nodes).connect(
        RelationshipPattern(stew, "COLLECTION", node("Collection", "Comfort food")),
        RelationshipPattern(stew, "DIET_TYPE", node("DietType", "Low-sugar")),
        RelationshipPattern(
            stew, "CONTAINS_INGREDIENT", node("Ingredient", "ground cumin")
        ),
        RelationshipPattern(node("Author", "New Cook"), "WROTE", stew),
    )


def update_nodes(graph: PropertyGraph) -> PropertyGraph:
    """Update the properties of 'House stew' and add the `Special` label to 'Plain loaf'."""
    updated = graph.set_properties(
        node("Recipe", "House stew"),
        {"skill_level": "Medium", "description": "Revised."},
    )
    return updated.add_label(node(name="Plain loaf"), "Special")


def merge_relationships(graph: PropertyGraph) -> PropertyGraph:
    """Upsert the relationship from 'Winter cocoa' to 'Festive drinks', setting `weather` to 'cold' if it exists."""
    membership = RelationshipPattern(
        node("Recipe", "Winter cocoa"),
        "COLLECTION",
        node("Collection", "Festive drinks"),
    )
    return graph.merge(membership, on_match={"weather": "cold"})


def rename_relationships(graph: PropertyGraph) -> PropertyGraph:
    return graph.rename(
        RelationshipPattern(node("Recipe"), "COLLECTION", node("Collection")),
        "IS_COLLECTION",
    )


def prune(graph: PropertyGraph, collection_type: str = "COLLECTION") -> PropertyGraph:
    """Delete one author's `WROTE` relationships and cannelloni recipes with 1 to MAX_PRUNED_INGREDIENTS ingredients."""
    pattern = [
        NeighbourPattern(collection_type, node("Collection", "Cannelloni")),
        NeighbourPattern("CONTAINS_INGREDIENT"),
    ]
    to_delete = graph.match(node("Recipe"), {"cannelloni": pattern}).filter(
        f"bindings <= {MAX_PRUNED_INGREDIENTS}"
    )
    return graph.disconnect(authorship("Pellia Drumvok")).detach_delete(to_delete)


def id_violations(graph: PropertyGraph) -> DataFrame:
    """Return the `prop_id` values that are duplicated among recipes or among diet-type relationships."""
    return graph.shared_property_values(
        "prop_id", labels=["Recipe"], types=["DIET_TYPE"]
    )


def store(
    graph: PropertyGraph, warehouse: Warehouse, label: str = "changed"
) -> PropertyGraph:
    """Write nodes and relationships to a single table so that readers see both updated atomically."""
    return PropertyGraph.from_elements(
        warehouse.replace(GRAPH_TABLE, graph.elements(), label=label)
    )


def apply_graph_changes(
    graph: PropertyGraph, warehouse: Warehouse, run_id: str
) -> PropertyGraph:
    """Apply all changes in order, then store the graph and any violations of its two unique constraints.

    Idempotent per `run_id`: the changes are skipped if the warehouse already contains this run's result.
    """
    if warehouse.has(GRAPH_TABLE, run_id):
        log.info("The changes of run %s are already applied", run_id)
        updated = PropertyGraph.from_elements(warehouse.read(GRAPH_TABLE))
    else:
        renamed = rename_relationships(
            merge_relationships(update_nodes(add_elements(graph)))
        )
        updated = store(prune(renamed, "IS_COLLECTION"), warehouse, run_id)
    warehouse.replace("id_violations", id_violations(updated), label=run_id)
    return updated
