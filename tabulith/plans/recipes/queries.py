"""Recipe graph jobs that run on a dataset folder."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, desc, lit, when

from tabulith.operators.graph import PropertyGraph, label_set
from tabulith.plans.recipes import changes, searches
from tabulith.plans.recipes.searches import (
    containing,
    in_collection,
    of_diet,
    exclude_name,
    written_by,
)
from tabulith.runtime import union_all
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _read_graph(spark: SparkSession, folder: str) -> PropertyGraph:
    return PropertyGraph.from_elements(read_table(spark, folder, "recipe_graph"))


def _store_in_scratch(graph: PropertyGraph) -> PropertyGraph:
    return changes.store(graph, Warehouse.scratch(graph.nodes.sparkSession, "recipes"))


def _with_old_ids(relationships: DataFrame, old_relationships: DataFrame) -> DataFrame:
    """Add an `old_id` column, which is null for newly created relationships."""
    old_ids = old_relationships.select(col("element_id").alias("old_id"))
    return relationships.join(old_ids, col("element_id") == col("old_id"), "left")


def graph_census(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nodes per label set and the relationships per type."""
    return _read_graph(spark, folder).census()


def recipe_pattern_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Find the recipes that match three star patterns over authors, ingredients, collections and diet types."""
    patterns = {
        "chicken_lemon": [
            exclude_name(written_by(), "House Kitchen"),
            containing("chicken"),
            containing("lemon"),
        ],
        "christmas_chocolate": [
            in_collection("Christmas dinner"),
            containing("chocolate"),
        ],
        "vegan_summer": [
            written_by("Mirsa Velloth"),
            of_diet("Vegan"),
            in_collection("Summer"),
        ],
    }
    return searches.find_recipes_matching_all(_read_graph(spark, folder), patterns)


def recipes_matching_any(spark: SparkSession, folder: str) -> DataFrame:
    """List the recipes that are dairy-free, in the Christmas collection or by a specific author."""
    return searches.find_recipes_matching_any(
        _read_graph(spark, folder), "Dairy-free", "Christmas dinner", "Orvel Tandrisk"
    )


def recipes_missing_ingredients(spark: SparkSession, folder: str) -> DataFrame:
    """Find the recipes that lack onion, mozzarella or both."""
    return searches.find_recipes_missing_ingredients(
        _read_graph(spark, folder), ["onion", "mozzarella"]
    )


def starter_recipes_by_author(
    spark: SparkSession,
    folder: str,
    diet_type: str = "Low-fat",
    collection: str = "Dinner party starter",
) -> DataFrame:
    """List the authors and names of low-fat starters that have an ingredient other than cheese."""
    pattern = [
        in_collection(collection),
        of_diet(diet_type),
        exclude_name(containing(), "cheese"),
    ]
    starters = searches.find_recipe_authors(_read_graph(spark, folder), pattern)
    return starters.withColumns(
        {"diet_type": lit(diet_type), "collection": lit(collection)}
    )


def ingredient_pairs(
    spark: SparkSession, folder: str, min_recipes: int = 3
) -> DataFrame:
    """Count the recipes and authors for each pair of frequently co-occurring ingredients."""
    return searches.find_ingredient_pairs(_read_graph(spark, folder), min_recipes)


def graph_relationship_lookup(
    spark: SparkSession, folder: str, author: str = "Tebbin Rasklo"
) -> DataFrame:
    """Look up the five latest relationships by ID, and those from `author` to their recipes."""
    graph = _read_graph(spark, folder)
    lookups = {
        "last": graph.relationships.orderBy(desc("element_id")).limit(5),
        "author": graph.find(searches.authorship(author)),
    }
    results = union_all(
        df.withColumn("lookup", lit(name)) for name, df in lookups.items()
    )
    return results.selectExpr(
        "lookup", "element_id AS relationship_id", "rel_type", "start_id", "end_id"
    )


def graph_unique_check(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate IDs among recipes or among diet-type relationships."""
    return changes.id_violations(_read_graph(spark, folder))


def graph_add_elements(spark: SparkSession, folder: str) -> DataFrame:
    """Create labelled nodes and relationships, store the graph, and return the new elements."""
    before = _read_graph(spark, folder)
    after = _store_in_scratch(changes.add_elements(before))
    new_elements = after.elements().join(before.elements(), "element_id", "left_anti")
    ends_at_recipe = col("rel_type") == "WROTE"
    element_details = new_elements.select(
        "kind",
        coalesce("rel_type", label_set()).alias("item"),
        when(ends_at_recipe, col("end_id"))
        .otherwise(col("start_id"))
        .alias("recipe_id"),
        when(ends_at_recipe, col("start_id"))
        .otherwise(coalesce("end_id", "element_id"))
        .alias("named_id"),
        "element_id",
    )
    node_names = after.nodes.selectExpr("element_id AS named_id", "node_name")
    return element_details.join(node_names, "named_id").select(
        "kind", "item", "recipe_id", "node_name", "element_id"
    )


def graph_update_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite properties and add a label on all matching nodes, store the graph, and return its nodes."""
    nodes = _store_in_scratch(changes.update_nodes(_read_graph(spark, folder))).nodes
    return nodes.select(
        "element_id",
        "node_name",
        label_set().alias("label_set"),
        "skill_level",
        "description",
    )


def graph_merge_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert collection memberships, store the graph, and return all memberships."""
    before = _read_graph(spark, folder)
    after = _store_in_scratch(changes.merge_relationships(before))
    new_rels, old_rels = (
        graph.relationships.filter("rel_type = 'COLLECTION'")
        for graph in (after, before)
    )
    return _with_old_ids(new_rels, old_rels).select(
        "start_id", "end_id", "weather", "old_id"
    )


def graph_rename_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Rename a relationship type, deduplicating parallel edges, then store the graph and return all relationships."""
    before = _read_graph(spark, folder)
    after = _store_in_scratch(changes.rename_relationships(before))
    relationships = _with_old_ids(after.relationships, before.relationships)
    return relationships.select("rel_type", "start_id", "end_id", "weather", "old_id")


def graph_prune(spark: SparkSession, folder: str) -> DataFrame:
    """Delete one author's links and a collection's recipes with few ingredients, then store and return the rest."""
    elements = read_table(spark, folder, "recipe_graph")
    warehouse = Warehouse.scratch(spark, "recipes")
    changes.store(changes.prune(PropertyGraph.from_elements(elements)), warehouse)
    remaining = warehouse.read(changes.GRAPH_TABLE)
    count_deltas = elements.selectExpr("kind", "1 AS deleted").union(
        remaining.selectExpr("kind", "-1")
    )
    log.info(
        "Deleted elements by kind: %s",
        dict(count_deltas.groupBy("kind").sum("deleted").collect()),
    )
    return remaining.select("element_id", "kind")


def graph_change_script(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all graph changes in order, store the graph, and return its node and relationship counts."""
    return changes.apply_graph_changes(
        _read_graph(spark, folder), Warehouse.scratch(spark, "recipes"), "editorial"
    ).census()
