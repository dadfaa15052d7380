from tabulith.operators.graph import PropertyGraph
from tabulith.plans.recipes import changes, queries, sql
from tabulith.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    count_table_scans,
    parametrize_sql_cases,
    read_table_rows,
)


@parametrize_sql_cases(
    {
        queries.graph_census: sql.ELEMENT_COUNTS,
        queries.recipe_pattern_matches: sql.PATTERN_MATCHES,
        queries.recipes_matching_any: sql.RECIPES_MATCHING_ANY,
        queries.recipes_missing_ingredients: sql.RECIPES_MISSING_INGREDIENTS,
        queries.starter_recipes_by_author: sql.STARTERS_BY_AUTHOR,
        queries.ingredient_pairs: sql.INGREDIENT_PAIRS,
        queries.graph_relationship_lookup: sql.RELATIONSHIP_LOOKUP,
        queries.graph_unique_check: sql.ID_VIOLATIONS,
        queries.graph_update_nodes: sql.UPDATED_NODES,
        queries.graph_merge_relationships: sql.MERGED_MEMBERSHIPS,
        queries.graph_rename_relationships: sql.RENAMED_RELATIONSHIPS,
        queries.graph_prune: sql.PRUNED_ELEMENTS,
        queries.graph_change_script: sql.ELEMENT_COUNTS_AFTER_CHANGES,
    }
)
def test_query_matches_reference_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


def test_created_elements_get_unique_ids(spark, rough_data):
    created_df = queries.graph_add_elements(spark, rough_data)
    assert_matches_sql(created_df.drop("element_id"), sql.CREATED_ELEMENTS, rough_data)
    ids = [
        row["element_id"]
        for row in created_df.collect() + read_table_rows(rough_data, "recipe_graph")
    ]
    assert len(ids) == len(set(ids))


def test_apply_graph_changes_is_idempotent_on_restart(spark, empty_data, warehouse):
    graph = PropertyGraph.from_elements(read_table(spark, empty_data, "recipe_graph"))
    for _ in range(2):
        graph = changes.apply_graph_changes(graph, warehouse, "monday")
    assert graph.elements().count() == len(changes.NEW_NODES)


def test_recipes_matching_any_scans_graph_at_most_five_times(spark, sample_data):
    assert (
        1
        <= count_table_scans(
            spark,
            "recipe_graph",
            lambda: queries.recipes_matching_any(spark, sample_data).collect(),
        )
        <= 5
    )


def test_searches_match_hand_computed_results(spark, dataset):
    nodes_by_label = {
        "Recipe": {1: "soup", 2: "pie", 3: None},
        "Author": {4: "Orvel Tandrisk", 5: None},
        "DietType": {6: "Dairy-free", 7: "Low-fat"},
        "Collection": {8: "Dinner party starter"},
        "Ingredient": {9: "onion", 10: "mozzarella", 11: "cheese"},
    }
    edges_by_type = {
        "WROTE": [(5, 1), (4, 2), (4, 2), (4, 3)],
        "DIET_TYPE": [(1, 6), (1, 7), (2, 7), (3, 6), (2, 9)],
        "COLLECTION": [(1, 8), (2, 8), (3, 99)],
        "CONTAINS_INGREDIENT": [(1, 9), (1, 9), (1, 11), (2, 11), (3, 9), (3, 10)],
    }
    edges = [
        (rel_type, *endpoints)
        for rel_type, pairs in edges_by_type.items()
        for endpoints in pairs
    ]
    data_dir = dataset(
        recipe_graph=[
            (element_id, "relationship", None, *edge)
            for element_id, edge in enumerate(edges, 100)
        ]
        + [
            {
                "element_id": element_id,
                "kind": "node",
                "node_labels": [label],
                "node_name": name,
            }
            for label, names_by_id in nodes_by_label.items()
            for element_id, name in names_by_id.items()
        ]
    )
    matches_df = queries.recipes_matching_any(spark, data_dir).select(
        "recipe", "diet_type", "author"
    )
    assert_rows(
        matches_df,
        [("soup", "Dairy-free", None), *[("pie", "Low-fat", "Orvel Tandrisk")] * 2],
    )
    assert_rows(
        queries.recipes_missing_ingredients(spark, data_dir),
        [(1, "soup", False, True), (2, "pie", True, True)],
    )
    assert_rows(
        queries.starter_recipes_by_author(spark, data_dir),
        [(None, "soup", "Low-fat", "Dinner party starter")],
    )
