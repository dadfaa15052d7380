"""DuckDB reference SQL for the recipe graph queries."""

_LABEL_SET = "coalesce(array_to_string(list_sort(list_distinct(node_labels)), ':'), '')"


def _nodes_subquery(
    label: str, name: str | None = None, graph: str = "recipe_graph"
) -> str:
    name_filter = f"AND node_name = '{name}'" if name else ""
    return f"(SELECT * FROM {graph} WHERE kind = 'node' AND list_contains(node_labels, '{label}') {name_filter})"


def _relationships_subquery(
    start_label: str, rel_type: str, end_label: str, graph: str = "recipe_graph"
) -> str:
    """Build a subquery for relationships between two node labels, including the start and end node names."""
    return f"""(SELECT link.element_id, link.start_id, link.end_id, a.node_name AS start_name, b.node_name AS end_name
        FROM {graph} AS link JOIN {_nodes_subquery(start_label, graph=graph)} AS a ON a.element_id = link.start_id
        JOIN {_nodes_subquery(end_label, graph=graph)} AS b ON b.element_id = link.end_id
        WHERE link.kind = 'relationship' AND link.rel_type = '{rel_type}')"""


_RECIPE_CTES = f"""
recipes AS (SELECT element_id AS recipe_id, node_name AS recipe, description, skill_level FROM {_nodes_subquery("Recipe")}),
authors AS (SELECT end_id AS recipe_id, start_id AS author_id, start_name AS author
    FROM {_relationships_subquery("Author", "WROTE", "Recipe")}),
ingredients AS (SELECT start_id AS recipe_id, end_name AS ingredient
    FROM {_relationships_subquery("Recipe", "CONTAINS_INGREDIENT", "Ingredient")}),
collections AS (SELECT start_id AS recipe_id, end_name AS collection
    FROM {_relationships_subquery("Recipe", "COLLECTION", "Collection")}),
diets AS (SELECT start_id AS recipe_id, end_name AS diet_type FROM {_relationships_subquery("Recipe", "DIET_TYPE", "DietType")})"""


def _element_counts_query(graph: str) -> str:
    return f"""SELECT kind, CASE WHEN kind = 'node' THEN {_LABEL_SET} ELSE coalesce(rel_type, '') END AS item,
        count(*) AS n
    FROM {graph} WHERE kind IN ('node', 'relationship') GROUP BY ALL"""


ELEMENT_COUNTS = _element_counts_query("recipe_graph")

PATTERN_MATCHES = f"""
WITH {_RECIPE_CTES}, bound AS (
    SELECT 'chicken_lemon' AS pattern, recipe_id
    FROM authors JOIN ingredients AS one USING (recipe_id) JOIN ingredients AS two USING (recipe_id)
    WHERE author <> 'House Kitchen' AND one.ingredient = 'chicken' AND two.ingredient = 'lemon'
    UNION ALL SELECT 'christmas_chocolate', recipe_id FROM collections JOIN ingredients USING (recipe_id)
    WHERE collection = 'Christmas dinner' AND ingredient = 'chocolate'
    UNION ALL SELECT 'vegan_summer', recipe_id FROM authors JOIN diets USING (recipe_id)
        JOIN collections USING (recipe_id)
    WHERE author = 'Mirsa Velloth' AND diet_type = 'Vegan' AND collection = 'Summer')
SELECT pattern, recipe_id, recipe, skill_level, count(*) AS bindings
    FROM bound JOIN recipes USING (recipe_id) GROUP BY ALL"""

RECIPES_MATCHING_ANY = f"""
WITH {_RECIPE_CTES}
SELECT recipe_id, recipe, description AS recipe_description, diet_type, collection, author
FROM recipes JOIN diets USING (recipe_id) JOIN collections USING (recipe_id) JOIN authors USING (recipe_id)
WHERE diet_type = 'Dairy-free' OR collection = 'Christmas dinner' OR author = 'Orvel Tandrisk'"""

RECIPES_MISSING_INGREDIENTS = f"""
WITH {_RECIPE_CTES}
SELECT * FROM (
    SELECT recipe_id, recipe,
        recipe_id NOT IN (SELECT recipe_id FROM ingredients WHERE ingredient = 'onion') AS lacks_onion,
        recipe_id NOT IN (SELECT recipe_id FROM ingredients WHERE ingredient = 'mozzarella') AS lacks_mozzarella
    FROM recipes)
WHERE lacks_onion OR lacks_mozzarella"""

STARTERS_BY_AUTHOR = f"""
WITH {_RECIPE_CTES}
SELECT DISTINCT author AS author_name, recipe, diet_type, collection
FROM recipes JOIN diets USING (recipe_id) JOIN collections USING (recipe_id) JOIN authors USING (recipe_id)
JOIN ingredients USING (recipe_id)
WHERE diet_type = 'Low-fat' AND collection = 'Dinner party starter' AND ingredient <> 'cheese'"""

INGREDIENT_PAIRS = f"""
WITH {_RECIPE_CTES}
SELECT one.ingredient AS ingredient_a, two.ingredient AS ingredient_b, count(DISTINCT recipe_id) AS recipes,
    count(DISTINCT author_id) AS authors
FROM ingredients AS one JOIN ingredients AS two USING (recipe_id) LEFT JOIN authors USING (recipe_id)
WHERE one.ingredient < two.ingredient GROUP BY ALL HAVING count(DISTINCT recipe_id) >= 3"""

RELATIONSHIP_LOOKUP = f"""
(SELECT 'last' AS lookup, element_id AS relationship_id, rel_type, start_id, end_id
    FROM recipe_graph WHERE kind = 'relationship' ORDER BY element_id DESC LIMIT 5)
UNION ALL SELECT 'author', element_id, 'WROTE', start_id, end_id
FROM {_relationships_subquery("Author", "WROTE", "Recipe")} WHERE start_name = 'Tebbin Rasklo'"""

ID_VIOLATIONS = """
SELECT CASE WHEN kind = 'node' THEN 'Recipe' ELSE 'DIET_TYPE' END AS scope, prop_id, count(*) AS elements,
    min(element_id) AS first_id, max(element_id) AS last_id
FROM recipe_graph
WHERE prop_id IS NOT NULL
    AND (kind = 'node' AND list_contains(node_labels, 'Recipe') OR kind = 'relationship' AND rel_type = 'DIET_TYPE')
GROUP BY ALL HAVING count(*) > 1"""

_NEW_NODES_CTE = """new_nodes(label, node_name) AS (VALUES ('Recipe', 'Coffee cake'), ('Ingredient', 'chocolate'),
    ('Collection', 'Birthday'), ('Author', 'New Cook'), ('DietType', 'Nut-free'))"""

_NEW_RELATIONSHIPS_CTES = f"""{_NEW_NODES_CTE},
with_nodes AS (
    SELECT * FROM recipe_graph UNION ALL BY NAME
    SELECT 'node' AS kind, [label] AS node_labels, node_name, -row_number() OVER () - 1e15::BIGINT AS element_id
    FROM new_nodes),
new_links AS (
    SELECT rules.rel_type, stew.element_id AS recipe_id, other.element_id AS other_id, other.node_name
    FROM {_nodes_subquery("Recipe", "House stew")} AS stew,
        (VALUES ('COLLECTION', 'Collection', 'Comfort food'), ('DIET_TYPE', 'DietType', 'Low-sugar'),
            ('CONTAINS_INGREDIENT', 'Ingredient', 'ground cumin'), ('WROTE', 'Author', 'New Cook'))
            AS rules(rel_type, label, name),
        with_nodes AS other
    WHERE other.kind = 'node' AND list_contains(other.node_labels, rules.label) AND other.node_name = rules.name)"""

# Omits `element_id`, since new elements may be assigned any unused ID.
CREATED_ELEMENTS = f"""
WITH {_NEW_RELATIONSHIPS_CTES}
SELECT 'node' AS kind, label AS item, NULL AS recipe_id, node_name FROM new_nodes
UNION ALL SELECT 'relationship', rel_type, recipe_id, node_name FROM new_links"""

_SPECIAL_LABELS = "CASE WHEN node_name = 'Plain loaf' THEN list_append(node_labels, 'Special') ELSE node_labels END"

UPDATED_NODES = f"""
SELECT element_id, node_name, {_LABEL_SET} AS label_set,
    CASE WHEN stew THEN 'Medium' ELSE skill_level END AS skill_level,
    CASE WHEN stew THEN 'Revised.' ELSE description END AS description
FROM (SELECT * REPLACE ({_SPECIAL_LABELS} AS node_labels),
        list_contains(node_labels, 'Recipe') AND node_name = 'House stew' AS stew
    FROM recipe_graph WHERE kind = 'node')"""

_COCOA_PAIRS_CTE = f"""cocoa AS (
    SELECT a.element_id AS start_id, b.element_id AS end_id
    FROM {_nodes_subquery("Recipe", "Winter cocoa")} AS a, {_nodes_subquery("Collection", "Festive drinks")} AS b),
memberships AS (SELECT * FROM recipe_graph WHERE kind = 'relationship' AND rel_type = 'COLLECTION')"""

MERGED_MEMBERSHIPS = f"""
WITH {_COCOA_PAIRS_CTE}
SELECT start_id, end_id, CASE WHEN cocoa.start_id IS NULL THEN weather ELSE 'cold' END AS weather, element_id AS old_id
FROM memberships LEFT JOIN cocoa USING (start_id, end_id)
UNION ALL SELECT start_id, end_id, NULL, NULL FROM cocoa ANTI JOIN memberships USING (start_id, end_id)"""


def _rename_ctes(graph: str) -> str:
    return f"""old_pairs AS (SELECT start_id, end_id FROM {_relationships_subquery("Recipe", "COLLECTION", "Collection", graph)}),
    renamed AS (
        SELECT * FROM {graph} AS kept WHERE NOT EXISTS (SELECT 1 FROM old_pairs WHERE kept.kind = 'relationship'
            AND kept.rel_type = 'COLLECTION' AND old_pairs.start_id = kept.start_id AND old_pairs.end_id = kept.end_id)
        UNION ALL BY NAME SELECT 'relationship' AS kind, 'IS_COLLECTION' AS rel_type, * FROM (
            SELECT * FROM old_pairs EXCEPT
            SELECT start_id, end_id FROM {graph} WHERE kind = 'relationship' AND rel_type = 'IS_COLLECTION'))"""


RENAMED_RELATIONSHIPS = f"""
WITH {_rename_ctes("recipe_graph")}
SELECT rel_type, start_id, end_id, weather, element_id AS old_id FROM renamed WHERE kind = 'relationship'"""


def _prune_ctes(graph: str, collection_type: str) -> str:
    return f"""doomed AS (
        SELECT member.start_id AS id FROM {_relationships_subquery("Recipe", collection_type, "Collection", graph)} AS member
        JOIN {graph} AS part ON part.start_id = member.start_id
        WHERE member.end_name = 'Cannelloni' AND part.kind = 'relationship' AND part.rel_type = 'CONTAINS_INGREDIENT'
        GROUP BY ALL HAVING count(*) <= 8),
    disowned AS (SELECT * FROM {_relationships_subquery("Author", "WROTE", "Recipe", graph)} WHERE start_name = 'Pellia Drumvok'),
    pruned AS (
        SELECT * FROM {graph} AS kept WHERE NOT coalesce(CASE kind
            WHEN 'node' THEN element_id IN (FROM doomed)
            WHEN 'relationship' THEN start_id IN (FROM doomed) OR end_id IN (FROM doomed)
                OR element_id IN (SELECT element_id FROM disowned) END, false))"""


PRUNED_ELEMENTS = f"WITH {_prune_ctes('recipe_graph', 'COLLECTION')} SELECT element_id, kind FROM pruned"

ELEMENT_COUNTS_AFTER_CHANGES = f"""
WITH {_NEW_RELATIONSHIPS_CTES}, {_COCOA_PAIRS_CTE}, extended AS MATERIALIZED (
    SELECT * REPLACE ({_SPECIAL_LABELS} AS node_labels) FROM with_nodes
    UNION ALL BY NAME SELECT 'relationship' AS kind, rel_type, if(rel_type = 'WROTE', other_id, recipe_id) AS start_id,
        if(rel_type = 'WROTE', recipe_id, other_id) AS end_id FROM new_links
    UNION ALL BY NAME SELECT 'relationship' AS kind, 'COLLECTION' AS rel_type, start_id, end_id
        FROM cocoa ANTI JOIN memberships USING (start_id, end_id)
), {_rename_ctes("extended")}, {_prune_ctes("renamed", "IS_COLLECTION")}
{_element_counts_query("pruned")}"""
