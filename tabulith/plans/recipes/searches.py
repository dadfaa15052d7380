"""Pattern-matching searches on the recipe graph."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tabulith.functions.logic import any_of
from tabulith.operators.cooccurrence import frequent_pairs
from tabulith.operators.graph import (
    NeighbourPattern,
    RelationshipPattern,
    PropertyGraph,
    node,
)
from tabulith.operators.joins import join_skewed

_RECIPE_COLUMNS = ("element_id AS recipe_id", "node_name AS recipe")


def written_by(author: str | None = None) -> NeighbourPattern:
    return NeighbourPattern("WROTE", node("Author", author), incoming=True)


def containing(ingredient: str | None = None) -> NeighbourPattern:
    return NeighbourPattern("CONTAINS_INGREDIENT", node("Ingredient", ingredient))


def in_collection(collection: str | None = None) -> NeighbourPattern:
    return NeighbourPattern("COLLECTION", node("Collection", collection))


def of_diet(diet_type: str | None = None) -> NeighbourPattern:
    return NeighbourPattern("DIET_TYPE", node("DietType", diet_type))


def exclude_name(pattern: NeighbourPattern, name: str) -> NeighbourPattern:
    """Restrict a pattern to neighbours whose name is non-null and differs from `name`."""
    return pattern._replace(neighbour=pattern.neighbour & (col("node_name") != name))


def authorship(author: str) -> RelationshipPattern:
    return RelationshipPattern(node("Author", author), "WROTE", node("Recipe"))


def find_recipes_matching_all(
    graph: PropertyGraph, patterns: Mapping[str, Sequence[NeighbourPattern]]
) -> DataFrame:
    """For each named pattern, return the recipes that match all of its neighbour patterns."""
    return graph.match(node("Recipe"), patterns).selectExpr(
        "pattern", *_RECIPE_COLUMNS, "skill_level", "bindings"
    )


def find_recipes_matching_any(
    graph: PropertyGraph, diet_type: str, collection: str, author: str
) -> DataFrame:
    """Return each recipe's (diet type, collection, author) combinations that match at least one of the given values."""
    patterns = {
        "diet_type": of_diet(),
        "collection": in_collection(),
        "author": written_by(),
    }
    predicates = {
        name: col(name) == value
        for name, value in zip(patterns, (diet_type, collection, author))
    }
    matches = graph.match_any(node("Recipe"), patterns, predicates)
    return matches.selectExpr(
        *_RECIPE_COLUMNS, "description AS recipe_description", *patterns
    )


def find_recipes_missing_ingredients(
    graph: PropertyGraph, ingredients: Sequence[str]
) -> DataFrame:
    """Return the recipes missing at least one of `ingredients`, with a `lacks_<ingredient>` flag for each."""
    patterns = {
        f"ingredient_{index}": containing(name)
        for index, name in enumerate(ingredients)
    }
    is_missing = {
        name: col(degree_column) == 0
        for name, degree_column in zip(ingredients, patterns)
    }
    recipes = graph.degrees(node("Recipe"), patterns).filter(
        any_of(is_missing.values())
    )
    return recipes.select(
        *map(expr, _RECIPE_COLUMNS),
        *[flag.alias(f"lacks_{name}") for name, flag in is_missing.items()],
    )


def find_recipe_authors(
    graph: PropertyGraph, pattern: Sequence[NeighbourPattern]
) -> DataFrame:
    """Return the distinct (author name, recipe name) pairs for recipes that match `pattern`."""
    matches = graph.match(node("Recipe"), {"wanted": pattern})
    recipe_authors = join_skewed(graph.neighbours(written_by()), matches, "element_id")
    return recipe_authors.selectExpr(
        "neighbour_name AS author_name", "node_name AS recipe"
    ).distinct()


def find_ingredient_pairs(graph: PropertyGraph, min_recipes: int) -> DataFrame:
    """Return ingredient name pairs that co-occur in at least `min_recipes` recipes, with recipe and author counts."""
    ingredients = graph.neighbours(containing()).filter("neighbour_name IS NOT NULL")
    recipe_ingredients = ingredients.join(
        graph.nodes.filter(node("Recipe")), "element_id", "left_semi"
    )
    pairs = frequent_pairs(
        recipe_ingredients.selectExpr("element_id AS basket", "neighbour_name AS item"),
        graph.neighbours(written_by()).selectExpr(
            "element_id AS basket", "neighbour_id AS owner"
        ),
        min_recipes,
    )
    return pairs.toDF("ingredient_a", "ingredient_b", "recipes", "authors")
