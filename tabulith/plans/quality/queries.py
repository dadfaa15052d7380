"""Data profiling and constraint validation jobs that run on a dataset folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabulith.operators import constraints
from tabulith.operators.profiling import profile_columns, value_counts
from tabulith.runtime import union_all
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

PROFILED_TABLES = ("repo_events", "climbs", "scored_comments")
CATEGORY_COLUMNS = {
    "repo_events": ("event_type", "repo_name", "pr_merge_status"),
    "climbs": ("route", "succeeded"),
    "scored_comments": ("toxic", "rater_verdict"),
}


def column_profile(
    spark: SparkSession, folder: str, tables: Sequence[str] = PROFILED_TABLES
) -> DataFrame:
    """Profile each column's data type, completeness and distinct count."""
    return union_all(
        profile_columns(read_table(spark, folder, name)).select(
            lit(name).alias("table_name"),
            "column_name",
            "data_type",
            "row_count",
            "present",
            "distinct_count",
        )
        for name in tables
    )


def category_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Count value frequencies in the categorical columns to reveal misspellings and class imbalance."""
    return union_all(
        value_counts(read_table(spark, folder, name), columns).select(
            lit(name).alias("table_name"), "*"
        )
        for name, columns in CATEGORY_COLUMNS.items()
    )


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Store the rows that violate a key, not-null, length or precision constraint, and count them per rule."""
    tables = {
        name: read_table(spark, folder, name)
        for name in ("actors", "appearances", "segments", "episodes", "climbs")
    }
    rules = {
        "appearances": {
            "actor_fk": constraints.foreign_key("actor_id", tables["actors"]),
            "segment_fk": constraints.foreign_key("segment_id", tables["segments"]),
            "role_unique": constraints.unique("actor_id", "segment_id", "role_name"),
            "capacity_required": constraints.not_null("capacity"),
        },
        "segments": {
            "episode_fk": constraints.foreign_key("episode_id", tables["episodes"]),
            "name_length": constraints.max_length("segment_name", 100),
        },
        "climbs": {
            "climb_pk": constraints.primary_key("climb_id"),
            "solar_precision": constraints.fits_decimal("solar_radiation", 5, 2),
        },
    }
    violations = Warehouse.scratch(spark, "violations").replace_all(
        {name: constraints.find_violations(tables[name], rules[name]) for name in rules}
    )
    return union_all(
        constraints.count_violations(tables[name], violations[name], rules[name])
        for name in rules
    )
