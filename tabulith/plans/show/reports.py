"""Dashboard reports computed from the star schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    greatest,
    lit,
)

from tabulith.functions.logic import matching_condition_names
from tabulith.functions.times import parse_date_or_time
from tabulith.operators.ordering import add_row_numbers, top_k_per_group
from tabulith.plans.show.model import StarSchema

CAPACITIES = ("cast", "host")


def _build_scope_filters(capacities: Sequence[str]) -> dict[str, Column]:
    """Return a filter per scope: 'all' matches every fact row, and each given capacity matches its own rows."""
    return {
        "all": lit(True),
        **{capacity: col("capacity") == capacity for capacity in capacities},
    }


def get_top_actors(
    star: StarSchema, k: int = 5, capacities: Sequence[str] = CAPACITIES
) -> DataFrame:
    """Return the top `k` actor names by distinct episode count, overall and per capacity."""
    scopes = _build_scope_filters(capacities)
    # Unpivot the scopes only after aggregating to one row per name, to avoid shuffling a fact row once per scope.
    facts = star.appearances_facts.filter("actor_name IS NOT NULL")
    flags = facts.groupBy("actor_name", "episode_id").agg(
        *[bool_or(scopes[name]).alias(name) for name in scopes]
    )
    totals = flags.groupBy("actor_name").agg(
        *[count_if(name).alias(name) for name in scopes]
    )
    scope_counts = totals.unpivot(
        "actor_name", list(scopes), "scope", "episodes"
    ).filter("episodes > 0")
    top_actors = top_k_per_group(
        scope_counts, ["scope"], [desc("episodes"), "actor_name"], k
    )
    return top_actors.select("scope", "place", "actor_name", "episodes")


def compute_gender_ratio(
    star: StarSchema, capacities: Sequence[str] = CAPACITIES
) -> DataFrame:
    """Compute the female-to-male appearance ratio per scope and season year, dividing by 1 if the male count is 0."""
    genders = ("female", "male")
    grouped = star.appearances_facts.filter("season_year IS NOT NULL").groupBy(
        "season_year", "capacity"
    )
    counts = grouped.agg(
        *[count_if(col("gender") == gender).alias(gender) for gender in genders]
    )
    scope_counts = counts.withColumn(
        "scope", explode(matching_condition_names(_build_scope_filters(capacities)))
    )
    totals = scope_counts.groupBy("scope", "season_year").agg(
        *[F.sum(gender).alias(gender) for gender in genders]
    )
    return totals.withColumn("ratio", col("female") / greatest("male", lit(1)))


def count_segments_per_episode(star: StarSchema) -> DataFrame:
    """Return the segment count of each episode in the fact table, with its `place` in broadcast order."""
    episode_ids = star.appearances_facts.select("episode_id").distinct()
    episodes = star.episodes_dimension.join(episode_ids, "episode_id").select(
        "episode_id",
        parse_date_or_time("episode_aired_at").alias("episode_aired_at"),
        col("num_segments_in_episode").alias("num_segments"),
    )
    return add_row_numbers(
        episodes, [asc_nulls_last("episode_aired_at"), "episode_id"], "place"
    ).rows


def count_keyword_mentions(star: StarSchema, keyword: str) -> DataFrame:
    """Count the performed segments whose name contains `keyword` (case-sensitive), per season year."""
    matches = star.segments_dimension.filter(col("segment_name").contains(keyword))
    facts = star.appearances_facts.filter("season_year IS NOT NULL").join(
        matches, "segment_id", "left_semi"
    )
    return facts.groupBy("season_year").agg(
        count_distinct("segment_id").alias("segments")
    )
