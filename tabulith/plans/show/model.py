"""The dimensional model: one fact table, four dimensions and two data products."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tabulith.functions.times import first_day_of_year, parse_date_or_time
from tabulith.operators.joins import join_salted

FACT_COLUMNS = (
    "appearance_id",
    "actor_id",
    "segment_id",
    "episode_id",
    "season_id",
    "gender",
    "capacity",
)


class Staged(NamedTuple):
    actors: DataFrame
    appearances: DataFrame
    episodes: DataFrame
    segments: DataFrame


class StarSchema(NamedTuple):
    appearances_facts: DataFrame
    actors_dimension: DataFrame
    episodes_dimension: DataFrame
    seasons_dimension: DataFrame
    segments_dimension: DataFrame


def build_star(staged: Staged) -> StarSchema:
    """Build the star schema. Facts are appearances with a matching actor, segment and episode, and a non-null season.

    Actor name and season year are denormalised onto the facts, and season attributes onto episodes. The foreign key
    joins already fetch these columns, and keeping them saves the data products a second shuffle of the largest table.
    """
    episodes = staged.episodes.withColumnsRenamed(
        {
            "aired_at": "episode_aired_at",
            "num_episode_in_season": "season_num_episode_in_season",
        }
    )
    episodes_with_season = episodes.filter("season_id IS NOT NULL")
    segments_with_episode = join_salted(
        staged.segments, episodes_with_season, ["episode_id"], "segment_id"
    )
    appearances_with_actor = join_salted(
        staged.appearances, staged.actors, ["actor_id"], "appearance_id"
    )
    facts = appearances_with_actor.join(segments_with_episode, "segment_id")
    segment_counts = staged.segments.groupBy("episode_id").agg(
        count("*").alias("num_segments_in_episode")
    )
    return StarSchema(
        appearances_facts=facts.select(*FACT_COLUMNS, "actor_name", "season_year"),
        actors_dimension=staged.actors.select("actor_id", "actor_name"),
        episodes_dimension=episodes.join(segment_counts, "episode_id"),
        seasons_dimension=episodes_with_season.select(
            "season_id", "season_year", "season_num_episode_in_season"
        ).distinct(),
        segments_dimension=staged.segments.withColumnRenamed(
            "category", "segment_category"
        ),
    )


def build_actor_product(star: StarSchema) -> DataFrame:
    """Return one row per fact, for analysing actor appearances by season, episode and capacity."""
    season_year = first_day_of_year("season_year").alias("season_year")
    return star.appearances_facts.select(
        "gender", "capacity", season_year, "actor_name", "episode_id"
    )


def build_segment_product(star: StarSchema) -> DataFrame:
    """Return one row per segment that has at least one appearance, with its episode and season attributes."""
    performed_segment_ids = star.appearances_facts.select("segment_id").distinct()
    segments = join_salted(
        star.segments_dimension, star.episodes_dimension, ["episode_id"], "segment_id"
    )
    return segments.join(performed_segment_ids, "segment_id").select(
        "segment_id",
        "episode_id",
        parse_date_or_time("episode_aired_at").alias("episode_aired_at"),
        "episode_order_in_season",
        "segment_name",
        "segment_category",
        first_day_of_year("season_year").alias("season_year"),
        "season_num_episode_in_season",
        "num_segments_in_episode",
    )
