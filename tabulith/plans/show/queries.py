"""Entry points that run the show jobs on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulith.operators.profiling import profile_columns
from tabulith.plans.show import reports
from tabulith.plans.show.model import (
    FACT_COLUMNS,
    Staged,
    StarSchema,
    build_actor_product,
    build_star,
    build_segment_product,
)
from tabulith.plans.show.refresh import load_staging, publish_star, refresh_warehouse
from tabulith.runtime import map_concurrently, new_scratch_path, union_all
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse


def _read_staged_tables(spark: SparkSession, folder: str) -> Staged:
    return Staged(*[read_table(spark, folder, name) for name in Staged._fields])


def _load_star_schema(spark: SparkSession, folder: str) -> StarSchema:
    return build_star(_read_staged_tables(spark, folder))


def show_star_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the star schema and return its fact table."""
    star = publish_star(
        _read_staged_tables(spark, folder), Warehouse.scratch(spark, "show")
    )
    return star.appearances_facts.select(*FACT_COLUMNS)


def show_actor_product(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the data product used by the top-actor and gender-ratio dashboards."""
    return Warehouse.scratch(spark, "show").replace(
        "actor_data_product", build_actor_product(_load_star_schema(spark, folder))
    )


def show_segment_product(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the data product of performed segments with their episode and season attributes."""
    return Warehouse.scratch(spark, "show").replace(
        "segment_data_product", build_segment_product(_load_star_schema(spark, folder))
    )


def show_top_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five actors by episode count: overall, as cast and as host."""
    return reports.get_top_actors(_load_star_schema(spark, folder))


def show_gender_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ratio of female to male appearances per season year: overall, for cast and for hosts."""
    return reports.compute_gender_ratio(_load_star_schema(spark, folder))


def show_segments_per_episode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the segment count of each episode, numbered in broadcast order."""
    return reports.count_segments_per_episode(_load_star_schema(spark, folder))


def show_keyword_mentions(
    spark: SparkSession, folder: str, keyword: str = "Grumbold"
) -> DataFrame:
    """Count the performed segments whose name contains `keyword`, per season year."""
    return reports.count_keyword_mentions(_load_star_schema(spark, folder), keyword)
