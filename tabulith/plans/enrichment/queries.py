"""Run the film enrichment jobs and the reply audit on a dataset folder."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tabulith.operators.model_calls import ModelService
from tabulith.plans.enrichment.generation import enrich_table, review_films
from tabulith.plans.enrichment.jobs import enrich, merge_into_history
from tabulith.plans.enrichment.replies import audit_echoed_keys
from tabulith.plans.enrichment.specs import (
    ENRICHMENTS,
    FILM_NATIONALITY,
    FILM_REVIEW,
    Enrichment,
)
from tabulith.plans.enrichment.stand_ins import (
    DIGEST_MODEL,
    NATIONALITY_MODEL,
    REVIEW_MODEL,
)
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

MERGE_TIME = datetime(2024, 5, 1)


def current_films(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current versions from the film history table, to be staged for enrichment."""
    return read_table(spark, folder, "film_versions").filter("status_flag")


def _enrich_films(
    spark: SparkSession, folder: str, enrichment: Enrichment
) -> DataFrame:
    reply_log = read_table(spark, folder, "model_replies")
    return enrich(
        current_films(spark, folder),
        reply_log,
        enrichment,
        Warehouse.scratch(spark, "enriched"),
    )


def enrich_in_scratch(
    staged: DataFrame, model: ModelService, store: str | None, *enrichments: Enrichment
) -> DataFrame:
    """Enrich rows using scratch staging and output namespaces. The run is resumable only if `store` is set."""
    spark = staged.sparkSession
    staging = Warehouse.scratch(spark, "staging")
    output = Warehouse.scratch(spark, "enriched")
    staging.replace(enrichments[0].table, staged)
    return enrich_table(
        staging,
        enrichments,
        model,
        store or new_scratch_path(spark, "model_calls"),
        output,
    )


def film_nationality_from_prompts(
    spark: SparkSession,
    folder: str,
    model: ModelService = NATIONALITY_MODEL,
    store: str | None = None,
) -> DataFrame:
    """Run the director nationality enrichment end to end, from pilot model calls to provenance tagging."""
    films = enrich_in_scratch(
        current_films(spark, folder), model, store, FILM_NATIONALITY
    )
    status = col(FILM_NATIONALITY.status_column).alias("status")
    return films.select(
        "film_rank", "film_name", "director", status, "d_nationality", "data_source"
    )


def film_review_from_prompts(
    spark: SparkSession,
    folder: str,
    model: ModelService = REVIEW_MODEL,
    store: str | None = None,
) -> DataFrame:
    """Run the film review enrichment end to end, from pilot model calls to provenance tagging."""
    films = enrich_in_scratch(current_films(spark, folder), model, store, FILM_REVIEW)
    return films.select("film_rank", "film_name", "review", "data_source")


def film_reply_generation(
    spark: SparkSession, folder: str, model: ModelService = DIGEST_MODEL
) -> DataFrame:
    """Build one prompt per film, call an LLM within its rate limit, and store each raw reply once."""
    store = new_scratch_path(spark, "model_calls")
    warehouse = Warehouse.scratch(spark, "replies")
    replies = review_films(current_films(spark, folder), model, store, warehouse)
    return replies.select("film_rank", "prompt", "status", "reply")


def film_nationality_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write the directors' nationalities back to the films, and count films per director and nationality."""
    films = _enrich_films(spark, folder, FILM_NATIONALITY).filter(
        "d_nationality IS NOT NULL"
    )
    return films.groupBy("director", "d_nationality").agg(count("*").alias("films"))


def film_review_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Write generated reviews back to the films and tag their provenance."""
    return _enrich_films(spark, folder, FILM_REVIEW).select(
        "film_rank", "film_name", "review", "data_source"
    )


def film_history_merge(
    spark: SparkSession, folder: str, now: datetime = MERGE_TIME
) -> DataFrame:
    """Expire film versions that gained a nationality or review, and append new current versions (SCD Type 2)."""
    history = read_table(spark, folder, "film_versions")
    reply_log = read_table(spark, folder, "model_replies")
    output = Warehouse.scratch(spark, "history")
    return merge_into_history(
        history,
        reply_log,
        [FILM_NATIONALITY, FILM_REVIEW],
        now,
        output,
        "film_versions",
    )


def reply_echo_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Clean each raw reply and check that it is valid JSON and echoes the key from its prompt."""
    return audit_echoed_keys(read_table(spark, folder, "model_replies"), ENRICHMENTS)
