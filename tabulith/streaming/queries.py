"""Streaming queries that replay the tables of a dataset folder as micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from tabulith.plans.enrichment.queries import current_films
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse
from tabulith.streaming import jobs
from tabulith.streaming.feeds import Feed


def stream_activity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain monthly activity counts per repository, handling duplicate and late-arriving events."""
    feed = Feed.replaying(spark, folder, "repo_events")
    return jobs.count_activity(
        feed,
        Warehouse.scratch(spark, "activity"),
        new_scratch_path(spark, "rejected_events"),
    )


def stream_station_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert weather reports, keeping the latest observation for each station."""
    feed = Feed.replaying(spark, folder, "weather_reports")
    return jobs.upsert_stations(feed, Warehouse.scratch(spark, "stations")).selectExpr(
        "station_key",
        "doc_id",
        "call_letters",
        "ts",
        "air_temperature.value AS temperature",
        "pressure.value AS pressure",
    )


def stream_reply_write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing film reviews from a stream of model replies, using the latest valid reply for each film."""
    feed = Feed.replaying(spark, folder, "model_replies")
    films_df = current_films(spark, folder)
    quarantine_path = new_scratch_path(spark, "invalid_replies")
    reviewed_df = jobs.fill_missing_reviews(
        feed, films_df, Warehouse.scratch(spark, "films"), quarantine_path
    )
    return reviewed_df.select("film_rank", "film_name", "review", "reply_id")


def stream_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save a regression model, then score the stream of climbs with the reloaded model."""
    climbs_df = read_table(spark, folder, "climbs")
    model_path = new_scratch_path(spark, "temperature_model")
    jobs.train_temperature_model(climbs_df, model_path)
    feed = Feed.replaying(spark, folder, "climbs")
    return jobs.score_climbs(
        spark, feed, model_path, new_scratch_path(spark, "predictions")
    )
