"""The four streaming jobs. Each returns the contents of its output table once the feed stops."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, translate, trunc, when

from tabulith.functions.logic import holds
from tabulith.ml.regression import least_squares
from tabulith.operators.cleaning import is_complete
from tabulith.operators.joins import join_skewed
from tabulith.operators.ordering import get_latest_per_key
from tabulith.plans.activity.events import EVENT_DEDUP_KEYS, rejected_rows, valid_rows
from tabulith.plans.enrichment.replies import parse_replies
from tabulith.plans.enrichment.specs import FILM_REVIEW
from tabulith.runtime import checkpoint_frame
from tabulith.sources.warehouse import Warehouse
from tabulith.streaming.feeds import Feed, build_parquet_append_writer
from tabulith.streaming.upserts import UpsertTable

TEMPERATURE_INPUTS = ("humidity", "wind_speed", "solar_radiation")


def count_activity(feed: Feed, warehouse: Warehouse, rejected_path: str) -> DataFrame:
    """Maintain event and merge counts per event type, repository and month.

    There is no watermark, so events are counted and deduplicated no matter how late they arrive. This costs one
    small state store entry per event.
    """
    raw_df = feed.read(warehouse.spark, "repo_events")
    events_df = valid_rows(raw_df).select(
        *EVENT_DEDUP_KEYS,
        "repo_id",
        trunc(col("event_time").cast("date"), "month").alias("month_start"),
        (col("pr_merge_status") == "merged").alias("is_merged"),
    )
    # Counts increase monotonically, so the highest count identifies the latest record.
    table = UpsertTable(
        warehouse,
        "monthly_activity",
        ["event_type", "repo_id", "month_start"],
        sequence=["events"],
    )
    counts_df = (
        events_df.dropDuplicates(list(EVENT_DEDUP_KEYS))
        .groupBy(*table.keys)
        .agg(count("*").alias("events"), count_if("is_merged").alias("merged"))
    )
    writers = {
        "counts": table.output_of(counts_df),
        "rejected": build_parquet_append_writer(rejected_rows(raw_df), rejected_path),
    }
    feed.run(warehouse.spark, writers)
    return table.current()


def upsert_stations(feed: Feed, warehouse: Warehouse) -> DataFrame:
    """Upsert each station's latest report in full. `station_key` replaces '/' (reserved in document stores) with '_'."""
    reports_df = feed.read(warehouse.spark, "weather_reports").filter(
        "call_letters IS NOT NULL AND ts IS NOT NULL"
    )
    keyed_df = reports_df.withColumn("station_key", translate("call_letters", "/", "_"))
    table = UpsertTable(
        warehouse, "stations", ["station_key"], sequence=["ts", "doc_id"]
    )
    feed.run(warehouse.spark, {"stations": table.output_of(keyed_df)})
    return table.current()


def fill_missing_reviews(
    feed: Feed, films_df: DataFrame, warehouse: Warehouse, quarantine_path: str
) -> DataFrame:
    """Upsert the latest valid review for each film that initially has none. Pre-existing reviews never change."""
    spark = warehouse.spark
    table = UpsertTable(
        warehouse, "films", ["film_row"], sequence=["replied_at", "reply_id"]
    )
    # The input may contain duplicate films, so assign each row a surrogate key.
    initial_exprs = (
        "monotonically_increasing_id() AS film_row",
        "bigint(NULL) AS reply_id",
    )
    table.start_with(
        films_df.selectExpr(
            "*", *initial_exprs, "CAST(NULL AS timestamp_ntz) AS replied_at"
        )
    )
    if not warehouse.has("films_to_review"):
        unreviewed_df = warehouse.read(table.log).filter("review IS NULL")
        warehouse.replace(
            "films_to_review", unreviewed_df.drop("review", *table.sequence)
        )

    def upsert_reviews(batch_df: DataFrame, batch_id: int) -> None:
        latest_df = get_latest_per_key(batch_df, ["film_name"], table.sequence)
        table.upsert(
            join_skewed(warehouse.read("films_to_review"), latest_df, "film_name"),
            batch_id,
        )

    parsed_df = parse_replies(
        feed.read(spark, "model_replies").filter(col("task") == FILM_REVIEW.task),
        FILM_REVIEW,
    )
    reviews_df = parsed_df.select("film_name", "review", *table.sequence).filter(
        "film_name IS NOT NULL AND review IS NOT NULL"
    )
    writers = {
        "reviews": reviews_df.writeStream.foreachBatch(upsert_reviews),
        "quarantine": build_parquet_append_writer(
            parsed_df.filter("NOT valid").select("reply_id", "prompt", "cleaned"),
            quarantine_path,
        ),
    }
    feed.run(spark, writers)
    return table.current()


def train_temperature_model(climbs_df: DataFrame, model_path: str) -> None:
    """Fit a temperature regression on the weather features of deduplicated climbs, and save it to a new path.

    If the training set is empty, the model predicts 0.
    """
    columns = [*TEMPERATURE_INPUTS, "temperature"]
    train_df = checkpoint_frame(
        climbs_df.filter(is_complete(climbs_df, columns))
        .select("climb_id", *columns)
        .distinct()
    )
    if train_df.isEmpty():
        train_df = climbs_df.sparkSession.range(1).withColumns(
            dict.fromkeys(columns, lit(0.0))
        )
    assembler = VectorAssembler(
        inputCols=list(TEMPERATURE_INPUTS), outputCol="features", handleInvalid="keep"
    )
    Pipeline(stages=[assembler, least_squares("temperature")]).fit(train_df).save(
        model_path
    )


def score_climbs(
    spark: SparkSession, feed: Feed, model_path: str, predictions_path: str
) -> DataFrame:
    """Append a prediction for each incoming climb. Rows with missing features are marked 'incomplete' instead."""
    climbs_df = feed.read(spark, "climbs")
    has_all_features = holds(is_complete(climbs_df, TEMPERATURE_INPUTS))
    predictions_df = (
        PipelineModel.load(model_path)
        .transform(climbs_df)
        .select(
            "climb_id",
            when(has_all_features, "scored").otherwise("incomplete").alias("status"),
            when(has_all_features, col("predicted")).alias("predicted"),
        )
    )
    feed.run(
        spark,
        {"predictions": build_parquet_append_writer(predictions_df, predictions_path)},
    )
    return spark.read.schema(predictions_df.schema).parquet(predictions_path)
