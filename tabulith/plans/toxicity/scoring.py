"""Score comments with a model service and export scored comments for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    format_string,
    spark_partition_id,
)

from tabulith.functions.numbers import nan_to_null, threshold_label
from tabulith.operators.model_calls import ModelService, call_model
from tabulith.operators.ordering import add_row_numbers
from tabulith.sources.csv import read_csv, write_csv

MAX_COMMENT_LENGTH = 3000
# Spark zero-pads part numbers to only five digits. This limit keeps them the same width within each folder,
# so file names sort in partition order.
PARTS_PER_FOLDER = 10_000


def _score_by_length(text: str) -> float:
    if not 0 < len(text) <= MAX_COMMENT_LENGTH:
        raise ValueError(f"A comment needs 1 to {MAX_COMMENT_LENGTH} characters.")
    return len(text.encode()) % 101 / 100


# Stub for dry runs: rejects the same inputs as a real service, but returns dummy scores.
OFFLINE_SCORER = ModelService(
    lambda: _score_by_length, answer_type="double", calls_per_minute=None
)


def score_comments(
    comments: DataFrame, scorer: ModelService, results_path: str, threshold: float = 0.5
) -> DataFrame:
    """Score each comment with non-null text.

    Scores and failures are persisted to `results_path`, so a rerun requests only the remaining comments.
    """
    scored = call_model(
        comments.select("comment_id", "comment_text"),
        "comment_text",
        scorer,
        results_path,
    )
    return scored.select(
        "comment_id",
        "status",
        col("answer").alias("toxicity_score"),
        threshold_label("answer", threshold).alias("toxic_predicted"),
    )


def export_by_score(comments: DataFrame, path: str) -> DataFrame:
    """Write comments to CSV with row numbers, sorted by ascending score with nulls last.

    The sort order holds across files when they are read in path order. Returns the export read back from `path`.
    """
    selected = comments.select(
        "comment_id", nan_to_null("score").alias("score"), "comment_text"
    )
    numbered, _ = add_row_numbers(selected, [asc_nulls_last("score"), "comment_id"])
    export_df = numbered.select("serial_no", *selected.columns)
    write_csv(
        export_df,
        path,
        folder_per=format_string(
            "%06d", floor(spark_partition_id() / PARTS_PER_FOLDER)
        ),
    )
    return read_csv(comments.sparkSession, path, export_df.schema)
