"""Entry points that run the toxicity jobs on a dataset folder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from tabulith.operators.model_calls import ModelService
from tabulith.plans.toxicity import audit, scoring
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

# Fictional placeholders for identity terms in the sample comments.
SENSITIVE_TERMS = ("zorb", "zorbic", "quellan", "VRX", "mirel tavo", "osk-vane")
SWEEP_THRESHOLDS = (0.2, 0.5, 0.55, 0.8, 0.9, 1.0)


def _read_comments(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "scored_comments")


def toxicity_term_bias(
    spark: SparkSession,
    folder: str,
    terms: Sequence[str] = SENSITIVE_TERMS,
    threshold: float = audit.FLAG_THRESHOLD,
) -> DataFrame:
    """Compute bias metrics for each sensitive term."""
    return audit.compute_term_bias(_read_comments(spark, folder), terms, threshold)


def toxic_score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return summary statistics for the scores of human-labelled toxic comments."""
    return audit.summarise_toxic_scores(_read_comments(spark, folder))


def approx_score_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate score quartiles for comments with and without each human label, avoiding a full sort."""
    return audit.estimate_score_quartiles(_read_comments(spark, folder))


def approx_best_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the ROC AUC and a near-optimal score threshold for each human label."""
    return audit.suggest_thresholds(_read_comments(spark, folder))


def comment_scoring(
    spark: SparkSession, folder: str, scorer: ModelService = scoring.OFFLINE_SCORER
) -> DataFrame:
    """Score comments through a rate-limited service, recording failures per row."""
    return scoring.score_comments(
        _read_comments(spark, folder), scorer, new_scratch_path(spark, "comment_scores")
    )


def comments_sorted_export(spark: SparkSession, folder: str) -> DataFrame:
    """Sort all comments by score, add row numbers and export them as CSV with their text intact."""
    return scoring.export_by_score(
        _read_comments(spark, folder), new_scratch_path(spark, "comments_by_score")
    )
