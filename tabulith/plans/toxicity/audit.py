"""Audit the scoring model for bias against comments with sensitive terms, using human labels as the baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    lit,
    percentile_approx,
    sha2,
    when,
)

from tabulith.functions.logic import matching_condition_names, recode
from tabulith.functions.numbers import is_greater_than, is_finite, threshold_label
from tabulith.functions.text import contains_any_term
from tabulith.ml.metrics import SKETCH_ACCURACY, approximate_roc, exact_auc
from tabulith.operators.cleaning import distinct_complete_rows
from tabulith.operators.profiling import QUARTILES, describe
from tabulith.runtime import checkpoint_frame
from tabulith.sources.csv import read_csv
from tabulith.sources.tables import SCHEMAS
from tabulith.sources.warehouse import Warehouse

HUMAN_LABELS = ("toxic", "severe_toxic", "obscene", "threat", "insult", "identity_hate")
FLAG_THRESHOLD = 0.7


def get_labelled_scores(comments: DataFrame) -> DataFrame:
    """Filter to comments with a finite score and a `toxic` value of 0 or 1, and rename `toxic` to `label`."""
    return comments.filter(
        is_finite("score") & col("toxic").isin(0, 1)
    ).withColumnRenamed("toxic", "label")


def build_rater_examples(comments: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return `label` (1 if the second rater said 'yes') and the model's `prediction` per distinct, complete example."""
    examples = distinct_complete_rows(
        comments.select(sha2("comment_text", 256), "rater_verdict", "score")
    )
    return examples.select(
        recode("rater_verdict", {"yes": 1}, default=0).alias("label"),
        threshold_label("score", threshold).alias("prediction"),
    )


def _fill_missing_groups(
    key: str, groups: Sequence[str], report: DataFrame, count_columns: Sequence[str]
) -> DataFrame:
    """Return a report row for each of `groups`, filling missing counts with 0."""
    all_groups = report.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(groups))).alias(key)
    )
    return all_groups.join(report, key, "left").fillna(0, list(count_columns))


def _flag_counts(label_column: str, threshold: float) -> list[Column]:
    return [
        count("*").alias("comments"),
        count_if(is_greater_than("score", threshold)).alias("model_flagged"),
        count_if(col(label_column) == 1).alias("human_flagged"),
    ]


def lexicon_bias(
    comments: DataFrame, terms: Sequence[str], threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compare model and human flag counts for comments that contain any of `terms` and for all other comments."""
    comment_slice = (
        when(contains_any_term("comment_text", terms), "lexicon")
        .otherwise("other")
        .alias("slice")
    )
    slice_stats = comments.groupBy(comment_slice).agg(
        *_flag_counts("toxic", threshold),
        avg(when(is_finite("score"), col("score"))).alias("mean_score")
    )
    count_columns = ["comments", "model_flagged", "human_flagged"]
    report = _fill_missing_groups(
        "slice", ["lexicon", "other"], slice_stats, count_columns
    )
    return report.selectExpr(
        "slice", *count_columns, "model_flagged - human_flagged AS gap", "mean_score"
    )


def compute_term_bias(
    comments: DataFrame, terms: Sequence[str], threshold: float = FLAG_THRESHOLD
) -> DataFrame:
    """Compute model and human flag counts, false positive rate and ROC AUC for each term."""
    matched_terms = matching_condition_names(
        {term: contains_any_term("comment_text", [term]) for term in terms}
    )
    # Checkpoint just the required columns so that the text search runs only once.
    matches = checkpoint_frame(
        get_labelled_scores(comments).select(
            explode(matched_terms).alias("term"), "label", "score"
        )
    )
    false_positive_rate = avg(
        when(col("label") == 0, threshold_label("score", threshold))
    )
    term_stats = matches.groupBy("term").agg(
        *_flag_counts("label", threshold),
        false_positive_rate.alias("false_positive_rate")
    )
    report = term_stats.join(exact_auc(matches, ["term"]), "term")
    return _fill_missing_groups(
        "term", terms, report, ["comments", "model_flagged", "human_flagged"]
    )


def summarise_toxic_scores(comments: DataFrame) -> DataFrame:
    """Summarise the model scores of human-labelled toxic comments to guide threshold selection."""
    return describe(comments.filter("toxic = 1"), ["score"])


def audit_comment_files(
    csv_path: str,
    warehouse: Warehouse,
    terms: Sequence[str],
    threshold: float = FLAG_THRESHOLD,
) -> DataFrame:
    """Audit scored comments from CSV files, publish `lexicon_bias` and `toxic_scores`, and return `lexicon_bias`."""
    comments = read_csv(warehouse.spark, csv_path, SCHEMAS["scored_comments"])
    reports = {
        "lexicon_bias": lexicon_bias(comments, terms, threshold),
        "toxic_scores": summarise_toxic_scores(comments),
    }
    return warehouse.replace_all(reports)["lexicon_bias"]


def _unpivot_human_labels(comments: DataFrame) -> DataFrame:
    scored = comments.filter(is_finite("score"))
    return scored.unpivot("score", list(HUMAN_LABELS), "human_label", "label").filter(
        "label IN (0, 1)"
    )


def estimate_score_quartiles(comments: DataFrame) -> DataFrame:
    """Compute approximate score quartiles for comments with and without each human label."""
    quartiles = percentile_approx("score", list(QUARTILES.values()), SKETCH_ACCURACY)
    grouped = _unpivot_human_labels(comments).groupBy(
        col("human_label").alias("label"), col("label").alias("label_value")
    )
    return grouped.agg(
        count("*").alias("n"),
        *[quartiles[index].alias(name) for index, name in enumerate(QUARTILES)]
    )


def suggest_thresholds(comments: DataFrame) -> DataFrame:
    """Estimate the ROC AUC and a near-optimal score threshold for each human label."""
    estimates = approximate_roc(_unpivot_human_labels(comments), "human_label")
    report = estimates.withColumnRenamed("human_label", "label")
    return _fill_missing_groups(
        "label", HUMAN_LABELS, report, ["positives", "negatives"]
    )
