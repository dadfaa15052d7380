"""Statistics and model queries for the climbs table in a dataset folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tabulith.operators.cleaning import distinct_complete_rows
from tabulith.operators.profiling import (
    compute_correlation_matrix,
    describe,
    compute_histogram,
    rank_correlations,
)
from tabulith.plans.climbs import experiments, risk
from tabulith.plans.climbs.anomalies import find_anomalies
from tabulith.plans.climbs.records import KEY, LABEL, MEASURES, labelled
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse


def _read_climbs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "climbs")


def measure_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each measure."""
    return describe(_read_climbs(spark, folder), MEASURES)


def measure_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each measure."""
    return compute_histogram(_read_climbs(spark, folder), MEASURES)


def correlation_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Compute pairwise correlations between measures and rank them for each target measure."""
    return rank_correlations(
        compute_correlation_matrix(
            distinct_complete_rows(_read_climbs(spark, folder)), MEASURES
        )
    )


def linear_classifier_comparison(
    spark: SparkSession, folder: str, seed: int = 42
) -> DataFrame:
    """Compare two logistic regressions and two support vector machines by five-fold cross-validation."""
    return experiments.compare_linear_models(_read_climbs(spark, folder), seed)


def feature_set_search(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Cross-validate four classifiers on seven feature sets, and rank the sets by their best accuracy."""
    return experiments.search_feature_sets(_read_climbs(spark, folder), seed)


def feature_ablation(spark: SparkSession, folder: str, seed: int = 512) -> DataFrame:
    """Rank features by the drop in a boosted model's cross-validated accuracy when each is removed."""
    return experiments.ablate_features(_read_climbs(spark, folder), seed)


def risk_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train, save and reload a logistic regression model, then score the climbs and write evaluation reports."""
    reports = Warehouse.scratch(spark, "risk")
    return risk.train_and_score(
        _read_climbs(spark, folder), new_scratch_path(spark, "risk_model"), reports
    )


def risk_model_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return the precision, recall, F1 and accuracy of the logistic regression model on its training data."""
    reports = Warehouse.scratch(spark, "risk")
    risk.train_and_score(
        _read_climbs(spark, folder), new_scratch_path(spark, "risk_model"), reports
    )
    return reports.read("classification_report")


def series_cluster_anomalies(
    spark: SparkSession,
    folder: str,
    start: date = date(2021, 3, 24),
    end: date = date(2023, 3, 24),
) -> DataFrame:
    """Group weather records in a date range into two clusters and flag those farthest from and nearest their centroid."""
    records, centroids = find_anomalies(_read_climbs(spark, folder), start, end)
    reports = {"centres": centroids, "flagged": records.filter("flag IS NOT NULL")}
    Warehouse.scratch(spark, "anomalies").replace_all(reports)
    return records.select(KEY, "climb_date", "cluster", "distance", "flag")
