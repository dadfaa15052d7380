import functools
import math
from datetime import date

import numpy as np
import pandas as pd
import pytest

from tabulith.plans.climbs import queries, risk, sql
from tabulith.plans.climbs.records import MEASURES, WEATHER
from tabulith.sources.tables import read_table
from tests.comparing import assert_matches_sql, parametrize_sql_cases
from tests.ml import plain_models


def load_complete_climbs(data_dir: str, *, labelled: bool = True) -> pd.DataFrame:
    climbs = (
        pd.read_parquet(f"{data_dir}/climbs.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .dropna()
        .drop_duplicates()
    )
    return (
        (climbs[climbs.succeeded.isin([0, 1])] if labelled else climbs)
        .set_index("climb_id")
        .sort_index()
    )


def logistic_probabilities(climbs: pd.DataFrame, feature_cols) -> np.ndarray:
    """Fit an L2-regularised logistic regression with Newton's method and return the predicted probabilities."""
    x = pd.get_dummies(climbs[list(feature_cols)]).assign(intercept=1).to_numpy(float)
    weights = np.zeros(x.shape[1])
    penalty = np.diag([1] * (x.shape[1] - 1) + [0])
    for _ in range(30):
        probability = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (probability - climbs.succeeded) + penalty @ weights
        weights -= np.linalg.solve(
            x.T * (probability * (1 - probability)) @ x + penalty, gradient
        )
    return probability


def logistic_accuracy(climbs: pd.DataFrame, feature_cols) -> float:
    return (
        (logistic_probabilities(climbs, feature_cols) > 0.5) == climbs.succeeded
    ).mean()


@parametrize_sql_cases(
    {
        queries.measure_summary: sql.MEASURE_SUMMARY,
        queries.measure_histogram: sql.MEASURE_HISTOGRAM,
        queries.correlation_ranking: sql.CORRELATION_RANKING,
    }
)
def test_query_matches_reference_sql(spark, rough_data, empty_data, query, expected):
    for data_dir in (rough_data, empty_data):
        assert_matches_sql(query(spark, data_dir), expected, data_dir)


def test_risk_model_matches_reference_logistic_regression(spark, rough_data):
    climbs = load_complete_climbs(rough_data)
    scores = (
        queries.risk_model_scoring(spark, rough_data)
        .toPandas()
        .set_index("climb_id")
        .sort_index()
    )
    np.testing.assert_allclose(
        scores.probability, logistic_probabilities(climbs, MEASURES), atol=1e-6
    )
    report = queries.risk_model_quality(spark, rough_data).first()
    assert report.accuracy == pytest.approx(
        (scores.predicted == climbs.succeeded).mean()
    )


def test_risk_model_returns_no_scores_for_single_class_input(
    spark, rough_data, warehouse, tmp_path
):
    successes_df = read_table(spark, rough_data, "climbs").where("succeeded = 1")
    assert risk.train_and_score(
        successes_df, str(tmp_path / "model"), warehouse
    ).isEmpty()


def test_clustering_converges_and_flags_farthest_and_nearest_points(spark, rough_data):
    climbs = load_complete_climbs(rough_data, labelled=False)
    weather = climbs[climbs.climb_date.between(date(2021, 3, 24), date(2023, 3, 23))][
        list(WEATHER)
    ]
    scaled = (weather - weather.min()) / (weather.max() - weather.min())
    actual = (
        queries.series_cluster_anomalies(spark, rough_data)
        .toPandas()
        .set_index("climb_id")
        .sort_index()
    )
    distances = np.linalg.norm(
        scaled.values[:, None] - scaled.groupby(actual.cluster).mean().values, axis=2
    )
    assert set(actual.cluster) == {0, 1}
    np.testing.assert_allclose(actual.distance, distances.min(axis=1), atol=1e-3)
    flags = (
        actual.sort_values("distance", ascending=False, kind="stable")
        .flag.fillna("")
        .tolist()
    )
    assert flags == ["farthest"] * 10 + [""] * (len(actual) - 20) + ["nearest"] * 10


@pytest.fixture(scope="module")
def many_climbs(data_root, tmp_path_factory) -> str:
    """Write a sample of climbs large enough for accuracies across fits and folds to agree within 0.03."""
    data_dir = tmp_path_factory.mktemp("climbs")
    climbs = (
        load_complete_climbs(str(data_root / "sf0.1"))
        .sample(11_200, random_state=0)
        .astype({"succeeded": "int32"})
    )
    climbs.reset_index().to_parquet(data_dir / "climbs.parquet")
    return str(data_dir)


def compute_reference_accuracies(
    data_dir: str, feature_cols, models: dict, *, standardise: bool
) -> dict:
    climbs = load_complete_climbs(data_dir)
    x = pd.get_dummies(climbs[list(feature_cols)]).to_numpy(float)
    x = (
        (x - x.mean(0)) / x.std(0)
        if standardise
        else (x - x.min(0)) / np.ptp(x, axis=0)
    )
    return {
        name: plain_models.cross_validate(model, x, climbs.succeeded.to_numpy())
        for name, model in models.items()
    }


REFERENCE_LINEAR_MODELS = {
    "lr_vanilla": plain_models.logistic,
    "lr_l2": functools.partial(plain_models.logistic, penalty=1.0),
    "svm_linear": plain_models.support_vector,
    "svm_poly": plain_models.quadratic_support_vector,
}


def test_linear_models_share_folds_and_match_reference_accuracies(spark, many_climbs):
    scores = queries.linear_classifier_comparison(spark, many_climbs).toPandas()
    model_metrics = scores.groupby("model").agg(
        {"valid_rows": "sum", "valid_accuracy": "mean", "is_best": "all"}
    )
    assert set(model_metrics.valid_rows) == {10_080}
    assert model_metrics.valid_accuracy[model_metrics.is_best].item() == pytest.approx(
        model_metrics.valid_accuracy.max()
    )
    expected = compute_reference_accuracies(
        many_climbs, ["route", *WEATHER], REFERENCE_LINEAR_MODELS, standardise=True
    )
    assert model_metrics.valid_accuracy.to_dict() == pytest.approx(expected, abs=0.02)


def test_feature_sets_are_ranked_by_their_best_model(spark, many_climbs):
    scores = queries.feature_set_search(spark, many_climbs).toPandas()
    best_scores = (
        scores[scores.is_best].sort_values("set_place").set_index("feature_set")
    )
    assert len(scores) == 28 and best_scores.set_place.tolist() == list(range(1, 8))
    assert best_scores.accuracy.is_monotonic_decreasing
    assert (
        best_scores.accuracy.to_dict()
        == scores.groupby("feature_set").accuracy.max().to_dict()
    )
    actual = scores[scores.feature_set == "THWDS"].set_index("model").accuracy.to_dict()
    expected = compute_reference_accuracies(
        many_climbs, WEATHER, REFERENCE_LINEAR_MODELS, standardise=True
    )
    assert actual == pytest.approx(expected, abs=0.02)


def test_ablation_identifies_the_only_predictive_feature(spark, sample_data, tmp_path):
    climbs = load_complete_climbs(sample_data).reset_index()
    climbs.assign(succeeded=(climbs.wind_direction > 200).astype("int32")).to_parquet(
        tmp_path / "climbs.parquet"
    )
    top_row, *other_rows = (
        queries.feature_ablation(spark, str(tmp_path)).orderBy("place").collect()
    )
    assert (
        top_row.feature == "wind_direction"
        and top_row.baseline > 0.98
        and top_row.accuracy_drop > 0.2
    )
    assert [row.accuracy_drop for row in other_rows] == pytest.approx([0] * 4, abs=0.01)
