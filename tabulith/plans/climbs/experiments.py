"""Model and feature selection experiments for predicting climb success."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from tabulith.ml.boosting import BoostingLearner
from tabulith.ml.examples import TEST_FOLD, Examples
from tabulith.ml.features import FeatureSpace
from tabulith.ml.forest import ForestLearner
from tabulith.ml.linear import LinearLearner
from tabulith.ml.selection import (
    Candidates,
    Classifier,
    CrossValidationResult,
    VotingEnsemble,
    cross_validate,
    places,
)
from tabulith.operators.ordering import add_row_numbers
from tabulith.operators.sampling import (
    run_of,
    share_of,
    shuffled_order,
    stratified_folds,
)
from tabulith.plans.climbs.records import KEY, LABEL, MEASURES, WEATHER, labelled
from tabulith.runtime import create_small_frame
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

NUM_FOLDS = 5
TEST_FRACTION = 0.1

LINEAR_MODELS = {
    "lr_vanilla": LinearLearner("logistic", c=None),
    "lr_l2": LinearLearner("logistic"),
    "svm_linear": LinearLearner("hinge"),
    "svm_poly": LinearLearner("hinge", quadratic=True),
}

ENSEMBLE_MODELS = {
    "lr": LinearLearner("logistic", c=None, standardise=False),
    "svm": LinearLearner("hinge", standardise=False),
    "decision_tree": ForestLearner(trees=1),
    "random_forest": ForestLearner(trees=100, seed=23),
    "grad_boost": BoostingLearner(stages=100, depth=3, rate=0.1),
    "voting": VotingEnsemble(["lr", "svm", "decision_tree"]),
}

# Feature sets are named by the initials of their input columns.
FEATURES_BY_INITIAL = {
    "R": "route",
    "B": "battery_voltage",
    "T": "temperature",
    "H": "humidity",
    "W": "wind_speed",
    "D": "wind_direction",
    "S": "solar_radiation",
}
FEATURE_SETS = ("RTHWDS", "THWDS", "RBTHWD", "RTHWS", "RBWDS", "RWS", "RBWS")

# Spark types for report columns. Unlisted columns hold accuracy metrics and default to double.
_REPORT_TYPES = {
    **dict.fromkeys(["model", "feature", "feature_set"], "string"),
    **dict.fromkeys(["fold", "place", "set_place"], "int"),
    **dict.fromkeys(["valid_rows", "cv_rows", "test_rows"], "bigint"),
    "is_best": "boolean",
}


@dataclass(frozen=True)
class Experiment:
    examples: Examples
    space: FeatureSpace
    test_rows: int
    cv_rows: int

    def validate(
        self,
        candidates: Candidates,
        inputs: Mapping[str, Sequence[str]],
        *,
        with_test: bool = False,
        with_training: bool = False,
    ) -> CrossValidationResult:
        feature_sets = {
            name: self.space.slots_of(columns) for name, columns in inputs.items()
        }
        folds = range(TEST_FOLD if with_test else 1, NUM_FOLDS + 1)
        return cross_validate(
            self.examples, candidates, feature_sets, folds, with_training=with_training
        )

    def report(self, results: pd.DataFrame, *columns: str) -> DataFrame:
        report_pdf = results.assign(cv_rows=self.cv_rows, test_rows=self.test_rows)[
            list(columns)
        ].astype(object)
        schema = ", ".join(
            f"{column} {_REPORT_TYPES.get(column, 'double')}" for column in columns
        )
        return create_small_frame(
            self.examples.spark,
            report_pdf.where(report_pdf.notna(), None).to_numpy(),
            schema,
        )


@contextmanager
def experiment_on(
    climbs: DataFrame, inputs: Sequence[str], seed: int, *, balanced: bool
) -> Iterator[Experiment]:
    """Hold out a random 10% test set, assign shuffled or stratified folds, and min-max scale numeric features."""
    shuffled, total = add_row_numbers(
        labelled(climbs).select(KEY, LABEL, *inputs),
        shuffled_order([KEY], seed),
        "draw",
    )
    log.info("%d climbs are left after dropping repeated and incomplete ones", total)
    test_size = share_of(total, TEST_FRACTION)
    df = shuffled.withColumn("is_test", col("draw") <= test_size)
    if balanced:
        df = stratified_folds(df, ["is_test", LABEL], [KEY], seed, NUM_FOLDS)
    else:
        df = df.withColumn(
            "fold", run_of(col("draw") - test_size, total - test_size, NUM_FOLDS)
        )
    fold = when(col("is_test"), TEST_FOLD).otherwise(col("fold"))
    df = df.withColumns({"row_id": col(KEY), "label": col(LABEL), "fold": fold})

    numeric_cols = [name for name in inputs if name in MEASURES]
    feature_space = FeatureSpace.fit(
        shuffled, numeric_cols, [name for name in inputs if name not in numeric_cols]
    )
    with Examples(
        feature_space.assemble(df, "minmax"), total, feature_space.width
    ) as examples:
        yield Experiment(examples, feature_space, test_size, total - test_size)


def compare_linear_models(
    climbs: DataFrame, seed: int, candidates: Candidates = LINEAR_MODELS
) -> DataFrame:
    """Report training and validation accuracy per model and fold, using route and weather features."""
    inputs = ("route", *WEATHER)
    with experiment_on(climbs, inputs, seed, balanced=False) as experiment:
        cv_result = experiment.validate(candidates, {"all": inputs}, with_training=True)
    scores, (fold_size, remainder) = cv_result.scores, divmod(
        experiment.cv_rows, NUM_FOLDS
    )
    results = scores.assign(
        valid_rows=fold_size + (scores["fold"] <= remainder),
        is_best=scores["model"].map(places(cv_result.mean_accuracy("model"))) == 1,
    )
    return experiment.report(
        results,
        "model",
        "fold",
        "valid_rows",
        "train_accuracy",
        "valid_accuracy",
        "is_best",
    )


def search_feature_sets(
    climbs: DataFrame,
    seed: int,
    feature_sets: Sequence[str] = FEATURE_SETS,
    candidates: Candidates = LINEAR_MODELS,
) -> DataFrame:
    """Report mean accuracy per model and feature set, ranking each set by its best model."""
    inputs = {
        name: [FEATURES_BY_INITIAL[initial] for initial in name]
        for name in feature_sets
    }
    with experiment_on(
        climbs, list(FEATURES_BY_INITIAL.values()), seed, balanced=False
    ) as experiment:
        cv_result = experiment.validate(candidates, inputs)
    mean_scores = cv_result.mean_accuracy(["feature_set", "model"]).reset_index(
        name="accuracy"
    )
    by_set = mean_scores.groupby("feature_set", sort=False)["accuracy"]
    results = mean_scores.assign(
        is_best=by_set.transform(places) == 1,
        set_place=mean_scores["feature_set"].map(places(by_set.max())),
    )
    return experiment.report(
        results, "feature_set", "model", "cv_rows", "accuracy", "is_best", "set_place"
    )


def select_best_model(
    climbs: DataFrame,
    seed: int,
    model_store: Warehouse,
    candidates: Candidates = ENSEMBLE_MODELS,
) -> DataFrame:
    """Cross-validate the candidates on weather features and save the best, fitted on all folds, to `model_store`.

    The test set is not used for model selection, and test accuracy is reported only for the selected model.
    """
    with experiment_on(climbs, WEATHER, seed, balanced=True) as experiment:
        cv_result = experiment.validate(candidates, {"all": WEATHER}, with_test=True)
    results = cv_result.mean_accuracy("model").to_frame("cv_accuracy")
    results["is_best"] = places(results["cv_accuracy"]) == 1
    results["test_accuracy"] = cv_result.test_accuracy("model").where(
        results["is_best"]
    )
    if cv_result.fitted:
        Classifier(
            experiment.space, "minmax", cv_result.fitted[results["is_best"].idxmax()]
        ).save(model_store)
    columns = (
        "model",
        "cv_rows",
        "test_rows",
        "cv_accuracy",
        "is_best",
        "test_accuracy",
    )
    return experiment.report(results.reset_index(), *columns)


def ablate_features(
    climbs: DataFrame, seed: int, model: str = "grad_boost"
) -> DataFrame:
    """Rank weather features by the drop in model accuracy when each one is removed."""
    inputs = {
        "all": WEATHER,
        **{name: [other for other in WEATHER if other != name] for name in WEATHER},
    }
    with experiment_on(climbs, WEATHER, seed, balanced=True) as experiment:
        mean_scores = experiment.validate(
            {model: ENSEMBLE_MODELS[model]}, inputs
        ).mean_accuracy("feature_set")
    ablation_scores = (
        mean_scores.drop("all").rename_axis("feature").reset_index(name="accuracy")
    )
    accuracy_drops = mean_scores["all"] - ablation_scores["accuracy"]
    results = ablation_scores.assign(
        baseline=mean_scores["all"],
        accuracy_drop=accuracy_drops,
        place=places(accuracy_drops),
    )
    return experiment.report(
        results, "feature", "cv_rows", "baseline", "accuracy", "accuracy_drop", "place"
    )
