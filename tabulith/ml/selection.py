"""Model selection: cross-validate classifiers and persist the best one for inference."""

import io
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, lit, when

from tabulith.ml.examples import (
    TEST_FOLD,
    Arrays,
    Examples,
    Learner,
    Model,
    plan_trials,
)
from tabulith.ml.features import FeatureSpace, Scaling
from tabulith.runtime import (
    map_concurrently,
    checkpoint_frame,
    create_small_frame,
    union_all,
    make_unique_name,
)
from tabulith.sources.warehouse import Warehouse

_MANIFEST_SCHEMA = "member string, scaling string, arrays binary, tables array<string>, pipelines array<string>"


@dataclass(frozen=True)
class VotingEnsemble:
    """Majority vote over other candidates, which are referenced by name and not refitted. Ties predict 0."""

    members: Sequence[str]


Candidates = Mapping[str, Learner | VotingEnsemble]
Members = Mapping[str, tuple[Learner, Model]]


@dataclass(frozen=True)
class CrossValidationResult:
    """Scores and fitted models from a cross-validation run.

    `scores` has one row per `feature_set`, `model` and `fold`, with `train_accuracy` and `valid_accuracy`.
    """

    scores: pd.DataFrame
    # Fitted member learners, keyed by candidate name.
    fitted: Mapping[str, Members]

    def mean_accuracy(self, by: str | list[str]) -> pd.Series:
        """Return the unweighted mean accuracy across validation folds, preserving the order of `scores`."""
        means = (
            self.scores[self.scores["fold"] != TEST_FOLD]
            .groupby(by, sort=False)["valid_accuracy"]
            .mean()
        )
        # Round so that equal means tie regardless of floating-point summation order.
        return means.round(12)

    def test_accuracy(self, by: str | list[str]) -> pd.Series:
        return self.scores[self.scores["fold"] == TEST_FOLD].set_index(by)[
            "valid_accuracy"
        ]


def _majority_vote(prediction_dfs: Sequence[DataFrame]) -> DataFrame:
    if len(prediction_dfs) == 1:
        return prediction_dfs[0]
    grouped_votes = union_all(prediction_dfs).groupBy(
        "trial", "row_id", "held_out", "label"
    )
    return grouped_votes.agg((avg("prediction") > 0.5).cast("int").alias("prediction"))


def cross_validate(
    examples: Examples,
    candidates: Candidates,
    feature_sets: Mapping[str, Sequence[int]],
    folds: Sequence[int],
    *,
    with_training: bool = False,
) -> CrossValidationResult:
    """Evaluate each candidate on every feature set and fold, training on the other folds.

    If `folds` includes the test fold, the final model is fitted on all validation folds in the same passes.
    An accuracy is NaN if it was not requested or there are no rows to compute it from.
    """
    grid = pd.DataFrame(
        [
            (feature_set, model, fold, set_idx * len(folds) + fold_idx)
            for set_idx, feature_set in enumerate(feature_sets)
            for model in candidates
            for fold_idx, fold in enumerate(folds)
        ],
        columns=["feature_set", "model", "fold", "trial"],
    )
    if not examples.count:
        return CrossValidationResult(
            grid.assign(train_accuracy=np.nan, valid_accuracy=np.nan), {}
        )
    trials = plan_trials(examples.width, list(feature_sets.values()), folds)
    learners = {
        name: learner
        for name, learner in candidates.items()
        if not isinstance(learner, VotingEnsemble)
    }
    members = {
        name: [name] if name in learners else candidates[name].members
        for name in candidates
    }
    models, prediction_dfs = {}, {}

    def fit_and_predict(name: str) -> None:
        models[name] = learners[name].fit(examples, trials)
        predictions_df = learners[name].predict(
            models[name], examples, held_out_only=not with_training
        )
        is_reused = sum(name in names for names in members.values()) > 1
        prediction_dfs[name] = (
            checkpoint_frame(predictions_df) if is_reused else predictions_df
        )

    map_concurrently(examples.spark, fit_and_predict, learners)
    predictions_df = union_all(
        _majority_vote([prediction_dfs[member] for member in members[name]]).withColumn(
            "model", lit(name)
        )
        for name in candidates
    )
    is_correct = (col("label") == col("prediction")).cast("int")
    is_held_out = col("held_out")
    scores_df = predictions_df.groupBy("model", "trial").agg(
        avg(when(~is_held_out, is_correct)).alias("train_accuracy"),
        avg(when(is_held_out, is_correct)).alias("valid_accuracy"),
    )
    return CrossValidationResult(
        grid.merge(scores_df.toArrow().to_pandas(), how="left", on=["model", "trial"]),
        {
            name: {
                member: (learners[member], models[member]) for member in members[name]
            }
            for name in candidates
        },
    )


def places(values: pd.Series) -> pd.Series:
    """Rank values in descending order, starting at 1. Ties are broken by input order, and NaN ranks last."""
    return values.rank(method="first", ascending=False, na_option="bottom").astype(int)


def _to_bytes(arrays: Arrays) -> bytes:
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return buffer.getvalue()


@dataclass(frozen=True)
class Classifier:
    """A fitted candidate together with its feature encoding.

    It must come from a cross-validation run that used one feature set and included the test fold. New rows are
    assigned to the test fold, so they are scored by the model fitted on all validation folds.
    """

    space: FeatureSpace
    scaling: Scaling
    members: Members

    def predict(self, df: DataFrame, key: str) -> DataFrame:
        """Return the key and `prediction` for each complete row. `key` must be a unique integer column."""
        unlabelled_df = df.withColumns(
            {"row_id": col(key), "label": lit(0), "fold": lit(TEST_FOLD)}
        )
        with Examples(
            self.space.assemble(unlabelled_df, self.scaling),
            df.count(),
            self.space.width,
        ) as examples:
            scored_df = _majority_vote(
                [
                    learner.predict(model, examples)
                    for learner, model in self.members.values()
                ]
            )
        return scored_df.select(col("row_id").alias(key), "prediction")

    def save(self, warehouse: Warehouse) -> None:
        self.space.save(warehouse)
        manifest = []
        for member, (_, model) in self.members.items():
            final_trial = model.arrays["held_out"].tolist().index(TEST_FOLD)
            for name, table_df in model.tables.items():
                warehouse.replace(
                    f"{member}_{name}", table_df.where(col("trial") == final_trial)
                )
            pipeline_paths = [
                f"_pipelines/{make_unique_name(member)}" for _ in model.pipelines
            ]
            for path, pipeline in zip(pipeline_paths, model.pipelines):
                pipeline.save(f"{warehouse.root}/{path}")
            manifest.append(
                (
                    member,
                    self.scaling,
                    _to_bytes(model.arrays),
                    list(model.tables),
                    pipeline_paths,
                )
            )
        warehouse.replace(
            "classifier",
            create_small_frame(warehouse.spark, manifest, _MANIFEST_SCHEMA),
        )

    @classmethod
    def load(cls, warehouse: Warehouse, candidates: Candidates) -> "Classifier":
        manifest = warehouse.read("classifier").collect()
        members = {}
        for member, _, array_bytes, table_names, pipeline_paths in manifest:
            tables = {name: warehouse.read(f"{member}_{name}") for name in table_names}
            pipelines = [
                PipelineModel.load(f"{warehouse.root}/{path}")
                for path in pipeline_paths
            ]
            members[member] = candidates[member], Model(
                dict(np.load(io.BytesIO(array_bytes))), tables, pipelines
            )
        return cls(FeatureSpace.load(warehouse), manifest[0].scaling, members)
