"""Adapter for using any MLlib classifier as a cross-validation candidate."""

from dataclasses import dataclass

import numpy as np
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulith.ml.examples import TEST_FOLD, Arrays, Examples, Model
from tabulith.runtime import map_concurrently, union_all


def _vectors(examples: Examples) -> DataFrame:
    return examples.rows.select(
        "row_id",
        "fold",
        col("y").alias("label"),
        array_to_vector("x").alias("all_features"),
    )


@dataclass(frozen=True)
class MllibLearner:
    """Wraps an estimator that reads `features` and `label`. Each trial makes its own passes over the data."""

    estimator: Estimator

    def fit(self, examples: Examples, trials: Arrays) -> Model:
        def fit_trial(trial: int) -> PipelineModel:
            feature_indices = np.flatnonzero(trials["columns"][trial]).tolist()
            slicer = VectorSlicer(
                inputCol="all_features", outputCol="features", indices=feature_indices
            )
            train_df = _vectors(examples).filter(
                ~col("fold").isin(TEST_FOLD, int(trials["held_out"][trial]))
            )
            return Pipeline(stages=[slicer, self.estimator.copy()]).fit(train_df)

        return Model(
            trials,
            pipelines=map_concurrently(
                examples.spark, fit_trial, range(len(trials["held_out"]))
            ),
        )

    def predict(
        self, model: Model, examples: Examples, held_out_only: bool = True
    ) -> DataFrame:
        def predict_trial(trial: int, pipeline: PipelineModel) -> DataFrame:
            held_out = col("fold") == int(model.arrays["held_out"][trial])
            scoring_df = _vectors(examples).filter(
                held_out if held_out_only else held_out | (col("fold") != TEST_FOLD)
            )
            return pipeline.transform(
                scoring_df.withColumn("held_out", held_out)
            ).selectExpr(
                f"{trial} AS trial",
                "row_id",
                "held_out",
                "label",
                "int(prediction) AS prediction",
            )

        return union_all(
            predict_trial(trial, pipeline)
            for trial, pipeline in enumerate(model.pipelines)
        )
