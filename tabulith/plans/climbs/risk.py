"""Logistic regression model that predicts each climb's success probability for downstream jobs."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from tabulith.functions.numbers import threshold_label
from tabulith.ml.metrics import classification_report, roc_curve
from tabulith.ml.regression import l2_logistic, weight_table
from tabulith.plans.climbs.records import KEY, LABEL, MEASURES, labelled
from tabulith.runtime import checkpoint_frame, create_small_frame
from tabulith.sources.warehouse import Warehouse

SCORE_SCHEMA = f"{KEY} bigint, {LABEL} int, probability double, predicted int"


def train(records: DataFrame, model_path: str) -> bool:
    """Fit the model on labelled records and save it to a new path. Return False if there are fewer than two classes."""
    class_counts = dict(records.groupBy(LABEL).count().collect())
    if len(class_counts) < 2:
        return False
    assembler = VectorAssembler(inputCols=list(MEASURES), outputCol="features")
    Pipeline(stages=[assembler, l2_logistic(LABEL, sum(class_counts.values()))]).fit(
        records
    ).save(model_path)
    return True


def score(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Add the success `probability` and `predicted` label. Records must have all six measures."""
    scored = model.transform(records).select(
        *records.columns, vector_to_array("probability")[1].alias("probability")
    )
    return scored.withColumn("predicted", threshold_label("probability"))


def train_and_score(
    climbs: DataFrame, model_path: str, warehouse: Warehouse
) -> DataFrame:
    """Train on all valid labelled climbs and score them with the reloaded model.

    Writes and returns `scores`. Also writes the `weights`, `classification_report` and `roc_curve` reports.
    """
    spark = climbs.sparkSession
    records = checkpoint_frame(labelled(climbs).select(KEY, LABEL, *MEASURES))
    features = create_small_frame(
        spark, enumerate(MEASURES), "slot int, feature string"
    )
    if train(records, model_path):
        model = PipelineModel.load(model_path)
        scores = score(records, model).drop(*MEASURES)
        weights = weight_table(model.stages[-1], features)
    else:
        scores = create_small_frame(spark, [], SCORE_SCHEMA)
        weights = features.selectExpr("*", "double(NULL) AS weight")
    saved_scores = warehouse.replace("scores", scores)
    eval_df = saved_scores.selectExpr(
        f"{LABEL} AS label", "probability AS score", "predicted AS prediction"
    )
    warehouse.replace_all(
        {
            "weights": weights,
            "classification_report": classification_report(eval_df),
            "roc_curve": roc_curve(eval_df),
        }
    )
    return saved_scores
