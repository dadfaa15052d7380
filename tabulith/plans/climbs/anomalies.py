"""Clustering-based detection of the most anomalous and most typical weather records."""

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from tabulith.ml.clustering import fit_centres, nearest_centre
from tabulith.ml.features import FeatureSpace
from tabulith.operators.cleaning import distinct_complete_rows
from tabulith.plans.climbs.records import KEY, WEATHER
from tabulith.runtime import checkpoint_frame, create_small_frame


class Anomalies(NamedTuple):
    records: DataFrame
    centres: DataFrame


def find_anomalies(
    climbs: DataFrame,
    start: date,
    end: date,
    num_clusters: int = 2,
    num_flagged: int = 10,
    seed: int = 0,
) -> Anomalies:
    """Cluster min-max scaled weather features from `start` (inclusive) to `end` (exclusive).

    Each record keeps its unscaled measures and gains its `cluster` and `distance` to the cluster centre. `flag` is
    'farthest' or 'nearest' for the `num_flagged` records with the largest or smallest distances, respectively.
    """
    in_period = climbs.filter((col("climb_date") >= start) & (col("climb_date") < end))
    records = checkpoint_frame(
        distinct_complete_rows(in_period).select(KEY, "climb_date", *WEATHER)
    )
    feature_space = FeatureSpace.fit(records, WEATHER)
    scaled_features = [feature_space.scaled(name, "minmax") for name in WEATHER]
    centres = fit_centres(records, KEY, scaled_features, num_clusters, seed)
    clustered = records.withColumn(
        "nearest", nearest_centre(scaled_features, centres)
    ).select(*records.columns, "nearest.cluster", "nearest.distance")

    def collect_top_keys(*order_by) -> list[int]:
        return [
            row[KEY]
            for row in clustered.orderBy(*order_by).select(KEY).take(num_flagged)
        ]

    farthest_keys = collect_top_keys(desc("distance"), KEY)
    nearest_keys = collect_top_keys("distance", desc(KEY))
    flag = when(col(KEY).isin(farthest_keys), "farthest").when(
        col(KEY).isin(nearest_keys), "nearest"
    )
    schema = ", ".join(["cluster int", *[f"{name} double" for name in WEATHER]])
    centre_rows = [(cluster, *centre) for cluster, centre in enumerate(centres)]
    return Anomalies(
        clustered.withColumn("flag", flag),
        create_small_frame(climbs.sparkSession, centre_rows, schema),
    )
