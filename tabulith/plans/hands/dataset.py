"""Preprocess images and join them with their targets to build the training set."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabulith.operators.images import prepare_images
from tabulith.operators.sampling import holdout_split
from tabulith.plans.hands.keypoints import build_targets, unusable_points
from tabulith.runtime import (
    run_concurrently,
    map_concurrently,
    checkpoint_frame,
    repartition_small_scan,
    store,
)
from tabulith.sources.files import exists
from tabulith.sources.images import filter_readable_images, unreadable_images
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

INPUT_HEIGHT = 176
INPUT_WIDTH = 240
SPLITS = ("train", "validation", "test")


def store_prepared_images(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Preprocess each `image_file`, write `prepared_images` and `unreadable_images`, and return `prepared_images`."""
    prepared = prepare_images(
        filter_readable_images(repartition_small_scan(files)), INPUT_HEIGHT, INPUT_WIDTH
    )
    tables = {
        "prepared_images": prepared,
        "unreadable_images": unreadable_images(files),
    }
    return warehouse.replace_all(tables)["prepared_images"]


def split_annotations(tasks: DataFrame, seed: int) -> DataFrame:
    """Build targets for readable images and assign a `split`: 10% to test and 30% of the remainder to validation."""
    annotations = checkpoint_frame(build_targets(filter_readable_images(tasks)))
    return holdout_split(
        annotations, ["task_id", "annotation_no"], seed, test=0.1, validation=0.3
    )


def write_training_set(
    tasks: DataFrame, path: str, reports: Warehouse, seed: int
) -> DataFrame:
    """Write each annotation's `pixels` and `target` to a new Parquet dataset partitioned by split, and return it.

    Unreadable images and invalid keypoints are written to `reports`.
    """
    spark = tasks.sparkSession
    files = tasks.select("task_id", "image_file")
    if exists(spark, path):
        raise FileExistsError(path)
    # Sort only the targets. Join the image files afterwards and decode them to larger tensors after the last shuffle.
    targets = split_annotations(tasks, seed)
    labelled_images = store(
        filter_readable_images(files).join(targets, "task_id"), "paired_images"
    )

    def build_examples(images: DataFrame) -> DataFrame:
        return prepare_images(images, INPUT_HEIGHT, INPUT_WIDTH).select(
            *targets.drop("split").columns, "pixels", "split"
        )

    def write_split(name: str) -> None:
        """Write one split directly to its partition. `partitionBy` would buffer and sort each Spark task's tensors."""
        build_examples(
            repartition_small_scan(labelled_images.filter(col("split") == name))
        ).drop("split").write.parquet(f"{path}/split={name}")

    run_concurrently(
        spark,
        lambda: map_concurrently(spark, write_split, SPLITS),
        lambda: reports.replace("unreadable_images", unreadable_images(files)),
        lambda: reports.replace("unusable_points", unusable_points(tasks)),
    )
    dataset = spark.read.schema(build_examples(labelled_images).schema).parquet(path)
    log.info("Examples per split: %s", dict(dataset.groupBy("split").count().collect()))
    return dataset
