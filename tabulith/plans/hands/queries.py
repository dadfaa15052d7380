"""Hand pose jobs that run on a dataset folder."""

import io
from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tabulith.operators.images import LandmarkModel, SavedNetwork, detect_landmarks
from tabulith.plans.hands import dataset, inference, keypoints
from tabulith.plans.hands.keypoints import NUM_SLOTS
from tabulith.runtime import new_scratch_path, repartition_small_scan
from tabulith.sources import files
from tabulith.sources.images import filter_readable_images, unreadable_images
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

MIN_SKIN_RED = 150


def _read_tasks(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "hand_tasks")


def _read_image_files(spark: SparkSession, folder: str) -> DataFrame:
    return _read_tasks(spark, folder).select("task_id", "image_file")


def load_offline_detector() -> LandmarkModel:
    """Return a dry-run detector that places hand landmarks along the diagonal of the red region in each image half."""

    def detect(pixels: np.ndarray) -> dict[int, np.ndarray]:
        height, width, _ = pixels.shape
        steps, hands = np.arange(NUM_SLOTS)[:, None], {}
        for hand, (start, end) in enumerate([(0, width // 2), (width // 2, width)]):
            rows, columns = np.nonzero(pixels[:, start:end, 2] >= MIN_SKIN_RED)
            if len(rows):
                bbox_min, bbox_max = (
                    np.array([start + agg_fn(columns), agg_fn(rows)])
                    for agg_fn in (np.min, np.max)
                )
                hands[hand] = (bbox_min + (bbox_max - bbox_min) * steps / steps[-1]) / [
                    width,
                    height,
                ]
        return hands

    return detect


def save_offline_network(spark: SparkSession) -> SavedNetwork:
    """Save a dry-run network to the shared folder. It predicts a fixed pose offset by the image's mean brightness."""

    def load(content: bytes) -> Callable[[np.ndarray], np.ndarray]:
        base_pose, brightness_weights = np.load(io.BytesIO(content))
        return lambda image: base_pose + brightness_weights * image.mean()

    direction = np.tile([1.0, -1.0], (NUM_SLOTS, 2))
    buffer = io.BytesIO()
    path = f"{new_scratch_path(spark, 'network')}/weights.npy"
    np.save(
        buffer,
        [[20, 70, 60, 70] + np.arange(NUM_SLOTS)[:, None] * direction, 10 * direction],
    )
    files.write_file(spark, path, buffer.getvalue())
    return SavedNetwork(path, load)


def hand_keypoint_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Convert keypoints from percentages to pixel coordinates in their source image."""
    return keypoints.get_pixel_positions(_read_tasks(spark, folder))


def hand_image_preparation(spark: SparkSession, folder: str) -> DataFrame:
    """Decode, resize and scale every image, store the results, and return their sizes and means."""
    return dataset.store_prepared_images(
        _read_image_files(spark, folder), Warehouse.scratch(spark, "hands")
    ).drop("pixels")


def hand_training_set(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Write train, validation and test splits of preprocessed images and targets, and return them without `pixels`."""
    path = new_scratch_path(spark, "hand_examples")
    warehouse = Warehouse.scratch(spark, "hands")
    return dataset.write_training_set(
        _read_tasks(spark, folder), path, warehouse, seed
    ).drop("pixels")


def hand_pose_estimation(
    spark: SparkSession,
    folder: str,
    network: SavedNetwork | None = None,
    seed: int = 42,
) -> DataFrame:
    """Run a saved keypoint network on the preprocessed images and report its per-joint error on the test split."""
    network = network or save_offline_network(spark)
    return inference.evaluate_network(
        _read_tasks(spark, folder), network, Warehouse.scratch(spark, "hands"), seed
    )


def hand_landmark_inference(
    spark: SparkSession,
    folder: str,
    load_model: Callable[[], LandmarkModel] = load_offline_detector,
) -> DataFrame:
    """Run a landmark model on every readable image and flatten the detected hands and landmarks."""
    image_files = _read_image_files(spark, folder)
    Warehouse.scratch(spark, "hands").replace(
        "unreadable_images", unreadable_images(image_files)
    )
    return detect_landmarks(
        filter_readable_images(repartition_small_scan(image_files)), load_model
    ).drop("width", "height")
