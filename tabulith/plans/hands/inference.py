"""Inference with pretrained models: keypoint network evaluation and landmark detection."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, hypot, substring_index

from tabulith.operators.images import (
    LandmarkModel,
    SavedNetwork,
    apply_network,
    detect_landmarks,
)
from tabulith.plans.hands.dataset import INPUT_HEIGHT, INPUT_WIDTH, split_annotations
from tabulith.plans.hands.keypoints import add_pixel_coordinates, get_target_keypoints
from tabulith.runtime import repartition_small_scan
from tabulith.sources.images import (
    read_image_folder,
    filter_readable_images,
    unreadable_images,
)
from tabulith.sources.warehouse import Warehouse


def evaluate_network(
    tasks: DataFrame, network: SavedNetwork, reports: Warehouse, seed: int
) -> DataFrame:
    """Return each annotated keypoint's prediction and Euclidean `error`, with the mean `test_error` for its joint.

    Network outputs must have the same layout as the training targets. Splits match the training set built with the
    same seed. Writes `point_errors`, `joint_errors` and `unreadable_images` to `reports`.
    """
    files = tasks.select("task_id", "image_file")
    poses = apply_network(
        filter_readable_images(repartition_small_scan(files)),
        network,
        INPUT_HEIGHT,
        INPUT_WIDTH,
    )
    annotations = split_annotations(tasks, seed).join(poses, "task_id")
    x, y = (col("outputs")[2 * col("cell") + axis] for axis in (0, 1))
    errors = (
        get_target_keypoints(tasks)
        .join(annotations, ["task_id", "annotation_no"])
        .select(
            "task_id",
            "annotation_no",
            "label",
            "split",
            x.alias("predicted_x"),
            y.alias("predicted_y"),
            hypot(x - col("x"), y - col("y")).alias("error"),
        )
    )
    tables = {"point_errors": errors, "unreadable_images": unreadable_images(files)}
    point_errors = reports.replace_all(tables)["point_errors"]
    test_errors = (
        point_errors.filter("split = 'test'")
        .groupBy("label")
        .agg(avg("error").alias("test_error"))
    )
    joint_report = test_errors.selectExpr(
        "left(label, 1) AS hand", "substr(label, 3) AS joint", "*"
    )
    joint_errors = reports.replace("joint_errors", joint_report)
    # Safe to broadcast: there is at most one row for each of the 32 labels.
    return point_errors.join(broadcast(joint_errors), "label", "left").select(
        *point_errors.columns, "test_error"
    )


def landmark_pixels(
    image_folder: str, load_model: Callable[[], LandmarkModel], reports: Warehouse
) -> DataFrame:
    """Return the pixel coordinates of all hand landmarks detected in a folder of BMP files.

    Any other files are recorded in the `unreadable_images` table in `reports`.
    """
    raw_files = read_image_folder(reports.spark, image_folder, convert=False)
    files = raw_files.select(
        substring_index("path", "/", -1).alias("file_name"), "image_file"
    )
    reports.replace("unreadable_images", unreadable_images(files))
    landmarks = add_pixel_coordinates(
        detect_landmarks(filter_readable_images(files), load_model), scale=1
    )
    return landmarks.select(
        "file_name", "hand", "landmark", "width", "height", "px", "py"
    )
