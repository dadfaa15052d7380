import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tabulith.plans.hands import inference, queries, sql
from tabulith.plans.hands.dataset import write_training_set
from tabulith.plans.hands.keypoints import JOINT_SLOTS
from tabulith.sources.images import write_image_folder
from tabulith.sources.tables import read_table
from tests import bitmaps
from tests.comparing import assert_rows, capture_query_plans, run_sql, read_table_rows


@pytest.fixture(scope="module")
def tasks(rough_data):
    """Return a (task, pixels) pair for each task whose image can be decoded."""
    decoded = [
        (task, bitmaps.decode(task["image_file"]))
        for task in read_table_rows(rough_data, "hand_tasks")
    ]
    return [(task, pixels) for task, pixels in decoded if pixels is not None]


def test_keypoints_are_converted_to_pixel_coordinates(spark, rough_data, tasks):
    expected = []
    for task, pixels in tasks:
        height, width, _ = pixels.shape
        for annotation_no, annotation in enumerate(task["annotations"] or []):
            for point_no, point in enumerate((annotation or {}).get("result") or []):
                x, y, labels = map(
                    ((point or {}).get("value") or {}).get, ("x", "y", "keypointlabels")
                )
                if None not in (x, y) and 0 <= x <= 100 and 0 <= y <= 100:
                    position = int(x * width / 100), int(y * height / 100)
                    expected.append(
                        (
                            task["task_id"],
                            annotation_no,
                            point_no,
                            (labels or [None])[0],
                            *position,
                        )
                    )
    assert_rows(queries.hand_keypoint_pixels(spark, rough_data), expected)


def test_image_preprocessing_matches_reference(spark, rough_data, tasks):
    expected = []
    for task, pixels in tasks:
        normalised = bitmaps.resize_image(pixels, 176, 240) / 255
        means = (
            *normalised.mean(axis=(0, 1)),
            (normalised**2).mean(),
            normalised[:88, :120].mean(),
        )
        expected.append((task["task_id"], pixels.shape[1], pixels.shape[0], *means))
    assert_rows(queries.hand_image_preparation(spark, rough_data), expected)


def test_landmark_inference_matches_reference(spark, rough_data, tasks):
    expected = []
    for task, pixels in tasks:
        height, width, _ = pixels.shape
        for hand in (0, 1):
            red_pixels = [
                pixel
                for pixel in np.argwhere(pixels[..., 2] >= 150)
                if (pixel[1] >= width // 2) == hand
            ]
            if red_pixels:
                landmarks = np.linspace(
                    np.min(red_pixels, axis=0), np.max(red_pixels, axis=0), 21
                )
                expected += [
                    (task["task_id"], hand, k, x / width, y / height)
                    for k, (y, x) in enumerate(landmarks)
                ]
    assert_rows(queries.hand_landmark_inference(spark, rough_data), expected)


def test_training_set_has_one_target_per_annotation(spark, rough_data, tasks):
    readable_task_ids = {task["task_id"] for task, _ in tasks}
    targets = defaultdict(list)
    for task_id, annotation_no, _, name, *coordinates in sorted(
        run_sql(sql.KEYPOINT_SLOTS, rough_data)[1]
    ):
        if task_id in readable_task_ids:
            targets[task_id, annotation_no, name] += coordinates
    examples = queries.hand_training_set(spark, rough_data).collect()
    assert (
        len(examples) == len(targets)
        and {row[:3]: row.target for row in examples} == targets
    )
    split_sizes = Counter(row.split for row in examples)
    test_size = math.ceil(len(examples) / 10)
    assert (split_sizes["test"], split_sizes["validation"]) == (
        test_size,
        math.ceil((len(examples) - test_size) * 3 / 10),
    )


def test_training_set_is_partitioned_by_split_without_sorting_or_shuffling_tensors(
    spark, dataset, warehouse, tmp_path
):
    images = [np.full((2, 3, 3), 20 * task_id, np.uint8) for task_id in range(10)]
    rows = [
        (task_id, None, [{"result": []}], bitmaps.encode(image))
        for task_id, image in enumerate(images)
    ]
    tasks_df = read_table(spark, dataset(hand_tasks=rows), "hand_tasks")
    path = str(tmp_path / "examples")
    plans = "".join(
        capture_query_plans(
            spark, lambda: write_training_set(tasks_df, path, warehouse, 42)
        )
    )
    assert "pixels#" in plans and not re.search(
        r"\) (Sort|Exchange).*\nInput.*pixels#", plans
    )
    for split, size in {"train": 6, "validation": 3, "test": 1}.items():
        written_rows = spark.read.parquet(f"{path}/split={split}").collect()
        assert len(written_rows) == size
        for row in written_rows:
            assert (
                row.pixels
                == np.full((176, 240, 3), 20 * row.task_id / 255, "<f4").tobytes()
            )
    with pytest.raises(FileExistsError):
        write_training_set(tasks_df, path, warehouse, 42)


def test_pose_errors_use_last_keypoint_per_joint(spark, rough_data, tasks):
    splits = {
        row[:2]: row.split
        for row in queries.hand_training_set(spark, rough_data).collect()
    }
    expected = {}
    for task, pixels in tasks:
        brightness = (bitmaps.resize_image(pixels, 176, 240) / 255).mean()
        for annotation_no, annotation in enumerate(task["annotations"] or []):
            for point in (annotation or {}).get("result") or []:
                x, y, labels = map(
                    ((point or {}).get("value") or {}).get, ("x", "y", "keypointlabels")
                )
                hand, _, joint = ((labels or [""])[0] or "").partition("_")
                if (
                    hand in ("L", "R")
                    and joint in JOINT_SLOTS
                    and None not in (x, y)
                    and math.isfinite(x + y)
                ):
                    offset = JOINT_SLOTS[joint] + 10 * brightness
                    prediction = ((20 if hand == "L" else 60) + offset, 70 - offset)
                    split = splits[task["task_id"], annotation_no]
                    expected[task["task_id"], annotation_no, labels[0]] = (
                        split,
                        *prediction,
                        math.dist(prediction, (x, y)),
                    )
    test_errors_by_label = defaultdict(list)
    for (_, _, label), (split, _, _, error) in expected.items():
        test_errors_by_label[label] += [error] if split == "test" else []
    mean_errors = {
        label: np.mean(errors)
        for label, errors in test_errors_by_label.items()
        if errors
    }
    expected_rows = [
        (*key, *values, mean_errors.get(key[2])) for key, values in expected.items()
    ]
    assert_rows(queries.hand_pose_estimation(spark, rough_data), expected_rows)


def test_image_folder_inference_returns_pixel_coordinates(frame, warehouse, tmp_path):
    pixels = np.zeros((4, 8, 3), np.uint8)
    pixels[1, 4, 2] = pixels[3, 7, 2] = 200
    # The last two entries simulate an unreadable file and a missing file.
    files = [
        ("hand.bmp", bitmaps.encode(pixels)),
        ("notes.txt", b"no image"),
        ("none.bmp", None),
    ]
    image_dir = str(tmp_path / "my images")
    write_image_folder(frame("file_name string, image_file binary", *files), image_dir)
    landmarks_df = inference.landmark_pixels(
        image_dir, queries.load_offline_detector, warehouse
    )
    expected = [
        ("hand.bmp", 1, 0, 8, 4, 4, 1),
        ("hand.bmp", 1, 10, 8, 4, 5, 2),
        ("hand.bmp", 1, 20, 8, 4, 7, 3),
    ]
    assert_rows(landmarks_df.filter("landmark % 10 = 0"), expected)
    assert_rows(warehouse.read("unreadable_images"), [("notes.txt", "not_bmp")])
