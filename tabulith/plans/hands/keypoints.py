"""Hand keypoint transformations for annotation tasks. All operations are row-level, so none requires a shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    explode,
    expr,
    flatten,
    get,
    lit,
    posexplode,
    reverse,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from tabulith.functions.logic import holds
from tabulith.functions.numbers import is_finite
from tabulith.functions.text import substring_after
from tabulith.sources.images import filter_readable_images

NUM_SLOTS = 21
MISSING_COORDINATE = -1.0
# Slot of each annotated joint in the standard 21-keypoint hand model. The other five slots are unused.
JOINT_SLOTS = {
    "wrist": 0,
    "thumb_base": 2,
    "thumb_mp": 3,
    "thumb_tip": 4,
    "index_base": 5,
    "index_mp": 7,
    "index_tip": 8,
    "middle_base": 9,
    "middle_mp": 11,
    "middle_tip": 12,
    "ring_base": 13,
    "ring_mp": 15,
    "ring_tip": 16,
    "pinkie_base": 17,
    "pinkie_mp": 19,
    "pinkie_tip": 20,
}
# Index of each label's keypoint in a target, ordered by slot and then by hand (left before right).
KEYPOINT_INDICES = {
    prefix + joint: 2 * slot + hand
    for joint, slot in JOINT_SLOTS.items()
    for hand, prefix in enumerate(("L_", "R_"))
}


def _keypoint_index(label: Column) -> Column:
    """Return the label's keypoint index, or null for an unknown label."""
    map_entries = ", ".join(
        f"'{name}', {index}" for name, index in KEYPOINT_INDICES.items()
    )
    return try_element_at(expr(f"map({map_entries})"), label)


def _explode_annotations(tasks: DataFrame) -> DataFrame:
    return tasks.select(
        "*", posexplode("annotations").alias("annotation_no", "annotation")
    ).drop("annotations")


def _explode_keypoints(tasks: DataFrame) -> DataFrame:
    points = _explode_annotations(tasks).select(
        "*", posexplode("annotation.result.value").alias("point_no", "point")
    )
    return points.withColumns(
        {
            "label": get("point.keypointlabels", 0),
            "x": col("point.x"),
            "y": col("point.y"),
        }
    )


def unusable_points(tasks: DataFrame) -> DataFrame:
    """Return invalid keypoints excluded from targets, with a `reason` of 'unknown_joint' or 'missing_coordinates'."""
    reason = when(_keypoint_index(col("label")).isNull(), "unknown_joint").when(
        ~holds(is_finite("x") & is_finite("y")), "missing_coordinates"
    )
    points = _explode_keypoints(tasks).select(
        "task_id",
        "annotation_no",
        "point_no",
        "label",
        "x",
        "y",
        reason.alias("reason"),
    )
    return points.filter("reason IS NOT NULL")


def build_targets(tasks: DataFrame) -> DataFrame:
    """Return one row per annotation with its `image_name` and `target` vector (left x, y and right x, y per slot).

    Duplicate labels resolve to the last valid keypoint. Missing keypoints are filled with -1.
    """

    def to_indexed_point(point: Column) -> Column:
        index = when(
            is_finite(point.x) & is_finite(point.y),
            _keypoint_index(get(point.keypointlabels, 0)),
        )
        return struct(index.alias("cell"), array(point.x, point.y).alias("xy"))

    def build_target_vector(points: Column) -> Column:
        def lookup_coordinates(index: Column) -> Column:
            matched_point = get(
                points, (array_position(points.cell, index) - 1).cast("int")
            )
            return coalesce(
                matched_point.xy, lit([MISSING_COORDINATE, MISSING_COORDINATE])
            )

        return flatten(
            transform(sequence(lit(0), lit(2 * NUM_SLOTS - 1)), lookup_coordinates)
        )

    reversed_points = reverse(transform("annotation.result.value", to_indexed_point))
    return (
        _explode_annotations(tasks)
        .withColumn("points", reversed_points)
        .select(
            "task_id",
            "annotation_no",
            substring_after("task_data.img", "-").alias("image_name"),
            build_target_vector(col("points")).alias("target"),
        )
    )


def explode_target_slots(tasks: DataFrame) -> DataFrame:
    """Explode each target into one row per slot, with columns `lx`, `ly`, `rx` and `ry`."""
    per_slot = build_targets(tasks).withColumn(
        "slot", explode(sequence(lit(0), lit(NUM_SLOTS - 1)))
    )
    columns = [
        f"target[4 * slot + {index}] AS {name}"
        for index, name in enumerate(("lx", "ly", "rx", "ry"))
    ]
    return per_slot.selectExpr(
        "task_id", "annotation_no", "slot", "image_name", *columns
    )


def get_target_keypoints(tasks: DataFrame) -> DataFrame:
    """Return the keypoints used in the targets, with their `label`, keypoint index (`cell`), `x` and `y`."""

    def is_later_valid_duplicate(other: Column, other_position: Column) -> Column:
        same_label = get(other.keypointlabels, 0) == col("label")
        return (
            (other_position > col("point_no"))
            & same_label
            & is_finite(other.x)
            & is_finite(other.y)
        )

    points = _explode_keypoints(tasks).withColumn("cell", _keypoint_index(col("label")))
    valid_points = points.filter(
        col("cell").isNotNull() & is_finite("x") & is_finite("y")
    )
    deduplicated = valid_points.filter(
        size(F.filter("annotation.result.value", is_later_valid_duplicate)) == 0
    )
    return deduplicated.select("task_id", "annotation_no", "label", "cell", "x", "y")


def add_pixel_coordinates(points: DataFrame, scale: float) -> DataFrame:
    """Add pixel coordinates `px`, `py` by rescaling `x`, `y` from [0, `scale`] to the image's `width` and `height`."""
    pixel_x = col("x") * col("width") / scale
    pixel_y = col("y") * col("height") / scale
    return points.withColumns(
        {"px": pixel_x.try_cast("int"), "py": pixel_y.try_cast("int")}
    )


def get_pixel_positions(tasks: DataFrame) -> DataFrame:
    """Convert the in-bounds keypoints of readable images from percentages to pixel coordinates `px`, `py`."""
    in_bounds = _explode_keypoints(filter_readable_images(tasks)).filter(
        "x BETWEEN 0 AND 100 AND y BETWEEN 0 AND 100"
    )
    return add_pixel_coordinates(in_bounds, scale=100).select(
        "task_id", "annotation_no", "point_no", "label", "px", "py"
    )
