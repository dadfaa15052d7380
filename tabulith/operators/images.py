"""Preprocess images and run inference with user-supplied models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, posexplode

from tabulith.sources import files
from tabulith.sources.images import map_pixels

# Takes an image's pixels and returns landmarks by detected hand index, as (x, y) coordinates normalised to [0, 1].
LandmarkModel = Callable[[np.ndarray], Mapping[int, Sequence[Sequence[float]]]]

TENSOR_DTYPE = "<f4"
_STATISTICS = ("mean_blue", "mean_green", "mean_red", "mean_square", "corner_mean")
# The model file is broadcast, so its size is limited.
MAX_NETWORK_BYTES = 1 << 30


@dataclass(frozen=True)
class SavedNetwork:
    """A model file on any file system Spark supports, with a framework-specific loader that runs in each task.

    `load` takes the file's bytes and returns a function that maps one preprocessed image to the network's outputs.
    """

    path: str
    load: Callable[[bytes], Callable[[np.ndarray], np.ndarray]]


def resize(pixels: np.ndarray, height: int, width: int) -> np.ndarray:
    """Resize an image using bilinear interpolation between pixel centres, without antialiasing or rounding."""

    def interpolate_axis(values: np.ndarray, size: int) -> np.ndarray:
        position = np.clip(
            (np.arange(size) + 0.5) * len(values) / size - 0.5, 0, len(values) - 1
        )
        lower_index = position.astype(int)
        low = values[lower_index]
        high = values[np.minimum(lower_index + 1, len(values) - 1)]
        return low + (high - low) * (position - lower_index)[:, None, None]

    columns = interpolate_axis(
        np.ascontiguousarray(pixels.swapaxes(0, 1), dtype=float), width
    )
    return interpolate_axis(np.ascontiguousarray(columns.swapaxes(0, 1)), height)


def prepare_images(images: DataFrame, height: int, width: int) -> DataFrame:
    """Resize readable images and normalise their pixel values to [0, 1].

    `pixels` holds height x width x 3 little-endian 32-bit floats. Summary statistics (per-channel means, mean square
    and top-left quadrant mean) allow a table of images to be validated without loading the pixels.
    """

    def preprocess(pixels: np.ndarray) -> dict:
        values = resize(pixels, height, width) / 255
        statistics = (
            *values.mean(axis=0).mean(axis=0),
            (values**2).mean(),
            values[: height // 2, : width // 2].mean(),
        )
        return {
            "pixels": values.astype(TENSOR_DTYPE).tobytes(),
            **dict(zip(_STATISTICS, statistics)),
        }

    schema = ", ".join(["pixels binary", *[f"{name} double" for name in _STATISTICS]])
    return map_pixels(images, lambda: preprocess, schema)


def apply_network(
    images: DataFrame, network: SavedNetwork, height: int, width: int
) -> DataFrame:
    """Preprocess readable images as in `prepare_images`, run inference and add the flattened `outputs`."""
    model_bytes = files.read_file(
        images.sparkSession, network.path, MAX_NETWORK_BYTES + 1
    )
    if len(model_bytes) > MAX_NETWORK_BYTES:
        raise ValueError(
            f"{network.path} is too large to broadcast: the limit is {MAX_NETWORK_BYTES} bytes."
        )
    model_broadcast = images.sparkSession.sparkContext.broadcast(model_bytes)

    def load_predictor() -> Callable[[np.ndarray], dict]:
        predict = network.load(model_broadcast.value)
        return lambda pixels: {
            "outputs": np.ravel(predict(resize(pixels, height, width) / 255)).tolist()
        }

    return map_pixels(images, load_predictor, "outputs array<double>")


def detect_landmarks(
    images: DataFrame, load_model: Callable[[], LandmarkModel]
) -> DataFrame:
    """Return one row of `x` and `y` coordinates per readable image, `hand` and `landmark`."""

    def load_detector() -> Callable[[np.ndarray], dict]:
        model = load_model()
        return lambda pixels: {
            "hands": [
                (hand, np.asarray(points).tolist())
                for hand, points in model(pixels).items()
            ]
        }

    detections = map_pixels(
        images,
        load_detector,
        "hands array<struct<hand: int, points: array<array<double>>>>",
    )
    image_cols = detections.drop("hands").columns
    hands = detections.select(*image_cols, inline("hands"))
    points = hands.select(
        *image_cols, "hand", posexplode("points").alias("landmark", "point")
    )
    return points.select(
        *image_cols,
        "hand",
        "landmark",
        col("point")[0].alias("x"),
        col("point")[1].alias("y"),
    )
