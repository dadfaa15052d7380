"""Read, write and process images stored as uncompressed 24-bit BMP files in a binary `image_file` column.

Headers are parsed with column expressions, so extracting dimensions and detecting unreadable files needs no Python
workers. Pixels are decoded on executors into (height, width, 3) arrays with a top-left origin and BGR channel order.
"""

import struct
from collections.abc import Callable, Iterator, Mapping
from typing import Any
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulith.runtime import ship_package
from tabulith.sources import files

PixelFunction = Callable[[np.ndarray], Mapping[str, Any]]

_IMAGES_PER_BATCH = 16


def _encode_bmp(image: Mapping[str, Any]) -> bytes:
    """Encode a Spark image struct as BMP. Return empty bytes (an unreadable file) if Spark failed to decode it."""
    height, width = image["height"], image["width"]
    if height <= 0:
        return b""
    pixels = np.frombuffer(image["data"], np.uint8).reshape(height, width, -1)[..., :3]
    scanlines = np.broadcast_to(pixels, (height, width, 3)).reshape(height, -1)
    padded = np.pad(scanlines, [(0, 0), (0, -3 * width % 4)]).tobytes()
    return (
        struct.pack(
            "<2sI4xIIiiHH24x", b"BM", 54 + len(padded), 54, 40, width, -height, 1, 24
        )
        + padded
    )


def read_image_folder(
    spark: SparkSession, folder: str, convert: bool = True
) -> DataFrame:
    """Read a folder recursively into `path` and `image_file` columns. `convert` encodes JPEG, PNG and GIF as BMP."""
    if not convert:
        files_df = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr("path", "content AS image_file")

    def convert_to_bmp(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for image in (value.as_py() for batch in batches for value in batch["image"]):
            yield pa.record_batch(
                {"path": [image["origin"]], "image_file": [_encode_bmp(image)]}
            )

    ship_package(spark)
    images_df = spark.read.load(folder, "image", recursiveFileLookup=True)
    return images_df.mapInArrow(convert_to_bmp, "path string, image_file binary")


def write_image_folder(df: DataFrame, folder: str) -> None:
    """Write each non-null `image_file` unchanged as `file_name` in a new folder, which must be accessible to PyArrow.

    Files are written by executors. A retried task overwrites the same files.
    """
    spark = df.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    files.make_folder(spark, folder)
    uri = quote(files.qualify_path(spark, folder), safe=":/@")

    def write_partition(rows: Iterator[Row]) -> None:
        file_system, path = FileSystem.from_uri(uri)
        for name, content in rows:
            with file_system.open_output_stream(
                f"{path}/{name.replace('/', '_')}", compression=None
            ) as stream:
                stream.write(content)

    df.select("file_name", "image_file").dropna().foreachPartition(write_partition)


def _header_uint_sql(offset: int, size: int) -> str:
    """Return SQL that reads an unsigned little-endian integer at a byte offset in the header."""
    hex_bytes = ", ".join(
        f"hex(substring(_header, {offset + byte}, 1))" for byte in range(size, 0, -1)
    )
    return f"bigint(conv(concat({hex_bytes}), 16, 10))"


def _parse_bmp_header(df: DataFrame) -> DataFrame:
    # The legacy BITMAPCOREHEADER is 12 bytes long, with 16-bit dimensions and no compression field.
    is_core = f"{_header_uint_sql(14, 4)} = 12"
    fields = {
        "_offset": _header_uint_sql(10, 4),
        "_header_size": _header_uint_sql(14, 4),
        "_width": f"if({is_core}, {_header_uint_sql(18, 2)}, {_header_uint_sql(18, 4)})",
        "_height": f"if({is_core}, {_header_uint_sql(20, 2)}, shiftright(shiftleft({_header_uint_sql(22, 4)}, 32), 32))",
        "_bits": f"if({is_core}, {_header_uint_sql(24, 2)}, {_header_uint_sql(28, 2)})",
        "_compression": f"if({is_core}, 0, {_header_uint_sql(30, 4)})",
    }
    problem_sql = """CASE
        WHEN image_file IS NULL THEN 'missing'
        WHEN substring(_header, 1, 2) <> binary('BM') THEN 'not_bmp'
        WHEN length(image_file) < greatest(26, 14 + _header_size) THEN 'cut_off'
        WHEN _bits <> 24 OR _compression <> 0 OR _width NOT BETWEEN 1 AND 2147483647 OR _height = 0
            OR _header_size <> 12 AND _header_size < 40 OR _offset < 14 + _header_size THEN 'unsupported'
        WHEN length(image_file) < _offset + double((3 * _width + 3) div 4 * 4) * abs(_height) THEN 'cut_off' END"""
    header_df = df.withColumn("_header", substring("image_file", 1, 34))
    parsed_df = header_df.withColumns({name: expr(sql) for name, sql in fields.items()})
    return parsed_df.withColumn("problem", expr(problem_sql))


def filter_readable_images(df: DataFrame) -> DataFrame:
    """Return the rows with a readable image, adding its `width` and `height` in pixels."""
    dimensions = col("_width").cast("int").alias("width"), F.abs("_height").cast(
        "int"
    ).alias("height")
    return (
        _parse_bmp_header(df).where("problem IS NULL").select(*df.columns, *dimensions)
    )


def unreadable_images(df: DataFrame) -> DataFrame:
    """Return the rows with an unreadable image, dropping `image_file`.

    The added `problem` column is 'missing', 'not_bmp', 'unsupported' or 'cut_off'.
    """
    return (
        _parse_bmp_header(df)
        .where("problem IS NOT NULL")
        .select(*df.columns, "problem")
        .drop("image_file")
    )


def _decode_bmp(content: bytes, width: int, height: int) -> np.ndarray:
    offset = int.from_bytes(content[10:14], "little")
    stride = (3 * width + 3) // 4 * 4
    scanlines = np.frombuffer(content, np.uint8, height * stride, offset).reshape(
        height, stride
    )
    pixels = scanlines[:, : 3 * width].reshape(height, width, 3)
    is_top_down = content[14] != 12 and content[25] >= 128
    return pixels if is_top_down else pixels[::-1]


def map_pixels(
    images_df: DataFrame, make_pixel_fn: Callable[[], PixelFunction], schema: str
) -> DataFrame:
    """Apply a function to the pixels of readable images, replacing `image_file` with its output columns.

    `make_pixel_fn` builds that function once per task, which avoids reloading a model for every image.
    """
    output_schema = StructType(
        images_df.drop("image_file").schema.fields + StructType.fromDDL(schema).fields
    )
    result_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pixel_fn = None
        for batch in batches:
            pixel_fn = pixel_fn or make_pixel_fn()
            # Results can be much larger than the input files, so yield them in small batches.
            for start in range(0, batch.num_rows, _IMAGES_PER_BATCH):
                chunk = batch.slice(start, _IMAGES_PER_BATCH)
                images = zip(
                    *(
                        chunk[name].to_pylist()
                        for name in ("image_file", "width", "height")
                    )
                )
                results = pa.RecordBatch.from_pylist(
                    [pixel_fn(_decode_bmp(*image)) for image in images], result_schema
                )
                metadata = chunk.drop_columns("image_file")
                yield pa.record_batch(
                    metadata.columns + results.columns,
                    names=metadata.column_names + results.column_names,
                )

    ship_package(images_df.sparkSession)
    return images_df.mapInArrow(process_batches, output_schema)
