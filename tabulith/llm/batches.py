"""Arrow UDF helpers that run NumPy code over a text column in batches limited by byte size as well as row count."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tabulith.functions import ColumnOrName
from tabulith.llm.arrays import from_binary
from tabulith.runtime import ship_package

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20
# Intermediate arrays use tens of bytes per byte of text, so each batch is processed in smaller slices.
SLICE_BYTES = 1 << 19


def prepare_session(spark: SparkSession) -> None:
    """Ship the library to the executors and set the Arrow batch size limit if it is not already configured."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def sanitize_text(column: ColumnOrName = "text") -> Column:
    """Convert the column to valid UTF-8 and replace nulls with empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def iter_slices(
    texts: pa.Array, max_bytes: int = SLICE_BYTES, bytes_per_row: int = 0
) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most `max_bytes` without splitting a text. An oversized text gets its own slice.

    `bytes_per_row` is added to each text's size to account for fixed per-row memory overhead.
    """
    offsets = from_binary(texts)[1] + bytes_per_row * np.arange(len(texts) + 1)
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield texts[start:end]
        start = end


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from a function that maps Arrow arrays to an Arrow array of the same length."""
    prepare_session(spark)

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    # Mark the UDF as nondeterministic so that filters on its result are not pushed down, which would evaluate it twice.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    max_bytes: int = SLICE_BYTES,
    bytes_per_row: int = 0,
) -> Column:
    """Apply `func` to the `text` column, one slice at a time."""

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(text_slice)
                for text_slice in iter_slices(texts, max_bytes, bytes_per_row)
            ]
        )

    return make_arrow_udf(spark, apply_in_slices, return_type)(sanitize_text())


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.record_batch(fields).to_struct_array()
