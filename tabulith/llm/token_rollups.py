"""Incrementally maintained token totals by source, language and tokenizer version.

Changes are signed deltas: an insert adds a document's counts, a delete subtracts them, and an update does both. The
totals are additive, so a batch's cost scales with its own size and coarser rollups are summed from the finest grain.
"""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    get,
    greatest,
    grouping_id,
    least,
    lit,
    map_from_arrays,
    octet_length,
    zeroifnull,
)

from tabulith.errors import DataQualityError
from tabulith.llm.arrays import to_lists
from tabulith.llm.batches import BATCH_BYTES, map_texts, sanitize_text
from tabulith.llm.tokenizing import TokenCounter, TokenizerFile
from tabulith.runtime import create_small_frame
from tabulith.sources.warehouse import Warehouse

DIMENSIONS = ("tokenizer_version", "source", "lang")
MEASURES = ("n_docs", "n_tokens", "n_bytes")
_SCHEMA = ", ".join(
    [*(f"{name} string" for name in DIMENSIONS), *(f"{name} long" for name in MEASURES)]
)


def count_tokens(
    docs: DataFrame, tokenizer: TokenizerFile, *extra_tokenizers: TokenizerFile
) -> DataFrame:
    """Return one row per input row and tokenizer version, with `doc_id`, the DIMENSIONS and the full text's MEASURES.

    All tokenizers share a single scan, and no special tokens are added. Save the result: later deletes and updates
    subtract these counts, which avoids tokenising the text again. A null text counts as a document with zero tokens,
    duplicate rows are counted separately, and other columns are ignored.
    """
    tokenizers_by_version = {
        file.version: file for file in (tokenizer, *extra_tokenizers)
    }
    counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(list(tokenizers_by_version.values()))
    )

    def count_batch_tokens(texts: pa.Array) -> pa.Array:
        counts = counter.value.count(texts)
        return to_lists(counts.ravel(), np.arange(len(texts) + 1) * counts.shape[1])

    counts_df = docs.select(
        "doc_id",
        col("source").cast("string"),
        col("lang").cast("string"),
        octet_length(sanitize_text()).cast("long").alias("n_bytes"),
        map_texts(
            docs.sparkSession, count_batch_tokens, "array<long>", BATCH_BYTES
        ).alias("counts"),
    )
    counts_by_version = explode(
        map_from_arrays(lit(list(tokenizers_by_version)), "counts")
    ).alias("tokenizer_version", "n_tokens")
    exploded_df = counts_df.select(
        "*", counts_by_version, lit(1).cast("long").alias("n_docs")
    )
    return exploded_df.select("doc_id", *DIMENSIONS, *MEASURES)


def insert_deltas(counts: DataFrame) -> DataFrame:
    return counts.select(*DIMENSIONS, *MEASURES)


def delete_deltas(counts: DataFrame) -> DataFrame:
    return counts.select(*DIMENSIONS, *[(-col(name)).alias(name) for name in MEASURES])


def update_deltas(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return deltas that replace the old counts with the new ones. A document's source or language may also change."""
    return delete_deltas(old_counts).unionByName(insert_deltas(new_counts))


class TokenRollup:
    """Token totals stored in a warehouse table, with one row per combination of DIMENSIONS that has documents.

    A null source or language forms its own group. Concurrent commits are not supported.
    """

    def __init__(self, warehouse: Warehouse, table: str = "token_totals"):
        self._warehouse, self._table = warehouse, table

    def commit(self, batch_id: str, deltas: DataFrame) -> bool:
        """Apply a batch of deltas unless `batch_id` is already committed. Return whether the batch was applied.

        The new totals and the batch id are committed atomically, so a job that fails at any point can safely be rerun.
        A batch that subtracts more than the current totals raises DataQualityError and leaves the table unchanged.
        """
        label = hashlib.sha256(batch_id.encode()).hexdigest()[:32]
        if self._warehouse.has(self._table, label):
            return False
        merged_totals = (
            self.totals()
            .unionByName(insert_deltas(deltas))
            .groupBy(*DIMENSIONS)
            .agg(*_sum_measures())
        )
        nonzero_totals = merged_totals.filter(
            greatest(*[F.abs(name) for name in MEASURES]) > 0
        )
        self._warehouse.replace(
            self._table, nonzero_totals, label=label, audit=_validate_totals
        )
        return True

    def totals(self) -> DataFrame:
        if self._warehouse.has(self._table):
            return self._warehouse.read(self._table)
        return create_small_frame(self._warehouse.spark, [], _SCHEMA)

    def rollups(self) -> DataFrame:
        """Return the totals per tokenizer version at each `level`: `source_lang`, `source`, `lang` and `all`."""
        version, source, lang = DIMENSIONS
        grouping_sets = [
            [version, source, lang],
            [version, source],
            [version, lang],
            [version],
        ]
        level = get(
            lit(["source_lang", "source", "lang", "all"]), grouping_id().cast("int")
        )
        return (
            self.totals()
            .groupingSets(grouping_sets, *DIMENSIONS)
            .agg(level.alias("level"), *_sum_measures())
        )


def _sum_measures() -> list:
    return [zeroifnull(F.sum(name)).alias(name) for name in MEASURES]


def _validate_totals(totals: DataFrame) -> None:
    invalid_row = totals.filter((col("n_docs") <= 0) | (least(*MEASURES) < 0)).first()
    if invalid_row:
        raise DataQualityError(
            f"The batch removes counts that were never added, and would leave {invalid_row}."
        )
