"""Streaming upserts into a Parquet table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tabulith.functions import quoted
from tabulith.operators.ordering import get_latest_per_key
from tabulith.sources.warehouse import Warehouse


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table with the latest row per key, ordered by the `sequence` columns (nulls sort as oldest).

    Each micro-batch only appends to the changelog `<name>_changes`, so its write cost is independent of table size.
    `<name>` is a catalog view that deduplicates the changelog, so readers see one row per key even when data arrives
    late or a batch is replayed after a restart. Periodic compaction removes superseded rows.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    sequence: Sequence[str]
    batches_per_compaction: int = 100

    @property
    def log(self) -> str:
        return f"{self.name}_changes"

    def start_with(self, initial_df: DataFrame) -> None:
        """Create the table from `initial_df` if it does not exist."""
        if not self.warehouse.has(self.log):
            self.warehouse.replace(self.log, initial_df)
        self._publish()

    def output_of(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that upserts each micro-batch, creating an empty table if none exists."""
        if not self.warehouse.has(self.log):
            self.warehouse.create(self.log, stream_df.schema)
        self._publish()
        return stream_df.writeStream.outputMode("update").foreachBatch(self.upsert)

    def upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        self.warehouse.append(
            self.log, get_latest_per_key(batch_df, self.keys, self.sequence)
        )
        if (batch_id + 1) % self.batches_per_compaction == 0:
            self.warehouse.replace(self.log, self.current(), label="compacted")

    def current(self) -> DataFrame:
        return self.warehouse.read(self.name)

    def _publish(self) -> None:
        if self.warehouse.has(self.name):
            return
        columns, keys = (
            ", ".join(map(quoted, names))
            for names in (self.warehouse.read(self.log).columns, self.keys)
        )
        order_by = ", ".join(f"{quoted(column)} DESC" for column in self.sequence)
        row_number_expr = (
            f"row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) AS _place"
        )
        ranked_sql = (
            f"SELECT *, {row_number_expr} FROM {{namespace}}.{quoted(self.log)}"
        )
        self.warehouse.define_view(
            self.name, f"SELECT {columns} FROM ({ranked_sql}) WHERE _place = 1"
        )
