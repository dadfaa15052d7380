"""File-based streaming sources and helpers for running streaming queries on them."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tabulith.runtime import new_scratch_path
from tabulith.sources import files
from tabulith.sources.tables import SCHEMAS, read_table

# Keep unbounded state on disk in RocksDB, and checkpoint only the changelog after each micro-batch.
_LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Feed:
    """The source folder and checkpoint location of one streaming job.

    Without a trigger `interval` such as '1 minute', the job processes all available files and stops.
    """

    folder: str
    checkpoints: str
    file_format: str = "parquet"
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def replaying(
        cls, spark: SparkSession, folder: str, table: str, num_batches: int = 3
    ) -> "Feed":
        """Create a feed that replays a dataset's table in micro-batches, to backfill or test a streaming job.

        Files are streamed in place. The table is copied first only if it has too few files for the batches.
        """
        root = new_scratch_path(spark, "replay")
        source_path = f"{folder}/{table}.parquet"
        if len(files.list_names(spark, source_path)) < max(num_batches, 2):
            df = read_table(spark, folder, table)
            source_path = f"{root}/arrivals"
            df.write.option(
                "maxRecordsPerFile", math.ceil(df.count() / num_batches)
            ).parquet(source_path)
        files_per_batch = min(
            math.ceil(len(files.list_names(spark, source_path)) / num_batches),
            cls.files_per_batch,
        )
        return cls(source_path, f"{root}/checkpoints", files_per_batch=files_per_batch)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the source folder as a streaming DataFrame with the table's declared schema."""
        reader = spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.folder, self.file_format, SCHEMAS[table])

    def run(self, spark: SparkSession, writers: Mapping[str, DataStreamWriter]) -> None:
        """Run the named writers as concurrent queries until all terminate. If one fails, the others are stopped."""
        queries: list[StreamingQuery] = []
        try:
            for name, writer in writers.items():
                queries.append(self._start(spark, name, writer))
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()

    def _start(
        self, spark: SparkSession, name: str, writer: DataStreamWriter
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        # A streaming query copies the session's settings at startup, so they can be reverted immediately afterwards.
        defaults = {
            key: value
            for key, value in _LARGE_STATE_SETTINGS.items()
            if spark.conf.get(key, None) is None
        }
        try:
            for key, value in defaults.items():
                spark.conf.set(key, value)
            return writer.trigger(**trigger).start(
                checkpointLocation=f"{self.checkpoints}/{name}"
            )
        finally:
            for key in defaults:
                spark.conf.unset(key)


def build_parquet_append_writer(df: DataFrame, path: str) -> DataStreamWriter:
    """Build a stream writer that appends to a Parquet folder with exactly-once semantics across restarts."""
    return df.writeStream.format("parquet").option("path", path)
