"""Spark session utilities: configuration, shared scratch storage, checkpointing and concurrent actions."""

import atexit
import contextlib
import functools
import io
import shutil
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulith.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_ACTIONS = 8
# One million 8-byte keys produce a hash table of a few dozen megabytes.
MAX_BROADCAST_KEYS = 1_000_000

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Jobs run many small plans. Cache their generated classes and share them across streaming and batch queries.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also accept any caller-provided session."""
    builder = SparkSession.builder.appName("tabulith").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextlib.contextmanager
def setting_at_least(spark: SparkSession, key: str, least: int) -> Iterator[None]:
    """Temporarily raise an integer session setting to `least` if it is lower, and restore it on exit."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, max(least, int(original_value)))
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


def is_single_process(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@functools.cache
def _get_local_temp_folder() -> str:
    folder = tempfile.mkdtemp(prefix="tabulith-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


@functools.cache
def _require_shared_folder(spark: SparkSession, folder: str) -> None:
    """Check that a task can read a file written by the driver. A `file:` path is shared only if all nodes mount it."""
    probe_path = f"{folder}/{make_unique_name('probe')}"
    files.write_file(spark, probe_path, b"shared")
    if spark.read.option("ignoreMissingFiles", True).text(probe_path).isEmpty():
        raise RuntimeError(
            f"Executors cannot see {folder}. Set {CHECKPOINT_SETTING} to a folder that all share."
        )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session runs in local mode."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        if checkpoint_dir.startswith("file:") and not is_single_process(spark):
            _require_shared_folder(spark, checkpoint_dir)
        return checkpoint_dir.rstrip("/")
    if not is_single_process(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return _get_local_temp_folder()


def make_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/{make_unique_name(prefix)}"


_session_setup_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to executors so that tasks can import it without installing it."""

    def add_python_files(
        archive: zipfile.ZipFile, folder: Traversable, prefix: str
    ) -> None:
        for entry in folder.iterdir():
            if entry.is_dir():
                add_python_files(archive, entry, f"{prefix}/{entry.name}")
            elif entry.name.endswith(".py"):
                archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())

    with _session_setup_lock:
        if not any(
            path.endswith(f"/{__package__}.zip")
            for path in spark.sparkContext.listFiles
        ):
            buffer = io.BytesIO()
            zip_path = f"{new_scratch_path(spark, 'code')}/{__package__}.zip"
            with zipfile.ZipFile(buffer, "w") as archive:
                add_python_files(archive, resources.files(__package__), __package__)
            files.write_file(spark, zip_path, buffer.getvalue())
            spark.sparkContext.addPyFile(zip_path)


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared folder, truncating its lineage. The data survives executor loss."""
    sc = df.sparkSession.sparkContext
    with _session_setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def store(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a DataFrame like `checkpoint_frame`, but as Parquet so that downstream reads can prune columns."""
    folder = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def checkpoint_join_keys(keys_df: DataFrame) -> DataFrame:
    """Checkpoint a column of numeric join keys. It is broadcast if the row count allows, and shuffled otherwise."""
    checkpointed_df = checkpoint_frame(keys_df)
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= MAX_BROADCAST_KEYS
        else checkpointed_df
    )


def is_broadcastable(df: DataFrame) -> bool:
    """Whether the size that Spark derives from the rows' files is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, unless it has more partitions than cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df if df.rdd.getNumPartitions() > parallelism else df.repartition(parallelism)
    )


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    return map_concurrently(spark, lambda action: action(), actions)


def create_small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows via Arrow, so that reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
