"""Call a paid, rate-limited model for each row, caching responses to avoid paying for them again."""

import functools
import math
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tabulith.functions import ColumnOrName
from tabulith.functions.json import to_json_object
from tabulith.operators.joins import join_skewed
from tabulith.runtime import (
    checkpoint_frame,
    new_scratch_path,
    ship_package,
    make_unique_name,
)
from tabulith.sources import files

MAX_DICTIONARY_BYTES = 1_000_000


@dataclass(frozen=True)
class ModelService:
    """Client factory, rate limit and commit settings for a model service.

    `connect` runs once per task and returns a function that handles one request. `calls_per_minute` is the job-wide
    rate limit; None means unlimited. Responses are committed roughly every `calls_per_commit` calls, which bounds the
    calls billed again after an interrupted job. It defaults to ten minutes of quota.
    """

    connect: Callable[[], Callable[..., Any]]
    answer_type: str = "string"
    calls_per_minute: float | None = 300
    workers: int | None = None
    calls_per_commit: int | None = None

    def commit_size(self) -> int:
        return self.calls_per_commit or math.ceil(
            10 * (self.calls_per_minute or 10_000_000)
        )


def build_prompt(instruction: str, fields: Mapping[str, ColumnOrName]) -> Column:
    """Build a prompt from the instruction followed by the given fields as a JSON object."""
    return concat(lit(instruction), to_json_object(fields))


def attach_lookup_text(
    df: DataFrame,
    lookup: DataFrame,
    code_col: str,
    name_col: str,
    output_col: str,
    max_bytes: int = MAX_DICTIONARY_BYTES,
) -> DataFrame:
    """Add the whole lookup table to every row as a string of 'code:name,' entries, for use as prompt context.

    The size is checked before collecting the entries. Raises ValueError if it exceeds `max_bytes`, the prompt budget.
    """
    entry = concat(col(code_col).cast("string"), lit(":"), col(name_col), lit(","))
    (size_bytes,) = lookup.agg(zeroifnull(F.sum(octet_length(entry)))).first()
    if size_bytes > max_bytes:
        raise ValueError(
            f"The dictionary would take {size_bytes} bytes on every row; join the lookup instead."
        )
    entries = sort_array(collect_list(struct(code_col, entry.alias("entry"))))["entry"]
    return df.withColumn(output_col, lookup.agg(array_join(entries, "")).scalar())


def _process_requests(
    batches: Iterator[pa.RecordBatch],
    service: ModelService,
    parameters: Mapping[str, Any],
    schema: pa.Schema,
    pause: float,
    workers: int,
) -> Iterator[pa.RecordBatch]:
    """Send a partition's requests, at most one every `pause` seconds, recording failures as error rows."""
    # Stagger worker start times across the first interval to avoid bursts of calls.
    next_call_time = (
        time.monotonic() + pause * (TaskContext.get().partitionId() + 1) / workers
    )
    answer_type = schema.field("answer").type
    client = None
    for batch in batches:
        client = client or service.connect()
        rows = batch.to_pylist()
        for row in rows:
            if pause:
                time.sleep(max(0.0, next_call_time - time.monotonic()))
                next_call_time = time.monotonic() + pause
            try:
                row.update(
                    answer=pa.scalar(
                        client(row["request"], **parameters), answer_type
                    ).as_py(),
                    status="ok",
                )
            except Exception as exc:
                row.update(status="error", error=f"{type(exc).__name__}: {exc}")
        yield pa.RecordBatch.from_pylist(rows, schema)


def _split_commit_batches(pending: DataFrame, batch_size: int) -> Iterable[DataFrame]:
    """Split pending requests into batches that can be read independently."""
    num_batches = math.ceil(pending.count() / batch_size)
    if num_batches <= 1:
        return [pending] if num_batches else []
    spark = pending.sparkSession
    path = new_scratch_path(pending.sparkSession, "pending_calls")
    bucketed = pending.withColumn(
        "commit", pmod(xxhash64("request_key"), lit(num_batches))
    )
    bucketed.hint("rebalance", "commit").write.partitionBy("commit").parquet(path)
    return (
        spark.read.schema(pending.schema).parquet(f"{path}/{name}")
        for name in files.list_names(spark, path)
    )


def call_model(
    df: DataFrame,
    request_col: str,
    service: ModelService,
    cache_path: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Return the rows with a non-null `request_col`, adding `status` ('ok' or 'error'), `answer` and `error`.

    Results are appended to the Parquet directory `cache_path`. Requests are deduplicated and only uncached ones are
    sent, so rerunning resumes an interrupted job. The returned DataFrame reads from the cache and never triggers a
    call. Task retries can send a request more than once, but its result is stored only once.
    """
    spark = df.sparkSession
    schema = StructType.fromDDL(
        f"request_key binary, request string, status string, answer {service.answer_type}, error string"
    )
    keyed = df.where(col(request_col).isNotNull()).withColumn(
        "request_key", unhex(sha2(request_col, 256))
    )
    files.make_folder(spark, cache_path)
    unique_requests = keyed.select(
        "request_key", col(request_col).alias("request")
    ).distinct()
    read_cache = functools.partial(
        spark.read.schema(schema).parquet, cache_path, recursiveFileLookup=True
    )
    pending = checkpoint_frame(
        unique_requests.join(read_cache(), "request_key", "left_anti")
    )

    workers = service.workers or spark.sparkContext.defaultParallelism
    # Speculative execution may run two attempts of a task at once, so each gets half of the task's quota.
    concurrent_attempts = (
        2 if spark.conf.get("spark.speculation", "false").lower() == "true" else 1
    )
    pause = (
        60 * workers * concurrent_attempts / service.calls_per_minute
        if service.calls_per_minute
        else 0.0
    )
    process_partition = functools.partial(
        _process_requests,
        service=service,
        parameters=parameters or {},
        schema=to_arrow_schema(schema),
        pause=pause,
        workers=workers,
    )
    ship_package(spark)
    for requests in _split_commit_batches(pending, service.commit_size()):
        results = requests.repartition(workers, "request_key").mapInArrow(
            process_partition, schema
        )
        # In a shared directory, this commit would also publish a killed job's leftover output, creating duplicates.
        results.write.parquet(f"{cache_path}/{make_unique_name('calls')}")
    return join_skewed(keyed, read_cache().drop("request"), "request_key").drop(
        "request_key"
    )
