"""Validation and deduplication of raw event exports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnull,
    struct,
    when,
    xxhash64,
)

from tabulith.functions.logic import any_of
from tabulith.functions.text import is_null_or_empty
from tabulith.functions.times import parse_time_as_utc
from tabulith.runtime import setting_at_least
from tabulith.sources.csv import read_csv
from tabulith.sources.tables import SCHEMAS
from tabulith.sources.warehouse import Warehouse

# Rows matching on these keys are duplicates. The fingerprint hashes all other columns to avoid shuffling them.
EVENT_DEDUP_KEYS = ("event_type", "row_no", "fingerprint")
EVENT_DETAIL_COLUMNS = ("repo_id", "event_time", "contributor_name", "pr_merge_status")
REQUIRED_TEXT_COLUMNS = (
    "event_type",
    "repo_name",
    "data_collection_date",
    "event_datetime",
    "contributor_name",
)


def _add_validation_columns(exports: DataFrame) -> DataFrame:
    is_incomplete = (
        col("row_no").isNull()
        | col("repo_id").isNull()
        | any_of(is_null_or_empty(column) for column in REQUIRED_TEXT_COLUMNS)
        | ((col("event_type") == "pull_request") & is_null_or_empty("pr_merge_status"))
    )
    # The generator blocks predicate pushdown, so the timestamp is parsed once rather than in every filter on it.
    event_time = explode(array(parse_time_as_utc("event_datetime")))
    return exports.withColumn("incomplete", is_incomplete).withColumn(
        "event_time", event_time
    )


def valid_rows(exports: DataFrame, *, keep_rejects: bool = False) -> DataFrame:
    """Return complete rows with a valid UTC `event_time`, including duplicates. Only pull requests keep a merge status.

    With `keep_rejects`, invalid rows are also returned, unchanged in the `reject` struct with all other columns null.
    """
    merge_status = when(col("event_type") == "pull_request", col("pr_merge_status"))
    is_valid = expr("NOT incomplete AND event_time IS NOT NULL")
    fingerprint = xxhash64(*exports.columns, isnull("pr_merge_status"))
    reject = when(~is_valid, struct(*exports.columns))
    annotated = _add_validation_columns(exports).withColumns(
        {"pr_merge_status": merge_status, "fingerprint": fingerprint, "reject": reject}
    )
    columns = [*EVENT_DEDUP_KEYS, *EVENT_DETAIL_COLUMNS]
    if keep_rejects:
        return annotated.select(
            *[when(is_valid, col(name)).alias(name) for name in columns], "reject"
        )
    return annotated.filter(is_valid).select(*columns)


def rejected_rows(exports: DataFrame) -> DataFrame:
    """Return the raw rows that fail validation, with a rejection `reason`."""
    reason = (
        when(col("incomplete"), "incomplete").otherwise("invalid_time").alias("reason")
    )
    return (
        _add_validation_columns(exports)
        .filter("incomplete OR event_time IS NULL")
        .select(*exports.columns, reason)
    )


def clean_events(
    exports: DataFrame,
    detail_columns: tuple[str, ...] = EVENT_DETAIL_COLUMNS,
    *,
    keep_rejects: bool = False
) -> DataFrame:
    """Return deduplicated valid events. Request only the detail columns you need to reduce the shuffle size.

    With `keep_rejects`, deduplicated invalid rows are also returned in `reject`, so a single scan produces both.
    """
    output_columns = [*detail_columns, "reject"] if keep_rejects else detail_columns
    validated = valid_rows(exports, keep_rejects=keep_rejects)
    return (
        validated.select(*EVENT_DEDUP_KEYS, *output_columns)
        .distinct()
        .drop("fingerprint")
    )


def load_events(csv_folder: str, warehouse: Warehouse) -> DataFrame:
    """Overwrite the `events` and `rejected_events` tables from a folder of CSV exports, and return `events`."""
    exports = read_csv(warehouse.spark, csv_folder, SCHEMAS["repo_events"])
    deduplicated = clean_events(exports, keep_rejects=True)
    # Both tables share one shuffle. Use at least one shuffle partition per input partition to keep task size bounded.
    with setting_at_least(
        warehouse.spark, "spark.sql.shuffle.partitions", exports.rdd.getNumPartitions()
    ):
        return warehouse.replace_split(
            "events", deduplicated, "reject", {"rejected_events": rejected_rows}
        )
