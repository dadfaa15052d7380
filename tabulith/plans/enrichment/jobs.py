"""Jobs that write enriched tables: a single enrichment, a batch of enrichments, and the SCD Type 2 merge."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from tabulith.operators.changes import merge_scd2
from tabulith.operators.constraints import require_row_count
from tabulith.plans.enrichment.replies import (
    clean_replies,
    get_quarantined_replies,
    compute_reply_statistics,
    write_back,
)
from tabulith.plans.enrichment.specs import ENRICHMENTS, Enrichment
from tabulith.runtime import (
    run_concurrently,
    map_concurrently,
    checkpoint_frame,
    union_all,
)
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _replies_table_name(enrichment: Enrichment) -> str:
    return f"{enrichment.task}_replies"


def enrich(
    staged: DataFrame,
    reply_log: DataFrame,
    enrichment: Enrichment,
    output: Warehouse,
    label: str = "enriched",
) -> DataFrame:
    """Write `<task>_replies`, `<task>_quarantine` and the enriched table. Return the enriched table."""
    cleaned = output.replace(
        _replies_table_name(enrichment),
        clean_replies(reply_log, enrichment),
        label=label,
    )
    tables = {
        f"{enrichment.task}_quarantine": get_quarantined_replies(cleaned, enrichment),
        enrichment.table: write_back(staged, cleaned, enrichment),
    }
    return output.replace_all(tables, label=label)[enrichment.table]


def run_enrichments(
    reply_log: DataFrame,
    staging: Warehouse,
    output: Warehouse,
    run_id: str,
    enrichments: Sequence[Enrichment] = ENRICHMENTS,
) -> DataFrame:
    """Enrich the staged tables, write them to the output warehouse, and return reply statistics per task.

    Tables are processed concurrently, and each table's enrichments run sequentially. Failures are raised as an
    ExceptionGroup after all other enrichments finish. Rerunning with the same `run_id` skips completed enrichments.
    """
    failures = []

    def build_label(enrichment: Enrichment) -> str:
        return f"{run_id}-{enrichment.task}"

    def is_finished(enrichment: Enrichment) -> bool:
        return all(
            output.has(name, build_label(enrichment))
            for name in (f"{enrichment.task}_quarantine", enrichment.table)
        )

    def enrich_table(table: str) -> None:
        steps = [enrichment for enrichment in enrichments if enrichment.table == table]
        for enrichment in steps:
            if is_finished(enrichment):
                continue
            source = (
                output
                if any(output.has(table, build_label(step)) for step in steps)
                else staging
            )
            try:
                enrich(
                    source.read(table),
                    reply_log,
                    enrichment,
                    output,
                    build_label(enrichment),
                )
            except Exception as exc:
                exc.add_note(f"while running the enrichment {enrichment.task}")
                failures.append(exc)

    map_concurrently(
        output.spark, enrich_table, {enrichment.table for enrichment in enrichments}
    )
    if failures:
        raise ExceptionGroup(
            f"{len(failures)} of {len(enrichments)} enrichments failed", failures
        )
    return union_all(
        compute_reply_statistics(output.read(_replies_table_name(step)), step)
        for step in enrichments
    )


def merge_into_history(
    history: DataFrame,
    reply_log: DataFrame,
    enrichments: Sequence[Enrichment],
    now: datetime,
    output: Warehouse,
    table: str,
) -> DataFrame:
    """Add a new SCD Type 2 version for each row where an enrichment fills a null, and write the full history.

    Expired and new versions are published together, and only if the row count audit passes.
    """
    spark = output.spark
    # Checkpoint so that predicate pushdown of the join key filters does not repeat the JSON parsing.
    cleaned = map_concurrently(
        spark,
        lambda enrichment: checkpoint_frame(clean_replies(reply_log, enrichment)),
        enrichments,
    )

    def apply_replies(versions: DataFrame) -> DataFrame:
        for replies, enrichment in zip(cleaned, enrichments):
            versions = write_back(versions, replies, enrichment)
        return versions

    tracked_columns = [
        column for enrichment in enrichments for column in enrichment.fills
    ]
    version_count, result = run_concurrently(
        spark,
        history.count,
        lambda: merge_scd2(history, apply_replies, tracked_columns, now),
    )
    log.info(
        "Merging %d changes into the %d versions of %s",
        result.changes,
        version_count,
        table,
    )
    expected_count = version_count + result.changes
    return output.replace(
        table,
        result.merged,
        audit=lambda df: require_row_count(df, expected_count, table),
    )
