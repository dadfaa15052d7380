"""Generate LLM replies for staged rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, sha2, when

from tabulith.operators.changes import overwrite_all
from tabulith.operators.model_calls import ModelService, build_prompt, call_model
from tabulith.plans.enrichment.replies import parse_replies, tag_provenance
from tabulith.plans.enrichment.specs import Enrichment
from tabulith.sources.warehouse import Warehouse

# Sampling settings that make model output as deterministic as possible.
GENERATION_PARAMETERS = {
    "temperature": 0,
    "max_output_tokens": 8192,
    "top_p": 0,
    "top_k": 1,
}
PILOT_ROWS = 10


def generate_replies(
    prompts: DataFrame, model: ModelService, cache_path: str
) -> DataFrame:
    """Add `status`, `reply` and `error` for each `prompt`, calling the model only for uncached prompts."""
    return call_model(
        prompts, "prompt", model, cache_path, GENERATION_PARAMETERS
    ).withColumnRenamed("answer", "reply")


def enrich_table(
    staging: Warehouse,
    enrichments: Sequence[Enrichment],
    model: ModelService,
    cache_path: str,
    output: Warehouse,
) -> DataFrame:
    """Enrich one staged table end to end: prompts, pilot run, model calls, parsing, write-back and provenance tags.

    Target columns are first added to the staged table; existing ones with a different type are dropped. Writes
    `<task>_pilot`, `_raw_replies`, `_replies`, `_failures` and `_quarantine` to `output` for each task. Also writes
    and returns the enriched table, where `<task>_status` is 'ok', 'invalid' (no JSON object) or 'error'.

    Replies are joined to rows on the prompt hash, regardless of the key the model echoes. Rerunning with the same
    `cache_path` is idempotent and sends only prompts with no cached result.
    """
    (table,) = {enrichment.table for enrichment in enrichments}
    types = {
        column: enrichment.value_type
        for enrichment in enrichments
        for column in enrichment.fills
    }
    if stale_columns := [
        column
        for column, dtype in staging.read(table).dtypes
        if types.get(column, dtype) != dtype
    ]:
        staging.drop_columns(table, *stale_columns)
    df = staging.add_columns(table, types)
    for enrichment in enrichments:
        df = _run_enrichment(df, enrichment, model, cache_path, output)
    return df


def _run_enrichment(
    staged: DataFrame,
    enrichment: Enrichment,
    model: ModelService,
    cache_path: str,
    output: Warehouse,
) -> DataFrame:
    task = enrichment.task
    prompt = build_prompt(enrichment.instruction, enrichment.asks_about)
    prompts = staged.select(enrichment.key_column, prompt.alias("prompt")).distinct()
    pilot = prompts.orderBy(asc_nulls_last(enrichment.key_column), "prompt").limit(
        PILOT_ROWS
    )
    output.replace(f"{task}_pilot", generate_replies(pilot, model, cache_path))
    raw_replies = output.replace(
        f"{task}_raw_replies", generate_replies(prompts, model, cache_path)
    )

    status = (
        when(col("status") != "ok", col("status"))
        .when(col("valid"), "ok")
        .otherwise("invalid")
    )
    parsed = parse_replies(raw_replies, enrichment).withColumns(
        {"prompt_key": sha2("prompt", 256), "status": status}
    )
    cleaned = output.replace(f"{task}_replies", parsed.drop(enrichment.key_column))

    keyed = staged.withColumn("prompt_key", sha2(prompt, 256))
    filled = enrichment.write_back(
        keyed,
        cleaned.filter("valid").select("prompt_key", *enrichment.fills),
        "prompt_key",
    )
    statuses = cleaned.select(
        "prompt_key", col("status").alias(enrichment.status_column)
    )
    tables = {
        f"{task}_failures": raw_replies.filter("status = 'error'").select(
            enrichment.key_column, "prompt", "error"
        ),
        f"{task}_quarantine": cleaned.filter("status = 'invalid'").select(
            "prompt", "cleaned"
        ),
        enrichment.table: tag_provenance(
            overwrite_all(filled, statuses, "prompt_key"), enrichment
        ).drop("prompt_key"),
    }
    return output.replace_all(tables)[enrichment.table]


def review_films(
    films: DataFrame, model: ModelService, cache_path: str, warehouse: Warehouse
) -> DataFrame:
    """Generate a free-text review of each film, then write and return the `raw_replies` table.

    Replies for the top-ranked films are written to `pilot_replies` first so they can be inspected during the full
    run, which reuses them from the cache.
    """
    fields = {"rank": "film_rank", "name": "film_name", "director": "director"}
    prompts = films.select(
        "film_rank", build_prompt("Review this film: ", fields).alias("prompt")
    ).distinct()
    pilot = prompts.orderBy("film_rank", "prompt").limit(PILOT_ROWS)
    warehouse.replace("pilot_replies", generate_replies(pilot, model, cache_path))
    return warehouse.replace(
        "raw_replies", generate_replies(prompts, model, cache_path)
    )
