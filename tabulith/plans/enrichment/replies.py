"""Parse and validate raw model replies for write-back.

Logged replies are joined to staged rows on the echoed key. Replies that share a key are not written back.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, first, lit, when, zeroifnull

from tabulith.functions.json import JsonField, parse_object, strip_code_fences
from tabulith.functions.logic import recode
from tabulith.functions.text import substring_from
from tabulith.operators.changes import update_where
from tabulith.operators.constraints import unique
from tabulith.plans.enrichment.specs import Enrichment


def parse_replies(replies: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Replace `reply` with its `cleaned` text, a `valid` flag, the `echoed_key`, and the key and target columns."""

    def get_field(name: str) -> JsonField:
        return JsonField("cleaned", "parsed", name)

    cleaned = replies.withColumn("cleaned", strip_code_fences("reply"))
    parsed = cleaned.withColumn("parsed", parse_object("cleaned"))
    return parsed.withColumns(
        {
            "valid": col("parsed").isNotNull(),
            "echoed_key": get_field(enrichment.key_member).text(),
            enrichment.key_column: enrichment.read_key(
                get_field(enrichment.key_member)
            ),
            **{
                column: enrichment.read_value(get_field(name))
                for column, name in enrichment.fills.items()
            },
        }
    ).drop("reply", "parsed")


def clean_replies(reply_log: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Deduplicate and parse the logged replies for one task."""
    replies = (
        reply_log.filter(col("task") == enrichment.task)
        .select("reply_id", "reply")
        .distinct()
    )
    return parse_replies(replies, enrichment)


def get_quarantined_replies(cleaned: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Return rejected replies with a `reason` of 'invalid', 'no_key' or 'ambiguous'."""
    missing_key = cleaned.filter(col(enrichment.key_column).isNull())
    rejected = missing_key.withColumn(
        "reason", when(col("valid"), "no_key").otherwise("invalid")
    ).unionByName(
        unique(enrichment.key_column)(cleaned).withColumn("reason", lit("ambiguous"))
    )
    return rejected.select("reply_id", "cleaned", "reason")


def write_back(
    staged: DataFrame, cleaned: DataFrame, enrichment: Enrichment
) -> DataFrame:
    """Update staged rows from replies with a unique key, and tag their provenance."""
    by_key = cleaned.groupBy(enrichment.key_column).agg(
        count("*").alias("claims"),
        *[first(column).alias(column) for column in enrichment.fills]
    )
    updates = by_key.filter("claims = 1").drop("claims")
    return tag_provenance(
        enrichment.write_back(staged, updates, enrichment.key_column), enrichment
    )


def tag_provenance(enriched: DataFrame, enrichment: Enrichment) -> DataFrame:
    for tag in enrichment.tags:
        matches_source = (
            lit(True) if tag.replaces is None else col("data_source") == tag.replaces
        )
        enriched = update_where(
            enriched,
            matches_source & col(tag.filled).isNotNull(),
            {"data_source": tag.data_source},
        )
    return enriched


def compute_reply_statistics(cleaned: DataFrame, enrichment: Enrichment) -> DataFrame:
    """Return one row with counts of total replies, valid replies, and unique and duplicated echoed keys."""
    by_key = cleaned.groupBy("echoed_key").agg(
        count("*").alias("claims"), count_if("valid").alias("valid")
    )
    has_key = col("echoed_key").isNotNull()
    return by_key.agg(
        lit(enrichment.task).alias("task"),
        zeroifnull(F.sum("claims")).alias("replies"),
        zeroifnull(F.sum("valid")).alias("valid"),
        count_if(has_key & (col("claims") == 1)).alias("usable_keys"),
        count_if(has_key & (col("claims") > 1)).alias("refused_keys"),
    )


def audit_echoed_keys(
    reply_log: DataFrame, enrichments: Sequence[Enrichment]
) -> DataFrame:
    """Report whether each reply is valid JSON and echoes the key from its prompt."""
    key_field = recode(
        "task", {enrichment.task: enrichment.key_member for enrichment in enrichments}
    )
    calls = reply_log.select(
        "reply_id",
        "task",
        substring_from("prompt", "{").alias("row"),
        strip_code_fences("reply").alias("cleaned"),
    ).distinct()
    parsed = calls.withColumns(
        {
            "asked": parse_object("row"),
            "replied": parse_object("cleaned"),
            "key": key_field,
        }
    )
    keyed = parsed.withColumns(
        {
            "asked_key": JsonField("row", "asked", col("key")).text(),
            "echoed_key": JsonField("cleaned", "replied", col("key")).text(),
        }
    )
    status = (
        when(col("cleaned").isNull(), "missing")
        .when(col("replied").isNull(), "invalid")
        .when(col("echoed_key").isNull(), "no_key")
        .when(col("echoed_key") == col("asked_key"), "ok")
        .otherwise("wrong_key")
    )
    return keyed.select(
        "reply_id", "task", "cleaned", "asked_key", "echoed_key", status.alias("status")
    )
