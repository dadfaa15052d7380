"""Top-k app rankings by rating and review count."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tabulith.functions.numbers import nan_to_null
from tabulith.operators.ordering import top_k, top_k_per_group
from tabulith.runtime import is_broadcastable

LINKS_PER_TASK = 1_000_000


def join_app_categories(apps: DataFrame, links: DataFrame) -> DataFrame:
    """Join apps to their category links, returning one row per app and `category_id`.

    A link takes a few bytes in a shuffle but hundreds once hashed, joined and sorted. AQE sizes partitions by shuffle
    bytes, so the partition count is set explicitly. Links are deduplicated before any repartitioning by `app_id`.
    """
    pairs = links.select("app_id", "category_id")
    num_partitions = max(
        links.sparkSession.sparkContext.defaultParallelism,
        math.ceil(pairs.count() / LINKS_PER_TASK),
    )
    deduped = pairs.repartition(num_partitions, *pairs.columns).distinct()
    return (
        deduped
        if is_broadcastable(apps)
        else deduped.repartition(num_partitions, "app_id")
    ).join(apps, "app_id")


def get_top_rated_apps(
    categories: DataFrame, apps: DataFrame, links: DataFrame, k: int = 10
) -> DataFrame:
    """Return the `k` highest-rated apps in each given category. Unrated apps rank last."""
    clean_apps = apps.withColumn("rating", nan_to_null("rating"))
    top_apps = top_k_per_group(
        join_app_categories(clean_apps, links),
        ["category_id"],
        [desc("rating"), "app_id"],
        k,
    )
    return top_apps.join(categories.select("category_id"), "category_id").select(
        "category_id", "place", *apps.columns
    )


def get_most_reviewed_apps(apps: DataFrame, k: int = 10) -> DataFrame:
    return top_k(apps, [desc("review_count"), "app_id"], k).select(
        "place", *apps.columns
    )
