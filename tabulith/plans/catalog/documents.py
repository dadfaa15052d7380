"""Build the app and category collections from flat CSV files."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    translate,
    when,
)

from tabulith.operators.changes import overwrite_by_key
from tabulith.operators.documents import (
    Collection,
    count_nested,
    nest_children,
    observe_count,
)
from tabulith.operators.ordering import get_latest_per_key
from tabulith.plans.catalog.rankings import join_app_categories
from tabulith.runtime import map_concurrently, union_all
from tabulith.sources.csv import read_csv
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# `batch_no` and `line_no` define the write order of plans and benefits.
FILE_SCHEMAS = {
    "apps": "app_id bigint, title string, developer string, rating double, review_count int",
    "plans": "app_id bigint, plan_id bigint, price double, batch_no bigint, line_no int",
    "benefits": "app_id bigint, title string, price double, batch_no bigint, line_no int",
    "categories": "category_id bigint, title string",
    "links": "app_id bigint, category_id bigint",
}
_WRITE_ORDER = ["batch_no", "line_no", "price"]
_CHILD_KEYS = {"plans": "plan_id", "benefits": "benefit_key", "apps": "app_id"}


def _read_csv_files(
    warehouse: Warehouse, csv_folder: str, *names: str
) -> list[DataFrame]:
    return [
        read_csv(warehouse.spark, f"{csv_folder}/{name}.csv", FILE_SCHEMAS[name])
        for name in names
    ]


def _upsert(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    keys: list[str],
    observation: Observation,
) -> DataFrame:
    if warehouse.has(table):
        df = overwrite_by_key(warehouse.read(table), df, keys)
    return warehouse.replace(table, observe_count(df, observation))


def _upsert_collection(
    warehouse: Warehouse,
    name: str,
    parents: DataFrame,
    key: str,
    children: Mapping[str, DataFrame],
) -> Collection:
    """Upsert parent documents into the `<name>` table and their children into `<name>__<subcollection>` tables.

    Parents are written first, so children are never orphaned and an interrupted load can safely be rerun.
    """
    observations = {label: Observation() for label in ["parents", *children]}
    nested = nest_children(
        _upsert(warehouse, name, parents, [key], observations["parents"]), key, children
    )

    def upsert_children(child: str) -> DataFrame:
        keys = [key, _CHILD_KEYS[child]]
        return _upsert(
            warehouse,
            f"{name}__{child}",
            nested.subcollections[child],
            keys,
            observations[child],
        )

    child_dfs = map_concurrently(warehouse.spark, upsert_children, children)
    collection = Collection(nested.documents, key, dict(zip(children, child_dfs)))
    log.info(
        "Documents in %s: %s",
        name,
        count_nested(collection, observations).first().asDict(),
    )
    return collection


def load_apps(csv_folder: str, warehouse: Warehouse) -> Collection:
    """Upsert one document per app into `apps`, with the latest version of each plan and benefit in subcollections.

    A benefit's key is its title with '/' replaced by '_', because '/' is reserved in document stores.
    """
    apps, plans, benefits = _read_csv_files(
        warehouse, csv_folder, "apps", "plans", "benefits"
    )
    keyed_benefits = benefits.withColumn("benefit_key", translate("title", "/", "_"))
    children = {
        "plans": get_latest_per_key(plans, ["app_id", "plan_id"], _WRITE_ORDER).select(
            "app_id", "plan_id", "price"
        ),
        "benefits": get_latest_per_key(
            keyed_benefits, ["app_id", "benefit_key"], [*_WRITE_ORDER, "title"]
        ).select("app_id", "benefit_key", "title"),
    }
    return _upsert_collection(warehouse, "apps", apps, "app_id", children)


def load_categories(csv_folder: str, warehouse: Warehouse) -> Collection:
    """Upsert one document per category into `categories`, with a denormalised `apps` subcollection."""
    categories, apps, links = _read_csv_files(
        warehouse, csv_folder, "categories", "apps", "links"
    )
    children = {"apps": join_app_categories(apps, links)}
    return _upsert_collection(
        warehouse, "categories", categories, "category_id", children
    )


def summarise_apps(apps: Collection) -> DataFrame:
    """Return the plan count, maximum plan price, benefit count and benefit titles for each app."""
    benefit = when(col("benefit_key").isNotNull(), struct("benefit_key", "title"))
    all_documents = union_all(
        [apps.documents.select("app_id"), *apps.subcollections.values()]
    )
    return all_documents.groupBy("app_id").agg(
        count("plan_id").alias("plan_count"),
        F.max("price").alias("top_price"),
        count("benefit_key").alias("benefit_count"),
        array_join(sort_array(collect_list(benefit))["title"], ",").alias(
            "benefit_titles"
        ),
    )


def summarise_categories(categories: Collection) -> DataFrame:
    """Return the app count, app id range and total review count for each category."""
    app_stats = (
        categories.subcollections["apps"]
        .groupBy("category_id")
        .agg(
            count("*").alias("app_count"),
            F.min("app_id").alias("first_app_id"),
            F.max("app_id").alias("last_app_id"),
            F.sum("review_count").alias("review_total"),
        )
    )
    return categories.documents.join(app_stats, "category_id", "left").fillna(
        0, ["app_count", "review_total"]
    )
