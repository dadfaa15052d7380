import logging

import pytest
from pyspark.sql.functions import spark_partition_id

from tabulith.plans.catalog import documents, rankings
from tabulith.plans.catalog.documents import FILE_SCHEMAS
from tabulith.runtime import new_scratch_path
from tests.comparing import assert_rows

APPS = [
    (1, "one", "dev", float("nan"), 5),
    (2, "two", "dev", 4.0, None),
    (3, "three", "dev", 4.0, 5),
]
CATEGORIES = [(7, "tools"), (8, "empty")]
LINKS = [(1, 7), (1, 7), (2, 7), (3, 7), (9, 7), (None, 7), (1, 99)]


def test_rankings_sort_null_and_nan_last(frame):
    tables = {"categories": CATEGORIES, "apps": APPS, "links": LINKS}
    categories_df, apps_df, links_df = (
        frame(FILE_SCHEMAS[name], *rows) for name, rows in tables.items()
    )
    assert_rows(
        rankings.get_top_rated_apps(categories_df, apps_df, links_df).select(
            "place", "app_id"
        ),
        [(1, 2), (2, 3), (3, 1)],
    )
    assert_rows(
        rankings.get_most_reviewed_apps(apps_df).select("place", "app_id"),
        [(1, 1), (2, 3), (3, 2)],
    )


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(spark, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", request.param)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_partition_size_stays_bounded_with_many_links(spark, monkeypatch, either_join):
    monkeypatch.setattr(rankings, "LINKS_PER_TASK", 500)
    apps_df = spark.range(1000).selectExpr("id AS app_id", "double(id % 10) AS rating")
    links_df = spark.range(10_000).selectExpr(
        "id % 1000 AS app_id", "id % 7 AS category_id"
    )
    rows_per_partition = dict(
        rankings.join_app_categories(apps_df, links_df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    )
    assert (
        sum(rows_per_partition.values()) == 7000
        and max(rows_per_partition.values()) < 600
    )
    top_apps_df = rankings.get_top_rated_apps(
        spark.range(7).toDF("category_id"), apps_df, links_df, k=2
    )
    assert_rows(
        top_apps_df,
        [
            (category, rank, 10 * rank - 1, 9.0)
            for category in range(7)
            for rank in (1, 2)
        ],
    )
