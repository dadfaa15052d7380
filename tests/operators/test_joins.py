import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, spark_partition_id

from tabulith.operators.changes import overwrite_matched
from tabulith.operators.constraints import unique
from tabulith.operators.joins import join_salted, join_skewed, with_group_aggregates
from tabulith.plans.show.model import FACT_COLUMNS, Staged, build_star
from tabulith.plans.show.sql import APPEARANCE_FACTS
from tabulith.sources.tables import read_table
from tests.comparing import assert_matches_sql, assert_rows, get_query_plan

ROWS = 120_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key, in a session with lowered skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "64k"
    )
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session.range(ROWS, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS value"
    )


def max_distinct_per_partition(df) -> int:
    return (
        df.groupBy(spark_partition_id())
        .agg(count_distinct("value").alias("n"))
        .agg(F.max("n"))
        .first()[0]
    )


def test_plain_join_to_aggregate_leaves_hot_key_in_one_partition(skewed):
    assert (
        max_distinct_per_partition(skewed.join(skewed.groupBy("key").count(), "key"))
        >= ROWS / 3
    )


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: join_skewed(df, df.groupBy("key").count(), "key"),
        lambda df: overwrite_matched(df, df.groupBy("key").count(), "key").filter(
            "count > 0"
        ),
        unique("key"),
    ],
    ids=["join", "write_back", "constraint"],
)
def test_hot_key_is_split_across_partitions(skewed, operation):
    assert max_distinct_per_partition(operation(skewed)) < ROWS / 10


def test_skewed_join_matches_int_and_bigint_keys(frame):
    joined_df = join_skewed(
        frame("id int", (1,), (None,)),
        frame("id bigint, n int", (1, 5), (2**40, 6)),
        "id",
        "left",
    )
    assert_rows(joined_df, [(1, 5), (None, None)])


@pytest.mark.parametrize(
    "operation",
    [
        lambda df: join_salted(df, df.groupBy("key").count(), ["key"], "value"),
        lambda df: with_group_aggregates(df, ["key"], "value", {"count": count("*")}),
    ],
    ids=["join", "totals"],
)
def test_salting_splits_hot_key_without_adaptive_execution(skewed, operation):
    skewed.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    assert max_distinct_per_partition(operation(skewed)) < ROWS / 10
    assert_rows(
        operation(skewed).groupBy("count").agg(count("*")),
        [(ROWS // 3, ROWS // 3), (1, ROWS * 2 // 3)],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(frame, like_a_cluster, how):
    left_df = frame(
        "id int, n int", *[(n % 3, n) for n in range(200)], (None, 0), (1, None)
    )
    right_df = frame(
        "id int, name string", (1, "a"), (1, "b"), (2, None), (7, "c"), (None, "d")
    )
    assert_rows(
        join_salted(left_df, right_df, ["id"], "n", how),
        left_df.join(right_df, "id", how).collect(),
    )


def test_star_schema_salts_actor_join_key(spark, rough_data, like_a_cluster):
    facts_df = build_star(
        Staged(*[read_table(spark, rough_data, name) for name in Staged._fields])
    ).appearances_facts
    assert re.search(
        r"hashpartitioning\(actor_id#\d+L, _salt#", get_query_plan(facts_df)
    )
    assert_matches_sql(facts_df.select(*FACT_COLUMNS), APPEARANCE_FACTS, rough_data)
