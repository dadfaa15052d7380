import itertools
import random

import pytest
from pyspark.sql.functions import desc

from tabulith.operators.ordering import (
    get_latest_per_key,
    add_row_numbers,
    add_group_row_numbers,
    add_running_totals,
    top_k,
    top_k_per_group,
)
from tests.comparing import assert_rows, get_query_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")

_rng = random.Random(0)
ROWS = [
    (key, _rng.choice(["hot", "hot", "hot", "a", None]), _rng.randrange(20))
    for key in range(503)
]
SCHEMA = "id int, kind string, amount int"


def test_row_numbers_are_consecutive_across_partitions(frame):
    numbered_df, row_count = add_row_numbers(
        frame(SCHEMA, *ROWS), [desc("amount"), "id"]
    )
    sorted_rows = sorted(ROWS, key=lambda row: (-row[2], row[0]))
    assert [tuple(row) for row in numbered_df.collect()] == [
        (*row, row_number) for row_number, row in enumerate(sorted_rows, 1)
    ]
    assert row_count == len(ROWS)
    assert numbered_df.rdd.getNumPartitions() > 1


@pytest.mark.parametrize("listed_groups", [1, 100])
def test_group_row_numbers_start_at_one(frame, monkeypatch, listed_groups):
    monkeypatch.setattr("tabulith.operators.ordering.MAX_LISTED_GROUPS", listed_groups)
    assert add_group_row_numbers(frame(SCHEMA), "kind", ["id"], "place").isEmpty()
    rows = [row for row in ROWS if row[1]]
    groups = [[row for row in rows if row[1] == kind] for kind in ("hot", "a")]
    expected = [
        (*row, row_number)
        for group in groups
        for row_number, row in enumerate(group, 1)
    ]
    assert_rows(
        add_group_row_numbers(frame(SCHEMA, *rows), "kind", ["id"], "place"), expected
    )


def test_running_totals_span_partitions_within_skewed_group(frame):
    expected = []
    for kind in ("hot", "a", None):
        group = [row for row in ROWS if row[1] == kind]
        expected += [
            (*row, total)
            for row, total in zip(group, itertools.accumulate(row[2] for row in group))
        ]
    totals_df = add_running_totals(
        frame(SCHEMA, *ROWS), ["id"], {"so_far": "amount"}, within=["kind"]
    )
    assert_rows(totals_df, expected)
    assert "SinglePartition" not in get_query_plan(totals_df)


def test_top_k_applies_limit_before_shuffle(frame):
    df = frame(SCHEMA, *ROWS)
    assert "Partial" in get_query_plan(top_k_per_group(df, ["kind"], ["id"], 2))
    assert "TakeOrderedAndProject" in get_query_plan(top_k(df, ["id"], 2))


def test_latest_per_key_keeps_entire_row_and_treats_null_as_oldest(frame):
    updates_df = frame(
        "key string, at int, value string",
        ("a", 1, "old"),
        ("a", 2, None),
        ("a", None, "undated"),
    )
    assert_rows(get_latest_per_key(updates_df, ["key"], ["at"]), [("a", 2, None)])
