import re

import pytest

from tabulith.operators.cooccurrence import EARLY_OWNERS, frequent_pairs
from tests.comparing import assert_rows, capture_query_plans

CONTENTS = "basket int, item string"
OWNERS = "basket int, owner int"


def test_pairs_are_shuffled_as_integer_ids_and_only_for_counting(
    spark, frame, like_a_cluster
):
    contents_df = frame(
        CONTENTS, *[(basket, item) for basket in range(3) for item in "abc"]
    )
    owners_df = frame(OWNERS, (0, 7), (0, 8), (1, 7))
    plans = "".join(
        capture_query_plans(
            spark, lambda: frequent_pairs(contents_df, owners_df, 3).collect()
        )
    )
    # Bigint columns have an L suffix in the query plan.
    assert re.findall(r"hashpartitioning\(item_a#\d+(L?), item_b#", plans) == ["L", "L"]


@pytest.mark.parametrize("crowd", [EARLY_OWNERS - 1, EARLY_OWNERS, 5 * EARLY_OWNERS])
def test_counts_each_basket_once_and_all_distinct_owners(frame, like_a_cluster, crowd):
    baskets = ["abc", "ab", "ab", "ac", "bc"]
    contents_df = frame(
        CONTENTS,
        *[(basket, item) for basket, items in enumerate(baskets) for item in items]
    )
    owners_df = frame(
        OWNERS,
        *[(0, owner) for owner in range(crowd)],
        (1, crowd - 1),
        (1, crowd),
        (3, -1)
    )
    assert_rows(frequent_pairs(contents_df, owners_df, 3), [("a", "b", 3, crowd + 1)])


@pytest.mark.parametrize("block_size", [2, 64])
def test_ignores_nulls_and_duplicates_and_orders_items_by_code_point(
    frame, like_a_cluster, block_size
):
    fullwidth, emoji = "ｚ", "\U0001f34b"
    rows = [
        (basket, item)
        for basket in (1, 2, 3, None)
        for item in (emoji, fullwidth, "", None)
    ]
    rows += [(basket, item) for basket in (4, 5, 6) for item in "aZ"]
    rows += [(basket, item) for basket in (7, 8, None) for item in "xy"]
    owners_df = frame(
        OWNERS,
        (1, None),
        (1, 7),
        (1, 7),
        (2, 7),
        (3, None),
        (None, 8),
        (4, None),
        (99, 9),
    )
    expected = [
        ("", fullwidth, 3, 1),
        ("", emoji, 3, 1),
        (fullwidth, emoji, 3, 1),
        ("Z", "a", 3, 0),
    ]
    assert_rows(
        frequent_pairs(frame(CONTENTS, *rows, *rows), owners_df, 3, block_size),
        expected,
    )


def test_empty_contents_or_owners(frame):
    assert_rows(frequent_pairs(frame(CONTENTS), frame(OWNERS, (1, 7)), 1), [])
    assert_rows(
        frequent_pairs(frame(CONTENTS, (1, "b"), (1, "a")), frame(OWNERS), 1),
        [("a", "b", 1, 0)],
    )
