import functools
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tabulith.operators import changes
from tests.comparing import assert_rows

SCHEMA = "id int, value string"
TARGET_ROWS = [(1, "old"), (2, None), (3, "old"), (4, "kept"), (None, "keyless")]
SOURCE_ROWS = [(1, "new"), (2, "new"), (3, None), (9, "stray"), (None, "stray")]


@pytest.mark.parametrize(
    ("write_back", "values"),
    [
        (changes.overwrite_matched, ["new", "new", None, "kept", "keyless"]),
        (changes.fill_missing, ["old", "new", "old", "kept", "keyless"]),
        (changes.overwrite_all, ["new", "new", None, None, None]),
    ],
)
def test_write_back_modes_update_target_rows(frame, write_back, values):
    expected = [(key, value) for (key, _), value in zip(TARGET_ROWS, values)]
    assert_rows(
        write_back(frame(SCHEMA, *TARGET_ROWS), frame(SCHEMA, *SOURCE_ROWS), "id"),
        expected,
    )


def test_multiple_source_matches_raise(frame):
    with pytest.raises(Exception, match="Several source rows match id 1"):
        changes.overwrite_matched(
            frame(SCHEMA, *TARGET_ROWS), frame(SCHEMA, (1, "a"), (1, "b")), "id"
        ).collect()


def test_assignments_use_original_values_and_null_conditions_do_not_match(frame):
    df = frame("a int, b int", (1, 2), (None, 3))
    assert_rows(
        changes.update_where(df, col("a") == 1, {"a": col("b"), "b": col("a")}),
        [(2, 1), (None, 3)],
    )
    assert_rows(changes.delete_where(df, col("a") == 1), [(None, 3)])


def test_appending_unknown_columns_fails(frame):
    with pytest.raises(ValueError, match="no columns"):
        changes.append_rows(frame(SCHEMA), frame("other int"))


def test_scd2_merge_only_versions_current_rows_whose_nulls_are_filled(frame):
    start = datetime(2023, 1, 1)
    later = datetime(2023, 6, 1)
    now = datetime(2024, 5, 1)
    expired = (1, None, start, later, False)
    current_null = (1, None, later, None, True)
    populated = (2, "old", start, None, True)
    schema = f"{SCHEMA}, effective_time timestamp_ntz, discontinue_time timestamp_ntz, status_flag boolean"

    def merge(history_df):
        source_df = frame(SCHEMA, (1, "new"), (2, "other"), (3, "unknown"))
        apply_updates = functools.partial(
            changes.overwrite_matched, source=source_df, key="id"
        )
        return changes.merge_scd2(history_df, apply_updates, ["value"], now)

    result = merge(frame(schema, expired, current_null, current_null, populated))
    versioned_rows = [
        (1, None, later, datetime(2024, 4, 30, 23, 59, 59), False),
        (1, "new", now, None, True),
    ]
    assert_rows(result.merged, [expired, populated, *versioned_rows, *versioned_rows])
    assert (result.changes, merge(result.merged).changes) == (2, 0)
