import random

import numpy as np
import pytest

from tabulith.errors import DataQualityError
from tabulith.operators import constraints, profiling
from tabulith.operators.cleaning import exclude_rare, flag_containing, is_complete
from tests.comparing import assert_rows

NAN = float("nan")


def test_is_complete_treats_null_and_nan_as_missing(frame):
    df = frame(
        "id int, `a.b` double, c string", (1, 1.0, ""), (2, NAN, "x"), (3, None, None)
    )
    assert_rows(df.filter(is_complete(df)).select("id"), [(1,)])
    assert_rows(
        df.filter(is_complete(df, ["`a.b`", "c"], how="any")).select("id"), [(1,), (2,)]
    )


def test_flag_containing_matches_brute_force_search(frame, like_a_cluster):
    rng = random.Random(0)

    def make_random_rows(count, max_length):
        lengths = [rng.randint(2, max_length) for _ in range(count)]
        return [
            (rng.randrange(3), "".join(rng.choices("aA.[😀", k=length)))
            for length in lengths
        ]

    texts = [*make_random_rows(200, 9), (9, "alone")]
    substrings = make_random_rows(25, 4)
    schema = "repo int, name string"
    expected = [
        (
            repo,
            text,
            any(
                repo == substring_repo and substring in text
                for substring_repo, substring in substrings
            ),
        )
        for repo, text in texts
    ]
    assert_rows(
        flag_containing(
            frame(schema, *texts), frame(schema, *substrings), "name", ["repo"], "hit"
        ),
        expected,
    )


def test_exclude_rare_by_substring_drops_names_containing_rare_names(frame):
    df = frame("name string", ("ann",), *[("joanna",), ("ci[bot]",)] * 3)
    assert_rows(exclude_rare(df, "name"), [("joanna",), ("ci[bot]",)] * 3)
    assert_rows(exclude_rare(df, "name", by_substring=True), [("ci[bot]",)] * 3)


def test_constraints_on_boundary_values(frame):
    df = frame("id int, x double", (1, 999.994), (2, -999.995), (2, None), (None, NAN))
    rules = {
        "key": constraints.primary_key("id"),
        "digits": constraints.fits_decimal("x", 5, 2),
        "x": constraints.unique("x"),
    }
    violation_counts_df = constraints.count_violations(
        df, constraints.find_violations(df, rules), rules
    )
    assert_rows(violation_counts_df, [("key", 4, 3), ("digits", 4, 2), ("x", 4, 0)])
    with pytest.raises(DataQualityError, match="2 null or repeated keys"):
        constraints.require_primary_key(df, "id", "numbers")


def test_profile_treats_signed_zeros_as_equal_and_nan_as_missing(frame):
    df = frame("x double, s string", (0.0, ""), (-0.0, "😀"), (NAN, None))
    assert_rows(
        profiling.profile_columns(df),
        [("x", "double", 3, 2, 1, None), ("s", "string", 3, 2, 2, 1)],
    )


def test_quartiles_match_numpy(frame, like_a_cluster):
    values = np.concatenate([np.random.default_rng(0).normal(size=301), np.zeros(151)])
    df = frame(
        "x double, nothing double", *[(value, None) for value in values], (NAN, NAN)
    )
    expected_stats = (
        values.mean(),
        values.std(ddof=1),
        *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
    )
    assert_rows(
        profiling.describe(df, ["x", "nothing"]),
        [("x", 452, *expected_stats), ("nothing", 0, *[None] * 7)],
    )


def test_histogram_and_correlation_handle_constant_columns(frame):
    df = frame("x double, y double", (0.1, 1.0), (0.1, 2.0), (0.1, 4.0))
    assert_rows(
        profiling.compute_histogram(df, ["x"], bins=2),
        [("x", 0, -0.4, 0.1, 0), ("x", 1, 0.1, 0.6, 3)],
    )
    expected = [("x", "x", None), ("x", "y", None), ("y", "x", None), ("y", "y", 1.0)]
    assert_rows(profiling.compute_correlation_matrix(df, ["x", "y"]), expected)
