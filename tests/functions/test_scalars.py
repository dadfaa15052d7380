from datetime import date, datetime
from fractions import Fraction

import pytest
from pyspark.errors import NumberFormatException
from pyspark.sql.functions import col, lit

from tabulith.functions.logic import matching_condition_names, recode
from tabulith.functions.numbers import (
    is_finite,
    parse_number,
    share,
    threshold_label,
    rounded_percent,
)
from tabulith.functions.text import substring_after, substring_from, contains_any_term
from tabulith.functions.times import (
    first_day_of_year,
    parse_date_or_time,
    parse_time_as_utc,
)

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def check(frame):
    def assert_cases(column_fn, data_type, cases):
        result_df = frame(f"value {data_type}", *[(value,) for value in cases]).select(
            column_fn(col("value"))
        )
        assert dict(zip(cases, (result for (result,) in result_df.collect()))) == cases

    return assert_cases


def test_nan_is_neither_finite_nor_above_threshold(check):
    check(
        is_finite,
        "double",
        {1.0: True, NAN: False, INF: False, -INF: False, None: None},
    )
    check(threshold_label, "double", {0.5: 0, 0.51: 1, NAN: 0, None: None})


def test_rounded_percent_uses_exact_half_even_rounding(frame):
    pairs = [(count, total) for total in range(1, 201) for count in range(total + 1)]
    actual = (
        frame("part long, whole long", *pairs)
        .select(rounded_percent("part", "whole"))
        .collect()
    )
    assert [percent for (percent,) in actual] == [
        round(Fraction(100 * count, total)) for count, total in pairs
    ]


def test_share_returns_zero_for_zero_denominator(check):
    check(lambda total: share(lit(1), total), "int", {4: 0.25, 0: 0.0})


def test_parse_number_accepts_formatted_numbers_and_rejects_non_numeric_text(
    check, frame
):
    check(parse_number, "string", {"1,234": 1234, "<10": 10, None: None})
    with pytest.raises(NumberFormatException):
        frame("total string", ("many",)).select(parse_number("total")).collect()


def test_recode_and_matching_condition_names(check):
    check(
        lambda value: recode(value, {"yes": 1}, default=0),
        "string",
        {"yes": 1, "Yes": 0, None: 0},
    )
    check(
        lambda n: matching_condition_names({"odd": n % 2 == 1, "big": n > 2}),
        "int",
        {3: ["odd", "big"], 2: [], None: []},
    )


def test_terms_match_as_whole_words_only(check):
    matching = [
        "zorb",
        "a zorb.",
        "😀zorb😀",
        "zorbs zorb",
        "x\nzorb\n",
        "mirel tavo!",
        "(a.b)",
    ]
    non_matching = [
        "Zorb",
        "zorbs",
        "_zorb",
        "zorb1",
        "ézorb",
        "𝐀zorb",
        "zorb𝐀",
        "٣zorb",
        "mirel  tavo",
        "axb",
        "",
    ]
    cases = {**dict.fromkeys(matching, True), **dict.fromkeys(non_matching, False)}
    check(
        lambda text: contains_any_term(text, ["zorb", "mirel tavo", "a.b"]),
        "string",
        cases,
    )


def test_substring_extraction(check):
    check(
        lambda text: substring_after(text, "-"),
        "string",
        {"a-b-c": "b-c", "abc": "abc", "a-": "", None: None},
    )
    check(
        lambda text: substring_from(text, "{"),
        "string",
        {"say {a{": "{a{", "none": None},
    )


def test_timestamps_are_converted_to_utc(check):
    valid = {
        "2007-12-31 23:30:00-05:00": datetime(2008, 1, 1, 4, 30),
        "2020-01-01 00:00:00-00:30": datetime(2020, 1, 1, 0, 30),
        "2020-01-01 18:00:00+18:00": datetime(2020, 1, 1),
        "2022-03-13 02:30:00": datetime(2022, 3, 13, 2, 30),
    }
    invalid = [
        "2020-01-01 00:00:00+18:01",
        "2020-01-01 00:00:00+05:60",
        "2020-01-01 00:00:00Z",
        "2020-01-01 00:00:00\n",
        "2020-01-01 24:00:00",
        "2020-01-01T00:00:00",
        "2021-02-29 00:00:00",
        "0000-01-01 00:00:00",
        "2020-01-01",
        "",
    ]
    check(parse_time_as_utc, "string", {**valid, **dict.fromkeys(invalid)})


def test_date_functions_handle_valid_and_invalid_input(check):
    invalid = dict.fromkeys(["TBD", "2020-2-3", "2021-02-29", " 2020-02-29"])
    check(
        parse_date_or_time, "string", {"2020-02-29": datetime(2020, 2, 29), **invalid}
    )
    check(first_day_of_year, "int", {1999: date(1999, 1, 1), 0: None, 10_000: None})
