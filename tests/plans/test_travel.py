import random
import re
import uuid
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tabulith.plans.travel import queries, sql, synthetic
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    parametrize_sql_cases,
    read_table_rows,
)

_rng = random.Random(0)
_DAYS = [None, *(date(2024, 1, 1) + timedelta(days) for days in range(4))]


def _generate_booking():
    """Return a random shopper ID, two dates and an amount. ID 0 is a hot key; ID 8 has no matching shopper."""
    return (
        _rng.choice([0, 0, 0, *range(9)]),
        *_rng.choices(_DAYS, k=2),
        Decimal(_rng.randrange(9999)) / 100,
    )


SHOPPERS = [
    (key, f"shopper{key}", _rng.choice(["a", "a", "b", None])) for key in range(8)
]
RESERVATIONS = [
    (key, shopper, "ab"[key % 2], *rest)
    for key in range(150)
    for shopper, *rest in [_generate_booking()]
]
TICKETS = [
    (
        key,
        shopper,
        "AB"[key % 2],
        "XYZ",
        str(dep_date),
        str(arr_date),
        stops,
        amount,
        "U" if key % 5 else "E",
    )
    for key, stops in enumerate(["non-stop", "1", "2"] * 50)
    for shopper, dep_date, arr_date, amount in [_generate_booking()]
]


def brute_force_join():
    return [
        (s, r, t)
        for s in SHOPPERS
        for r in RESERVATIONS
        for t in TICKETS
        if s[0] == r[1] == t[1]
    ]


@parametrize_sql_cases({queries.lookup_dictionary_attach: sql.SHOPPERS_WITH_DICTIONARY})
def test_query_matches_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


def test_generated_reservations_cover_expected_ranges(spark, rough_data):
    customer_ids = {row["c_custkey"] for row in read_table_rows(rough_data, "customer")}
    rows = queries.reservation_test_table(spark, rough_data).collect()
    assert sorted(row.res_id for row in rows) == list(
        range(1, 2 * len(customer_ids) + 1)
    )
    referenced_ids = {row.cust_id for row in rows}
    assert (
        referenced_ids <= customer_ids
        and 0.82 < len(referenced_ids) / len(customer_ids) < 0.91
    )
    assert {(row.arr_date - date(2023, 12, 1)).days for row in rows} == set(
        range(-30, 31)
    )
    assert {(row.dep_date - row.arr_date).days for row in rows} == set(range(1, 15))
    assert (
        100 <= min(row.pmt_amt for row in rows) < 200
        and 9900 < max(row.pmt_amt for row in rows) <= 10_000
    )


def test_generated_dataset_has_referential_integrity_regardless_of_partitioning(
    spark, warehouse, monkeypatch
):
    tables = synthetic.populate_dataset(warehouse, 501, date(2023, 12, 1), seed=1)
    shoppers, reservations, tickets, currencies = (
        df.toPandas() for df in tables.values()
    )
    assert [len(pdf) for pdf in (shoppers, reservations, tickets, currencies)] == [
        501,
        1002,
        1002,
        301,
    ]
    assert all(
        re.fullmatch(r"[a-z.\d]{1,32}@example\.com", email) for email in shoppers.email
    )
    assert (
        shoppers.zip.str.fullmatch(r"\d{5}").all()
        and len({uuid.UUID(key) for key in tickets.tck_id}) == 1002
    )
    assert {*reservations.cust_id, *tickets.cust_id} <= {
        *shoppers.cust_id
    } and tickets.cust_id.nunique() > 400
    assert {*currencies.curr_code} <= {*tickets.curr_code} and {
        *currencies.cntry_code
    } <= {*reservations.cntry_code}
    assert {duration.days for duration in tickets.arr_date - tickets.dep_date} == set(
        range(31)
    )
    monkeypatch.setattr(synthetic, "ROWS_PER_TASK", 100)
    for name, df in synthetic.generate_dataset(
        spark, 501, date(2023, 12, 1), seed=1
    ).items():
        assert_rows(df, tables[name].collect())
