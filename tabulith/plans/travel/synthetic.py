"""Generate synthetic travel tables for load tests, at any scale and with referential integrity.

Every value is derived from a hash of the seed and the row number, so the output is independent of partitioning.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    date_add,
    format_string,
    initcap,
    lit,
    lower,
    regexp_replace,
)

from tabulith.operators.constraints import (
    foreign_key,
    require_primary_key,
    require_row_count,
)
from tabulith.operators.ordering import add_row_numbers
from tabulith.operators.sampling import (
    draw_parents,
    random_bits,
    share_of,
    uniform_choice,
    uniform_integer,
)
from tabulith.plans.travel.stores import STORE_KEYS
from tabulith.runtime import run_concurrently
from tabulith.sources.warehouse import Warehouse

# All of these are fictional.
INVENTED_CITIES = (
    "Aldermouth",
    "Brackwater",
    "Corvane",
    "Dunmarrow",
    "Eastwillow",
    "Fennick Bay",
    "Port Halloway",
)
SYLLABLES = "bel cor dan el fen gar hal is jor lun mar nor ost ril tam vey".split()

STOPS = ("non-stop", "1 stop", "2 stops")
ROWS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class _RandomColumnGenerator:
    """Generator of seeded random columns for one table. Different salts produce independent values."""

    table: str
    row_no: Column
    seed: int

    def integer(self, salt: str, low: int, high: int) -> Column:
        return uniform_integer(
            [self.row_no], self.seed, f"{self.table}.{salt}", low, high
        )

    def choice(self, salt: str, values: Sequence[str], count: int = 1) -> Column:
        samples = [
            uniform_choice([self.row_no], self.seed, f"{self.table}.{salt}.{i}", values)
            for i in range(count)
        ]
        return concat(*samples)

    def name(self, salt: str, suffix: str = "") -> Column:
        return concat(initcap(self.choice(salt, SYLLABLES, 3)), lit(suffix))

    def code(self, salt: str, length: int) -> Column:
        return self.choice(salt, string.ascii_uppercase, length)

    def address(self) -> Column:
        return concat_ws(
            " ", self.integer("house", 1, 9999), self.name("street", " Street")
        )

    def phone(self, salt: str) -> Column:
        """Generate a phone number in the 555-01XX range, which is reserved for fictional use."""
        return format_string(
            "%d-555-01%02d",
            self.integer(f"{salt}.area", 200, 999),
            self.integer(salt, 0, 99),
        )

    def day(self, salt: str, start: Column, min_days: int, max_days: int) -> Column:
        return date_add(start, self.integer(salt, min_days, max_days).cast("int"))

    def time(self, salt: str) -> Column:
        return format_string(
            "%02d:%02d", self.integer(f"{salt}.hour", 0, 23), self.integer(salt, 0, 59)
        )

    def amount(self, low: int, high: int) -> Column:
        return (
            self.integer("cents", 100 * low, 100 * high).cast("decimal(12)") / 100
        ).cast("decimal(12,2)")

    def uuid(self) -> Column:
        """Generate a UUID from random hex digits followed by the row number, which guarantees uniqueness."""
        hex_digits = format_string(
            "%016x%015x", random_bits([self.row_no], self.seed, self.table), self.row_no
        )
        return regexp_replace(
            hex_digits, "(.{8})(.{4}).(.{3})(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
        )


def _generate_row_numbers(
    spark: SparkSession, count: int, name: str = "row_no"
) -> DataFrame:
    return spark.range(1, count + 1, numPartitions=count // ROWS_PER_TASK + 1).toDF(
        name
    )


def _generate_stay_columns(
    generator: _RandomColumnGenerator, around: date
) -> dict[str, Column]:
    arrival = generator.day("arrival", lit(around), -30, 30)
    return {
        "city": generator.choice("city", INVENTED_CITIES),
        "arr_date": arrival,
        "dep_date": generator.day("nights", arrival, 1, 14),
        "pmt_amt": generator.amount(100, 10_000),
    }


def _validate_foreign_key(rows: DataFrame, column: str, parents: DataFrame) -> None:
    require_row_count(
        foreign_key(column, parents.select(column).distinct())(rows),
        0,
        f"The list of unknown {column}s",
    )


def generate_reservations(
    shoppers: DataFrame, rows_per_shopper: int, around: date, seed: int
) -> DataFrame:
    """Generate on average `rows_per_shopper` reservations per existing shopper, arriving within 30 days of `around`."""
    parents = add_row_numbers(shoppers.select("cust_id"), ["cust_id"])
    reservation_ids = _generate_row_numbers(
        shoppers.sparkSession, parents.total * rows_per_shopper, "res_id"
    )
    stay_columns = _generate_stay_columns(
        _RandomColumnGenerator("reservations", col("res_id"), seed), around
    )
    return draw_parents(reservation_ids, ["res_id"], parents, seed).withColumns(
        stay_columns
    )


def populate_reservations(
    shoppers: DataFrame,
    warehouse: Warehouse,
    rows_per_shopper: int,
    around: date,
    seed: int,
) -> DataFrame:
    """Overwrite the `reservations` table with synthetic rows after validating their foreign key to `shoppers`."""
    reservations = generate_reservations(shoppers, rows_per_shopper, around, seed)
    return warehouse.replace(
        "reservations",
        reservations,
        audit=lambda written_df: _validate_foreign_key(written_df, "cust_id", shoppers),
    )


def generate_dataset(
    spark: SparkSession, shoppers: int, around: date, seed: int
) -> dict[str, DataFrame]:
    """Generate `shoppers` shopper rows, twice as many reservations and tickets, and 60% as many currencies.

    To avoid joins, each foreign key is generated by sampling a parent row number and recomputing that row's value.
    """
    row_counts = {
        "shoppers": shoppers,
        "reservations": 2 * shoppers,
        "tickets": 2 * shoppers,
    }
    row_counts["currencies"], row_no = share_of(shoppers, 0.6), col("row_no")
    shopper, reservation, ticket, currency = (
        _RandomColumnGenerator(table, row_no, seed) for table in row_counts
    )

    def sample_parent_row(
        table: str, generator: _RandomColumnGenerator
    ) -> _RandomColumnGenerator:
        return _RandomColumnGenerator(
            table, generator.integer(table, 1, max(row_counts[table], 1)), seed
        )

    first_name = shopper.name("first_name")
    last_name = shopper.name("last_name")
    departure = ticket.day("departure", lit(around), -30, 30)
    columns = {
        "shoppers": {
            "cust_id": row_no,
            "first_name": first_name,
            "last_name": last_name,
            "company": shopper.name("company", " Ltd"),
            "address": shopper.address(),
            "city": shopper.choice("city", INVENTED_CITIES),
            "zip": shopper.choice("zip", string.digits, 5),
            "phone": shopper.phone("phone"),
            "mobile": shopper.phone("mobile"),
            "email": lower(
                format_string("%s.%s%x@example.com", first_name, last_name, row_no)
            ),
        },
        "reservations": {
            "res_id": row_no,
            "cust_id": sample_parent_row("shoppers", reservation).row_no,
            "property": reservation.name("property", " Lodge"),
            "address": reservation.address(),
            "cntry_code": reservation.code("country", 2),
            **_generate_stay_columns(reservation, around),
        },
        "tickets": {
            "tck_id": ticket.uuid(),
            "cust_id": sample_parent_row("shoppers", ticket).row_no,
            "airline": ticket.name("airline", " Air"),
            "flight_nm": ticket.integer("flight", 1000, 9999).cast("int"),
            "dep_airport": ticket.code("origin", 3),
            "arr_airport": ticket.code("destination", 3),
            "dep_date": departure,
            "dep_time": ticket.time("takes_off"),
            "arr_date": ticket.day("arrival", departure, 0, 30),
            "arr_time": ticket.time("lands"),
            "stops": ticket.choice("stops", STOPS),
            "tik_amt": ticket.amount(50, 5000),
            "curr_code": ticket.code("currency", 3),
        },
        "currencies": {
            "curr_code": sample_parent_row("tickets", currency).code("currency", 3),
            "curr_name": currency.name("currency", " crown"),
            "cntry_code": sample_parent_row("reservations", currency).code(
                "country", 2
            ),
            "cntry_name": currency.name("country", "ia"),
        },
    }
    return {
        table: _generate_row_numbers(spark, size).withColumns(columns[table])
        for table, size in row_counts.items()
    }


def populate_dataset(
    warehouse: Warehouse, shoppers: int, around: date, seed: int
) -> dict[str, DataFrame]:
    """Overwrite the four travel tables, writing tickets as JSON and the rest as Parquet.

    Each table is published only if it passes its primary and foreign key checks.
    """
    generated = generate_dataset(warehouse.spark, shoppers, around, seed)
    published = {}

    def publish_table(table: str, **foreign_keys: str) -> None:
        def validate_keys(written_df: DataFrame) -> None:
            if table in STORE_KEYS:
                require_primary_key(written_df, STORE_KEYS[table], table)
            for column, parent_table in foreign_keys.items():
                _validate_foreign_key(written_df, column, published[parent_table])

        file_format = "json" if table == "tickets" else "parquet"
        published[table] = warehouse.replace(
            table, generated[table], audit=validate_keys, file_format=file_format
        )

    publish_table("shoppers")
    run_concurrently(
        warehouse.spark,
        lambda: publish_table("reservations", cust_id="shoppers"),
        lambda: publish_table("tickets", cust_id="shoppers"),
    )
    publish_table("currencies", curr_code="tickets", cntry_code="reservations")
    return {table: published[table] for table in generated}
