"""Entry points that run the travel jobs, using a dataset folder's customers as shoppers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, when

from tabulith.operators.model_calls import attach_lookup_text
from tabulith.plans.travel.synthetic import populate_dataset, populate_reservations
from tabulith.runtime import union_all
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse

TRAVEL_SEASON = date(2023, 12, 1)


def reservation_test_table(
    spark: SparkSession, folder: str, rows_per_shopper: int = 2, seed: int = 42
) -> DataFrame:
    """Populate a reservations table with synthetic rows whose foreign keys all reference existing shoppers."""
    shoppers = read_table(spark, folder, "customer").selectExpr("c_custkey AS cust_id")
    return populate_reservations(
        shoppers,
        Warehouse.scratch(spark, "travel"),
        rows_per_shopper,
        TRAVEL_SEASON,
        seed,
    )


def travel_test_dataset(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """Generate four travel tables with one shopper per customer, and return each row's identifiers and foreign keys."""
    num_shoppers = read_table(spark, folder, "customer").count()
    tables = populate_dataset(
        Warehouse.scratch(spark, "travel"), num_shoppers, TRAVEL_SEASON, seed
    )
    combined = union_all(
        df.withColumn("table_name", lit(name)) for name, df in tables.items()
    )
    flight_dates = [
        when(F.col("table_name") == "tickets", F.col(col)).alias(col)
        for col in ("dep_date", "arr_date")
    ]
    id_columns = (
        "table_name",
        "row_no",
        "cust_id",
        "email",
        "zip",
        "tck_id",
        "flight_nm",
    )
    return combined.select(*id_columns, *flight_dates, "curr_code", "cntry_code")


def lookup_dictionary_attach(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate all nation codes and names into one string and store it on every shopper row as prompt context."""
    shoppers = read_table(spark, folder, "customer").select("c_custkey", "c_name")
    enriched = attach_lookup_text(
        shoppers, read_table(spark, folder, "nation"), "n_nationkey", "n_name", "dict"
    )
    return Warehouse.scratch(spark, "travel").replace("shoppers", enriched)
