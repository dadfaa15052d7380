"""Load and aggregate district enrolment data, published as one CSV file per state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tabulith.functions.numbers import parse_number
from tabulith.sources.csv import FolderLoad, load_folder
from tabulith.sources.warehouse import Warehouse

# File name suffixes to skip when loading: some states, plus the district and school summaries.
SKIPPED_FILES = (
    "co",
    "district",
    "fl",
    "ga",
    "id",
    "ma",
    "mo",
    "ne",
    "ny",
    "or",
    "school",
    "sd",
    "wi",
)


def load_states(csv_folder: str, warehouse: Warehouse) -> FolderLoad:
    """Load one table per state, named after the state code suffix of its file name."""
    return load_folder(csv_folder, warehouse, skip=SKIPPED_FILES)


def compute_city_totals(enrolments: DataFrame, city: str) -> DataFrame:
    """Sum enrolment by school, grade and year for the districts whose name contains `city`.

    `total` is a string column. Blank values are dropped, and suppressed values such as '<10' are parsed as their bound.
    """
    filtered = enrolments.filter(
        (col("total") != "") & (col("school") != "") & col("district").contains(city)
    )
    return filtered.groupBy("school", "grade", "school_year").agg(
        F.sum(parse_number("total")).alias("total")
    )
