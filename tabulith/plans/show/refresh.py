"""Load the show's CSV files and run a full refresh of all downstream tables."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from tabulith.operators.constraints import require_primary_key
from tabulith.plans.show.model import (
    Staged,
    StarSchema,
    build_actor_product,
    build_star,
    build_segment_product,
)
from tabulith.runtime import map_concurrently, union_all
from tabulith.sources.csv import read_csv
from tabulith.sources.tables import SCHEMAS
from tabulith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_staging(csv_folder: str, staging: Warehouse) -> Staged:
    """Reset the staging namespace and load `<table>.csv` into each of its four typed tables.

    A malformed value, or a null or duplicate primary key (the first column), fails the load and leaves that
    table empty.
    """

    def load_table(name: str) -> DataFrame:
        staging.create(name, SCHEMAS[name])
        df = read_csv(staging.spark, f"{csv_folder}/{name}.csv", SCHEMAS[name])
        return staging.replace(
            name,
            df,
            audit=lambda written_df: require_primary_key(
                written_df, df.columns[0], name
            ),
        )

    staging.reset()
    staged = Staged(*map_concurrently(staging.spark, load_table, Staged._fields))
    log.info("Staged %s in %s", ", ".join(staging.tables()), staging.namespace)
    return staged


def publish_star(staged: Staged, target: Warehouse) -> StarSchema:
    """Overwrite the fact and dimension tables and return the published star schema."""
    return StarSchema(**target.replace_all(build_star(staged)._asdict()))


def refresh_warehouse(
    csv_folder: str, staging: Warehouse, target: Warehouse
) -> DataFrame:
    """Run the pipeline from CSV files to data products and return the row count of each published table.

    Every step overwrites whole tables, so the job is idempotent and can be rerun after an interruption.
    """
    star = publish_star(load_staging(csv_folder, staging), target)
    products = target.replace_all(
        {
            "actor_data_product": build_actor_product(star),
            "segment_data_product": build_segment_product(star),
        }
    )
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, df in {**star._asdict(), **products}.items()
    )
