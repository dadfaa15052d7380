"""Read-only discovery of a session's catalogs, namespaces and tables."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct, to_json

from tabulith.functions import quoted
from tabulith.runtime import map_concurrently, create_small_frame

PREVIEW_ROWS = 3
_CATALOG_SETTING = "spark.sql.catalog."
_SCHEMA = """catalog_name string, namespace_name string, table_name string, column_names array<string>,
    row_count bigint, preview array<string>"""


def list_catalogs(spark: SparkSession) -> list[str]:
    """List loaded and configured catalogs. `SHOW CATALOGS` omits a configured catalog until it is first used."""
    suffixes = (
        key.removeprefix(_CATALOG_SETTING)
        for key in spark.conf.getAll
        if key.startswith(_CATALOG_SETTING)
    )
    configured_catalogs = {name for name in suffixes if "." not in name}
    return sorted(
        configured_catalogs.union(
            name for (name,) in spark.sql("SHOW CATALOGS").collect()
        )
    )


def list_namespaces(spark: SparkSession, catalog: str) -> list[str]:
    """List the catalog's top-level namespaces, quoted where SQL requires it."""
    return sorted(
        name for (name,) in spark.sql(f"SHOW NAMESPACES IN {quoted(catalog)}").collect()
    )


def list_tables(spark: SparkSession, catalog: str, namespace: str) -> list[str]:
    """List the namespace's tables and permanent views."""
    tables = spark.sql(f"SHOW TABLES IN {quoted(catalog)}.{namespace}").collect()
    return sorted(table.tableName for table in tables if not table.isTemporary)


def build_table_inventory(spark: SparkSession, prefix: str = "") -> DataFrame:
    """Return one row per table in namespaces starting with `prefix`. An empty namespace gets one row with nulls.

    Each table is read to get its `column_names`, `row_count` and a JSON `preview` of up to three rows.
    """

    def iter_table_identifiers() -> Iterator[tuple[str, str, str | None]]:
        for catalog in list_catalogs(spark):
            for namespace in list_namespaces(spark, catalog):
                if namespace.lstrip("`").startswith(prefix):
                    tables = list_tables(spark, catalog, namespace) or [None]
                    yield from ((catalog, namespace, table) for table in tables)

    def describe_table(identifier: tuple[str, str, str | None]) -> tuple:
        catalog, namespace, table = identifier
        if table is None:
            return *identifier, None, None, None
        df = spark.table(f"{quoted(catalog)}.{namespace}.{quoted(table)}")
        preview = df.limit(PREVIEW_ROWS).select(to_json(struct("*"))).collect()
        return (
            *identifier,
            df.columns,
            df.count(),
            [row_json for (row_json,) in preview],
        )

    return create_small_frame(
        spark,
        map_concurrently(spark, describe_table, iter_table_identifiers()),
        _SCHEMA,
    )
