"""A namespace of file-backed tables that are replaced using the write-audit-publish pattern."""

import json
import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tabulith.functions import quoted
from tabulith.operators.changes import append_rows, delete_where
from tabulith.runtime import (
    map_concurrently,
    setting_at_least,
    get_shared_folder,
    make_unique_name,
)
from tabulith.sources import files

_PUBLISHED = "_PUBLISHED"
_DROPPED = "_DROPPED"
_VIEW = "_VIEW"
# Each version stores its schema and file format here so that opening a table reads no data. The latest entry applies.
_LAYOUTS = "_layouts"


class _Layout(NamedTuple):
    schema: StructType
    file_format: str = "parquet"


class Warehouse:
    """Versioned external tables in one catalog namespace, stored under one root folder.

    Each version is written to a new folder, `<root>/<table>/<number>_<suffix>.<label>`, and the table location is
    updated only after the write completes. An interrupted job therefore leaves the previous version intact, and a
    table can be rebuilt from itself. Data is never deleted; `superseded_folders` lists the folders that a cleanup
    job can remove. Concurrent writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, namespace: str, root: str):
        self.spark = spark
        self.namespace = namespace
        self.root = files.qualify_path(spark, root)
        self._made_namespace = not spark.catalog.databaseExists(namespace)
        if self._made_namespace:
            self._create_namespace()
        names = files.list_names(spark, self.root)
        current_folders = {
            name: folder for name in names if (folder := self._current_folder(name))
        }
        views = [
            name
            for name, folder in current_folders.items()
            if files.exists(spark, f"{folder}/{_VIEW}")
        ]
        for name in current_folders.keys() - views:
            self._point(
                name, current_folders[name], self._layout_of(current_folders[name])
            )
        for name in views:
            self._register_view(
                name,
                files.read_file(spark, f"{current_folders[name]}/{_VIEW}").decode(),
            )

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "Warehouse":
        """Create an empty warehouse in the session's shared folder."""
        name = make_unique_name(prefix)
        return cls(spark, name, f"{get_shared_folder(spark)}/{name}")

    def tables(self) -> list[str]:
        tables = self.spark.sql(f"SHOW TABLES IN {quoted(self.namespace)}").collect()
        return sorted(table.tableName for table in tables if not table.isTemporary)

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self._identifier(name))

    def has(self, name: str, label: str | None = None) -> bool:
        """Return whether the table has any published version, optionally restricted to the given label."""
        versions = (
            files.list_names(self.spark, self._table_folder(name)) if label else ()
        )
        if label and not any(version.endswith(f".{label}") for version in versions):
            return False
        return any(
            label in (None, folder.rpartition(".")[2])
            for folder in self._published_folders(name)
        )

    def superseded_folders(self, name: str) -> list[str]:
        """List the version folders older than the current version, including incomplete ones."""
        table_folder = self._table_folder(name)
        current_folder = self._current_folder(name)
        folders = [
            f"{table_folder}/{version}"
            for version in files.list_names(self.spark, table_folder)
        ]
        return folders[: folders.index(current_folder)] if current_folder else []

    def create(self, name: str, schema: StructType | str) -> None:
        """Create an empty table with the given schema, dropping it first if it exists."""
        self.drop(name)
        folder = self._new_folder(name, "created")
        files.make_folder(self.spark, folder)
        self._publish(
            name, folder, _Layout(self.spark.read.schema(schema).parquet(folder).schema)
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        *,
        label: str = "load",
        audit: Callable[[DataFrame], object] | None = None,
        file_format: str = "parquet",
    ) -> DataFrame:
        """Replace the table with `df` and return it. `audit` checks the staged data before publishing and may raise."""
        folder = self._new_folder(name, label)
        df.write.save(folder, file_format)
        staged_df = self.spark.read.load(folder, file_format, df.schema)
        if audit:
            audit(staged_df)
        return self._publish(name, folder, _Layout(staged_df.schema, file_format))

    def define_view(self, name: str, query: str) -> DataFrame:
        """Publish a view that is re-registered whenever the warehouse is opened.

        Use the `{namespace}` placeholder in the query to refer to the warehouse's namespace.
        """
        folder = self._new_folder(name, "view")
        self._register_view(name, query)
        files.write_file(self.spark, f"{folder}/{_VIEW}", query.encode())
        files.write_file(self.spark, f"{folder}/{_PUBLISHED}")
        return self.read(name)

    def replace_all(
        self, tables: Mapping[str, DataFrame], *, label: str = "load"
    ) -> dict[str, DataFrame]:
        """Replace several tables concurrently."""
        published_dfs = map_concurrently(
            self.spark,
            lambda name: self.replace(name, tables[name], label=label),
            tables,
        )
        return dict(zip(tables, published_dfs))

    def replace_split(
        self,
        name: str,
        df: DataFrame,
        side_col: str,
        side_tables: Mapping[str, Callable[[DataFrame], DataFrame]],
    ) -> DataFrame:
        """Replace a table and its side tables in a single pass over `df`, and return the main table.

        Rows where the struct column `side_col` is null go to the main table, without that column. Side tables are
        replaced first, each by applying its transform to the fields of the non-null structs.
        """
        split_folder = self._new_folder(name, "split")
        main_folder, side_folder = _write_split_by_condition(
            df, df[side_col].isNull(), split_folder
        )
        side_df = (
            self.spark.read.schema(df.schema)
            .parquet(side_folder)
            .select(f"{quoted(side_col)}.*")
        )
        self.replace_all(
            {table: transform(side_df) for table, transform in side_tables.items()}
        )
        folder = self._new_folder(name, "load")
        files.rename(self.spark, main_folder, folder)
        staged_df = self.spark.read.schema(df.drop(side_col).schema).parquet(folder)
        return self._publish(name, folder, _Layout(staged_df.schema))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the current version, filling missing columns with nulls. This is not atomic."""
        append_rows(self.read(name).limit(0), df).write.insertInto(
            self._identifier(name)
        )
        return self.read(name)

    def add_columns(self, name: str, types: Mapping[str, str]) -> DataFrame:
        """Append missing columns to the schema without rewriting data. They are null for existing rows."""
        existing = self.read(name).columns
        missing = [
            f"{quoted(column)} {data_type}"
            for column, data_type in types.items()
            if column not in existing
        ]
        if not missing:
            return self.read(name)
        self.spark.sql(
            f"ALTER TABLE {self._identifier(name)} ADD COLUMNS ({', '.join(missing)})"
        )
        folder = self._current_folder(name)
        self._record(
            folder, self._layout_of(folder)._replace(schema=self.read(name).schema)
        )
        return self.read(name)

    def drop_columns(self, name: str, *columns: str) -> DataFrame:
        return self.replace(name, self.read(name).drop(*columns))

    def delete_where(self, name: str, condition: Column) -> DataFrame:
        return self.replace(name, delete_where(self.read(name), condition))

    def drop(self, name: str) -> None:
        """Drop the table or view from the catalog without deleting its files."""
        folder = self._current_folder(name)
        if folder and files.exists(self.spark, f"{folder}/{_VIEW}"):
            self.spark.sql(f"DROP VIEW IF EXISTS {self._identifier(name)}")
        elif self._is_registered(name):
            self.spark.sql(f"DROP TABLE {self._identifier(name)}")
        if folder:
            files.write_file(self.spark, f"{folder}/{_DROPPED}")

    def reset(self) -> None:
        """Drop all tables and views, and recreate the namespace if this instance created it.

        Dropping a namespace deletes its folder, so a pre-existing namespace is only emptied.
        """
        for name in self.tables():
            self.drop(name)
        if self._made_namespace:
            self.spark.sql(f"DROP SCHEMA {quoted(self.namespace)} RESTRICT")
            self._create_namespace()

    def _create_namespace(self) -> None:
        location = f"{self.root}/{make_unique_name('_namespace')}"
        self.spark.sql(
            f"CREATE SCHEMA {quoted(self.namespace)} LOCATION {_quote_sql_string(location)}"
        )

    def _identifier(self, name: str) -> str:
        return f"{quoted(self.namespace)}.{quoted(name)}"

    def _table_folder(self, name: str) -> str:
        if not re.fullmatch(r"[A-Za-z0-9]\w*", name, re.ASCII):
            raise ValueError(
                f"A table name needs letters, digits and inner underscores only: {name!r}"
            )
        return f"{self.root}/{name.lower()}"

    def _new_folder(self, name: str, label: str) -> str:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"A label needs letters, digits, '_' and '-' only: {label!r}"
            )
        parent = self._table_folder(name)
        latest = max(
            (
                int(version.partition("_")[0])
                for version in files.list_names(self.spark, parent)
            ),
            default=0,
        )
        return f"{parent}/{make_unique_name(f'{latest + 1:08d}')}.{label}"

    def _published_folders(self, name: str) -> Iterator[str]:
        """Yield the version folders published since the table was last dropped, newest first."""
        table_folder = self._table_folder(name)
        for version in reversed(files.list_names(self.spark, table_folder)):
            if files.exists(self.spark, f"{table_folder}/{version}/{_DROPPED}"):
                return
            if files.exists(self.spark, f"{table_folder}/{version}/{_PUBLISHED}"):
                yield f"{table_folder}/{version}"

    def _current_folder(self, name: str) -> str | None:
        return next(self._published_folders(name), None)

    def _publish(self, name: str, folder: str, layout: _Layout) -> DataFrame:
        previous = self._current_folder(name)
        self._record(folder, layout)
        files.write_file(self.spark, f"{folder}/{_PUBLISHED}")
        return self._point(
            name,
            folder,
            layout,
            same_layout=bool(previous) and self._layout_of(previous) == layout,
        )

    def _record(self, folder: str, layout: _Layout) -> None:
        revision = len(files.list_names(self.spark, f"{folder}/{_LAYOUTS}"))
        content = json.dumps(
            {"schema": layout.schema.jsonValue(), "format": layout.file_format}
        )
        files.write_file(
            self.spark, f"{folder}/{_LAYOUTS}/{revision:08d}.json", content.encode()
        )

    def _layout_of(self, folder: str) -> _Layout:
        layout_files = files.list_names(self.spark, f"{folder}/{_LAYOUTS}")
        if not layout_files:
            return _Layout(
                self.spark.read.option("mergeSchema", True).parquet(folder).schema
            )
        layout = json.loads(
            files.read_file(self.spark, f"{folder}/{_LAYOUTS}/{layout_files[-1]}")
        )
        return _Layout(StructType.fromJson(layout["schema"]), layout["format"])

    def _register_view(self, name: str, query: str) -> None:
        query = query.replace("{namespace}", quoted(self.namespace))
        self.spark.sql(f"CREATE OR REPLACE VIEW {self._identifier(name)} AS {query}")

    def _is_registered(self, name: str) -> bool:
        identifier = self._identifier(name)
        if not self.spark.catalog.tableExists(identifier):
            return False
        if self.spark.catalog.getTable(identifier).tableType != "EXTERNAL":
            raise ValueError(
                f"{identifier} is not an external table; dropping it would delete its data."
            )
        return True

    def _point(
        self, name: str, folder: str, layout: _Layout, same_layout: bool = False
    ) -> DataFrame:
        identifier = self._identifier(name)
        if self._is_registered(name):
            if same_layout:
                self.spark.sql(
                    f"ALTER TABLE {identifier} SET LOCATION {_quote_sql_string(folder)}"
                )
                self.spark.catalog.refreshTable(identifier)
                return self.read(name)
            self.spark.sql(f"DROP TABLE {identifier}")
        return self.spark.catalog.createTable(
            identifier, folder, layout.file_format, layout.schema
        )


def _write_split_by_condition(
    df: DataFrame, condition: Column, folder: str
) -> list[str]:
    """Write `df` partitioned by the condition, and return the paths of the true and false partitions."""
    spark = df.sparkSession
    # A task falls back to sorting by partition once its open writers reach this limit, so it must exceed two.
    with setting_at_least(spark, "spark.sql.maxConcurrentOutputFileWriters", 3):
        df.withColumn("meets_condition", condition).write.partitionBy(
            "meets_condition"
        ).parquet(folder)
    partition_folders = [
        f"{folder}/meets_condition={value}" for value in ("true", "false")
    ]
    for partition_folder in partition_folders:
        files.make_folder(spark, partition_folder)
    return partition_folders


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
