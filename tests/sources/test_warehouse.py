import pytest
from pyspark.sql.functions import col, raise_error

from tabulith.errors import DataQualityError
from tabulith.operators.constraints import require_row_count
from tabulith.runtime import make_unique_name
from tabulith.sources import files
from tabulith.sources.inventory import build_table_inventory
from tabulith.sources.warehouse import Warehouse
from tests.comparing import assert_rows


def reopened(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse root under a new namespace to simulate a session with an empty catalog."""
    return Warehouse(warehouse.spark, make_unique_name("reopened"), warehouse.root)


def test_delete_where_rewrites_table_and_retains_previous_version(warehouse, frame):
    original_df = warehouse.replace("numbers", frame("n int", (1,), (2,), (None,)))
    warehouse.delete_where("numbers", col("n") == 1)
    assert_rows(
        warehouse.spark.sql(f"SELECT * FROM {warehouse.namespace}.numbers"),
        [(2,), (None,)],
    )
    assert original_df.count() == 3
    (superseded_dir,) = warehouse.superseded_folders("numbers")
    assert warehouse.spark.read.parquet(superseded_dir).count() == 3


def test_failed_write_or_audit_leaves_table_unchanged(warehouse, frame):
    warehouse.replace("numbers", frame("n int", (1,)))
    with pytest.raises(DataQualityError):
        warehouse.replace(
            "numbers",
            frame("n int"),
            label="bad",
            audit=lambda df: require_row_count(df, 1, "n"),
        )
    with pytest.raises(Exception, match="stopped"):
        warehouse.replace(
            "numbers",
            warehouse.spark.range(1).select(
                raise_error("stopped").cast("int").alias("n")
            ),
        )
    assert not warehouse.has("numbers", "bad")
    assert_rows(warehouse.read("numbers"), [(1,)])
    assert_rows(reopened(warehouse).read("numbers"), [(1,)])


def test_added_columns_and_rows_persist_across_sessions(warehouse, frame):
    warehouse.create("people", "id bigint, name string")
    warehouse.append("people", frame("id int", (1,)))
    for _ in range(2):
        warehouse.add_columns("people", {"points": "int"})
    assert reopened(warehouse).read("people").columns == ["id", "name", "points"]
    warehouse.append("people", frame("points int, id int", (5, 2)))
    assert_rows(reopened(warehouse).read("people"), [(1, None, None), (2, None, 5)])
    assert_rows(warehouse.drop_columns("people", "name"), [(1, None), (2, 5)])


def test_reset_drops_tables_without_deleting_files(warehouse, frame):
    warehouse.replace("numbers", frame("n int", (1,)))
    warehouse.reset()
    assert warehouse.tables() == reopened(warehouse).tables() == []
    assert files.list_names(warehouse.spark, f"{warehouse.root}/numbers")


def test_drop_rejects_managed_tables(warehouse, frame):
    frame("n int", (1,)).write.saveAsTable(f"{warehouse.namespace}.precious")
    with pytest.raises(ValueError, match="would delete its data"):
        warehouse.drop("precious")


def test_replace_rejects_path_traversal_in_table_name(warehouse, frame):
    with pytest.raises(ValueError, match="table name"):
        warehouse.replace("../elsewhere", frame("n int"))


def test_views_and_json_tables_persist_across_sessions_until_reset(warehouse, frame):
    warehouse.replace("numbers", frame("n int", (0,)))
    warehouse.replace("numbers", frame("n int", (1,), (2,)), file_format="json")
    warehouse.define_view("even", "SELECT n FROM {namespace}.numbers WHERE n % 2 = 0")
    for instance in (warehouse, reopened(warehouse)):
        assert_rows(instance.read("even"), [(2,)])
        assert all(
            path.endswith(".json") for path in instance.read("numbers").inputFiles()
        )
    warehouse.reset()
    assert warehouse.tables() == reopened(warehouse).tables() == []


def test_inventory_separates_namespaces_and_ignores_temp_views(spark, frame, tmp_path):
    prefix = make_unique_name("found")
    warehouse_a, warehouse_b, _ = (
        Warehouse(spark, prefix + name, str(tmp_path / name)) for name in "abc"
    )
    warehouse_a.replace("people", frame("id int, name string", *[(1, "x")] * 4))
    warehouse_b.create("people", "id int")
    frame("n int").createTempView(prefix)
    expected = [
        (
            "spark_catalog",
            f"{prefix}a",
            "people",
            ["id", "name"],
            4,
            ['{"id":1,"name":"x"}'] * 3,
        ),
        ("spark_catalog", f"{prefix}b", "people", ["id"], 0, []),
        ("spark_catalog", f"{prefix}c", None, None, None, None),
    ]
    assert_rows(build_table_inventory(spark, prefix), expected)


def test_replace_split_publishes_main_table_only_after_side_tables(
    spark, frame, warehouse
):
    def fail(_):
        raise ValueError("no room")

    schema = "id int, odd struct<text: string>"
    warehouse.replace_split(
        "kept",
        frame(schema, (1, None), (2, {"text": None})),
        "odd",
        {"odd": lambda df: df},
    )
    [split_dir] = warehouse.superseded_folders("kept")
    assert split_dir.endswith(".split")
    assert not any(".split/" in path for path in warehouse.read("kept").inputFiles())
    with pytest.raises(ValueError, match="no room"):
        warehouse.replace_split("kept", frame(schema, (3, None)), "odd", {"odd": fail})
    reopened_warehouse = Warehouse(
        spark, f"{warehouse.namespace}_again", warehouse.root
    )
    assert_rows(reopened_warehouse.read("kept"), [(1,)])
    assert_rows(reopened_warehouse.read("odd"), [(None,)])
