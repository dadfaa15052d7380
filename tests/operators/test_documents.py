import json

from pyspark.sql import Observation
from pyspark.sql.functions import col, lit, spark_partition_id, struct, to_json

from tabulith.operators import documents
from tabulith.operators.documents import Delete, Insert, Update
from tests.comparing import assert_rows


def collect_as_json(df):
    return [
        json.loads(text)
        for (text,) in df.orderBy("id").select(to_json(struct("*"))).collect()
    ]


def test_select_paths_preserves_nesting(frame):
    df = frame(
        "id int, a struct<b: struct<c: int, d: int>, e: int>",
        (1, {"b": {"c": 1, "d": 2}, "e": 3}),
        (2, None),
    )
    selected_df = documents.select_paths(df, ["id", "a.b.c", "a.e"])
    assert collect_as_json(selected_df) == [
        {"id": 1, "a": {"b": {"c": 1}, "e": 3}},
        {"id": 2},
    ]


def test_set_fields_creates_parent_structs_and_allows_type_changes(frame):
    df = frame("id int, wind struct<rate: int>", (1, None), (2, {"rate": 5}), (3, None))
    updated_df = documents.set_fields(
        df, col("id") == 1, {"id": 0, "wind.rate": "calm", "sky.cover.low": True}
    )
    assert collect_as_json(updated_df) == [
        {"id": 0, "wind": {"rate": "calm"}, "sky": {"cover": {"low": True}}},
        {"id": 2, "wind": {"rate": 5}},
        {"id": 3},
    ]


def test_changes_are_applied_sequentially(frame):
    match_all = lit(True)
    changes = {
        "insert": Insert(frame("id int, extra string", (0, "x"))),
        "push": Update(match_all, {"tags": documents.append_to_array("tags", "new")}),
        "delete_one": Delete(col("id") > 0, first_only=True),
        "update_none": Update(col("id") > 9, {"extra": "y"}, first_only=True),
    }
    result = documents.apply_changes(
        frame("id int, tags array<string>", (1, []), (2, ["old"])), "id", changes
    )
    assert collect_as_json(result.documents()) == [
        {"id": 0, "tags": ["new"], "extra": "x"},
        {"id": 2, "tags": ["old", "new"]},
    ]
    observation = Observation()
    result.documents(observation).collect()
    for report_df in (result.report(), result.report(observation)):
        assert_rows(
            report_df,
            [
                (1, "insert", 1),
                (2, "push", 3),
                (3, "delete_one", 1),
                (4, "update_none", 0),
            ],
        )


def test_later_changes_skip_deleted_documents(frame):
    changes = {
        "delete": Delete(col("id") == 1),
        "again": Delete(lit(True), first_only=True),
    }
    result = documents.apply_changes(frame("id int", (1,), (2,), (3,)), "id", changes)
    assert_rows(result.documents(), [(3,)])
    assert_rows(result.report(), [(1, "delete", 1), (2, "again", 1)])


def test_nest_children_keeps_one_document_per_parent_under_skew(
    spark, frame, like_a_cluster
):
    children = {
        "plans": spark.range(50_001).selectExpr(
            "int(if(id = 0, 9, 1)) AS id", "id AS n"
        ),
        "notes": frame("id int, text string", (2, "b"), (2, "a"), (None, "c")),
    }
    nested = documents.nest_children(frame("id int", (1,), (2,), (3,)), "id", children)
    assert_rows(nested.documents, [(1,), (2,), (3,)])
    assert_rows(documents.count_nested(nested), [(3, 50_000, 2)])
    partition_counts_df = (
        nested.subcollections["plans"].groupBy(spark_partition_id()).count()
    )
    assert max(row_count for _, row_count in partition_counts_df.collect()) < 15_000
