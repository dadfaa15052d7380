"""Helpers for comparing Spark results with DuckDB results or explicit expected rows."""

import contextlib
import io
import math
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession


def run_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in `data_dir` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _same(left, right) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_same, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that rows match, including duplicates, ignoring row order and comparing floats with a tolerance."""
    actual = sorted(
        map(tuple, actual.collect() if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    mismatches = [pair for pair in zip(actual, expected) if not _same(*pair)]
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}; first: {mismatches[:1]}"
    assert not mismatches, f"{len(mismatches)} rows differ, such as {mismatches[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns and rows match the reference SQL.

    Also check that the plan has no Cartesian product, broadcast nested loop join or row-at-a-time Python UDF.
    """
    expected_columns, expected_rows = run_sql(sql, data_dir)
    assert actual.columns == expected_columns
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_query_plan(actual),
    )
    assert_rows(actual, expected_rows)


def get_query_plan(df: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def capture_query_plans(spark: SparkSession, job: Callable[[], object]) -> list[str]:
    """Run `job` with adaptive query execution (AQE) disabled and return the physical plans of its queries."""

    def get_recent_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        recent = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(50)
        )
        return {
            run.executionId(): run.physicalPlanDescription()
            for run in map(recent.apply, range(recent.size()))
        }

    previous_plans = get_recent_plans()
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        job()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    return [
        plan
        for execution_id, plan in get_recent_plans().items()
        if execution_id not in previous_plans
    ]


def count_table_scans(
    spark: SparkSession, table_name: str, job: Callable[[], object]
) -> int:
    """Run `job` with AQE disabled and count the scans of a dataset table in its physical plans."""
    return sum(
        plan.count(f"/{table_name}.parquet]")
        for plan in capture_query_plans(spark, job)
    )


def parametrize_sql_cases(cases: Mapping[Callable, str]):
    """Parametrize a test over each `query` function and its `expected` SQL."""
    return pytest.mark.parametrize(
        ("query", "expected"), cases.items(), ids=[query.__name__ for query in cases]
    )


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
