import gzip
import itertools
import json
import math
from datetime import datetime

import pytest
from pyspark.sql.functions import input_file_name
from tabulith.sources.series import SeriesStore
from tests.comparing import assert_rows, get_query_plan

TIMESTAMP = datetime(2022, 3, 13, 2, 30, 0, 123456)


def test_series_scan_uses_half_open_range_and_prunes_partitions(spark, frame, tmp_path):
    start = datetime(2021, 1, 1)
    end = datetime(2022, 1, 1)
    df = frame(
        "symbol string, at timestamp_ntz",
        ("A", start),
        ("A", end),
        ("a", start),
        (None, start),
        ("A", None),
    )
    store = SeriesStore(str(tmp_path / "series"), df.schema, "symbol", "at")
    store.append(df)
    scan_df = store.scan(spark, "A", start, end)
    assert_rows(scan_df, [("A", start)])
    filter_line = next(
        line
        for line in get_query_plan(scan_df).splitlines()
        if line.startswith("PartitionFilters")
    )
    assert "series_bucket" in filter_line and "series_year" in filter_line
    assert "EqualTo(symbol,A)" in get_query_plan(scan_df)


def test_series_append_clusters_by_key_without_file_skew(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    timestamp_expr = "timestamp_ntz'2021-01-01' + make_dt_interval(0, 0, id) AS at"
    df = session.range(30_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS station", timestamp_expr
    )
    SeriesStore(str(tmp_path), df.schema, "station", "at").append(df)
    stored_df = session.read.parquet(str(tmp_path))
    row_counts = (
        stored_df.groupBy("station", input_file_name().alias("file")).count().toPandas()
    )
    assert row_counts.file.nunique() >= 40
    assert row_counts[row_counts.station > 0].groupby("station").size().max() <= 2
    assert row_counts.groupby("file")["count"].sum().max() < 3000
