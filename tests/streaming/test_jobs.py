from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from tabulith.runtime import make_unique_name
from tabulith.sources.tables import SCHEMAS
from tabulith.sources.warehouse import Warehouse
from tabulith.streaming import jobs, queries, sql
from tabulith.streaming.feeds import Feed
from tabulith.streaming.upserts import UpsertTable
from tests.comparing import assert_matches_sql, assert_rows, parametrize_sql_cases


def assert_stored(warehouse, table, expected_df):
    """Assert that the catalog table matches `expected_df` in both the current and a reopened warehouse."""
    for instance in (
        warehouse,
        Warehouse(warehouse.spark, make_unique_name("reopened"), warehouse.root),
    ):
        assert_rows(
            warehouse.spark.table(f"{instance.namespace}.{table}"),
            expected_df.collect(),
        )


@pytest.fixture
def feed(tmp_path):
    return Feed(str(tmp_path / "arrivals"), str(tmp_path / "checkpoints"))


@pytest.fixture
def deliver(frame, feed):
    return (
        lambda table, *rows: frame(SCHEMAS[table], *rows)
        .coalesce(1)
        .write.parquet(feed.folder, mode="append")
    )


@parametrize_sql_cases(
    {
        queries.stream_activity_counts: sql.MONTHLY_ACTIVITY,
        queries.stream_station_upsert: sql.CURRENT_STATIONS,
        queries.stream_reply_write_back: sql.FILMS_WITH_NEWEST_REVIEWS,
    }
)
def test_query_matches_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


def test_streaming_predictions_match_numpy(spark, rough_data):
    climbs = (
        pd.read_parquet(f"{rough_data}/climbs.parquet")
        .replace([np.inf, -np.inf], np.nan)
        .sort_values("climb_id")
    )
    feature_cols = [*jobs.TEMPERATURE_INPUTS, "intercept"]
    climbs["intercept"] = 1.0
    training = climbs.drop_duplicates().dropna(subset=[*feature_cols, "temperature"])
    expected = (
        climbs[feature_cols].values
        @ np.linalg.lstsq(training[feature_cols], training.temperature)[0]
    )
    actual = (
        queries.stream_model_scoring(spark, rough_data)
        .toPandas()
        .sort_values("climb_id")
    )
    np.testing.assert_allclose(actual.predicted, expected, atol=1e-6)
    assert (
        actual.status.tolist()
        == np.where(np.isnan(expected), "incomplete", "scored").tolist()
    )


def test_batch_replay_after_failure_is_idempotent(
    spark, feed, deliver, warehouse, tmp_path, monkeypatch
):
    def make_event(row_no, timestamp):
        return (
            row_no,
            1,
            "repo",
            "2024-01-01",
            "pull_request",
            timestamp,
            "someone",
            "merged",
        )

    def upsert_then_fail(table, rows, batch_id, original_upsert=UpsertTable.upsert):
        original_upsert(table, rows, batch_id)
        raise RuntimeError("stopped")

    rejected_path = str(tmp_path / "rejected")
    deliver("repo_events", make_event(1, "2020-02-01 00:00:00"), make_event(2, "soon"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(UpsertTable, "upsert", upsert_then_fail)
        jobs.count_activity(feed, warehouse, rejected_path)

    duplicate_event = make_event(1, "2020-02-01 00:00:00")
    late_event = make_event(4, "2006-01-01 00:00:00+01:00")
    deliver(
        "repo_events", duplicate_event, make_event(3, "2020-02-29 23:59:59"), late_event
    )
    reopened_warehouse = Warehouse(spark, make_unique_name("restarted"), warehouse.root)
    counts = jobs.count_activity(feed, reopened_warehouse, rejected_path)
    assert_rows(
        counts,
        [
            ("pull_request", 1, date(2020, 2, 1), 2, 2),
            ("pull_request", 1, date(2005, 12, 1), 1, 1),
        ],
    )
    assert_stored(reopened_warehouse, "monthly_activity", counts)
    assert_rows(
        spark.read.parquet(rejected_path).select("row_no", "reason"),
        [(2, "invalid_time")],
    )


def test_late_reply_does_not_overwrite_newer_review(
    frame, feed, deliver, warehouse, tmp_path
):
    def make_reply(reply_id, name, timestamp):
        return (
            reply_id,
            "film_review",
            "",
            f'{{"name": "{name}", "review": "take {reply_id}"}}',
            timestamp,
        )

    films = frame(
        "film_name string, review string",
        ("a", None),
        ("a", None),
        ("a", "original"),
        ("b", None),
    )
    monday = datetime(2024, 4, 1)
    tuesday = datetime(2024, 4, 2)
    for first_id, timestamps in ((1, (tuesday, None)), (3, (monday, monday))):
        deliver(
            "model_replies",
            make_reply(first_id, "a", timestamps[0]),
            make_reply(first_id + 1, "b", timestamps[1]),
        )
        enriched_films = jobs.fill_missing_reviews(
            feed, films, warehouse, str(tmp_path / "invalid")
        )
    assert_rows(
        enriched_films.select("review"),
        [("take 1",), ("take 1",), ("original",), ("take 4",)],
    )
    assert_stored(warehouse, "films", enriched_films)


def test_upsert_stations_keeps_latest_record_per_key(feed, deliver, warehouse):
    def make_report(doc_id, station, day):
        return doc_id, None, datetime(2021, 1, day), station, *[None] * 16

    for batch in (
        [("a", "X/1", 2), ("b", "Y", 1)],
        [("c", "X_1", 1), ("d", "Y", 1)],
        [("d", "Y", 1)],
    ):
        deliver("weather_reports", *[make_report(*row) for row in batch])
        stations = jobs.upsert_stations(feed, warehouse)
    assert_rows(stations.select("station_key", "doc_id"), [("X_1", "a"), ("Y", "d")])
    assert_stored(warehouse, "stations", stations)


def test_multi_file_table_is_replayed_in_place(spark, tmp_path):
    spark.range(6, numPartitions=6).toDF("climb_id").write.parquet(
        f"{tmp_path}/climbs.parquet"
    )
    feed = Feed.replaying(spark, str(tmp_path), "climbs")
    assert (feed.folder, feed.files_per_batch) == (f"{tmp_path}/climbs.parquet", 2)


def test_compaction_drops_superseded_rows(frame, warehouse):
    table = UpsertTable(
        warehouse, "stations", ["key"], ["at"], batches_per_compaction=2
    )
    table.start_with(frame("key string, at int"))
    for batch_id, event_time in enumerate([2, 1]):
        table.upsert(frame("key string, at int", ("a", event_time)), batch_id)
    assert_rows(warehouse.read(table.log), [("a", 2)])
