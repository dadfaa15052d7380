import re
from datetime import datetime

import pytest

from tabulith.plans.activity import queries, sql
from tabulith.plans.activity.events import clean_events, rejected_rows
from tabulith.plans.activity.reports import get_top_repository_events
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    get_query_plan,
    run_sql,
    parametrize_sql_cases,
)

COMMIT = (
    1,
    7,
    "name",
    "2024-01-01",
    "commit",
    "2007-03-01 14:00:00+02:00",
    " ",
    "open",
)
CLEAN_COMMIT = ("commit", 1, 7, datetime(2007, 3, 1, 12), " ", None)
NULL_ROW = (None,) * len(COMMIT)


@parametrize_sql_cases(
    {
        queries.activity_duplicate_audit: sql.DUPLICATE_AUDIT,
        queries.activity_first_exports: sql.DEDUPLICATED_EXPORTS,
        queries.commit_activity_report: sql.COMMIT_REPORT,
        queries.issue_activity_report: sql.ISSUE_REPORT,
        queries.pull_request_activity_report: sql.PULL_REQUEST_REPORT,
        queries.merge_rate_cohorts: sql.MERGE_RATE_COHORTS,
        queries.repo_merge_rate_gaps: sql.MERGE_RATE_GAPS,
        queries.repo_leaderboards: sql.LEADERBOARDS,
        queries.rare_contributor_purge: sql.REGULAR_CONTRIBUTORS,
        queries.regular_contributor_requests: sql.REGULAR_CONTRIBUTOR_REQUESTS,
    }
)
def test_query_matches_reference_sql(spark, rough_data, query, expected):
    assert_matches_sql(query(spark, rough_data), expected, rough_data)


@parametrize_sql_cases(
    {
        queries.commit_activity_report: sql.COMMIT_REPORT,
        queries.approx_contributor_counts: sql.EXACT_CONTRIBUTOR_COUNTS,
    }
)
def test_query_matches_reference_sql_on_empty_input(spark, empty_data, query, expected):
    assert_matches_sql(query(spark, empty_data), expected, empty_data)


def test_clean_and_rejected_counts_sum_to_distinct_input_count(spark, rough_data):
    exports_df = read_table(spark, rough_data, "repo_events")
    rejected_counts = dict(
        rejected_rows(exports_df).distinct().groupBy("reason").count().collect()
    )
    assert set(rejected_counts) == {"incomplete", "invalid_time"}
    assert (
        clean_events(exports_df).count() + sum(rejected_counts.values())
        == exports_df.distinct().count()
    )


def test_top_repository_filters_are_pushed_down(spark, rough_data):
    plan = get_query_plan(
        get_top_repository_events(read_table(spark, rough_data, "repo_events"), "issue")
    )
    assert "EqualTo(event_type,issue)" in plan and "EqualTo(repo_id," in plan


def test_approx_contributor_counts_are_within_tolerance(spark, rough_data):
    estimates = sorted(queries.approx_contributor_counts(spark, rough_data).collect())
    exact = sorted(run_sql(sql.EXACT_CONTRIBUTOR_COUNTS, rough_data)[1])
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert all(
        abs(row.contributors - exact_count) <= max(2, 0.05 * exact_count)
        for row, (*_, exact_count) in zip(estimates, exact)
    )


def test_reports_match_hand_computed_results(spark, dataset):
    earliest = datetime(2006, 12, 31, 23)
    latest = datetime(2008, 1, 1, 4, 30)
    noon = "2007-03-01 12:00:00"
    events = [
        (7, "commit", "2007-01-01 01:00:00+02:00", "b", None),
        (7, "commit", "2007-12-31 23:30:00-05:00", "b", None),
        *[(7, "commit", noon, name, None) for name in ("a", "B", "c", "d", "e")],
        (7, "commit", "2007-02-30 00:00:00", "impossible day", None),
        (7, "commit", noon, "", None),
        *[(8, "commit", noon, "z", None)] * 7,
        (1, "issue", noon, "a", None),
        (1, "issue", str(latest), "a", None),
        *[
            (2, "pull_request", str(latest), *name_and_state)
            for name_and_state in [
                ("a", "closed"),
                ("a", "open"),
                ("b", "merged"),
                ("c", None),
            ]
        ],
    ]
    rows = [
        (event_id, repo_id, "name", "2024-01-01", *rest)
        for event_id, (repo_id, *rest) in enumerate(events)
    ]
    data_dir = dataset(repo_events=[*rows, rows[9]])

    yearly_counts = [("year", "2006", 1), ("year", "2007", 5), ("year", "2008", 1)]
    expected = [*yearly_counts, ("top", "b", 2), *[("top", name, 1) for name in "Bacd"]]
    expected += [("total", "commits", 7), ("total", "contributors", 6)]
    assert_rows(
        queries.commit_activity_report(spark, data_dir),
        [(*row, 7, earliest, latest) for row in expected],
    )
    expected = [("month", "3", 1), ("top", "a", 2), ("total", "issues", 2)]
    first_issue_time = datetime.fromisoformat(noon)
    assert_rows(
        queries.issue_activity_report(spark, data_dir),
        [(*row, 1, first_issue_time, latest) for row in expected],
    )
    expected = [
        ("hour", "4", 3),
        ("top", "a", 2),
        ("top", "b", 1),
        ("top_merged", "b", 1),
        ("total", "pull_requests", 3),
    ]
    assert_rows(
        queries.pull_request_activity_report(spark, data_dir),
        [(*row, 2, latest, latest) for row in expected],
    )
    top_contributors_df = queries.repo_leaderboards(spark, data_dir).filter("place = 1")
    expected_ranks = [(7, 1, "b"), (8, 2, "z"), (1, 1, "a"), (2, 1, "a")]
    assert_rows(
        top_contributors_df.select("repo_id", "repo_place", "contributor_name"),
        expected_ranks,
    )
