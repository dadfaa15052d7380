"""Entry points for running the repository activity jobs on a dataset folder."""

from pyspark.sql import DataFrame, SparkSession

from tabulith.operators.cleaning import (
    deduplicate_ignoring_serial,
    audit_duplicates,
    exclude_rare,
    find_frequent_names,
)
from tabulith.plans.activity import reports
from tabulith.plans.activity.events import (
    EVENT_DETAIL_COLUMNS,
    clean_events,
    load_events,
)
from tabulith.runtime import new_scratch_path
from tabulith.sources.tables import read_table
from tabulith.sources.warehouse import Warehouse


def _read_exports(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "repo_events")


def _read_pull_requests(
    spark: SparkSession, folder: str, *detail_columns: str
) -> DataFrame:
    return clean_events(
        _read_exports(spark, folder).filter("event_type = 'pull_request'"),
        detail_columns,
    )


def activity_duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate rows per event type, including those that differ only in `row_no`."""
    audit = audit_duplicates(_read_exports(spark, folder), "row_no", by=["event_type"])
    return audit.withColumnRenamed("distinct_rows", "distinct_events")


def activity_first_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the exports on all columns except `row_no`, keeping the first occurrence."""
    return deduplicate_ignoring_serial(_read_exports(spark, folder), "row_no")


def commit_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the top repository by commits: time span, commits per year, top contributors and contributor count."""
    return reports.build_commit_report(_read_exports(spark, folder))


def issue_activity_report(
    spark: SparkSession, folder: str, year: int = 2007
) -> DataFrame:
    """Profile the top repository by issues: time span, issues per month in `year`, and top contributors."""
    return reports.build_issue_report(_read_exports(spark, folder), year)


def pull_request_activity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the top repository by pull requests: time span, hourly counts, and top contributors by PRs and merges."""
    return reports.build_pull_request_report(_read_exports(spark, folder))


def merge_rate_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the merge rates of the most and least active regular contributors in the repository with the most PRs."""
    pull_requests = reports.get_top_repository_events(
        _read_exports(spark, folder), "pull_request"
    )
    return reports.build_cohorts(reports.compute_merge_rates(pull_requests)).drop(
        "repo_id"
    )


def repo_merge_rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the merge rates of the most and least active regular contributors in every repository."""
    pull_requests = _read_pull_requests(
        spark, folder, "repo_id", "contributor_name", "pr_merge_status"
    )
    return reports.compare_cohorts(reports.compute_merge_rates(pull_requests))


def repo_leaderboards(spark: SparkSession, folder: str) -> DataFrame:
    """Rank every repository by commits, issues and pull requests, with its top five contributors."""
    return reports.build_leaderboards(_read_exports(spark, folder))


def rare_contributor_purge(spark: SparkSession, folder: str) -> DataFrame:
    """Return contributors meeting the PR threshold, flagging any that a substring filter on rare names would drop."""
    pull_requests = _read_pull_requests(spark, folder, "repo_id", "contributor_name")
    contributors = find_frequent_names(
        pull_requests, "contributor_name", ["repo_id"], reports.MIN_PULL_REQUESTS
    )
    return contributors.withColumnRenamed("row_count", "pull_requests")


def regular_contributor_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return pull requests from contributors with at least `MIN_PULL_REQUESTS` in the same repository."""
    pull_requests = _read_pull_requests(spark, folder, *EVENT_DETAIL_COLUMNS)
    return exclude_rare(
        pull_requests, "contributor_name", ["repo_id"], reports.MIN_PULL_REQUESTS
    )


def approx_contributor_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct contributors per repository, per event type and overall, using bounded memory per group."""
    return reports.estimate_contributors(_read_exports(spark, folder))
