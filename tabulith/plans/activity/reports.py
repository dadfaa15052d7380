"""Repository activity reports, contributor rankings and merge rates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    hour,
    inline,
    lit,
    struct,
    when,
)

from tabulith.functions.numbers import rounded_percent
from tabulith.functions.text import is_null_or_empty
from tabulith.operators.ordering import add_group_row_numbers, top_k_per_group
from tabulith.plans.activity.events import clean_events
from tabulith.runtime import checkpoint_frame, create_small_frame, union_all

NUM_TOP_CONTRIBUTORS = 5
MIN_PULL_REQUESTS = 3
# Sketches of 2**13 buckets take at most 8 KiB and have a standard error of 1.2%.
SKETCH_BITS = 13


def _merged_count() -> Column:
    return count_if(col("pr_merge_status") == "merged")


def get_top_repository_events(exports: DataFrame, event_type: str) -> DataFrame:
    """Return cleaned events of `event_type` for the repository with the most of them, breaking ties by lowest id."""
    filtered = exports.filter(col("event_type") == event_type)
    repo_counts = clean_events(filtered, ("repo_id",)).groupBy("repo_id").count()
    top_repo = repo_counts.orderBy(desc("count"), "repo_id").first()
    # Filter on a literal id so the predicate is pushed down to the scan.
    return clean_events(
        filtered.filter(col("repo_id") == lit(top_repo.repo_id if top_repo else None))
    )


def build_repository_profile(
    events: DataFrame,
    period_spec: tuple[str, Column],
    rankings: Mapping[str, str],
    totals: Mapping[str, str],
) -> DataFrame:
    """Summarise one repository's events as rows of `section`, `item` and `n`, with the repository id and time span.

    `period_spec` holds a section name and the time expression to group by. `rankings` maps section names to the
    measure used to rank contributors ('events' or 'merged'). `totals` maps items in the 'total' section to 'events' or
    'contributors'. All sections share one grouping sets aggregation, and only the output rows reach the final task.
    """
    contributor = col("contributor_name")
    period = col("period")
    with_period = events.withColumn("period", period_spec[1].cast("string"))
    stats = with_period.groupingSets(
        [[contributor], [period]], contributor, period
    ).agg(
        count("*").alias("events"),
        _merged_count().alias("merged"),
        lit(1).cast("long").alias("contributors"),
        F.min("repo_id").alias("repo_id"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
    )

    def build_row(section: str, item: Column, measure: str) -> Column:
        return struct(
            lit(section).alias("section"), item.alias("item"), col(measure).alias("n")
        )

    row_structs = array(
        build_row(period_spec[0], period, "events"),
        *[
            build_row(section, contributor, measure)
            for section, measure in rankings.items()
        ],
        *[
            build_row("total", when(contributor.isNotNull(), item), measure)
            for item, measure in totals.items()
        ],
    )
    repo_aggs = {"repo_id": F.min, "first_time": F.min, "last_time": F.max}
    by_item = (
        stats.select(inline(row_structs), *repo_aggs)
        .filter("item IS NOT NULL AND n > 0")
        .groupBy("section", "item")
    )
    item_totals = by_item.agg(
        F.sum("n").alias("n"),
        *[agg(column).alias(column) for column, agg in repo_aggs.items()],
    )
    # Put each row outside the ranking sections in its own group so the top-k filter keeps it.
    keyed_totals = item_totals.withColumn(
        "own", when(~col("section").isin(*rankings), col("item"))
    )
    report = top_k_per_group(
        keyed_totals, ["section", "own"], [desc("n"), "item"], NUM_TOP_CONTRIBUTORS
    )
    repo_window = Window.partitionBy("repo_id")
    with_time_span = report.withColumns(
        {column: agg(column).over(repo_window) for column, agg in repo_aggs.items()}
    )
    return with_time_span.select("section", "item", "n", *repo_aggs)


def build_commit_report(exports: DataFrame) -> DataFrame:
    events = get_top_repository_events(exports, "commit")
    totals = {"commits": "events", "contributors": "contributors"}
    return build_repository_profile(
        events, ("year", F.year("event_time")), {"top": "events"}, totals
    )


def build_issue_report(exports: DataFrame, year: int) -> DataFrame:
    events = get_top_repository_events(exports, "issue")
    month = when(F.year("event_time") == year, F.month("event_time"))
    return build_repository_profile(
        events, ("month", month), {"top": "events"}, {"issues": "events"}
    )


def build_pull_request_report(exports: DataFrame) -> DataFrame:
    events = get_top_repository_events(exports, "pull_request")
    rankings = {"top": "events", "top_merged": "merged"}
    return build_repository_profile(
        events, ("hour", hour("event_time")), rankings, {"pull_requests": "events"}
    )


def build_leaderboards(exports: DataFrame, k: int = NUM_TOP_CONTRIBUTORS) -> DataFrame:
    """Return the top `k` contributors per repository and event type, with repository rank, totals and time span."""
    repo_keys = ["event_type", "repo_id"]
    events = clean_events(exports, ("repo_id", "event_time", "contributor_name"))
    contributor_stats = checkpoint_frame(
        events.groupBy(*repo_keys, "contributor_name").agg(
            count("*").alias("events"),
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
        )
    )
    repo_stats = contributor_stats.groupBy(*repo_keys).agg(
        F.sum("events").alias("total_events"),
        count("*").alias("contributors"),
        F.min("first").alias("first_time"),
        F.max("last").alias("last_time"),
    )
    repo_order = [desc("total_events"), "repo_id"]
    ranked_repos = add_group_row_numbers(
        repo_stats, "event_type", repo_order, "repo_place"
    )
    top_contributors = top_k_per_group(
        contributor_stats, repo_keys, [desc("events"), "contributor_name"], k
    )
    return top_contributors.select(
        *repo_keys, "place", "contributor_name", "events"
    ).join(ranked_repos, repo_keys)


def compute_merge_rates(
    pull_requests: DataFrame, min_pull_requests: int = MIN_PULL_REQUESTS
) -> DataFrame:
    """Compute per-repository merge rates for contributors with at least `min_pull_requests` pull requests."""
    counts = pull_requests.groupBy("repo_id", "contributor_name").agg(
        count("*").alias("total"), _merged_count().alias("merged")
    )
    return counts.filter(col("total") >= min_pull_requests).withColumns(
        {
            "unmerged": col("total") - col("merged"),
            "percent_merged": rounded_percent("merged", "total"),
        }
    )


def _select_cohort_members(rates: DataFrame, cohort_size: int) -> DataFrame:
    sort_orders = {
        "top": [desc("total"), "contributor_name"],
        "bottom": ["total", desc("contributor_name")],
    }
    return union_all(
        top_k_per_group(rates, ["repo_id"], order, cohort_size).select(
            lit(cohort).alias("cohort"), *rates.columns
        )
        for cohort, order in sort_orders.items()
    )


def build_cohorts(
    rates: DataFrame, cohort_size: int = NUM_TOP_CONTRIBUTORS
) -> DataFrame:
    """Return each repository's most and least active contributors, with the cohort mean of rounded merge rates."""
    cohort_mean = avg("percent_merged").over(Window.partitionBy("repo_id", "cohort"))
    return _select_cohort_members(rates, cohort_size).withColumn(
        "cohort_mean", cohort_mean
    )


def compare_cohorts(
    rates: DataFrame, cohort_size: int = NUM_TOP_CONTRIBUTORS
) -> DataFrame:
    """Return one row per repository with both cohort means and the overall merge rate of its regular contributors."""
    rates = checkpoint_frame(rates)
    overall = rates.groupBy("repo_id").agg(
        count("*").alias("contributors"),
        (F.sum("merged") / F.sum("total")).alias("overall_rate"),
    )
    mean_exprs = [
        avg(when(col("cohort") == cohort, col("percent_merged"))).alias(
            f"{cohort}_mean"
        )
        for cohort in ("top", "bottom")
    ]
    comparison = (
        _select_cohort_members(rates, cohort_size)
        .groupBy("repo_id")
        .agg(*mean_exprs)
        .join(overall, "repo_id")
    )
    return comparison.select(
        "repo_id", "contributors", "top_mean", "bottom_mean", "overall_rate"
    )


def estimate_contributors(exports: DataFrame) -> DataFrame:
    """Estimate distinct contributors per repository, per event type and overall from shared HyperLogLog sketches."""
    filtered = exports.filter(
        col("repo_id").isNotNull() & ~is_null_or_empty("contributor_name")
    )
    sketches = filtered.groupBy("repo_id", "event_type").agg(
        count("*").alias("rows"),
        hll_sketch_agg("contributor_name", SKETCH_BITS).alias("names"),
    )
    stack_args = "'repo', string(repo_id), 'event_type', event_type, 'all', 'all'"
    level_sketches = sketches.selectExpr(
        f"stack(3, {stack_args}) AS (level, item)", "rows", "names"
    )
    zero_total = create_small_frame(
        exports.sparkSession,
        [("all", "all", 0)],
        "level string, item string, rows bigint",
    )
    estimate = hll_sketch_estimate(hll_union_agg("names"))
    grouped = union_all([level_sketches, zero_total]).groupBy("level", "item")
    return grouped.agg(F.sum("rows").alias("row_count"), estimate.alias("contributors"))
