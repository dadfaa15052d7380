"""DuckDB reference SQL for the activity queries."""

CLEAN_EVENTS = r"""
SELECT * FROM (
    SELECT event_type, row_no, repo_id,
        try_cast(event_datetime[:19] AS TIMESTAMP) - to_minutes(coalesce(
            (try_cast(event_datetime[21:22] AS INT) * 60 + try_cast(event_datetime[24:25] AS INT))
            * CASE WHEN event_datetime[20] = '-' THEN -1 ELSE 1 END, 0)) AS event_time,
        contributor_name, CASE WHEN event_type = 'pull_request' THEN pr_merge_status END AS pr_merge_status
    FROM (SELECT DISTINCT * FROM repo_events)
    WHERE repo_id IS NOT NULL AND event_type <> '' AND repo_name <> '' AND data_collection_date <> ''
        AND contributor_name <> '' AND (event_type <> 'pull_request' OR pr_merge_status <> '')
        AND regexp_full_match(event_datetime, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d([+-]\d\d:[0-5]\d)?')
        AND event_datetime >= '0001' AND event_datetime[21:] <= '18:00')
WHERE event_time IS NOT NULL"""

DUPLICATE_AUDIT = """
SELECT event_type, sum(copies)::BIGINT AS row_count, sum(copies - numbers)::BIGINT AS exact_duplicates,
    (sum(numbers) - count(*))::BIGINT AS hidden_duplicates, count(*) AS distinct_events, max(copies) AS largest_group
FROM (SELECT * EXCLUDE (row_no), count(*) AS copies, count(DISTINCT row_no) AS numbers FROM repo_events GROUP BY ALL)
GROUP BY ALL"""

DEDUPLICATED_EXPORTS = (
    "SELECT min(row_no) AS row_no, * EXCLUDE (row_no) FROM repo_events GROUP BY ALL"
)


def _top_repository_ctes(event_type: str) -> str:
    return f"""typed AS (SELECT * FROM ({CLEAN_EVENTS}) WHERE event_type = '{event_type}'),
    busiest AS (SELECT * FROM typed
        WHERE repo_id = (SELECT repo_id FROM typed GROUP BY repo_id ORDER BY count(*) DESC, repo_id LIMIT 1))"""


def _build_report_query(event_type: str, sections_sql: str) -> str:
    return f"""
    WITH {_top_repository_ctes(event_type)}, sections(section, item, n) AS (
        (SELECT 'top', contributor_name, count(*) FROM busiest GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5)
        UNION ALL SELECT 'total', '{event_type}s', count(*) FROM busiest
        UNION ALL {sections_sql})
    SELECT * FROM sections,
        (SELECT repo_id, min(event_time) AS first_time, max(event_time) AS last_time FROM busiest GROUP BY repo_id)"""


COMMIT_REPORT = _build_report_query(
    "commit",
    """SELECT 'year', year(event_time)::VARCHAR, count(*) FROM busiest GROUP BY 2
    UNION ALL SELECT 'total', 'contributors', count(DISTINCT contributor_name) FROM busiest""",
)

ISSUE_REPORT = _build_report_query(
    "issue",
    "SELECT 'month', month(event_time)::VARCHAR, count(*) FROM busiest WHERE year(event_time) = 2007 GROUP BY 2",
)

PULL_REQUEST_REPORT = _build_report_query(
    "pull_request",
    """SELECT 'hour', hour(event_time)::VARCHAR, count(*) FROM busiest GROUP BY 2
    UNION ALL (SELECT 'top_merged', contributor_name, count(*) FROM busiest WHERE pr_merge_status = 'merged'
        GROUP BY 2 ORDER BY 3 DESC, 2 LIMIT 5)""",
)


def _merge_rates_cte(source_table: str) -> str:
    return f"""rates AS (
    SELECT *, round_even(100 * merged / total, 0)::INT AS percent_merged,
        row_number() OVER (PARTITION BY repo_id ORDER BY total DESC, contributor_name) AS place,
        count(*) OVER (PARTITION BY repo_id) AS regulars
    FROM (SELECT repo_id, contributor_name, count(*) AS total, count(*) FILTER (pr_merge_status = 'merged') AS merged
        FROM {source_table} GROUP BY ALL HAVING total >= 3))"""


MERGE_RATE_COHORTS = f"""
WITH {_top_repository_ctes("pull_request")}, {_merge_rates_cte("busiest")}
SELECT cohort, contributor_name, total, merged, total - merged AS unmerged, percent_merged,
    avg(percent_merged) OVER (PARTITION BY cohort) AS cohort_mean
FROM (SELECT 'top' AS cohort, * FROM rates WHERE place <= 5
    UNION ALL SELECT 'bottom', * FROM rates WHERE place > regulars - 5)"""

MERGE_RATE_GAPS = f"""
WITH {_top_repository_ctes("pull_request")}, {_merge_rates_cte("typed")}
SELECT repo_id, count(*) AS contributors, avg(percent_merged) FILTER (place <= 5) AS top_mean,
    avg(percent_merged) FILTER (place > regulars - 5) AS bottom_mean, sum(merged) / sum(total) AS overall_rate
FROM rates GROUP BY repo_id"""

LEADERBOARDS = f"""
WITH clean AS ({CLEAN_EVENTS}), repositories AS (
    SELECT event_type, repo_id, count(*) AS total_events, count(DISTINCT contributor_name) AS contributors,
        min(event_time) AS first_time, max(event_time) AS last_time,
        row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, repo_id) AS repo_place
    FROM clean GROUP BY event_type, repo_id
), leaders AS (
    SELECT event_type, repo_id,
        row_number() OVER (PARTITION BY event_type, repo_id ORDER BY count(*) DESC, contributor_name) AS place,
        contributor_name, count(*) AS events
    FROM clean GROUP BY event_type, repo_id, contributor_name)
SELECT * FROM leaders JOIN repositories USING (event_type, repo_id) WHERE place <= 5"""

REGULAR_CONTRIBUTORS = f"""
WITH counts AS (
    SELECT repo_id, contributor_name, count(*) AS pull_requests
    FROM ({CLEAN_EVENTS}) WHERE event_type = 'pull_request' GROUP BY ALL)
SELECT *, EXISTS (
    SELECT 1 FROM counts AS rare WHERE rare.repo_id = regular.repo_id AND rare.pull_requests < 3
        AND contains(regular.contributor_name, rare.contributor_name)) AS contains_rare
FROM counts AS regular WHERE pull_requests >= 3"""

REGULAR_CONTRIBUTOR_REQUESTS = f"""
SELECT * FROM ({CLEAN_EVENTS}) WHERE event_type = 'pull_request'
QUALIFY count(*) OVER (PARTITION BY repo_id, contributor_name) >= 3"""

EXACT_CONTRIBUTOR_COUNTS = """
WITH named AS (SELECT * FROM repo_events WHERE repo_id IS NOT NULL AND contributor_name <> '')
SELECT 'repo' AS level, repo_id::VARCHAR AS item, count(*) AS row_count,
    count(DISTINCT contributor_name) AS contributors
FROM named GROUP BY repo_id
UNION ALL SELECT 'event_type', event_type, count(*), count(DISTINCT contributor_name) FROM named GROUP BY event_type
UNION ALL SELECT 'all', 'all', count(*), count(DISTINCT contributor_name) FROM named"""
