"""DuckDB reference SQL for the final output of the streaming queries."""

from tabulith.plans.activity.sql import CLEAN_EVENTS
from tabulith.plans.enrichment.sql import PARSED_REPLIES, scalar

MONTHLY_ACTIVITY = f"""
SELECT event_type, repo_id, date_trunc('month', event_time)::DATE AS month_start, count(*) AS events,
    count(*) FILTER (pr_merge_status = 'merged') AS merged
FROM ({CLEAN_EVENTS}) GROUP BY ALL"""

CURRENT_STATIONS = """
SELECT replace(call_letters, '/', '_') AS station_key, doc_id, call_letters, ts, air_temperature.value AS temperature,
    pressure.value AS pressure
FROM weather_reports WHERE call_letters IS NOT NULL AND ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station_key ORDER BY ts DESC, doc_id DESC) = 1"""

FILMS_WITH_NEWEST_REVIEWS = f"""
WITH newest AS (
    SELECT echoed_key, reply_id, {scalar("body", "'$.review'")} AS new_review FROM ({PARSED_REPLIES})
    WHERE task = 'film_review' AND new_review IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY echoed_key ORDER BY replied_at DESC NULLS LAST, reply_id DESC) = 1)
SELECT film_rank, film_name, coalesce(review, new_review) AS review,
    CASE WHEN review IS NULL THEN reply_id END AS reply_id
FROM film_versions LEFT JOIN newest ON echoed_key = film_name WHERE status_flag"""
