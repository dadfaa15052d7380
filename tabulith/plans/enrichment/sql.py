"""DuckDB SQL equivalents of the enrichment queries."""


def strict_json_object(text: str) -> str:
    """Build SQL returning `text` only if it is one JSON object. DuckDB alone allows trailing commas, NaN and inf."""
    outside_strings = rf"""regexp_replace({text}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"""CASE WHEN json_valid({text}) AND regexp_matches({text}, '^\s*\{{')
        AND NOT regexp_matches({outside_strings}, '(?i),\s*[\]}}]|nan|inf') THEN {text} END"""


def scalar(body: str, path: str) -> str:
    return f"""CASE WHEN json_type({body}, {path}) NOT IN ('OBJECT', 'ARRAY')
        THEN json_extract_string({body}, {path}) END"""


PARSED_REPLIES = f"""
SELECT *, {scalar("body", "key_path")} AS echoed_key, {scalar("asked", "key_path")} AS asked_key FROM (
    SELECT *, {strict_json_object("cleaned")} AS body, {strict_json_object("asked_text")} AS asked FROM (
        SELECT DISTINCT *, prompt[instr(prompt, '{{'):] AS asked_text,
            trim(reply.replace('```json', '').replace('```', '').replace(chr(10), ''), ' ' || chr(9) || chr(13))
                AS cleaned,
            CASE WHEN task IN ('film_nationality', 'film_review') THEN '$.name'
                WHEN task IN ('life_expectancy', 'population') THEN '$.country_code'
                WHEN task = 'city_livability' THEN '$.city_id'
                WHEN task = 'language_countries' THEN '$.language' END AS key_path
        FROM model_replies))"""


def unambiguous_replies(task: str) -> str:
    """Build a subquery that selects a task's replies with a unique echoed key."""
    return f"""(SELECT echoed_key, min(body) AS body FROM ({PARSED_REPLIES})
        WHERE task = '{task}' AND echoed_key IS NOT NULL GROUP BY echoed_key HAVING count(*) = 1)"""


ECHO_AUDIT = f"""
SELECT reply_id, task, cleaned, asked_key, echoed_key,
    CASE WHEN reply IS NULL THEN 'missing' WHEN body IS NULL THEN 'invalid' WHEN echoed_key IS NULL THEN 'no_key'
        WHEN echoed_key = asked_key THEN 'ok' ELSE 'wrong_key' END AS status
FROM ({PARSED_REPLIES})"""

_STAGED_FILMS_CTE = f"""staged AS (
    SELECT film_versions.*,
        CASE WHEN origin.body IS NULL THEN d_nationality ELSE {scalar("origin.body", "'$.nationality'")} END
            AS new_nationality,
        CASE WHEN opinion.body IS NULL THEN review ELSE {scalar("opinion.body", "'$.review'")} END AS new_review
    FROM film_versions
    LEFT JOIN {unambiguous_replies("film_nationality")} AS origin ON origin.echoed_key = film_name
    LEFT JOIN {unambiguous_replies("film_review")} AS opinion ON opinion.echoed_key = film_name)"""

FILMS_PER_NATIONALITY = f"""
WITH {_STAGED_FILMS_CTE}
SELECT director, new_nationality AS d_nationality, count(*) AS films
FROM staged WHERE status_flag AND new_nationality IS NOT NULL GROUP BY ALL"""

REVIEWED_FILMS = f"""
WITH {_STAGED_FILMS_CTE}
SELECT film_rank, film_name, new_review AS review,
    CASE WHEN new_review IS NULL THEN data_source ELSE 'kaggle_ai' END AS data_source
FROM staged WHERE status_flag"""

MERGED_FILM_HISTORY = f"""
WITH {_STAGED_FILMS_CTE}, marked AS (
    SELECT *, status_flag AND (d_nationality IS NULL AND new_nationality IS NOT NULL
        OR review IS NULL AND new_review IS NOT NULL) AS changed
    FROM staged)
SELECT film_rank, film_name, director, d_nationality, review, data_source, load_time, effective_time,
    CASE WHEN changed THEN TIMESTAMP '2024-04-30 23:59:59' ELSE discontinue_time END AS discontinue_time,
    status_flag AND NOT changed AS status_flag
FROM marked
UNION ALL
SELECT film_rank, film_name, director, new_nationality, new_review, 'kaggle_ai', load_time, TIMESTAMP '2024-05-01',
    NULL, true
FROM marked WHERE changed"""

OFFLINE_FILM_REPLIES = """
SELECT DISTINCT film_rank,
    'Review this film: ' || json_object('rank', film_rank, 'name', film_name, 'director', director)::VARCHAR AS prompt,
    CASE WHEN contains(prompt, '"name":null') THEN 'error' ELSE 'ok' END AS status,
    CASE WHEN status = 'ok' THEN sha256(prompt) END AS reply
FROM film_versions WHERE status_flag"""

OFFLINE_FILM_NATIONALITIES = """
SELECT film_rank, film_name, director,
    CASE WHEN film_name IS NULL THEN 'error' WHEN director IS NULL THEN 'invalid' ELSE 'ok' END AS status,
    if(status = 'ok', sha256(director), old) AS d_nationality,
    if(d_nationality IS NULL, data_source, 'kaggle_ai') AS data_source
FROM (SELECT * RENAME (d_nationality AS old) FROM film_versions WHERE status_flag)"""

OFFLINE_FILM_REVIEWS = """
SELECT film_rank, film_name, if(film_name IS NULL, old, 'Ranked ' || film_rank || '.') AS review,
    if(review IS NULL, data_source, 'kaggle_ai') AS data_source
FROM (SELECT * RENAME (review AS old) FROM film_versions WHERE status_flag)"""
