"""DuckDB reference SQL for the data quality queries."""

_PROFILED_COLUMNS = {
    "repo_events": """row_no repo_id repo_name data_collection_date event_type event_datetime contributor_name
        pr_merge_status""",
    "climbs": """climb_id climb_date route battery_voltage temperature humidity wind_speed wind_direction
        solar_radiation succeeded""",
    "scored_comments": """comment_id comment_text toxic severe_toxic obscene threat insult identity_hate score
        rater_verdict""",
}

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
        lower(typeof(min(value))).replace('varchar', 'string').replace('integer', 'int') AS data_type,
        count(*) AS row_count, count(value) AS present, count(DISTINCT value) AS distinct_count
    FROM (SELECT CASE WHEN typeof({column}) <> 'DOUBLE' OR {column}::VARCHAR NOT LIKE '%nan' THEN {column} END AS value
        FROM {table})"""
    for table, columns in _PROFILED_COLUMNS.items()
    for column in columns.split()
)

_CATEGORY_COLUMNS = {
    "repo_events": "event_type repo_name pr_merge_status",
    "climbs": "route succeeded",
    "scored_comments": "toxic rater_verdict",
}

CATEGORY_FREQUENCIES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS n
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}"""
    for table, columns in _CATEGORY_COLUMNS.items()
    for column in columns.split()
)

CONSTRAINT_VIOLATIONS = """
SELECT 'actor_fk' AS rule, count(*) AS checked,
    count(actor_id) FILTER (actor_id NOT IN (SELECT actor_id FROM actors)) AS violations FROM appearances
UNION ALL SELECT 'segment_fk', count(*),
    count(segment_id) FILTER (segment_id NOT IN (SELECT segment_id FROM segments)) FROM appearances
UNION ALL SELECT 'role_unique', count(*), count(actor_id + segment_id + length(role_name)) FILTER (copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY actor_id, segment_id, role_name) AS copies FROM appearances)
UNION ALL SELECT 'capacity_required', count(*), count(*) - count(capacity) FROM appearances
UNION ALL SELECT 'episode_fk', count(*),
    count(episode_id) FILTER (episode_id NOT IN (SELECT episode_id FROM episodes)) FROM segments
UNION ALL SELECT 'name_length', count(*), count(*) FILTER (length(segment_name) > 100) FROM segments
UNION ALL SELECT 'climb_pk', count(*), count(*) FILTER (climb_id IS NULL OR copies > 1)
    FROM (SELECT *, count(*) OVER (PARTITION BY climb_id) AS copies FROM climbs)
UNION ALL SELECT 'solar_precision', count(*),
    count(*) FILTER (isnan(solar_radiation) OR abs(solar_radiation) >= 999.995) FROM climbs"""
