"""DuckDB SQL equivalents of the show queries."""

_FACTS_CTE = """facts AS (
    SELECT * FROM appearances JOIN actors USING (actor_id) JOIN segments USING (segment_id)
    JOIN episodes USING (episode_id) WHERE season_id IS NOT NULL)"""

_SCOPED_FACTS_CTES = f"""{_FACTS_CTE}, scoped AS (
    SELECT 'all' AS scope, * FROM facts
    UNION ALL SELECT capacity, * FROM facts WHERE capacity IN ('cast', 'host'))"""

_SEASON_START = (
    "CASE WHEN season_year BETWEEN 1 AND 9999 THEN make_date(season_year, 1, 1) END"
)

_STAGED_COLUMNS = {
    "actors": "actor_id actor_name gender",
    "appearances": "appearance_id actor_id role_name capacity is_voice_role segment_id",
    "episodes": "episode_id aired_at season_id episode_order_in_season season_year num_episode_in_season",
    "segments": "segment_id segment_name category episode_id segment_order_in_episode",
}

STAGING_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
        CASE WHEN typeof(min({column})) = 'VARCHAR' THEN coalesce(sum(length({column}::VARCHAR)), 0)::BIGINT END
            AS total_length
    FROM {table}"""
    for table, columns in _STAGED_COLUMNS.items()
    for column in columns.split()
)

APPEARANCE_FACTS = f"""
WITH {_FACTS_CTE} SELECT appearance_id, actor_id, segment_id, episode_id, season_id, gender, capacity FROM facts"""

ACTOR_PRODUCT = f"""
WITH {_FACTS_CTE} SELECT gender, capacity, {_SEASON_START} AS season_year, actor_name, episode_id FROM facts"""

SEGMENT_PRODUCT = rf"""
WITH {_FACTS_CTE}
SELECT DISTINCT segment_id, episode_id,
    CASE WHEN regexp_full_match(aired_at, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d)?') AND aired_at >= '0001'
        THEN try_cast(aired_at AS TIMESTAMP) END AS episode_aired_at,
    episode_order_in_season, segment_name, category AS segment_category, {_SEASON_START} AS season_year,
    num_episode_in_season AS season_num_episode_in_season,
    (SELECT count(*) FROM segments WHERE segments.episode_id = facts.episode_id) AS num_segments_in_episode
FROM facts"""

WAREHOUSE_ROW_COUNTS = f"""
WITH {_FACTS_CTE}
SELECT 'appearances_facts' AS table_name, count(*) AS row_count FROM facts
UNION ALL SELECT 'actors_dimension', count(*) FROM actors
UNION ALL SELECT 'segments_dimension', count(*) FROM segments
UNION ALL SELECT 'episodes_dimension', count(*) FROM episodes WHERE episode_id IN (SELECT episode_id FROM segments)
UNION ALL SELECT 'seasons_dimension', count(*) FROM (
    SELECT DISTINCT season_id, season_year, num_episode_in_season FROM episodes WHERE season_id IS NOT NULL)
UNION ALL SELECT 'actor_data_product', count(*) FROM facts
UNION ALL SELECT 'segment_data_product', count(DISTINCT segment_id) FROM facts"""

TOP_ACTORS = f"""
WITH {_SCOPED_FACTS_CTES}, totals AS (
    SELECT scope, actor_name, count(DISTINCT episode_id) AS episodes
    FROM scoped WHERE actor_name IS NOT NULL GROUP BY ALL)
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY episodes DESC, actor_name) AS place, actor_name, episodes
FROM totals QUALIFY place <= 5"""

GENDER_RATIO = f"""
WITH {_SCOPED_FACTS_CTES}
SELECT scope, season_year, count(*) FILTER (gender = 'female') AS female, count(*) FILTER (gender = 'male') AS male,
    female / greatest(male, 1) AS ratio
FROM scoped WHERE season_year IS NOT NULL GROUP BY scope, season_year"""

SEGMENTS_PER_EPISODE = f"""
SELECT *, row_number() OVER (ORDER BY episode_aired_at NULLS LAST, episode_id) AS place
FROM (SELECT DISTINCT episode_id, episode_aired_at, num_segments_in_episode AS num_segments FROM ({SEGMENT_PRODUCT}))"""

KEYWORD_MENTIONS = f"""
WITH {_FACTS_CTE}
SELECT season_year, count(DISTINCT segment_id) AS segments
FROM facts WHERE contains(segment_name, 'Grumbold') AND season_year IS NOT NULL GROUP BY ALL"""
