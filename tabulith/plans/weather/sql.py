"""DuckDB SQL equivalents of the weather queries. DuckDB array indexes are 1-based."""


def _build_search_query(**searches: tuple[str, str]) -> str:
    matches_sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS search, doc_id, nullif(({sort_expr})::DOUBLE, 'NaN') AS sort_value
        FROM weather_reports WHERE {predicate}"""
        for name, (predicate, sort_expr) in searches.items()
    )
    return f"""
    SELECT search, row_number() OVER (PARTITION BY search ORDER BY sort_value NULLS FIRST, doc_id) AS place, doc_id,
        sort_value, count(*) OVER (PARTITION BY search) AS matches
    FROM ({matches_sql}) QUALIFY place <= 3"""


FLATTENED_REPORTS = """
SELECT doc_id, ts, call_letters, geo.coordinates[1] AS longitude, geo.coordinates[2] AS latitude,
    pressure.value AS pressure, wind.speed.rate AS wind_rate,
    past_weather[1].atmospheric_condition.value AS past_condition, len(sections) AS section_count
FROM weather_reports"""

RANGE_SEARCHES = _build_search_query(
    pressure=("pressure.value > 1008 AND pressure.value < 1050", "pressure.value"),
    wind=(
        "wind.speed.rate > 12 AND NOT isnan(wind.speed.rate) AND dew_point.quality = '9'",
        "wind.speed.rate",
    ),
    ceiling=(
        "sky_condition.ceiling_height.value < 50000",
        "sky_condition.ceiling_height.value",
    ),
)

EITHER_SEARCHES = _build_search_query(
    station=("call_letters IN ('VC81', 'TFBY')", "NULL"),
    frost=(
        "precipitation.discrepancy = '2' OR air_temperature.value > -5 AND air_temperature.value < 0",
        "air_temperature.value",
    ),
    period=(
        "past_weather[1].period.value BETWEEN 3 AND 5 OR geo.coordinates[2] > 50 AND geo.coordinates[2] < 62",
        "past_weather[1].period.value",
    ),
)

ARRAY_SEARCHES = _build_search_query(
    past=("past_weather[1].atmospheric_condition.value = '0'", "NULL"),
    present=(
        "present_weather[1].condition = '05' AND wave_measurement.waves.period > 3",
        "NULL",
    ),
    section=(
        "sections[4] = 'MD1' AND nullif(air_temperature.value, 'NaN') > 200 AND sky_condition.cavok = 'N'",
        "air_temperature.value",
    ),
)

REGION_EXTRACT = """
SELECT doc_id, ts, geo.coordinates[1] AS longitude, geo.coordinates[2] AS latitude,
    air_temperature.value AS temperature,
    visibility.distance.value AS distance, row_number() OVER (ORDER BY longitude, doc_id) <= 3 AS westmost
FROM weather_reports WHERE longitude > -141.0 AND longitude < -52.6 AND latitude > 41.6 AND latitude < 83.2"""

_CORRECTIONS = """corrections AS (
    SELECT *, doc_id = (SELECT min(doc_id) FROM weather_reports WHERE call_letters = 'TFBY') AS corrected,
        CASE WHEN doc_id = (SELECT min(doc_id) FROM weather_reports WHERE call_letters = 'SHIP') THEN 5
            WHEN geo.coordinates[1] > -20 AND geo.coordinates[1] < -10 THEN 6
            WHEN pressure.value > 900 AND pressure.value < 970 THEN 7 END AS deleted_at
    FROM weather_reports)"""

CORRECTED_REPORTS = f"""
WITH {_CORRECTIONS}
SELECT doc_id, if(corrected, 'UYOK', call_letters) AS call_letters, if(corrected, '3', data_source) AS data_source,
    if(corrected, list_append(sections, 'DP1'), sections) AS sections,
    CASE WHEN quality_control_process = 'V020' THEN '"in-progress"' WHEN call_letters = 'VC81' THEN 'true' END AS review
FROM corrections WHERE deleted_at IS NULL
UNION ALL SELECT *, NULL, NULL FROM (VALUES ('new1', 'DRRP', '4'), ('new2', 'LAQU', '4'), ('new3', 'LAQU', '4'),
    ('new4', 'LAQU', '4'), ('new5', 'CG26', '5'), ('new6', 'PLAT', '5'), ('new7', 'VCNP', '5'))"""

CHANGE_REPORT = f"""
WITH {_CORRECTIONS}
SELECT 1 AS step, 'add_stations' AS change, 7 AS documents
UNION ALL SELECT 2, 'correct_one_report', count(*) FROM corrections WHERE corrected
UNION ALL SELECT 3, 'flag_station', count(*) FROM corrections WHERE call_letters = 'VC81'
UNION ALL SELECT 4, 'flag_process', count(*) FROM corrections WHERE quality_control_process = 'V020'
UNION ALL SELECT 5, 'delete_one_report', count(*) FROM corrections WHERE deleted_at = 5
UNION ALL SELECT 6, 'delete_longitudes', count(*) FROM corrections WHERE deleted_at = 6
UNION ALL SELECT 7, 'delete_low_pressure', count(*) FROM corrections WHERE deleted_at = 7"""

STATION_RANGE = """
SELECT doc_id, ts, air_temperature.value AS temperature, pressure.value AS pressure, wind.speed.rate AS wind_rate
FROM weather_reports WHERE call_letters = 'VC81' AND ts >= '2021-03-24' AND ts < '2023-03-24'"""
