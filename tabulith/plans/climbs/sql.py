"""DuckDB SQL equivalents of the climb statistics queries."""

_MEASURES = "battery_voltage, temperature, humidity, wind_speed, wind_direction, solar_radiation"
_MEASURE_NAMES_CTE = (
    f"names AS (SELECT unnest(string_split('{_MEASURES}', ', ')) AS measure)"
)
_FINITE_VALUES_CTE = f"""numbers AS (
    SELECT measure, value FROM climbs UNPIVOT (value FOR measure IN ({_MEASURES})) WHERE isfinite(value))"""

MEASURE_SUMMARY = f"""
WITH {_MEASURE_NAMES_CTE}, {_FINITE_VALUES_CTE}
SELECT measure, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS minimum,
    quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
    max(value) AS maximum
FROM names LEFT JOIN numbers USING (measure) GROUP BY measure"""

MEASURE_HISTOGRAM = f"""
WITH {_FINITE_VALUES_CTE}, ranges AS (
    SELECT measure, min(value) - if(min(value) = max(value), 0.5, 0) AS low,
        max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM numbers GROUP BY measure)
SELECT measure, bin, low + (high - low) * bin / 10 AS lower_edge, low + (high - low) * (bin + 1) / 10 AS upper_edge,
    count(*) FILTER (least(floor((value - low) / (high - low) * 10), 9) = bin) AS n
FROM ranges JOIN numbers USING (measure), range(10) AS bins(bin) GROUP BY measure, bin, low, high"""

CORRELATION_RANKING = f"""
WITH {_MEASURE_NAMES_CTE}, complete AS (
    SELECT DISTINCT * FROM climbs WHERE COLUMNS(*) IS NOT NULL AND list_bool_and([isfinite(x) FOR x IN [{_MEASURES}]])
), numbers AS (
    SELECT climb_id, measure, value FROM complete UNPIVOT (value FOR measure IN ({_MEASURES}))
), matrix AS (
    SELECT one.measure AS target, two.measure AS feature, nullif(corr(one.value, two.value), 'NaN') AS r
    FROM numbers AS one JOIN numbers AS two USING (climb_id) GROUP BY ALL)
SELECT target, feature, r, row_number() OVER (PARTITION BY target ORDER BY r DESC NULLS LAST, feature) AS place
FROM (SELECT one.measure AS target, two.measure AS feature FROM names AS one, names AS two)
LEFT JOIN matrix USING (target, feature)"""
