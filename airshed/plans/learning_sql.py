"""DuckDB SQL equivalents of the plans in :mod:`airshed.plans.learning`.

Only the calibration has a closed-form solution. For the other models, ``<PLAN>_CASES`` returns the
expected rows, limited to the columns that do not depend on the fitted model.
"""

from __future__ import annotations

from airshed.plans import shared_sql as sql

CALIBRATE_SENSORS = f"""
WITH pairs AS (
    SELECT sensor_id, CAST(amount AS DOUBLE) AS x, CAST(median(amount) OVER area AS DOUBLE) AS y
    FROM (SELECT *, CAST({sql.DECIMAL_VALUE} AS DECIMAL(18, 11)) AS amount FROM {sql.VALID_PM25_READINGS})
    JOIN locations USING (location_id) WHERE state IS NOT NULL AND city IS NOT NULL
    WINDOW area AS (PARTITION BY state, city, day)
    QUALIFY count(DISTINCT sensor_id) OVER area >= 3
), lines AS (
    SELECT sensor_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept FROM pairs
    GROUP BY ALL HAVING count(*) >= 14 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1)
SELECT sensor_id, pair_count,
       CASE WHEN abs(COLUMNS('slope|intercept|rmse')) < 0.0001 THEN 0
            ELSE COLUMNS('slope|intercept|rmse') END
FROM (SELECT sensor_id, count(*) AS pair_count, slope, intercept,
             sqrt(avg(pow(x - y, 2))) AS rmse_before,
             sqrt(avg(pow(slope * x + intercept - y, 2))) AS rmse_after
      FROM pairs JOIN lines USING (sensor_id) GROUP BY sensor_id, slope, intercept)
"""

_EVALUATION_CASES = f"""
FROM {sql.DAILY_VALUES} today JOIN {sql.DAILY_VALUES} before USING (sensor_id)
WHERE today.day = before.day + 1 AND today.day >= DATE '2024-06-01'
"""

FORECAST_NEXT_DAY_CASES = f"""
SELECT sensor_id, today.day, before.value AS previous_value, today.value AS actual {_EVALUATION_CASES}
"""

PREDICT_EXCEEDANCE_CASES = f"""
SELECT sensor_id, today.day, before.value > 35.4 AS exceeded_before, today.value > 35.4 AS exceeded
{_EVALUATION_CASES}
"""

IMPUTE_MISSING_READINGS_CASES = f"""
SELECT sensor_id, day, value AS held_out
FROM (SELECT sensor_id, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS day
      FROM {sql.DAILY_VALUES} GROUP BY sensor_id)
LEFT JOIN {sql.DAILY_VALUES} USING (sensor_id, day)
WHERE value IS NULL OR right(CAST(sensor_id AS VARCHAR), 1) = right(CAST(day AS VARCHAR), 1)
"""

STATION_EFFECTS_CASES = f"""
SELECT location_id, state, count(*) AS reading_count, exp(avg(ln(value))) AS raw_level
FROM {sql.VALID_PM25_READINGS} JOIN locations USING (location_id)
WHERE value > 0 AND state IS NOT NULL GROUP BY ALL
"""

CLUSTER_CITY_PROFILES_CASES = f"""
SELECT state, city FROM {sql.VALID_PM25_READINGS} JOIN locations USING (location_id)
WHERE state IS NOT NULL AND city IS NOT NULL AND day BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
GROUP BY ALL HAVING count(DISTINCT month(day)) = 6 AND sum(value) > 0
"""

SCORE_SENSOR_FAULTS_CASES = f"""
SELECT sensor_id, count(DISTINCT {sql.READING_DATE}) FILTER (isfinite(value)) AS day_count
FROM (FROM measurements WHERE parameter_name = 'pm25')
FULL JOIN (SELECT sensor_id FROM sensors WHERE parameter_name = 'pm25') USING (sensor_id)
GROUP BY ALL
"""
