"""DuckDB reference queries for the final output of :mod:`airshed.plans.streams`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql
from airshed.plans.audits_sql import ALL_RESPONSES
from airshed.plans.bronze_sql import READING_FIELDS, READING_KEY, UPSERT_MEASUREMENTS

STREAM_INGEST_PAGES = f"""
SELECT {READING_KEY}, period_datetime_to, value, p.units, location_id, response_id
FROM (SELECT sensor_id, response_id, position, {READING_FIELDS}
      FROM {sql.records("measurement_pages")}) p
LEFT JOIN sensors USING (sensor_id)
WHERE p.parameter_name = 'pm25' AND period_datetime_from IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {READING_KEY} ORDER BY response_id DESC, position DESC) = 1
"""

STREAM_UPSERT_MEASUREMENTS = UPSERT_MEASUREMENTS

STREAM_DEDUPE_READINGS = f"""
SELECT DISTINCT {READING_KEY}, location_id, parameter_name, {sql.FINITE_VALUE} AS value
FROM {sql.LOGGED_READINGS} WHERE period_datetime_from IS NOT NULL
"""

STREAM_CITY_DAILY_AQI = f"""
SELECT *, {sql.aqi_category("avg_pm25")} AS aqi_category
FROM (SELECT city, {sql.READING_DATE} AS day, count(*) AS sample_count, {sql.published()} AS avg_pm25
      FROM {sql.enriched_readings("isfinite(value)", sql.latest_logged_readings())} GROUP BY ALL)
"""

STREAM_CURRENT_CONDITIONS = f"""
SELECT sensor_id, location_id, city, state, period_datetime_from, {sql.FINITE_VALUE} AS value,
       CASE WHEN isfinite(value) THEN {sql.aqi_category("value")} END AS aqi_category
FROM {sql.LOGGED_READINGS} LEFT JOIN locations USING (location_id)
WHERE parameter_name = 'pm25' AND period_datetime_from IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY period_datetime_from DESC, fetched_at DESC, record_id DESC) = 1
"""

STREAM_BAND_ALERTS = f"""
SELECT {READING_KEY}, location_id, if(value > 35.4, 'raised', 'cleared') AS alert, value,
       lag(value) OVER (PARTITION BY sensor_id ORDER BY period_datetime_from) AS previous_value
FROM {sql.latest_logged_readings()} WHERE value BETWEEN 0 AND 1000
QUALIFY (value > 35.4) <> (coalesce(previous_value, 0) > 35.4)
"""

STREAM_SENSOR_SESSIONS = f"""
WITH marked AS (
    SELECT *, moment > lag(moment) OVER (PARTITION BY sensor_id ORDER BY moment)
                       + INTERVAL 36 HOURS AS opens
    FROM (SELECT DISTINCT record_id, sensor_id, {sql.FETCHED_AT} AS moment FROM reading_records))
SELECT sensor_id, min(moment) AS session_start, max(moment) AS session_end, count(*) AS record_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY moment) AS spell
      FROM marked)
GROUP BY sensor_id, spell
"""

STREAM_REQUEST_HEALTH = f"""
SELECT source, window_start, count(*) AS response_count, count(*) FILTER (status = 200) AS ok_count,
       count(*) FILTER (status = 429) AS limited_count,
       response_count - ok_count - limited_count AS failed_count
FROM (SELECT source, status,
             time_bucket(INTERVAL 5 MINUTES, {sql.FETCHED_AT}) - to_minutes(unnest([0, 5]))
                 AS window_start
      FROM {ALL_RESPONSES})
GROUP BY source, window_start
"""
