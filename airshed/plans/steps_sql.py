"""DuckDB statements of the results of :mod:`airshed.plans.steps`."""

from __future__ import annotations

from airshed.plans import bronze_sql, gold_sql
from airshed.plans import shared_sql as sql
from airshed.plans.bronze_sql import READING_KEY
from airshed.plans.gold_sql import REPORT_READINGS

_READING_COLUMNS = f"{READING_KEY}, location_id, value"
_FINITE_PM25 = "FROM measurements WHERE parameter_name = 'pm25' AND isfinite(value)"

# The records themselves are left out, since the two engines spell JSON differently.
UNNEST_RESULTS_CASES = f"""
SELECT response_id, position, result_count, CAST(r ->> '$.id' AS BIGINT) AS location_id
FROM {sql.records("location_pages")}
"""

FLATTEN_LOCATIONS = f"""
SELECT response_id, position, {bronze_sql.LOCATION_FIELDS} FROM {sql.records("location_pages")}
"""

FLATTEN_SENSORS = f"""
SELECT response_id, position, {bronze_sql.SENSOR_FIELDS} FROM {sql.records("sensor_responses")}
"""

FLATTEN_MEASUREMENTS = f"""
SELECT response_id, position, sensor_id, {bronze_sql.READING_FIELDS}
FROM {sql.records("measurement_pages")}
"""

CLEAN_SENSOR_LIST = f"""
SELECT record_id, {bronze_sql.cleaned_sensor_list("sensors")} AS sensors FROM location_records
"""

PARSE_SENSOR_LIST = (
    f"SELECT location_id, sensor_id AS id, name FROM {sql.listed_sensors()}"
)

EXPLODE_SENSORS = f"SELECT location_id, sensor_id FROM {sql.listed_sensors()}"

BUILD_REQUESTS = f"""
SELECT *, 'sensors/' || sensor_id || '/measurements/daily' AS endpoint,
       '2024-01-15T00:00:00+00:00' AS datetime_from, '2024-07-15T00:00:00+00:00' AS datetime_to,
       1000 AS page_limit, 1 AS page
FROM {sql.requested_sensors()}
"""

COORDINATE_KEY = f"SELECT record_id, {sql.coordinate_key()} FROM location_records"

DISTINCT_COORDINATES = f"""
SELECT DISTINCT latitude, longitude FROM ({COORDINATE_KEY}) WHERE latitude IS NOT NULL
"""

RESOLVE_CITY_STATE = f"""
SELECT response_id, {sql.CITY_FROM_ADDRESS} AS city, address.state FROM geocode_responses
"""

ENRICH_CITY_STATE = f"""
SELECT record_id, city, state
FROM ({COORDINATE_KEY}) LEFT JOIN {sql.GEOCODED_PLACES} USING (latitude, longitude)
"""

FILTER_PARAMETER = (
    f"SELECT {_READING_COLUMNS} FROM measurements WHERE parameter_name = 'pm25'"
)

UNION_BATCHES = f"""
{FILTER_PARAMETER} UNION ALL SELECT {_READING_COLUMNS} FROM {sql.LOGGED_READINGS} WHERE parameter_name = 'pm25'
"""

PREVIEW_BATCH = f"""
SELECT {_READING_COLUMNS}, count(*) OVER () AS batch_rows
FROM {sql.latest_logged_readings()} ORDER BY {READING_KEY} LIMIT 5
"""

PARSE_TIMESTAMP = f"""
SELECT {READING_KEY}, CAST(period_datetime_to AS TIMESTAMP) AS period_end FROM measurements
"""

MONTHS_BEFORE = """
SELECT sensor_id, CAST(latest_datetime_utc AS TIMESTAMP) - INTERVAL 6 MONTHS AS window_start
FROM sensors
"""

FILTER_RECENT_MONTHS = f"SELECT {_READING_COLUMNS} FROM measurements WHERE {sql.RECENT}"

JOIN_SENSORS = f"SELECT {_READING_COLUMNS} FROM measurements JOIN sensors USING (sensor_id, location_id)"

JOIN_LOCATIONS = f"""
SELECT {_READING_COLUMNS}, city, state FROM measurements JOIN locations USING (location_id)
"""

ROUND_DECIMAL = f"""
SELECT {READING_KEY}, {sql.published(sql.FINITE_VALUE)} AS rounded_value FROM measurements
"""

AQI_CATEGORY = (
    f"SELECT {READING_KEY}, {sql.aqi_category('value')} AS aqi_category {_FINITE_PM25}"
)

AQI_CATEGORY_ORDER = f"""
SELECT {READING_KEY}, {sql.aqi_category_order("value")} AS aqi_category_order {_FINITE_PM25}
"""

SORT_BY_KEYS = f"SELECT {_READING_COLUMNS} FROM measurements ORDER BY location_id, sensor_id, value"

AGG_MEAN = (
    f"SELECT city, {sql.published()} AS avg_pm25 FROM {REPORT_READINGS} GROUP BY ALL"
)

AGG_SAMPLE_COUNT = (
    f"SELECT city, count(*) AS sample_count FROM {REPORT_READINGS} GROUP BY ALL"
)

AGG_STDDEV = f"SELECT city, pm25_stddev FROM ({gold_sql.CITY_PM25_VARIABILITY_RANK})"

RANK_BY_MEAN = gold_sql.mean_ranking("location_id")

RANK_BY_ROUNDED_MEAN = f"""
SELECT * EXCLUDE (updated_at) FROM ({gold_sql.aqi_category_ranking("location_id")})
"""

RANK_BY_STDDEV = gold_sql.stddev_ranking("location_id")

SORT_REPORT = f"{RANK_BY_MEAN} ORDER BY pollution_rank, location_id"

STAMP_RUN_TIME = f"SELECT *, TIMESTAMP '2024-07-15' AS updated_at FROM ({AGG_MEAN})"
