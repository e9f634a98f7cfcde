"""DuckDB SQL equivalents of the plans in :mod:`airshed.plans.bronze`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql

READING_KEY = "sensor_id, period_datetime_from"

READING_FIELDS = f"""
    CAST(r ->> '$.value' AS DOUBLE) AS value,
    CAST(r ->> '$.parameter.id' AS BIGINT) AS parameter_id,
    r ->> '$.parameter.name' AS parameter_name, r ->> '$.parameter.units' AS units,
    r ->> '$.period.datetimeFrom.utc' AS period_datetime_from,
    r ->> '$.period.datetimeTo.utc' AS period_datetime_to,
    {", ".join(f"CAST(r ->> '$.summary.{s}' AS DOUBLE) AS summary_{s}" for s in sql.DAILY_STATISTICS)}
"""

SENSOR_FIELDS = """
    CAST(r ->> '$.id' AS BIGINT) AS sensor_id, r ->> '$.name' AS name,
    CAST(r ->> '$.parameter.id' AS BIGINT) AS parameter_id,
    r ->> '$.parameter.name' AS parameter_name, r ->> '$.parameter.units' AS units,
    r ->> '$.parameter.displayName' AS parameter_display_name,
    r ->> '$.datetimeFirst.utc' AS first_updated_utc,
    r ->> '$.datetimeLast.utc' AS last_updated_utc,
    CAST(r ->> '$.coverage.expectedCount' AS INTEGER) AS coverage_expected_count,
    CAST(r ->> '$.coverage.observedCount' AS INTEGER) AS coverage_observed_count,
    CAST(r ->> '$.coverage.percentComplete' AS DOUBLE) AS coverage_percent_complete,
    CAST(r ->> '$.coverage.percentCoverage' AS DOUBLE) AS coverage_percent_coverage,
    r ->> '$.coverage.datetimeFrom.utc' AS coverage_from_utc,
    r ->> '$.coverage.datetimeTo.utc' AS coverage_to_utc,
    r ->> '$.latest.datetime.utc' AS latest_datetime_utc,
    CAST(r ->> '$.latest.value' AS DOUBLE) AS latest_value,
    CAST(r ->> '$.latest.coordinates.latitude' AS DOUBLE) AS latest_lat,
    CAST(r ->> '$.latest.coordinates.longitude' AS DOUBLE) AS latest_lon,
    CAST(r ->> '$.summary.min' AS DOUBLE) AS summary_min,
    CAST(r ->> '$.summary.max' AS DOUBLE) AS summary_max,
    CAST(r ->> '$.summary.avg' AS DOUBLE) AS summary_avg,
    CAST(r ->> '$.summary.sd' AS DOUBLE) AS summary_sd
"""


def cleaned_sensor_list(sensors_json: str) -> str:
    """Return SQL that normalises a raw sensor list to a JSON string with only IDs and names."""
    return f"""CAST(to_json(list_transform({sql.parse_list_entries(sensors_json)},
        lambda e: json_object('id', e -> '$.id', 'name', e -> '$.name'))) AS VARCHAR)"""


LOCATION_FIELDS = f"""
    CAST(r ->> '$.id' AS BIGINT) AS location_id, r ->> '$.name' AS name,
    r ->> '$.locality' AS locality, r ->> '$.country.code' AS country_code,
    r ->> '$.country.name' AS country_name,
    CAST(r ->> '$.coordinates.latitude' AS DOUBLE) AS latitude,
    CAST(r ->> '$.coordinates.longitude' AS DOUBLE) AS longitude,
    {cleaned_sensor_list("json_extract(r, '$.sensors')")} AS sensors,
    r ->> '$.timezone' AS timezone, r ->> '$.isMobile' AS is_mobile,
    r ->> '$.datetimeFirst.utc' AS first_updated_utc, r ->> '$.datetimeLast.utc' AS last_updated_utc
"""


def _latest_successful_responses(responses: str, request_key: str) -> str:
    return f"""(
        SELECT * FROM {responses} WHERE {sql.IS_VALID_RESPONSE}
        QUALIFY row_number() OVER (PARTITION BY {request_key} ORDER BY response_id DESC) = 1)"""


def _reachable_pages(responses: str, partition_key: str) -> str:
    return f"""(
        SELECT * FROM {_latest_successful_responses(responses, f"{partition_key}, page")}
        WHERE page >= 1
          AND CASE WHEN json_valid(body) THEN json_array_length(body, '$.results') > 0 END
        QUALIFY row_number() OVER (PARTITION BY {partition_key} ORDER BY page) = page)"""


def _geocoded(stations: str) -> str:
    return f"""(
        SELECT location_id, name, locality, city, state, country_code, country_name, sensors,
               timezone, is_mobile, first_updated_utc, last_updated_utc
        FROM (SELECT * EXCLUDE (latitude, longitude), {sql.coordinate_key("s.")} FROM {stations} s)
        LEFT JOIN {sql.GEOCODED_PLACES} USING (latitude, longitude))"""


LOCATION_BATCH = _geocoded(f"""(
    SELECT {LOCATION_FIELDS}
    FROM {sql.records(_reachable_pages("(FROM location_pages WHERE country_id = 155)", "crawl_id"))}
    WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY response_id DESC, position DESC) = 1)""")


def sensor_batch(locations: str = "locations") -> str:
    """Return SQL for the deduplicated batch of sensors to ingest for the given stations."""
    latest_responses = f"""(
        SELECT response_id, location_id, status, body
        FROM {_latest_successful_responses("sensor_responses", "sensor_id")}
        JOIN {sql.requested_sensors(locations)} USING (sensor_id))"""
    return f"""(
        SELECT {SENSOR_FIELDS}, location_id FROM {sql.records(latest_responses)} WHERE sensor_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY sensor_id ORDER BY response_id DESC, position DESC) = 1)"""


def measurement_batch(locations: str = "locations") -> str:
    """Return SQL for the deduplicated batch of PM2.5 readings to ingest for the given stations."""
    return f"""(
        SELECT {READING_KEY}, value, parameter_name, parameter_id, units, period_datetime_to,
               COLUMNS('^summary_'), location_id
        FROM (SELECT sensor_id, page, position, {READING_FIELDS}
              FROM {sql.records(_reachable_pages("measurement_pages", "sensor_id"))})
        JOIN {sql.requested_sensors(locations)} USING (sensor_id)
        WHERE parameter_name = 'pm25' AND period_datetime_from IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {READING_KEY} ORDER BY page DESC, position DESC) = 1)"""


INGEST_LOCATIONS = f"SELECT * FROM {LOCATION_BATCH}"

INGEST_SENSORS = f"SELECT * FROM {sensor_batch()}"

INGEST_MEASUREMENTS = f"SELECT * FROM {measurement_batch()}"

INGEST_MEASUREMENTS_DRY_RUN = f"""
SELECT {READING_KEY}, value, location_id, count(*) OVER () AS batch_rows
FROM {measurement_batch()} ORDER BY {READING_KEY} LIMIT 5
"""

_BACKFILLED = f"""(
    FROM {measurement_batch()}
    WHERE CAST(period_datetime_from AS DATE) BETWEEN '2024-03-01' AND '2024-07-07')"""

BACKFILL_MEASUREMENTS = (
    f"SELECT * FROM {sql.upsert('measurements', _BACKFILLED, READING_KEY)}"
)

_LOGGED_STATIONS = f"""(
    SELECT location_id, name, locality, country.code AS country_code, country.name AS country_name,
           coordinates.latitude, coordinates.longitude, {cleaned_sensor_list("sensors")} AS sensors,
           timezone, CAST(is_mobile AS VARCHAR) AS is_mobile,
           datetime_first.utc AS first_updated_utc, datetime_last.utc AS last_updated_utc
    FROM location_records WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location_id ORDER BY fetched_at DESC, record_id DESC) = 1)"""

UPSERT_LOCATIONS = f"""
SELECT * FROM {sql.upsert("locations", _geocoded(_LOGGED_STATIONS), "location_id")}
"""

UPSERT_SENSORS = f"SELECT * FROM {sql.upsert('sensors', sensor_batch(), 'sensor_id')}"

UPSERT_MEASUREMENTS = f"""
SELECT * FROM {sql.upsert("measurements", sql.latest_logged_readings(), READING_KEY)}
"""

INSERT_MEASUREMENTS = f"""
SELECT * FROM measurements
UNION ALL BY NAME SELECT * FROM {sql.latest_logged_readings()} ANTI JOIN measurements USING ({READING_KEY})
"""

EXPIRE_OLD_MEASUREMENTS = f"""
SELECT CASE WHEN NOT {sql.RECENT} THEN 'archive' ELSE 'live' END AS store,
       {sql.READING_MONTH} AS month_start, count(*) AS row_count, count(DISTINCT sensor_id) AS sensor_count,
       min(period_datetime_from) AS first_period, max(period_datetime_from) AS last_period
FROM measurements GROUP BY ALL
"""

READ_LANDED_PAGES = f"""
SELECT response_id, position AS record_position, sensor_id, {READING_FIELDS}
FROM {sql.records("(SELECT DISTINCT * FROM measurement_pages)")}
"""

PLAN_MEASUREMENT_REQUESTS = f"""
WITH stored AS (
    SELECT sensor_id, max(CAST(period_datetime_to AS TIMESTAMP)) AS latest FROM measurements
    WHERE CAST(period_datetime_to AS TIMESTAMP) <= TIMESTAMP '2024-07-15' GROUP BY ALL)
SELECT sensor_id, r.location_id, 'sensors/' || sensor_id || '/measurements/daily' AS endpoint,
       strftime(greatest(latest, {sql.CUTOFF}), '%Y-%m-%dT%H:%M:%S+00:00') AS datetime_from,
       '2024-07-15T00:00:00+00:00' AS datetime_to, 1000 AS page_limit, 1 AS page
FROM {sql.requested_sensors()} r LEFT JOIN sensors USING (sensor_id) LEFT JOIN stored USING (sensor_id)
WHERE coalesce(parameter_name, 'pm25') = 'pm25'
"""

GEOCODE_LOOKUP_REFRESH = f"""
WITH seen AS (
    SELECT {sql.coordinate_key()}, count(DISTINCT location_id) AS station_count
    FROM location_records
    WHERE abs(coordinates.latitude) <= 90 AND abs(coordinates.longitude) <= 180
    GROUP BY ALL
), asked AS (
    SELECT latitude, longitude, count(*) FILTER (status = 200) AS successes
    FROM geocode_responses GROUP BY ALL)
SELECT CAST(latitude AS DECIMAL(8, 5)) AS latitude, CAST(longitude AS DECIMAL(8, 5)) AS longitude,
       station_count,
       CASE WHEN successes > 0 THEN 'answered' WHEN successes = 0 THEN 'failed'
            ELSE 'never_asked' END AS outcome,
       city, state
FROM seen LEFT JOIN asked USING (latitude, longitude)
LEFT JOIN {sql.GEOCODED_PLACES} USING (latitude, longitude)
"""
