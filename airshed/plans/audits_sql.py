"""DuckDB SQL equivalents of the plans in :mod:`airshed.plans.audits`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql
from airshed.plans.bronze_sql import LOCATION_BATCH

ALL_RESPONSES = """(
    SELECT DISTINCT 'locations' AS source, crawl_id AS target_id, * EXCLUDE (crawl_id, country_id)
    FROM location_pages
    UNION ALL BY NAME
    SELECT DISTINCT 'sensors' AS source, sensor_id AS target_id, 1 AS page, * EXCLUDE (sensor_id)
    FROM sensor_responses
    UNION ALL BY NAME
    SELECT DISTINCT 'measurements' AS source, sensor_id AS target_id, * EXCLUDE (sensor_id)
    FROM measurement_pages)"""

REQUEST_OUTCOMES = f"""
WITH marked AS (
    SELECT *, {sql.IS_VALID_RESPONSE} AS good,
           count(*) FILTER (status IS DISTINCT FROM 429) OVER (
               request ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0 AS used
    FROM {ALL_RESPONSES}
    WINDOW request AS (PARTITION BY source, target_id, page ORDER BY response_id)
), requests AS (
    SELECT source, target_id, page, count(*) FILTER (used) AS attempts,
           CAST(coalesce(sum(
               CASE WHEN regexp_full_match(retry_after, '[0-9]{{1,9}}')
                    THEN CAST(retry_after AS BIGINT) ELSE 10 END
           ) FILTER (used AND status = 429), 0) AS BIGINT) AS waited_seconds,
           last(status ORDER BY response_id) FILTER (used) AS final_status,
           bool_or(good AND used) AS ok, bool_or(good AND NOT used) AS ok_later
    FROM marked GROUP BY ALL)
SELECT * EXCLUDE (ok, ok_later),
       CASE WHEN ok THEN 'ok' WHEN final_status = 200 THEN 'bad_body'
            WHEN final_status = 429 THEN 'rate_limited' ELSE 'failed' END AS outcome,
       ok_later AND NOT ok AS recovered
FROM requests
"""

PAGING_AUDIT = f"""
WITH answers AS (
    SELECT sensor_id, page,
           coalesce(json_array_length(arg_max(body, response_id), '$.results'), 0) AS size
    FROM measurement_pages WHERE page >= 1 AND {sql.IS_VALID_RESPONSE} GROUP BY ALL
), stops AS (
    SELECT sensor_id, min(page) AS stop_page
    FROM (SELECT sensor_id, 1 AS page FROM measurement_pages
          UNION SELECT sensor_id, page + 1 FROM answers
          EXCEPT SELECT sensor_id, page FROM answers WHERE size > 0)
    GROUP BY ALL)
SELECT sensor_id, stop_page, count(*) FILTER (page = stop_page) > 0 AS complete,
       CAST(coalesce(sum(size) FILTER (page < stop_page), 0) AS BIGINT) AS records_read,
       CAST(coalesce(sum(size) FILTER (page > stop_page), 0) AS BIGINT) AS stray_records
FROM stops LEFT JOIN answers USING (sensor_id) GROUP BY sensor_id, stop_page
"""

GEOCODE_STATS = f"""
SELECT run_date, count(*) AS total_rows, count(*) - count(latitude) AS unkeyed_rows,
       count(DISTINCT (latitude, longitude)) FILTER (latitude IS NOT NULL) AS lookups,
       count(latitude) - lookups AS cache_hits
FROM (SELECT DISTINCT record_id, CAST({sql.FETCHED_AT} AS DATE) AS run_date, {sql.coordinate_key()}
      FROM location_records)
GROUP BY run_date
"""

VALIDATE_READINGS = f"""
WITH checked AS (
    SELECT r.*, s.sensor_id IS NOT NULL AS known, s.location_id AS stored_location,
           epoch(CAST(period_datetime_to AS TIMESTAMP))
               - epoch(CAST(period_datetime_from AS TIMESTAMP)) AS seconds,
           list_filter([r.summary_min, summary_q02, summary_q25, summary_median, summary_q75,
                        summary_q98, r.summary_max], lambda x: isfinite(x)) AS ordered
    FROM {sql.LOGGED_READINGS} r LEFT JOIN sensors s ON s.sensor_id = r.sensor_id)
SELECT DISTINCT * FROM (
    SELECT record_id, unnest([
        CASE WHEN seconds IS NULL THEN 'no_period' END,
        CASE WHEN seconds NOT BETWEEN 23 * 3600 AND 25 * 3600 THEN 'bad_length' END,
        CASE WHEN parameter_name IS NULL THEN 'no_parameter' END,
        CASE WHEN value IS NULL OR NOT isfinite(value) THEN 'no_value' END,
        CASE WHEN parameter_name = 'pm25' AND isfinite(value) AND (value < 0 OR value > 1000)
             THEN 'out_of_range' END,
        CASE WHEN ordered <> list_sort(ordered) THEN 'summary_order' END,
        CASE WHEN NOT known THEN 'unknown_sensor' END,
        CASE WHEN known AND stored_location IS DISTINCT FROM location_id THEN 'other_station' END
    ]) AS rule, sensor_id
    FROM checked)
WHERE rule IS NOT NULL
"""

REPORT_EXCLUSION_AUDIT = f"""
SELECT {sql.READING_MONTH} AS month_start,
       CASE WHEN m.parameter_name IS DISTINCT FROM 'pm25' THEN 'other_parameter'
            WHEN period_datetime_to IS NULL THEN 'no_period_end'
            WHEN NOT {sql.RECENT} THEN 'too_old'
            WHEN s.sensor_id IS NULL THEN 'unknown_sensor'
            WHEN (s.location_id = m.location_id) IS NOT TRUE THEN 'station_mismatch'
            WHEN l.location_id IS NULL THEN 'unknown_station'
            WHEN isfinite(value) THEN 'used' ELSE 'no_value' END AS reason,
       count(*) AS row_count, count(DISTINCT m.sensor_id) AS sensor_count
FROM measurements m LEFT JOIN sensors s ON s.sensor_id = m.sensor_id
LEFT JOIN locations l ON l.location_id = m.location_id
GROUP BY ALL
"""

SENSOR_LIST_RECONCILIATION = f"""
WITH listings AS (
    SELECT sensor_id, count(DISTINCT location_id) AS stations, max(location_id) AS highest
    FROM {sql.listed_sensors()} GROUP BY ALL
), readings AS (SELECT sensor_id, count(*) AS size FROM measurements GROUP BY ALL
), ids AS (
    SELECT sensor_id FROM listings UNION SELECT sensor_id FROM readings
    UNION SELECT sensor_id FROM sensors)
SELECT ids.sensor_id, coalesce(stations, 0) AS listing_count, highest AS listed_location_id,
       s.location_id AS stored_location_id, coalesce(size, 0) AS reading_count,
       CASE WHEN stations IS NULL THEN 'unlisted' WHEN stations > 1 THEN 'listed_twice'
            WHEN s.sensor_id IS NULL THEN 'no_details'
            WHEN s.location_id = highest THEN 'consistent' ELSE 'station_differs' END AS finding
FROM ids LEFT JOIN listings USING (sensor_id) LEFT JOIN readings USING (sensor_id)
LEFT JOIN sensors s ON s.sensor_id = ids.sensor_id
"""

MEASUREMENT_REVISIONS = f"""
SELECT n.sensor_id, n.period_datetime_from,
       CASE WHEN o.sensor_id IS NULL THEN 'new'
            WHEN o.location_id IS DISTINCT FROM n.location_id THEN 'moved'
            WHEN o.value IS NOT DISTINCT FROM n.value THEN NULL
            WHEN n.value IS NULL THEN 'withdrawn' WHEN o.value IS NULL THEN 'filled'
            ELSE 'revised' END AS change_kind,
       o.value AS old_value, n.value AS new_value,
       o.location_id AS old_location_id, n.location_id AS new_location_id
FROM (SELECT * REPLACE ({sql.FINITE_VALUE} AS value) FROM {sql.latest_logged_readings()}) n
LEFT JOIN (SELECT * REPLACE ({sql.FINITE_VALUE} AS value) FROM measurements) o
    ON o.sensor_id = n.sensor_id AND o.period_datetime_from = n.period_datetime_from
WHERE change_kind IS NOT NULL
"""

STATION_HISTORY = f"""
WITH sightings AS (
    SELECT location_id, name, locality, timezone,
           CASE WHEN NOT isnan(coordinates.latitude) THEN coordinates.latitude END AS latitude,
           CASE WHEN NOT isnan(coordinates.longitude) THEN coordinates.longitude END AS longitude,
           {sql.FETCHED_AT} AS valid_from
    FROM location_records WHERE location_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, fetched_at ORDER BY record_id DESC) = 1
), changes AS (
    SELECT * FROM sightings
    QUALIFY (name, locality, timezone, latitude, longitude) IS DISTINCT FROM
        lag((name, locality, timezone, latitude, longitude))
        OVER (PARTITION BY location_id ORDER BY valid_from))
SELECT location_id, CAST(row_number() OVER station AS INTEGER) AS version, * EXCLUDE (location_id),
       lead(valid_from) OVER station AS valid_to
FROM changes WINDOW station AS (PARTITION BY location_id ORDER BY valid_from)
"""

READINGS_AT_STATION_POSITION = f"""
WITH positions AS (
    SELECT location_id, {sql.FETCHED_AT} AS known_at, coordinates.latitude, coordinates.longitude
    FROM location_records WHERE isfinite(coordinates.latitude) AND isfinite(coordinates.longitude)
    QUALIFY row_number() OVER (PARTITION BY location_id, fetched_at ORDER BY record_id DESC) = 1)
SELECT sensor_id, period_datetime_from, m.location_id, known_at, latitude, longitude
FROM measurements m ASOF LEFT JOIN positions p
    ON m.location_id = p.location_id AND CAST(period_datetime_from AS TIMESTAMP) >= known_at
"""


def _sensor_list_entries(sensors_json: str) -> str:
    return f"list_transform({sql.parse_list_entries(sensors_json)}, lambda e: [e ->> '$.id', e ->> '$.name'])"


STATION_LISTING_CHANGES = f"""
WITH listed AS {LOCATION_BATCH}
SELECT location_id, 'new' AS change, NULL AS changed_columns
FROM listed ANTI JOIN locations USING (location_id)
UNION ALL
SELECT location_id, 'gone', NULL FROM locations ANTI JOIN listed USING (location_id)
WHERE country_code = 'XA'
UNION ALL
SELECT location_id, 'changed', concat_ws(',',
           if(a.name IS DISTINCT FROM b.name, 'name', NULL),
           if(a.locality IS DISTINCT FROM b.locality, 'locality', NULL),
           if(a.city IS DISTINCT FROM b.city, 'city', NULL),
           if(a.state IS DISTINCT FROM b.state, 'state', NULL),
           if(a.country_code IS DISTINCT FROM b.country_code, 'country_code', NULL),
           if(a.country_name IS DISTINCT FROM b.country_name, 'country_name', NULL),
           if({_sensor_list_entries("a.sensors")} IS DISTINCT FROM {_sensor_list_entries("b.sensors")}, 'sensors', NULL),
           if(a.timezone IS DISTINCT FROM b.timezone, 'timezone', NULL),
           if(a.is_mobile IS DISTINCT FROM b.is_mobile, 'is_mobile', NULL)) AS differing
FROM listed a JOIN locations b USING (location_id) WHERE differing <> ''
"""

CITY_SPELLING_VARIANTS = """
SELECT *, first(city ORDER BY station_count DESC, city) OVER same_name AS usual_spelling
FROM (SELECT state, city, count(*) AS station_count FROM locations GROUP BY ALL)
WHERE city IS NOT NULL
WINDOW same_name AS (PARTITION BY state, lower(nfc_normalize(trim(city, ' '))))
QUALIFY count(*) OVER same_name > 1
"""

READING_ARRIVAL_DELAYS = f"""
WITH versions AS (
    SELECT sensor_id, period_datetime_from, ({sql.FINITE_VALUE}, location_id) AS version,
           CAST(floor(epoch({sql.FETCHED_AT} - CAST(period_datetime_from AS TIMESTAMP)) / 86400)
                AS BIGINT) AS delay
    FROM {sql.LOGGED_READINGS} WHERE period_datetime_from IS NOT NULL
    QUALIFY version IS DISTINCT FROM lag(version) OVER (
        PARTITION BY sensor_id, period_datetime_from ORDER BY fetched_at, record_id))
SELECT delay_days, count(*) FILTER (is_first) AS arrived, count(*) FILTER (NOT is_first) AS settled
FROM (SELECT unnest([min(delay), max(delay)]) AS delay_days, unnest([true, false]) AS is_first
      FROM versions GROUP BY sensor_id, period_datetime_from)
GROUP BY delay_days
"""

_SCREENED_MEAN = sql.mean(
    "CASE WHEN value BETWEEN 0 AND 1000 THEN round(amount, 2) END"
)

SCREENED_CITY_RANK = f"""
SELECT city, {sql.published(_SCREENED_MEAN)} AS screened_pm25,
       count(amount) FILTER (value NOT BETWEEN 0 AND 1000) AS screened_count,
       rank() OVER (ORDER BY {_SCREENED_MEAN} DESC NULLS LAST) AS screened_rank,
       rank() OVER (ORDER BY {sql.mean("round(amount, 2)")} DESC NULLS FIRST) AS published_rank
FROM {sql.enriched_readings()} GROUP BY city
"""
