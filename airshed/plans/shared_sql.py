"""Shared SQL fragments for the DuckDB reference queries used to validate the plans.

The queries prioritize readability over performance and share no logic with the Spark code. They
expect each exported table to be registered as a view with the same name.
"""

from __future__ import annotations

CUTOFF = "TIMESTAMP '2024-01-15 00:00:00'"
RECENT = f"CAST(period_datetime_to AS TIMESTAMP) >= {CUTOFF}"
READING_DATE = "CAST(CAST(period_datetime_from AS TIMESTAMP) AS DATE)"
READING_MONTH = f"CAST(date_trunc('month', {READING_DATE}) AS DATE)"
FINITE_VALUE = "CASE WHEN isfinite(value) THEN value END"
DECIMAL_VALUE = f"CAST({FINITE_VALUE} AS DECIMAL(28, 10))"
FETCHED_AT = "make_timestamp(epoch_us(fetched_at))"

IS_VALID_RESPONSE = """coalesce(
    status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END, false)"""

CITY_FROM_ADDRESS = """coalesce(nullif(address.city, ''), nullif(address.town, ''),
    nullif(address.village, ''), nullif(address.municipality, ''), address.county)"""

DAILY_STATISTICS = ("min", "q02", "q25", "median", "q75", "q98", "max", "avg", "sd")

VALID_PM25_READINGS = f"""(
    SELECT *, {READING_DATE} AS day FROM measurements
    WHERE parameter_name = 'pm25' AND value BETWEEN 0 AND 1000)"""

DAILY_VALUES = f"(SELECT sensor_id, day, max(value) AS value FROM {VALID_PM25_READINGS} GROUP BY ALL)"

LOGGED_READINGS = f"""(
    SELECT record_id, fetched_at, sensor_id, period.datetime_from.utc AS period_datetime_from,
           value, parameter.name AS parameter_name, parameter.id AS parameter_id,
           parameter.units AS units, period.datetime_to.utc AS period_datetime_to,
           {", ".join(f"summary.{name} AS summary_{name}" for name in DAILY_STATISTICS)}, location_id
    FROM reading_records)"""

GEOCODED_PLACES = f"""(
    SELECT latitude, longitude, {CITY_FROM_ADDRESS} AS city, address.state AS state
    FROM geocode_responses WHERE status = 200
    QUALIFY row_number() OVER (PARTITION BY latitude, longitude ORDER BY response_id DESC) = 1)"""


def latest_logged_readings(condition: str = "parameter_name = 'pm25'") -> str:
    """Select the latest log record matching ``condition`` for each sensor and period start."""
    return f"""(
        SELECT * EXCLUDE (record_id, fetched_at) FROM {LOGGED_READINGS}
        WHERE period_datetime_from IS NOT NULL AND {condition}
        QUALIFY row_number() OVER (PARTITION BY sensor_id, period_datetime_from
                                   ORDER BY fetched_at DESC, record_id DESC) = 1)"""


def enriched_readings(
    condition: str = f"parameter_name = 'pm25' AND {RECENT}",
    measurements: str = "measurements",
    sensors: str = "sensors",
    locations: str = "locations",
) -> str:
    """Inner join readings to sensors and stations, adding location columns and a decimal ``amount``."""
    return f"""(
        SELECT m.*, {DECIMAL_VALUE} AS amount, l.city, l.state, l.country_code, l.name, l.timezone
        FROM (SELECT * FROM {measurements} WHERE {condition}) m
        JOIN {sensors} s ON s.sensor_id = m.sensor_id AND s.location_id = m.location_id
        JOIN {locations} l ON l.location_id = m.location_id)"""


def upsert(target: str, source: str, merge_key: str) -> str:
    """Select the result of upserting ``source`` into ``target`` on ``merge_key``."""
    return f"""(
        WITH batch AS (SELECT * FROM {source})
        SELECT * FROM {target} ANTI JOIN batch USING ({merge_key})
        UNION ALL BY NAME SELECT * FROM batch)"""


def records(responses: str) -> str:
    """Explode valid responses into one row per record ``r``, with its 1-based ``position``."""
    return f"""(
        SELECT * EXCLUDE (results), unnest(results) AS r,
               CAST(generate_subscripts(results, 1) AS INTEGER) AS position
        FROM (SELECT * EXCLUDE (body),
                     CASE WHEN {IS_VALID_RESPONSE} THEN json_extract(body, '$.results[*]') END AS results,
                     CAST(len(results) AS INTEGER) AS result_count
              FROM {responses}))"""


def parse_list_entries(raw_json: str) -> str:
    """Parse a JSON array, keeping objects with an id. Any other input yields an empty list."""
    return f"""coalesce(CASE WHEN json_valid({raw_json}) THEN list_filter(
        json_extract({raw_json}, '$[*]'), lambda e: (e ->> '$.id') IS NOT NULL) END, [])"""


def listed_sensors(locations: str = "locations") -> str:
    """Explode each station's sensor list into one row per entry."""
    return f"""(
        SELECT location_id, CAST(entry ->> '$.id' AS BIGINT) AS sensor_id,
               entry ->> '$.name' AS name
        FROM (SELECT location_id, unnest({parse_list_entries("sensors")}) AS entry FROM {locations}))"""


def requested_sensors(locations: str = "locations") -> str:
    """Deduplicate the listed sensors, keeping the highest ``location_id`` for each."""
    return f"""(
        SELECT sensor_id, max(location_id) AS location_id FROM {listed_sensors(locations)} GROUP BY ALL)"""


def coordinate_key(prefix: str = "coordinates.") -> str:
    """Build the select expressions for the rounded ``latitude`` and ``longitude``."""
    both_finite = f"isfinite({prefix}latitude) AND isfinite({prefix}longitude)"
    return ", ".join(
        f"""CAST(round(CAST(CASE WHEN {both_finite} THEN {prefix}{name} END AS DECIMAL(18, 12)), 5)
            AS DOUBLE) AS {name}"""
        for name in ("latitude", "longitude")
    )


def round_aggregate(aggregate: str) -> str:
    """Round an aggregate to ten decimal places to remove floating-point noise."""
    return f"CAST({aggregate} AS DECIMAL(28, 10))"


def decimal_divide(total: str, count: str) -> str:
    """Divide a decimal total by a count to ten decimal places. DuckDB's ``/`` would return a double."""
    scaled_total = f"CAST(({total}) * 10000000000 AS HUGEINT)"
    rounded_quotient = f"(2 * {scaled_total} + sign({scaled_total}) * ({count})) // (2 * nullif({count}, 0))"
    return f"(CAST({rounded_quotient} AS DECIMAL(27, 0)) * 0.0000000001)"


def mean(column: str = "amount") -> str:
    """Compute the exact mean of a decimal column to ten decimal places."""
    return decimal_divide(f"sum({column})", f"count({column})")


def published(aggregate: str | None = None, places: int = 2) -> str:
    """Round an aggregate to report precision. Defaults to the mean of ``amount``."""
    return f"CAST(round({round_aggregate(aggregate or mean())}, {places}) AS DECIMAL(18, {places}))"


def aqi_category_order(value: str) -> str:
    """Map a PM2.5 value to its AQI category ordinal."""
    return f"""CASE WHEN {value} <= 9.0 THEN 1 WHEN {value} <= 35.4 THEN 2
        WHEN {value} <= 55.4 THEN 3 WHEN {value} <= 125.4 THEN 4
        WHEN {value} <= 225.4 THEN 5 ELSE 6 END"""


def aqi_category(value: str) -> str:
    """Map a PM2.5 value to its AQI category name."""
    return f"""['Good', 'Moderate', 'Unhealthy for Sensitive Groups', 'Unhealthy',
        'Very Unhealthy', 'Hazardous'][{aqi_category_order(value)}]"""
