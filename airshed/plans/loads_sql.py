"""DuckDB reference queries for :mod:`airshed.plans.loads`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql
from airshed.plans.bronze_sql import READING_KEY
from airshed.plans.gold_sql import describe_table

_SENSOR_COUNTS = (
    "SELECT parameter_name, location_id, count(*) AS sensor_count FROM sensors"
)
_PARTICULATE_READINGS = "(FROM measurements WHERE parameter_name IN ('pm25', 'pm10'))"

SCAN_TABLE = "SELECT * FROM sensors"
SCAN_QUERY = "SELECT location_id, sensors FROM locations WHERE sensors <> '[]'"
LOAD_INSERT = f"""
FROM measurements UNION ALL BY NAME
FROM {sql.latest_logged_readings("true")} ANTI JOIN measurements USING ({READING_KEY})
"""
LOAD_OVERWRITE = f"SELECT * FROM {sql.latest_logged_readings('true')}"
LOAD_UPSERT = f"FROM {sql.upsert('measurements', sql.latest_logged_readings('true'), READING_KEY)}"
LOAD_BY_METHOD = f"FROM {sql.upsert(_PARTICULATE_READINGS, sql.latest_logged_readings(), READING_KEY)}"
CREATE_TABLE_LIKE = describe_table("sensors", "sensor_copy", "sensor_id")
STAGE_LOCATIONS = "SELECT * FROM locations"
STAGE_SENSORS = "SELECT * FROM sensors"
STAGE_MEASUREMENTS = "SELECT * FROM measurements"
MATERIALIZE_REPLACE = f"{_SENSOR_COUNTS} WHERE parameter_name = 'pm25' GROUP BY ALL"
MATERIALIZE_APPEND = (
    f"{_SENSOR_COUNTS} WHERE parameter_name IN ('pm10', 'pm25') GROUP BY ALL"
)
