"""DuckDB reference queries for :mod:`airshed.plans.refreshes`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql
from airshed.plans.bronze_sql import (
    LOCATION_BATCH,
    READING_KEY,
    measurement_batch,
    sensor_batch,
)
from airshed.plans.gold_sql import union_reports

_REPORTS = union_reports(
    sql.enriched_readings(
        measurements="new_measurements",
        sensors="new_sensors",
        locations="new_locations",
    )
)

_FULL_REFRESH_CTES = f"""
WITH new_locations AS {LOCATION_BATCH},
     new_sensors AS {sensor_batch("new_locations")},
     new_measurements AS {measurement_batch("new_locations")}
"""

FULL_REFRESH = f"{_FULL_REFRESH_CTES} SELECT * FROM ({_REPORTS})"

UPSERT_REFRESH = f"""
WITH new_locations AS {sql.upsert("locations", LOCATION_BATCH, "location_id")},
     new_sensors AS {sql.upsert("sensors", sensor_batch("new_locations"), "sensor_id")},
     new_measurements AS
         {sql.upsert("measurements", measurement_batch("new_locations"), READING_KEY)}
SELECT * FROM ({_REPORTS})
"""

FULL_REFRESH_RESUME = f"""
{_FULL_REFRESH_CTES}, sizes AS (
    SELECT 'locations' AS table_name, count(*) AS size FROM new_locations
    UNION ALL SELECT 'sensors', count(*) FROM new_sensors
    UNION ALL SELECT 'measurements', count(*) FROM new_measurements
), report_names AS (
    SELECT unnest(['city_pollution_rank', 'state_pm25_avg_rank', 'city_pm25_variability_rank',
                   'city_pm25_aqi_category', 'state_pm25_aqi_category']) AS report)
SELECT 'bronze' AS layer, table_name,
       CASE table_name WHEN 'measurements' THEN (SELECT count(*) FROM measurements)
            ELSE size END AS rows_after_stop,
       size AS rows_after_restart
FROM sizes
UNION ALL SELECT 'gold', table_name, NULL, size FROM sizes
UNION ALL SELECT 'gold', report, NULL, count(sample_count)
FROM report_names LEFT JOIN ({_REPORTS}) USING (report) GROUP BY report
"""
