"""DuckDB SQL equivalents of the plans in :mod:`airshed.plans.gold`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql
from airshed.plans.bronze_sql import UPSERT_MEASUREMENTS

REPORT_READINGS = sql.enriched_readings()

_MEAN = sql.mean("round(amount, 2)")
_STDDEV = "stddev_samp(round(amount, 2))"


def mean_ranking(group_col: str, readings: str = REPORT_READINGS) -> str:
    """Return SQL that ranks groups by the mean of readings rounded to two decimals."""
    return f"""
        SELECT {group_col}, {sql.published(_MEAN)} AS avg_pm25, count(*) AS sample_count,
               rank() OVER (ORDER BY {_MEAN} DESC NULLS FIRST) AS pollution_rank
        FROM {readings} GROUP BY {group_col}"""


def stddev_ranking(group_col: str, readings: str = REPORT_READINGS) -> str:
    """Return SQL that ranks groups by standard deviation of readings rounded to two decimals."""
    return f"""
        SELECT {group_col}, {sql.published(_STDDEV)} AS pm25_stddev,
               {sql.published(_MEAN)} AS avg_pm25, count(*) AS sample_count,
               rank() OVER (ORDER BY {sql.round_aggregate(_STDDEV)} DESC NULLS LAST) AS variability_rank
        FROM {readings} GROUP BY {group_col}"""


def aqi_category_ranking(group_col: str, readings: str = REPORT_READINGS) -> str:
    """Return SQL that assigns each group an AQI category and rank based on its rounded mean."""
    return f"""
        SELECT *, {sql.aqi_category("avg_pm25")} AS aqi_category,
               {sql.aqi_category_order("avg_pm25")} AS aqi_category_order,
               rank() OVER (ORDER BY avg_pm25 DESC NULLS FIRST) AS pollution_rank,
               TIMESTAMP '2024-07-15' AS updated_at
        FROM (SELECT {group_col}, {sql.published()} AS avg_pm25, count(*) AS sample_count
              FROM {readings} GROUP BY ALL)"""


def union_reports(readings: str) -> str:
    """Return SQL that unions the five standard reports for the given readings."""
    return f"""
        WITH used AS (SELECT * FROM {readings})
        SELECT 'city_pm25_variability_rank' AS report, city AS place, avg_pm25, pm25_stddev,
               sample_count, NULL AS aqi_category, variability_rank AS report_rank
        FROM ({stddev_ranking("city", "used")})
        UNION ALL
        SELECT 'city_pollution_rank', city, avg_pm25, NULL, sample_count, NULL, pollution_rank
        FROM ({mean_ranking("city", "used")})
        UNION ALL
        SELECT 'state_pm25_avg_rank', state, avg_pm25, NULL, sample_count, NULL, pollution_rank
        FROM ({mean_ranking("state", "used")})
        UNION ALL
        SELECT 'city_pm25_aqi_category', city, avg_pm25, NULL, sample_count, aqi_category,
               pollution_rank
        FROM ({aqi_category_ranking("city", "used")})
        UNION ALL
        SELECT 'state_pm25_aqi_category', state, avg_pm25, NULL, sample_count, aqi_category,
               pollution_rank
        FROM ({aqi_category_ranking("state", "used")})"""


def describe_table(table: str, display_name: str, *key_cols: str) -> str:
    """Return SQL that profiles each column: position, key membership, row count and null count."""
    return f"""
        SELECT '{display_name}' AS table_name, column_name, column_position,
               column_name IN {list(key_cols)} AS is_key, (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM {table}) - filled AS null_count
        FROM (SELECT name AS column_name, cid + 1 AS column_position
              FROM pragma_table_info('{table}'))
        JOIN (UNPIVOT (SELECT count(COLUMNS(*)) FROM {table}) ON COLUMNS(*)
              INTO NAME column_name VALUE filled) USING (column_name)"""


CITY_POLLUTION_RANK = mean_ranking("city")
STATE_PM25_AVG_RANK = mean_ranking("state")
CITY_PM25_VARIABILITY_RANK = stddev_ranking("city")
CITY_PM25_AQI_CATEGORY = aqi_category_ranking("city")
STATE_PM25_AQI_CATEGORY = aqi_category_ranking("state")

PUBLISH_REPORTS = union_reports(REPORT_READINGS)
GOLD_LOAD = PUBLISH_REPORTS

PROMOTE_TO_GOLD = f"""
{describe_table("locations", "locations", "location_id")}
UNION ALL {describe_table("sensors", "sensors", "sensor_id")}
UNION ALL {describe_table("measurements", "measurements", "sensor_id", "period_datetime_from")}
"""


def _pm25_since(cutoff: str) -> str:
    cutoff_filter = f"CAST(period_datetime_to AS TIMESTAMP) >= TIMESTAMP '{cutoff}'"
    return sql.enriched_readings(f"parameter_name = 'pm25' AND {cutoff_filter}")


APPEND_REPORT_HISTORY = f"""
SELECT TIMESTAMP '2024-05-31 10:00:00' AS as_of, *
FROM ({mean_ranking("city", _pm25_since("2023-11-30 10:00:00"))})
UNION ALL SELECT TIMESTAMP '2024-07-15 00:00:00', *
FROM ({mean_ranking("city", _pm25_since("2024-01-15 00:00:00"))})
UNION ALL SELECT TIMESTAMP '2024-08-31 10:00:00', *
FROM ({mean_ranking("city", _pm25_since("2024-02-29 10:00:00"))})
"""

POLLUTANT_RANK_MODELS = f"""
SELECT parameter_name, months_back, city, {sql.published(places=4)} AS avg_value,
       count(*) AS sample_count,
       rank() OVER (PARTITION BY parameter_name, months_back
                    ORDER BY avg_value DESC NULLS FIRST) AS pollution_rank
FROM (SELECT *, unnest([1, 6]) AS months_back
      FROM {sql.enriched_readings("true", sql.latest_logged_readings("true"))})
WHERE parameter_name IN ('pm25', 'pm10', 'o3', 'no2')
  AND CAST(period_datetime_to AS TIMESTAMP) >= TIMESTAMP '2024-07-15' - to_months(months_back)
GROUP BY parameter_name, months_back, city
"""

RUN_USER_MODEL = f"""
SELECT location_id, name, city, {sql.published()} AS avg_value, count(*) AS sample_count,
       max(CAST(period_datetime_to AS TIMESTAMP)) AS last_period_end
FROM {_pm25_since("2024-06-15 00:00:00")} GROUP BY ALL
"""

INCREMENTAL_REPORT_REFRESH = f"""
SELECT now.*, before.pollution_rank AS previous_rank
FROM ({mean_ranking("city", sql.enriched_readings(measurements=f"({UPSERT_MEASUREMENTS})"))}) now
LEFT JOIN ({CITY_POLLUTION_RANK}) before ON now.city IS NOT DISTINCT FROM before.city
"""
