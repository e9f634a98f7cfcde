"""DuckDB reference queries for :mod:`airshed.plans.places`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql

_RECENT_READINGS = sql.enriched_readings()
_ALL_TIME_READINGS = sql.enriched_readings(
    "parameter_name = 'pm25' AND isfinite(value)"
)


def _city_daily_stats(readings: str) -> str:
    return f"""(
        SELECT city, {sql.READING_DATE} AS day, count(*) AS sample_count, sum(amount) AS total,
               {sql.published()} AS avg_pm25
        FROM {readings} WHERE amount IS NOT NULL GROUP BY ALL)"""


_WEEKLY_MEAN = sql.decimal_divide("sum(total) OVER span", "sum(sample_count) OVER span")

CITY_DAILY_AQI = f"""
SELECT city, day, sample_count, avg_pm25, {sql.aqi_category("avg_pm25")} AS aqi_category,
       {sql.published(_WEEKLY_MEAN)} AS avg_7d
FROM {_city_daily_stats(_ALL_TIME_READINGS)}
WINDOW span AS (PARTITION BY city ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING)
"""

CITY_PM25_TRENDS = f"""
WITH days AS {_city_daily_stats(_ALL_TIME_READINGS)}, slopes AS (
    SELECT a.city, a.day, CAST(b.avg_pm25 - a.avg_pm25 AS DOUBLE) / (b.day - a.day) AS slope
    FROM days a LEFT JOIN days b ON a.city IS NOT DISTINCT FROM b.city AND a.day < b.day)
SELECT city, count(DISTINCT day) AS day_count, min(day) AS first_day, max(day) AS last_day,
       if(abs(median(slope)) < 1e-9, 0, median(slope)) AS slope_per_day,
       count(*) FILTER (slope > 0) AS rising_pairs, count(*) FILTER (slope < 0) AS falling_pairs
FROM slopes GROUP BY city
"""

CITY_AQI_DAY_COUNTS = f"""
SELECT city, count(*) AS day_count, count(*) FILTER (band = 1) AS good_days,
       count(*) FILTER (band = 2) AS moderate_days, count(*) FILTER (band = 3) AS sensitive_days,
       count(*) FILTER (band = 4) AS unhealthy_days,
       count(*) FILTER (band = 5) AS very_unhealthy_days,
       count(*) FILTER (band = 6) AS hazardous_days,
       first(day ORDER BY avg_pm25 DESC, day) AS worst_day, max(avg_pm25) AS worst_pm25
FROM (SELECT *, {sql.aqi_category_order("avg_pm25")} AS band FROM {_city_daily_stats(_RECENT_READINGS)}) GROUP BY city
"""

POLLUTION_EPISODES = f"""
WITH marked AS (
    SELECT *, (lag(day) OVER (PARTITION BY city ORDER BY day) = day - 1) IS NOT TRUE AS opens
    FROM {_city_daily_stats(_ALL_TIME_READINGS)} WHERE city IS NOT NULL AND avg_pm25 > 35.4)
SELECT city, min(day) AS first_day, max(day) AS last_day, CAST(count(*) AS INTEGER) AS day_count,
       max(avg_pm25) AS peak_pm25, first(day ORDER BY avg_pm25 DESC, day) AS peak_day
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY city ORDER BY day) AS run FROM marked)
GROUP BY city, run HAVING count(*) >= 3
"""

PLACE_ROLLUP = f"""
SELECT CASE grouping(country_code, state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state'
            WHEN 3 THEN 'country' ELSE 'all' END AS level,
       country_code, state, city, {sql.published()} AS avg_pm25, count(*) AS sample_count,
       count(DISTINCT location_id) AS station_count, count(DISTINCT sensor_id) AS sensor_count
FROM {_RECENT_READINGS} GROUP BY ROLLUP (country_code, state, city) HAVING count(*) > 0
"""

STATE_MONTHLY_RANK_CHANGE = f"""
WITH ranked AS (
    SELECT *, rank() OVER (PARTITION BY month_start ORDER BY avg_pm25 DESC) AS pollution_rank
    FROM (SELECT state, {sql.READING_MONTH} AS month_start, count(*) AS sample_count,
                 {sql.published()} AS avg_pm25
          FROM {_ALL_TIME_READINGS} GROUP BY ALL))
SELECT a.*, b.pollution_rank AS previous_rank,
       CAST(a.avg_pm25 - b.avg_pm25 AS DECIMAL(18, 2)) AS mean_change
FROM ranked a LEFT JOIN ranked b
    ON a.state IS NOT DISTINCT FROM b.state AND a.month_start = b.month_start + INTERVAL 1 MONTH
"""

TOP_STATIONS_PER_STATE = f"""
SELECT *, rank() OVER (PARTITION BY state ORDER BY avg_pm25 DESC) AS state_rank
FROM (SELECT location_id, state, city, name, {sql.published()} AS avg_pm25, count(*) AS sample_count
      FROM {_RECENT_READINGS} GROUP BY ALL)
WHERE avg_pm25 IS NOT NULL QUALIFY state_rank <= 5
"""

STATION_PERCENTILES = f"""
SELECT location_id, count(*) AS value_count,
       list(value ORDER BY value)[CAST(ceil(50 * count(*) / 100) AS BIGINT)] AS p50,
       list(value ORDER BY value)[CAST(ceil(98 * count(*) / 100) AS BIGINT)] AS p98,
       max(value) AS max_value, count(*) FILTER (value > 35.4) AS exceedance_count
FROM {_RECENT_READINGS} WHERE isfinite(value) GROUP BY location_id
"""

LOCAL_WEEKDAY_PROFILE = f"""
SELECT state,
       CAST(isodow(timezone(coalesce(zone, 'UTC'), CAST(period_datetime_from AS TIMESTAMPTZ)))
            AS INTEGER) AS weekday,
       {sql.published()} AS avg_pm25, count(*) AS sample_count
FROM {_RECENT_READINGS} LEFT JOIN (SELECT name AS zone FROM pg_timezone_names()) ON zone = timezone
GROUP BY ALL
"""

_VALID_READINGS = f"(SELECT * FROM {sql.latest_logged_readings('true')} WHERE value BETWEEN 0 AND 1000)"

STATION_POLLUTANT_MATRIX = f"""
SELECT location_id, period_datetime_from,
       avg(value) FILTER (parameter_name = 'pm25') AS pm25,
       avg(value) FILTER (parameter_name = 'pm10') AS pm10,
       avg(value) FILTER (parameter_name = 'o3') AS o3,
       avg(value) FILTER (parameter_name = 'no2') AS no2,
       avg(value) FILTER (parameter_name = 'so2') AS so2,
       avg(value) FILTER (parameter_name = 'co') AS co, count(*) AS reading_count
FROM {_VALID_READINGS} WHERE parameter_name IN ('pm25', 'pm10', 'o3', 'no2', 'so2', 'co') GROUP BY ALL
"""

POLLUTANT_CORRELATION = f"""
WITH means AS (
    SELECT location_id, period_datetime_from, parameter_name, {sql.round_aggregate("avg(value)")} AS mean
    FROM {_VALID_READINGS} GROUP BY ALL)
SELECT state, b.parameter_name, count(*) AS pair_count,
       count(DISTINCT location_id) AS station_count,
       CASE WHEN count(*) >= 3 AND count(DISTINCT a.mean) > 1 AND count(DISTINCT b.mean) > 1
            THEN CAST(corr(a.mean, b.mean) AS DECIMAL(5, 4)) END AS correlation
FROM means a JOIN means b USING (location_id, period_datetime_from)
JOIN locations USING (location_id)
WHERE a.parameter_name = 'pm25' AND b.parameter_name IN ('pm10', 'o3', 'no2', 'so2', 'co')
GROUP BY state, b.parameter_name
"""
