"""DuckDB reference queries for :mod:`airshed.plans.sensors`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql

SENSOR_FLEET_HEALTH = """
SELECT state, parameter_name, count(*) AS sensor_count,
       count(DISTINCT s.location_id) AS station_count,
       count(*) - count(latest_datetime_utc) AS never_reported,
       count(*) FILTER (CAST(latest_datetime_utc AS TIMESTAMP) < TIMESTAMP '2024-06-24') AS stale,
       100 * sum(coverage_observed_count) FILTER (rated)
           / sum(coverage_expected_count) FILTER (rated) AS coverage_percent
FROM (SELECT *, coverage_observed_count IS NOT NULL AND coverage_expected_count > 0 AS rated
      FROM sensors) s
LEFT JOIN locations l ON l.location_id = s.location_id GROUP BY state, parameter_name
"""

SENSOR_COMPLETENESS = f"""
WITH expected AS (
    SELECT sensor_id, start + CAST(unnest(range(DATE '2024-07-01' - start)) AS INTEGER) AS day
    FROM (SELECT sensor_id, greatest(CAST(CAST(first_updated_utc AS TIMESTAMP) AS DATE),
                                     DATE '2024-01-01') AS start
          FROM sensors WHERE parameter_name = 'pm25'))
SELECT sensor_id, CAST(date_trunc('month', day) AS DATE) AS month_start,
       CAST(count(*) AS INTEGER) AS expected_days, CAST(count(value) AS INTEGER) AS observed_days,
       count(value) / count(*) AS completeness
FROM expected LEFT JOIN {sql.DAILY_VALUES} USING (sensor_id, day) GROUP BY ALL
"""

SENSOR_OUTAGES = f"""
SELECT *, CAST(last_day - first_day + 1 AS INTEGER) AS day_count,
       last_day = DATE '2024-06-30' AS ongoing
FROM (SELECT sensor_id, day + 1 AS first_day,
             lead(day, 1, DATE '2024-07-01') OVER (PARTITION BY sensor_id ORDER BY day) - 1
                 AS last_day
      FROM {sql.DAILY_VALUES} WHERE day <= DATE '2024-06-30')
WHERE day_count >= 3
"""

STUCK_SENSOR_RUNS = f"""
WITH marked AS (
    SELECT *,
           (lag(day) OVER sensor = day - 1 AND lag(value) OVER sensor = value) IS NOT TRUE AS opens
    FROM {sql.DAILY_VALUES} WINDOW sensor AS (PARTITION BY sensor_id ORDER BY day))
SELECT sensor_id, min(day) AS first_day, max(day) AS last_day,
       CAST(count(*) AS INTEGER) AS day_count, max(value) AS stuck_value
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY day) AS run
      FROM marked)
GROUP BY sensor_id, run HAVING count(*) >= 4
"""

SENSOR_SPIKES = f"""
SELECT sensor_id, day, value, CAST(median(amount) OVER around AS DOUBLE) AS neighbour_median,
       CAST(count(amount) OVER around AS INTEGER) AS neighbour_count
FROM (SELECT *, CAST({sql.DECIMAL_VALUE} AS DECIMAL(18, 11)) AS amount FROM {sql.DAILY_VALUES})
WINDOW around AS (PARTITION BY sensor_id ORDER BY day
    RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 7 DAYS FOLLOWING EXCLUDE CURRENT ROW)
QUALIFY neighbour_count >= 7 AND amount > 5 * median(amount) OVER around
"""

COLOCATED_SENSOR_AGREEMENT = f"""
SELECT location_id, sensor_id, count(*) AS compared_count, avg(value) AS own_mean,
       avg(peer) AS peer_mean,
       CASE WHEN avg(abs(value - peer)) < 0.000001 THEN 0 ELSE avg(abs(value - peer)) END
           AS mean_abs_difference
FROM (SELECT *, avg(value) OVER (PARTITION BY location_id, period_datetime_from ROWS BETWEEN
                    UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW) AS peer
      FROM {sql.VALID_PM25_READINGS} WHERE location_id IS NOT NULL)
WHERE peer IS NOT NULL GROUP BY location_id, sensor_id
"""

FILL_DAILY_GAPS = f"""
WITH known AS {sql.DAILY_VALUES}, calendar AS (
    SELECT sensor_id, min(day) + CAST(unnest(range(max(day) - min(day) + 1)) AS INTEGER) AS day
    FROM known GROUP BY sensor_id)
SELECT c.sensor_id, c.day,
       CASE WHEN a.day = b.day THEN a.value WHEN b.day - a.day <= 4
            THEN (a.value * (b.day - c.day) + b.value * (c.day - a.day)) / (b.day - a.day)
       END AS value,
       CASE WHEN a.day = b.day THEN 'observed' WHEN b.day - a.day <= 4 THEN 'filled'
            ELSE 'missing' END AS origin
FROM calendar c ASOF JOIN known a ON c.sensor_id = a.sensor_id AND c.day >= a.day
ASOF JOIN known b ON c.sensor_id = b.sensor_id AND c.day <= b.day
"""
