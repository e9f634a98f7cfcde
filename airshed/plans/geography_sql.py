"""DuckDB SQL equivalents of the plans in :mod:`airshed.plans.geography`."""

from __future__ import annotations

from airshed.plans import shared_sql as sql

_POSITIONS = """
    SELECT * FROM (
        SELECT location_id, coordinates.latitude AS lat, coordinates.longitude AS lon
        FROM location_records WHERE location_id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY location_id ORDER BY fetched_at DESC, record_id DESC) = 1)
    WHERE abs(lat) <= 90 AND abs(lon) <= 180"""

_DISTANCE = """CAST(round(2 * 6371000 * asin(sqrt(least(1,
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))))
    AS BIGINT)"""


def _links(radius_m: int) -> str:
    max_lat_delta = radius_m / 100_000
    return f"""
        positions AS ({_POSITIONS}), links AS (
            SELECT a.location_id, b.location_id AS neighbour_id, {_DISTANCE} AS distance_m
            FROM positions a
            JOIN positions b ON b.lat BETWEEN a.lat - {max_lat_delta} AND a.lat + {max_lat_delta}
            WHERE a.location_id <> b.location_id AND distance_m <= {radius_m})"""


NEAREST_STATIONS = f"""
WITH {_links(10_000)}
SELECT location_id,
       CAST(row_number() OVER (PARTITION BY location_id ORDER BY distance_m, neighbour_id)
            AS INTEGER) AS neighbour_rank,
       neighbour_id, distance_m
FROM links QUALIFY neighbour_rank <= 3
"""

STATION_SITES = f"""
WITH RECURSIVE {_links(500)}, reached AS (
    SELECT location_id, location_id AS origin FROM positions
    ANTI JOIN (SELECT * FROM links WHERE neighbour_id < location_id) USING (location_id)
    UNION SELECT neighbour_id, origin FROM reached JOIN links USING (location_id))
SELECT location_id, min(origin) AS site_id, count(*) OVER (PARTITION BY site_id) AS site_size
FROM reached GROUP BY location_id
"""

CALIBRATION_HOPS = f"""
WITH RECURSIVE {_links(5_000)}, reached (location_id, hops, anchor_id) USING KEY (location_id) AS (
    SELECT location_id, 0, location_id FROM positions JOIN sensors USING (location_id)
    WHERE parameter_name IN ('pm25', 'no2', 'o3')
    GROUP BY location_id HAVING count(DISTINCT parameter_name) = 3
    UNION ALL
    SELECT neighbour_id, min(hops) + 1, min(anchor_id) FROM reached JOIN links USING (location_id)
    WHERE neighbour_id NOT IN (SELECT location_id FROM recurring.reached) GROUP BY neighbour_id)
SELECT location_id, hops, anchor_id FROM positions LEFT JOIN reached USING (location_id)
"""

SELECT_CORE_STATIONS = f"""
WITH RECURSIVE remaining AS (
    SELECT state, 1 AS pick_order, location_id, lat, lon, CAST(NULL AS BIGINT) AS gap_m,
           row_number() OVER (PARTITION BY state ORDER BY location_id) = 1 AS picked
    FROM ({_POSITIONS}) JOIN locations USING (location_id) WHERE state IS NOT NULL
    UNION ALL
    SELECT *, row_number() OVER (PARTITION BY state ORDER BY gap DESC, location_id) = 1
    FROM (SELECT a.state, a.pick_order + 1, a.location_id, a.lat, a.lon,
                 least(a.gap_m, {_DISTANCE}) AS gap
          FROM remaining a JOIN remaining b ON a.state = b.state
          WHERE b.picked AND NOT a.picked AND a.pick_order < 10))
SELECT state, pick_order, location_id, gap_m FROM remaining WHERE picked
"""

PM25_GRID_SURFACE = f"""
WITH placed AS (
    SELECT sensor_id, latest_lat AS lat, latest_lon AS lon, avg(value) AS mean
    FROM {sql.VALID_PM25_READINGS} JOIN sensors USING (sensor_id)
    WHERE {sql.RECENT} AND abs(latest_lat) <= 90 AND abs(latest_lon) <= 180 GROUP BY ALL
), nodes AS (
    SELECT lat, unnest(range(-720, 720)) / 4 AS lon
    FROM (SELECT unnest(range(-359, 360)) / 4 AS lat)
), near AS (
    SELECT b.lat, b.lon, mean, {_DISTANCE} AS distance, pow(greatest(distance, 1000), -2) AS weight
    FROM placed a JOIN nodes b ON b.lat BETWEEN a.lat - 0.25 AND a.lat + 0.25
    WHERE distance <= 25000)
SELECT CAST(lat AS DECIMAL(5, 2)) AS node_lat, CAST(lon AS DECIMAL(5, 2)) AS node_lon,
       count(*) AS sensor_count, sum(mean * weight) / sum(weight) AS pm25
FROM near GROUP BY ALL
"""

REGIONAL_SMOKE_EVENTS = f"""
WITH RECURSIVE marks AS (
    SELECT sensor_id, value, day, CAST(floor(2 * latest_lat) AS INTEGER) AS y,
           CAST(floor(2 * if(latest_lon = 180, -180, latest_lon)) AS INTEGER) AS x,
           dense_rank() OVER (ORDER BY day, y, x) AS node
    FROM {sql.VALID_PM25_READINGS} JOIN sensors USING (sensor_id)
    WHERE value > 55.4 AND abs(latest_lat) <= 90 AND abs(latest_lon) <= 180
), nodes AS (SELECT DISTINCT node, day, y, x FROM marks
), touching AS (
    SELECT a.node, b.node AS other
    FROM nodes a JOIN nodes b ON b.day BETWEEN a.day - 1 AND a.day + 1
    WHERE abs(a.y - b.y) <= 1 AND abs(a.x - b.x) IN (0, 1, 719)
), reached AS (
    SELECT node, node AS origin FROM touching GROUP BY node HAVING min(other) = node
    UNION SELECT other, origin FROM reached JOIN touching USING (node))
SELECT f.day AS first_day, f.y AS cell_y, f.x AS cell_x, max(m.day) AS last_day,
       count(DISTINCT m.node) AS node_count, count(DISTINCT sensor_id) AS sensor_count,
       max(value) AS peak_value
FROM marks m JOIN (SELECT node, min(origin) AS origin FROM reached GROUP BY node) r USING (node)
JOIN nodes f ON f.node = r.origin GROUP BY ALL
"""
