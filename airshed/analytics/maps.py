"""Spatial PM2.5 analysis: grid interpolation and spatiotemporal clustering of smoke events."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    ceil,
    col,
    cos,
    count,
    count_distinct,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    unix_date,
    when,
)

from airshed.functions.aqi import SENSITIVE_LIMIT
from airshed.functions.geo import EARTH_RADIUS_M, distance_m, is_valid_coordinate
from airshed.operators.components import with_component
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.readings import filter_plausible_pm25, reading_day
from airshed.operators.skew import salted_join
from airshed.sources.scratch import materialize

NODES_PER_DEGREE = 4
SMOKE_CELLS_PER_DEGREE = 2

_SMOKE_COLUMNS = 360 * SMOKE_CELLS_PER_DEGREE
_SMOKE_NODE = ["day", "cell_y", "cell_x"]


def grid_surface(
    readings: DataFrame,
    sensors: DataFrame,
    radius_m: int = 25_000,
    min_distance_m: int = 1_000,
) -> DataFrame:
    """Interpolate sensor mean PM2.5 onto a quarter-degree grid by inverse squared distance.

    Each node uses all sensors within ``radius_m``, with distances clamped to at least
    ``min_distance_m``. Positions are exploded to nearby nodes only, so the full grid is never built.
    """
    position_totals = (
        filter_plausible_pm25(readings)
        .groupBy("sensor_id")
        .agg(avg("value").alias("mean"))
        .join(_sensor_positions(sensors), "sensor_id")
        .groupBy(*COORDINATE_KEY)
        .agg(count("*").alias("sensors"), F.sum("mean").alias("total"))
    )
    node_coords = [col(name) / NODES_PER_DEGREE for name in ("row", "column")]
    weight = F.pow(greatest("distance", lit(min_distance_m)), -2)
    weighted_mean = F.sum(weight * col("total")) / F.sum(weight * col("sensors"))
    return (
        _explode_grid_nodes(position_totals, radius_m + 1)
        .withColumn("distance", distance_m(*map(col, COORDINATE_KEY), *node_coords))
        .filter(col("distance") <= radius_m)
        .groupBy("row", "column")
        .agg(F.sum("sensors").alias("sensor_count"), weighted_mean.alias("pm25"))
        .select(
            node_coords[0].cast("decimal(5,2)").alias("node_lat"),
            node_coords[1].cast("decimal(5,2)").alias("node_lon"),
            "sensor_count",
            "pm25",
        )
    )


def smoke_events(measurements: DataFrame, sensors: DataFrame) -> DataFrame:
    """Detect smoke events as connected components over half-degree cells and days.

    Each cell and day with a reading above the Sensitive Groups band is a node. Nodes that differ by
    at most one in day, row and column belong to the same event, identified by its first node.
    """
    unhealthy_readings = filter_plausible_pm25(measurements).filter(
        col("value") > SENSITIVE_LIMIT
    )
    cell_y, cell_x = (
        floor(col(c) * SMOKE_CELLS_PER_DEGREE).cast("int") for c in COORDINATE_KEY
    )
    exceedances = materialize(
        unhealthy_readings.groupBy("sensor_id", reading_day())
        .agg(F.max("value").alias("value"))
        .join(_sensor_positions(sensors), "sensor_id")
        .withColumns(
            {"cell_y": cell_y, "cell_x": _wrap_grid_column(cell_x, _SMOKE_COLUMNS)}
        )
        .select(
            "sensor_id", "value", *_SMOKE_NODE, _smoke_node_id(0, 0, 0).alias("node")
        )
    )
    nodes = exceedances.select("node", *_SMOKE_NODE).distinct()
    # Adjacency is symmetric, so only half of the 26 neighbour offsets need to be checked.
    forward_offsets = [
        offset
        for offset in itertools.product((-1, 0, 1), repeat=3)
        if offset > (0, 0, 0)
    ]
    neighbour_id = explode(
        array(*[_smoke_node_id(*offset) for offset in forward_offsets])
    )
    edges = nodes.select("node", neighbour_id.alias("other")).join(
        nodes.selectExpr("node AS other"), "other", "left_semi"
    )
    nodes = materialize(with_component(nodes, edges))

    extents = nodes.groupBy("component").agg(
        F.min(struct(col("day").alias("first_day"), "cell_y", "cell_x")).alias("first"),
        F.max("day").alias("last_day"),
        count("*").alias("node_count"),
    )
    labelled_exceedances = salted_join(
        exceedances, nodes.select("node", "component"), ["node"]
    )
    sensor_stats = labelled_exceedances.groupBy("component").agg(
        count_distinct("sensor_id").alias("sensor_count"),
        F.max("value").alias("peak_value"),
    )
    return extents.join(sensor_stats, "component").select(
        "first.*", "last_day", "node_count", "sensor_count", "peak_value"
    )


def _sensor_positions(sensors: DataFrame) -> DataFrame:
    geolocated_sensors = sensors.filter(
        is_valid_coordinate(col("latest_lat"), col("latest_lon"))
    )
    return geolocated_sensors.selectExpr(
        "sensor_id", "latest_lat AS latitude", "latest_lon AS longitude"
    )


def _explode_grid_nodes(positions: DataFrame, radius_m: int) -> DataFrame:
    """Explode each position to the grid nodes (``row``, ``column``) in its radius's bounding box."""
    angular_radius = radius_m / EARTH_RADIUS_M
    max_row = 90 * NODES_PER_DEGREE - 1
    num_columns = 360 * NODES_PER_DEGREE
    # A circle spans more longitude towards the poles, and all longitudes once it contains a pole.
    sin_half_width = math.sin(angular_radius) / cos(radians("latitude"))
    half_width = when(sin_half_width < 1, degrees(asin(sin_half_width))).otherwise(
        180.0
    )

    def index_bounds(centre: str, half_extent: Column | float) -> tuple[Column, Column]:
        low, high = (
            (col(centre) + sign * half_extent) * NODES_PER_DEGREE for sign in (-1, 1)
        )
        return ceil(low), floor(high)

    def explode_range(first: Column, last: Column) -> Column:
        return explode(when(first <= last, sequence(first, last)))

    south, north = index_bounds("latitude", math.degrees(angular_radius))
    west, east = index_bounds("longitude", half_width)
    return (
        positions.withColumn("row", explode_range(south, north))
        .filter(F.abs("row") <= max_row)
        .withColumn("column", explode_range(west, least(east, west + num_columns - 1)))
        .withColumn("column", _wrap_grid_column(col("column"), num_columns))
    )


def _smoke_node_id(day_offset: int, row_offset: int, column_offset: int) -> Column:
    """Return the id of the node at the given day, row and column offsets from the current one."""
    day = unix_date("day").cast("long") + day_offset
    column = _wrap_grid_column(col("cell_x") + column_offset, _SMOKE_COLUMNS)
    return (day * _SMOKE_COLUMNS + col("cell_y") + row_offset) * _SMOKE_COLUMNS + column


def _wrap_grid_column(column: Column, num_columns: int) -> Column:
    """Wrap a grid column index that crosses the antimeridian back into range."""
    return pmod(column + num_columns // 2, lit(num_columns)) - num_columns // 2
