"""Spatial analysis of the station network: neighbours, sites, calibration chains and coverage.

``positions`` has one ``location_id``, ``latitude`` and ``longitude`` per station. Distances are
great-circle metres and remain valid across borders, poles and the antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_append,
    array_contains,
    array_min,
    bool_or,
    coalesce,
    col,
    count,
    floor,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from airshed.functions.geo import EARTH_RADIUS_M, chord_limit, distance_m
from airshed.operators.components import with_component
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.hops import compute_hops_to_anchors
from airshed.operators.proximity import (
    find_labels_within_radius,
    find_nearest_neighbours,
    with_point,
)
from airshed.operators.skew import lookup_join, materialize_if_large, salted_join
from airshed.sources.scratch import materialize

# A station that measures all of these is assumed to be regulatory grade.
ANCHOR_PARAMETERS = ("pm25", "no2", "o3")

# Below this link distance, the clustering grid has too many cells to assign unique ids.
MIN_SITE_LINK_M = 20


def nearest_stations(
    positions: DataFrame, k: int = 3, radius_m: int = 10_000
) -> DataFrame:
    """Find each station's ``k`` nearest neighbours within ``radius_m``, breaking ties by id."""
    points = positions.withColumnRenamed("location_id", "id")
    return find_nearest_neighbours(points, k, radius_m).withColumnRenamed(
        "id", "location_id"
    )


def cluster_sites(positions: DataFrame, link_m: int = 500) -> DataFrame:
    """Group stations into sites by single-linkage clustering; ``site_id`` is the lowest station id.

    Grid cells are small enough that all stations in a cell are within ``link_m`` of each other.
    Connected components are computed over cells, so additional stations in a cell add no edges
    within it.
    """
    stations = materialize(
        with_point(positions).withColumn("node", _grid_cell_id(link_m))
    )
    distinct_points = materialize_if_large(stations.select("node", "point").distinct())
    edges = find_labels_within_radius(
        distinct_points.selectExpr("node AS seeker", "point", "node AS ceiling"),
        distinct_points.selectExpr("point", "node AS label"),
        link_m,
        lowest_only=False,
    )
    cells = stations.groupBy("node").agg(
        F.min("location_id").alias("lowest"), count("*").alias("stations")
    )
    cells = materialize(with_component(cells, edges.toDF("node", "other")))
    sites = cells.groupBy("component").agg(
        F.min("lowest").alias("site_id"), F.sum("stations").alias("site_size")
    )
    stations_with_site = salted_join(
        stations, salted_join(cells, sites, ["component"]), ["node"]
    )
    return stations_with_site.select("location_id", "site_id", "site_size")


def calibration_hops(
    positions: DataFrame, sensors: DataFrame, link_m: int = 5_000
) -> DataFrame:
    """Find each station's nearest anchor (regulatory-grade station) by hop count.

    ``hops`` and ``anchor_id`` are null when no anchor is reachable.
    """
    parameter_flags = [
        bool_or(col("parameter_name") == p).alias(p) for p in ANCHOR_PARAMETERS
    ]
    anchors = (
        sensors.groupBy("location_id")
        .agg(*parameter_flags)
        .filter(" AND ".join(ANCHOR_PARAMETERS))
        .select("location_id", col("location_id").alias("anchor_id"))
    )
    stations = materialize(positions.join(anchors, "location_id", "left"))
    is_anchor = col("anchor_id").isNotNull()
    points = stations.groupBy(*COORDINATE_KEY, is_anchor).agg(
        F.min("anchor_id").alias("anchor_id")
    )
    point_hops = compute_hops_to_anchors(
        points.select(*COORDINATE_KEY, "anchor_id"), link_m
    )
    non_anchor_hops = salted_join(
        stations.filter(~is_anchor).drop("anchor_id"),
        point_hops,
        COORDINATE_KEY,
        "left",
    )
    anchor_hops = stations.filter(is_anchor).withColumn("hops", lit(0))
    return non_anchor_hops.unionByName(anchor_hops).select(
        "location_id", "hops", "anchor_id"
    )


def core_stations(
    positions: DataFrame, locations: DataFrame, stations_per_state: int = 10
) -> DataFrame:
    """Select well-spread stations in each non-null state by farthest-first traversal.

    Selection starts with the lowest id. Each iteration adds the station farthest from its nearest
    selected station; ``gap_m`` is that distance. One aggregation per iteration covers all states.
    """
    states = locations.filter(col("state").isNotNull()).select("location_id", "state")
    candidates = materialize(positions.join(states, "location_id"))

    def select_farthest(distance: Column) -> Column:
        return F.min(
            struct((-distance).alias("closeness"), "location_id", *COORDINATE_KEY)
        )

    def distance_to(other: Column) -> Column:
        return distance_m(
            *map(col, COORDINATE_KEY), other["latitude"], other["longitude"]
        )

    # Selected stations get a negative distance, so they rank first only when no others remain.
    is_selected = array_contains("picks.location_id", col("location_id"))
    min_distance = when(is_selected, -1).otherwise(
        array_min(transform("picks", distance_to))
    )
    updated_picks = when(col("next.closeness") <= 0, array_append("picks", col("next")))

    selected = candidates.groupBy("state").agg(
        array(select_farthest(lit(None).cast("long"))).alias("picks")
    )
    for _ in range(1, stations_per_state):
        selected = (
            lookup_join(candidates, materialize(selected), ["state"])
            .withColumn("gap", min_distance)
            .groupBy("state")
            .agg(
                any_value("picks").alias("picks"),
                select_farthest(col("gap")).alias("next"),
            )
            .select("state", coalesce(updated_picks, "picks").alias("picks"))
        )
    return selected.select(
        "state", posexplode("picks").alias("index", "pick")
    ).selectExpr(
        "state",
        "index + 1 AS pick_order",
        "pick.location_id",
        "-pick.closeness AS gap_m",
    )


def _grid_cell_id(link_m: int) -> Column:
    """Return the id of the 3D grid cell containing ``point``; its diagonal is under ``link_m``."""
    if link_m < MIN_SITE_LINK_M:
        raise ValueError(f"links must be at least {MIN_SITE_LINK_M} metres long")
    cell_size = 0.999 * chord_limit(link_m) / math.sqrt(3)
    cells_per_axis = math.ceil(2 * EARTH_RADIUS_M / cell_size) + 2
    x, y, z = (floor(col(f"point.{axis}") / cell_size) for axis in "xyz")
    return (z * cells_per_axis + y) * cells_per_axis + x
