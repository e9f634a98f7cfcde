"""Brute-force checks of spatial and graph operators on clusters, chains, poles and the date line."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from airshed.analytics import maps, siting
from airshed.operators.components import with_component
from airshed.operators.hops import compute_hops_to_anchors
from airshed.operators.proximity import find_labels_within_radius, with_point
from tests.building import make_reading
from tests.comparing import rows

POSITIONS_SCHEMA = "location_id bigint, latitude double, longitude double"


def generate_edge_case_points() -> np.ndarray:
    rng = np.random.default_rng(4)
    points = np.concatenate(
        [
            rng.normal((40, -90), 0.03, (500, 2)),
            rng.normal((40.1, -90), 0.000004, (60, 2)),
            rng.normal((40.1, -90), 0.0000015, (150, 2)),
            np.tile((40.0, -90.05), (50, 1)),
            np.column_stack([np.zeros(80), np.linspace(179.85, 180.15, 80)]),
            np.column_stack([rng.uniform(89.95, 90, 30), rng.uniform(-180, 180, 30)]),
            [(90, 0), (90, 120), (0, 180), (-33, 151)],
        ]
    )
    points[:, 1] = np.where(points[:, 1] > 180, points[:, 1] - 360, points[:, 1])
    return rng.permutation(points)


def compute_haversine_distances(points: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(points).T
    hav_dlat, hav_dlon = (
        np.sin((angle[:, None] - angle) / 2) ** 2 for angle in (lat, lon)
    )
    haversine = hav_dlat + np.outer(np.cos(lat), np.cos(lat)) * hav_dlon
    return np.floor(
        2 * 6_371_000 * np.arcsin(np.sqrt(haversine.clip(max=1))) + 0.5
    ).astype(int)


def label_connected_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while (
        (min_neighbor_labels := np.where(adjacency, labels, len(adjacency)).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_neighbor_labels)
    return labels


@pytest.fixture(scope="module")
def points() -> np.ndarray:
    return generate_edge_case_points()


@pytest.fixture
def positions(make, points):
    return make.frame(POSITIONS_SCHEMA, [(n, *point) for n, point in enumerate(points)])


def test_nearest_stations_match_brute_force(positions, points, tiny_tasks):
    expected = []
    for station_id, distances in enumerate(compute_haversine_distances(points)):
        neighbors = sorted(
            (d, other_id)
            for other_id, d in enumerate(distances)
            if other_id != station_id and d <= 10_000
        )
        expected += [
            (station_id, rank, other_id, d)
            for rank, (d, other_id) in enumerate(neighbors[:3], 1)
        ]
    assert rows(siting.nearest_stations(positions)) == expected


def test_site_clusters_match_brute_force(positions, points):
    site_ids = label_connected_components(compute_haversine_distances(points) <= 500)
    expected = [
        (n, site_ids[n], (site_ids == site_ids[n]).sum()) for n in range(len(points))
    ]
    assert rows(siting.cluster_sites(positions)) == expected


@pytest.mark.parametrize("lowest_only", [True, False])
def test_radius_search_is_exact_in_dense_cells(positions, points, lowest_only):
    points_df = with_point(positions)
    queries_df = points_df.selectExpr(
        "location_id AS seeker", "point", "30L AS ceiling"
    )
    candidates_df = points_df.selectExpr("point", "location_id div 20 AS label")
    matches_df = find_labels_within_radius(
        queries_df, candidates_df, 1_500, lowest_only=lowest_only, crowded=4
    )
    expected = []
    for query_id, distances in enumerate(compute_haversine_distances(points)):
        labels = sorted(
            {label for label in np.flatnonzero(distances <= 1_500) // 20 if label < 30}
        )
        expected += [
            (query_id, label) for label in (labels[:1] if lowest_only else labels)
        ]
    assert rows(matches_df) == expected


def test_hop_counts_match_bfs_across_block_boundaries(make, points):
    points = np.unique(points, axis=0)
    adjacency = compute_haversine_distances(points) <= 1_200
    anchors = {*range(3, len(points), 97)}
    labels, frontier, hops = {n: (0, n) for n in anchors}, anchors, 0
    while frontier:
        hops += 1
        next_frontier = {
            *np.flatnonzero(adjacency[list(frontier)].any(axis=0)).tolist()
        } - {*labels}
        labels |= {
            n: (hops, min(labels[f][1] for f in frontier if adjacency[n, f]))
            for n in next_frontier
        }
        frontier = next_frontier
    assert hops > 10

    # IDs above 2^53 expose precision loss from any intermediate cast to floating point.
    input_rows = [
        (*point, 2**60 + n if n in anchors else None) for n, point in enumerate(points)
    ]
    points_df = make.frame(
        "latitude double, longitude double, anchor_id bigint", input_rows
    )
    expected = [
        (*points[n], h, 2**60 + anchor) for n, (h, anchor) in labels.items() if h > 0
    ]
    assert rows(compute_hops_to_anchors(points_df, 1_200, block_size=100)) == sorted(
        expected
    )


def test_station_colocated_with_anchor_is_one_hop_from_lowest_anchor_id_in_range(make):
    positions_df = make.frame(
        POSITIONS_SCHEMA, [(1, 0.01, 0.0), (2, 0, 0), (3, 0, 0), (4, 0, 0), (5, 9, 9)]
    )
    anchor_sensors = [(n, name) for n in (1, 2, 3) for name in siting.ANCHOR_PARAMETERS]
    sensors_df = make.frame(
        "location_id bigint, parameter_name string", [*anchor_sensors, (4, "pm25")]
    )
    hops_df = siting.calibration_hops(positions_df, sensors_df)
    assert rows(hops_df) == [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 1, 1),
        (5, None, None),
    ]


def test_core_stations_match_farthest_point_sampling(
    make, positions, points, tiny_tasks
):
    colocated_ids = np.flatnonzero((points == (40.0, -90.05)).all(axis=1))[:3].tolist()
    stations_by_state = {
        "Small": colocated_ids,
        "Large": sorted(set(range(len(points))) - set(colocated_ids)),
    }
    distances = compute_haversine_distances(points)
    expected = []
    for state, stations in stations_by_state.items():
        selections = [(stations[0], None)]
        while len(selections) < min(10, len(stations)):
            selected_ids = [station for station, _ in selections]
            candidates = [
                (other, distances[other, selected_ids].min())
                for other in stations
                if other not in selected_ids
            ]
            selections.append(max(candidates, key=lambda candidate: candidate[1]))
        expected += [
            (state, order, *selection) for order, selection in enumerate(selections, 1)
        ]
    network = make.network(
        {
            n: (None, state)
            for state in stations_by_state
            for n in stations_by_state[state]
        }
    )
    assert rows(siting.core_stations(positions, network.locations)) == sorted(expected)


def test_connected_components_of_chains_and_stars_spanning_many_blocks(
    make, tiny_tasks
):
    node_ids = np.random.default_rng(1).permutation(400)
    edges = [*zip(node_ids[:199], node_ids[1:200], strict=True)]
    edges += [(node_ids[200], leaf) for leaf in node_ids[201:330]]
    edges += [(node_ids[n], node_ids[n + 1]) for n in range(330, 390, 2)] + [
        (node_ids[395], node_ids[395])
    ]
    adjacency = np.eye(400, dtype=bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True

    nodes_df = make.frame("node bigint", [(n,) for n in range(400)])
    components_df = with_component(
        nodes_df, make.frame("node bigint, other bigint", edges)
    )
    min_nodes_df = components_df.groupBy("component").agg(F.min("node").alias("lowest"))
    assert rows(
        components_df.join(min_nodes_df, "component"), "node", "lowest"
    ) == list(enumerate(label_connected_components(adjacency)))


def make_sensors_at_points(make, *points):
    sensor_rows = [
        {"sensor_id": n, "latest_lat": lat, "latest_lon": lon}
        for n, (lat, lon) in enumerate(points)
    ]
    return make.table("sensors", sensor_rows)


def test_grid_wraps_around_date_line_and_pole(make):
    sensors_df = make_sensors_at_points(make, (0.0, 179.9), (0.0, -180.0), (89.9, 0.0))
    readings_df = make.table(
        "measurements", [make_reading(n, 0, 10.0 * (n + 1)) for n in range(3)]
    )
    surface_df = maps.grid_surface(readings_df, sensors_df)
    near_weight = 1 / 1_000**2
    far_weight = 1 / 11_119**2
    assert rows(surface_df.filter("node_lat = 0")) == [
        (
            0,
            -180,
            2,
            pytest.approx(
                (20 * near_weight + 10 * far_weight) / (near_weight + far_weight)
            ),
        ),
        (0, 179.75, 1, pytest.approx(10)),
    ]
    polar_points = np.array(
        [(89.9, 0), *[(89.75, column / 4) for column in range(-720, 720)]]
    )
    assert (
        surface_df.filter("node_lat > 0").count()
        == (compute_haversine_distances(polar_points)[0, 1:] <= 25_000).sum()
    )


def test_smoke_event_is_tracked_across_date_line(make):
    sensors_df = make_sensors_at_points(
        make, (0.2, 179.7), (-0.2, 180.0), (-0.7, -179.2)
    )
    smoke_readings = [
        make_reading(0, 0, 60.0),
        make_reading(1, 1, 90.0),
        make_reading(2, 2, 70.0),
        make_reading(2, 4, 56.0),
    ]
    events_df = maps.smoke_events(
        make.table("measurements", [*smoke_readings, make_reading(2, 3, 55.4)]),
        sensors_df,
    )
    assert rows(events_df.drop("first_day", "last_day")) == [
        (-2, -359, 1, 1, 56),
        (0, 359, 3, 3, 90),
    ]
