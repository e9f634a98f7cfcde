"""Exact spatial searches that scale linearly even in dense areas.

Points are joined on the cells of a global 3D grid. A fixed cell size would approach a cross join
in a dense city, so both searches adapt the cell size to the local density.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    get,
    greatest,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from airshed.functions.geo import to_cartesian, chord_limit, distance_m, z_order
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.ordered import get_top_n_per_key
from airshed.operators.skew import (
    SALT,
    HotKeys,
    lookup_join,
    materialize_if_large,
    salted_join,
)
from airshed.sources.scratch import materialize

# Points per block. Operations within a block may compare all pairs of points.
BLOCK_SIZE = 2048

# Cells with more points than this are split into subcells instead of searched point by point.
DENSE_CELL_THRESHOLD = 128

_AXES = ("x", "y", "z")
_SUBCELLS_PER_AXIS = 4

# A cell of this size has a diagonal under half a metre, which rounds to a distance of zero.
_COLOCATED_CELL_SIDE_M = 0.25


def with_point(df: DataFrame) -> DataFrame:
    """Add ``point``, the Cartesian form of ``latitude`` and ``longitude``."""
    return df.withColumn("point", to_cartesian(col("latitude"), col("longitude")))


def assign_spatial_blocks(points: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Sort points along a Z-order curve and add their ``sequence`` number and ``block``."""
    z_index = z_order(col("latitude"), col("longitude"))
    return materialize(
        points.withColumn("_curve", z_index)
        .orderBy("_curve", *COORDINATE_KEY)
        .withColumn("sequence", monotonically_increasing_id())
        .withColumn("block", block_index(block_size))
        .drop("_curve")
    )


def block_index(block_size: int) -> Column:
    """Return the ``block`` for a ``sequence`` number from :func:`assign_spatial_blocks`."""
    return expr(f"sequence div {block_size:d}").alias("block")


def around(points: DataFrame, query_points: DataFrame, radius_m: int) -> DataFrame:
    """Return points in cells near any query point, a superset of those within ``radius_m``."""
    max_chord = chord_limit(radius_m)
    cell_size = lit(2 * max_chord)
    cells = query_points.select(
        explode(_neighbouring_cell_keys(lit(max_chord), cell_size)).alias("cell")
    ).distinct()
    indexed_points = points.withColumn("cell", _cell_key(cell_size))
    return lookup_join(indexed_points, materialize(cells), ["cell"], "left_semi").drop(
        "cell"
    )


def find_nearest_neighbours(
    points: DataFrame, k: int, max_distance_m: int
) -> DataFrame:
    """Find the ``k`` nearest neighbours of each ``id`` within ``max_distance_m``.

    Returns ``id``, a 1-based ``neighbour_rank``, ``neighbour_id`` and ``distance_m``. Ties go to
    the lower id. Points with identical coordinates share one search, and only their ``k + 1``
    lowest ids can be selected as neighbours.
    """
    points = materialize_if_large(points)
    targets = assign_spatial_blocks(
        with_point(get_top_n_per_key(points, COORDINATE_KEY, ["id"], k + 1))
    )
    query_points = materialize(_compute_search_radii(targets, k, max_distance_m))
    is_colocated = col("radius_m") == 0
    candidates = _find_candidates(
        query_points.filter(~is_colocated), targets, max_distance_m
    ).unionByName(
        _find_colocated_candidates(query_points.filter(is_colocated), targets, k)
    )
    distance = distance_m(
        *map(col, [*COORDINATE_KEY, "target.latitude", "target.longitude"])
    )
    in_radius = (
        candidates.withColumn("distance_m", distance)
        .filter(col("distance_m") <= col("radius_m"))
        .select(*COORDINATE_KEY, col("target.id").alias("neighbour_id"), "distance_m")
    )
    nearest = get_top_n_per_key(
        in_radius, COORDINATE_KEY, ["distance_m", "neighbour_id"], k + 1
    )
    nearest_by_coordinate = nearest.groupBy(*COORDINATE_KEY).agg(
        sort_array(collect_list(struct("distance_m", "neighbour_id"))).alias("closest")
    )
    neighbours = F.filter(
        "closest", lambda neighbour: neighbour["neighbour_id"] != col("id")
    )
    return (
        salted_join(points, nearest_by_coordinate, COORDINATE_KEY)
        .select("id", posexplode(F.slice(neighbours, 1, k)).alias("index", "other"))
        .selectExpr(
            "id",
            "index + 1 AS neighbour_rank",
            "other.neighbour_id",
            "other.distance_m",
        )
    )


def _compute_search_radii(targets: DataFrame, k: int, max_distance_m: int) -> DataFrame:
    """Compute a ``radius_m`` covering ``k`` neighbours per coordinate, up to ``max_distance_m``.

    Any ``k`` other points give an upper bound; adjacent points in Z-order give a tight one.
    """
    adjacent_window = Window.partitionBy("block").orderBy("sequence").rowsBetween(-k, k)
    distances = transform(
        "adjacent",
        lambda other: distance_m(
            *map(col, COORDINATE_KEY), other["latitude"], other["longitude"]
        ),
    )
    return (
        targets.withColumn(
            "adjacent", collect_list(struct(*COORDINATE_KEY)).over(adjacent_window)
        )
        .withColumn("bound", least(get(sort_array(distances), k), lit(max_distance_m)))
        .groupBy(*COORDINATE_KEY)
        .agg(F.min("bound").alias("radius_m"))
    )


def _find_candidates(
    query_points: DataFrame, targets: DataFrame, max_distance_m: int
) -> DataFrame:
    """Find candidate targets for each query point, using cells sized to its search diameter."""
    radius = col("radius_m") + 0.5
    cell_size = F.pow(lit(2.0), col("level"))
    probes = (
        with_point(query_points)
        .withColumn("level", ceil(log2(2 * radius)).cast("int"))
        .withColumn("cell", explode(_neighbouring_cell_keys(radius, cell_size)))
        .drop("point")
    )
    levels = sequence(lit(0), lit(math.ceil(math.log2(2 * max_distance_m + 1))))
    indexed_targets = targets.withColumn("level", explode(levels)).select(
        "level",
        _cell_key(cell_size).alias("cell"),
        struct("id", *COORDINATE_KEY).alias("target"),
    )
    return _join_cells(probes, indexed_targets, "level").select(
        *query_points.columns, "target"
    )


def _find_colocated_candidates(
    query_points: DataFrame, targets: DataFrame, k: int
) -> DataFrame:
    """Find candidate targets for query points with at least ``k`` neighbours at distance zero.

    These neighbours are ranked by id alone. All points in a small enough cube are at distance zero
    from each other, so ids above the cube's ``k + 1`` lowest can be pruned, and its query points
    share one candidate list.
    """
    cube = struct(
        *[
            floor(col("point")[axis] / _COLOCATED_CELL_SIDE_M).alias(axis)
            for axis in _AXES
        ]
    )
    cell_size = lit(1.0)
    id_upper_bounds = (
        get_top_n_per_key(targets.withColumn("cube", cube), ["cube"], ["id"], k + 1)
        .groupBy("cube")
        .agg(when(count("*") > k, F.max("id")).alias("ceiling"))
    )
    cube_points = with_point(query_points).withColumn("cube", cube)
    probes = cube_points.select(
        "cube", explode(_neighbouring_cell_keys(cell_size / 2, cell_size)).alias("cell")
    )
    indexed_targets = targets.select(
        _cell_key(cell_size).alias("cell"),
        struct("id", *COORDINATE_KEY).alias("target"),
    )
    candidates = _join_cells(
        probes.distinct().join(id_upper_bounds, "cube"), indexed_targets
    ).filter(col("ceiling").isNull() | (col("target.id") <= col("ceiling")))
    return salted_join(cube_points, candidates, ["cube"]).select(
        *query_points.columns, "target"
    )


def find_labels_within_radius(
    query_points: DataFrame,
    targets: DataFrame,
    radius_m: int,
    *,
    lowest_only: bool,
    crowded: int = DENSE_CELL_THRESHOLD,
) -> DataFrame:
    """Find the labels of the targets within ``radius_m`` of each query point.

    Sparse cells are searched point by point, and dense cells are split into subcells. A subcell
    needs no further search if its bounding box is out of range, its lowest-labelled target is in
    range, or the query has already matched that label (or a lower one, with ``lowest_only``).
    Only unresolved subcells are split further.

    Args:
        query_points: ``seeker`` (any query id), ``point`` and ``ceiling``, an exclusive upper
            bound on labels. Matches are combined for points with the same id.
        targets: ``point`` and ``label``, which can be of any orderable type.
        radius_m: The maximum distance, in whole metres.
        lowest_only: Return only the lowest label per query id.
        crowded: The maximum number of targets in a cell that is searched point by point.

    Returns:
        Distinct rows of ``seeker`` and ``label``.
    """
    max_chord = chord_limit(radius_m)
    cell_size = 2 * max_chord
    label = col("label")
    matched_label = col("found")
    is_eligible = label < col("ceiling")
    target_in_range = (
        _squared_distance_to_box(col("source"), col("source")) < max_chord**2
    )
    box_in_range = _squared_distance_to_box(col("low"), col("high")) < max_chord**2
    is_redundant = matched_label <= label if lowest_only else matched_label == label

    neighbouring_cells = explode(
        _neighbouring_cell_keys(lit(max_chord), lit(cell_size))
    )
    probes = query_points.select(
        "seeker", "point", "ceiling", neighbouring_cells.alias("cell")
    )
    targets = targets.select("point", "label", _cell_key(lit(cell_size)).alias("cell"))
    matches: list[DataFrame] = []
    while True:
        dense_cells = (
            targets.groupBy("cell")
            .count()
            .filter(col("count") > crowded)
            .select("cell")
        )
        all_sparse = dense_cells.isEmpty()
        sparse_targets = (
            targets if all_sparse else targets.join(dense_cells, "cell", "left_anti")
        )
        sources = sparse_targets.withColumnRenamed("point", "source")
        matches.append(
            _join_cells(probes, sources).filter(is_eligible & target_in_range)
        )
        if all_sparse:
            return _reduce_matches(matches, lowest_only)

        cell_size /= _SUBCELLS_PER_AXIS
        subcell_key = xxhash64(
            "cell", _cell_key(lit(cell_size)), *([] if lowest_only else [label])
        )
        targets = materialize(
            salted_join(targets, dense_cells, ["cell"]).withColumn("part", subcell_key)
        )
        candidates = _join_cells(
            probes, materialize(_summarize_subcells(targets))
        ).filter(is_eligible & box_in_range)
        matches = [
            materialize(
                _reduce_matches(
                    [*matches, candidates.filter(target_in_range)], lowest_only
                )
            )
        ]

        unresolved = candidates.filter(~target_in_range).join(
            matches[0].toDF("finder", "found"),
            [col("finder") == col("seeker"), is_redundant],
            "left_anti",
        )
        probes = materialize(
            unresolved.selectExpr("seeker", "point", "ceiling", "part AS cell")
        )
        targets = targets.selectExpr("point", "label", "part AS cell").join(
            probes.select("cell").distinct(), "cell", "left_semi"
        )


def _reduce_matches(matches: list[DataFrame], lowest_only: bool) -> DataFrame:
    all_matches = reduce(
        DataFrame.union, [df.select("seeker", "label") for df in matches]
    )
    if lowest_only:
        return all_matches.groupBy("seeker").agg(F.min("label").alias("label"))
    return all_matches.distinct()


def _summarize_subcells(targets: DataFrame) -> DataFrame:
    """Return each subcell's bounds (``low``, ``high``), lowest ``label`` and its ``source``."""
    corners = [
        struct(*[agg_func(f"point.{axis}").alias(axis) for axis in _AXES]).alias(name)
        for name, agg_func in (("low", F.min), ("high", F.max))
    ]
    min_label_target = F.min(struct("label", col("point").alias("source"))).alias(
        "best"
    )
    subcells = targets.groupBy("cell", "part").agg(*corners, min_label_target)
    return subcells.select("cell", "part", "low", "high", "best.*")


def _join_cells(probes: DataFrame, targets: DataFrame, *extra_keys: str) -> DataFrame:
    hot_keys = HotKeys.of(probes, [*extra_keys, "cell"])
    # Force a sort-merge join: size estimates ignore exploded rows, so auto-broadcast is unsafe.
    return (
        hot_keys.salt(probes)
        .join(hot_keys.replicate(targets).hint("merge"), hot_keys.salted_keys)
        .drop(SALT)
    )


def _squared_distance_to_box(low: Column, high: Column) -> Column:
    """Return the squared Euclidean distance from ``point`` to a box (a point if low == high)."""
    point = col("point")
    deltas = [greatest(low[a] - point[a], point[a] - high[a], lit(0.0)) for a in _AXES]
    return sum(delta * delta for delta in deltas)


def _cell_key(cell_size: Column) -> Column:
    """Hash the cell containing ``point``. Hash collisions only add candidates."""
    return xxhash64(*[floor(col("point")[axis] / cell_size) for axis in _AXES])


def _neighbouring_cell_keys(radius: Column, cell_size: Column) -> Column:
    """Return the keys of up to eight cells covering ``radius`` around ``point``.

    ``radius`` must be at most half of ``cell_size``.
    """
    xs, ys, zs = (
        [floor((col("point")[axis] + sign * radius) / cell_size) for sign in (-1, 1)]
        for axis in _AXES
    )
    return array_distinct(
        array(*[xxhash64(x, y, z) for x in xs for y in ys for z in zs])
    )
