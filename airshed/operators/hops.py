"""Minimum hop count to an anchor in a graph that connects any two points within a given radius.

Edges are never materialized, because in a dense city they would cover all pairs. Each iteration
runs breadth-first search (BFS) to convergence in memory within blocks of nearby points, then uses
one spatial join to propagate updates across block boundaries. The number of Spark iterations thus
depends on how many blocks a path crosses, not on its hop count. An iteration searches only updated
blocks, probes only around changed points, and writes only the changes.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from airshed.functions.geo import chord_limit
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.proximity import (
    BLOCK_SIZE,
    around,
    block_index,
    assign_spatial_blocks,
    find_labels_within_radius,
    with_point,
)
from airshed.sources.scratch import materialize

# Sentinel used instead of null during the search, because pandas would cast nullable IDs to floats.
_UNREACHED = 2**31 - 1

# The label log is compacted into one DataFrame when it has more than this many entries.
_MAX_LOG_LENGTH = 12


def compute_hops_to_anchors(
    locations: DataFrame, radius_m: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return each location's minimum ``hops`` to an anchor, breaking ties by lowest ``anchor_id``.

    ``locations`` has coordinates and an ``anchor_id``, which is null for non-anchors.
    Anchors and locations that cannot reach one are excluded from the result.
    """
    indexed = assign_spatial_blocks(with_point(locations), block_size)
    points = indexed.select("sequence", "block", "point")

    def run_bfs(block: pd.DataFrame) -> pd.DataFrame:
        return _search_block(block, chord_limit(radius_m))

    # Labels only decrease, so a point's current label is the minimum logged by any iteration.
    anchor_label = struct(lit(0).alias("hops"), "anchor_id").alias("label")
    updates = indexed.where(col("anchor_id").isNotNull()).select(
        "sequence", anchor_label
    )
    label_log = [updates]
    while not updates.isEmpty():
        change_flags = updates.select("sequence", lit(True).alias("changed"))
        active_blocks = updates.select(block_index(block_size)).distinct()
        active_points = _with_current_label(
            points.join(active_blocks, "block", "left_semi"), label_log
        )
        state = active_points.join(change_flags, "sequence", "left").fillna(
            {"changed": False}
        )
        state = state.select("sequence", "block", "point.*", "label.*", "changed")
        frontier = materialize(
            state.groupBy("block").applyInPandas(run_bfs, state.schema)
        )
        label_log.append(
            frontier.select("sequence", struct("hops", "anchor_id").alias("label"))
        )

        next_label = struct((col("hops") + 1).alias("hops"), "anchor_id").alias("label")
        candidates = frontier.select(struct("x", "y", "z").alias("point"), next_label)
        nearby_points = materialize(
            _with_current_label(around(points, candidates, radius_m), label_log)
        )
        query_points = nearby_points.selectExpr(
            "sequence AS seeker", "point", "label AS ceiling"
        )
        matches = find_labels_within_radius(
            query_points, candidates, radius_m, lowest_only=True
        )
        updates = materialize(matches.withColumnRenamed("seeker", "sequence"))
        label_log.append(updates)
        if len(label_log) > _MAX_LOG_LENGTH:
            label_log = [
                materialize(_get_min_labels(reduce(DataFrame.union, label_log)))
            ]
    reachable = indexed.select("sequence", *COORDINATE_KEY).join(
        _get_min_labels(reduce(DataFrame.union, label_log)), "sequence"
    )
    return reachable.select(*COORDINATE_KEY, "label.*").where(col("hops") > 0)


def _get_min_labels(labels: DataFrame) -> DataFrame:
    return labels.groupBy("sequence").agg(F.min("label").alias("label"))


def _with_current_label(points: DataFrame, label_log: list[DataFrame]) -> DataFrame:
    """Add the current ``label`` to the given subset of points."""
    logged_labels = reduce(DataFrame.union, label_log).join(
        points, "sequence", "left_semi"
    )
    unreached = struct(
        lit(_UNREACHED).alias("hops"), lit(0).cast("long").alias("anchor_id")
    )
    labelled_points = points.join(_get_min_labels(logged_labels), "sequence", "left")
    return labelled_points.withColumn("label", coalesce("label", unreached))


def _search_block(block: pd.DataFrame, max_chord: float) -> pd.DataFrame:
    """Propagate changed labels through one block with BFS and return all changed rows."""
    points = block[["x", "y", "z"]].to_numpy()
    hops, anchor_ids, changed = (
        block[c].to_numpy(copy=True) for c in ("hops", "anchor_id", "changed")
    )
    pending = changed.copy()
    while pending.any():
        level = hops[pending].min()
        frontier = np.flatnonzero(pending & (hops == level))
        frontier = frontier[np.argsort(anchor_ids[frontier])]
        pending[frontier] = False

        targets = np.flatnonzero(hops > level)
        adjacency = (
            sum((axis[targets, None] - axis[frontier]) ** 2 for axis in points.T)
            < max_chord**2
        )
        candidate_ids = anchor_ids[frontier[adjacency.argmax(axis=1)]]
        should_update = adjacency.any(axis=1) & (
            (hops[targets] > level + 1) | (anchor_ids[targets] > candidate_ids)
        )
        updated = targets[should_update]
        hops[updated], anchor_ids[updated] = level + 1, candidate_ids[should_update]
        pending[updated] = changed[updated] = True
    return block.assign(hops=hops, anchor_id=anchor_ids, changed=changed)[changed]
