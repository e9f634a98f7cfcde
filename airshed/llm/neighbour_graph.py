"""Approximate nearest-neighbour graph by inner product, built with NN-descent.

A neighbour of a neighbour is likely to be a neighbour (Dong, Charikar and Li, 2011). The graph is
initialised with the nearest neighbours within random groups. Each iteration joins every node's
*neighbourhood* (its forward and reverse neighbours) to their vectors. Members of a neighbourhood
become candidates for each other, and every node keeps its highest-scoring candidates.

Nodes are hash-partitioned into shards of bounded size, and edges stay within a shard. An iteration
therefore shuffles each vector once, rather than once per neighbourhood that contains it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from airshed.llm import arrays, frames

_EDGES_SCHEMA = "shard int, node long, neighbours array<int>, replaced long"
_COMPONENTS_PER_SHARD = 2**22
# Row indices within a shard fit in 16 bits, so a candidate edge and its score sort as one integer.
_MAX_NODES_PER_SHARD = 60_000
_MIN_NODES_PER_SHARD = 4_000
_INITIAL_GROUP_SIZE_FACTOR = 16
_NEIGHBOURHOOD_BATCH_SIZE = 32
_CANDIDATE_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class NeighbourGraph:
    """A nearest-neighbour graph, sharded for use by Spark tasks.

    Attributes:
        nodes: ``shard, node, vector, neighbours``. Each neighbour is a row index into the shard's
            nodes, sorted by ascending id.
        shards: The number of shards. :func:`shard_of` maps a node to its shard.
    """

    nodes: DataFrame
    shards: int


def shard_of(node: str, shards: int) -> Column:
    """Return the shard id for the given node column."""
    return pmod(xxhash64(node), lit(shards)).cast("int").alias("shard")


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return arrays.flatten_lists(vectors)[0].astype(np.float64).reshape(len(vectors), -1)


def top_k_per_group(
    group_ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of each group's top ``count`` distinct nodes, and the group offsets.

    Results are ordered by ascending group id, then descending score, then node id. For duplicate
    (group, node) pairs, only the first row is considered.
    """
    group_ids = pd.factorize(group_ids, sort=True)[0]
    nodes = pd.factorize(nodes, sort=True)[0]
    rows = np.unique(group_ids << 32 | nodes, return_index=True)[1]
    groups = np.split(rows, np.flatnonzero(arrays.run_start_mask(group_ids[rows])))
    top_rows = [
        group[np.argsort(-scores[group], kind="stable")[:count]] for group in groups
    ]
    return np.concatenate(top_rows), np.cumsum([len(group) for group in top_rows])


def build_graph(
    points: DataFrame, degree: int = 32, tolerance: float = 0.3
) -> NeighbourGraph:
    """Build a graph with ``degree`` neighbours per node from distinct ``node, vector`` rows.

    NN-descent stops once the fraction of edges replaced in an iteration is at most ``tolerance``.
    The graph is only used to guide a search, so full convergence is unnecessary.
    """
    size, dimension = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    max_shard_size = min(_MAX_NODES_PER_SHARD, _COMPONENTS_PER_SHARD / (dimension or 1))
    parallelism = points.sparkSession.sparkContext.defaultParallelism
    shards = max(
        math.ceil(size / max_shard_size),
        min(parallelism, size // _MIN_NODES_PER_SHARD),
        1,
    )
    points = points.select(shard_of("node", shards), "node", "vector")

    initial = group_by_shard(points, shards).applyInArrow(
        lambda rows: _init_edges(rows, degree), _EDGES_SCHEMA
    )
    links = frames.materialise(initial)
    while (links.agg(F.sum("replaced")).first()[0] or 0) > tolerance * size * degree:
        cogrouped = group_by_shard(links, shards).cogroup(
            group_by_shard(points, shards)
        )
        links = frames.materialise(cogrouped.applyInArrow(_local_join, _EDGES_SCHEMA))
    nodes = points.join(links.select("node", "neighbours"), "node")
    return NeighbourGraph(frames.materialise(nodes), shards)


def group_by_shard(rows: DataFrame, shards: int) -> GroupedData:
    """Group rows by shard with one task per shard, preventing Spark from coalescing small partitions."""
    return rows.repartitionById(shards, "shard").groupBy("shard")


def neighbour_matrix(links: pa.Table) -> np.ndarray:
    """Return a complete shard's neighbour lists as a matrix with one row per node."""
    return arrays.flatten_lists(links["neighbours"])[0].reshape(len(links), -1)


def build_neighbourhoods(neighbours: np.ndarray) -> np.ndarray:
    """Return each node's sorted neighbourhood, padded to a fixed length with the node itself."""
    size, degree = neighbours.shape
    neighbourhoods = np.repeat(
        np.arange(size, dtype=np.int32)[:, None], 2 * degree + 1, axis=1
    )
    neighbourhoods[:, :degree] = neighbours
    # Hub nodes have many reverse neighbours, so randomly sample at most `degree` of them.
    sources = np.random.default_rng(0).permutation(size)
    edges = np.sort(
        neighbours[sources].astype(np.int64) << 16 | np.arange(size)[:, None], None
    )
    ranks = arrays.concat_ranges(0, np.bincount(edges >> 16))
    edges = edges[ranks < degree]
    ranks = ranks[ranks < degree]
    neighbourhoods[edges >> 16, degree + ranks] = sources[edges & 0xFFFF]
    return np.sort(neighbourhoods, axis=1)


def select_entry_points(neighbourhoods: np.ndarray, count: int) -> np.ndarray:
    """Select ``count`` random entry points, plus extras so every node is within three hops of one.

    A tight cluster may have no incoming edges, in which case it needs its own entry point.
    """
    shuffled_nodes = np.random.default_rng(0).permutation(len(neighbourhoods))
    min_rank = np.argsort(shuffled_nodes).astype(np.int32)
    for _ in range(3):
        min_rank = min_rank[neighbourhoods].min(axis=1)
    return np.union1d(shuffled_nodes[:count], shuffled_nodes[min_rank])


def _to_scaled_float32(vectors: pa.ChunkedArray) -> np.ndarray:
    """Scale vectors so products cannot overflow, then cast to float32, which suffices to pick edges."""
    matrix = as_matrix(vectors)
    matrix /= max(matrix.max(), -matrix.min())
    return matrix.astype(np.float32)


def _init_edges(points: pa.Table, degree: int) -> pa.Table:
    """Initialise edges from each node's nearest in-group neighbours over two random partitionings."""
    points = points.sort_by("node")
    matrix = _to_scaled_float32(points["vector"])
    size = len(points)
    num_groups = max(size // (_INITIAL_GROUP_SIZE_FACTOR * degree), 1)
    degree = min(degree, size - 1)
    candidates = []
    for seed in range(2):
        for group in np.array_split(
            np.random.default_rng(seed).permutation(size), num_groups
        ):
            scores = matrix[group] @ matrix[group].T
            np.fill_diagonal(scores, -np.inf)
            top_indices = np.argpartition(-scores, degree, axis=1)[:, :degree]
            top_scores = np.take_along_axis(scores, top_indices, axis=1)
            candidates.append(
                _pack_candidates(group[:, None], group[top_indices], top_scores).ravel()
            )
    neighbours, _ = _top_candidates(np.concatenate(candidates), size, degree)
    return _to_edges_table(points, neighbours, np.full(size, degree))


def _local_join(links: pa.Table, points: pa.Table) -> pa.Table:
    """Update edges with the pairs in each neighbourhood that outscore a node's current worst neighbour."""
    links = links.sort_by("node")
    matrix = _to_scaled_float32(points.sort_by("node")["vector"])
    previous = neighbour_matrix(links)
    size, degree = previous.shape
    if not degree:
        return links
    scores = np.stack(
        [np.einsum("ij,ij->i", matrix, matrix[indices]) for indices in previous.T],
        axis=1,
    )
    neighbours = previous
    min_scores = scores.min(axis=1)
    node_indices = np.arange(size)[:, None]
    neighbourhoods = build_neighbourhoods(previous)
    candidates = []
    num_buffered = 0
    width = neighbourhoods.shape[1]
    for start in range(0, size, _NEIGHBOURHOOD_BATCH_SIZE):
        members = neighbourhoods[start : start + _NEIGHBOURHOOD_BATCH_SIZE]
        member_vectors = matrix[members]
        products = member_vectors @ member_vectors.transpose(0, 2, 1).copy()
        improved = np.flatnonzero(products > min_scores[members][:, :, None])
        sources = members.ravel()[improved // width]
        targets = members[improved // width**2, improved % width]
        candidates.append(
            _pack_candidates(sources, targets, products.ravel()[improved])[
                sources != targets
            ]
        )
        num_buffered += len(candidates[-1])
        if (
            num_buffered >= _CANDIDATE_BATCH_SIZE
            or start + _NEIGHBOURHOOD_BATCH_SIZE >= size
        ):
            current_edges = _pack_candidates(node_indices, neighbours, scores).ravel()
            neighbours, scores = _top_candidates(
                np.concatenate([current_edges, *candidates]), size, degree
            )
            min_scores = scores.min(axis=1)
            candidates = []
            num_buffered = 0
    num_retained = (
        np.diff(np.sort(np.hstack([previous, neighbours]), axis=1)) == 0
    ).sum(axis=1)
    return _to_edges_table(links, neighbours, degree - num_retained)


def _pack_candidates(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Pack candidate edges into integers that sort by source, then target, then descending score."""
    score_keys = _flip_float_order(scores.view(np.uint32))
    return (
        sources.astype(np.uint64) << 48 | targets.astype(np.uint64) << 32 | score_keys
    )


def _flip_float_order(bits: np.ndarray) -> np.ndarray:
    """Map float bit patterns to integers that sort in reverse order. The mapping is its own inverse."""
    return np.where(bits >> 31, bits, bits ^ 0x7FFFFFFF)


def _top_candidates(
    candidates: np.ndarray, size: int, degree: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's top ``degree`` distinct candidates and their scores."""
    candidates.sort()
    candidates = candidates[arrays.run_start_mask(candidates >> 32)]
    candidates = (
        candidates >> 48 << 48
        | (candidates & 0xFFFFFFFF) << 16
        | candidates >> 32 & 0xFFFF
    )
    candidates.sort()
    starts = np.searchsorted(candidates, np.arange(size, dtype=np.uint64) << 48)
    top_edges = candidates[starts[:, None] + np.arange(degree)]
    scores = _flip_float_order((top_edges >> 16).astype(np.uint32)).view(np.float32)
    return (top_edges & 0xFFFF).astype(np.int32), scores


def _to_edges_table(
    nodes: pa.Table, neighbours: np.ndarray, num_replaced: np.ndarray
) -> pa.Table:
    adjacency = arrays.to_list_array(
        neighbours.ravel(), np.arange(len(nodes) + 1) * neighbours.shape[1]
    )
    columns = [nodes["shard"], nodes["node"], adjacency, num_replaced]
    return pa.table(columns, ["shard", "node", "neighbours", "replaced"])
