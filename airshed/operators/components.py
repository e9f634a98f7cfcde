"""Connected components by randomised contraction.

Each iteration finds components in memory within bounded partitions of edges, then merges every node
into the node with the lowest random priority that it is known to reach. This shrinks any graph by a
constant factor, so the iteration count is logarithmic in graph size regardless of diameter
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from airshed.operators.skew import rows_per_task, salted_join
from airshed.sources.scratch import materialize


def with_component(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``component``, the representative node of each node's connected component.

    ``nodes`` must be distinct and have the bigint column ``node``; ``edges`` has ``node`` and
    ``other``. Fewer iterations are needed if adjacent nodes tend to have numerically close IDs.
    """
    labelled_nodes = nodes.join(
        _find_connected_components(edges, seed=0), "node", "left"
    )
    return labelled_nodes.withColumn("component", coalesce("component", "node"))


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, for an in-memory edge list."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((compressed := roots[roots]) != roots).any():
            roots = compressed
    return roots


def _find_connected_components(edges: DataFrame, seed: int) -> DataFrame:
    endpoints = [
        least("node", "other").alias("node"),
        greatest("node", "other").alias("other"),
    ]
    edges = materialize(
        edges.filter(col("node") != col("other")).select(*endpoints).distinct()
    )
    num_partitions = math.ceil(edges.count() / rows_per_task(edges.sparkSession))
    edges = edges.repartitionByRange(max(num_partitions, 1), "node", "other")
    priorities = {
        f"{name}_priority": xxhash64(name, lit(seed)) for name in ("node", "other")
    }
    local_components = edges.withColumns(priorities).mapInArrow(
        _find_local_components, "node bigint, component bigint"
    )
    if num_partitions <= 1:
        return local_components

    local_components = materialize(local_components)
    parent = min_by("component", xxhash64("component", lit(seed)))
    parents = materialize(local_components.groupBy("node").agg(parent.alias("parent")))
    contracted_edges = salted_join(
        local_components.join(parents, "node")
        .select(col("parent").alias("node"), "component")
        .distinct(),
        parents.toDF("component", "other"),
        ["component"],
    )
    roots = _find_connected_components(contracted_edges, seed + 1).toDF(
        "parent", "root"
    )
    resolved = salted_join(parents, roots, ["parent"], "left")
    return materialize(
        resolved.select("node", coalesce("root", "parent").alias("component"))
    )


def _find_local_components(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each node in a partition to the lowest-priority node in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    endpoints = np.concatenate([edges["node"], edges["other"]])
    priorities = np.concatenate([edges["node_priority"], edges["other_priority"]])
    nodes, first_index, node_index = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    priority_order = np.argsort(priorities[first_index], kind="stable")
    nodes = nodes[priority_order]
    node_index = np.argsort(priority_order)[node_index]
    roots = find_component_roots(len(nodes), *np.split(node_index, 2))
    yield pa.record_batch({"node": nodes, "component": nodes[roots]})
