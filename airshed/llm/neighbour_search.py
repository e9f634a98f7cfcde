"""Approximate nearest neighbour search by inner product, using beam search on a neighbour graph.

Queries are joined to every graph shard in blocks of bounded size. Within a shard, each query keeps
a *beam* of the best nodes seen so far and expands the neighbourhoods of unvisited beam nodes until
none remain. Per-shard results are then merged, so a search takes one join regardless of hop count.

Every run measures recall against brute-force results for a bounded sample of the queries. The beam
width doubles until the sample reaches the target recall, and that width is used for all queries.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    exists,
    explode,
    forall,
    lit,
    row_number,
    sequence,
    size,
    xxhash64,
    zip_with,
)

from airshed.llm import arrays, frames
from airshed.llm.neighbour_graph import (
    NeighbourGraph,
    as_matrix,
    top_k_per_group,
    build_graph,
    group_by_shard,
    build_neighbourhoods,
    select_entry_points,
    neighbour_matrix,
    shard_of,
)
from airshed.operators.ordered import get_top_n_per_key
from airshed.operators.skew import lookup_join
from airshed.sources.scratch import scratch_scope

RECALL_SAMPLE_SIZE = 200

_RESULT_SCHEMA = "query_id long, nodes array<long>, scores array<double>"
_BEAM_PER_ENTRY = 16
_PLACES_PER_VISIT = 4
_QUERY_COMPONENTS_PER_TASK = 2**21

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SearchResult:
    """The result of a nearest neighbour search.

    Attributes:
        rows: ``query_id, rank, vec_id, score``, ranked by descending score, then ascending id.
        recall: Fraction of the sampled queries' true neighbours that were found.
        beam: Final beam width, summed over all shards.
    """

    rows: DataFrame
    recall: float
    beam: int


class VectorIndex:
    """An index over ``vec_id, embedding`` rows that finds each query's ``count`` nearest neighbours.

    Both indexed rows and queries are dropped if the id is null, or if the vector is null, all zeros,
    has a null or non-finite component, or differs from the most common dimension. Rows are
    deduplicated by id, keeping the smallest vector. Other columns are ignored.

    Identical vectors share one graph node. Ties are broken by ascending id, so each node stores only
    its first ``count + 1`` ids; the rest can never appear in a result.
    """

    def __init__(self, embeddings: DataFrame, count: int, degree: int = 32) -> None:
        dim_counts = (
            _filter_valid_embeddings(embeddings)
            .groupBy(size("vector").alias("length"))
            .count()
        )
        most_common = dim_counts.orderBy(desc("count"), "length").first()
        self._dimension = most_common["length"] if most_common else 0
        self._count = count
        first_ids = get_top_n_per_key(
            self._one_per_id(embeddings), ["vector"], ["vec_id"], count + 1
        )
        self._points = frames.materialise(
            first_ids.groupBy("vector").agg(
                F.min("vec_id").alias("node"), collect_list("vec_id").alias("ids")
            )
        )
        self._graph = build_graph(self._points, degree)

    def search(
        self,
        queries: DataFrame,
        beam: int = 256,
        target_recall: float = 0.95,
        max_width: int = 16_384,
    ) -> SearchResult:
        """Return up to ``count`` nearest neighbours per query, excluding the query's own id.

        ``queries`` has the columns ``vec_id, embedding``. The initial ``beam`` width is divided among
        the shards. Raises ``RuntimeError`` if ``target_recall`` is not reached within a per-shard
        beam width of ``max_width``. The result is empty if there are no queries or candidates.
        """
        with scratch_scope() as scope:
            valid_df = self._one_per_id(queries).withColumnRenamed("vec_id", "query_id")
            result = self._widening_search(
                frames.materialise(valid_df), beam, target_recall, max_width
            )
            log.info("a beam of %d gave a recall of %.3f", result.beam, result.recall)
            with scope.outside():
                return replace(result, rows=frames.materialise(result.rows))

    def _widening_search(
        self, queries: DataFrame, beam: int, target_recall: float, max_width: int
    ) -> SearchResult:
        sample_df = frames.materialise(
            queries.orderBy(xxhash64("query_id")).limit(RECALL_SAMPLE_SIZE)
        )
        ground_truth = frames.materialise(
            self._ranked(self._scan(sample_df), sample_df)
        )

        shards = self._graph.shards
        width = max(math.ceil(beam / shards), 2 * (self._count + 1))
        while True:
            recall = _recall(
                self._ranked(self._walk(sample_df, width), sample_df), ground_truth
            )
            if recall >= target_recall:
                rows = self._ranked(self._walk(queries, width), queries)
                return SearchResult(rows, recall, width * shards)
            if 2 * width > max_width:
                raise RuntimeError(
                    f"recall is only {recall:.3f} with a beam of {width * shards}"
                )
            width *= 2

    def _one_per_id(self, embeddings: DataFrame) -> DataFrame:
        valid_df = _filter_valid_embeddings(embeddings).filter(
            size("vector") == self._dimension
        )
        return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))

    def _walk(self, queries: DataFrame, width: int) -> DataFrame:
        """Return each query's top nodes across all shards, independently of the other queries."""
        num_queries = queries.count()
        shards = self._graph.shards
        top_k = 2 * (self._count + 1)
        num_blocks = max(
            math.ceil(
                num_queries * (self._dimension + top_k) / _QUERY_COMPONENTS_PER_TASK
            ),
            1,
        )
        num_tasks = num_blocks * shards
        first_task = shard_of("query_id", num_blocks) * shards
        task_queries = queries.withColumn(
            "shard", explode(sequence(first_task, first_task + shards - 1))
        )
        task_ids = sequence("shard", lit(num_tasks - 1), lit(shards))
        task_nodes = self._graph.nodes.withColumn("shard", explode(task_ids))
        cogrouped = group_by_shard(task_queries, num_tasks).cogroup(
            group_by_shard(task_nodes, num_tasks)
        )
        results = cogrouped.applyInArrow(
            lambda a, b: _search_shard(a, b, width, top_k), _RESULT_SCHEMA
        )
        grouped = group_by_shard(
            results.select("*", shard_of("query_id", num_tasks)), num_tasks
        )
        return frames.materialise(
            grouped.applyInArrow(lambda rows: _merge(rows, top_k), _RESULT_SCHEMA)
        )

    def _scan(self, queries: DataFrame) -> DataFrame:
        """Find the top nodes in each batch of points by brute force, for a small set of queries."""
        query_table = queries.toArrow()
        top_k = self._count + 1
        if not query_table:
            return queries.sparkSession.createDataFrame([], _RESULT_SCHEMA)
        query_ids = query_table["query_id"].to_numpy()
        query_matrix = as_matrix(query_table["vector"])

        def search_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                batch = batch.sort_by("node")
                scores = query_matrix @ as_matrix(batch["vector"]).T
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
                offsets = np.arange(len(query_ids) + 1) * top_idx.shape[1]
                nodes = arrays.to_list_array(
                    batch["node"].to_numpy()[top_idx].ravel(), offsets
                )
                yield pa.record_batch({"query_id": query_ids, "nodes": nodes})

        points = self._points.select("node", "vector")
        return points.mapInArrow(search_batches, "query_id long, nodes array<long>")

    def _ranked(self, candidates: DataFrame, queries: DataFrame) -> DataFrame:
        """Rescore the top nodes with a fixed summation order, then rank their vector ids."""
        node = explode(F.slice("nodes", 1, 2 * (self._count + 1))).alias("node")
        pairs = candidates.join(queries, "query_id").select(
            "query_id", col("vector").alias("q"), node
        )
        products = zip_with(
            "q", "vector", lambda a, b: a.cast("double") * b.cast("double")
        )
        score = aggregate(products, lit(0.0), lambda total, product: total + product)
        scored_df = (
            lookup_join(frames.materialise(pairs), self._points, ["node"])
            .select("query_id", "ids", score.alias("score"))
            .select("query_id", explode("ids").alias("vec_id"), "score")
            .filter(col("vec_id") != col("query_id"))
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        rank = row_number().over(rank_window)
        ranked_df = scored_df.select("query_id", rank.alias("rank"), "vec_id", "score")
        return ranked_df.filter(col("rank") <= self._count)


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        col("vec_id").cast("long"), col("embedding").alias("vector")
    )
    is_finite = forall("vector", lambda x: F.abs(x) < math.inf)
    return vectors.filter(
        col("vec_id").isNotNull() & is_finite & exists("vector", lambda x: x != 0)
    )


def _recall(rows: DataFrame, ground_truth: DataFrame) -> float:
    """Compute recall, counting rows that beat or tie the lowest ground-truth score as hits."""
    thresholds = ground_truth.groupBy("query_id").agg(
        F.count("*").alias("n"), F.min("score").alias("last")
    )
    hits = rows.join(broadcast(thresholds), "query_id").filter("score >= last").count()
    total = ground_truth.count()
    return hits / total if total else 1.0


def _search_shard(
    queries: pa.Table, shard: pa.Table, width: int, top_k: int
) -> pa.Table:
    """Search one shard and return each query's top nodes as :data:`_RESULT_SCHEMA` rows."""
    nodes = [np.empty(0, np.int64)]
    scores = [np.empty(0)]
    if queries and shard:
        shard = shard.sort_by("node")
        node_ids = shard["node"].to_numpy()
        matrix = as_matrix(shard["vector"])
        neighbourhoods = build_neighbourhoods(neighbour_matrix(shard))
        entry_points = select_entry_points(
            neighbourhoods, math.ceil(width / _BEAM_PER_ENTRY)
        )
        for query in as_matrix(queries["vector"]):
            beam, beam_scores = _beam_search(
                matrix, neighbourhoods, entry_points, query, width
            )
            nodes.append(node_ids[beam[:top_k]])
            scores.append(beam_scores[:top_k].copy())
    offsets = np.cumsum([len(part) for part in nodes])
    query_ids = queries["query_id"].to_numpy()[: len(offsets) - 1]
    return _to_result_table(
        query_ids, np.concatenate(nodes), np.concatenate(scores), offsets
    )


def _beam_search(
    matrix: np.ndarray,
    neighbourhoods: np.ndarray,
    entry_points: np.ndarray,
    query: np.ndarray,
    width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return one query's final beam as ``matrix`` row indices and scores, highest score first."""
    unscored, unvisited = np.ones((2, len(matrix)), bool)
    beam = entry_points[:0]
    scores = np.empty(0)
    candidates = entry_points
    while True:
        unscored[candidates] = False
        new_scores = matrix.take(candidates, axis=0) @ query
        mask = new_scores >= (scores[-1] if len(beam) == width else -np.inf)
        beam = np.concatenate([beam, candidates[mask]])
        scores = np.concatenate([scores, new_scores[mask]])
        top_idx = np.lexsort((beam, -scores))[:width]
        beam, scores = beam[top_idx], scores[top_idx]
        frontier = beam[unvisited[beam]][: math.ceil(width / _PLACES_PER_VISIT)]
        if not len(frontier):
            return beam, scores
        unvisited[frontier] = False
        neighbours = neighbourhoods[frontier].ravel()
        neighbours = np.sort(neighbours[unscored.take(neighbours)])
        candidates = neighbours[arrays.run_start_mask(neighbours)]


def _merge(shard_results: pa.Table, top_k: int) -> pa.Table:
    """Merge per-shard results, keeping the ``top_k`` nodes for each query."""
    nodes, offsets = arrays.flatten_lists(shard_results["nodes"])
    scores = arrays.flatten_lists(shard_results["scores"])[0]
    query_ids = shard_results["query_id"].to_numpy()[arrays.parent_indices(offsets)]
    top_idx, offsets = top_k_per_group(query_ids, nodes, scores, top_k)
    return _to_result_table(
        query_ids[top_idx[offsets[:-1]]], nodes[top_idx], scores[top_idx], offsets
    )


def _to_result_table(
    ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray, offsets: np.ndarray
) -> pa.Table:
    columns = [
        ids,
        arrays.to_list_array(nodes, offsets),
        arrays.to_list_array(scores, offsets),
    ]
    return pa.table(columns, ["query_id", "nodes", "scores"])
