"""Test approximate nearest neighbour search against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from airshed.llm import neighbour_graph, neighbour_search
from airshed.llm.neighbour_search import VectorIndex
from tests.building import INF, NAN
from tests.comparing import rows

COLUMNS = "vec_id bigint, embedding array<float>"


def test_beam_width_increases_until_target_recall_is_reached(make):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.7, 1.3, (1500, 1))
    vectors[1000:1200] = vectors[0] + rng.normal(0, 0.05, (200, 24))
    vectors[1200:] = vectors[10]
    vectors = vectors.astype(np.float32).astype(np.float64)
    vectors_df = make.frame(COLUMNS, enumerate(vectors.tolist()))
    result = VectorIndex(vectors_df, count=5, degree=8).search(
        vectors_df.filter("vec_id % 10 = 0"), beam=16
    )
    assert result.beam > 16 and result.recall >= 0.95

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -INF)
    actual = rows(result.rows)
    assert [row[:2] for row in actual] == [
        (q, r) for q in range(0, 1500, 10) for r in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert [score for *_, score in actual] == pytest.approx(
        [scores[q, v] for q, _, v, _ in actual]
    )
    fifth_best = np.sort(scores, axis=1)[:, -5]
    assert (
        np.mean([score >= fifth_best[q] - 1e-9 for q, _, _, score in actual])
        == result.recall
    )


def test_sharded_index_stores_each_vector_once_and_searches_all_query_blocks(
    make, monkeypatch
):
    monkeypatch.setattr(neighbour_graph, "_COMPONENTS_PER_SHARD", 300 * 8)
    monkeypatch.setattr(neighbour_search, "_QUERY_COMPONENTS_PER_TASK", 1000)
    vectors = (
        np.random.default_rng(1)
        .normal(size=(900, 8))
        .astype(np.float32)
        .astype(np.float64)
    )
    vectors_df = make.frame(COLUMNS, enumerate(vectors.tolist()))
    index = VectorIndex(vectors_df, count=5)
    assert (index._graph.shards, index._graph.nodes.count()) == (3, 900)

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -INF)
    expected = {(q, v) for q in range(0, 900, 10) for v in np.argsort(-scores[q])[:5]}
    actual = rows(
        index.search(vectors_df.filter("vec_id % 10 = 0")).rows, "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and set(actual) == expected


def test_every_connected_component_has_an_entry_point():
    nodes = np.arange(400)[:, None]
    neighbourhoods = neighbour_graph.build_neighbourhoods(
        nodes // 4 * 4 + (nodes + [1, 2]) % 4
    )
    assert set(neighbour_graph.select_entry_points(neighbourhoods, 1) // 4) == set(
        range(100)
    )


def test_ignores_invalid_rows_and_breaks_ties_by_smallest_id(make):
    valid_rows = [
        (1, [1, 0]),
        (7, [1, 0]),
        (7, [1, 0]),
        (3, [1, 0]),
        (2, [1, 5]),
        (4, [-2, 0]),
    ]
    invalid_vectors = [None, [], [0, 0], [1, None], [NAN, 1], [INF, 1], [1, 1, 1]]
    vectors_df = make.frame(
        COLUMNS,
        [*valid_rows, (4, [9, 9]), (None, [1, 0]), *enumerate(invalid_vectors, 10)],
    )
    vectors_df = vectors_df.selectExpr("*", "'theirs' AS node", "'theirs' AS vector")
    result = VectorIndex(vectors_df, count=20).search(
        vectors_df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert rows(result.rows) == [
        (1, 1, 2, 1.0),
        (1, 2, 3, 1.0),
        (1, 3, 7, 1.0),
        (1, 4, 4, -2.0),
    ]


@pytest.mark.parametrize("given", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(make, given):
    vectors_df = make.frame(COLUMNS, given)
    result_df = VectorIndex(vectors_df, count=3).search(vectors_df).rows
    assert (result_df.columns, rows(result_df)) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
