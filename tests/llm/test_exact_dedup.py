"""Test exact deduplication against a dictionary-based reference implementation."""

from __future__ import annotations

from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import lower

from airshed.llm import exact_dedup
from airshed.llm.exact_dedup import (
    find_duplicate_groups,
    drop_exact_duplicates,
    fold_case_and_spaces,
)
from airshed.session import settings
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, sort_rows

LONG_TEXT = "x" * 300_000
DOCS = [
    (n, "a third of all rows" if n % 3 == 0 else f"text {n % 170}") for n in range(600)
]
DOCS += [
    (700, LONG_TEXT + "a"),
    (701, LONG_TEXT + "b"),
    (702, LONG_TEXT + "a"),
    (None, "text 1"),
    *EDGE_CASE_DOCS,
]


@pytest.fixture(autouse=True)
def many_small_ranges(spark):
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
    }
    with settings(spark, overrides):
        yield


def group_ids_by_text() -> dict[str, list]:
    groups = defaultdict(list)
    for doc_id, text in DOCS:
        groups[text or ""].append(doc_id)
    return groups


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_groups_duplicates_across_batches_and_range_partitions(make, keep, choose):
    expected = []
    for text, ids in group_ids_by_text().items():
        canonical_id = choose((n for n in ids if n is not None), default=None)
        digest = sha256(text.encode()).hexdigest()
        canonical_pos = ids.index(canonical_id)
        expected += [
            (n, canonical_id, len(ids), pos == canonical_pos, digest)
            for pos, n in enumerate(ids)
        ]
    assert rows(find_duplicate_groups(documents(make, DOCS), keep=keep)) == sort_rows(
        expected
    )


def test_large_group_spans_multiple_range_partitions(make):
    runs_df = exact_dedup._sorted_runs(
        documents(make, DOCS), ["text"], lower, "smallest"
    )
    assert (
        runs_df.filter("row.text = 'a third of all rows'")
        .select("run")
        .distinct()
        .count()
        >= 2
    )


def test_dedup_keeps_one_complete_row_per_text(make):
    docs_df = documents(make, DOCS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert set(rows(deduped_df)) <= set(rows(docs_df))
    expected = [
        (sort_rows(zip(ids))[0][0], text or None)
        for text, ids in group_ids_by_text().items()
    ]
    assert rows(deduped_df, "doc_id", "text") == sort_rows(expected)


def test_normalisation_affects_matching_but_preserves_text(make):
    docs_df = documents(make, [(1, " One\n TWO"), (2, "one two"), (3, "onetwo")])
    assert rows(drop_exact_duplicates(docs_df, fold_case_and_spaces), "text") == [
        (" One\n TWO",),
        ("onetwo",),
    ]


def test_empty_input_returns_no_rows(make):
    assert rows(find_duplicate_groups(documents(make, []))) == []
