"""Test near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from airshed.llm.jaccard_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import rows
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    Doc,
    documents,
    apply_random_edits,
    sort_rows,
    generate_text,
    split_words,
)


def brute_force_jaccard_join(
    docs: list[Doc], similarity: SimilarityConfig
) -> list[tuple]:
    shingle_size = similarity.shingle_words
    shingles = []
    for _, text in docs:
        words = split_words((text or "").encode().lower().decode())
        starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
        shingles.append({tuple(words[pos : pos + shingle_size]) for pos in starts})
    components = [{n} for n in range(len(docs))]
    for a, b in combinations(range(len(docs)), 2):
        if shingles[a] and 100 * len(
            shingles[a] & shingles[b]
        ) >= similarity.percent * len(shingles[a] | shingles[b]):
            for member in (merged := components[a] | components[b]):
                components[member] = merged
    min_ids = [
        sort_rows((docs[n][0],) for n in members)[0][0] for members in components
    ]
    return sort_rows(
        (doc[0], len(s), min_id)
        for doc, s, min_id in zip(docs, shingles, min_ids, strict=True)
    )


def generate_near_duplicate_docs(seed: int) -> list[Doc]:
    """Generate a corpus of near duplicates.

    It includes a large cluster near the similarity threshold, a chain of successive edits, exact
    duplicates, shared passages and short texts.
    """
    rng = random.Random(seed)
    base_text = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    long_text = generate_text(rng, 12_000)
    texts = [
        apply_random_edits(rng, base_text, rng.randrange(7)) for _ in range(120)
    ] + [base_text] * 40
    texts += [f"{passage} {generate_text(rng, n // 3)}" for n in range(60)]
    texts += [generate_text(rng, 200)]
    for _ in range(30):
        texts.append(apply_random_edits(rng, texts[-1], 3))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(14))) for _ in range(80)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 50),
        base_text.upper(),
        "ONE",
        "école école tab feed",
    ]
    ids = rng.sample(range(800), len(texts))
    return [*zip(ids, texts, strict=True), (None, base_text), *EDGE_CASE_DOCS]


@pytest.mark.parametrize(
    ("similarity", "tile_shingles"),
    [
        (SimilarityConfig(4, 85), 10**6),
        (SimilarityConfig(5, 80), 6_000),
        (SimilarityConfig(2, 50), 10_000),
    ],
)
def test_groups_match_brute_force(make, similarity, tile_shingles):
    docs = generate_near_duplicate_docs(similarity.percent)
    groups_df = find_near_duplicate_groups(
        documents(make, docs), similarity, tile_shingles
    )
    assert rows(groups_df) == brute_force_jaccard_join(docs, similarity)


def test_threshold_is_inclusive_and_dedup_keeps_one_row_per_group(make):
    def make_text(prefix: str, num_words: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(num_words))

    # 17 of 20 shingles are exactly 85%, and 16 of 19 are just below.
    input_rows = [
        (2, make_text("a", 23)),
        (1, make_text("a", 20)),
        (3, make_text("b", 22)),
        (4, make_text("b", 19)),
    ]
    docs_df = documents(make, input_rows + EDGE_CASE_DOCS)
    deduped_df = drop_near_duplicates(docs_df, SimilarityConfig(4, 85))
    assert deduped_df.columns == docs_df.columns
    assert rows(deduped_df) == sort_rows(set(rows(docs_df.filter("NOT doc_id <=> 2"))))


def test_empty_input_returns_no_rows(make):
    assert rows(find_near_duplicate_groups(documents(make, []))) == []
