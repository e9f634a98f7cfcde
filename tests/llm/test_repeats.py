"""Test byte-level and word-level substring deduplication against brute-force window counts."""

from __future__ import annotations

from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql.functions import xxhash64

from airshed.llm.substring_dedup import remove_repeated_words
from airshed.llm.suffix_dedup import remove_repeated_bytes
from tests.comparing import rows
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sort_rows,
    generate_repetitive_docs,
    split_words,
)


def find_runs(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(run) for flag, run in groupby(range(len(mask)), mask.__getitem__) if flag
    )
    return [(run[0], run[-1] + 1) for run in runs]


def compute_repeat_mask(units, window_size: int, is_repeat) -> list[bool]:
    mask = [False] * len(units)
    for pos in range(len(units) - window_size + 1):
        if is_repeat(units[pos : pos + window_size]):
            mask[pos : pos + window_size] = [True] * window_size
    return mask


@pytest.mark.parametrize(
    ("length", "bucket_bytes"), [(200, 2**24), (200, 30_000), (5, 400_000)]
)
def test_removes_all_occurrences_of_repeated_byte_windows(make, length, bucket_bytes):
    docs = generate_repetitive_docs(bucket_bytes)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in docs]
    counts = Counter(
        t[pos : pos + length] for _, t in encoded for pos in range(len(t) - length + 1)
    )
    expected = []
    for doc_id, text in encoded:
        mask = compute_repeat_mask(text, length, lambda window: counts[window] > 1)
        kept_parts = [
            text[start:stop] for start, stop in find_runs([not flag for flag in mask])
        ]
        kept_text = "".join(part.decode(errors="ignore") for part in kept_parts)
        expected.append(
            (
                doc_id,
                len(text),
                sum(mask),
                find_runs(mask),
                b"".join(kept_parts),
                kept_text,
            )
        )

    result_df = remove_repeated_bytes(documents(make, docs), length, bucket_bytes)
    columns = ["doc_id", "n_bytes", "n_removed", "spans", "kept_bytes", "kept_text"]
    assert rows(result_df, *columns) == sort_rows(expected)
    assert result_df.first()["a.b"] == result_df.first()["version"] == "theirs"
    assert set(result_df.columns) == {*columns, *CONFLICTING_COLUMN_NAMES, "text"}


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(20, 2**22), (20, 20_000), (1, 100_000)]
)
def test_removes_repeated_word_windows_after_first_occurrence(
    make, window, block_bytes
):
    docs_df = documents(make, generate_repetitive_docs(block_bytes))
    sorted_docs = rows(docs_df.select("doc_id", xxhash64("text"), "text"))
    counts, expected = Counter(), {}

    def seen_before(words: list[str]) -> bool:
        counts[tuple(words)] += 1
        return counts[tuple(words)] > 1

    for doc_id, _, text in dict.fromkeys(sorted_docs):
        words = split_words(text)
        mask = compute_repeat_mask(words, window, seen_before)
        kept_words = " ".join(
            word for word, flag in zip(words, mask, strict=True) if not flag
        )
        expected[doc_id, text] = (
            doc_id,
            len(words),
            sum(mask),
            find_runs(mask),
            kept_words,
        )

    columns = ["doc_id", "n_words", "n_removed", "spans", "kept_words", "kept_text"]
    actual = rows(remove_repeated_words(docs_df, window, block_bytes), *columns)
    assert [row[:-1] for row in actual] == sort_rows(
        expected[n, text] for n, _, text in sorted_docs
    )
    assert all(
        split_words(kept_text) == split_words(joined_words)
        for *_, joined_words, kept_text in actual
    )


def test_kept_text_preserves_whitespace(make):
    docs_df = documents(
        make, [(1, "a b c"), (2, "Title\n\na  b\tc\nlast  line\n"), (3, "b c a b")]
    )
    expected = [(1, "a b c"), (2, "Title\n\nlast  line\n"), (3, "b c a b")]
    assert rows(remove_repeated_words(docs_df, 3), "doc_id", "kept_text") == expected


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_words])
def test_empty_input_returns_no_rows(make, remove):
    assert rows(remove(documents(make, []))) == []
