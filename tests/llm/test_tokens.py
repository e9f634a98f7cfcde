"""Tests for tokenization, token counts and packing, checked against the tokenizer and plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate, groupby

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airshed.llm import arrays, packing, token_counts
from airshed.llm.packing import Capacity, OpenSequences
from airshed.llm.plans import BYTE_BPE_FILE
from airshed.llm.tokenizing import Encoder, get_tokenizer_path
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, sort_rows, generate_text

SNIPPETS = [
    *"  \n\t\r'sa1.é日🙂\0\x1c\x85\xa0\u2003\u3000\ufffc²",
    "'ll",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path() -> str:
    return get_tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def encoded(path) -> list[tuple]:
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(path)
    docs = [(n, generate_text(rng, rng.randrange(30))) for n in range(300)]
    docs += [
        (300, generate_text(rng, 9_000)),
        (301, " a" * 63),
        (302, " a" * 64),
        *EDGE_CASE_DOCS,
    ]
    return [
        (n, t, tokenizer.encode(t or "", add_special_tokens=False).ids) for n, t in docs
    ]


@pytest.fixture
def docs(make, encoded):
    return documents(make, [(n, text) for n, text, _ in encoded])


@pytest.mark.parametrize("name", [BYTE_BPE_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    rng = random.Random(0)
    tokenizer_path = get_tokenizer_path(name)
    texts = ["".join(rng.choices(SNIPPETS, k=rng.randrange(12))) for _ in range(4000)]
    texts += [f"a{c}{c} {c}1 {c} x" for c in map(chr, range(0x250))] + [
        "a" * 9000,
        " " * 9000,
    ]
    actual = arrays.to_list_array(
        *Encoder(spark, tokenizer_path).encode(pa.array(texts))
    ).to_pylist()
    tokenizer = Tokenizer.from_file(tokenizer_path)
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_length_histogram_totals_truncation_stats_and_quantiles(docs, encoded, path):
    lengths = sorted(len(ids) for *_, ids in encoded)
    histogram = token_counts.length_histogram(docs, path)
    assert rows(histogram) == [
        (
            n,
            lengths.count(n),
            sum(length > n for length in lengths),
            sum(length for length in lengths if length > n),
            sum(min(length, n) for length in lengths),
            sum(length <= n for length in lengths) / len(lengths),
            len(lengths),
            sum(lengths),
        )
        for n in sorted(set(lengths))
    ]
    limits = [0, 1, 64, 1000, 10**9]
    quantiles = [0, 0.07, 0.5, 0.999, 1]
    retained_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert rows(token_counts.compute_truncation_stats(histogram, limits)) == [
        (
            n,
            sum(length > n for length in lengths),
            retained_tokens[n],
            sum(lengths) - retained_tokens[n],
        )
        for n in limits
    ]
    assert rows(token_counts.length_quantiles(histogram, quantiles)) == [
        (q, lengths[max(math.ceil(q * len(lengths)) - 1, 0)]) for q in quantiles
    ]


@pytest.mark.parametrize("fit", ["norm", "dot"])
def test_batch_placement_matches_sequential_best_fit(fit):
    capacity = Capacity(
        100, documents=5, attention=3_700, weights=(1, 0.37, 0.53), fit=fit
    )
    lengths = sorted(np.random.default_rng(2).integers(1, 61, 400), reverse=True)
    remaining, expected = [], []
    for length in lengths:
        demand = np.array([length, 1, length**2])
        candidates = [
            n for n, available in enumerate(remaining) if (available >= demand).all()
        ]
        best = min(
            candidates,
            key=lambda n: capacity.looseness(remaining[n], demand),
            default=len(remaining),
        )
        remaining += [capacity.limits] * (best == len(remaining))
        expected.append([best, 100 - remaining[best][0]])
        remaining[best] -= demand
    sequences = OpenSequences(capacity, first_id=0)
    placements = [
        sequences.place(length, len(list(group))) for length, group in groupby(lengths)
    ]
    assert np.concatenate(placements, axis=1).T.tolist() == expected


@pytest.mark.parametrize(
    "capacity", [Capacity(64), Capacity(64, documents=3, attention=2_500)]
)
def test_packing_preserves_tokens_and_respects_capacity(docs, encoded, path, capacity):
    max_length, expected = capacity.longest_piece, []
    for doc_id, _, ids in encoded:
        ids = np.array([*ids, 2], "<u4")
        stops = list(range(len(ids), 0, -max_length))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops, strict=False)):
            expected.append(
                (doc_id, piece, start, stop - start, ids[start:stop].tobytes())
            )
    packed = packing.pack_pieces(
        packing.tokenize_and_split(docs, path, max_length, 2), capacity, shards=3
    )
    actual = rows(packed)
    assert [row[:5] for row in actual] == sort_rows(expected)

    sequences = defaultdict(list)
    for *_, length, ids, sequence_id, offset in sorted(actual, key=lambda row: row[5:]):
        sequences[sequence_id].append((offset, length, ids))
    for parts in sequences.values():
        offsets, lengths, _ = zip(*parts, strict=True)
        assert offsets == (0, *accumulate(lengths[:-1]))
        assert (
            [sum(lengths), len(lengths), np.dot(lengths, lengths)] <= capacity.limits
        ).all()
    assembled = rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    assert assembled == [
        (n, b"".join(part[2] for part in parts)) for n, parts in sequences.items()
    ]


def test_packing_is_nearly_optimal_and_independent_of_partitioning(docs, path):
    baseline, repartitioned = (
        rows(packing.pack_documents(input_df, path, Capacity(64), 2))
        for input_df in (docs, docs.repartition(5))
    )
    assert baseline == repartitioned
    assert (
        len({row[5] for row in baseline}) <= 1.01 * sum(row[3] for row in baseline) / 64
    )


def test_rejects_invalid_limits_and_oversized_pieces():
    with pytest.raises(ValueError, match="positive limits"):
        Capacity(8, documents=0)
    with pytest.raises(ValueError, match="fits no sequence"):
        OpenSequences(Capacity(8, attention=16), 0).place(5, 1)


def test_empty_input_returns_no_rows(make, path):
    assert rows(token_counts.length_histogram(documents(make, []), path)) == []
    assert rows(packing.pack_documents(documents(make, []), path, Capacity(8), 2)) == []


def test_null_texts_produce_only_eos_tokens(make, path):
    docs = documents(make, [(1, None), (2, None)])
    assert rows(packing.pack_documents(docs, path, Capacity(8), 2), "length") == [
        (1,),
        (1,),
    ]
    assert rows(token_counts.length_histogram(docs, path), "n_tokens", "documents") == [
        (0, 2)
    ]
