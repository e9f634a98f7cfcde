"""Test the array kernels against pure Python reference implementations."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airshed.llm import arrays
from airshed.llm.count_tree import CountTree, count_vectors
from airshed.llm.jaccard_join import SimilarityConfig
from airshed.llm.multikey import SortedStrings
from airshed.llm.repeats import Winnowing
from airshed.llm.substring_dedup import ReferenceBlock
from airshed.llm.units import ByteUnits, WordUnits
from tests.llm.corpora import split_words

no_deadline = settings(deadline=None, database=None)
texts = st.lists(st.text("aab \t\né\0\x1c", max_size=60), max_size=6)


def strings(values: list[str]) -> pa.Array:
    return pa.array(["skipped", *values], pa.string())[1:]


@no_deadline
@given(texts)
def test_words_split_on_ascii_whitespace_and_text_boundaries(values):
    words = WordUnits(strings(values))
    actual = arrays.to_list_array(
        words.strings().cast(pa.string()), words.offsets
    ).to_pylist()
    assert actual == [split_words(text) for text in values]
    assert list(arrays.factorize(words.hashes)) == list(
        arrays.factorize(words.strings())
    )


def test_word_hash_depends_on_every_byte_and_its_position():
    variants = ["a" * n + "b" + "a" * (40 - n) for n in range(41)] + [
        "a" * 41,
        "a" * 41 + "\0",
    ]
    assert len(set(WordUnits(strings(variants)).hashes)) == len(variants)


@no_deadline
@given(
    st.lists(
        st.text("a\0", max_size=25).map(lambda suffix: "a" * 5 + suffix)
        | st.text("ab\0é")
    )
)
def test_multikey_quicksort_orders_strings_and_finds_common_prefixes(values):
    data, offsets = arrays.flatten_bytes(strings(values))
    result = SortedStrings.of(data, offsets[:-1], offsets[1:])
    expected = sorted(value.encode() for value in values)
    assert [values[n].encode() for n in np.argsort(result.rank)] == expected
    pairs = zip([b"", *expected], expected, strict=False)
    assert list(result.common) == [len(os.path.commonprefix(pair)) for pair in pairs]


@no_deadline
@given(
    texts, st.sampled_from([ByteUnits, WordUnits]), st.integers(1, 4), st.integers(0, 6)
)
def test_winnowing_covers_each_window_once_with_consistent_anchors(
    values, unit_type, kgram_size, max_offset
):
    units = unit_type(strings(values))
    window = kgram_size + max_offset
    sequences = [
        split_words(text) if unit_type is WordUnits else text.encode()
        for text in values
    ]
    flat_units = [unit for sequence in sequences for unit in sequence]
    anchor_offsets, seen = {}, []
    for text_index, start, anchor, stop in zip(
        *Winnowing(unit_type, window, kgram_size).locate(units), strict=True
    ):
        for pos in range(start, stop - window + 1):
            seen.append((text_index, pos - units.offsets[text_index]))
            assert 0 <= anchor - pos <= max_offset
            assert (
                anchor_offsets.setdefault(
                    tuple(flat_units[pos : pos + window]), anchor - pos
                )
                == anchor - pos
            )
    assert seen == [
        (n, pos) for n, s in enumerate(sequences) for pos in range(len(s) - window + 1)
    ]


def test_finds_match_spanning_greedy_factor_boundary():
    # The first sequence is a prefix of the last, and the match 3 4 5 spans the end of that prefix.
    codes = np.array([1, 2, 3, 4, 3, 4, 5, 1, 2, 3, 4, 5, 0])
    starts, stops = ReferenceBlock(codes, np.array([0, 4, 7, 13]), 3).long_factors()
    assert (list(starts), list(stops)) == ([7, 9], [11, 12])


def test_count_tree_returns_exactly_the_points_whose_overlap_bound_meets_threshold():
    rng = np.random.default_rng(0)
    meets_threshold = SimilarityConfig(percent=70).enough
    sets = [rng.choice(45, rng.integers(1, 40), replace=False) for _ in range(300)]
    points = count_vectors(
        np.concatenate(sets), arrays.lengths_to_offsets([*map(len, sets)]), 24
    )
    tree = CountTree(points)
    candidate_mask = np.arange(300) % 3 > 0
    for query_set, point in zip(sets[:40], points, strict=False):
        actual = set(tree.search(point, meets_threshold, candidate_mask))
        bounds = np.minimum(points, point).sum(axis=1)
        assert actual == set(
            np.flatnonzero(
                candidate_mask
                & meets_threshold(bounds, len(query_set), points.sum(axis=1))
            )
        )
        similar = {
            n
            for n, s in enumerate(sets)
            if meets_threshold(len({*query_set} & {*s}), len(query_set), len(s))
        }
        assert similar & set(np.flatnonzero(candidate_mask)) <= actual


@no_deadline
@given(st.lists(st.lists(st.integers(0, 300) | st.integers(0, 2**63 - 1))))
def test_varints_round_trip_and_use_one_byte_per_seven_bits(lists):
    numbers, offsets = arrays.flatten_lists(
        pa.array([[5], *lists], pa.list_(pa.int64()))
    )
    encoded = arrays.encode_varints(numbers, offsets)[1:]
    assert arrays.to_list_array(*arrays.decode_varints(encoded)).to_pylist() == lists
    expected_sizes = [
        sum((max(n.bit_length(), 1) + 6) // 7 for n in values) for values in lists
    ]
    assert list(map(len, encoded.to_pylist())) == expected_sizes
