"""Vectorised multikey quicksort (Bentley and Sedgewick, 1997) for byte strings.

Each partition is split three ways around a pivot key at the partition's current depth, and only
strings equal to the pivot advance to their next key. A key packs up to seven bytes plus their count,
so a prefix sorts before longer strings. All unsorted partitions are split at once using array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from airshed.llm import arrays
from airshed.llm.units import LANE_BYTES, to_lanes, keep_leading_bytes

_KEY_BYTES = LANE_BYTES - 1


@dataclass(frozen=True)
class SortedStrings:
    """Byte strings in ascending order.

    Attributes:
        rank: Position of each input string in sorted order.
        common: Longest common prefix (LCP) in bytes with the previous sorted string; 0 for the first.
    """

    rank: np.ndarray
    common: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> SortedStrings:
        """Sort the strings ``data[start:stop]``."""
        lanes = to_lanes(data)
        order = _quicksort(lanes, starts, stops)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return cls(rank, _common_prefixes(lanes, starts[order], stops[order]))

    def classes(self, length: int) -> np.ndarray:
        """Return zero-based class ids in sort order, grouping strings that share ``length`` leading bytes."""
        return arrays.lengths_to_offsets(self.common[1:] < length)[self.rank]


def _quicksort(lanes: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    order = np.arange(len(starts))
    # Track each unsorted position, its partition id and the offset of its string's next byte.
    positions = order.copy()
    partition = np.zeros_like(order)
    cursor = starts
    rng = np.random.default_rng(0)
    while len(positions):
        string_ids = order[positions]
        key_lengths = np.minimum(stops[string_ids] - cursor, _KEY_BYTES)
        keys = keep_leading_bytes(
            lanes[cursor], key_lengths
        ).byteswap() | key_lengths.astype(np.uint64)
        offsets = arrays.run_offsets(arrays.run_start_mask(partition))
        partition = arrays.parent_indices(offsets)
        pivots = keys[rng.integers(offsets[:-1], offsets[1:])][partition]
        equal = keys == pivots

        partition = 3 * partition + 2 * (keys > pivots) + equal
        perm = np.argsort(partition, kind="stable")
        order[positions] = string_ids[perm]
        unsorted = (
            (np.bincount(partition)[partition] > 1)
            & ~(equal & (key_lengths < _KEY_BYTES))
        )[perm]
        perm = perm[unsorted]
        positions = positions[unsorted]
        partition = partition[perm]
        cursor = (cursor + equal * key_lengths)[perm]
    return order


def _common_prefixes(
    lanes: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    lengths = stops - starts
    max_lcp = np.minimum(lengths, np.append(0, lengths[:-1]))
    lcp = np.zeros_like(starts)
    positions = np.flatnonzero(max_lcp)
    while len(positions):
        matched_bytes = lcp[positions]
        diff_bits = (
            lanes[starts[positions] + matched_bytes]
            ^ lanes[starts[positions - 1] + matched_bytes]
        )
        lcp[positions] += np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        positions = positions[(diff_bits == 0) & (lcp[positions] < max_lcp[positions])]
    return np.minimum(lcp, max_lcp)
