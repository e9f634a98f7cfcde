"""Flat byte-level and word-level views of a batch of texts, for vectorized hashing."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa

from airshed.llm import arrays

LANE_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(LANE_BYTES + 1)], np.uint64
)


def to_lanes(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte window at each offset as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(LANE_BYTES, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def keep_leading_bytes(lanes: np.ndarray, num_bytes: np.ndarray | int) -> np.ndarray:
    """Zero out all but the first ``num_bytes`` bytes of each lane."""
    return lanes & _LOW_BYTE_MASKS[np.clip(num_bytes, 0, LANE_BYTES)]


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lanes, lengths = to_lanes(data), stops - starts
    hashes = arrays.mix64(keep_leading_bytes(lanes[starts], lengths)) + lengths.view(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > LANE_BYTES)
    counts = (lengths[long_spans] - 1) // LANE_BYTES
    span_ids = np.repeat(long_spans, counts)
    offsets = LANE_BYTES * arrays.concat_ranges(1, counts)
    tail_lanes = keep_leading_bytes(
        lanes[starts[span_ids] + offsets], lengths[span_ids] - offsets
    )
    tail_lanes = arrays.mix64(
        tail_lanes + arrays.GOLDEN_GAMMA * offsets.view(np.uint64)
    )
    hashes[long_spans] += arrays.segment_sums(
        tail_lanes, arrays.lengths_to_offsets(counts)
    )
    return hashes


class ByteUnits:
    """Byte-level view of a batch of texts. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = arrays.flatten_bytes(texts)

    @cached_property
    def _lanes(self) -> np.ndarray:
        return to_lanes(self.data)

    def priorities(self, positions: slice, length: int) -> np.ndarray:
        """Return a cheap hash per position that depends on at most the next ``length`` units."""
        return keep_leading_bytes(self._lanes[positions], length) * arrays.GOLDEN_GAMMA

    def fingerprints(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash the ``length`` units at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(0, length, LANE_BYTES):
            hashes = arrays.mix64(
                hashes
                ^ keep_leading_bytes(self._lanes[starts + offset], length - offset)
            )
        return hashes

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each span."""
        return arrays.slices(self.data, starts, stops)


class WordUnits:
    """Word-level view of a batch of texts, split on ASCII whitespace (space and codes 9 to 13).

    Provides the same methods as :class:`ByteUnits`. Word ``i`` is ``data[starts[i]:stops[i]]``.
    """

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.byte_offsets = arrays.flatten_bytes(texts)
        is_word_byte = np.zeros(len(self.data) + 2, bool)
        is_word_byte[1:-1] = (self.data != 32) & (self.data - np.uint8(9) > 4)
        continues_word = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(is_word_byte[1:] ^ continues_word)
        self.stops = np.flatnonzero(is_word_byte[:-1] ^ continues_word)
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash over all bytes of each word."""
        return hash_spans(self.data, self.starts, self.stops)

    def strings(self) -> pa.Array:
        """Return all words in order."""
        boundaries = np.append(
            np.column_stack([self.starts, self.stops]), len(self.data)
        )
        words_and_gaps = arrays.to_binary_array(self.data, boundaries)
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def priorities(self, positions: slice, length: int) -> np.ndarray:
        """Return a cheap hash per position that depends on at most the next ``length`` units."""
        return self.hashes[positions]

    def fingerprints(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Hash the ``length`` units at each start position."""
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(np.max(length, initial=0)):
            next_hashes = arrays.mix64(
                hashes ^ self.hashes.take(starts + offset, mode="clip")
            )
            np.copyto(hashes, next_hashes, where=offset < length)
        return hashes

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes of each span of words, including interior whitespace."""
        return arrays.slices(self.data, self.starts[starts], self.stops[stops - 1])
