"""Array helpers for the work inside tasks.

Ragged data is held flat, with ``offsets``: item ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are worked on in chunks of about this size, which bounds a task's temporary arrays.
CHUNK_BYTES = 2 * 2**20

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each item starts, followed by where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """The item to which each flat value belongs."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start, start + 1, ...`` of the given lengths, one after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each item's values; 0 for an item without any."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    filled = np.flatnonzero(np.diff(offsets))
    sums[filled] = np.add.reduceat(values, offsets[filled])
    return sums


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Whether each row is the first, or differs from the one before it in any column."""
    heads = np.zeros(len(columns[0]), bool)
    heads[:1] = True
    for column in columns:
        heads[1:] |= column[1:] != column[:-1]
    return heads


def run_offsets(heads: np.ndarray) -> np.ndarray:
    """The offsets of the runs that start where ``heads`` is true."""
    return np.append(np.flatnonzero(heads), len(heads))


def merge_spans(starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs, in order, that half-open spans cover together."""
    starts, stops = np.sort(starts), np.sort(stops)
    heads = np.ones(len(starts), bool)
    heads[1:] = starts[1:] > stops[:-1]
    return starts[heads], stops[np.roll(heads, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into evenly spread 64-bit hashes, one to one."""
    hashes = values.astype(np.uint64) + GOLDEN_GAMMA
    hashes ^= hashes >> 30
    hashes *= _MIX_MULTIPLIER_1
    hashes ^= hashes >> 27
    hashes *= _MIX_MULTIPLIER_2
    hashes ^= hashes >> 31
    return hashes


def factorize(values: np.ndarray | pa.Array) -> np.ndarray:
    """Number the distinct values from 0, in the order in which they first appear."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def first_occurrence_mask(codes: np.ndarray) -> np.ndarray:
    """Whether each of the numbers from :func:`dense_codes` appears for the first time."""
    return run_start_mask(np.maximum.accumulate(codes))


def factorize_windows(codes: np.ndarray, width: int) -> np.ndarray:
    """Number all runs of ``width`` dense codes, so that exactly the equal ones share a number."""
    covered, bound = 1, len(codes)
    while covered < width:
        step = min(covered, width - covered)
        codes = factorize(codes[:-step] * bound + codes[step:])
        covered += step
    return codes


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes and offsets of a string or binary array without nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slices(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
    """Copies of byte ranges, which may overlap."""
    raw = data.tobytes()
    bounds = zip(starts.tolist(), stops.tolist(), strict=True)
    return pa.array([raw[start:stop] for start, stop in bounds], pa.binary())


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a list column; a null list is empty."""
    column = to_contiguous(column)
    lengths = pc.list_value_length(column).fill_null(0).to_numpy()
    return column.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """The reverse of :func:`flat_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def encode_varints(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Lists of non-negative integers in LEB128: seven bits a byte, so small ones are short."""
    widths = np.ones(len(numbers), np.int8)
    for bits in range(7, int(numbers.max(initial=0)).bit_length(), 7):
        widths += numbers >= 1 << bits
    borders = lengths_to_offsets(widths)
    data = np.empty(borders[-1], np.uint8)
    at = borders[:-1]
    while len(numbers):
        going_on = numbers >= 0x80
        data[at] = numbers.astype(np.uint8) | going_on.view(np.uint8) << 7
        rest = np.flatnonzero(going_on)
        numbers, at = numbers[rest] >> 7, at[rest] + 1
    return to_binary_array(data, borders[offsets])


def decode_varints(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of :func:`pack_numbers`."""
    data, offsets = flatten_bytes(packed)
    borders = np.flatnonzero(np.append(True, data < 0x80))
    at = borders[:-1]
    numbers = (data[at] & 0x7F).astype(np.int64)
    rest, place = np.flatnonzero(data[at] >= 0x80), 1
    while len(rest):
        digits = data[at[rest] + place]
        numbers[rest] |= (digits & 0x7F).astype(np.int64) << 7 * place
        rest, place = rest[digits >= 0x80], place + 1
    return numbers, np.searchsorted(borders, offsets)


def chunk_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Consecutive items in groups whose sizes, without the last one's, stay below ``limit``."""
    borders = run_offsets(run_start_mask(lengths_to_offsets(sizes)[:-1] // limit))
    return [slice(low, high) for low, high in pairwise(borders.tolist())]


def text_chunk_slices(texts: pa.Array, limit: int = CHUNK_BYTES) -> list[slice]:
    """Consecutive whole texts in groups of about ``limit`` bytes."""
    return chunk_slices(pc.binary_length(texts).to_numpy(), limit)


def rechunk_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The same rows, in batches that hold about ``limit`` bytes of a text column."""
    for batch in batches:
        for portion in text_chunk_slices(batch[column], limit):
            yield batch[portion]
