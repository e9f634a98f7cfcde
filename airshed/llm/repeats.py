"""Winnowing, candidate filtering and span removal shared by byte- and word-level deduplication.

A *window* is a fixed number of consecutive units (bytes or words) in one text. Its *anchor* is the
start of its lowest-hash k-gram, where k is ``lead`` (winnowing; Schleimer, Wilkerson and Aiken,
2003). The anchor depends only on the window's content, so identical windows have the same anchor
offset and anchor k-gram. Consecutive windows usually share an anchor and together form a *passage*.
Shuffling passages by anchor k-gram therefore co-locates all identical windows, with each row
covering many windows.

A *piece* is a document segment whose windows may still be duplicates. Pieces use
:data:`PIECES_SCHEMA`, where ``start`` is the offset in units from the beginning of the document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, length, shiftleft

from airshed.llm import arrays, frames
from airshed.llm.frames import DOCUMENT_KEY_COLUMNS
from airshed.llm.units import ByteUnits, WordUnits

Units = ByteUnits | WordUnits

# Computes a binary key per passage from the units and the passage starts, anchors and stops.
KeyFunction = Callable[[Units, np.ndarray, np.ndarray, np.ndarray], pa.Array]

PIECES_SCHEMA = "doc_id long, version long, start long, piece binary"
PASSAGES_SCHEMA = f"{PIECES_SCHEMA}, anchor long, stop long, copied_to long"
# Each pass outputs duplicate spans (with a null piece) and unresolved pieces for the next pass.
MATCHES_SCHEMA = f"{PIECES_SCHEMA}, stop long"

SPANS_TYPE = "array<struct<start: long, stop: long>>"

_POSITION_BITS = 16
_BLOCK_SIZE = 2**15
_PASSAGE_BATCH_SIZE = 50_000


@dataclass(frozen=True)
class Winnowing:
    """A winnowing scheme for splitting texts into passages.

    Attributes:
        units: Unit type, either bytes or words.
        window: Window size in units.
        lead: Length in units of the anchor k-gram, which every window in a passage contains.
    """

    units: type[Units]
    window: int
    lead: int

    def __post_init__(self) -> None:
        if not 1 <= self.lead <= self.window <= _BLOCK_SIZE:
            raise ValueError(f"a window must hold between 1 and {_BLOCK_SIZE} units")

    def locate(
        self, units: Units
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return each passage's text index, start, anchor and stop. Every window is in exactly one."""
        changes, anchors = self._anchor_moves(units)
        ends = np.maximum(units.offsets[1:] - self.window + 1, units.offsets[:-1])
        boundaries = np.sort(np.concatenate([changes, units.offsets, ends]))
        boundaries = boundaries[arrays.run_start_mask(boundaries)]
        text_idx = np.searchsorted(units.offsets, boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < ends[text_idx]
        starts = boundaries[:-1][in_bounds]
        stops = boundaries[1:][in_bounds] + self.window - 1
        return (
            text_idx[in_bounds],
            starts,
            anchors[np.searchsorted(changes, starts, "right") - 1],
            stops,
        )

    def _anchor_moves(self, units: Units) -> tuple[np.ndarray, np.ndarray]:
        """Return the window starts where the anchor changes, and the new anchor at each."""
        total = units.offsets[-1]
        num_kgrams = self.window - self.lead + 1
        block_results = [np.empty((2, 0), np.int64)]
        for start in range(0, total - self.window + 1, _BLOCK_SIZE):
            hashes = units.priorities(
                slice(start, min(start + _BLOCK_SIZE + num_kgrams - 1, total)),
                self.lead,
            )
            keys = (hashes >> 32 + _POSITION_BITS).astype(np.uint32) << _POSITION_BITS
            keys |= np.arange(len(keys), dtype=np.uint32)
            covered = 1
            while covered < num_kgrams:
                step = min(covered, num_kgrams - covered)
                keys = np.minimum(keys[:-step], keys[step:])
                covered = covered + step
            changes = np.flatnonzero(arrays.run_start_mask(keys))
            block_results.append(
                start + np.stack([changes, keys[changes] % 2**_POSITION_BITS])
            )
        changes, anchors = np.concatenate(block_results, axis=1)
        is_new_anchor = arrays.run_start_mask(anchors)
        return changes[is_new_anchor], anchors[is_new_anchor]


def find_candidate_pieces(docs: DataFrame, winnowing: Winnowing) -> DataFrame:
    """Return the text segments that may contain a duplicate window.

    Passages with a unique anchor k-gram cannot contain one and are filtered out. Only the k-gram
    hashes are shuffled, and a hash collision just adds a false positive to the candidates.
    """
    keyed_df = docs.select(*frames.document_key(), frames.text())
    # Sort so that a retried task sees the same chunks and sends its rows to the same partitions.
    seeds = keyed_df.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).mapInArrow(
        partial(_extract_seeds, winnowing),
        "doc_id long, version long, start int, stop int, seed long, shared boolean",
    )
    shared = col("shared") | (count("*").over(Window.partitionBy("seed")) > 1)
    candidates = frames.materialise(
        _group_spans_by_document(seeds.withColumn("shared", shared).filter("shared"))
    )
    joined_df = frames.join_documents(
        keyed_df, candidates, "inner", frames.find_hot_documents(keyed_df)
    )
    return joined_df.mapInArrow(partial(_extract_segments, winnowing), PIECES_SCHEMA)


def split_passages(
    pieces: DataFrame, winnowing: Winnowing, keys: KeyFunction | None = None
) -> DataFrame:
    """Split pieces into :data:`PASSAGES_SCHEMA` rows, adding a ``key`` column if ``keys`` is given.

    Periodic text produces runs of identical passages. Only the first of each run is returned, with
    ``copied_to`` set to the end of the run instead of its own ``stop``.
    """
    schema = f"{PASSAGES_SCHEMA}, key binary" if keys else PASSAGES_SCHEMA
    return pieces.mapInArrow(partial(_extract_passages, winnowing, keys), schema)


def estimate_passage_bytes(pieces: DataFrame, winnowing: Winnowing) -> float:
    """Estimate the output size of :func:`split_passages` in bytes; return 0 for empty input."""
    input_bytes = pieces.agg(F.sum(length("piece"))).first()[0] or 0
    return input_bytes * (
        1 + 2 * winnowing.window / (winnowing.window - winnowing.lead + 2)
    )


def window_runs(
    flags: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage index and passage-relative span for each run of flagged window starts."""
    changes = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    # A run can only cross a passage boundary when the window size is 1.
    split_points = offsets[1:-1][flags[offsets[1:-1]] & flags[offsets[1:-1] - 1]]
    starts, stops = (
        np.sort(np.concatenate([changes, split_points, split_points])).reshape(-1, 2).T
    )
    passage_idx = np.searchsorted(offsets, starts, "right") - 1
    return (
        passage_idx,
        starts - offsets[passage_idx],
        stops + window - 1 - offsets[passage_idx],
    )


def build_match_batch(
    passages: pa.RecordBatch | pa.Table,
    indices: np.ndarray,
    starts: np.ndarray,
    stops: np.ndarray,
    pieces: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build a :data:`MATCHES_SCHEMA` batch from spans relative to the passages at ``indices``."""
    passage_starts = passages["start"].to_numpy()[indices]
    return pa.record_batch(
        _take_document_keys(passages, indices)
        | {
            "start": passage_starts + starts,
            "piece": pa.nulls(len(indices), pa.binary()) if pieces is None else pieces,
            "stop": passage_starts + stops,
        }
    )


def remove_spans(
    docs: DataFrame,
    spans: DataFrame,
    remove_fn: Callable[[pa.Array, pa.Array], dict],
    schema: str,
) -> DataFrame:
    """Apply ``remove_fn`` to each text and its packed spans, adding the columns in ``schema``."""
    remove_udf = frames.chunked_udf(
        lambda texts, packed_spans: pa.record_batch(
            remove_fn(texts, packed_spans)
        ).to_struct_array(),
        schema,
    )
    keyed_df = docs.select(frames.pack_row(docs.columns), *frames.document_key())
    result_col = remove_udf(frames.text("row.text").cast("binary"), "spans")
    joined_df = frames.join_documents(
        keyed_df, spans, "left", frames.find_hot_documents(keyed_df)
    )
    result_df = joined_df.select("row", result_col.alias("made"))
    field_names = result_df.schema["made"].dataType.names
    return frames.unpack_row(
        result_df, {name: col("made")[name] for name in field_names}
    )


def collect_spans(span_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames of ``start, stop`` spans and aggregate them into one row per document."""
    projected_dfs = [
        df.select(*DOCUMENT_KEY_COLUMNS, "start", "stop") for df in span_dfs
    ]
    return _group_spans_by_document(reduce(DataFrame.union, projected_dfs))


def unpack_spans(packed_spans: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack and merge each row's spans, returning row indices, starts and stops."""
    values, offsets = arrays.flatten_lists(packed_spans)
    starts = (arrays.parent_indices(offsets) << 32) + (values >> 32)
    starts, stops = arrays.merge_spans(starts, starts + values % 2**32)
    return starts >> 32, starts % 2**32, stops % 2**32


def span_lists(starts: np.ndarray, stops: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert spans to a column of type :data:`SPANS_TYPE`."""
    return arrays.to_list_array(
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), offsets
    )


def remove_byte_spans(
    data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> pa.Array:
    """Remove sorted, disjoint byte spans from flattened texts. No span may cross a text boundary."""
    boundaries = np.concatenate(
        [[0], np.column_stack([starts, stops]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    removed_before = arrays.lengths_to_offsets(stops - starts)[
        np.searchsorted(starts, offsets)
    ]
    return arrays.to_binary_array(data[keep_mask], offsets - removed_before)


def _group_spans_by_document(spans: DataFrame) -> DataFrame:
    # Pack the length rather than the stop, which would make most of a text's spans collide in JVM hashing.
    packed_span = shiftleft(col("start").cast("long"), 32) + (
        col("stop") - col("start")
    )
    return spans.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        collect_set(packed_span).alias("spans")
    )


def _take_document_keys(
    rows: pa.RecordBatch | pa.Table, indices: np.ndarray
) -> dict[str, pa.Array]:
    return {
        name: arrays.to_contiguous(rows[name].take(indices))
        for name in DOCUMENT_KEY_COLUMNS
    }


def _extract_seeds(
    winnowing: Winnowing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each passage's anchor k-gram hash and the range of its window starts.

    A k-gram repeated within a chunk is marked as shared immediately. Only its first occurrence keeps
    the hash, for matching against other chunks; the rest are salted to avoid hot keys.
    """
    for chunk in arrays.rechunk_batches(batches, "text"):
        units = winnowing.units(chunk["text"])
        text_idx, starts, anchors, stops = winnowing.locate(units)
        seeds = units.fingerprints(anchors, winnowing.lead)
        codes = arrays.factorize(seeds)
        duplicate_idx = np.flatnonzero(~arrays.first_occurrence_mask(codes))
        seeds[duplicate_idx] += arrays.mix64(duplicate_idx)
        yield pa.record_batch(
            _take_document_keys(chunk, text_idx)
            | {
                "start": (starts - units.offsets[text_idx]).astype(np.int32),
                "stop": (stops - winnowing.window + 1 - units.offsets[text_idx]).astype(
                    np.int32
                ),
                "seed": seeds.view(np.int64),
                "shared": np.bincount(codes)[codes] > 1,
            }
        )


def _extract_segments(
    winnowing: Winnowing, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rechunk_batches(batches, "text"):
        units = winnowing.units(chunk["text"])
        text_idx, starts, stops = unpack_spans(chunk["spans"])
        text_offsets = units.offsets[text_idx]
        pieces = units.cut(
            text_offsets + starts, text_offsets + stops + winnowing.window - 1
        )
        yield pa.record_batch(
            _take_document_keys(chunk, text_idx) | {"start": starts, "piece": pieces}
        )


def _extract_passages(
    winnowing: Winnowing, keys: KeyFunction | None, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rechunk_batches(batches, "piece"):
        units = winnowing.units(chunk["piece"])
        locations = winnowing.locate(units)
        shifts = chunk["start"].to_numpy() - units.offsets[:-1]
        for i in range(0, len(locations[0]), _PASSAGE_BATCH_SIZE):
            text_idx, starts, anchors, stops = (
                part[i : i + _PASSAGE_BATCH_SIZE] for part in locations
            )
            content = units.cut(starts, stops)
            shift = shifts[text_idx]
            is_run_start = arrays.run_start_mask(text_idx)
            is_run_start[1:] |= pc.not_equal(content[1:], content[:-1]).to_numpy(
                zero_copy_only=False
            )
            run_stops = stops[np.roll(is_run_start, -1)][np.cumsum(is_run_start) - 1]
            columns = {
                "start": starts + shift,
                "piece": content,
                "anchor": anchors + shift,
                "stop": stops + shift,
                "copied_to": run_stops + shift,
            }
            if keys:
                columns["key"] = keys(units, starts, anchors, stops)
            yield pa.record_batch(
                _take_document_keys(chunk, text_idx) | columns
            ).filter(pa.array(is_run_start))
