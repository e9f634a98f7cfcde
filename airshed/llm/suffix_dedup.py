"""Byte-level substring deduplication using a distributed sparse suffix array.

Suffixes starting at anchors (see :mod:`airshed.llm.repeats`) are range-partitioned by their leading
bytes, using sampled range bounds. Each bucket uses multikey quicksort to sort both its suffixes and
the reversed bytes preceding them. Two windows are equal if and only if they match from the anchor
forward to the window end and backward to the window start. This is determined from the longest
common prefixes (LCP) of adjacent entries in the two sort orders.

A frequent passage is split across as many buckets as needed. A window can have a duplicate in
another bucket only if its suffix matches the bucket's first or last suffix. These windows mostly
differ in the bytes before the passage, so they are sorted again in reverse. The few that remain are
sorted with an anchor at every byte, after which only the two strings at each boundary are compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    decode,
    encode,
    reverse,
    spark_partition_id,
    substr,
)

from airshed.llm import arrays, frames
from airshed.llm.multikey import SortedStrings
from airshed.llm.repeats import (
    MATCHES_SCHEMA,
    SPANS_TYPE,
    Winnowing,
    collect_spans,
    build_match_batch,
    estimate_passage_bytes,
    split_passages,
    remove_spans,
    span_lists,
    find_candidate_pieces,
    unpack_spans,
    window_runs,
    remove_byte_spans,
)
from airshed.llm.units import ByteUnits

BUCKET_BYTES = 16 * 2**20

_OUTPUT_FIELDS = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept_bytes binary, kept_text binary"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every substring of ``length`` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones within a document. A match never spans
    a document boundary. Every input row is returned, with these columns added:

    - ``n_bytes`` and ``n_removed``: total and removed UTF-8 byte counts;
    - ``spans``: the maximal removed runs, as half-open byte ranges;
    - ``kept_bytes``: the exact remaining bytes;
    - ``kept_text``: the remaining bytes without partial characters left at span boundaries.

    Null texts are treated as empty. Each row is a separate document, even with a null or duplicate
    id, so duplicate rows match each other. Texts are never truncated, and empty input returns no
    rows. ``bucket_bytes`` controls how much data each task sorts and does not affect the result.
    """
    spans = frames.materialise_and_clean_up(
        lambda: _find_duplicate_spans(docs, length, bucket_bytes)
    )
    deduped_df = remove_spans(docs, spans, _remove_spans, _OUTPUT_FIELDS)
    return deduped_df.withColumn("kept_text", col("kept_text").cast("string"))


def _find_duplicate_spans(docs: DataFrame, length: int, bucket_bytes: int) -> DataFrame:
    seed_length = max(length // 4, 1)
    is_span = col("piece").isNull()
    sparse, dense, full = (
        Winnowing(ByteUnits, length, n)
        for n in (seed_length, length - seed_length + 1, length)
    )
    candidates = frames.materialise_and_clean_up(
        lambda: find_candidate_pieces(docs, sparse)
    )
    forward_matches = _sort_suffixes(candidates, sparse, bucket_bytes)
    backward_matches = _mirror_positions(
        _sort_suffixes(
            _mirror_positions(forward_matches.filter(~is_span)), dense, bucket_bytes
        )
    )
    final_matches = _sort_suffixes(
        backward_matches.filter(~is_span), full, bucket_bytes
    )

    # Only the first and last window of each bucket remain.
    occurrence_count = count("*").over(Window.partitionBy("piece"))
    boundary_matches = (
        final_matches.filter(~is_span)
        .withColumn("sides", occurrence_count)
        .filter(col("sides") > 1)
    )
    return collect_spans(
        [
            boundary_matches,
            *(
                df.filter(is_span)
                for df in (forward_matches, backward_matches, final_matches)
            ),
        ]
    )


def _sort_suffixes(
    candidates: DataFrame, winnowing: Winnowing, bucket_bytes: int
) -> DataFrame:
    """Run one distributed sort of the candidates' anchored suffixes and return the matches."""
    num_partitions = frames.task_count(
        candidates.sparkSession,
        estimate_passage_bytes(candidates, winnowing),
        bucket_bytes,
    )
    suffix = substr("piece", (col("anchor") - col("start") + 1).cast("int"))
    return frames.materialise(
        split_passages(candidates, winnowing)
        .withColumn("origin", spark_partition_id())
        .repartitionByRange(
            num_partitions, suffix, *frames.DOCUMENT_KEY_COLUMNS, "start", "origin"
        )
        .mapInArrow(partial(_sort_bucket, winnowing.window), MATCHES_SCHEMA)
    )


def _mirror_positions(matches: DataFrame) -> DataFrame:
    """Reverse each match's bytes and negate its positions. Applying this twice is a no-op."""
    reversed_piece = encode(reverse(decode("piece", "ISO-8859-1")), "ISO-8859-1")
    return matches.withColumns(
        {"start": -col("stop"), "stop": -col("start"), "piece": reversed_piece}
    )


def _sort_bucket(
    length: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a bucket's duplicate windows and each distinct window that may match other buckets."""
    if not (batches := list(batches)):
        return
    passages = pa.concat_batches(batches)
    batches.clear()
    data, offsets = arrays.flatten_bytes(passages["piece"])
    sizes = np.diff(offsets)
    doc_positions = passages["start"].to_numpy()

    # Every window of a duplicate passage is a duplicate, so only distinct passages need sorting.
    codes = arrays.factorize(passages["piece"])
    extents = passages["copied_to"].to_numpy() - doc_positions
    duplicate_idx = np.flatnonzero((np.bincount(codes)[codes] > 1) | (extents > sizes))
    yield build_match_batch(
        passages, duplicate_idx, np.zeros_like(duplicate_idx), extents[duplicate_idx]
    )

    distinct_idx = np.flatnonzero(arrays.first_occurrence_mask(codes))
    starts = offsets[distinct_idx]
    stops = offsets[distinct_idx + 1]
    anchors = starts + (passages["anchor"].to_numpy() - doc_positions)[distinct_idx]
    is_duplicate, is_unresolved = _compare_windows(data, starts, anchors, stops, length)
    yield build_match_batch(passages, *window_runs(is_duplicate, offsets, length))
    passage_idx, run_starts, run_stops = window_runs(is_unresolved, offsets, length)
    pieces = arrays.slices(
        data, offsets[passage_idx] + run_starts, offsets[passage_idx] + run_stops
    )
    yield build_match_batch(passages, passage_idx, run_starts, run_stops, pieces)


def _compare_windows(
    data: np.ndarray,
    starts: np.ndarray,
    anchors: np.ndarray,
    stops: np.ndarray,
    length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return start-position masks for duplicate windows and for those to compare across buckets."""
    suffixes = SortedStrings.of(data, anchors, stops)
    reversed_prefixes = SortedStrings.of(
        data[::-1], len(data) - anchors, len(data) - starts
    )
    max_offsets = anchors - starts
    min_offsets = length - (stops - anchors)
    is_duplicate, is_unresolved = np.zeros((2, len(data)), bool)
    for anchor_offset in range(min_offsets.min(), max_offsets.max() + 1):
        passage_idx = np.flatnonzero(
            (min_offsets <= anchor_offset) & (anchor_offset <= max_offsets)
        )
        suffix_ranks = suffixes.classes(length - anchor_offset)
        at_boundary = (suffix_ranks[passage_idx] == 0) | (
            suffix_ranks[passage_idx] == suffix_ranks.max()
        )
        window_ids = arrays.factorize(
            (
                suffix_ranks * len(suffix_ranks)
                + reversed_prefixes.classes(anchor_offset)
            )[passage_idx]
        )
        is_first = arrays.first_occurrence_mask(window_ids)
        is_duplicate[anchors[passage_idx] - anchor_offset] = (
            np.bincount(window_ids)[window_ids] > 1
        )
        is_unresolved[anchors[passage_idx] - anchor_offset] = at_boundary & is_first
    return is_duplicate, is_unresolved


def _remove_spans(texts: pa.Array, packed: pa.Array) -> dict:
    data, offsets = arrays.flatten_bytes(texts)
    row_idx, starts, stops = unpack_spans(packed)
    span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
    abs_starts = offsets[row_idx] + starts
    abs_stops = offsets[row_idx] + stops
    kept_bytes = remove_byte_spans(data, offsets, abs_starts, abs_stops)

    # Expand spans to character boundaries. UTF-8 uses up to three continuation bytes (10xxxxxx).
    for _ in range(3):
        abs_starts -= (data[abs_starts] >> 6 == 2) & (abs_starts > offsets[row_idx])
        abs_stops += (data.take(abs_stops, mode="clip") >> 6 == 2) & (
            abs_stops < offsets[row_idx + 1]
        )
    abs_starts[1:] = np.maximum(abs_starts[1:], abs_stops[:-1])
    return {
        "n_bytes": np.diff(offsets),
        "n_removed": arrays.segment_sums(stops - starts, span_offsets),
        "spans": span_lists(starts, stops, span_offsets),
        "kept_bytes": kept_bytes,
        "kept_text": remove_byte_spans(data, offsets, abs_starts, abs_stops),
    }
