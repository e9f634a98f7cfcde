"""Word-level substring deduplication using relative Lempel-Ziv parsing.

Documents are split into passages (see :mod:`airshed.llm.repeats`). Passages with the same seed (the
``lead`` words at the anchor) go to the same reference block in corpus order, so no other block can
supply a factor as long as a window. Each block is indexed, and each passage is greedily factorized
against everything before it in the block. A greedy parse misses matches that span a factor's end,
so parsing resumes at the first window that crosses it. Long factors are the duplicate spans.

A frequent seed is split across several blocks, partitioned by the words that follow it. Literals
that may match across a block boundary are parsed again, partitioned by the words before the seed.
The few that remain are parsed per window, and those at the final boundaries are compared directly.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, row_number, split

from airshed.llm import arrays, frames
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
from airshed.llm.units import WordUnits

BLOCK_BYTES = 6 * 2**20

_SEED_PARTITIONS = 4
_OUTPUT_FIELDS = f"n_words long, n_removed long, spans {SPANS_TYPE}, kept_words binary, kept_text binary"


def remove_repeated_words(
    docs: DataFrame, window: int = 20, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position, and the first one is kept. Words are
    split on ASCII whitespace and compared exactly. Every input row is returned, with these columns
    added:

    - ``n_words`` and ``n_removed``: total and removed word counts;
    - ``spans``: the maximal removed runs, as half-open ranges of word indices;
    - ``kept_words``: the remaining words joined by single spaces;
    - ``kept_text``: the original text without those runs and their trailing whitespace.

    Null texts have no words, and null ids sort last. Different texts with the same id are ordered
    by hash. Duplicate rows count as one document, and each receives its result. Texts are never
    truncated, and empty input returns no rows. ``block_bytes`` controls how much data each task
    indexes and does not affect the result.
    """
    spans = frames.materialise_and_clean_up(
        lambda: _find_duplicate_spans(docs, window, block_bytes)
    )
    deduped_df = remove_spans(docs, spans, _remove_spans, _OUTPUT_FIELDS)
    return deduped_df.withColumns(
        {c: col(c).cast("string") for c in ("kept_words", "kept_text")}
    )


class ReferenceBlock:
    """Concatenated word sequences with an index of each window's first occurrence."""

    def __init__(self, codes: np.ndarray, offsets: np.ndarray, window: int) -> None:
        self._codes, self._window = codes, window
        self._offsets = offsets
        self._ends = np.repeat(offsets[1:], np.diff(offsets))
        self._starts = np.flatnonzero(np.arange(len(codes)) + window <= self._ends)
        window_ids = arrays.factorize(
            arrays.factorize_windows(codes, window)[self._starts]
        )
        self._sources = self._starts[arrays.first_occurrence_mask(window_ids)][
            window_ids
        ]

    def literals(self) -> np.ndarray:
        """Return the start positions of windows with no earlier match in the block."""
        return self._starts[self._sources == self._starts]

    def long_factors(self) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorized parse of all sequences and return factors at least one window long."""
        matched = self._sources < self._starts
        starts = np.append(self._starts[matched], len(self._codes))
        sources = self._sources[matched]
        factors = [np.empty((2, 0), np.int64)]
        cursor = self._offsets[:-1]
        end = self._offsets[1:]
        while len(cursor):
            match_idx = np.searchsorted(starts, cursor)
            in_bounds = starts[match_idx] < end
            match_idx = match_idx[in_bounds]
            end = end[in_bounds]
            stop = starts[match_idx] + self._match_lengths(
                starts[match_idx], sources[match_idx]
            )
            factors.append(np.stack([starts[match_idx], stop]))
            cursor = stop - self._window + 1
        return tuple(np.concatenate(factors, axis=1))

    def _match_lengths(self, starts: np.ndarray, sources: np.ndarray) -> np.ndarray:
        """Return match lengths, extending each window until a mismatch or the end of a sequence."""
        max_lengths = np.minimum(
            self._ends[starts] - starts, self._ends[sources] - sources
        )
        lengths = np.full(len(starts), self._window)
        active = np.arange(len(starts))
        while len(active := active[lengths[active] < max_lengths[active]]):
            offset = lengths[active]
            is_equal = (
                self._codes[starts[active] + offset]
                == self._codes[sources[active] + offset]
            )
            active = active[is_equal]
            lengths[active] += 1
        return lengths


@dataclass(frozen=True)
class _BlockPartitioner:
    """Partitions passages into blocks by seed, then by the following or preceding words."""

    winnowing: Winnowing
    by_following: bool = True

    def keys(
        self,
        words: WordUnits,
        starts: np.ndarray,
        anchors: np.ndarray,
        stops: np.ndarray,
    ) -> pa.Array:
        """Build partition keys: the seed hash, then a short hash per context word, nearest first."""
        seed_length = self.winnowing.lead
        steps = np.arange(self.winnowing.window - self.winnowing.lead)
        context_idx = anchors[:, None] + (
            seed_length + steps if self.by_following else -1 - steps
        )
        in_bounds = (starts[:, None] <= context_idx) & (context_idx < stops[:, None])
        context = (
            words.hashes.take(context_idx, mode="clip").astype(np.uint16) * in_bounds
        )
        seeds = (
            words.fingerprints(anchors, seed_length)
            .view(np.uint16)
            .reshape(-1, _SEED_PARTITIONS)
        )
        keys = np.hstack([seeds, context]).view(np.uint8)
        return arrays.to_binary_array(
            keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1]
        )

    def at_boundary(
        self, keys: pa.Array, passage_idx: np.ndarray, anchor_offsets: np.ndarray
    ) -> np.ndarray:
        """Flag windows starting ``anchor_offsets`` before their anchors that may match other blocks.

        The key prefix covered by such a window must match the block's minimum or maximum key.
        """
        key_parts = arrays.flatten_bytes(keys)[0].view(np.uint16).reshape(len(keys), -1)
        bounds = (
            np.frombuffer(key, np.uint16) for key in pc.min_max(keys).as_py().values()
        )
        prefix_lengths = np.maximum(
            *(np.minimum.accumulate(key_parts == bound, 1).sum(1) for bound in bounds)
        )
        covered_lengths = (
            key_parts.shape[1] - anchor_offsets
            if self.by_following
            else _SEED_PARTITIONS + anchor_offsets
        )
        return prefix_lengths[passage_idx] >= covered_lengths


def _corpus_order() -> list[Column | str]:
    return [asc_nulls_last("doc_id"), "version", "start"]


def _find_duplicate_spans(docs: DataFrame, window: int, block_bytes: int) -> DataFrame:
    seed_length = max(window // 3, 1)
    is_span = col("piece").isNull()
    sparse, dense, full = (
        Winnowing(WordUnits, window, n)
        for n in (seed_length, window - seed_length + 1, window)
    )
    candidates = frames.materialise_and_clean_up(
        lambda: find_candidate_pieces(docs, sparse).distinct()
    )
    spans = []
    for layout in (
        _BlockPartitioner(sparse),
        _BlockPartitioner(dense, by_following=False),
        _BlockPartitioner(full),
    ):
        matches = _parse_blocks(candidates, layout, block_bytes)
        spans.append(matches.filter(is_span))
        candidates = matches.filter(~is_span)

    # Only the earliest occurrences of each block's first and last window remain.
    words = split(col("piece").cast("string"), r"[ \x09-\x0D]+")
    row_num = row_number().over(Window.partitionBy(words).orderBy(*_corpus_order()))
    return collect_spans(
        [*spans, candidates.withColumn("place", row_num).filter(col("place") > 1)]
    )


def _parse_blocks(
    candidates: DataFrame, layout: _BlockPartitioner, block_bytes: int
) -> DataFrame:
    """Range-partition the candidates' passages into blocks and parse each block for matches."""
    estimated_bytes = estimate_passage_bytes(candidates, layout.winnowing)
    num_partitions = frames.task_count(
        candidates.sparkSession, estimated_bytes, block_bytes
    )
    return frames.materialise(
        split_passages(candidates, layout.winnowing, layout.keys)
        .repartitionByRange(num_partitions, "key", *_corpus_order())
        .sortWithinPartitions(*_corpus_order())
        .mapInArrow(partial(_parse_block, layout), MATCHES_SCHEMA)
    )


def _parse_block(
    layout: _BlockPartitioner, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a block's duplicate spans and any literals that may also occur in other blocks."""
    if not (batches := list(batches)):
        return
    passages = pa.concat_batches(batches)
    batches.clear()
    words = WordUnits(passages["piece"])
    offsets = words.offsets
    window = layout.winnowing.window
    block = ReferenceBlock(arrays.factorize(words.strings()), offsets, window)
    word_to_passage = arrays.parent_indices(offsets)

    starts, stops = block.long_factors()
    passage_idx = word_to_passage[starts]
    yield build_match_batch(
        passages,
        passage_idx,
        starts - offsets[passage_idx],
        stops - offsets[passage_idx],
    )

    # In periodic text, the windows after the first passage are duplicates of it.
    sizes = np.diff(offsets)
    extents = passages["copied_to"].to_numpy() - passages["start"].to_numpy()
    passage_idx = np.flatnonzero(extents > sizes)
    yield build_match_batch(
        passages, passage_idx, sizes[passage_idx] - window + 1, extents[passage_idx]
    )

    literals = block.literals()
    is_unresolved = np.zeros(offsets[-1], bool)
    passage_idx = word_to_passage[literals]
    anchors = (
        offsets[:-1] + passages["anchor"].to_numpy() - passages["start"].to_numpy()
    )
    is_unresolved[literals] = layout.at_boundary(
        passages["key"], passage_idx, anchors[passage_idx] - literals
    )
    passage_idx, run_starts, run_stops = window_runs(is_unresolved, offsets, window)
    pieces = words.cut(
        offsets[passage_idx] + run_starts, offsets[passage_idx] + run_stops
    )
    yield build_match_batch(passages, passage_idx, run_starts, run_stops, pieces)


def _remove_spans(texts: pa.Array, packed: pa.Array) -> dict:
    words = WordUnits(texts)
    row_idx, starts, stops = unpack_spans(packed)
    span_offsets = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    n_words = np.diff(words.offsets)
    n_removed = arrays.segment_sums(stops - starts, span_offsets)
    abs_starts = words.offsets[row_idx] + starts
    abs_stops = words.offsets[row_idx] + stops

    keep_mask = np.ones(words.offsets[-1], bool)
    keep_mask[arrays.concat_ranges(abs_starts, stops - starts)] = False
    kept_words = arrays.to_list_array(
        words.strings().filter(keep_mask),
        arrays.lengths_to_offsets(n_words - n_removed),
    )
    next_word_starts = np.append(words.starts, len(words.data))[abs_stops]
    byte_stops = np.minimum(next_word_starts, words.byte_offsets[row_idx + 1])
    return {
        "n_words": n_words,
        "n_removed": n_removed,
        "spans": span_lists(starts, stops, span_offsets),
        "kept_words": pc.binary_join(kept_words, pa.scalar(b" ")),
        "kept_text": remove_byte_spans(
            words.data, words.byte_offsets, words.starts[abs_starts], byte_stops
        ),
    }
