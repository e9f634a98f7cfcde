"""Pack documents into training sequences using best-fit-decreasing vector bin packing.

Each sequence has limits on token count, document count and attention cost, which is quadratic in
each document's length. Pieces are placed in descending order of length, each into the sequence it
fits most tightly without exceeding any of the three limits.

Pieces are hash-partitioned into shards, which are packed independently. Each shard has a
representative length distribution, so the overhead is about one partly filled sequence per shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    lit,
    pmod,
    struct,
)

from airshed.llm import arrays, frames
from airshed.llm.tokenizing import CHUNK_BYTES, Encoder

DOCUMENTS_PER_SHARD = 32_768

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_PLACEMENT_COLUMNS = ["sequence_id", "offset"]
_ID_TYPE = np.dtype("<u4")


@dataclass(frozen=True)
class Capacity:
    """Per-sequence limits and the heuristic used to select the best fit.

    Attributes:
        tokens: Maximum number of tokens.
        documents: Maximum number of pieces. Defaults to ``tokens``.
        attention: Maximum sum of squared piece lengths. Defaults to ``tokens**2``.
        weights: Weights for the three dimensions, each normalised by its limit. By default tokens
            dominate and the other two break ties.
        fit: ``norm`` selects the sequence with the smallest weighted norm of the residual capacity;
            ``dot`` minimises the weighted dot product of that residual and the piece's demand.
    """

    tokens: int
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-9, 1e-9)
    fit: Literal["norm", "dot"] = "norm"

    def __post_init__(self) -> None:
        if (
            self.limits.min() < 1
            or min(self.weights) < 0
            or self.fit not in ("norm", "dot")
        ):
            raise ValueError(
                "need positive limits, weights from 0 up, and a fit of norm or dot"
            )

    @property
    def limits(self) -> np.ndarray:
        """The token, document and attention capacity of an empty sequence."""
        documents = self.tokens if self.documents is None else self.documents
        attention = self.tokens**2 if self.attention is None else self.attention
        return np.array([self.tokens, documents, attention])

    @property
    def longest_piece(self) -> int:
        """The maximum piece length that fits in an empty sequence."""
        return min(self.tokens, math.isqrt(self.limits[2]))

    def looseness(self, remaining: np.ndarray, demand: np.ndarray) -> np.ndarray:
        """Score a piece against each sequence's remaining capacity; lower is a tighter fit."""
        residual = (remaining - demand) / self.limits
        return (
            residual * (residual if self.fit == "norm" else demand / self.limits)
        ) @ self.weights


class OpenSequences:
    """The sequences in one shard that have remaining capacity."""

    def __init__(self, capacity: Capacity, first_id: int) -> None:
        self._capacity, self._next_id = capacity, first_id
        self._ids = np.empty(0, np.int64)
        self._room = np.empty((0, 3), np.int64)

    def place(self, length: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Place ``count`` pieces of equal length and return their sequence ids and offsets.

        Adding a piece only tightens a sequence's fit, so the best sequence takes as many as it can.
        """
        limits = self._capacity.limits
        demand = np.array([length, 1, length**2])
        if not 1 <= length <= self._capacity.longest_piece:
            raise ValueError(f"a piece of length {length} fits no sequence")
        candidates = np.flatnonzero((self._room >= demand).all(axis=1))
        fit_scores = self._capacity.looseness(self._room[candidates], demand)
        best_idx = candidates[np.argsort(fit_scores, kind="stable")[:count]]

        overflow = max(count - (self._room[best_idx] // demand).min(axis=1).sum(), 0)
        num_new = math.ceil(overflow / (limits // demand).min())
        best_idx = np.append(best_idx, len(self._ids) + np.arange(num_new))
        ids = np.append(self._ids, self._next_id + np.arange(num_new))
        free = np.vstack([self._room, np.tile(limits, (num_new, 1))])

        counts = np.diff(
            np.minimum(
                arrays.lengths_to_offsets((free[best_idx] // demand).min(axis=1)), count
            )
        )
        assigned_idx = np.repeat(best_idx, counts)
        offsets = (
            limits[0] - free[assigned_idx, 0] + length * arrays.concat_ranges(0, counts)
        )
        free[best_idx] -= np.outer(counts, demand)
        is_open = free.all(axis=1)
        self._ids, self._room = ids[is_open], free[is_open]
        self._next_id += num_new
        return ids[assigned_idx], offsets


def pack_documents(
    docs: DataFrame, tokenizer_path: str, capacity: Capacity, eos_id: int
) -> DataFrame:
    """Tokenize, split and pack documents using :func:`tokenize_and_split` and :func:`pack_pieces`."""
    pieces = tokenize_and_split(docs, tokenizer_path, capacity.longest_piece, eos_id)
    return pack_pieces(pieces, capacity, shard_count(docs))


def shard_count(docs: DataFrame) -> int:
    """Return the number of shards to use when packing ``docs``."""
    return max(math.ceil(docs.count() / DOCUMENTS_PER_SHARD), 1)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_length: int, eos_id: int
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` and return ``doc_id, piece, start, length, ids`` rows.

    Documents longer than ``max_length`` are split so that only the first piece can be shorter than
    the limit. ``ids`` holds little-endian uint32 token ids. Null or empty text yields only
    ``eos_id``. Every input row is treated as a document, including duplicates and rows with a null
    id. Other columns are ignored, and empty input produces no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text", CHUNK_BYTES):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id).astype(_ID_TYPE)
            doc_lengths = np.diff(offsets) + 1
            counts = (doc_lengths - 1) // max_length + 1
            row_idx = np.repeat(np.arange(len(chunk)), counts)
            piece_idx = arrays.concat_ranges(0, counts)
            stop = doc_lengths[row_idx] - (counts[row_idx] - 1 - piece_idx) * max_length
            length = np.minimum(stop, max_length)
            byte_offsets = arrays.lengths_to_offsets(length) * _ID_TYPE.itemsize
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": arrays.to_binary_array(ids.view(np.uint8), byte_offsets),
                }
            )

    return docs.select(frames.doc_id(), frames.text()).mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: Capacity, shards: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to any DataFrame with a ``length`` column.

    Pieces in a sequence are contiguous from offset 0. Pieces of equal length are placed in hash
    order, so the result does not depend on input partitioning. The job fails if a length is null,
    less than 1 or too large for a sequence.
    """
    rows = pieces.select(
        frames.pack_row(pieces.columns),
        coalesce("length", lit(0)).cast("long").alias("length"),
    )
    sharded_df = (
        rows.withColumn("hash", frames.row_hash())
        .withColumn("shard", pmod("hash", lit(shards)))
        .repartitionById(shards, col("shard").cast("int"))
        .sortWithinPartitions("shard", desc("length"), "hash")
    )

    # Only shard ids and lengths go to Python. The UDF is stateful, so Spark must not move or repeat it.
    @arrow_udf("sequence_id long, offset long")
    def place_pieces(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _pack_shards(capacity, batches)

    packed_df = sharded_df.select(
        "row", place_pieces.asNondeterministic()("shard", "length").alias("place")
    )
    return frames.unpack_row(
        packed_df, {name: col("place")[name] for name in _PLACEMENT_COLUMNS}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    parts = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.length").alias("lengths"),
        )
    )


def _pack_shards(
    capacity: Capacity, batches: Iterable[tuple[pa.Array, pa.Array]]
) -> Iterator[pa.Array]:
    current_shard, sequences = None, None
    for columns in batches:
        shards, lengths = (column.to_numpy() for column in columns)
        placements = []
        for start, stop in pairwise(
            arrays.run_offsets(arrays.run_start_mask(shards, lengths))
        ):
            if shards[start] != current_shard:
                current_shard = shards[start]
                sequences = OpenSequences(capacity, shards[start] << 32)
            placements.append(sequences.place(lengths[start], stop - start))
        yield pa.StructArray.from_arrays(
            list(np.concatenate(placements, axis=1)), _PLACEMENT_COLUMNS
        )
