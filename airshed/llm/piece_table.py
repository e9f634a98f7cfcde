"""Vocabulary and merge rules of a SentencePiece BPE model."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from airshed.llm import arrays

SPACE_MARK = "▁"

# Test string that detects any normalisation other than replacing spaces with the space marker.
_NORMALISATION_PROBE = " a  Ａ\tﬁ "


@dataclass(frozen=True)
class PieceTable:
    """A BPE vocabulary with the model's space marker replaced by plain spaces.

    Attributes:
        ids: Token id of each non-special piece.
        ranks: Merge rank of each non-special piece. On ties, the leftmost pair merges first.
        byte_ids: Byte-fallback token ids, used to encode out-of-vocabulary characters.
        surfaces: Decoded bytes for each token id.
    """

    ids: dict[str, int]
    ranks: dict[str, int]
    byte_ids: list[int]
    surfaces: list[bytes]

    @classmethod
    def load(cls, path: str) -> PieceTable:
        """Load a BPE model with byte fallback and no normalisation; raise ``ValueError`` otherwise."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        normalised = model.normalize(_NORMALISATION_PROBE).replace(SPACE_MARK, " ")
        if (
            not all(map(model.is_byte, byte_ids))
            or normalised != f" {_NORMALISATION_PROBE}"
        ):
            raise ValueError("the model must have byte fallback and no normalisation")

        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        normal_ids = [
            n
            for n in range(len(model))
            if not any(check(n) for check in special_checks)
        ]
        scores = np.array(model.get_score(normal_ids))
        if (scores != scores.round()).any():
            raise ValueError(
                "the model must be of the BPE kind, whose scores are merge ranks"
            )
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(normal_ids)
        ]
        ranks = np.unique(-scores, return_inverse=True)[1].tolist()
        surfaces = {
            n: piece.encode() for n, piece in zip(normal_ids, pieces, strict=True)
        }
        surfaces |= {n: bytes([byte]) for byte, n in enumerate(byte_ids)}
        surfaces[model.unk_id()] = model.decode([model.unk_id()]).encode()
        return cls(
            dict(zip(pieces, normal_ids, strict=True)),
            dict(zip(pieces, ranks, strict=True)),
            byte_ids,
            [surfaces.get(n, b"") for n in range(len(model))],
        )

    def split(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Pre-tokenize texts, returning dictionary-encoded words and per-text word offsets.

        Non-empty texts get a leading space. Texts are split between any two bytes that are never
        adjacent in a piece, such as a letter and a space, so words can be encoded independently.
        """
        prefixed = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, SPACE_MARK, " "), " "
        )
        data, offsets = arrays.flatten_bytes(
            pc.if_else(pc.equal(texts, ""), texts, prefixed)
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1].astype(np.uint16) << 8 | data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).view(pa.string())
        return words.dictionary_encode(), np.searchsorted(boundaries, offsets)

    def merges(self, word: str) -> list[tuple[int, int, int]]:
        """Return ``(rank, start, stop)`` for each BPE merge in ``word``, in the order applied."""
        stop_by_start = {start: start + 1 for start in range(len(word))}
        start_by_stop = {stop: start for start, stop in stop_by_start.items()}
        heap, applied_merges = [], []

        def push_candidate(middle: int) -> None:
            if 0 < middle < len(word):
                start = start_by_stop[middle]
                stop = stop_by_start[middle]
                if (rank := self.ranks.get(word[start:stop])) is not None:
                    heapq.heappush(heap, (rank, start, stop, middle))

        for middle in range(len(word)):
            push_candidate(middle)
        while heap:
            rank, start, stop, middle = heapq.heappop(heap)
            if stop_by_start.get(start) == middle and stop_by_start[middle] == stop:
                stop_by_start[start], start_by_stop[stop] = stop_by_start.pop(
                    middle
                ), start_by_stop.pop(middle)
                applied_merges.append((rank, start, stop))
                push_candidate(start)
                push_candidate(stop)
        return applied_merges

    def encode_word(self, word: str) -> list[int]:
        """Encode one word as token ids by applying its BPE merges."""
        stop_by_start = {start: stop for _, start, stop in self.merges(word)}
        ids, start = [], 0
        while start < len(word):
            piece = word[start : stop_by_start.get(start, start + 1)]
            token_id = self.ids.get(piece)
            ids += (
                [self.byte_ids[byte] for byte in piece.encode()]
                if token_id is None
                else [token_id]
            )
            start += len(piece)
        return ids

    def spell(self, id_lists: pa.Array) -> pa.Array:
        """Decode lists of token ids to bytes, stripping the leading space added by :meth:`split`."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        surface_idx = np.where(
            (ids >= 0) & (ids < len(self.surfaces)), ids, len(self.surfaces)
        )
        data, ends = arrays.flatten_bytes(self._surfaces.take(surface_idx))
        offsets = ends[
            arrays.lengths_to_offsets(
                pc.list_value_length(id_lists).fill_null(0).to_numpy()
            )
        ]
        first_ids = np.append(ids, -1)[np.searchsorted(ends, offsets[:-1], "right") - 1]
        has_leading_space = np.isin(first_ids, self._spaced_ids)
        texts = arrays.to_binary_array(data, offsets)
        return pc.if_else(
            has_leading_space, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array([*self.surfaces, b""])

    @cached_property
    def _spaced_ids(self) -> np.ndarray:
        return np.array(
            [token_id for piece, token_id in self.ids.items() if piece.startswith(" ")]
        )

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table marking the byte pairs that form a word boundary."""
        separable = np.tile(np.arange(256) >> 6 != 2, (256, 1))
        data, offsets = arrays.flatten_bytes(pa.array(self.ids, pa.string()))
        interior_idx = np.setdiff1d(np.arange(len(data)), offsets)
        separable[data[interior_idx - 1], data[interior_idx]] = False
        return separable.ravel()
