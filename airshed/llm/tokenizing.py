"""Batch tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
import os
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airshed.llm import arrays

# Pre-tokenization regex that byte-level BPE applies before merging.
_BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a byte-level vocabulary; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Lookup table of the bytes that can start a UTF-8 whitespace character.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)

_FIRST_NON_LATIN_LEAD_BYTE = 0xC6
_MAX_PLAIN_WORD_LENGTH = 256
_SEPARATOR = "\N{OBJECT REPLACEMENT CHARACTER}"
_SEPARATOR_ID = 2**31

CHUNK_BYTES = 4 * 2**20


def get_tokenizer_path(filename: str) -> str:
    """Return the path to a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


class Encoder:
    """Tokenizes texts on executors, matching ``Tokenizer.encode(text, add_special_tokens=False)``.

    The tokenizer file is read on the driver and broadcast. Texts are never truncated or padded.

    Standard byte-level BPE never merges across the space before a word, so each distinct word in a
    chunk is encoded only once. Short Latin-script words use ``tiktoken`` with the merges from the
    tokenizer file, which is several times faster.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        config = json.loads(config_json)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._definition = spark.sparkContext.broadcast(config_json)
        self._ranks = spark.sparkContext.broadcast(_byte_level_ranks(config))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the per-text offsets."""
        encoded, codes, offsets = self._encode_words(texts)
        ids, word_offsets = arrays.flatten_lists(encoded.take(codes))
        return ids, word_offsets[offsets]

    def lengths(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        encoded, codes, offsets = self._encode_words(texts)
        lengths = encoded.value_lengths().to_numpy().astype(np.int64)
        return pa.array(arrays.segment_sums(lengths[codes], offsets))

    def _encode_words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return token id lists, the list indices that make up the texts, and per-text offsets."""
        if self._ranks.value is None:
            return (
                self._encode_each(texts),
                np.arange(len(texts)),
                np.arange(len(texts) + 1),
            )
        data, offsets = arrays.flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces] = ~_IS_WHITESPACE_LEAD_BYTE[data[spaces + 1]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = arrays.to_binary_array(data, boundaries).dictionary_encode()

        distinct_words = words.dictionary.cast(pa.string())
        is_plain = self._are_plain(distinct_words)
        encoded = [
            self._encode_plain(distinct_words.filter(is_plain)),
            self._encode_each(distinct_words.filter(~is_plain)),
        ]
        encoded_indices = (
            np.where(
                is_plain, np.cumsum(is_plain), is_plain.sum() + np.cumsum(~is_plain)
            )
            - 1
        )
        codes = encoded_indices[words.indices.to_numpy()]
        return pa.concat_arrays(encoded), codes, np.searchsorted(boundaries, offsets)

    def _are_plain(self, words: pa.Array) -> np.ndarray:
        data, offsets = arrays.flatten_bytes(words)
        is_plain = np.diff(offsets) <= _MAX_PLAIN_WORD_LENGTH
        non_latin_positions = np.flatnonzero(data >= _FIRST_NON_LATIN_LEAD_BYTE)
        is_plain[np.searchsorted(offsets, non_latin_positions, "right") - 1] = False
        for token in self._added:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        return is_plain

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        joined, _ = arrays.flatten_bytes(
            pc.binary_join_element_wise(words, "", _SEPARATOR)
        )
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), allowed_special="all"
        )
        word_ends = np.flatnonzero(ids == _SEPARATOR_ID)
        return arrays.to_list_array(
            np.delete(ids, word_ends),
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        encodings = (
            self._tokenizer.encode(t, add_special_tokens=False)
            for t in texts.to_pylist()
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={_SEPARATOR: _SEPARATOR_ID},
        )


def _byte_level_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids for standard byte-level BPE with ids in merge order, else return None."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(_is_whitespace_sensitive(token) for token in config["added_tokens"])
    ):
        return None
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    codepoint_to_byte = {byte: byte for byte in _PRINTABLE_BYTES} | dict(
        enumerate(non_printable, 256)
    )
    merged_tokens = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    tokens = [*map(chr, codepoint_to_byte), *merged_tokens]
    vocab = model["vocab"]
    if not vocab.keys() >= set(tokens) or any(
        vocab[a] >= vocab[b] for a, b in pairwise(merged_tokens)
    ):
        return None
    return {
        token.translate(codepoint_to_byte).encode("latin-1"): vocab[token]
        for token in tokens
    }


def _is_whitespace_sensitive(token: dict) -> bool:
    has_whitespace = any(character.isspace() for character in token["content"])
    return has_whitespace or token["lstrip"] or token["rstrip"] or token["single_word"]
