"""Language identification by word-first backoff (after Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its known character n-grams, using the longest n-gram
length that has a match. Each text is assigned the language with the highest total word score.

Words are lowercased sequences of letters and combining marks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from airshed.llm import arrays, frames
from airshed.llm.units import WordUnits
from airshed.sources.scratch import scratch_scope

UNDETERMINED = "und"

# This order denotes whole-word features; any other order n denotes character n-grams.
_WORD_FEATURE_ORDER = 0
_PREDICTION_SCHEMA = "lang_pred string, score double"
_NON_WORD_PATTERN = r"(^|[^\pL\pM])\PL*"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by feature and language, stored as a sparse (CSR) matrix.

    Attributes:
        languages: Sorted language labels learned in training.
        longest_ngram: Maximum n-gram length, at which backoff starts.
        features: Hash of each known word and n-gram.
        offsets: Offsets of each feature's entries in ``language`` and ``gain``.
        language: Language index of each entry.
        gain: Log frequency of each entry, minus the baseline for unseen features.
    """

    languages: tuple[str, ...]
    longest_ngram: int
    features: np.ndarray
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's predicted language and that language's mean per-word probability."""
        if not self.languages:
            return _to_prediction_array(
                pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
            )
        words, codes, offsets = _words(texts)
        scores = self._score(words)
        likelihoods = np.exp(scores - scores.max(axis=0))
        totals = np.array([arrays.segment_sums(row[codes], offsets) for row in scores])
        best = totals.argmax(axis=0)
        counts = np.diff(offsets)
        word_probs = (likelihoods / likelihoods.sum(axis=0))[
            np.repeat(best, counts), codes
        ]
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            (best + 1) * (counts > 0)
        )
        return _to_prediction_array(
            labels, arrays.segment_sums(word_probs, offsets) / np.maximum(counts, 1)
        )

    def _score(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for order in (_WORD_FEATURE_ORDER, *range(self.longest_ngram, 0, -1)):
            hashes, word_idx = _hash_features(words.take(unscored), order)
            rows = self._index.get_indexer(hashes)
            word_idx = word_idx[rows >= 0]
            rows = rows[rows >= 0]
            match_counts = np.bincount(word_idx, minlength=len(unscored))
            sizes = self.offsets[rows + 1] - self.offsets[rows]
            entries = arrays.concat_ranges(self.offsets[rows], sizes)
            word_idx = np.repeat(word_idx, sizes)
            flat_idx = (
                self.language[entries].astype(np.int64) * len(words)
                + unscored[word_idx]
            )
            np.add.at(
                scores.reshape(-1),
                flat_idx,
                self.gain[entries] / match_counts[word_idx],
            )
            unscored = unscored[match_counts == 0]
        return scores

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.features)


def fit_language_model(
    docs: DataFrame, longest_ngram: int = 4, max_entries: int = 1_000_000
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Words and n-grams are counted over all such rows, including duplicates. The model keeps the most
    frequent features per language and order, up to ``max_entries`` in total, which bounds the
    broadcast size. Labels whose texts contain no letters are omitted.
    """
    with scratch_scope():
        labelled = docs.select(col("lang").cast("string"), frames.text()).dropna()
        word_counts = labelled.mapInArrow(
            _count_words, "lang string, word string, count long"
        )
        word_counts = word_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        features = word_counts.mapInArrow(
            partial(_count_features, longest_ngram),
            "lang string, feature long, count long, n int",
        )
        feature_counts = frames.materialise(
            features.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count"))
        )
        totals = (
            feature_counts.groupBy("lang", "n")
            .agg(F.sum("count").alias("total"))
            .toArrow()
        )
        entries_per_group = max_entries // max(len(totals), 1)
        entries = frames.top_k_by_count(
            feature_counts, ["lang", "n"], entries_per_group
        ).toArrow()
    return _build_model(
        entries.join(totals, ["lang", "n"]).sort_by("feature"), longest_ngram
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to every row, based only on its full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties, such as for an unknown script, resolve to the label that sorts first, with the
    probability split evenly among the tied labels.
    """
    broadcast_model = frames.BroadcastObject(docs.sparkSession, model)
    predict_udf = frames.chunked_udf(
        lambda texts: broadcast_model.value.predict(texts), _PREDICTION_SCHEMA
    )
    predictions = docs.select(
        frames.pack_row(docs.columns), predict_udf(frames.text()).alias("found")
    )
    return frames.unpack_row(
        predictions, {name: col("found")[name] for name in ("lang_pred", "score")}
    )


def _to_prediction_array(labels: pa.Array, scores: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [labels, np.minimum(scores, 1)], ["lang_pred", "score"]
    )


def _build_model(entries: pa.Table, longest_ngram: int) -> LanguageModel:
    languages = sorted(entries["lang"].unique().to_pylist())
    features = entries["feature"].to_numpy()
    orders = entries["n"].to_numpy()
    log_frequency = np.log(entries["count"].to_numpy() / entries["total"].to_numpy())
    # Smoothing: unseen features get half the frequency of the rarest known feature of the same order.
    unseen_log_frequency = np.zeros(longest_ngram + 1)
    np.minimum.at(unseen_log_frequency, orders, log_frequency - np.log(2))
    is_feature_start = arrays.run_start_mask(features)
    return LanguageModel(
        tuple(languages),
        longest_ngram,
        features[is_feature_start],
        arrays.run_offsets(is_feature_start),
        pc.index_in(entries["lang"], pa.array(languages, pa.string())).to_numpy(),
        log_frequency - unseen_log_frequency[orders],
    )


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct words, the dictionary code of each occurrence, and per-text offsets.

    Texts are split on whitespace first so that the regex only runs on distinct tokens.
    """
    raw_tokens = WordUnits(texts)
    encoded_tokens = raw_tokens.strings().dictionary_encode()
    lowered = pc.utf8_lower(encoded_tokens.dictionary.cast(pa.string()))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowered))
    cleaned = pc.replace_substring_regex(
        lowered.filter(has_non_alpha), _NON_WORD_PATTERN, " "
    )
    subtokens = WordUnits(pc.replace_with_mask(lowered, has_non_alpha, cleaned))
    words = subtokens.strings().dictionary_encode()
    occurrences = arrays.to_list_array(words.indices, subtokens.offsets).take(
        encoded_tokens.indices
    )
    codes, offsets = arrays.flatten_lists(occurrences)
    return words.dictionary.cast(pa.string()), codes, offsets[raw_tokens.offsets]


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each feature of the given order and the index of its source word."""
    if order == _WORD_FEATURE_ORDER:
        return WordUnits(words).hashes.view(np.int64), np.arange(len(words))
    if order > 1:
        words = pc.binary_join_element_wise("", words, "", " ")
    text = arrays.flatten_bytes(words)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    lengths = pc.utf8_length(words).to_numpy()
    counts = np.maximum(lengths - order + 1, 0)
    starts = arrays.concat_ranges(arrays.lengths_to_offsets(lengths)[:-1], counts)
    hashes = np.full(len(starts), order, np.uint64)
    for char_offset in range(order):
        hashes = (hashes + code_points[starts + char_offset]) * arrays.GOLDEN_GAMMA
    return arrays.mix64(hashes).view(np.int64), np.repeat(np.arange(len(words)), counts)


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rechunk_batches(batches, "text", 2 * arrays.CHUNK_BYTES):
        words, codes, offsets = _words(chunk["text"])
        labels = chunk["lang"].dictionary_encode()
        label_codes = np.repeat(
            labels.indices.to_numpy().astype(np.int64), np.diff(offsets)
        )
        pairs, counts = np.unique(label_codes << 32 | codes, return_counts=True)
        lang = labels.dictionary.take(pairs >> 32)
        word = words.take(pairs % 2**32)
        yield pa.record_batch({"lang": lang, "word": word, "count": counts})


def _count_features(
    longest: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in arrays.rechunk_batches(batches, "word"):
        for order in range(longest + 1):
            hashes, word_idx = _hash_features(chunk["word"], order)
            occurrences = pa.table(chunk.select(["lang", "count"]).take(word_idx))
            grouped = occurrences.append_column("feature", [hashes]).group_by(
                ["lang", "feature"], False
            )
            summed = grouped.aggregate([("count", "sum")]).rename_columns(
                {"count_sum": "count"}
            )
            yield from summed.append_column(
                "n", [np.full(len(summed), order, "i4")]
            ).to_batches()
