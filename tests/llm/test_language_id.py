"""Test language identification against a pure Python reference and on held-out texts."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex

from airshed.llm.language_id import UNDETERMINED, fit_language_model, identify_languages
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, sort_rows, generate_text

# Synthetic languages, distinguished by their alphabets.
ALPHABETS = {"aa": "abcde", "bb": "cdefgé", "cc": "aeßxyz"}
COLUMNS = "lang string, text string"


def generate_samples(seed: int, samples_per_lang: int) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    return [
        (lang, generate_text(rng, 15, alphabet))
        for lang, alphabet in [*ALPHABETS.items()] * samples_per_lang
    ]


def features(text: str | None) -> list[list[list[str]]]:
    """Return per-word features in backoff order: word, 4-grams, 3-grams, 2-grams, characters."""
    words = regex.findall(r"\p{L}[\p{L}\p{M}]*", (text or "").lower())
    return [
        [
            [w],
            *[
                [f" {w} "[pos : pos + n] for pos in range(len(w) + 3 - n)]
                for n in (4, 3, 2)
            ],
            [*w],
        ]
        for w in words
    ]


def test_scores_back_off_from_words_to_shorter_ngrams(make):
    training_rows = generate_samples(0, 20)
    counts = defaultdict(Counter)
    for lang, text in training_rows:
        for word_features in features(text):
            for level, ngrams in enumerate(word_features):
                counts[level, lang].update(ngrams)
    log_probs = {
        key: {f: math.log(n / c.total()) for f, n in c.items()}
        for key, c in counts.items()
    }

    def score_word(word_features: list[list[str]]) -> list[float]:
        for level, ngrams in enumerate(word_features):
            tables = [log_probs[level, lang] for lang in ALPHABETS]
            unseen_log_prob = min(min(table.values()) for table in tables) - math.log(2)
            if known_ngrams := [
                f for f in ngrams if any(f in table for table in tables)
            ]:
                return [
                    np.mean([table.get(f, unseen_log_prob) for f in known_ngrams])
                    for table in tables
                ]
        return [0.0] * len(ALPHABETS)

    texts = [text for _, text in generate_samples(1, 5)]
    texts += ["qbq, qXYq!3Fé", "12 ?", "日本", "\u0301", "e\u0301"]
    docs = [*enumerate([*texts, "abba " * 30_000]), *EDGE_CASE_DOCS]
    expected = []
    for doc_id, text in docs:
        scores = np.array(
            [
                score_word(word_features)
                for word_features in features(text and text[:500])
            ]
        )
        if not len(scores):
            expected.append((doc_id, text, UNDETERMINED, 0))
            continue
        best_index = scores.sum(axis=0).argmax()
        likelihoods = np.exp(scores)
        confidence = np.mean(likelihoods[:, best_index] / likelihoods.sum(axis=1))
        expected.append((doc_id, text, [*ALPHABETS][best_index], confidence))

    invalid_rows = [(None, "abc"), ("dd", None), ("ee", "1")]
    model = fit_language_model(make.frame(COLUMNS, training_rows + invalid_rows))
    predictions_df = identify_languages(documents(make, docs), model)
    expected_approx = [
        (*row, pytest.approx(confidence)) for *row, confidence in sort_rows(expected)
    ]
    assert (
        rows(predictions_df, "doc_id", "text", "lang_pred", "score") == expected_approx
    )


def test_small_model_respects_max_entries_and_classifies_held_out_texts(make):
    model = fit_language_model(
        make.frame(COLUMNS, generate_samples(2, 100)), max_entries=900
    )
    assert 0 < len(model.gain) <= 900
    predictions_df = identify_languages(
        make.frame(COLUMNS, generate_samples(3, 50)), model
    )
    assert (
        predictions_df.filter("lang = lang_pred AND score BETWEEN 0.34 AND 1").count()
        == 150
    )


def test_model_without_training_data_predicts_undetermined(make):
    model = fit_language_model(make.frame(COLUMNS, []))
    predictions_df = identify_languages(documents(make, [(1, "abc")]), model)
    assert rows(predictions_df, "lang_pred", "score") == [(UNDETERMINED, 0)]
    assert rows(identify_languages(documents(make, []), model)) == []
