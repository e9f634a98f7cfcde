"""Test the predefined corpus plans on the exported tables, and the corpus pipeline."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from airshed.llm import plans, plans_sql
from airshed.llm.tokenizing import get_tokenizer_path
from airshed.sources.scratch import materialize
from tests.comparing import assert_tables_equal, rows
from tests.llm.corpora import apply_random_edits, generate_text

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pydict()
    return dict(zip(table["doc_id"], table["text"], strict=True))


@pytest.mark.parametrize(
    ("plan", "statement"),
    [
        (plans.exact_copies, plans_sql.EXACT_DUPLICATES),
        (plans.near_copies, plans_sql.NEAR_DUPLICATES),
        (plans.repeated_words, plans_sql.REPEATED_WORDS),
        (plans.url_verdicts, plans_sql.URL_VERDICTS),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_plan_matches_reference_sql(spark, data_root, plan, statement):
    input_dir = f"{data_root}/sf0.01"
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.read_parquet(f"{input_dir}/{name}.parquet").create(name)
    assert_tables_equal(
        plan(spark, input_dir).toArrow(), connection.sql(statement).to_arrow_table()
    )


def test_repeated_bytes(spark, data_dir, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    counts = Counter(
        t[pos : pos + 200] for t in encoded.values() for pos in range(len(t) - 199)
    )
    expected = []
    for doc_id, text in encoded.items():
        repeat_mask = np.zeros(len(text), bool)
        for pos in range(len(text) - 199):
            if counts[text[pos : pos + 200]] > 1:
                repeat_mask[pos : pos + 200] = True
        num_spans = np.diff(repeat_mask, prepend=False, append=False).sum() // 2
        digest = sha256(np.frombuffer(text, np.uint8)[~repeat_mask]).hexdigest()
        expected.append((doc_id, len(text), repeat_mask.sum(), num_spans, digest))
    assert rows(plans.repeated_bytes(spark, data_dir)) == expected


def test_nearest_neighbours(spark, data_root):
    table = pq.read_table(f"{data_root}/sf0.1/embeddings.parquet").sort_by("vec_id")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    queries = np.flatnonzero(ids % 20 == 0)
    expected = {(ids[q], ids[v]) for q in queries for v in np.argsort(-scores[q])[:20]}
    actual = rows(
        plans.nearest_neighbours(spark, f"{data_root}/sf0.1"), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_packed_sequences_and_token_lengths(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(plans.BYTE_BPE_FILE))
    token_ids = {
        n: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for n, text in texts.items()
    }
    chunks = plans.packed_sequences(spark, data_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    assert all(
        c.ids_crc32 == zlib.crc32(token_ids[c.doc_id][c.start :][: c.length])
        for c in chunks
    )
    assert sum(chunk.length for chunk in chunks) == total_tokens
    assert len({chunk.sequence_id for chunk in chunks}) <= 1.05 * total_tokens / 1024
    assert plans.token_lengths(
        spark, data_dir
    ).first().total_tokens == total_tokens - len(texts)


def test_sentence_piece_ids(spark, data_dir, texts):
    model = SentencePieceProcessor(
        model_file=get_tokenizer_path(plans.SENTENCE_PIECE_FILE)
    )
    actual = rows(
        plans.sentence_piece_ids(spark, data_dir), "doc_id", "ids", "round_trips"
    )
    assert actual == [
        (doc_id, model.encode(text), True) for doc_id, text in texts.items()
    ]


def test_language_id_accuracy_on_held_out_documents(spark, data_root):
    labels_df = plans.read_table(spark, f"{data_root}/sf0.01", "documents").select(
        "doc_id", "lang"
    )
    predictions = (
        plans.languages(spark, f"{data_root}/sf0.01")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in predictions
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions if row.held_out])
        >= 0.95
    )


def test_each_pipeline_stage_removes_expected_documents(spark, make):
    rng = random.Random(4)
    alphabets = {"aa": "abcdef", "bb": "uvwxyz", "cc": "klmnop"}
    clean_samples = [
        (generate_text(rng, 300, alphabets[lang]), lang) for lang in [*alphabets] * 4
    ]
    passage, (duplicate_text, base_text) = generate_text(rng, 60, "abcdef"), (
        clean_samples[0][0],
        clean_samples[3][0],
    )
    unique_texts = [generate_text(rng, 200, "abcdef") for _ in range(2)]
    dirty_texts = [
        None,
        "12 34",
        "日本 語",
        duplicate_text,
        apply_random_edits(rng, base_text, 2),
    ]
    dirty_texts += [
        f"{unique_texts[0]} {passage}",
        f"{passage}\n{unique_texts[1]}",
        passage,
    ]
    samples = [*clean_samples, *[(text, None) for text in dirty_texts]]
    input_rows = [
        (n, text, lang, "web", len(text or ""))
        for n, (text, lang) in enumerate(samples)
    ]

    docs_df, dropped_ids = (
        make.frame(COLUMNS, [*input_rows, input_rows[1]]).selectExpr("*", "0 AS score"),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, ""))
        assert output_df.dtypes == docs_df.dtypes
        dropped_ids.append(
            [
                n
                for (n,) in rows(
                    docs_df.select("doc_id").exceptAll(output_df.select("doc_id"))
                )
            ]
        )
        docs_df = output_df
    assert dropped_ids == [[12, 13, 14], [1, 15], [16], [19]]
    trimmed_rows = [
        (17, f"{unique_texts[0]} ", len(unique_texts[0]) + 1),
        (18, f"\n{unique_texts[1]}", len(unique_texts[1]) + 1),
    ]
    unchanged_rows = [(n, text, n_chars) for n, text, _, _, n_chars in input_rows[:12]]
    assert rows(docs_df, "doc_id", "text", "n_chars") == unchanged_rows + trimmed_rows


def test_pipeline_outputs_packed_sequences(spark, data_dir, texts):
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    assert (
        0.7 * len(texts)
        < len({chunk.doc_id for chunk in chunks})
        < len(set(texts.values()))
    )
    assert all(
        c.offset + c.length <= 1024 and len(c.ids) == 4 * c.length for c in chunks
    )


def test_pipeline_handles_empty_input(spark, make, tmp_path):
    make.frame(COLUMNS, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == []
