"""Test the DataFrame-based lattice tokenizer against the SentencePiece library."""

from __future__ import annotations

import random
import re

import pytest
from sentencepiece import SentencePieceProcessor

from airshed.llm.piece_table import SPACE_MARK, PieceTable
from airshed.llm.plans import SENTENCE_PIECE_FILE
from airshed.llm.sentence_pieces import decode, encode
from airshed.llm.tokenizing import get_tokenizer_path
from airshed.operators.skew import ROWS_PER_TASK_SETTING
from airshed.session import settings
from tests.comparing import rows
from tests.llm.corpora import EDGE_CASE_DOCS, documents, sort_rows, generate_text

SNIPPETS = [*"   \n\r\t-=.aet0é日本🙂𝔘\0", SPACE_MARK, "tion", "the", "<s>", "<0x41>"]


@pytest.fixture(scope="module")
def table() -> PieceTable:
    return PieceTable.load(get_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.fixture(scope="module")
def model() -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=get_tokenizer_path(SENTENCE_PIECE_FILE))


@pytest.mark.parametrize(("frequent_words", "limit"), [(0, "10m"), (500, "-1")])
def test_ids_match_sentencepiece_and_round_trip(
    make, table, model, frequent_words, limit
):
    rng = random.Random(frequent_words)
    pieces = list(table.ids)
    texts = ["".join(rng.choices(SNIPPETS, k=rng.randrange(25))) for _ in range(300)]
    texts += ["".join(rng.choices(pieces, k=12)) for _ in range(300)]
    texts += [
        f"a{char * n}{suffix}"
        for n in range(1, 70)
        for char in " -e"
        for suffix in ("", "b")
    ]
    texts += ["a" * 30_001, "ab" * 5_000, generate_text(rng, 8_000)]
    docs = [*enumerate(texts, 1000), *EDGE_CASE_DOCS]
    with settings(make.spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        decoded_df = decode(encode(documents(make, docs), table, frequent_words), table)
    expected = [
        (n, model.encode(text or ""), (text or "").replace(SPACE_MARK, " "), "theirs")
        for n, text in docs
    ]
    assert rows(decoded_df, "doc_id", "ids", "text", "version") == sort_rows(expected)


def test_verify_flags_round_trip_failures_without_shuffling_text(make, table, capsys):
    docs = [
        (1, f"a {SPACE_MARK} comes back as a space"),
        (2, "x" * 100 + " twice" * 2),
        *EDGE_CASE_DOCS,
    ]
    with settings(make.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        encoded_df = encode(
            documents(make, docs), table, frequent_words=10, verify=True
        )
        assert rows(encoded_df, "doc_id", "round_trips") == sort_rows(
            (n, n != 1) for n, _ in docs
        )
        encoded_df.explain("formatted")
    plan_nodes = capsys.readouterr().out.split("\n\n")
    shuffles = [node for node in plan_nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert len(shuffles) == 4 and not any("text#" in node for node in shuffles)


def test_encodes_rare_words_when_hot_key_is_split_across_tasks(spark, table, model):
    docs = [(None, "the same row again")] * 200 + [
        (0, "the same row again"),
        (0, "another"),
    ]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    with settings(spark, {ROWS_PER_TASK_SETTING: "1000"}):
        actual = rows(encode(docs_df, table, frequent_words=0))
    assert actual == sort_rows((n, model.encode(text)) for n, text in docs)


def test_decode_handles_null_special_and_invalid_ids(make, table):
    word_id = table.ids[" the"]
    lead_byte_id = table.byte_ids[0xE6]
    id_lists = [
        None,
        [],
        [1, word_id, None, word_id, 2],
        [-5, 10**6],
        [lead_byte_id],
        [0],
    ]
    decoded_df = decode(make.frame("n int, ids array<int>", enumerate(id_lists)), table)
    texts = [text for _, text in rows(decoded_df, "n", "text")]
    assert texts == ["", "", "the the", "", "\N{REPLACEMENT CHARACTER}", " ⁇ "]


def test_empty_input_returns_no_rows(make, table):
    assert rows(decode(encode(documents(make, []), table), table)) == []
