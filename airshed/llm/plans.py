"""Predefined corpus pipelines, each reading from a directory of ``NAME.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from airshed.llm import packing, sentence_pieces
from airshed.llm.exact_dedup import find_duplicate_groups
from airshed.llm.jaccard_join import SimilarityConfig, find_near_duplicate_groups
from airshed.llm.language_id import fit_language_model, identify_languages
from airshed.llm.neighbour_search import VectorIndex
from airshed.llm.piece_table import PieceTable
from airshed.llm.substring_dedup import remove_repeated_words
from airshed.llm.suffix_dedup import remove_repeated_bytes
from airshed.llm.token_counts import length_histogram
from airshed.llm.tokenizing import get_tokenizer_path
from airshed.llm.url_filter import ALLOW, BLOCK, apply_url_rules, create_rule_table

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
END_OF_DOCUMENT_ID = 2
SEQUENCE_CAPACITY = packing.Capacity(tokens=1024)

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicate documents, marking the largest id in each group as kept."""
    return find_duplicate_groups(_read_texts(spark, data_dir), keep="largest")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates, linking pairs with Jaccard similarity >= 85% on four-word shingles."""
    return find_near_duplicate_groups(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=4, percent=85)
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte substrings and return per-document removal statistics."""
    return remove_repeated_bytes(_read_texts(spark, data_dir), length=200).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word spans, keeping the first occurrence, and return per-document statistics."""
    return remove_repeated_words(_read_texts(spark, data_dir), window=20).select(
        "doc_id", "n_words", "n_removed", sha2("kept_words", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return (
        VectorIndex(embeddings, count=20)
        .search(embeddings.filter("vec_id % 20 = 0"))
        .rows
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's placement and checksum."""
    docs = _read_texts(spark, data_dir)
    pieces = packing.tokenize_and_split(
        docs,
        get_tokenizer_path(BYTE_BPE_FILE),
        SEQUENCE_CAPACITY.longest_piece,
        END_OF_DOCUMENT_ID,
    )
    checksummed_df = pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack_pieces(
        checksummed_df, SEQUENCE_CAPACITY, packing.shard_count(docs)
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with SentencePiece and report whether the ids round-trip to its text."""
    table = PieceTable.load(get_tokenizer_path(SENTENCE_PIECE_FILE))
    encoded_df = sentence_pieces.encode(
        _read_texts(spark, data_dir), table, verify=True
    )
    return encoded_df.withColumn("n_tokens", size("ids").cast("long"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of document token counts, with totals for each context limit."""
    return length_histogram(
        _read_texts(spark, data_dir), get_tokenizer_path(BYTE_BPE_FILE)
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained with a 20% holdout.

    Documents with a null id are also excluded from training, and their ``held_out`` is null.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 5 == 0).alias("held_out")
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", held_out, "text", "lang"
    )
    model = fit_language_model(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
