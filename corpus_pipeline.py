"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the folder of input tables.
All stages but the last preserve the input columns. Empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from airshed.llm import frames, plans
from airshed.llm.exact_dedup import drop_exact_duplicates
from airshed.llm.jaccard_join import SimilarityConfig, drop_near_duplicates
from airshed.llm.language_id import fit_language_model, identify_languages
from airshed.llm.packing import pack_documents
from airshed.llm.suffix_dedup import remove_repeated_bytes
from airshed.llm.tokenizing import get_tokenizer_path

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(shingle_words=5, percent=80)
MIN_REPEAT_BYTES = 200


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents and drop documents that match no language.

    Null texts and texts without letters are always dropped. If there are no labels to train on,
    nothing else is dropped. A document's own label is ignored when classifying it.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(frames.text().rlike(r"\p{L}"))
    scored_df = identify_languages(
        docs.select(frames.pack_row(docs.columns), "text"), model
    )
    return frames.unpack_row(scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the smallest id. Null is treated as empty text."""
    return drop_exact_duplicates(docs)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the smallest id per group. Texts without words are all kept."""
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated passages and drop the documents that this leaves blank.

    ``n_chars`` is recomputed. Rows with nothing removed, including null texts, are unchanged.
    """
    metadata_cols = [name for name in docs.columns if name != "text"]
    deduplicated_df = remove_repeated_bytes(
        docs.select(frames.pack_row(metadata_cols), "doc_id", "text"), MIN_REPEAT_BYTES
    )
    is_unchanged = col("n_removed") == 0
    updated_cols = {"text": when(is_unchanged, col("text")).otherwise(col("kept_text"))}
    if "n_chars" in metadata_cols:
        new_length = length("kept_text")
        updated_cols["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            new_length
        )
    filtered_df = deduplicated_df.filter(is_unchanged | col("kept_text").rlike(r"\S"))
    return filtered_df.select(
        *[updated_cols.get(c, col("row").getField(c)).alias(c) for c in docs.columns]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, checksum and sequence position."""
    tokenizer_path = get_tokenizer_path(plans.BYTE_BPE_FILE)
    packed_df = pack_documents(
        docs, tokenizer_path, plans.SEQUENCE_CAPACITY, plans.END_OF_DOCUMENT_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_join", keep_one_near_copy),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result to shared storage."""
    docs = plans.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = frames.materialise_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs
