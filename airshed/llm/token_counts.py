"""Exact corpus token statistics, computed from a histogram of document lengths in tokens.

Texts are tokenized once. Totals, quantiles and truncation statistics for any context limit are then
derived from suffix sums over the histogram. The histogram stays small because ``k`` distinct
lengths require at least ``k * (k - 1) / 2`` tokens.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, when

from airshed.llm import frames
from airshed.llm.tokenizing import CHUNK_BYTES, Encoder
from airshed.operators.ordered import RunningColumns, with_running_columns


def length_histogram(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return one row per distinct document length ``n_tokens``, with these columns:

    - ``documents`` of exactly that length, and ``documents_longer`` and ``tokens_longer``;
    - ``truncated_tokens``: the corpus size if every document is truncated to that length;
    - ``quantile``: the fraction of documents at or below that length;
    - ``total_documents`` and ``total_tokens``.

    All rows are counted, including duplicates. Null texts have length 0, and texts are tokenized
    without truncation. Other columns are ignored, and empty input returns no rows.
    """
    encoder = Encoder(docs.sparkSession, tokenizer_path)
    count_tokens = frames.chunked_udf(encoder.lengths, "long", CHUNK_BYTES)
    lengths_df = docs.select(count_tokens(frames.text()).alias("n_tokens"))
    counts_df = frames.materialise(
        lengths_df.groupBy("n_tokens").agg(
            count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
        )
    )
    running_sums = RunningColumns(
        sum_before={"documents_longer": "documents", "tokens_longer": "tokens"},
        total={"total_documents": "documents", "total_tokens": "tokens"},
    )
    tokens_lost = col("tokens_longer") - col("n_tokens") * col("documents_longer")
    return with_running_columns(counts_df, [], [desc("n_tokens")], running_sums).select(
        "n_tokens",
        "documents",
        "documents_longer",
        "tokens_longer",
        (col("total_tokens") - tokens_lost).alias("truncated_tokens"),
        (_cumulative_document_count() / col("total_documents")).alias("quantile"),
        "total_documents",
        "total_tokens",
    )


def compute_truncation_stats(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``documents_cut``, ``tokens_kept`` and ``tokens_lost`` for each ``context_limit``.

    Uses the suffix sums at the first length above each limit. An empty histogram returns no rows.
    """
    limit = col("context_limit")

    def max_above_limit(suffix_sum: Column) -> Column:
        return F.max(when(col("n_tokens") > limit, suffix_sum).otherwise(0))

    n_truncated = max_above_limit(col("documents_longer") + col("documents"))
    tokens_lost = (
        max_above_limit(col("tokens_longer") + col("documents") * col("n_tokens"))
        - n_truncated * limit
    )
    exploded_df = histogram.withColumn(
        "context_limit", explode(lit([*limits]).cast("array<long>"))
    )
    return exploded_df.groupBy("context_limit").agg(
        n_truncated.alias("documents_cut"),
        (F.max("total_tokens") - tokens_lost).alias("tokens_kept"),
        tokens_lost.alias("tokens_lost"),
    )


def length_quantiles(histogram: DataFrame, quantiles: Sequence[float]) -> DataFrame:
    """Return the smallest ``n_tokens`` that covers each given fraction (``share``) of documents."""
    decimal_quantiles = lit([Decimal(str(q)) for q in quantiles]).cast(
        "array<decimal(13, 12)>"
    )
    return (
        histogram.withColumn("share", explode(decimal_quantiles))
        .filter(_cumulative_document_count() >= col("share") * col("total_documents"))
        .groupBy(col("share").cast("double").alias("share"))
        .agg(F.min("n_tokens").alias("n_tokens"))
    )


def _cumulative_document_count() -> Column:
    return col("total_documents") - col("documents_longer")
