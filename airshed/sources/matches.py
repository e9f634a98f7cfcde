"""Look up stored rows by key without shuffling the stored table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    substring_index,
    xxhash64,
)

from airshed.sources.scratch import materialize

# Maximum number of rows per bitmap broadcast. Each row holds one 64-bit word.
MAX_WORDS = 2**20


def filter_by_keys(
    stored_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows of ``stored_df`` whose key appears in ``keys_df``.

    A size-bounded Bloom filter drops most non-matching rows before the exact join and its shuffle.
    Its false positive rate degrades beyond roughly ten million keys.
    """
    # The Bloom filter needs matching key types: equal values of different types hash differently.
    if stored_df.select(*key).dtypes == keys_df.select(*key).dtypes:
        key_hash = xxhash64(*key)
        word_index = pmod(shiftright(key_hash, 12), lit(MAX_WORDS))
        mask = _bit_mask(key_hash).bitwiseOR(_bit_mask(shiftright(key_hash, 6)))
        bloom_df = keys_df.groupBy(word_index.alias("_word")).agg(
            bit_or(mask).alias("_bits")
        )
        might_match = (word_index == col("_word")) & (
            col("_bits").bitwiseAND(mask) == mask
        )
        stored_df = stored_df.join(broadcast(bloom_df), might_match, "left_semi")
    return stored_df.join(keys_df, list(key), "left_semi")


@dataclass(frozen=True)
class MarkedFiles:
    """A group of Parquet files and a bitmap of their matched rows, small enough to broadcast."""

    paths: list[str]
    words: DataFrame

    def unmarked(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows not marked in the bitmap, given a plain scan of these files."""
        position = col("_position")
        indexed_df = stored_df.select("*", *_row_position_columns()).withColumn(
            "_word", shiftright(position, 6)
        )
        joined_df = indexed_df.join(broadcast(self.words), ["_file", "_word"], "left")
        is_marked = coalesce("_bits", lit(0)).bitwiseAND(_bit_mask(position)) != 0
        return joined_df.filter(~is_marked).to(stored_df.schema)


def mark_matches(
    stored_df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> Iterator[MarkedFiles]:
    """Yield groups of files that contain any of the keys, each with a bitmap of matched rows.

    ``stored_df`` must be a plain file scan. Only key columns and row positions are shuffled.
    """
    position = col("_position")
    matched_df = filter_by_keys(
        stored_df.select(*key, *_row_position_columns()), keys_df, key
    )
    by_word = matched_df.groupBy("_file", shiftright(position, 6).alias("_word"))
    bitmap_df = materialize(by_word.agg(bit_or(_bit_mask(position)).alias("_bits")))
    paths_df = (
        stored_df.select("_metadata.file_path", *_row_position_columns())
        .filter(position == 0)
        .drop("_position")
    )
    files = paths_df.join(bitmap_df.groupBy("_file").count(), "_file").collect()
    if len({file_hash for file_hash, _, _ in files}) < len(files):
        raise RuntimeError(
            "two stored files have the same hash, so their rows can't be told apart"
        )

    groups: list[dict[int, str]] = []
    remaining_words = 0
    for file_hash, path, word_count in sorted(files, key=lambda row: row["file_path"]):
        if word_count > remaining_words:
            groups.append({})
            remaining_words = MAX_WORDS
        groups[-1][file_hash] = path
        remaining_words -= word_count
    for group in groups:
        yield MarkedFiles(
            list(group.values()), bitmap_df.filter(col("_file").isin(list(group)))
        )


def _row_position_columns() -> list[Column]:
    """Return file hash and row index columns. Only the path suffix is hashed, as prefixes vary."""
    path_suffix = substring_index("_metadata.file_path", "/", -2)
    return [
        xxhash64(path_suffix).alias("_file"),
        col("_metadata.row_index").alias("_position"),
    ]


def _bit_mask(number: Column) -> Column:
    """Return a 64-bit mask with one bit set, indexed by the lowest six bits of ``number``."""
    return call_function(
        "shiftleft", lit(1).cast("long"), number.bitwiseAND(63).cast("int")
    )
