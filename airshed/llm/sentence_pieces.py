"""SentencePiece encoding and decoding, using a segmentation lattice built with DataFrame joins.

Each distinct word in the corpus is exploded into its substrings, up to the maximum piece length.
Substrings that match the piece table form the edges of the word's lattice, and a Viterbi pass over
the edges finds the best path. Words are processed in sorted groups (the ``family`` column), so each
word reuses the paths for the prefix it shares with the previous word and only needs the later edges.

Summing piece scores would not reproduce a BPE model's segmentation. Instead, the cost of an edge is
the set of (rank, position) merges that build its piece, and the better of two paths is the one with
the earliest merge missing from the other. BPE always applies the earliest possible merge, so the
best path matches its output exactly.

Texts are never shuffled. Each document is pre-tokenized into word codes: ranks in a broadcast
dictionary of frequent words, with a placeholder for each rare word, whose ids come from a join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    conv,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline_outer,
    lag,
    least,
    left,
    lit,
    make_valid_utf8,
    octet_length,
    rpad,
    sequence,
    shiftleft,
    sort_array,
    startswith,
    struct,
    substr,
    substring,
    transform,
)
from pyspark.sql.types import StructType

from airshed.llm import arrays, frames
from airshed.llm.frames import DOCUMENT_KEY_COLUMNS, BroadcastObject
from airshed.llm.piece_table import PieceTable
from airshed.llm.units import hash_spans
from airshed.session import settings
from airshed.sources.scratch import scratch_scope

MAX_FREQUENT_WORDS = 1_000_000

# The Viterbi pass is quadratic in word length, so longer words are BPE-encoded directly.
MAX_LATTICE_WORD_LENGTH = 64

_WORDS_PER_FAMILY = 32
_WORDS_PER_TASK = 10_000
_SORT_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)

# A path is a sorted array of bit-packed steps: merges (rank, position) come first, followed by
# token ids (this flag, position, byte index within a byte-fallback character, id).
_ID_FLAG = 1 << 62
_RANK_SHIFT = 40
_POSITION_SHIFT = 26
_BYTE_SHIFT = 24

# Word codes: one placeholder for rare words, one for long words, then the dictionary entries.
_RARE, _LONG, _FIRST_LISTED = range(3)


class _WordIndex:
    """Maps words to codes in input order, using a hash lookup verified by string comparison."""

    def __init__(self, words: pa.Array) -> None:
        self._hashes, indices = np.unique(_hashes(words), return_index=True)
        self._words = words.take(indices)
        self._numbers = (indices + _FIRST_LISTED).astype(np.int32)

    def numbers(self, words: pa.Array) -> np.ndarray:
        """Return each word's dictionary code, or the rare or long word placeholder."""
        indices = np.searchsorted(self._hashes, _hashes(words))
        candidates = self._words.take(
            pa.array(indices, mask=indices == len(self._hashes))
        )
        matched = np.flatnonzero(pc.equal(candidates, words).fill_null(False))
        codes = np.where(_is_long_word(words), _LONG, _RARE)
        codes[matched] = self._numbers[indices[matched]]
        return codes


def encode(
    docs: DataFrame,
    table: PieceTable,
    frequent_words: int = MAX_FREQUENT_WORDS,
    *,
    verify: bool = False,
) -> DataFrame:
    """Replace the ``text`` column with token ``ids`` identical to SentencePiece's output.

    Null or empty texts produce no ids, and texts are never truncated. All rows are preserved,
    including duplicates and rows with a null ``doc_id``. Empty input returns no rows. With
    ``verify``, the ids are decoded in the same pass, and ``round_trips`` indicates whether the
    result has the same SHA-256 digest as the original text.

    Encodings for up to ``frequent_words`` words are broadcast. The rest are looked up with a join,
    so frequent words do not become hot keys. This setting does not affect the result.
    """
    spark = docs.sparkSession
    table_bc = BroadcastObject(spark, table)
    lexicon = _build_lexicon(docs, table, table_bc)
    top_words = frames.top_k_by_count(lexicon, [], frequent_words).toArrow()
    top_words = top_words.sort_by([("count", "descending")])
    index_bc = BroadcastObject(
        spark, _WordIndex(arrays.to_contiguous(top_words["word"]))
    )
    frequent_ids_bc = BroadcastObject(
        spark, arrays.to_list_array(*arrays.flatten_lists(top_words["ids"]))
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in arrays.chunk_slices(
                batch["size"].to_numpy(), arrays.CHUNK_BYTES
            ):
                columns = {
                    "ids": _assemble_token_ids(
                        batch[chunk], table_bc.value, frequent_ids_bc.value
                    )
                }
                if verify:
                    decoded_digests = _hash_texts(table_bc.value.spell(columns["ids"]))
                    columns["round_trips"] = pc.equal(
                        decoded_digests, batch["digest"][chunk]
                    )
                yield pa.record_batch({"row": batch["row"][chunk]} | columns)

    passthrough = frames.pack_row(
        [name for name in docs.columns if name.lower() != "text"]
    )
    keyed_df = docs.select(passthrough, *frames.document_key(), frames.text())
    # The join key only needs to distinguish texts, so a null id can be filled with any value.
    keyed_df = keyed_df.fillna({"doc_id": 0})
    pretokenized_df = _pretokenize_documents(keyed_df, table_bc, index_bc, verify)
    rare_ids_df = _lookup_rare_word_ids(keyed_df, lexicon, table_bc, index_bc)
    joined_df = frames.join_documents(
        pretokenized_df,
        rare_ids_df,
        "left",
        frames.find_hot_documents(keyed_df),
        null_ids=False,
    )
    added_fields = StructType.fromDDL(
        "ids array<int>" + ", round_trips boolean" * verify
    )
    encoded_df = joined_df.mapInArrow(
        encode_batches, StructType([keyed_df.schema["row"], *added_fields])
    )
    return frames.unpack_row(
        encoded_df, {name: col(name) for name in added_fields.names}
    )


def decode(df: DataFrame, table: PieceTable) -> DataFrame:
    """Add a ``text`` column decoded from each row's ``ids``.

    This is the inverse of :func:`encode`, except that the model's whitespace marker decodes to a
    space. Null or empty arrays decode to an empty string. Null, control and out-of-range ids are
    skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    table_bc = BroadcastObject(df.sparkSession, table)

    @arrow_udf("binary")
    def decode_ids(id_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(id_lists).fill_null(0).to_numpy()
        chunks = arrays.chunk_slices(lengths, arrays.CHUNK_BYTES // 4)
        return pa.concat_arrays(
            [table_bc.value.spell(id_lists[chunk]) for chunk in chunks]
        )

    text = make_valid_utf8(decode_ids(col("row.ids").cast("array<int>")).cast("string"))
    return frames.unpack_row(df.select(frames.pack_row(df.columns)), {"text": text})


def with_best_paths(words: DataFrame, table: PieceTable) -> DataFrame:
    """Add the best path's token ``ids`` to each distinct ``word``, for any ``family`` grouping."""
    previous_word = lag("word", 1, "").over(
        Window.partitionBy("family").orderBy("word")
    )
    max_piece_length = max(map(len, table.ids))
    min_start = greatest(col("stop") - max_piece_length, lit(0))
    length = col("stop") - col("start")
    edges = (
        words.withColumn("previous", previous_word)
        .withColumn("stop", explode(sequence(lit(1), F.length("word"))))
        .filter(~startswith("previous", left("word", col("stop"))))
        .withColumn("start", explode(sequence(min_start, col("stop") - 1)))
        .withColumn("piece", substr("word", col("start") + 1, length))
        .join(broadcast(_build_piece_steps(words.sparkSession, table)), "piece", "left")
        .filter(col("steps").isNotNull() | (length == 1))
        .withColumn(
            "steps", coalesce("steps", _byte_fallback_steps(col("piece"), table))
        )
    )
    lattices = edges.groupBy(*words.columns).agg(
        sort_array(collect_list(struct("stop", "start", "steps"))).alias("edges")
    )

    def relax_edge(paths: Column, edge: Column) -> Column:
        position_offset = shiftleft(edge["start"].cast("long"), _POSITION_SHIFT)
        steps = transform(edge["steps"], lambda step: step + position_offset)
        candidate_path = sort_array(concat(paths[edge["start"]], steps))
        best_path = least(get(paths, edge["stop"]), candidate_path)
        return concat(F.slice(paths, 1, edge["stop"]), array(best_path))

    def extract_ids(paths: Column) -> Column:
        steps = F.filter(element_at(paths, -1), lambda step: step >= _ID_FLAG)
        return transform(steps, lambda step: (step % (1 << _BYTE_SHIFT)).cast("int"))

    def segment_word(acc: Column, lattice: Column) -> Column:
        def append_result(paths: Column) -> Column:
            row = lattice.withField("ids", extract_ids(paths)).dropFields("edges")
            return struct(
                paths.alias("paths"), array_append(acc["rows"], row).alias("rows")
            )

        prefix_paths = F.slice(acc["paths"], 1, lattice["edges"][0]["stop"])
        return aggregate(lattice["edges"], prefix_paths, relax_edge, append_result)

    schema = words.select("word", *words.drop("word").columns).schema
    row_type = f"struct<{', '.join(field.simpleString() for field in schema)}, ids: array<int>>"
    initial_state = struct(
        array(array()).cast("array<array<long>>").alias("paths"),
        array().cast(f"array<{row_type}>").alias("rows"),
    )
    sorted_lattices = sort_array(collect_list(struct(*schema.names, "edges"))).alias(
        "lattices"
    )
    grouped_df = lattices.groupBy("family").agg(sorted_lattices)
    return grouped_df.select(
        inline_outer(aggregate("lattices", initial_state, segment_word)["rows"])
    )


def _build_piece_steps(spark: SparkSession, table: PieceTable) -> DataFrame:
    """Build a lookup table of path steps for every piece reachable through BPE merges."""
    steps = {}
    for piece, token_id in table.ids.items():
        merges = table.merges(piece)
        if len(merges) == len(piece) - 1:
            if any(rank > table.ranks[piece] for rank, _, _ in merges):
                raise ValueError(f"the piece {piece!r} ranks before one of its parts")
            merge_steps = [
                rank << _RANK_SHIFT | start << _POSITION_SHIFT
                for rank, start, _ in merges
            ]
            steps[piece] = [*merge_steps, _ID_FLAG | token_id]
    return spark.createDataFrame(
        pa.table({"piece": list(steps), "steps": list(steps.values())})
    )


def _byte_fallback_steps(character: Column, table: PieceTable) -> Column:
    """Return the path steps that encode a character as up to four byte tokens."""
    hex_digits = rpad(F.hex(character), 8, "0")
    byte_values = [
        conv(substring(hex_digits, 2 * n + 1, 2), 16, 10).cast("int") for n in range(4)
    ]
    ids = lit(table.byte_ids)
    steps = [
        ids[value] + (_ID_FLAG | n << _BYTE_SHIFT)
        for n, value in enumerate(byte_values)
    ]
    return F.slice(array(*steps), 1, octet_length(character))


def _build_lexicon(
    docs: DataFrame, table: PieceTable, table_bc: BroadcastObject[PieceTable]
) -> DataFrame:
    """Compute ``count`` and ``ids`` for each distinct ``word`` within the lattice length limit."""

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text", 2 * arrays.CHUNK_BYTES):
            words, _ = table_bc.value.split(chunk["text"])
            columns = {
                "word": words.dictionary,
                "count": np.bincount(words.indices.to_numpy()),
            }
            yield pa.record_batch(columns).filter(
                pa.array(~_is_long_word(words.dictionary))
            )

    partial_counts = docs.select(frames.text()).mapInArrow(
        count_words, "word string, count long"
    )
    sorted_words = (
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .orderBy("word")
    )
    group_id = expr(f"monotonically_increasing_id() div {_WORDS_PER_FAMILY}")
    spark = docs.sparkSession
    with scratch_scope() as scope:
        words = frames.materialise(sorted_words.withColumn("family", group_id))
        num_partitions = frames.task_count(spark, words.count(), _WORDS_PER_TASK)
        # Repartition the words before exploding them to avoid shuffling their edges.
        with scope.outside(), settings(
            spark, {_SORT_FALLBACK_THRESHOLD_SETTING: str(2 * _WORDS_PER_TASK)}
        ):
            encoded_df = with_best_paths(
                words.repartition(num_partitions, "family"), table
            )
            return frames.materialise(encoded_df.drop("family"))


def _pretokenize_documents(
    df: DataFrame,
    table_bc: BroadcastObject[PieceTable],
    index_bc: BroadcastObject[_WordIndex],
    include_digest: bool,
) -> DataFrame:
    """Replace each text with its byte ``size``, word codes (``numbers``) and ``long_words``."""

    def pretokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text"):
            words, offsets = table_bc.value.split(chunk["text"])
            codes = index_bc.value.numbers(words.dictionary)[words.indices.to_numpy()]
            long_indices = np.flatnonzero(codes == _LONG)
            long_words = words.take(long_indices).dictionary_decode()
            columns = {name: chunk[name] for name in ("row", *DOCUMENT_KEY_COLUMNS)} | {
                "size": pc.binary_length(chunk["text"]),
                "numbers": arrays.encode_varints(codes, offsets),
                "long_words": arrays.to_list_array(
                    long_words, np.searchsorted(long_indices, offsets)
                ),
            }
            if include_digest:
                columns["digest"] = _hash_texts(chunk["text"])
            yield pa.record_batch(columns)

    added_ddl = (
        "size int, numbers binary, long_words array<string>"
        + ", digest binary" * include_digest
    )
    schema = StructType([*df.drop("text").schema, *StructType.fromDDL(added_ddl)])
    return df.mapInArrow(pretokenize, schema)


def _lookup_rare_word_ids(
    df: DataFrame,
    lexicon: DataFrame,
    table_bc: BroadcastObject[PieceTable],
    index_bc: BroadcastObject[_WordIndex],
) -> DataFrame:
    """Return the token ids of every rare word occurrence per document, ordered by position."""

    def extract_rare_words(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in arrays.rechunk_batches(batches, "text"):
            words, offsets = table_bc.value.split(chunk["text"])
            is_rare = index_bc.value.numbers(words.dictionary) == _RARE
            rare_indices = np.flatnonzero(is_rare[words.indices.to_numpy()])
            doc_indices = np.searchsorted(offsets, rare_indices, "right") - 1
            columns = {
                "place": rare_indices - offsets[doc_indices],
                "word": words.take(rare_indices).dictionary_decode(),
            }
            yield pa.record_batch(
                {name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY_COLUMNS}
                | columns
            )

    schema = "doc_id long, version long, place long, word string"
    rare_words_df = (
        df.drop("row").mapInArrow(extract_rare_words, schema).join(lexicon, "word")
    )
    ordered_ids = sort_array(collect_set(struct("place", "ids")))["ids"]
    return rare_words_df.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        ordered_ids.alias("rare_ids")
    )


def _assemble_token_ids(
    batch: pa.RecordBatch, table: PieceTable, frequent_ids: pa.Array
) -> pa.Array:
    """Concatenate per-word token ids for pre-tokenized documents joined with their ``rare_ids``."""
    codes, offsets = arrays.decode_varints(batch["numbers"])
    rare_ids = arrays.to_list_array(*arrays.flatten_lists(batch["rare_ids"].flatten()))
    long_words = batch["long_words"].flatten().dictionary_encode()
    long_ids = pa.array(
        map(table.encode_word, long_words.dictionary.to_pylist()), rare_ids.type
    )
    is_used = np.bincount(codes) > 0
    is_used[:_FIRST_LISTED] = False
    used_ids = frequent_ids.take(np.flatnonzero(is_used) - _FIRST_LISTED)

    indices = (np.cumsum(is_used) - 1)[codes]
    indices[codes == _RARE] = len(used_ids) + np.arange(len(rare_ids))
    indices[codes == _LONG] = (
        len(used_ids) + len(rare_ids) + long_words.indices.to_numpy()
    )
    ids, word_offsets = arrays.flatten_lists(
        pa.concat_arrays([used_ids, rare_ids, long_ids]).take(indices)
    )
    return arrays.to_list_array(ids, word_offsets[offsets])


def _hashes(words: pa.Array) -> np.ndarray:
    data, offsets = arrays.flatten_bytes(words)
    return hash_spans(data, offsets[:-1], offsets[1:])


def _is_long_word(words: pa.Array) -> np.ndarray:
    return pc.utf8_length(words).to_numpy() > MAX_LATTICE_WORD_LENGTH


def _hash_texts(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    return pa.array([sha256(text).digest() for text in encoded], pa.binary())
