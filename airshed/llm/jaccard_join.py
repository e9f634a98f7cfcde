"""Exact Jaccard similarity self-join on word shingles, used to group near-duplicate documents.

Shingle sets are indexed in count-vector R-trees (:mod:`airshed.llm.count_tree`), and candidate pairs
that pass the tree's overlap bound are verified against their actual words. A corpus does not fit in
one tree, so a blocking step runs first and puts every similar pair into at least one block:

1. Identical texts are deduplicated into a single set.
2. Only a limited number of a set's shingles can be missing from a similar set. If more than that
   occur in no other text, the set cannot match anything and is pruned.
3. Any two similar sets that remain share one of their rarest shingles (the prefix filter). Each
   shingle's blocking key is the smallest node id among the sets that contain it.

Blocks too large for one task are split into tiles. Pairs that are already connected are skipped, so
the cost of a large near-duplicate group is roughly linear in its size rather than quadratic.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from airshed.llm import arrays, frames
from airshed.llm.count_tree import CountTree, count_vectors
from airshed.llm.units import WordUnits
from airshed.operators.components import with_component
from airshed.operators.ordered import get_top_n_per_key
from airshed.operators.skew import lookup_join

TILE_SHINGLES = 1_000_000

# A tile's runtime also depends on its number of sets, so each set has a minimum weight.
_MIN_WEIGHT = 500
_MAX_GROUPS = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size and Jaccard threshold for matching two texts.

    Texts are split on ASCII whitespace, with only A to Z lowercased. A text's shingle set contains
    each distinct sequence of ``shingle_words`` words; a text with fewer words forms one shingle.
    Two non-empty sets match if their intersection is at least ``percent`` percent of their union.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    def enough(
        self, overlap: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_sizes - overlap)

    def slack(self, size: Column) -> Column:
        """Return the maximum number of a set's shingles that can be missing from a matching set."""
        return floor(size * (100 - self.percent) / 100)


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, including its own. Null
    texts and texts without words have no shingles and match nothing. Rows are keyed by text, so ids
    need not be unique, and duplicate rows get the same result. A component's id is null only if all
    its ids are null. Texts are compared in full regardless of length, other columns are ignored, and
    empty input returns no rows. ``tile_shingles`` sets the work per task and never affects the result.
    """
    groups = frames.materialise_and_clean_up(
        lambda: _group_texts(docs, similarity, tile_shingles)
    )
    doc_digests = docs.select(frames.doc_id(), _digest(frames.text()))
    return lookup_join(doc_digests, groups, ["digest"], "left").select(
        "doc_id",
        coalesce("n_shingles", lit(0)).alias("n_shingles"),
        coalesce("keeper.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep one unchanged row per :func:`find_near_duplicate_groups` group, and all rows without words.

    The row with the smallest id is kept. Ties are broken by lowest text digest, then by row hash.
    """
    groups = frames.materialise_and_clean_up(
        lambda: _group_texts(docs, similarity, tile_shingles)
    )
    representatives = groups.filter(col("digest") == col("keeper.digest")).select(
        "keeper"
    )
    has_words = frames.text().rlike(r"[^ \x09-\x0D]")
    join_key = struct(frames.doc_id(), _digest(frames.text())).alias("keeper")
    keyed_docs = docs.filter(has_words).select(frames.pack_row(docs.columns), join_key)
    deduplicated = get_top_n_per_key(keyed_docs, ["keeper"], [frames.row_hash()], 1)
    return frames.unpack_row(deduplicated.join(representatives, "keeper")).union(
        docs.filter(~has_words)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256)).alias("digest")


def _group_texts(
    docs: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return ``digest``, ``n_shingles`` and the group representative (``keeper``) per text with words."""
    distinct_texts = docs.groupBy(frames.text()).agg(
        F.min(frames.doc_id()).alias("doc_id")
    )
    sets = frames.materialise(
        distinct_texts.withColumn("n_shingles", _set_size(similarity)).select(
            "*", _digest(col("text")), monotonically_increasing_id().alias("node")
        )
    ).filter(col("n_shingles") > 0)

    candidates = frames.materialise(_prune_unmatchable_sets(sets, similarity))
    members = frames.materialise(_assign_blocks(candidates, similarity, tile_shingles))
    edges = _link_tiles(_random_tiles(members), candidates, similarity)
    split_members = members.filter(col("slices") > 1)
    if not split_members.isEmpty():
        components = with_component(split_members.select("node").distinct(), edges)
        tiles = _remaining_tiles(
            frames.materialise(split_members.join(components, "node")), tile_shingles
        )
        edges = edges.union(_link_tiles(tiles, candidates, similarity))

    grouped = frames.materialise(with_component(sets.drop("text"), edges))
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    representative = F.min(sort_key).dropFields("unnamed").alias("keeper")
    representatives = grouped.groupBy("component").agg(representative)
    return lookup_join(grouped, representatives, ["component"]).select(
        "digest", "n_shingles", "keeper"
    )


def _prune_unmatchable_sets(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Drop sets that cannot match because too many of their shingles occur in no other set.

    Only shingles in a fixed fraction of the hash range are counted. This is enough to rule out most
    unmatchable sets, and the rest remain as candidates.
    """
    sample_fraction = min(1.0, 2 * (100 - similarity.percent) / 100 + 0.02)
    tokens = sets.select("node", _explode_shingle_hashes(similarity, sample_fraction))
    token_counts = tokens.groupBy("token").agg(
        count("*").alias("sets"), F.min("node").alias("node")
    )
    unique_counts = frames.materialise(
        token_counts.filter(col("sets") == 1).groupBy("node").count()
    )
    within_slack = coalesce("count", lit(0)) <= similarity.slack(col("n_shingles"))
    return (
        sets.join(unique_counts, "node", "left")
        .filter(within_slack)
        .select("node", "n_shingles", "text")
    )


def _assign_blocks(
    sets: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Assign sets to blocks, returning ``block, node, weight`` and the block's number of ``slices``."""
    tokens = frames.materialise(
        sets.select("node", "n_shingles", _explode_shingle_hashes(similarity))
    )
    token_counts = tokens.groupBy("token").agg(
        count("*").alias("sets"), F.min("node").alias("block")
    )
    shared_tokens = lookup_join(tokens, token_counts.filter(col("sets") > 1), ["token"])

    # Drop each set's most frequent shingles to get its prefix.
    rank = row_number().over(Window.partitionBy("node").orderBy(desc("sets"), "token"))
    size = col("n_shingles")
    prefixes = shared_tokens.withColumn(
        "rare", rank >= size - similarity.slack(size)
    ).filter("rare")
    weight = greatest(size, lit(_MIN_WEIGHT)).alias("weight")
    members = frames.materialise(prefixes.select("block", "node", weight).distinct())
    blocks = members.groupBy("block").agg(
        count("*").alias("sets"), _slices(tile_shingles)
    )
    return lookup_join(members, blocks.filter(col("sets") > 1).drop("sets"), ["block"])


def _slices(tile_shingles: int) -> Column:
    required_slices = ceil(F.sum("weight") / tile_shingles)
    return least(required_slices, ceil(count("*") / 2)).alias("slices")


def _random_tiles(members: DataFrame) -> DataFrame:
    """Make one tile per small block, and hash-partition large blocks twice to connect large groups."""
    slicings = explode(sequence(lit(1), least("slices", lit(2)))).alias("slicing")
    slice_id = pmod(xxhash64("node", "block", "slicing"), col("slices"))
    return members.select("*", slicings).select(
        struct("block", "slicing", slice_id.alias("slice")).alias("tile"),
        "node",
        col("node").alias("component"),
        lit(True).alias("probes"),
        lit(True).alias("indexed"),
    )


def _remaining_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Build tiles that pair each set outside its block's largest component with every other member."""
    sizes = members.groupBy("block", "component").count()
    largest = sizes.groupBy("block").agg(
        F.max(struct("count", "component")).alias("largest")
    )
    probe_members = frames.materialise(
        lookup_join(members, largest, ["block"]).filter(
            "component != largest.component"
        )
    )
    tile_row_counts = probe_members.groupBy("block").agg(
        _slices(tile_shingles).alias("rows")
    )

    def assign_tiles(
        df: DataFrame, row: Column, column: Column, is_probe: bool
    ) -> DataFrame:
        assigned = lookup_join(df, tile_row_counts, ["block"]).withColumns(
            {"row": row, "column": column}
        )
        return assigned.select(
            struct("block", "row", "column").alias("tile"),
            "node",
            "component",
            lit(is_probe).alias("probes"),
            lit(not is_probe).alias("indexed"),
        )

    def hash_to_bucket(count_col: str) -> Column:
        return pmod(xxhash64("node"), col(count_col))

    def explode_buckets(count_col: str) -> Column:
        return explode(sequence(lit(0), col(count_col) - 1))

    return assign_tiles(
        probe_members, hash_to_bucket("rows"), explode_buckets("slices"), True
    ).union(
        assign_tiles(members, explode_buckets("rows"), hash_to_bucket("slices"), False)
    )


def _link_tiles(
    tiles: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _spanning_edges(tile, similarity)

    with_text = tiles.join(sets.select("node", "text"), "node")
    return frames.materialise(
        with_text.groupBy("tile").applyInArrow(find_tile_edges, "node long, other long")
    )


def _spanning_edges(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Return verified edges with the same connectivity as all matches between probe and indexed sets."""
    tokens, offsets = _exact_shingle_sets(
        arrays.to_contiguous(tile["text"]), similarity.shingle_words
    )
    sizes = np.diff(offsets)
    nodes = tile["node"].to_numpy()
    points = count_vectors(tokens, offsets, min(int(sizes.mean()) + 1, _MAX_GROUPS))
    indexed = np.flatnonzero(tile["indexed"].to_numpy())
    edges = []
    if len(indexed):
        tree = CountTree(points[indexed])
        component = tile["component"].to_numpy().copy()
        unprobed = np.ones(len(nodes), bool)
        in_probe = np.zeros(tokens.max() + 1, np.int32)
        for probe in np.flatnonzero(tile["probes"].to_numpy()):
            unprobed[probe] = False
            eligible = (unprobed & (component != component[probe]))[indexed]
            candidates = indexed[
                tree.search(points[probe], similarity.enough, eligible)
            ]
            probe_tokens = tokens[offsets[probe] : offsets[probe + 1]]
            in_probe[probe_tokens], batch_size = 1, 2
            while len(
                candidates := candidates[component[candidates] != component[probe]]
            ):
                batch = candidates[:batch_size]
                candidates = candidates[batch_size:]
                batch_size = batch_size * 8
                batch_tokens = tokens[
                    arrays.concat_ranges(offsets[batch], sizes[batch])
                ]
                overlaps = arrays.segment_sums(
                    in_probe[batch_tokens], arrays.lengths_to_offsets(sizes[batch])
                )
                for other in batch[
                    similarity.enough(overlaps, sizes[probe], sizes[batch])
                ]:
                    if component[other] != component[probe]:
                        component[component == component[other]] = component[probe]
                        edges.append((probe, other))
            in_probe[probe_tokens] = 0
    endpoints = nodes[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})


def _shingle_counts(words: WordUnits, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of words and the number of shingle positions in each text."""
    lengths = np.diff(words.offsets)
    return lengths, np.maximum(lengths - width + 1, np.minimum(lengths, 1))


def _exact_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as integer ids assigned by exact word comparison."""
    words = WordUnits(pc.ascii_lower(texts))
    lengths, counts = _shingle_counts(words, width)
    padded_offsets = arrays.lengths_to_offsets(lengths + width)
    padded = np.zeros(padded_offsets[-1], np.int64)
    padded[arrays.concat_ranges(padded_offsets[:-1], lengths)] = (
        arrays.factorize(words.strings()) + 1
    )
    shingle_ids = arrays.factorize_windows(padded, width)[
        arrays.concat_ranges(padded_offsets[:-1], counts)
    ]
    return _distinct_per_segment(shingle_ids, arrays.lengths_to_offsets(counts))


def _hashed_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
    words = WordUnits(pc.ascii_lower(texts))
    lengths, counts = _shingle_counts(words, width)
    starts = arrays.concat_ranges(words.offsets[:-1], counts)
    hashes = words.fingerprints(starts, np.repeat(np.minimum(lengths, width), counts))
    return _distinct_per_segment(hashes, arrays.lengths_to_offsets(counts))


def _distinct_per_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    for start, stop in pairwise(offsets.tolist()):
        values[start:stop].sort()
    distinct_indices = np.flatnonzero(
        arrays.run_start_mask(values, arrays.parent_indices(offsets))
    )
    return values[distinct_indices], np.searchsorted(distinct_indices, offsets)


def _set_size(similarity: SimilarityConfig) -> Column:
    def count_distinct_shingles(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.diff(_hashed_shingle_sets(texts, similarity.shingle_words)[1])
        )

    return frames.chunked_udf(count_distinct_shingles, "long")("text")


def _explode_shingle_hashes(
    similarity: SimilarityConfig, sample_fraction: float = 1.0
) -> Column:
    """Explode a text into one row per shingle hash in the lowest ``sample_fraction`` of the hash range."""

    def sample_hashes(texts: pa.Array) -> pa.Array:
        hashes, offsets = _hashed_shingle_sets(texts, similarity.shingle_words)
        sampled = np.flatnonzero(hashes >> 32 < sample_fraction * 2**32)
        return arrays.to_list_array(
            hashes[sampled].view(np.int64), np.searchsorted(sampled, offsets)
        )

    return explode(frames.chunked_udf(sample_hashes, "array<long>")("text")).alias(
        "token"
    )
