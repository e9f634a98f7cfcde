"""Skew-tolerant window operations: top N, deduplication, running aggregates and ranking."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_first,
    desc_nulls_last,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from airshed.operators.skew import (
    HotKeys,
    join_groups,
    materialize_if_large,
    salted_join,
)
from airshed.sources.scratch import materialize

_CHUNK = "_chunk"
_SEQUENCE = "_sequence"


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key according to ``order_by``.

    Spark applies the row number limit on both sides of the shuffle, so each task emits at most
    ``n`` rows per key regardless of its input size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        df.withColumn("_number", row_number).filter(col("_number") <= n).drop("_number")
    )


def get_latest_records(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key. For streams, use update output mode."""
    if not df.isStreaming:
        return get_top_n_per_key(df, keys, [desc(name) for name in version_columns], 1)
    value_struct = struct(*[name for name in df.columns if name not in keys])
    latest = df.groupBy(*keys).agg(
        max_by(value_struct, struct(*version_columns)).alias("_row")
    )
    return latest.select(*keys, "_row.*").select(*df.columns)


@dataclass(frozen=True)
class RunningColumns:
    """Aggregates for :func:`with_running_columns`, as mappings of output name to source column.

    Attributes:
        sum_before: Sum over the key's preceding rows; 0 for the first row.
        last_before: Last non-null value among the key's preceding rows.
        total: Sum over all rows of the key.
    """

    sum_before: Mapping[str, str] = field(default_factory=dict)
    last_before: Mapping[str, str] = field(default_factory=dict)
    total: Mapping[str, str] = field(default_factory=dict)

    def over(
        self, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> dict[str, Column]:
        """Build the window expression for each output column."""
        window = Window.partitionBy(*keys).orderBy(*order_by)
        preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            **{
                n: coalesce(F.sum(c).over(preceding_frame), lit(0))
                for n, c in self.sum_before.items()
            },
            **{
                n: last(c, ignorenulls=True).over(preceding_frame)
                for n, c in self.last_before.items()
            },
            **{n: F.sum(c).over(full_frame) for n, c in self.total.items()},
        }


def with_running_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spec: RunningColumns,
) -> DataFrame:
    """Add running aggregates per key without sorting any hot key in a single task.

    Regular keys use a window. Hot keys are range partitioned, each partition is aggregated
    independently, and a one-row summary per range carries the results across partitions. ``df`` is
    read more than once, so it should be materialized or cheap to recompute.
    """
    hot_keys = HotKeys.of(df, keys)
    if not hot_keys:
        return df.withColumns(spec.over(keys, order_by))
    if not keys:
        return _with_running_columns_by_range(df, keys, order_by, spec, hot_keys.slices)
    regular_rows = join_groups(df, hot_keys.table, keys, "left_anti")
    hot_rows = join_groups(df, hot_keys.table, keys, "left_semi")
    return regular_rows.withColumns(spec.over(keys, order_by)).unionByName(
        _with_running_columns_by_range(hot_rows, keys, order_by, spec, hot_keys.slices)
    )


def _with_running_columns_by_range(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    spec: RunningColumns,
    num_partitions: int,
) -> DataFrame:
    num_partitions = max(
        num_partitions, df.sparkSession.sparkContext.defaultParallelism
    )
    # Range boundaries are sampled, so materialize to keep them stable across reads.
    chunks = materialize(
        df.repartitionByRange(num_partitions, *keys, *order_by)
        .sortWithinPartitions(*keys, *order_by)
        .withColumns(
            {_CHUNK: spark_partition_id(), _SEQUENCE: monotonically_increasing_id()}
        )
    )
    sum_columns = {*spec.sum_before.values(), *spec.total.values()}
    summaries = chunks.groupBy(*keys, _CHUNK).agg(
        *[F.sum(name).alias(name) for name in sorted(sum_columns)],
        *[
            max_by(name, when(col(name).isNotNull(), col(_SEQUENCE))).alias(name)
            for name in spec.last_before.values()
        ],
    )
    carry_columns = [
        column.alias(name) for name, column in spec.over(keys, [_CHUNK]).items()
    ]
    # Safe to broadcast: at most one row per partition plus one per hot key, and both are bounded.
    carry_lookup = broadcast(
        summaries.select(*keys, _CHUNK, struct(*carry_columns).alias("_carried"))
    )

    partial_results = chunks.withColumns(spec.over([*keys, _CHUNK], [_SEQUENCE]))
    carry = col("_carried")
    combined_columns = {
        **{name: col(name) + carry[name] for name in spec.sum_before},
        **{name: coalesce(name, carry[name]) for name in spec.last_before},
        **{name: carry[name] for name in spec.total},
    }
    joined = join_groups(partial_results, carry_lookup, [*keys, _CHUNK], "inner")
    return joined.withColumns(combined_columns).drop(_CHUNK, _SEQUENCE, "_carried")


def with_rank(
    df: DataFrame,
    rank_column: str,
    score: Column,
    keys: Sequence[str] = (),
    *,
    nulls_first: bool = True,
) -> DataFrame:
    """Rank rows from 1 by descending ``score``; ties share a rank and leave a gap.

    A plain window is used only if every group fits in a single task. Otherwise, the distinct scores
    are ranked with :func:`with_running_columns` and the ranks are joined back.
    """
    scored = materialize_if_large(df.withColumn("_score", score))
    order_by = desc_nulls_first("_score") if nulls_first else desc_nulls_last("_score")
    if not HotKeys.of(scored, keys):
        rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
        return scored.withColumn(rank_column, rank.cast("long")).drop("_score")
    score_counts = materialize(
        scored.groupBy(*keys, "_score").agg(count("*").alias("_tied"))
    )
    ranks = with_running_columns(
        score_counts, keys, [order_by], RunningColumns(sum_before={"_better": "_tied"})
    ).select(*keys, "_score", (col("_better") + 1).alias(rank_column))
    return salted_join(scored, ranks, [*keys, "_score"], nulls_match=True).drop(
        "_score"
    )


def sort_nulls_last(df: DataFrame, *columns: str) -> DataFrame:
    """Sort globally in ascending order with nulls last (Spark defaults to nulls first)."""
    return df.orderBy(*[asc_nulls_last(name) for name in columns])
