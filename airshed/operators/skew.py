"""Hot key detection and salted joins for skewed data.

A single station, sensor or place may account for a large share of all rows. Sums and counts are
unaffected because Spark pre-aggregates them before the shuffle. Joins and ordered scans are
sensitive to skew, so they detect hot keys first and split only those.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airshed.sources.files import input_bytes, underutilizes_cores
from airshed.sources.scratch import materialize

ROWS_PER_TASK_SETTING = "spark.airshed.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000

# Caps the hot key table, which is broadcast. Any key beyond the cap accounts for less than
# 1/100,000 of the rows, and is still processed correctly without salting.
MAX_HOT_KEYS = 100_000
MAX_SLICES = 200_000

SALT = "_salt"
_SLICES = "_slices"
_STORED_BYTES_PER_ROW = 32

# Sampling this many rows per slice (salt bucket) estimates its size to within a few percent.
_SAMPLES_PER_SLICE = 1_000


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows a task may process for one key before it is split."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def is_small(rows: DataFrame, row_weight: int = 1) -> bool:
    """Return whether the combined input files of ``rows`` are small enough for one task."""
    max_task_bytes = rows_per_task(rows.sparkSession) * _STORED_BYTES_PER_ROW
    return input_bytes(rows) * row_weight <= max_task_bytes


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize large inputs for reuse; small inputs are cheaper to recompute."""
    return rows if is_small(rows) else materialize(rows)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition before expensive per-row work if the input files are too small to split."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if underutilizes_cores(rows) else rows


def join_groups(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, matching ``groupBy`` semantics."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a DataFrame that have too many rows for one task.

    Attributes:
        keys: The key columns.
        table: At most :data:`MAX_HOT_KEYS` keys, each with its number of salt buckets; ``None`` if
            no key is hot.
        slices: The total number of salt buckets across all hot keys.
    """

    keys: tuple[str, ...]
    table: DataFrame | None = None
    slices: int = 0

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], row_weight: int = 1) -> HotKeys:
        """Detect hot keys by estimating row counts from a small sample of the key columns.

        The estimate only affects partitioning. Every row is processed either way, so results do
        not depend on it. ``row_weight`` is the cost of each row relative to a typical row.
        """
        if is_small(rows, row_weight):
            return cls(tuple(keys))
        spark = rows.sparkSession
        rows_per_slice = rows_per_task(spark) / row_weight
        sample_fraction = min(1.0, _SAMPLES_PER_SLICE / rows_per_slice)
        required_slices = ceil(count("*") / (sample_fraction * rows_per_slice))
        hot_keys = (
            rows.sample(sample_fraction, seed=0)
            .groupBy(*keys)
            .agg(least(required_slices, lit(MAX_SLICES)).alias(_SLICES))
            .filter(col(_SLICES) > 1)
            .orderBy(desc(_SLICES))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        if hot_keys.num_rows == 0:
            return cls(tuple(keys))
        table = broadcast(spark.createDataFrame(hot_keys))
        return cls(
            tuple(keys), table, min(sum(hot_keys[_SLICES].to_pylist()), MAX_SLICES)
        )

    def __bool__(self) -> bool:
        return self.table is not None

    @property
    def salted_keys(self) -> list[str]:
        """The columns that identify a salt bucket after :meth:`salt`."""
        return [*self.keys, SALT] if self else list(self.keys)

    def salt(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Distribute the rows of each hot key across its salt buckets.

        The salt is a hash of ``by`` (all columns by default), so task retries are deterministic.
        """
        if not self:
            return rows
        salt = coalesce(pmod(xxhash64(*(by or rows.columns)), col(_SLICES)), lit(0))
        return (
            join_groups(rows, self.table, self.keys, "left")
            .withColumn(SALT, salt)
            .drop(_SLICES)
        )

    def replicate(self, lookup: DataFrame) -> DataFrame:
        """Replicate the lookup rows of each hot key to all of its salt buckets."""
        if not self:
            return lookup
        salts = explode(sequence(lit(0), coalesce(col(_SLICES) - 1, lit(0))))
        with_slice_counts = join_groups(lookup, self.table, self.keys, "left")
        return with_slice_counts.withColumn(SALT, salts).drop(_SLICES)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key, salting the hot keys.

    Adaptive query execution splits a skewed join only when both sides come directly from a
    shuffle, which rules out joining rows to their own aggregates. Salting works for any lookup.
    """
    hot_keys = HotKeys.of(rows, keys)
    join_func = join_groups if nulls_match else DataFrame.join
    return join_func(
        hot_keys.salt(rows), hot_keys.replicate(lookup), hot_keys.salted_keys, how
    ).drop(SALT)


def lookup_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a much smaller lookup table that can still grow with the data.

    The lookup is broadcast if it fits within the session's broadcast threshold; otherwise this
    falls back to :func:`salted_join`. The lookup must be no larger than its input files, whose size
    is checked first. If they exceed the threshold, the lookup is materialized and checked again.
    """
    broadcast_threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    if input_bytes(lookup) > broadcast_threshold:
        lookup = materialize(lookup)
    if input_bytes(lookup) > broadcast_threshold:
        return salted_join(rows, lookup, keys, how)
    return rows.join(broadcast(lookup), list(keys), how)
