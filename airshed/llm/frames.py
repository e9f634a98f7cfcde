"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Generic, TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from airshed.llm import arrays
from airshed.operators.skew import SALT, HotKeys, join_groups
from airshed.session import settings
from airshed.sources.scratch import materialize, scratch_scope

# The text hash distinguishes documents with duplicate or null ids.
DOCUMENT_KEY_COLUMNS = ["doc_id", "version"]

# Approximate cost of processing one document, relative to a narrow row.
_DOCUMENT_WEIGHT = 100

_MATERIALISE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Range partition keys are long and their sample is collected on the driver, so keep it small.
    "spark.sql.execution.rangeExchange.sampleSizePerPartition": "20",
}

T = TypeVar("T")


class BroadcastObject(Generic[T]):
    """A broadcast object of bounded size, whose class need not be installed on the executors."""

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @cached_property
    def value(self) -> T:
        """The object, deserialised once per task."""
        return pickle.loads(self._pickled.value)


def doc_id() -> Column:
    """Return the document id as a 64-bit integer."""
    return col("doc_id").cast("long").alias("doc_id")


def text(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def document_key() -> list[Column]:
    """Return the column expressions for :data:`DOCUMENT_KEY_COLUMNS`."""
    return [doc_id(), xxhash64(text()).alias("version")]


def find_hot_documents(df: DataFrame) -> HotKeys:
    """Find hot document keys: id and text combinations with too many rows for one task."""
    return HotKeys.of(df, DOCUMENT_KEY_COLUMNS, _DOCUMENT_WEIGHT)


def join_documents(
    df: DataFrame,
    lookup: DataFrame,
    how: str,
    hot_keys: HotKeys,
    *,
    null_ids: bool = True,
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with at most one row per document, salting the ``hot_keys``.

    No column distinguishes identical rows, so they are salted by source partition id, which is
    stable across task retries. With ``null_ids=False``, a lookup that was just grouped by document
    key needs no further shuffle.
    """
    if hot_keys:
        df = hot_keys.salt(df.withColumn("_from", spark_partition_id()), ["_from"])
    join = join_groups if null_ids else DataFrame.join
    return join(df, hot_keys.replicate(lookup), hot_keys.salted_keys, how).drop(
        SALT, "_from"
    )


def pack_row(names: Sequence[str]) -> Column:
    """Pack the named columns into a ``row`` struct to avoid column name collisions."""
    return struct(*[col("`" + name.replace("`", "``") + "`") for name in names]).alias(
        "row"
    )


def row_hash() -> Column:
    """Hash the ``row`` struct for use as a tie-breaker. Supports any field types."""
    return xxhash64(col("row").cast("string"))


def unpack_row(df: DataFrame, extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Expand the ``row`` struct and append ``extra`` columns, replacing any of the same name."""
    extra = extra or {}
    field_names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in extra
    ]
    columns = {name: col("row").getField(name) for name in field_names} | dict(extra)
    return df.select(*[column.alias(name) for name, column in columns.items()])


def chunked_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    chunk_bytes: int = arrays.CHUNK_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on about ``chunk_bytes`` of whole texts at a time.

    The first argument must be the text column, and must not contain nulls.
    """

    def apply(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for columns in batches:
            columns = columns if isinstance(columns, tuple) else (columns,)
            for chunk in arrays.text_chunk_slices(columns[0], chunk_bytes):
                yield func(*[column[chunk] for column in columns])

    # Mark as nondeterministic so the optimizer doesn't re-evaluate it for each filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table on shared storage and clean up its shuffle files.

    Spark would otherwise keep each shuffle's output, as large as the corpus, until the next garbage
    collection.
    """
    with settings(df.sparkSession, _MATERIALISE_CONF):
        return materialize(df)


def materialise_and_clean_up(build: Callable[[], DataFrame]) -> DataFrame:
    """Materialise the result of ``build`` and delete its intermediate scratch tables."""
    with scratch_scope() as scope:
        df = build()
        with scope.outside():
            return materialise(df)


def task_count(spark: SparkSession, total_size: float, max_per_task: float) -> int:
    """Return the number of tasks needed to stay within ``max_per_task``, at least two per core."""
    return max(
        math.ceil(total_size / max_per_task), 2 * spark.sparkContext.defaultParallelism
    )


def top_k_by_count(counts: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return at most ``k`` rows per key by highest ``count``, keeping or dropping ties together.

    Cutoffs come from a histogram of the counts, so no task sorts a key's rows. They are broadcast,
    so the keys should have low cardinality.
    """
    histogram = counts.groupBy(*keys, "count").agg(count("*").alias("rows"))
    running_total = F.sum("rows").over(Window.partitionBy(*keys).orderBy(desc("count")))
    within_limit = histogram.withColumn("rows", running_total).filter(col("rows") <= k)
    cutoffs = within_limit.groupBy(*keys).agg(F.min("count").alias("_least"))
    if not keys:
        return counts.filter(col("count") >= cutoffs.scalar())
    return (
        counts.join(broadcast(cutoffs), list(keys))
        .filter("count >= _least")
        .drop("_least")
    )
