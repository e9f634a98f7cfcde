"""Helpers for reading landing folders as streams and running streaming jobs."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from airshed.concurrency import run_concurrently
from airshed.schemas import TableSpec
from airshed.sources.files import HadoopPath, input_bytes
from airshed.sources.scratch import materialize, scratch_scope

# Number of deliveries a replayed job processes before it stops and after it resumes.
DELIVERIES_PER_RUN = (2, 1)

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
_LOG_BYTES_PER_PARTITION = 16 * 2**20
_settings_lock = threading.Lock()


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a landing folder recursively, using the declared schema."""
    reader = spark.readStream.schema(spec.columns)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


def for_each_batch(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Call ``handler`` with each micro-batch and its id. A batch may be replayed after a restart.

    The batch is materialized first, so that reusing it doesn't re-execute stateful operators.
    It is read back through the caller's session, where adaptive query execution applies.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(materialize(batch_df, spark), batch_id)

    return stream_df.writeStream.outputMode(output_mode).foreachBatch(process_batch)


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Use update output mode.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. A row is new if its first and latest batch timestamps match.
    """
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )


def run_available_now(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process all data that has arrived since the last checkpoint, then stop."""
    _start_available_now(writer, checkpoint).awaitTermination()


def replay(
    job: Callable[..., DataStreamWriter], folder: str, *log_dfs: DataFrame
) -> None:
    """Replay stored logs through a streaming job, to backfill its tables or to test it.

    Each log is hash-partitioned on its first column, the row id, into three deliveries, so rows
    arrive out of order. The job processes the first two in two batches and stops, then resumes from
    its checkpoint once the third lands. Deliveries and the checkpoint go in a new ``folder``.
    """
    spark = log_dfs[0].sparkSession
    root = HadoopPath(spark, folder)
    staging_tasks = [
        partial(_LandingZone, log_df, root / f"log-{index}")
        for index, log_df in enumerate(log_dfs)
    ]
    landing_zones = run_concurrently(spark, staging_tasks)
    for num_deliveries in DELIVERIES_PER_RUN:
        writer = job(*[zone.land(num_deliveries) for zone in landing_zones])
        with _limit_shuffle_partitions(spark, sum(map(input_bytes, log_dfs))):
            query = _start_available_now(writer, str(root / "checkpoint"))
        query.awaitTermination()


def _start_available_now(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    return writer.trigger(availableNow=True).start(checkpointLocation=checkpoint)


@contextmanager
def _limit_shuffle_partitions(spark: SparkSession, log_bytes: float) -> Iterator[None]:
    """Cap shuffle partitions based on input size for queries started in this block.

    Spark cannot coalesce the partitions of a stateful stream, and each one writes files in every
    batch. A query copies the session config when it starts, so the setting can be restored at once.
    """
    max_partitions = max(
        spark.sparkContext.defaultParallelism, log_bytes / _LOG_BYTES_PER_PARTITION
    )
    with _settings_lock:
        original_partitions = spark.conf.get(_PARTITIONS_SETTING)
        spark.conf.set(
            _PARTITIONS_SETTING,
            math.ceil(min(int(original_partitions), max_partitions)),
        )
        try:
            yield
        finally:
            spark.conf.set(_PARTITIONS_SETTING, original_partitions)


class _LandingZone:
    """Stages a log as separate deliveries and moves them into a landing folder on demand."""

    def __init__(self, log_df: DataFrame, folder: HadoopPath) -> None:
        self._spark = log_df.sparkSession
        self._spec = TableSpec.of(log_df)
        self._waiting = folder / "waiting"
        self._landed = folder / "landed"
        self._landed.create_folder()
        delivery_id = pmod(xxhash64(log_df.columns[0]), lit(sum(DELIVERIES_PER_RUN)))
        deliveries_df = log_df.withColumn("delivery", delivery_id)
        deliveries_df.write.partitionBy("delivery").parquet(str(self._waiting))

    def land(self, num_deliveries: int) -> DataFrame:
        """Move the next deliveries to the landing folder and stream them in that many batches."""
        num_files = 0
        for name in _list_data_entries(self._waiting)[:num_deliveries]:
            num_files += len(_list_data_entries(self._waiting / name))
            (self._waiting / name).move_to(self._landed / name)
        return read_landing_stream(
            self._spark,
            str(self._landed),
            self._spec,
            math.ceil(num_files / num_deliveries),
        )


def _list_data_entries(folder: HadoopPath) -> list[str]:
    return [name for name in folder.names() if not name.startswith(("_", "."))]
