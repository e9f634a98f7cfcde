"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import math
import threading
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from airshed.session import settings

# Spark's minimum split size for file scans.
_MIN_SPLIT_BYTES = 4 * 2**20
_MAX_FILES_MEASURED = 128

# Rows take 15 to 30 times as much space during a sort as in a Parquet file.
_MAX_SORT_SPLIT_BYTES = 16 * 2**20
_SPLIT_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)

# A shuffle only pays off when input splits are several times the target partition size.
ROWS_PER_PARTITION = 500_000
_MAX_SORT_ROWS = 3 * ROWS_PER_PARTITION

_split_overrides: dict[SparkSession, tuple[int, ExitStack]] = {}
_split_overrides_lock = threading.Lock()


class HadoopPath:
    """A file or directory path backed by the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self._text}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the directory's sorted entry names, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_folder(self) -> None:
        """Create the directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing and renaming a temporary file."""
        parent_dir, _, _ = self._text.rpartition("/")
        temp_file = HadoopPath(self._spark, f"{parent_dir}/_draft-{uuid.uuid4().hex}")
        fs, path = temp_file._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        fs.mkdirs(destination.getParent())
        if fs.exists(destination) or not fs.rename(path, destination):
            raise FileExistsError(f"cannot move {self} to {target}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._text)
        return path.getFileSystem(self._spark._jsc.hadoopConfiguration()), path


def input_bytes(rows: DataFrame) -> float:
    """Return the total input file size, or infinity for no files or too many to measure."""
    # The list stays in the JVM, since copying a long one to Python would take minutes.
    files = [] if rows.isStreaming else rows._jdf.inputFiles()
    if not 0 < len(files) <= _MAX_FILES_MEASURED:
        return math.inf
    return sum(HadoopPath(rows.sparkSession, unquote(file)).size() for file in files)


def underutilizes_cores(rows: DataFrame) -> bool:
    """Return whether the input files are too small to produce one split per core."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return input_bytes(rows) < cores * _MIN_SPLIT_BYTES


def get_sort_partition_count(rows: DataFrame) -> int | None:
    """Return the partition count for sorting a file scan, or ``None`` to skip repartitioning.

    A split's byte size doesn't bound its row count, since row groups are never split and can have
    any compression ratio. Rows are therefore counted, unless that would recompute more than a scan.
    """
    if input_bytes(rows) <= _MAX_SORT_ROWS or not _is_file_scan(rows):
        return None
    partition_counts_df = rows.groupBy(spark_partition_id()).count()
    max_rows, total_rows = partition_counts_df.agg(
        F.max("count"), F.sum("count")
    ).first()
    return (
        math.ceil(total_rows / ROWS_PER_PARTITION)
        if total_rows and max_rows > _MAX_SORT_ROWS
        else None
    )


@contextmanager
def sortable_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap input split and shuffle partition sizes so each task can sort in memory.

    Smaller configured sizes are preserved. The override is reference-counted across threads, and
    the last context to exit restores the session's original settings.
    """
    with _split_overrides_lock:
        ref_count, exit_stack = _split_overrides.get(spark, (0, ExitStack()))
        if not ref_count:
            sizes = {
                name: str(_get_sort_split_bytes(spark, name))
                for name in _SPLIT_SETTINGS
            }
            exit_stack.enter_context(settings(spark, sizes))
        _split_overrides[spark] = (ref_count + 1, exit_stack)
    try:
        yield
    finally:
        with _split_overrides_lock:
            ref_count, exit_stack = _split_overrides.pop(spark)
            if ref_count > 1:
                _split_overrides[spark] = (ref_count - 1, exit_stack)
            else:
                exit_stack.close()


def _get_sort_split_bytes(spark: SparkSession, conf_key: str) -> int:
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return min(
        java_utils.byteStringAsBytes(spark.conf.get(conf_key)), _MAX_SORT_SPLIT_BYTES
    )


def _is_file_scan(rows: DataFrame) -> bool:
    """Return whether ``rows`` is a file scan with only deterministic projections and filters."""
    plan = rows._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter") and plan.deterministic():
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation" and len(rows._jdf.inputFiles()) > 0
