"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from airshed.sources.files import HadoopPath


class ManagedFolder(HadoopPath):
    """A folder with a unique random name. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.name = f"{prefix}{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent.rstrip('/')}/{self.name}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_on_exit(self) -> None:
        """Register the folder for deletion when the application exits."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)


_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="airshed-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/airshed-{label}-{uuid.uuid4().hex}"


def materialize(
    df: DataFrame,
    spark: SparkSession | None = None,
    *,
    rows_per_file: int | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back.

    This truncates the lineage, enables column pruning downstream and gives the optimizer size
    statistics for choosing join strategies. The table is read through ``spark``, if given. It is
    deleted when the enclosing :func:`scratch_scope` exits, or on application exit if there is none.

    Set ``rows_per_file`` if readers sort what they scan, as a large file may be a single split.
    """
    spark = spark or df.sparkSession
    folder = ManagedFolder(spark, get_scratch_root(spark), "airshed-scratch-")
    options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**options).parquet(str(folder))
    tracked_folders = _scope.get()
    if tracked_folders is None:
        folder.remove_on_exit()
    else:
        tracked_folders.append(folder)
    return spark.read.schema(df.schema).parquet(str(folder))


class ScratchScope:
    """A scope whose scratch tables are deleted on exit."""

    def __init__(self) -> None:
        self._enclosing = _scope.get()

    def outside(self) -> AbstractContextManager[None]:
        """Assign tables created in this block to the parent scope, so results outlive this one."""
        return _track_folders(self._enclosing)


@contextmanager
def scratch_scope() -> Iterator[ScratchScope]:
    """Track the scratch tables created in this block and delete them on exit."""
    scope = ScratchScope()
    tracked_folders: list[ManagedFolder] = []
    try:
        with _track_folders(tracked_folders):
            yield scope
    finally:
        for folder in tracked_folders:
            folder.remove()


@contextmanager
def _track_folders(made: list[ManagedFolder] | None) -> Iterator[None]:
    token = _scope.set(made)
    try:
        yield
    finally:
        _scope.reset(token)
