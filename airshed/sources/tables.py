"""Keyed Parquet tables loaded with the write-audit-publish pattern.

Each load is written to a new folder, validated, and then published as a numbered JSON manifest
listing the table's folders and files. A load that fails or is killed at any point therefore leaves
the table unchanged, and readers never see a partial load. Updates are copy-on-write, so a read is
always a plain scan. Only one writer at a time is supported.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    year,
)
from pyspark.sql.types import TimestampType

from airshed.functions.times import to_utc_ntz
from airshed.operators.skew import is_small
from airshed.schemas import TableSpec
from airshed.sources.files import (
    HadoopPath,
    underutilizes_cores,
    get_sort_partition_count,
    sortable_splits,
)
from airshed.sources.loading import (
    Audit,
    LoadMethod,
    Progress,
    conform_to_schema,
    deduplicate_by_key,
    require_new_keys,
    require_valid_key,
    resolve_load_spec,
)
from airshed.sources.matches import mark_matches, filter_by_keys
from airshed.sources.scratch import ManagedFolder, scratch_scope

# Folder or file paths relative to the table root. Each belongs to one month partition.
PartPaths = tuple[str, ...]

# Month partitions as YYYYMM integers, e.g. 202407; None selects the whole table.
Months = Collection[int | None] | None

_VERSIONS_DIR = "_versions"
_LOAD_PREFIX = "load-"
_MONTH_PARTITION_COLUMN = "partition_month"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TableVersion:
    """A published snapshot of a table.

    Attributes:
        number: Version number, starting at 1.
        spec: Schema, key and layout.
        parts: Paths of the data folders and files.
        progress: The writer's position in its input, published atomically with the data.
        dropped: Whether this version is a tombstone for a dropped table.
    """

    number: int
    spec: TableSpec
    parts: PartPaths = ()
    progress: Progress = None
    dropped: bool = False

    def split(self, months: Months) -> tuple[PartPaths, TableVersion]:
        """Return the parts in ``months`` and a copy of this snapshot without them."""
        remaining = (
            ()
            if months is None
            else tuple(p for p in self.parts if _parse_partition_month(p) not in months)
        )
        selected = tuple(
            p
            for p in self.parts
            if months is None or _parse_partition_month(p) in months
        )
        return selected, replace(self, parts=remaining)

    def plus(self, parts: PartPaths) -> TableVersion:
        """Return a copy of this snapshot with ``parts`` appended."""
        return replace(self, parts=self.parts + parts)


@dataclass
class RetentionPolicy:
    """Lets a long-running job, such as a stream, delete its own superseded loads.

    Only folders written under this policy instance are deleted, and only once none of their table's
    last ``versions`` snapshots references them. Queries must finish within that retention window.
    """

    versions: int = 10
    _written: dict[str, dict[str, tuple[ManagedFolder, int]]] = field(
        default_factory=dict, repr=False
    )

    def __post_init__(self) -> None:
        if self.versions < 1:
            raise ValueError("at least the current version must be kept")

    def note(
        self, table_path: HadoopPath, folder: ManagedFolder, version_number: int
    ) -> None:
        """Track a folder written for the given version."""
        self._written.setdefault(str(table_path), {})[folder.name] = (
            folder,
            version_number,
        )

    def apply(self, table_path: HadoopPath, published: TableVersion) -> None:
        """Delete expired folders after a new version is published."""
        referenced = {part.partition("/")[0] for part in published.parts}
        tracked_folders = self._written.get(str(table_path), {})
        for name, (folder, last_used_version) in list(tracked_folders.items()):
            if name in referenced:
                tracked_folders[name] = (folder, published.number)
            elif published.number - last_used_version >= self.versions:
                folder.remove()
                del tracked_folders[name]


class Table:
    """A versioned Parquet table in a folder. Uses the stored spec if ``spec`` is not given."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        spec: TableSpec | None = None,
        retention: RetentionPolicy | None = None,
    ) -> None:
        self.spark = spark
        self.folder = HadoopPath(spark, folder)
        self._declared = spec
        self._retention = retention
        self._seen: TableVersion | None = None

    def version(self) -> TableVersion | None:
        """Return the latest published version, or ``None`` if the table doesn't exist."""
        latest = self._latest()
        return None if latest is None or latest.dropped else latest

    def exists(self) -> bool:
        """Return whether the table has been created or loaded, and not since dropped."""
        return self.version() is not None

    def progress(self) -> Progress:
        """Return the progress marker recorded by the latest load, if any."""
        version = self.version()
        return version.progress if version else None

    def spec(self) -> TableSpec:
        """Return the table's schema, key and layout."""
        return self._current().spec

    def read(self, months: Months = None) -> DataFrame:
        """Read the current snapshot, optionally only ``months``. Later loads don't affect it."""
        snapshot = self._current()
        return self._scan(snapshot.spec, snapshot.split(months)[0])

    def months(self) -> list[int | None]:
        """Return the table's month partitions in ascending order."""
        return sorted({_parse_partition_month(part) for part in self._current().parts})

    def months_of(self, rows: DataFrame) -> Months:
        """Return the month partitions of ``rows``, or ``None`` if the table is unpartitioned."""
        spec = self.spec()
        if spec.month_column is None:
            return None
        return {
            month
            for (month,) in rows.select(_month_partition_expr(spec))
            .distinct()
            .collect()
        }

    def matching(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored rows whose key appears in ``batch_df``.

        Only the batch's months are read, and if they are large, only likely matches are shuffled.
        """
        stored_df = self.read(self.months_of(batch_df))
        key = list(self.spec().key)
        if is_small(stored_df):
            return stored_df.join(batch_df, key, "left_semi")
        return filter_by_keys(stored_df, batch_df, key)

    def create(self) -> None:
        """Create an empty table with the declared schema and key if it doesn't exist."""
        if not self.exists():
            self._publish(self._current())

    def drop(self) -> None:
        """Drop the table if it exists. Its data is then listed by :meth:`unused_folders`."""
        if version := self.version():
            self._publish(replace(version, parts=(), dropped=True))

    def load(
        self,
        rows: DataFrame,
        method: str = LoadMethod.UPSERT,
        *,
        order_by: Sequence[str] = (),
        check_key: bool = True,
        skip_empty: bool = False,
        audit: Audit | None = None,
        progress: Progress = None,
    ) -> None:
        """Load a batch atomically, creating the table if needed.

        ``insert`` appends and fails on existing keys. ``overwrite`` replaces all rows.
        ``upsert`` inserts new keys and replaces the whole row for matched keys.

        Args:
            rows: The batch to load. Columns are matched by name.
            method: A :class:`LoadMethod`, case-insensitive.
            order_by: Ordering columns used to deduplicate the batch, keeping the last row per key.
                If omitted, duplicate keys fail the load.
            check_key: Disable only when the batch's key is already known to be valid.
            skip_empty: Leave an existing table unchanged if the batch is empty.
            audit: An additional check run on the written batch before publishing.
            progress: Progress marker published with the data, see :class:`TableVersion`.
        """
        method = LoadMethod.parse(method)
        existing = self.version()
        spec = resolve_load_spec(
            rows, method, self._declared, existing.spec if existing else None
        )
        snapshot = (
            existing
            if existing and method is not LoadMethod.OVERWRITE
            else self._emptied(spec)
        )

        rows = deduplicate_by_key(rows, spec, order_by)
        new_parts = self._write(
            rows, snapshot, regroup=bool(snapshot.parts) or underutilizes_cores(rows)
        )
        batch_df = self._scan(spec, new_parts)
        if skip_empty and existing and batch_df.isEmpty():
            log.warning(
                "the batch for %s is empty, so the table is left as it was", self.folder
            )
            return
        if spec.key and check_key:
            require_valid_key(batch_df, spec.key)
        if audit:
            audit(batch_df)

        months = {_parse_partition_month(part) for part in new_parts}
        if method is LoadMethod.UPSERT:
            snapshot = self._without_keys(snapshot, months, batch_df)
        elif spec.key and (candidate_parts := snapshot.split(months)[0]):
            require_new_keys(batch_df, self._scan(spec, candidate_parts), spec.key)
        self._publish(snapshot.plus(new_parts), progress)

    def overwrite(self, rows: DataFrame) -> DataFrame:
        """Overwrite the table with ``rows`` and read it back."""
        self.load(rows, LoadMethod.OVERWRITE)
        return self.read()

    def rewrite(
        self, rows: DataFrame, months: Months = None, progress: Progress = None
    ) -> None:
        """Overwrite ``months``, or the whole table, with ``rows``, which may be derived from them.

        The caller must ensure that the key is valid and that ``rows`` fall within ``months``.
        """
        _, base_snapshot = self._current().split(months)
        self._publish(base_snapshot.plus(self._write(rows, base_snapshot)), progress)

    def swap(
        self, delete_keys_df: DataFrame, insert_df: DataFrame, progress: Progress = None
    ) -> None:
        """Atomically delete rows by key and insert new rows. The caller must validate the key."""
        snapshot = self._without_keys(
            self._current(), self.months_of(delete_keys_df), delete_keys_df
        )
        self._publish(
            snapshot.plus(self._write(insert_df, snapshot, regroup=True)), progress
        )

    def delete(self, condition: Column) -> None:
        """Delete the rows where ``condition`` is true, rewriting only the affected files."""

        def filter_rows(rows: DataFrame, matched: bool) -> DataFrame:
            return rows.filter(condition if matched else ~condition.eqNullSafe(True))

        snapshot = self._current()
        if snapshot.parts:
            snapshot = self._without(
                snapshot, self._scan(snapshot.spec, snapshot.parts), filter_rows
            )
        self._publish(snapshot)

    def unused_folders(self) -> list[str]:
        """List the folders of superseded or failed loads, for an external retention job.

        In-progress loads are also listed, and running queries may still be reading these folders.
        """
        version = self.version()
        referenced = {
            _get_part_folder(part) for part in (version.parts if version else ())
        }
        load_folders = [
            name for name in self.folder.names() if name.startswith(_LOAD_PREFIX)
        ]
        data_folders = [
            folder
            for name in load_folders
            for folder in self._month_folders(name) or [name]
        ]
        return [
            str(self.folder / folder)
            for folder in data_folders
            if folder not in referenced
        ]

    def _without_keys(
        self, snapshot: TableVersion, months: Months, keys_df: DataFrame
    ) -> TableVersion:
        def filter_rows(rows: DataFrame, matched: bool) -> DataFrame:
            return rows.join(
                keys_df,
                list(snapshot.spec.key),
                "left_semi" if matched else "left_anti",
            )

        candidate_parts = snapshot.split(months)[0]
        if not candidate_parts:
            return snapshot
        stored_df = self._scan(snapshot.spec, candidate_parts)
        if is_small(stored_df):
            return self._without(snapshot, stored_df, filter_rows)
        with scratch_scope(), sortable_splits(self.spark):
            for file_group in mark_matches(stored_df, keys_df, snapshot.spec.key):
                snapshot = self._copy_on_write(
                    snapshot, file_group.paths, file_group.unmarked
                )
        return snapshot

    def _without(
        self,
        snapshot: TableVersion,
        stored_df: DataFrame,
        filter_rows: Callable[[DataFrame, bool], DataFrame],
    ) -> TableVersion:
        with_path_df = stored_df.withColumn("_file", col("_metadata.file_path"))
        paths = [
            path
            for (path,) in filter_rows(with_path_df, True)
            .select("_file")
            .distinct()
            .collect()
        ]
        return self._copy_on_write(
            snapshot, paths, lambda rows: filter_rows(rows, False)
        )

    def _copy_on_write(
        self,
        snapshot: TableVersion,
        paths: Sequence[str],
        apply_deletes: Callable[[DataFrame], DataFrame],
    ) -> TableVersion:
        """Rewrite the given files without their deleted rows and return the updated snapshot."""
        affected_files = {
            unquote(path[path.rindex(f"/{_LOAD_PREFIX}") + 1 :]) for path in paths
        }
        if not affected_files:
            return snapshot
        affected_folders = {_get_part_folder(file) for file in affected_files}
        expanded_parts = (
            self._files_in(part) if part in affected_folders else [part]
            for part in snapshot.parts
        )
        unchanged_parts = tuple(
            part
            for parts in expanded_parts
            for part in parts
            if part not in affected_files
        )
        rewritten_parts = self._write(
            apply_deletes(self._scan(snapshot.spec, tuple(sorted(affected_files)))),
            snapshot,
        )
        return replace(snapshot, parts=unchanged_parts + rewritten_parts)

    def _latest(self) -> TableVersion | None:
        """Find the latest version by exponential search, without listing all manifests."""
        last_seen = self._seen.number if self._seen else 0
        step = 1
        while self._version_file(last_seen + step).exists():
            step *= 2
        if step > 1:
            candidates = range(last_seen + step // 2 + 1, last_seen + step)
            num_existing = bisect_left(
                candidates, True, key=lambda n: not self._version_file(n).exists()
            )
            manifest_json = self._version_file(
                candidates.start + num_existing - 1
            ).read_text()
            fields = json.loads(manifest_json, object_hook=_lists_to_tuples)
            self._seen = TableVersion(**{**fields, "spec": TableSpec(**fields["spec"])})
        return self._seen

    def _current(self) -> TableVersion:
        version = self.version()
        if version is None and self._declared is None:
            raise FileNotFoundError(f"there is no table at {self.folder}")
        return version or self._emptied(self._declared)

    def _emptied(self, spec: TableSpec) -> TableVersion:
        return TableVersion(self._seen.number if self._seen else 0, spec)

    def _scan(self, spec: TableSpec, parts: PartPaths) -> DataFrame:
        if not parts:
            return self.spark.range(0).limit(0).select().to(spec.schema)
        paths = [str(self.folder / part) for part in parts]
        return self.spark.read.schema(spec.columns).parquet(*paths)

    def _write(
        self, rows: DataFrame, snapshot: TableVersion, regroup: bool = False
    ) -> PartPaths:
        """Write rows to a new folder, sorting each file by the declared order or else by key.

        ``regroup`` rebalances the rows by month first. This stops every task of an incremental load
        from writing a small file to every partition, but isn't worth the shuffle for a bulk copy.

        Input whose splits are too large to sort is range-partitioned on the sort order instead.
        Ties are broken by scan position to avoid skewed partitions.
        """
        spec = snapshot.spec
        folder = ManagedFolder(self.spark, str(self.folder), _LOAD_PREFIX)
        rows = conform_to_schema(rows, spec)
        partition_cols = [_MONTH_PARTITION_COLUMN] if spec.month_column else []
        if partition_cols:
            rows = rows.withColumn(_MONTH_PARTITION_COLUMN, _month_partition_expr(spec))
        sort_cols = [
            *partition_cols,
            *map(asc_nulls_last, spec.sort_by or spec.key[:1]),
        ]
        with sortable_splits(self.spark):
            if sort_cols and (num_partitions := get_sort_partition_count(rows)):
                rows = rows.repartitionByRange(
                    num_partitions, *sort_cols, monotonically_increasing_id()
                )
            elif partition_cols and regroup:
                rows = rows.hint("rebalance", _MONTH_PARTITION_COLUMN)
            if sort_cols:
                rows = rows.sortWithinPartitions(*sort_cols)
            rows.write.parquet(str(folder), partitionBy=partition_cols or None)
        if self._retention:
            self._retention.note(self.folder, folder, snapshot.number + 1)
        return self._month_folders(folder.name) if partition_cols else (folder.name,)

    def _month_folders(self, load_folder: str) -> PartPaths:
        entries = (self.folder / load_folder).names()
        return tuple(
            f"{load_folder}/{entry}"
            for entry in entries
            if entry.startswith(_MONTH_PARTITION_COLUMN)
        )

    def _files_in(self, folder: str) -> PartPaths:
        entries = (self.folder / folder).names()
        return tuple(
            f"{folder}/{entry}" for entry in entries if _is_parquet_file(entry)
        )

    def _version_file(self, version_number: int) -> HadoopPath:
        return self.folder / _VERSIONS_DIR / f"{version_number:012d}.json"

    def _publish(self, snapshot: TableVersion, progress: Progress = None) -> None:
        version = replace(snapshot, number=snapshot.number + 1, progress=progress)
        self._version_file(version.number).create_text(
            json.dumps(asdict(version), indent=1)
        )
        self._seen = version
        if self._retention:
            self._retention.apply(self.folder, version)


@dataclass(frozen=True)
class Layer:
    """A folder of tables, such as bronze or gold. Nothing is deleted unless ``retention`` is set."""

    spark: SparkSession
    folder: str
    retention: RetentionPolicy | None = None

    def table(self, name: str, spec: TableSpec | None = None) -> Table:
        """Return a handle to a table, which need not exist yet."""
        return Table(self.spark, self._child(name), spec, self.retention)

    def sublayer(self, name: str) -> Layer:
        """Return a namespace within this layer."""
        return replace(self, folder=self._child(name))

    def entries(self) -> list[str]:
        """Return the sorted subfolder names that are valid table or namespace names."""
        return [
            name
            for name in HadoopPath(self.spark, self.folder).names()
            if name.isidentifier()
        ]

    def table_names(self) -> list[str]:
        """Return the names of existing tables."""
        return [name for name in self.entries() if self.table(name).exists()]

    def spec(self, name: str) -> TableSpec:
        """Return the schema and key of a stored table."""
        return self.table(name).spec()

    def read(self, name: str) -> DataFrame:
        """Read all rows of a stored table."""
        return self.table(name).read()

    def _child(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a valid table or schema name")
        return str(HadoopPath(self.spark, self.folder) / name)


def _month_partition_expr(spec: TableSpec) -> Column:
    time_col = col(spec.month_column)
    if spec.schema[spec.month_column].dataType == TimestampType():
        time_col = to_utc_ntz(time_col)
    date_col = time_col.try_cast("date")
    return coalesce(year(date_col) * 100 + F.month(date_col), lit(0))


def _parse_partition_month(part: str) -> int | None:
    _, _, month = _get_part_folder(part).partition(f"/{_MONTH_PARTITION_COLUMN}=")
    return int(month) if month else None


def _get_part_folder(part: str) -> str:
    return part.rpartition("/")[0] if _is_parquet_file(part) else part


def _is_parquet_file(part: str) -> bool:
    return part.endswith(".parquet")


def _lists_to_tuples(fields: dict[str, object]) -> dict[str, object]:
    return {name: tuple(v) if isinstance(v, list) else v for name, v in fields.items()}
