"""Relational database source and sink with parallel JDBC reads and writes.

Executors write each batch to its own staging table. A single database transaction then merges it
into the target or swaps it in, so the load is atomic for readers and a failure leaves the target
unchanged. The database must support transactional DDL, as PostgreSQL does.
"""

from __future__ import annotations

import itertools
import json
import logging
import math
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field, replace

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from airshed.schemas import TableSpec
from airshed.sources.loading import (
    Audit,
    Conflict,
    KeyConflictError,
    LoadMethod,
    Progress,
    conform_to_schema,
    deduplicate_by_key,
    require_valid_key,
    resolve_load_spec,
)
from airshed.sources.scratch import materialize, scratch_scope


@dataclass(frozen=True)
class Dialect:
    """Database-specific type mappings, SQL syntax and JDBC options.

    Attributes:
        types: Mapping from Spark types to database types, where the names differ.
        key_types: Overrides for mapped types that cannot be used in a primary key.
        rename: SQL template that renames table ``old`` to ``new``.
        options: JDBC options that Spark needs for this database.
    """

    types: Mapping[str, str]
    key_types: Mapping[str, str] = field(default_factory=dict)
    rename: str = "ALTER TABLE {old} RENAME TO {new}"
    options: Mapping[str, str] = field(default_factory=dict)

    def columns(self, spec: TableSpec) -> str:
        """Build the column definitions for a ``CREATE TABLE`` statement."""

        def build_column_ddl(column: StructField) -> str:
            spark_type = column.dataType.simpleString()
            is_key = column.name in spec.key
            type_map = {**self.types, **self.key_types} if is_key else self.types
            return f"{_quote_identifier(column.name)} {type_map.get(spark_type, spark_type)}{' NOT NULL' if is_key else ''}"

        return ", ".join(map(build_column_ddl, spec.schema))


DIALECTS = {
    "postgresql": Dialect(
        types={
            "string": "TEXT",
            "double": "DOUBLE PRECISION",
            "float": "REAL",
            "binary": "BYTEA",
            "timestamp": "TIMESTAMP WITH TIME ZONE",
            "timestamp_ntz": "TIMESTAMP",
        }
    ),
    "derby": Dialect(
        types={"string": "CLOB"},
        key_types={"string": "VARCHAR(1000)"},
        rename="RENAME TABLE {old} TO {new}",
        # Derby cannot compare CLOBs, and ignores trailing spaces when comparing VARCHARs.
        options={"pushDownPredicate": "false"},
    ),
}

_TABLE_TYPES = ("TABLE", "PARTITIONED TABLE")
_LOADS_TABLE = "airshed_loads"
_LOADS_SPEC = TableSpec("name string, progress string", key=("name", "progress"))
_JDBC_BATCH_SIZE = 10_000
_UPLOAD_ATTEMPTS = 3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Database:
    """A single database schema. The JDBC driver must be on the application's classpath.

    Attributes:
        spark: The Spark session.
        url: JDBC URL for one of the supported :data:`DIALECTS`.
        properties: User, password and other JDBC options.
        schema: The database schema that holds the tables.
        connections: Number of tasks that read or write a table concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "public"
    connections: int = 8
    _one_at_a_time: threading.RLock = field(default_factory=threading.RLock, repr=False)

    def table(self, name: str, spec: TableSpec | None = None) -> DatabaseTable:
        """Return a handle to a table, which need not exist yet."""
        return DatabaseTable(self, name, spec)

    def sublayer(self, name: str) -> Database:
        """Return a handle to another schema in the same database."""
        return replace(self, schema=name)

    def table_names(self) -> list[str]:
        """List the schema's tables, excluding the load progress table."""
        with self.transaction() as txn:
            return [
                name for name in txn.table_names(self.schema) if name != _LOADS_TABLE
            ]

    def spec(self, name: str) -> TableSpec:
        """Reflect a table's columns and primary key from the database."""
        with self.transaction() as txn:
            key = txn.primary_key(self.schema, name)
            df = self.spark.read.jdbc(
                self.url, self.qualified(name), properties=self.options
            )
        return replace(TableSpec.of(df), key=key)

    def read(self, name: str) -> DataFrame:
        """Read a table, partitioned into evenly sized primary key ranges if it has a key."""
        table = self.qualified(name)
        with self.transaction() as txn:
            key = [
                _quote_identifier(column)
                for column in txn.primary_key(self.schema, name)
            ]
            predicates = (
                _build_partition_predicates(txn, table, key, self.connections)
                if key
                else None
            )
            return self.spark.read.jdbc(
                self.url, table, predicates=predicates, properties=self.options
            )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read the result over a single connection."""
        return self.spark.read.format("jdbc").load(
            url=self.url, query=sql, **self.options
        )

    @property
    def dialect(self) -> Dialect:
        """The dialect for the JDBC URL's subprotocol."""
        _, subprotocol, _ = self.url.split(":", 2)
        if subprotocol not in DIALECTS:
            raise ValueError(
                f"unknown kind of database {subprotocol!r}; use {', '.join(DIALECTS)}"
            )
        return DIALECTS[subprotocol]

    @property
    def options(self) -> dict[str, str]:
        """Options for Spark's JDBC reader and writer."""
        size_options = dict.fromkeys(["fetchsize", "batchsize"], str(_JDBC_BATCH_SIZE))
        return {**size_options, **self.dialect.options, **self.properties}

    def qualified(self, name: str) -> str:
        """Return the quoted, schema-qualified table name."""
        return f"{_quote_identifier(self.schema)}.{_quote_identifier(name)}"

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that commits on success and rolls back on error.

        Transactions are serialized across threads, since concurrent catalog changes can deadlock.
        """
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        with (
            self._one_at_a_time,
            closing(
                java.sql.DriverManager.getConnection(self.url, properties)
            ) as connection,
        ):
            connection.setAutoCommit(False)
            try:
                yield Transaction(connection)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise


@dataclass(frozen=True)
class Transaction:
    """A JDBC connection wrapper for control statements. Never used to transfer table data."""

    connection: JavaObject

    def execute(self, sql: str) -> None:
        """Run a statement that returns no rows."""
        with closing(self.connection.createStatement()) as statement:
            statement.execute(sql)

    def first(self, sql: str) -> tuple | None:
        """Return the first row of a query, or ``None`` if the result is empty."""
        with closing(self.connection.createStatement()) as statement:
            statement.setMaxRows(1)
            cursor = statement.executeQuery(sql)
            column_indexes = range(1, cursor.getMetaData().getColumnCount() + 1)
            return next(iter(_fetch_rows(cursor, *column_indexes)), None)

    def table_names(self, schema: str) -> list[str]:
        """Return the sorted names of a schema's tables."""
        cursor = self.connection.getMetaData().getTables(None, schema, "%", None)
        tables = _fetch_rows(cursor, "TABLE_SCHEM", "TABLE_TYPE", "TABLE_NAME")
        return sorted(
            name
            for table_schema, table_type, name in tables
            if table_schema == schema and table_type in _TABLE_TYPES
        )

    def create_schema(self, schema: str) -> None:
        """Create a schema if it does not exist."""
        if (schema,) not in _fetch_rows(
            self.connection.getMetaData().getSchemas(), "TABLE_SCHEM"
        ):
            self.execute(f"CREATE SCHEMA {_quote_identifier(schema)}")

    def primary_key(self, schema: str, table: str) -> tuple[str, ...]:
        """Return a table's primary key columns, in key order."""
        cursor = self.connection.getMetaData().getPrimaryKeys(None, schema, table)
        return tuple(
            name for _, name in sorted(_fetch_rows(cursor, "KEY_SEQ", "COLUMN_NAME"))
        )


@dataclass(frozen=True)
class DatabaseTable:
    """A database table with the same load methods and key constraints as a Parquet table."""

    database: Database
    name: str
    declared: TableSpec | None = None

    def exists(self) -> bool:
        """Return whether the table exists in the database."""
        return self.name in self.database.table_names()

    def read(self) -> DataFrame:
        """Read the table, or return an empty DataFrame if it is declared but not yet created."""
        if self.declared and not self.exists():
            return self.database.spark.range(0).select().to(self.declared.schema)
        return self.database.read(self.name)

    def progress(self) -> Progress:
        """Return the progress marker recorded by the latest load, if any."""
        with self.database.transaction() as txn:
            if _LOADS_TABLE not in txn.table_names(self.database.schema):
                return None
            progress_row = txn.first(f'SELECT "progress" {self._own_progress}')
        return json.loads(progress_row[0]) if progress_row else None

    def create(self) -> None:
        """Create an empty table with the declared schema and primary key if it does not exist."""
        if not self.exists():
            with self.database.transaction() as txn:
                self._define(txn, self.declared)
                self._add_key(txn, self.declared.key)

    def drop(self) -> None:
        """Drop the table if it exists."""
        if self.exists():
            with self.database.transaction() as txn:
                txn.execute(f"DROP TABLE {self._sql_name}")
                self._note(txn, None)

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
        """Insert, overwrite or upsert a batch in one transaction, creating the table if needed.

        Accepts the same options as a Parquet table. Any ``progress`` marker is recorded in the
        schema's ``airshed_loads`` table within the same transaction.
        """
        method = LoadMethod.parse(method)
        existing_spec = self.database.spec(self.name) if self.exists() else None
        spec = resolve_load_spec(rows, method, self.declared, existing_spec)
        staging_table = self.database.table(f"airshed_work_{uuid.uuid4().hex}")
        try:
            with scratch_scope():
                batch_df = materialize(
                    conform_to_schema(deduplicate_by_key(rows, spec, order_by), spec)
                )
                if skip_empty and existing_spec and batch_df.isEmpty():
                    log.warning(
                        "the batch for %s is empty, so it is left as it was", self.name
                    )
                    return
                if spec.key and check_key:
                    require_valid_key(batch_df, spec.key)
                if audit:
                    audit(batch_df)
                staging_table._upload(batch_df, spec)
            with self.database.transaction() as txn:
                self._note(txn, progress)
                if existing_spec and method is not LoadMethod.OVERWRITE:
                    self._merge(txn, staging_table, spec.key, method)
                    return
                if existing_spec:
                    txn.execute(f"DROP TABLE {self._sql_name}")
                rename_sql = self.database.dialect.rename
                txn.execute(
                    rename_sql.format(
                        old=staging_table._sql_name, new=_quote_identifier(self.name)
                    )
                )
        finally:
            staging_table.drop()

    @property
    def _sql_name(self) -> str:
        return self.database.qualified(self.name)

    @property
    def _own_progress(self) -> str:
        return f'FROM {self.database.qualified(_LOADS_TABLE)} WHERE "name" = {_to_sql_literal(self.name)}'

    def _note(self, txn: Transaction, progress: Progress) -> None:
        loads_table = self.database.table(_LOADS_TABLE)
        if _LOADS_TABLE in txn.table_names(self.database.schema):
            txn.execute(f"DELETE {self._own_progress}")
        elif progress is not None:
            loads_table._define(txn, _LOADS_SPEC)
        if progress is not None:
            values = ", ".join(map(_to_sql_literal, [self.name, json.dumps(progress)]))
            txn.execute(f"INSERT INTO {loads_table._sql_name} VALUES ({values})")

    def _define(self, txn: Transaction, spec: TableSpec) -> None:
        txn.create_schema(self.database.schema)
        txn.execute(
            f"CREATE TABLE {self._sql_name} ({self.database.dialect.columns(spec)})"
        )

    def _add_key(self, txn: Transaction, key: Sequence[str]) -> None:
        if key:
            columns = ", ".join(map(_quote_identifier, key))
            txn.execute(f"ALTER TABLE {self._sql_name} ADD PRIMARY KEY ({columns})")

    def _upload(self, batch_df: DataFrame, spec: TableSpec) -> None:
        """Create this staging table and write each row of the batch exactly once.

        A task lost after committing is retried and writes duplicates, so the row count is verified.
        """
        database = self.database
        expected_count = batch_df.count()
        num_partitions = min(
            database.connections, expected_count // _JDBC_BATCH_SIZE + 1
        )
        for _ in range(_UPLOAD_ATTEMPTS):
            with database.transaction() as txn:
                self._define(txn, spec)
            writer = batch_df.repartition(num_partitions).write
            writer.jdbc(database.url, self._sql_name, "append", database.options)
            with database.transaction() as txn:
                if txn.first(f"SELECT COUNT(*) FROM {self._sql_name}") == (
                    expected_count,
                ):
                    self._add_key(txn, spec.key)
                    return
            self.drop()
        raise RuntimeError(
            f"the batch did not arrive exactly once in {_UPLOAD_ATTEMPTS} uploads"
        )

    def _merge(
        self,
        txn: Transaction,
        staging_table: DatabaseTable,
        key: Sequence[str],
        method: LoadMethod,
    ) -> None:
        """Merge staged rows into this table. On a key match, upserts replace and inserts raise."""
        target = self._sql_name
        columns = [_quote_identifier(name) for name in key]
        join_condition = " AND ".join(f"w.{name} = {target}.{name}" for name in columns)
        matched_sql = f"FROM {target} WHERE EXISTS (SELECT 1 FROM {staging_table._sql_name} w WHERE {join_condition})"
        if method is LoadMethod.UPSERT:
            txn.execute(f"DELETE {matched_sql}")
        elif key and (
            conflicting_key := txn.first(f"SELECT {', '.join(columns)} {matched_sql}")
        ):
            raise KeyConflictError(
                Conflict.STORED_KEY, dict(zip(key, conflicting_key, strict=True))
            )
        txn.execute(f"INSERT INTO {target} SELECT * FROM {staging_table._sql_name}")


def _build_partition_predicates(
    txn: Transaction, table: str, key: Sequence[str], num_partitions: int
) -> list[str]:
    """Build predicates that partition a table evenly, regardless of key distribution.

    Boundaries come from a single pass over the key index. The first and last ranges are
    open-ended, so every row falls in exactly one range.
    """
    (row_count,) = txn.first(f"SELECT COUNT(*) FROM {table}")
    columns = ", ".join(key)
    partition_size = math.ceil(row_count / num_partitions)
    boundaries: list[tuple | None] = [None]
    while len(boundaries) < num_partitions:
        predicate = _build_boundary_predicate(key, boundaries[-1], ">", ">=")
        boundary = txn.first(
            f"SELECT {columns} FROM {table} WHERE {predicate} ORDER BY {columns} OFFSET {partition_size} ROWS"
        )
        if boundary is None:
            break
        boundaries.append(boundary)
    return [
        f"{_build_boundary_predicate(key, lower, '>', '>=')} AND {_build_boundary_predicate(key, upper, '<', '<')}"
        for lower, upper in itertools.pairwise([*boundaries, None])
    ]


def _build_boundary_predicate(
    key: Sequence[str], boundary: tuple | None, strict_op: str, last_column_op: str
) -> str:
    """Build a lexicographic comparison of a key with a boundary that can use the key index."""
    if boundary is None:
        return "1 = 1"
    column = key[0]
    value = _to_sql_literal(boundary[0])
    if len(key) == 1:
        return f"{column} {last_column_op} {value}"
    tail_predicate = _build_boundary_predicate(
        key[1:], boundary[1:], strict_op, last_column_op
    )
    return f"{column} {strict_op}= {value} AND ({column} {strict_op} {value} OR {tail_predicate})"


def _to_sql_literal(value: object) -> str:
    if isinstance(value, str | JavaObject):
        return "'" + str(value).replace("'", "''") + "'"
    return str(value)


def _quote_identifier(name: str) -> str:
    return '"' + name.replace('"', '""') + '"'


def _fetch_rows(cursor: JavaObject, *columns: str | int) -> list[tuple]:
    with closing(cursor):
        rows = []
        while cursor.next():
            rows.append(tuple(cursor.getObject(column) for column in columns))
        return rows
