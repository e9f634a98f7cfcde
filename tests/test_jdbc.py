"""Tests for JDBC tables using the embedded Derby bundled with Spark. No server is started."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.readwriter import DataFrameWriter
from airshed.jobs.gold import build_gold, run_staging_models
from airshed.schemas import TableSpec
from airshed.sources.jdbc import Database, Transaction
from airshed.sources.loading import Conflict, KeyConflictError
from tests.building import body, day
from tests.comparing import rows

SPEC = TableSpec("id bigint, code string, note string", key=("id", "code"))
STORED_ROWS = [(1, "a", "one"), (1, "b", "two"), (2**40, "a", None)]


@pytest.fixture
def new_database(spark, tmp_path):
    spark._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url_template = "jdbc:derby:memory:{};create=true"
    return lambda: Database(spark, url_template.format(uuid.uuid4().hex), connections=4)


@pytest.fixture
def batch(make):
    return lambda *input_rows: make.frame(SPEC.columns, input_rows)


@pytest.fixture
def database(new_database, batch) -> Database:
    database = new_database()
    database.table("notes", SPEC).load(batch(*STORED_ROWS), "insert")
    return database


def test_upsert_uses_reflected_primary_key(database, batch):
    assert database.spec("notes").key == SPEC.key
    database.table("notes").load(batch((1, "b", None), (3, "c", "it's")))
    expected = [(1, "a", "one"), (1, "b", None), (3, "c", "it's"), (2**40, "a", None)]
    assert rows(database.read("notes")) == expected
    assert database.table_names() == ["notes"]


def test_upsert_with_order_by_keeps_latest_row_per_key(database, make):
    input_df = make.frame(
        f"{SPEC.columns}, turn int", [(1, "a", "late", 2), (1, "a", "early", 1)]
    )
    database.table("notes").load(input_df, order_by=["turn"])
    assert rows(database.read("notes")) == [(1, "a", "late"), *STORED_ROWS[1:]]


def test_progress_is_committed_with_load_and_cleared_on_drop(database, batch):
    table = database.table("notes")
    table.load(batch(), progress="it's done")
    with pytest.raises(KeyConflictError):
        table.load(batch(*STORED_ROWS), "insert", progress=2)
    assert (table.progress(), database.table_names()) == ("it's done", ["notes"])
    table.drop()
    table.drop()
    assert (table.progress(), database.table_names()) == (None, [])


@pytest.mark.parametrize(
    ("offered", "conflict"),
    [
        ([(5, "a", "x"), (1, "b", "x")], Conflict.STORED_KEY),
        ([(5, "a", "x"), (5, "a", "y")], Conflict.REPEATED_KEY),
    ],
)
def test_insert_with_key_conflict_rejects_entire_batch(
    database, batch, offered, conflict
):
    with pytest.raises(KeyConflictError, match=conflict):
        database.table("notes").load(batch(*offered), "insert")
    assert rows(database.read("notes")) == STORED_ROWS


@pytest.mark.parametrize(
    ("method", "last_step"), [("overwrite", "RENAME"), ("upsert", "INSERT")]
)
def test_load_rolls_back_on_mid_transaction_failure(
    database, batch, monkeypatch, method, last_step
):
    original_execute = Transaction.execute

    def fail_last_step(transaction, statement: str) -> None:
        if statement.startswith(last_step):
            raise ConnectionError
        original_execute(transaction, statement)

    monkeypatch.setattr(Transaction, "execute", fail_last_step)
    with pytest.raises(ConnectionError):
        database.table("notes").load(batch((1, "a", "new")), method)
    assert rows(database.read("notes")) == STORED_ROWS
    assert database.table_names() == ["notes"]


def test_overwrite_preserves_primary_key_and_create_makes_empty_table(database, batch):
    database.table("notes").load(batch((9, "z", "only")), "overwrite")
    database.table("copy", database.spec("notes")).create()
    assert rows(database.read("notes")) == [(9, "z", "only")]
    assert (database.spec("copy").key, rows(database.read("copy"))) == (SPEC.key, [])


def test_filters_treat_trailing_spaces_as_significant(database, batch):
    database.table("notes").load(batch((7, "b ", None)))
    assert rows(database.read("notes").filter("code = 'b'"), "id") == [(1,)]


def test_column_ddl_uses_dialect_specific_types(spark):
    spec = TableSpec(
        "id bigint, city string, mean decimal(18,2), value double", key=("id",)
    )
    assert Database(spark, "jdbc:postgresql://db.example/gold").dialect.columns(
        spec
    ) == (
        '"id" bigint NOT NULL, "city" TEXT, "mean" decimal(18,2), "value" DOUBLE PRECISION'
    )


def test_task_retry_does_not_load_duplicate_rows(new_database, batch, monkeypatch):
    original_write = DataFrameWriter.jdbc
    pending_retries = [True]

    def duplicate_first_append(writer, url, table, mode, properties):
        if mode == "append" and pending_retries and pending_retries.pop():
            original_write(writer, url, table, mode, properties)
        original_write(writer, url, table, mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_append)
    table = new_database().table("keyless")
    table.load(batch(*STORED_ROWS), "insert")
    assert not pending_retries
    assert rows(table.read()) == STORED_ROWS


def test_read_partitions_are_balanced_despite_key_skew(new_database, batch):
    skewed_rows = [(7, f"it's {n:03}", None) for n in range(70)] + [
        (n**9, "a", None) for n in range(30)
    ]
    table = new_database().table("notes", SPEC)
    table.load(batch(*skewed_rows))
    assert rows(table.read()) == sorted(skewed_rows)
    assert (
        rows(table.read().groupBy(spark_partition_id()).count(), "count") == [(25,)] * 4
    )


def test_query_is_pushed_down_to_database(database):
    assert rows(database.query('SELECT COUNT(*) AS n FROM "public"."notes"')) == [(3,)]
