"""Tests for keyed tables: load methods, key constraints and atomicity of failed loads."""

from __future__ import annotations

import random
import re
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, raise_error, when

from airshed.schemas import TableSpec
from airshed.sources.loading import Conflict, KeyConflictError
from airshed.sources.scratch import materialize, scratch_scope, get_scratch_root
from airshed.sources.tables import RetentionPolicy, Table
from tests.building import day
from tests.comparing import rows

SPEC = TableSpec(
    "id bigint, start string, note string", ("id", "start"), month_column="start"
)
MARCH, APRIL, MAY = day(0), day(31), day(61)
STORED_ROWS = [(1, MARCH, "a"), (1, APRIL, "b"), (2, APRIL, "c")]


@pytest.fixture
def batch(make):
    return lambda *input_rows: make.frame(SPEC.columns, input_rows)


@pytest.fixture
def table(layer, batch) -> Table:
    table = layer.table("notes", SPEC)
    table.load(batch(*STORED_ROWS), "insert")
    return table


def test_upsert_is_the_default_and_replaces_whole_rows(table, batch):
    table.load(batch((1, APRIL, None), (3, MAY, "d")))
    assert rows(table.read()) == [
        (1, MARCH, "a"),
        (1, APRIL, None),
        (2, APRIL, "c"),
        (3, MAY, "d"),
    ]


def test_upsert_does_not_rewrite_unaffected_partitions(table, batch):
    march_files = table.read({202403}).inputFiles()
    table.load(batch((1, APRIL, "new")), "UPSERT")
    assert table.read({202403}).inputFiles() == march_files


def test_upsert_rewrites_only_files_with_matched_keys(
    spark, layer, batch, tiny_tasks, capsys
):
    table = layer.table("notes", SPEC)
    ids_df = spark.range(20_000, numPartitions=4)
    table.load(ids_df.withColumns({"start": lit(MARCH), "note": expr("uuid()")}))
    initial_files = set(table.read().inputFiles())

    table.load(batch((1, MARCH, "first"), (2, MARCH, "kept"), (-1, MARCH, "new")))
    table.load(batch((1, MARCH, "second")))
    assert len(initial_files & set(table.read().inputFiles())) == 3
    table.load(batch((19_999, MARCH, "last")))
    assert len(initial_files & set(table.read().inputFiles())) == 2
    assert table.read().schema == SPEC.schema and table.read().count() == 20_001
    upserted_df = table.read().filter("length(note) < 10")
    assert rows(upserted_df, "note") == [("kept",), ("last",), ("new",), ("second",)]
    with pytest.raises(KeyConflictError):
        table.load(batch((-1, MARCH, "again")), "insert")

    table.read().explain()
    assert not re.search("Join|Exchange|Union", capsys.readouterr().out)
    active_dirs = {
        urlparse(file).path.rpartition("/")[0] for file in table.read().inputFiles()
    }
    assert table.unused_folders() and active_dirs.isdisjoint(table.unused_folders())


def test_load_with_order_by_keeps_latest_row_per_key(table, make):
    input_rows = [
        (1, MARCH, "late", 2),
        (1, MARCH, "early", 1),
        (1, MARCH, "unordered", None),
    ]
    table.load(make.frame(f"{SPEC.columns}, turn int", input_rows), order_by=["turn"])
    assert rows(table.read()) == [(1, MARCH, "late"), *STORED_ROWS[1:]]


def test_dropped_table_is_unlisted_and_can_be_recreated(layer, table, spark):
    table.drop()
    layer.table("never_there").drop()
    assert layer.table_names() == [] and len(table.unused_folders()) == 2
    assert rows(layer.table("notes").overwrite(spark.range(1))) == [(0,)]


def test_resolves_latest_table_version(layer):
    for expected_version in range(1, 24, 2):
        layer.table("notes", SPEC).create()
        assert layer.table("notes").version().number == expected_version
        layer.table("notes").drop()


def test_retention_removes_only_its_own_expired_loads(layer, table, batch):
    existing_dirs = {*Path(str(table.folder)).glob("load-*")}
    retention_layer = replace(layer, retention=RetentionPolicy(versions=2))
    snapshots = [
        retention_layer.table("notes").overwrite(batch((n, MAY, "z"))) for n in range(4)
    ]
    remaining_dirs = {*Path(str(table.folder)).glob("load-*")}
    assert existing_dirs < remaining_dirs and len(remaining_dirs - existing_dirs) == 2
    assert [rows(snapshot_df, "id") for snapshot_df in snapshots[2:]] == [
        [(2,)],
        [(3,)],
    ]


def test_random_upserts_match_dict_reference_model(layer, batch):
    rng, table, expected = random.Random(3), layer.table("notes", SPEC), {}
    for batch_size in (6000, 3, 5, 900, 2, 0, 4):
        starts = rng.choices([MARCH, APRIL, "junk"], k=batch_size)
        keys = {(rng.randrange(3000), start) for start in starts}
        updates = {key: f"{rng.random()}" for key in keys}
        table.load(batch(*[(*key, note) for key, note in updates.items()]))
        expected |= updates
    table.delete(col("id") < 100)
    assert rows(table.read()) == sorted(
        (*k, note) for k, note in expected.items() if k[0] >= 100
    )


@pytest.mark.parametrize(
    ("offered", "conflict"),
    [
        ([(5, MAY, "x"), (5, MAY, "x"), (None, MAY, "x")], Conflict.NULL_KEY),
        ([(5, MAY, "x"), (6, None, "x")], Conflict.NULL_KEY),
        ([(5, MAY, "x"), (5, MAY, "y")], Conflict.REPEATED_KEY),
        ([(5, MAY, "x"), (2, APRIL, "c")], Conflict.STORED_KEY),
    ],
)
def test_insert_with_key_conflict_rejects_entire_batch(table, batch, offered, conflict):
    with pytest.raises(KeyConflictError, match=conflict) as exc_info:
        table.load(batch(*offered), "insert")
    assert exc_info.value.conflict is conflict
    assert rows(table.read()) == STORED_ROWS


def test_overwrite_replaces_all_partitions_even_with_empty_batch(table, batch):
    assert rows(table.overwrite(batch((9, MAY, "z")))) == [(9, MAY, "z")]
    empty_df = table.overwrite(batch())
    assert rows(empty_df) == []
    assert empty_df.schema == SPEC.schema


@pytest.mark.parametrize("method", ["insert", "overwrite", "upsert"])
def test_failed_write_leaves_table_unchanged(spark, table, method):
    note_col = when(col("id") == 150, raise_error("broken row")).otherwise("fine")
    failing_df = spark.range(100, 200).withColumns(
        {"start": lit(APRIL), "note": note_col}
    )
    with pytest.raises(Exception, match="broken row"):
        table.load(failing_df, method)
    assert rows(table.read()) == STORED_ROWS


def test_uncommitted_rows_from_aborted_load_are_never_visible(table, batch):
    def abort_load(staged_df):
        assert staged_df.count() == 1
        assert rows(table.read()) == STORED_ROWS
        raise InterruptedError

    with pytest.raises(InterruptedError):
        table.load(batch((7, MAY, "lost")), "overwrite", audit=abort_load)
    table.load(batch((8, MAY, "d")), "insert")
    assert rows(table.read()) == [*STORED_ROWS, (8, MAY, "d")]
    (orphan_dir,) = table.unused_folders()
    assert pq.read_table(orphan_dir)["note"].to_pylist() == ["lost"]


def test_concurrent_write_is_detected(table, batch):
    with pytest.raises(FileExistsError):
        table.load(
            batch((7, MAY, "slow")),
            audit=lambda _: table.load(batch((8, MAY, "quick"))),
        )
    assert rows(table.read()) == [*STORED_ROWS, (8, MAY, "quick")]


def test_read_snapshot_is_isolated_from_overwrite(table, batch):
    snapshot_df = table.read()
    table.overwrite(batch((9, MAY, "z")))
    assert rows(snapshot_df) == STORED_ROWS


def test_schema_and_key_are_read_from_table_metadata(layer, table, make):
    reopened = layer.table("notes")
    assert reopened.spec() == SPEC
    reopened.load(
        make.frame("note string, extra int, start string, id int", [("n", 0, MARCH, 1)])
    )
    assert rows(reopened.read({202403})) == [(1, MARCH, "n")]
    assert layer.table_names() == ["notes"]


def test_create_is_noop_for_existing_table(layer, table):
    table.create()
    layer.table("empty", table.spec()).create()
    assert rows(table.read()) == STORED_ROWS
    assert layer.spec("empty").key == SPEC.key


def test_invalid_arguments_are_rejected(layer, table, batch):
    with pytest.raises(ValueError, match="insert, overwrite, upsert"):
        table.load(batch(), "merge")
    with pytest.raises(ValueError, match="lacks the columns"):
        table.load(batch().drop("note"))
    with pytest.raises(ValueError, match="no key"):
        layer.table("keyless").load(batch(), "upsert")
    with pytest.raises(ValueError, match="not a valid"):
        layer.table("../elsewhere")
    with pytest.raises(FileNotFoundError):
        layer.read("missing")


def test_rows_are_sorted_within_each_file(layer, batch):
    table = layer.table("notes", replace(SPEC, sort_by=("note",)))
    notes = ["c", None, "a", "b"] * 20
    table.load(
        batch(*[(n, MARCH if n < 50 else MAY, note) for n, note in enumerate(notes)])
    )
    for file in table.read().inputFiles():
        file_notes = pq.read_table(urlparse(file).path)["note"].to_pylist()
        assert file_notes == sorted(file_notes, key=lambda note: (note is None, note))


def test_scratch_tables_use_shared_root_and_are_deleted_on_scope_exit(spark):
    outer_scope_df = materialize(spark.range(3))
    with scratch_scope():
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.is_relative_to(urlparse(get_scratch_root(spark)).path)
    assert not scratch_file.exists()
    assert outer_scope_df.count() == 3


def test_scratch_root_does_not_fall_back_to_local_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=spark_context
    )
    assert get_scratch_root(configured_spark) == "hdfs:///shared"
