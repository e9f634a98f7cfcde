"""Tests for per-task sort size and shuffle volume when loading large tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    sha2,
    when,
)

from airshed.jobs import gold, merges
from airshed.jobs.feeds import RecordedFeed
from airshed.jobs.ingest import Ingest
from airshed.jobs.models import StagingModel
from airshed.operators.extract import extract_measurements
from airshed.plans.bronze import insert_measurements
from airshed.plans.loads import stage_measurements
from airshed.plans.setting import BACKFILL_RANGE, create_bronze_copy
from airshed.schemas import MEASUREMENTS, TableSpec
from airshed.session import settings
from airshed.sources import files, matches
from airshed.sources.dataset import Dataset
from airshed.sources.loading import KeyConflictError
from tests.building import RUN_TIME, day, make_reading, record
from tests.comparing import rows

SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
READING_COUNT = 40_000
ROW_GROUP_SIZE = 1_600_000


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory) -> Dataset:
    """Write about 40 MB of readings for one day, with synthetic padding in the units column."""
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("exported")))
    padding = concat(*[sha2(concat_ws("/", "id", lit(n)), 512) for n in range(8)])
    columns = {
        "sensor_id": col("id"),
        "period_datetime_from": lit(day(0)),
        "units": padding,
    }
    readings_df = spark.range(READING_COUNT, numPartitions=10).withColumns(columns)
    readings_df.to(MEASUREMENTS.schema).write.parquet(
        f"{dataset.folder}/measurements.parquet"
    )
    for name in ("locations", "sensors", "reading_records", "measurement_pages"):
        empty_df = spark.range(0).select().to(dataset.spec(name).schema)
        empty_df.write.parquet(f"{dataset.folder}/{name}.parquet")
    return dataset


@pytest.fixture(scope="module")
def one_row_group(spark, tmp_path_factory) -> Dataset:
    """Write one day's readings to an unsplittable file; most share a location_id, the rest have NULL."""
    dataset = Dataset(spark, str(tmp_path_factory.mktemp("one_row_group")))
    columns = {
        "sensor_id": ROW_GROUP_SIZE - col("id"),
        "period_datetime_from": lit(day(0)),
        "location_id": when(col("id") % 10 > 0, 1),
    }
    readings_df = spark.range(ROW_GROUP_SIZE, numPartitions=1).withColumns(columns)
    readings_df.to(MEASUREMENTS.schema).write.parquet(
        f"{dataset.folder}/measurements.parquet"
    )
    for name in ("locations", "sensors"):
        empty_df = spark.range(0).select().to(dataset.spec(name).schema)
        empty_df.write.parquet(f"{dataset.folder}/{name}.parquet")
    return dataset


@pytest.fixture
def one_core(spark) -> Iterator[None]:
    """Plan input splits as if there were far more files than cores."""
    with settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        yield


def assert_sorted_in_partitions(df: DataFrame) -> None:
    row_counts = [
        pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()
    ]
    assert sum(row_counts) == READING_COUNT and max(row_counts) < READING_COUNT / 2


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [pq.read_metadata(urlparse(file).path).num_rows for file in df.inputFiles()]


def measure_shuffle_bytes(spark, action: Callable[[], object]) -> int:
    jvm_context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def test_overlapping_writes_restore_session_split_size(spark):
    with settings(spark, {SPLIT_SETTING: "1g"}):
        with ExitStack() as first_write:
            first_write.enter_context(files.sortable_splits(spark))
            with files.sortable_splits(spark):
                first_write.close()
                assert spark.conf.get(SPLIT_SETTING) == str(16 * 2**20)
        assert spark.conf.get(SPLIT_SETTING) == "1g"
    with settings(spark, {SPLIT_SETTING: "1m"}), files.sortable_splits(spark):
        assert spark.conf.get(SPLIT_SETTING) == str(2**20)


def test_gold_job_sorts_readings_in_multiple_partitions(exported, layer, one_core):
    gold.build_gold(exported, layer, RUN_TIME)
    assert_sorted_in_partitions(layer.read("measurements"))


def test_upsert_does_not_shuffle_existing_rows(
    exported, layer, make, tiny_tasks, monkeypatch
):
    monkeypatch.setattr(matches, "MAX_WORDS", 20)
    table = layer.table("measurements", MEASUREMENTS)
    table.load(exported.read("measurements"))
    upserted_ids = {63, 64, 127, *range(0, READING_COUNT + 1, 1000)}
    batch_df = make.table(
        "measurements", [make_reading(n, 0, 1.0) for n in upserted_ids]
    )
    assert (
        0
        < measure_shuffle_bytes(table.spark, lambda: table.load(batch_df))
        < 50 * READING_COUNT
    )
    expected = {n: 1.0 if n in upserted_ids else None for n in range(READING_COUNT + 1)}
    actual = rows(table.read(), "sensor_id", "value")
    assert len(actual) == len(expected) and dict(actual) == expected


def test_staging_models_sort_readings_in_multiple_partitions(exported, layer, one_core):
    gold.run_staging_models(exported, layer)
    assert_sorted_in_partitions(layer.read("measurements"))
    assert layer.spark.conf.get(SPLIT_SETTING, None) is None


def test_stage_table_sorts_readings_in_multiple_partitions(exported, layer, one_core):
    staged_df = gold.stage_table(
        exported, layer, StagingModel("measurements", "overwrite")
    )
    assert_sorted_in_partitions(staged_df)
    for file in staged_df.inputFiles():
        sensor_ids = pq.read_table(urlparse(file).path, columns=["sensor_id"])[
            "sensor_id"
        ].to_pylist()
        assert sensor_ids == sorted(sensor_ids)


def test_backfill_sorts_history_in_multiple_partitions(exported, one_core):
    ingest = Ingest(
        RecordedFeed(exported), create_bronze_copy(exported, "measurements"), RUN_TIME
    )
    assert_sorted_in_partitions(
        ingest.backfill(*BACKFILL_RANGE, stations=exported.read("locations"))
    )


def test_insert_sorts_history_in_multiple_partitions(spark, exported, one_core):
    assert_sorted_in_partitions(insert_measurements(spark, exported.folder))


def test_staging_models_sort_large_row_group_in_multiple_partitions(
    one_row_group, layer
):
    gold.run_staging_models(one_row_group, layer)
    staged_df = layer.read("measurements")
    assert max(count_rows_per_file(staged_df)) < ROW_GROUP_SIZE / 2
    sensor_ids = []
    for file in staged_df.inputFiles():
        arrow_table = pq.read_table(
            urlparse(file).path, columns=["location_id", "sensor_id"]
        )
        assert arrow_table == arrow_table.sort_by(
            [(name, "ascending") for name in arrow_table.column_names]
        )
        sensor_ids += arrow_table["sensor_id"].to_pylist()
    assert sorted(sensor_ids) == list(range(1, ROW_GROUP_SIZE + 1))


def test_identical_rows_in_large_row_group_are_spread_across_partitions(
    one_row_group, layer
):
    spec = TableSpec("period_datetime_from string", month_column="period_datetime_from")
    row_counts = count_rows_per_file(
        layer.table("days", spec).overwrite(one_row_group.read("measurements"))
    )
    assert sum(row_counts) == ROW_GROUP_SIZE and max(row_counts) < ROW_GROUP_SIZE / 2


def test_size_estimation_does_not_recompute_batch(spark, one_row_group, layer):
    rows_processed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_processed.add(batch.num_rows)
            yield batch

    spec = TableSpec("sensor_id bigint", key=("sensor_id",))
    ids_df = one_row_group.read("measurements").select("sensor_id")
    layer.table("ids", spec).load(
        ids_df.mapInArrow(count_rows, spec.columns), check_key=False
    )
    assert rows_processed.value == ROW_GROUP_SIZE


def test_staging_into_existing_table_sorts_shuffled_month_in_multiple_partitions(
    exported, layer, make
):
    existing_df = make.table("measurements", [make_reading(0, 0, 1.0)])
    layer.table("measurements", MEASUREMENTS).load(existing_df)
    assert_sorted_in_partitions(
        gold.stage_table(exported, layer, StagingModel("measurements"))
    )
    assert layer.spark.conf.get(SHUFFLE_SETTING) == f"{64 * 2**20}b"


def test_stage_measurements_sorts_large_row_group_in_multiple_partitions(
    spark, one_row_group
):
    staged_df = stage_measurements(spark, one_row_group.folder)
    assert max(count_rows_per_file(staged_df)) < ROW_GROUP_SIZE / 2
    counts_by_station = dict(staged_df.groupBy("location_id").count().collect())
    assert counts_by_station == {
        None: ROW_GROUP_SIZE // 10,
        1: ROW_GROUP_SIZE * 9 // 10,
    }


def test_extract_limits_rows_per_file_for_large_input_split(spark):
    num_sensors, num_days = 600, 1000
    results = [
        {"parameter": {"name": "pm25"}, "period": {"datetimeFrom": {"utc": day(n)}}}
        for n in range(num_days)
    ]
    ids_df = spark.range(num_sensors, numPartitions=1)
    sensors_df = ids_df.select(
        col("id").alias("sensor_id"), col("id").alias("location_id")
    )
    body_template = f'{{"meta": {{"sensor": %d}}, "results": {json.dumps(results)}}}'
    response_columns = {
        "response_id": col("sensor_id"),
        "page": lit(1),
        "status": lit(200),
        "body": format_string(body_template, "sensor_id"),
    }
    batch_df = extract_measurements(
        sensors_df, sensors_df.withColumns(response_columns)
    ).rows
    assert max(count_rows_per_file(batch_df)) <= 500_000
    counts_by_station = dict(batch_df.groupBy("location_id").count().collect())
    assert counts_by_station == dict.fromkeys(range(num_sensors), num_days)


def test_insert_does_not_shuffle_existing_keys(exported, layer, make, tiny_tasks):
    table = layer.table("measurements", MEASUREMENTS)
    table.load(exported.read("measurements"))
    new_reading = make_reading(READING_COUNT, 0, 1.0)
    with pytest.raises(KeyConflictError, match="key already stored.*'sensor_id': 77,"):
        table.load(
            make.table("measurements", [new_reading, make_reading(77, 0, 1.0)]),
            "insert",
        )
    batch_df = make.table("measurements", [new_reading])
    assert (
        0
        < measure_shuffle_bytes(table.spark, lambda: table.load(batch_df, "insert"))
        < READING_COUNT
    )
    assert table.read().count() == READING_COUNT + 1


@pytest.mark.parametrize(
    "insert", [merges.insert_readings, merges.insert_unseen_readings]
)
def test_insert_processes_large_log_in_multiple_partitions(
    spark, exported, layer, make, one_core, insert
):
    oversized_partitions = spark.sparkContext.accumulator(0)
    row_limit = READING_COUNT / 2

    def count_oversized_partitions(batches):
        row_count = 0
        for batch in batches:
            row_count += batch.num_rows
            yield batch
        oversized_partitions.add(int(row_count >= row_limit))

    template_df = make.table("reading_records", [record(1, 1, 0, 5.0)]).drop(
        "sensor_id"
    )
    log_df = (
        exported.read("measurements")
        .select("sensor_id")
        .crossJoin(broadcast(template_df))
    )
    loaded_df = insert(
        log_df.mapInArrow(count_oversized_partitions, log_df.schema),
        layer.table("measurements", MEASUREMENTS),
    )
    assert oversized_partitions.value == 0
    assert sorted(rows(loaded_df, "sensor_id", "value")) == [
        (n, 5.0) for n in range(READING_COUNT)
    ]
