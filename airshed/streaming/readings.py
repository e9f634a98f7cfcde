"""Streaming jobs that keep the readings tables up to date."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from airshed.concurrency import run_concurrently
from airshed.functions.values import finite_or_null
from airshed.jobs.incremental import newer_than_stored
from airshed.operators.extract import parse_readings
from airshed.operators.flatten import flatten_reading_log
from airshed.operators.ordered import get_latest_records
from airshed.operators.readings import has_period, get_logged_pm25, filter_by_pollutant
from airshed.operators.responses import unreadable_responses
from airshed.schemas import (
    READING_KEY,
    RECORD_VERSION_COLUMNS,
    UNREADABLE_RESPONSES,
    TableSpec,
)
from airshed.sources.loading import LoadMethod
from airshed.sources.tables import Layer, Table
from airshed.streaming.running import deduplicate_stream, for_each_batch

PAGE_READINGS = TableSpec(
    """sensor_id bigint, period_datetime_from string, period_datetime_to string, value double,
    units string, location_id bigint, response_id bigint""",
    key=READING_KEY,
    month_column="period_datetime_from",
)

DISTINCT_READINGS = TableSpec(
    """sensor_id bigint, period_datetime_from string, location_id bigint, parameter_name string,
    value double"""
)


def ingest_pages(
    pages: DataFrame, sensors: DataFrame, target: Layer
) -> DataStreamWriter:
    """Parse incoming response pages and upsert their PM2.5 records into ``page_readings``.

    The latest response is kept for each sensor and day. The table stores its response id, so the
    stream is stateless. Unparseable bodies are quarantined in ``unreadable_responses``.
    """
    readings_table = target.table("page_readings", PAGE_READINGS)
    quarantine_table = target.table("unreadable_responses", UNREADABLE_RESPONSES)
    readings_table.create()
    quarantine_table.create()

    def process_batch(batch_df: DataFrame, _: int) -> None:
        load_quarantine = partial(
            quarantine_table.load, unreadable_responses(batch_df), check_key=False
        )
        run_concurrently(
            target.spark, [load_quarantine, partial(upsert_readings, batch_df)]
        )

    def upsert_readings(batch_df: DataFrame) -> None:
        records = filter_by_pollutant(batch_df).filter(has_period())
        latest_df = get_latest_records(
            records, READING_KEY, ["response_id", "position"]
        )
        enriched_df = latest_df.join(
            sensors.select("sensor_id", "location_id"), "sensor_id", "left"
        )
        changes_df = newer_than_stored(enriched_df, readings_table, ["response_id"])
        readings_table.load(changes_df, LoadMethod.UPSERT, check_key=False)

    parsed_df = parse_readings(pages)
    unused_cols = [name for name in parsed_df.columns if name.startswith("summary_")]
    return for_each_batch(parsed_df.drop(*unused_cols), process_batch)


def upsert_measurements(
    records: DataFrame, measurements: Table, unkeyed: Table
) -> DataStreamWriter:
    """Upsert logged PM2.5 readings into the bronze table.

    Bronze rows have no version column, so the streaming state holds the latest record per key and
    emits it even when an older record arrives. This makes replaying a batch idempotent.
    Records without a period start are quarantined in ``unkeyed``.
    """

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        upserts = [
            partial(unkeyed.load, batch_df.filter(~has_period()), check_key=False),
            partial(measurements.load, batch_df.filter(has_period()), check_key=False),
        ]
        run_concurrently(measurements.spark, upserts)

    pm25_df = get_logged_pm25(records).withColumn(
        "own_key", when(~has_period(), col("record_id"))
    )
    latest_df = get_latest_records(
        pm25_df, [*READING_KEY, "own_key"], RECORD_VERSION_COLUMNS
    )
    return for_each_batch(latest_df, upsert_batch, "update")


def distinct_readings(records: DataFrame, target: Layer) -> DataStreamWriter:
    """Append each distinct version of a reading to ``distinct_readings``, exactly once.

    Redeliveries and unchanged re-fetches are deduplicated; a corrected value or a different station
    adds a row. The table is append-only, so existing files are never rewritten.
    """
    table = target.table("distinct_readings", DISTINCT_READINGS)
    table.create()

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() != batch_id:
            table.load(batch_df, LoadMethod.INSERT, progress=batch_id)

    # Adding zero normalizes -0.0 to 0.0.
    normalized_value = finite_or_null(col("value")) + 0.0
    readings_df = (
        flatten_reading_log(records)
        .filter(has_period())
        .withColumn("value", normalized_value)
    )
    deduplicated_df = deduplicate_stream(
        readings_df.select(*DISTINCT_READINGS.schema.names)
    )
    return for_each_batch(deduplicated_df, append_batch, "update")
