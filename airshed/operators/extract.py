"""Extract batches for the three bronze tables from a run's API responses.

Each response body is parsed once into a flat scratch table. Valid responses are then selected using
a few narrow columns of that table, and only their records are passed downstream.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json

from airshed.operators import flatten
from airshed.operators.ordered import get_latest_records
from airshed.operators.readings import PM25, has_period, filter_by_pollutant
from airshed.operators.responses import (
    mark_reachable_pages,
    is_first_row,
    is_record,
    get_latest_successful_responses,
    summarize_pagination,
    explode_results,
)
from airshed.operators.skew import lookup_join, materialize_if_large
from airshed.schemas import (
    LOCATION_RECORD,
    READING_KEY,
    READING_RECORD,
    SENSOR_RECORD,
    TableSpec,
)
from airshed.sources.files import ROWS_PER_PARTITION, sortable_splits
from airshed.sources.scratch import materialize

# target_id is the requested listing or sensor; record holds the rejected record as JSON.
REJECTS_SPEC = TableSpec(
    "reason string, target_id bigint, page int, response_id bigint, position int, record string"
)
UNANSWERED = "unanswered"
NO_KEY = "no_key"


@dataclass(frozen=True)
class ExtractResult:
    """A batch deduplicated by key, and its rejects (see :data:`REJECTS_SPEC`)."""

    rows: DataFrame
    rejects: DataFrame


def extract_locations(location_pages: DataFrame) -> ExtractResult:
    """Extract stations from listing pages. Coordinates are not yet geocoded to city and state."""
    responses = location_pages.select(
        "response_id", "crawl_id", "page", "status", "body"
    )
    parsed = materialize(
        flatten.flatten_locations(explode_results(responses, LOCATION_RECORD))
    )
    pages = materialize_if_large(
        mark_reachable_pages(parsed.filter(is_first_row()), "crawl_id")
    )
    records = parsed.filter(is_record()).join(
        pages.filter("reached"), "response_id", "left_semi"
    )
    has_key = col("location_id").isNotNull()
    return ExtractResult(
        get_latest_records(
            records.filter(has_key), ["location_id"], ["response_id", "position"]
        ),
        _build_rejects(
            _find_unanswered_pages(parsed, pages, "crawl_id"),
            records.filter(~has_key),
            "crawl_id",
            flatten.LOCATION_PATHS,
        ),
    )


def extract_sensors(
    requested_sensors: DataFrame, sensor_responses: DataFrame
) -> ExtractResult:
    """Extract details for ``requested_sensors``, taking each ``location_id`` from the request."""
    requested_id = col("sensor_id").alias("asked_id")
    requested_sensors = requested_sensors.select(
        requested_id, "location_id", lit(1).alias("page")
    )
    responses = sensor_responses.select("response_id", requested_id, "status", "body")
    parsed = materialize(
        flatten.flatten_sensors(explode_results(responses, SENSOR_RECORD))
    )
    latest_responses = get_latest_successful_responses(
        parsed.filter(is_first_row()), ["asked_id"]
    )
    request_outcomes = requested_sensors.join(latest_responses, "asked_id", "left")
    selected_responses = request_outcomes.select("response_id", "location_id", "page")
    records = parsed.filter(is_record()).join(selected_responses, "response_id")
    has_key = col("sensor_id").isNotNull()
    return ExtractResult(
        get_latest_records(
            records.filter(has_key), ["sensor_id"], ["response_id", "position"]
        ),
        _build_rejects(
            request_outcomes.filter(col("response_id").isNull()),
            records.filter(~has_key),
            "asked_id",
            flatten.SENSOR_PATHS,
        ),
    )


def parse_readings(measurement_pages: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Return the flattened records for one pollutant, plus the first row of every response."""
    responses = measurement_pages.select(
        "response_id", "sensor_id", "page", "status", "body"
    )
    parsed = flatten.flatten_readings(explode_results(responses, READING_RECORD))
    return parsed.filter(is_first_row() | (col("parameter_name") == pollutant))


def extract_measurements(
    requested_sensors: DataFrame, measurement_pages: DataFrame, pollutant: str = PM25
) -> ExtractResult:
    """Extract readings for ``requested_sensors``, keeping the last record of a duplicated day."""
    parsed = materialize(
        parse_readings(measurement_pages, pollutant), rows_per_file=ROWS_PER_PARTITION
    )
    join_keys = ["response_id", "sensor_id"]
    with sortable_splits(parsed.sparkSession):
        pages = materialize_if_large(
            mark_reachable_pages(parsed.filter(is_first_row()), "sensor_id")
        )
        reachable_pages = (
            pages.filter("reached")
            .join(requested_sensors, "sensor_id")
            .select(*join_keys, "location_id")
        )
        records = lookup_join(
            filter_by_pollutant(parsed, pollutant), reachable_pages, join_keys
        )
    return ExtractResult(
        get_latest_records(
            records.filter(has_period()), READING_KEY, ["page", "position"]
        ),
        _build_rejects(
            _find_unanswered_pages(requested_sensors, pages, "sensor_id"),
            records.filter(~has_period()),
            "sensor_id",
            flatten.READING_PATHS,
        ),
    )


def preview(batch: DataFrame, keys: Sequence[str], num_rows: int = 5) -> DataFrame:
    """Return a batch's first rows in key order, with its total row count as ``batch_rows``."""
    batch = materialize(batch)
    total_rows = lit(batch.count()).cast("long")
    return batch.orderBy(*keys).limit(num_rows).withColumn("batch_rows", total_rows)


def _find_unanswered_pages(
    listings: DataFrame, pages: DataFrame, listing_key: str
) -> DataFrame:
    incomplete = summarize_pagination(listings, pages, listing_key).filter(
        ~col("complete")
    )
    return incomplete.withColumnRenamed("stop_page", "page")


def _build_rejects(
    unanswered: DataFrame, unkeyed: DataFrame, target: str, fields: Collection[str]
) -> DataFrame:
    request_columns = [col(target).alias("target_id"), "page"]
    record_json = to_json(struct(*fields)).alias("record")
    lineage_columns = [*request_columns, "response_id", "position"]
    rejected_records = unkeyed.select(
        lit(NO_KEY).alias("reason"), *lineage_columns, record_json
    )
    failed_requests = unanswered.select(
        lit(UNANSWERED).alias("reason"), *request_columns
    )
    return rejected_records.distinct().unionByName(
        failed_requests, allowMissingColumns=True
    )
