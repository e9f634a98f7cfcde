"""Extraction audits: request outcomes, pagination, geocoding and late-arriving data."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    max_by,
    struct,
    unix_seconds,
    when,
)

from airshed.functions.times import to_utc_ntz, parse_timestamp
from airshed.functions.values import finite_or_null
from airshed.operators.flatten import flatten_reading_log
from airshed.operators.geocoding import COORDINATE_KEY, with_coordinate_key
from airshed.operators.ordered import RunningColumns, with_running_columns
from airshed.operators.readings import has_period
from airshed.operators.responses import (
    mark_reachable_pages,
    is_successful_response,
    summarize_pagination,
    parse_responses,
)
from airshed.operators.skew import salted_join
from airshed.schemas import READING_KEY, RECORD_VERSION_COLUMNS
from airshed.sources.http import (
    DEFAULT_WAIT_SECONDS,
    OK,
    RATE_LIMITED,
    RETRY_AFTER_PATTERN,
)
from airshed.sources.scratch import materialize

REQUEST_KEY = ["source", "target_id", "page"]

_SECONDS_PER_DAY = 24 * 3600


def union_responses(
    location_pages: DataFrame, sensor_responses: DataFrame, measurement_pages: DataFrame
) -> DataFrame:
    """Union the API responses into one table or stream with the :data:`REQUEST_KEY` columns."""
    sources = {
        "locations": location_pages.drop("country_id"),
        "sensors": sensor_responses.withColumn("page", lit(1)),
        "measurements": measurement_pages,
    }
    column_renames = {"crawl_id": "target_id", "sensor_id": "target_id"}
    tagged_responses = [
        responses.withColumnsRenamed(column_renames).withColumn("source", lit(name))
        for name, responses in sources.items()
    ]
    return reduce(DataFrame.unionByName, tagged_responses)


def request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the outcome of each request, assuming the client waits and retries only on HTTP 429.

    ``outcome`` is ``ok``, ``bad_body``, ``rate_limited`` or ``failed``. ``recovered`` indicates
    whether an unsuccessful request later received a successful response.
    """
    has_valid_retry_after = col("retry_after").rlike(rf"\A{RETRY_AFTER_PATTERN}\z")
    wait_seconds = when(
        has_valid_retry_after, col("retry_after").cast("long")
    ).otherwise(DEFAULT_WAIT_SECONDS)
    is_rate_limited = col("status").eqNullSafe(RATE_LIMITED)
    attempts = materialize(
        parse_responses(responses)
        .select(
            *REQUEST_KEY,
            "response_id",
            "status",
            when(is_rate_limited, wait_seconds).otherwise(0).alias("wait"),
            is_successful_response().alias("answered"),
        )
        .distinct()
    )
    request_summaries = attempts.groupBy(*REQUEST_KEY).agg(
        F.min(when(~is_rate_limited, col("response_id"))).alias("final_id"),
        bool_or("answered").alias("ever_answered"),
    )
    attempts_through_final = salted_join(
        attempts, request_summaries, REQUEST_KEY
    ).filter(col("final_id").isNull() | (col("response_id") <= col("final_id")))
    final_status = max_by("status", "response_id")
    succeeded = bool_or("answered")
    outcome = (
        when(succeeded, "ok")
        .when(final_status == OK, "bad_body")
        .when(final_status == RATE_LIMITED, "rate_limited")
        .otherwise("failed")
    )
    return attempts_through_final.groupBy(*REQUEST_KEY).agg(
        count("*").alias("attempts"),
        F.sum("wait").alias("waited_seconds"),
        final_status.alias("final_status"),
        outcome.alias("outcome"),
        (bool_or("ever_answered") & ~succeeded).alias("recovered"),
    )


def audit_pagination(measurement_pages: DataFrame) -> DataFrame:
    """Report per sensor where pagination stopped, whether it completed, and what it missed."""
    parsed = parse_responses(measurement_pages)
    parsed = materialize(
        parsed.select("sensor_id", "page", "response_id", "result_count")
    )
    return summarize_pagination(
        parsed, mark_reachable_pages(parsed, "sensor_id"), "sensor_id"
    )


def geocode_stats(location_records: DataFrame) -> DataFrame:
    """Count geocoding lookups and cache hits on rounded coordinates per run (a UTC date)."""
    run_date = to_utc_ntz(col("fetched_at")).cast("date").alias("run_date")
    records = with_coordinate_key(
        location_records.select("record_id", run_date, "coordinates.*")
    )
    has_key = col("latitude").isNotNull()
    record_count = col("records")
    return (
        records.groupBy("run_date", *COORDINATE_KEY)
        .agg(count_distinct("record_id").alias("records"))
        .groupBy("run_date")
        .agg(
            F.sum(record_count).alias("total_rows"),
            F.sum(when(has_key, 0).otherwise(record_count)).alias("unkeyed_rows"),
            count_if(has_key).alias("lookups"),
            F.sum(when(has_key, record_count - 1).otherwise(0)).alias("cache_hits"),
        )
    )


def arrival_delays(reading_records: DataFrame) -> DataFrame:
    """Count readings by whole days from period start to first arrival and to last change.

    The last change is the latest record whose value or station differs from the previous record.
    Its counts, in ``settled``, show the lookback window a run needs to capture corrections.
    """
    content = struct(finite_or_null(col("value")), "location_id").alias("content")
    records = flatten_reading_log(reading_records).filter(has_period())
    records = records.select(*READING_KEY, *RECORD_VERSION_COLUMNS, content)
    with_previous = with_running_columns(
        records,
        READING_KEY,
        RECORD_VERSION_COLUMNS,
        RunningColumns(last_before={"before": "content"}),
    )
    versions = with_previous.filter(~col("content").eqNullSafe(col("before")))

    def delay_days(timestamp: Column) -> Column:
        period_start = parse_timestamp(col("period_datetime_from"))
        return floor(
            (unix_seconds(timestamp) - unix_seconds(period_start)) / _SECONDS_PER_DAY
        )

    reading_delays = versions.groupBy(*READING_KEY).agg(
        delay_days(F.min("fetched_at")).alias("arrived"),
        delay_days(F.max("fetched_at")).alias("settled"),
    )
    events = ["arrived", "settled"]
    return (
        reading_delays.unpivot([], events, "event", "delay_days")
        .groupBy("delay_days")
        .agg(*[count_if(col("event") == event).alias(event) for event in events])
    )
