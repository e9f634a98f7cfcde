"""Merge record logs into the bronze tables and archive readings past the retention window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.concurrency import run_concurrently
from airshed.operators.flatten import flatten_location_log
from airshed.operators.geocoding import enrich_city_state, get_geocoded_places
from airshed.operators.ordered import get_latest_records
from airshed.operators.readings import (
    ReportWindow,
    has_period,
    get_logged_pm25,
    get_latest_readings,
)
from airshed.schemas import MEASUREMENTS, READING_KEY, RECORD_VERSION_COLUMNS, TableSpec
from airshed.sources.files import sortable_splits
from airshed.sources.loading import LoadMethod, require_valid_key
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Table

# Log records that cannot be loaded because they have no period start.
UNKEYED_READINGS = TableSpec(
    f"record_id bigint, fetched_at timestamp, {MEASUREMENTS.columns}",
    key=("record_id",),
)


def merge_locations(
    location_records: DataFrame, geocode_responses: DataFrame, locations: Table
) -> DataFrame:
    """Clean, geocode and upsert the latest record for each station, and return the table."""
    keyed = location_records.filter(col("location_id").isNotNull())
    latest = flatten_location_log(
        get_latest_records(keyed, ["location_id"], RECORD_VERSION_COLUMNS)
    )
    locations.load(
        enrich_city_state(latest, get_geocoded_places(geocode_responses)),
        LoadMethod.UPSERT,
    )
    return locations.read()


def merge_readings(
    reading_records: DataFrame, measurements: Table, unkeyed: Table
) -> DataFrame:
    """Upsert the latest PM2.5 record for each sensor and day, and return the table.

    Records without a period start are quarantined in ``unkeyed``.
    """
    pm25_records = get_logged_pm25(reading_records)
    upserts = [
        partial(
            unkeyed.load,
            pm25_records.filter(~has_period()).distinct(),
            LoadMethod.UPSERT,
        ),
        partial(
            measurements.load, get_latest_readings(pm25_records), LoadMethod.UPSERT
        ),
    ]
    run_concurrently(measurements.spark, upserts)
    return measurements.read()


def insert_readings(reading_records: DataFrame, measurements: Table) -> DataFrame:
    """Append all PM2.5 records unchanged. A null, duplicate or existing key fails the batch."""
    batch = get_logged_pm25(reading_records)
    # Raw logs often violate the key constraint, so validate it before writing any rows.
    require_valid_key(batch, READING_KEY)
    measurements.load(batch, LoadMethod.INSERT, check_key=False)
    return measurements.read()


def insert_unseen_readings(
    reading_records: DataFrame, measurements: Table
) -> DataFrame:
    """Append the latest PM2.5 record for each new sensor-day, leaving existing rows unchanged."""
    with scratch_scope(), sortable_splits(measurements.spark):
        latest = materialize(get_latest_readings(get_logged_pm25(reading_records)))
        new_readings = latest.join(
            measurements.matching(latest), list(READING_KEY), "left_anti"
        )
        measurements.load(new_readings, LoadMethod.INSERT)
    return measurements.read()


def archive_expired_readings(
    source: Table, archive: Table, window: ReportWindow
) -> None:
    """Move readings of any pollutant whose period ended before the window to the archive.

    Rows are upserted into the archive before being deleted from the source, so the job is
    idempotent: retrying after a failure between the two writes neither loses nor duplicates rows.
    """
    is_expired = window.is_expired()
    archive.load(source.read().filter(is_expired), LoadMethod.UPSERT, check_key=False)
    source.delete(is_expired)
