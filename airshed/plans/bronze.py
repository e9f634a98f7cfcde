"""Plans that build and maintain the bronze tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airshed.analytics.consistency import monthly_inventory
from airshed.jobs import landing, merges
from airshed.jobs.feeds import RecordedFeed
from airshed.jobs.geocode_lookup import refresh_lookup
from airshed.jobs.ingest import DEFAULT_COUNTRY_ID, REJECTED, Ingest
from airshed.operators.requests import build_incremental_measurement_plan
from airshed.operators.stations import get_sensors_to_request
from airshed.plans.setting import (
    BACKFILL_RANGE,
    RUN_TIME,
    WINDOW,
    create_bronze_copy,
    create_layer,
)
from airshed.schemas import MEASUREMENTS
from airshed.sources.dataset import Dataset
from airshed.sources.loading import KeyConflictError, LoadMethod
from airshed.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)


def ingest_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the locations table from one country's stations, enriched with city and state."""
    return _create_ingest(Dataset(spark, data_dir)).locations(
        DEFAULT_COUNTRY_ID, LoadMethod.OVERWRITE
    )


def ingest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sensors table from the details of every sensor listed in the locations table."""
    dataset = Dataset(spark, data_dir)
    return _create_ingest(dataset).sensors(
        LoadMethod.OVERWRITE, dataset.read("locations")
    )


def ingest_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the PM2.5 measurements table from paginated responses for stored stations' sensors."""
    dataset = Dataset(spark, data_dir)
    return _create_ingest(dataset).measurements(
        LoadMethod.OVERWRITE, dataset.read("locations")
    )


def ingest_measurements_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the row count and first rows of the measurement batch without loading it."""
    dataset = Dataset(spark, data_dir)
    return _create_ingest(dataset).measurements(
        stations=dataset.read("locations"), dry_run=True
    )


def backfill_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refetch readings from 1 March to 7 July and upsert them into the measurements table."""
    dataset = Dataset(spark, data_dir)
    return _create_ingest(dataset, "measurements").backfill(
        *BACKFILL_RANGE, stations=dataset.read("locations")
    )


def upsert_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logged record for each station into the locations table."""
    dataset = Dataset(spark, data_dir)
    target_table = create_bronze_copy(dataset, "locations").table("locations")
    records = dataset.read("location_records")
    geocodes = dataset.read("geocode_responses")
    return merges.merge_locations(records, geocodes, target_table)


def upsert_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert sensors from new responses, keeping existing sensors that have no valid response."""
    dataset = Dataset(spark, data_dir)
    return _create_ingest(dataset, "sensors").sensors(
        stations=dataset.read("locations")
    )


def upsert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert new, late-arriving and corrected PM2.5 records into the measurements table."""
    dataset = Dataset(spark, data_dir)
    bronze = create_bronze_copy(dataset, "measurements")
    records = dataset.read("reading_records")
    rejected_table = bronze.sublayer(REJECTED).table(
        "reading_records", merges.UNKEYED_READINGS
    )
    return merges.merge_readings(records, bronze.table("measurements"), rejected_table)


def insert_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the logged PM2.5 records, falling back to inserting only new keys on a conflict."""
    dataset = Dataset(spark, data_dir)
    target_table = create_bronze_copy(dataset, "measurements").table("measurements")
    records = dataset.read("reading_records")
    try:
        return merges.insert_readings(records, target_table)
    except KeyConflictError as exc:
        log.info("%s; adding the unseen days instead", exc)
    return merges.insert_unseen_readings(records, target_table)


def expire_old_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive readings older than six months and summarise the live and archive tables by month."""
    bronze = create_bronze_copy(Dataset(spark, data_dir), "measurements")
    live_table = bronze.table("measurements")
    archive_table = bronze.table("archive", MEASUREMENTS)
    merges.archive_expired_readings(live_table, archive_table, WINDOW)
    live_summary = monthly_inventory(live_table.read()).select(
        lit("live").alias("store"), "*"
    )
    archive_summary = monthly_inventory(archive_table.read()).select(
        lit("archive").alias("store"), "*"
    )
    return live_summary.unionByName(archive_summary)


def read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write measurement responses to the landing zone as JSON and replay them into a flat table."""
    landing_path = new_scratch_path(spark, "landing")
    landing.land_responses(
        Dataset(spark, data_dir).read("measurement_pages"), landing_path
    )
    return landing.replay_landed_responses(
        landing_path, create_layer(spark, "replayed")
    )


def plan_measurement_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the next run's incremental requests for sensors whose parameter is PM2.5 or unknown."""
    dataset = Dataset(spark, data_dir)
    candidate_sensors = get_sensors_to_request(dataset.read("locations"))
    measurements = dataset.read("measurements")
    return build_incremental_measurement_plan(
        candidate_sensors, dataset.read("sensors"), measurements, RUN_TIME
    )


def geocode_lookup_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the geocode lookup table and report the geocoding status of each coordinate."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read("location_records")
    geocodes = dataset.read("geocode_responses")
    return refresh_lookup(records, geocodes, create_layer(spark, "geocoding"))


def _create_ingest(dataset: Dataset, *existing_tables: str) -> Ingest:
    return Ingest(
        RecordedFeed(dataset), create_bronze_copy(dataset, *existing_tables), RUN_TIME
    )
