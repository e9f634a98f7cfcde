"""Plans that audit the extraction, the logs and the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import consistency, extraction, history, reports
from airshed.jobs import validation
from airshed.operators.readings import SensorNetwork
from airshed.plans import bronze
from airshed.plans.setting import COUNTRY_CODE, WINDOW, create_layer, read_recent_pm25
from airshed.schemas import SERVICE_RESPONSES
from airshed.sources.dataset import Dataset


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the attempts, wait times and outcome of every recorded request."""
    responses = map(Dataset(spark, data_dir).read, SERVICE_RESPONSES)
    return extraction.request_outcomes(extraction.union_responses(*responses))


def paging_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where pagination stopped for each sensor and the records it missed."""
    return extraction.audit_pagination(
        Dataset(spark, data_dir).read("measurement_pages")
    )


def geocode_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the geocoder lookups required and avoided in each past run."""
    return extraction.geocode_stats(Dataset(spark, data_dir).read("location_records"))


def validate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine logged readings that fail validation and return their rule violations."""
    dataset = Dataset(spark, data_dir)
    records = dataset.read("reading_records")
    sensors = dataset.read("sensors")
    return validation.validate_readings(
        records, sensors, create_layer(spark, "validated")
    )


def report_exclusion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the stored readings excluded from reports, by month and reason."""
    dataset = Dataset(spark, data_dir)
    return consistency.report_exclusions(
        dataset.read("measurements"), SensorNetwork.of(dataset), WINDOW
    )


def sensor_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report mismatches between station sensor lists, the sensor table and the readings."""
    dataset = Dataset(spark, data_dir)
    return consistency.reconcile_sensor_lists(
        dataset.read("measurements"), SensorNetwork.of(dataset)
    )


def measurement_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the changes that merging the logged readings would make."""
    dataset = Dataset(spark, data_dir)
    return consistency.pending_revisions(
        dataset.read("reading_records"), dataset.read("measurements")
    )


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each station with its validity period (SCD Type 2)."""
    versions = history.build_station_history(
        Dataset(spark, data_dir).read("location_records")
    )
    return create_layer(spark, "history").table("station_history").overwrite(versions)


def readings_at_station_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reading to its station's position as of the reading time."""
    dataset = Dataset(spark, data_dir)
    readings = dataset.read("measurements")
    records = dataset.read("location_records")
    return history.join_positions_as_of(readings, records)


def station_listing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stations that are new, missing or changed in this run's listing."""
    stored_locations = Dataset(spark, data_dir).read("locations")
    listed_locations = bronze.ingest_locations(spark, data_dir)
    return consistency.listing_changes(listed_locations, stored_locations, COUNTRY_CODE)


def city_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spelling variants that cause duplicate cities in the reports."""
    return consistency.city_spellings(Dataset(spark, data_dir).read("locations"))


def reading_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the delay in days until readings arrive and until their last correction."""
    return extraction.arrival_delays(Dataset(spark, data_dir).read("reading_records"))


def screened_city_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how excluding implausible values would change the city ranking."""
    dataset = Dataset(spark, data_dir)
    return reports.cleaned_city_rank(
        read_recent_pm25(dataset), SensorNetwork.of(dataset)
    )
