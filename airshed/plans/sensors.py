"""Plans for sensor-level analytics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import sensors
from airshed.operators.readings import filter_by_pollutant
from airshed.plans.setting import LAST_LOAD_TIME, LAST_LOADED_DAY, YEAR_START
from airshed.sources.dataset import Dataset


def sensor_fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report coverage and stale sensors (no data in the week before the last load) per state."""
    data = Dataset(spark, data_dir)
    stale_before = LAST_LOAD_TIME - timedelta(weeks=1)
    return sensors.fleet_health(
        data.read("sensors"), data.read("locations"), stale_before
    )


def sensor_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each PM2.5 sensor's monthly data completeness for the year to date."""
    data = Dataset(spark, data_dir)
    pm25_sensors = filter_by_pollutant(data.read("sensors"))
    return sensors.completeness(
        pm25_sensors, data.read("measurements"), YEAR_START, LAST_LOADED_DAY
    )


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of three or more days without a valid reading."""
    return sensors.find_outages(_read_measurements(spark, data_dir), LAST_LOADED_DAY)


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of four or more consecutive days with an identical value."""
    return sensors.find_stuck_runs(_read_measurements(spark, data_dir))


def sensor_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily values above five times the median of the surrounding two weeks."""
    return sensors.find_spikes(_read_measurements(spark, data_dir))


def colocated_sensor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each sensor's readings with those of the other sensors at its station."""
    return sensors.peer_agreement(_read_measurements(spark, data_dir))


def fill_daily_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a continuous daily series per sensor, interpolating gaps of up to three days."""
    return sensors.fill_gaps(_read_measurements(spark, data_dir))


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).read("measurements")
