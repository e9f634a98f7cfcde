"""Plans that compute approximate results using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import estimates
from airshed.operators.readings import SensorNetwork
from airshed.plans.setting import create_layer, read_recent_pm25
from airshed.sources.dataset import Dataset

AUDIT_SAMPLE_SIZE = 200


def approx_state_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate PM2.5 percentiles per state, by month and over all time."""
    dataset = Dataset(spark, data_dir)
    return estimates.state_percentiles(
        dataset.read("measurements"), SensorNetwork.of(dataset)
    )


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches of each state's active sensors and estimate distinct counts."""
    dataset = Dataset(spark, data_dir)
    sketches = estimates.activity_sketches(
        dataset.read("measurements"), dataset.read("locations")
    )
    stored_sketches = (
        create_layer(spark, "sketches").table("activity_sketches").overwrite(sketches)
    )
    return estimates.estimate_active_counts(stored_sketches)


def approx_exceedance_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that account for at least 0.5% of readings above the Moderate AQI category."""
    dataset = Dataset(spark, data_dir)
    return estimates.exceedance_hotspots(
        dataset.read("measurements"), dataset.read("locations")
    )


def sample_readings_per_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of up to 200 recent readings per state."""
    dataset = Dataset(spark, data_dir)
    return estimates.sample_per_state(
        read_recent_pm25(dataset), SensorNetwork.of(dataset), AUDIT_SAMPLE_SIZE
    )
