"""Plans for geospatial analysis of stations and sensors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics import maps, siting
from airshed.operators.stations import get_current_positions
from airshed.plans.setting import read_recent_pm25
from airshed.sources.dataset import Dataset


def nearest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three nearest neighbours within 10 km."""
    return siting.nearest_stations(_read_current_positions(Dataset(spark, data_dir)))


def station_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into sites using connected components with edges of up to 500 m."""
    return siting.cluster_sites(_read_current_positions(Dataset(spark, data_dir)))


def calibration_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fewest hops of up to 5 km from each station to one measuring PM2.5, NO2 and O3."""
    dataset = Dataset(spark, data_dir)
    return siting.calibration_hops(
        _read_current_positions(dataset), dataset.read("sensors")
    )


def select_core_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to ten widely spaced stations per state to prioritise when API quota is low."""
    dataset = Dataset(spark, data_dir)
    return siting.core_stations(
        _read_current_positions(dataset), dataset.read("locations")
    )


def pm25_grid_surface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate six-month mean PM2.5 onto a quarter-degree grid."""
    dataset = Dataset(spark, data_dir)
    return maps.grid_surface(read_recent_pm25(dataset), dataset.read("sensors"))


def regional_smoke_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster unhealthy PM2.5 readings into events spanning adjacent grid cells and days."""
    dataset = Dataset(spark, data_dir)
    return maps.smoke_events(dataset.read("measurements"), dataset.read("sensors"))


def _read_current_positions(dataset: Dataset) -> DataFrame:
    return get_current_positions(dataset.read("location_records"))
