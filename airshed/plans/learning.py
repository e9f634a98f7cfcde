"""Plans that fit and apply statistical models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airshed.learning import (
    calibration,
    effects,
    faults,
    forecasting,
    imputation,
    profiles,
)
from airshed.operators.readings import SensorNetwork
from airshed.plans.setting import LAST_LOADED_DAY, YEAR_START, create_layer
from airshed.sources.dataset import Dataset
from airshed.sources.scratch import new_scratch_path

# Train/test split: evaluate forecasts from the start of the last loaded month, train on earlier data.
SCORED_FROM = LAST_LOADED_DAY.replace(day=1)


def station_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's PM2.5 level, adjusted for weather and seasonality."""
    return effects.fit_station_effects(*_read_inputs(spark, data_dir))


def calibrate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store a linear calibration for each sensor against its city's daily median."""
    calibrations = calibration.calibration_lines(*_read_inputs(spark, data_dir))
    return (
        create_layer(spark, "learnt").table("calibration_lines").overwrite(calibrations)
    )


def cluster_city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities into four clusters by the seasonal profile of year-to-date monthly means."""
    num_months = LAST_LOADED_DAY.month
    city_profiles = profiles.seasonal_profiles(
        *_read_inputs(spark, data_dir), YEAR_START, num_months
    )
    centroids_table = create_layer(spark, "learnt").table("cluster_means")
    return profiles.cluster_profiles(city_profiles, num_months, centroids_table)


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model to forecast each sensor's next-day value and score the test period."""
    model_path = new_scratch_path(spark, "model")
    target_layer = create_layer(spark, "learnt")
    return forecasting.forecast_next_day(
        *_read_inputs(spark, data_dir), SCORED_FROM, model_path, target_layer
    )


def predict_exceedance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model the probability of a day above the Moderate AQI category and score the test period."""
    model_path = new_scratch_path(spark, "model")
    target_layer = create_layer(spark, "learnt")
    return forecasting.predict_exceedance(
        *_read_inputs(spark, data_dir), SCORED_FROM, model_path, target_layer
    )


def impute_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing daily readings, plus a 10% holdout of observed days to measure the error."""
    is_holdout = imputation.is_holdout_day()
    target_layer = create_layer(spark, "learnt")
    return imputation.impute_gaps(
        *_read_inputs(spark, data_dir), is_holdout, target_layer
    )


def score_sensor_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors by the likelihood of drift, stuck values or increased noise."""
    dataset = Dataset(spark, data_dir)
    target_layer = create_layer(spark, "learnt")
    return faults.score_faults(
        dataset.read("measurements"), SensorNetwork.of(dataset), target_layer
    )


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, data_dir)
    return dataset.read("measurements"), dataset.read("locations")
