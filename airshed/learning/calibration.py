"""Linear calibration of each sensor against its city's daily median."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    greatest,
    least,
    lit,
    sqrt,
    var_pop,
)

from airshed.functions.values import round_float_noise, zero_if_below
from airshed.operators import quantiles
from airshed.operators.readings import filter_plausible_pm25, reading_day
from airshed.operators.skew import lookup_join, salted_join
from airshed.sources.scratch import materialize

MIN_SENSORS = 3
MIN_PAIRS = 14
TOLERANCE = 1e-4

_CITY_DAY = ["city_id", "day"]


def calibration_lines(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Fit a least-squares line per sensor that maps its values to its city's daily median.

    Only days with at least three reporting sensors in the city are used. A sensor needs at least
    14 such readings, with nonzero variance in both its values and the medians.
    """
    readings = filter_plausible_pm25(measurements).select(
        "sensor_id",
        "location_id",
        reading_day(),
        round_float_noise(col("value")).alias("value"),
    )
    city_readings = lookup_join(readings, _city_ids(locations), ["location_id"])
    city_readings = materialize(city_readings.drop("location_id"))

    x, y = col("value"), col("consensus")
    moments = (
        salted_join(city_readings, _city_daily_median(city_readings), _CITY_DAY)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("pair_count"),
            ((F.min(x) < F.max(x)) & (F.min(y) < F.max(y))).alias("varies"),
            avg(x).alias("mean_x"),
            avg(y).alias("mean_y"),
            var_pop(x).alias("var_x"),
            var_pop(y).alias("var_y"),
            covar_pop(x, y).alias("covariance"),
            sqrt(avg((x - y) * (x - y))).alias("before"),
        )
        .filter(col("varies") & (col("pair_count") >= MIN_PAIRS))
    )
    slope = col("covariance") / col("var_x")
    residual_variance = greatest(col("var_y") - slope * col("covariance"), lit(0.0))
    results = {
        "slope": slope,
        "intercept": col("mean_y") - slope * col("mean_x"),
        "rmse_before": col("before"),
        "rmse_after": least(sqrt(residual_variance), "before"),
    }
    result_cols = [
        zero_if_below(value, TOLERANCE).alias(name) for name, value in results.items()
    ]
    return moments.select("sensor_id", "pair_count", *result_cols)


def _city_ids(locations: DataFrame) -> DataFrame:
    """Key each city by its lowest station ID to avoid shuffling city names with the readings."""
    geocoded = locations.select("location_id", "state", "city").dropna()
    city_ids = geocoded.groupBy("state", "city").agg(
        F.min("location_id").alias("city_id")
    )
    return salted_join(geocoded, city_ids, ["state", "city"]).select(
        "location_id", "city_id"
    )


def _city_daily_median(city_readings: DataFrame) -> DataFrame:
    eligible_city_days = (
        city_readings.groupBy(*_CITY_DAY)
        .agg(count_distinct("sensor_id").alias("sensors"))
        .filter(col("sensors") >= MIN_SENSORS)
    )
    low, high = quantiles.middle_values()
    return (
        quantiles.compute_value_positions(city_readings, _CITY_DAY)
        .groupBy(*_CITY_DAY)
        .agg(round_float_noise(low + high).alias("middle_sum"))
        .join(eligible_city_days, _CITY_DAY, "left_semi")
        .select(*_CITY_DAY, (col("middle_sum") / 2).alias("consensus"))
    )
