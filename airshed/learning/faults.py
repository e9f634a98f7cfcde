"""Rank sensors for field maintenance using unsupervised fault detection.

Each sensor is compared with neighbouring sensors on the same days. Two fault indicators come from
that comparison and two from its raw values. Each indicator is scored against its distribution
across all sensors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    col,
    count,
    count_if,
    greatest,
    lag,
    lit,
    percentile_approx,
    regr_slope,
    regr_sxx,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from airshed.functions.values import finite_or_null, is_plausible
from airshed.learning.series import RegionalAnomalies, daily_levels, with_area_codes
from airshed.operators.ordered import with_rank
from airshed.operators.readings import SensorNetwork, filter_by_pollutant, reading_day
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer

# Minimum days of data: REPEAT_DAYS for repeated values, TREND_DAYS for all other indicators.
TREND_DAYS = 14
REPEAT_DAYS = 3

# Scores above this many robust standard deviations are flagged as a likely fault.
FAULT_SCORE_THRESHOLD = 4.0

# Maps each fault to its indicator column and the minimum spread assumed among healthy sensors.
FAULT_INDICATORS = {
    "drift": ("drift", 0.05),
    "stuck": ("repeat_share", 0.02),
    "noisy": ("noise", 0.02),
    "error_codes": ("error_share", 0.05),
}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def compute_fault_indicators(
    measurements: DataFrame, network: SensorNetwork
) -> DataFrame:
    """Compute fault indicators for every sensor that is registered for or has reported PM2.5."""
    pm25_sensors = filter_by_pollutant(network.sensors).select("sensor_id")
    return (
        _raw_value_indicators(measurements)
        .join(pm25_sensors, "sensor_id", "full")
        .fillna(0, ["day_count"])
        .join(
            _weather_adjusted_indicators(measurements, network.locations),
            "sensor_id",
            "left",
        )
    )


def _raw_value_indicators(measurements: DataFrame) -> DataFrame:
    """Compute indicators over each sensor's ``day_count`` days with a value, including error codes.

    ``repeat_share`` is the fraction of days whose value equals the previous two values.
    ``error_share`` is the fraction whose value is not a plausible concentration.
    """
    window = Window.partitionBy("sensor_id").orderBy("day")
    value = col("value")
    is_repeat = (value == lag(value).over(window)) & (
        value == lag(value, 2).over(window)
    )
    day_count = count(value)
    error_count = count_if(~is_plausible(value))
    return (
        filter_by_pollutant(measurements)
        .groupBy("sensor_id", reading_day())
        .agg(F.max(finite_or_null(value)).alias("value"))
        .withColumn("repeat", is_repeat)
        .groupBy("sensor_id")
        .agg(
            day_count.alias("day_count"),
            when(day_count >= REPEAT_DAYS, count_if("repeat") / day_count).alias(
                "repeat_share"
            ),
            when(day_count >= TREND_DAYS, error_count / day_count).alias("error_share"),
        )
    )


def _weather_adjusted_indicators(
    measurements: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute indicators from each sensor's plausible values, where there is enough data.

    ``drift`` is the absolute weather-adjusted trend over the sensor's lifetime, minus twice its
    standard error. ``noise`` is the median absolute day-to-day change not explained by weather.
    """
    window = Window.partitionBy("sensor_id").orderBy("day")
    mean_level = avg("level").over(Window.partitionBy("sensor_id"))
    series = daily_levels(measurements).withColumn("anomaly", col("level") - mean_level)
    series = materialize(with_area_codes(series.drop("level"), locations))

    deviation = col("deviation")
    epoch_day = unix_date("day")
    daily_deviations = (
        RegionalAnomalies.of(series)
        .around(series)
        .withColumn("deviation", col("anomaly") - col("city_anomaly"))
        .withColumn("jump", F.abs(deviation - lag(deviation).over(window)))
    )
    slope_stderr = sqrt(try_divide(var_pop(deviation), regr_sxx(deviation, epoch_day)))
    slope_lower_bound = greatest(
        F.abs(regr_slope(deviation, epoch_day)) - 2 * slope_stderr, lit(0.0)
    )
    # Without neighbouring sensors, drift and noise cannot be distinguished from weather.
    has_neighbours = avg((col("witnesses") > 0).cast("int")) >= 0.5
    is_eligible = has_neighbours & (count("*") >= TREND_DAYS)
    return daily_deviations.groupBy("sensor_id").agg(
        when(
            is_eligible, slope_lower_bound * (F.max(epoch_day) - F.min(epoch_day))
        ).alias("drift"),
        when(is_eligible, F.median("jump")).alias("noise"),
    )


def score_faults(
    measurements: DataFrame, network: SensorNetwork, target: Layer
) -> DataFrame:
    """Rank sensors by their highest indicator score and write the result to ``sensor_faults``.

    ``fault_score`` is a robust z-score relative to the median of all sensors. ``likely_fault`` is a
    key of :data:`FAULT_INDICATORS`, or null for a sensor that looks normal. Unscored sensors rank
    last, with an ``unscored_reason`` of ``no_values`` or ``too_few_days``. ``location_id`` is the
    sensor's registered station, so maintenance crews can locate it.
    """
    with scratch_scope():
        indicators = materialize(compute_fault_indicators(measurements, network))
        top_fault = array_max(array(*_fault_scores(indicators)))
        reason = when(col("day_count") == 0, "no_values").otherwise("too_few_days")
        scored = indicators.withColumns(
            {
                "fault_score": top_fault["score"],
                "likely_fault": when(
                    top_fault["score"] > FAULT_SCORE_THRESHOLD, top_fault["fault"]
                ),
                "unscored_reason": when(top_fault["score"].isNull(), reason),
            }
        ).join(network.sensors.select("sensor_id", "location_id"), "sensor_id", "left")
        ranked = with_rank(scored, "fault_rank", col("fault_score"), nulls_first=False)
        return target.table("sensor_faults").overwrite(ranked)


def _fault_scores(indicators: DataFrame) -> list[Column]:
    """Build a robust z-score for each indicator from its median and IQR across all sensors."""
    quartiles = indicators.agg(
        *[
            percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
            for name, _ in FAULT_INDICATORS.values()
        ]
    ).first()
    scores = []
    for fault, (indicator, min_spread) in FAULT_INDICATORS.items():
        q1, median, q3 = quartiles[indicator] or (0.0, 0.0, 0.0)
        score = (col(indicator) - median) / max((q3 - q1) / _NORMAL_IQR, min_spread)
        scores.append(
            struct(F.round(score, 6).alias("score"), lit(fault).alias("fault"))
        )
    return scores
