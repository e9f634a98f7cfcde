"""Multi-pollutant analysis of the reading log, which retains records the PM2.5 ingest drops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    covar_pop,
    stddev_pop,
    try_divide,
    when,
)

from airshed.functions.values import is_plausible, round_float_noise
from airshed.operators.flatten import flatten_reading_log
from airshed.operators.readings import PM25, get_latest_readings

OTHER_POLLUTANTS = ("pm10", "o3", "no2", "so2", "co")
POLLUTANTS = (PM25, *OTHER_POLLUTANTS)

MIN_PAIRS = 3


def pivot_pollutants(reading_records: DataFrame) -> DataFrame:
    """Pivot to one row per station and period, with the mean of each pollutant as a column.

    Values are validated after deduplication, so a retracted value is not restored from an older
    record.
    """
    name = col("parameter_name")
    value = col("value")
    means = [
        avg(when(name == pollutant, value)).alias(pollutant) for pollutant in POLLUTANTS
    ]
    return (
        get_latest_readings(flatten_reading_log(reading_records))
        .filter(is_plausible(value) & name.isin(*POLLUTANTS))
        .groupBy("location_id", "period_datetime_from")
        .agg(*means, count("*").alias("reading_count"))
    )


def correlation_with_pm25(
    pivoted_readings: DataFrame, locations: DataFrame
) -> DataFrame:
    """Compute each other pollutant's Pearson correlation with same-station PM2.5, per state.

    The correlation is null with fewer than three pairs, or if either series is constant.
    """
    pairs = (
        pivoted_readings.withColumns(
            {name: round_float_noise(col(name)) for name in POLLUTANTS}
        )
        .join(locations.select("location_id", "state"), "location_id")
        .unpivot(
            ["state", "location_id", PM25],
            list(OTHER_POLLUTANTS),
            "parameter_name",
            "other",
        )
        .dropna(subset=[PM25, "other"])
    )
    has_variance = (F.min(PM25) < F.max(PM25)) & (F.min("other") < F.max("other"))
    pearson = try_divide(
        covar_pop(PM25, "other"), stddev_pop(PM25) * stddev_pop("other")
    )
    correlation = when(has_variance & (count("*") >= MIN_PAIRS), pearson)
    return pairs.groupBy("state", "parameter_name").agg(
        count("*").alias("pair_count"),
        count_distinct("location_id").alias("station_count"),
        correlation.cast("decimal(5,4)").alias("correlation"),
    )
