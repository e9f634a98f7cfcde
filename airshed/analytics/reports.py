"""City and state ranking reports.

Each takes exact sums per station (or any grain finer than the place). Places are grouped by exact
name, so those with the same name merge and a null place is ranked like any other. The rank reports
round each reading before averaging and the band report does not, so their means can differ by 0.01.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from airshed.functions import exact
from airshed.functions.aqi import aqi_category, aqi_category_order
from airshed.functions.values import is_plausible
from airshed.operators.ordered import sort_nulls_last, with_rank
from airshed.operators.readings import SensorNetwork, ReportWindow, sum_readings


def mean_by_place(sums: DataFrame, *place: str) -> DataFrame:
    """Compute ``avg_pm25`` per place from unrounded readings; ``sample_count`` includes nulls."""
    merged = sums.groupBy(*place).agg(*exact.merge_sums())
    return merged.select(
        *place, exact.round_half_up(exact.mean()).alias("avg_pm25"), "sample_count"
    )


def stddev_by_place(sums: DataFrame, place: str) -> DataFrame:
    """Compute the mean, standard deviation and sample count per place.

    Readings are rounded to two decimal places; ``mean`` and ``deviation`` have ten.
    """
    merged = sums.groupBy(place).agg(
        *exact.merge_sums([*exact.SUM_COLUMNS, exact.SQUARES_COLUMN])
    )
    return merged.select(
        place,
        exact.mean_of_rounded().alias("mean"),
        exact.stddev_of_rounded().alias("deviation"),
        "sample_count",
    )


def pollution_rank(sums: DataFrame, place: str) -> DataFrame:
    """Rank places by their mean before it is rounded. Places with a null mean rank first."""
    merged = sums.groupBy(place).agg(*exact.merge_sums())
    means = merged.select(place, exact.mean_of_rounded().alias("mean"), "sample_count")
    return with_rank(means, "pollution_rank", col("mean")).select(
        place,
        exact.round_half_up(col("mean")).alias("avg_pm25"),
        "sample_count",
        "pollution_rank",
    )


def variability_rank(sums: DataFrame, place: str) -> DataFrame:
    """Rank places by standard deviation. Places with fewer than two values rank last."""
    stats = stddev_by_place(sums, place)
    return with_rank(
        stats, "variability_rank", col("deviation"), nulls_first=False
    ).select(
        place,
        exact.round_half_up(col("deviation")).alias("pm25_stddev"),
        exact.round_half_up(col("mean")).alias("avg_pm25"),
        "sample_count",
        "variability_rank",
    )


def aqi_bands(sums: DataFrame, place: str) -> DataFrame:
    """Assign each place an AQI band and rank based on its rounded mean.

    A place with a null mean ranks first and is classified as hazardous, so missing data stands out.
    """
    mean = col("avg_pm25")
    categorized = mean_by_place(sums, place).withColumns(
        {
            "aqi_category": aqi_category(mean),
            "aqi_category_order": aqi_category_order(mean),
        }
    )
    return with_rank(categorized, "pollution_rank", mean)


def cleaned_city_rank(readings: DataFrame, network: SensorNetwork) -> DataFrame:
    """Rank cities excluding error codes and other implausible values, alongside the published rank.

    A single -999 or 9999 can move a small city across the whole ranking. ``screened_count`` is the
    number of excluded values, and a city with no plausible values ranks last. Both rankings round
    each reading first, so they match when nothing is excluded.
    """
    plausible = col("plausible")
    flagged_readings = readings.withColumn("plausible", is_plausible(col("value")))
    station_sums = network.station_sums(flagged_readings, "city", by=["plausible"])
    plausible_sums = [
        F.sum(when(plausible, col(name))).alias(f"kept_{name}")
        for name in exact.SUM_COLUMNS
    ]
    city_sums = station_sums.groupBy("city").agg(*exact.merge_sums(), *plausible_sums)
    means = city_sums.select(
        "city",
        exact.mean_of_rounded(lambda name: col(f"kept_{name}")).alias("screened"),
        exact.mean_of_rounded().alias("published"),
        (col("value_count") - coalesce("kept_value_count", lit(0))).alias(
            "screened_count"
        ),
    )
    ranked = with_rank(means, "published_rank", col("published"))
    return with_rank(
        ranked, "screened_rank", col("screened"), nulls_first=False
    ).select(
        "city",
        exact.round_half_up(col("screened")).alias("screened_pm25"),
        "screened_count",
        "screened_rank",
        "published_rank",
    )


def city_period_sums(readings: DataFrame, network: SensorNetwork) -> DataFrame:
    """Pre-aggregate exact sums per pollutant, city and period end for use with any report window."""
    projected = readings.select(
        "sensor_id", "location_id", "parameter_name", "period_datetime_to", "value"
    )
    readings_with_city = network.place(projected, "city")
    return sum_readings(
        readings_with_city, ["parameter_name", "city", "period_datetime_to"]
    )


def pollutant_rank(period_sums: DataFrame, window: ReportWindow) -> DataFrame:
    """Rank cities for any pollutant from :func:`city_period_sums`.

    Means keep four decimal places, since gases are measured in small fractions of a ppm.
    """
    merged = window.select(period_sums).groupBy("city").agg(*exact.merge_sums())
    means = merged.select(
        lit(window.pollutant).alias("parameter_name"),
        lit(window.months_back).alias("months_back"),
        "city",
        exact.round_half_up(exact.mean(), 4).alias("avg_value"),
        "sample_count",
    )
    return with_rank(means, "pollution_rank", col("avg_value"))


def add_updated_at(report: DataFrame, run_time: datetime) -> DataFrame:
    """Add the run time to every row as ``updated_at``."""
    return report.withColumn("updated_at", lit(run_time))


def in_report_order(report: DataFrame, rank_column: str, place: str) -> DataFrame:
    """Sort a report by rank and then by place, with nulls last."""
    return sort_nulls_last(report, rank_column, place)
