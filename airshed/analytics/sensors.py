"""Sensor health checks: coverage, outages, stuck values, spikes and peer agreement."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_min,
    array_repeat,
    array_size,
    avg,
    bit_get,
    bit_or,
    coalesce,
    col,
    concat,
    count_if,
    date_add,
    date_from_unix_date,
    date_sub,
    datediff,
    explode,
    expr,
    get,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    trunc,
    when,
)

from airshed.functions.exact import to_decimal
from airshed.functions.times import parse_timestamp, utc_date
from airshed.functions.values import prevent_inlining, zero_if_below
from airshed.operators.readings import (
    aggregate_daily_values,
    build_day_blocks,
    filter_plausible_pm25,
    reading_day,
)
from airshed.operators.runs import day_runs
from airshed.operators.skew import salted_join


def fleet_health(
    sensors: DataFrame, locations: DataFrame, stale_before: datetime
) -> DataFrame:
    """Summarize stale sensors, never-reported sensors and hourly coverage by state and parameter."""
    last_reported_at = parse_timestamp(col("latest_datetime_utc"))
    observed = col("coverage_observed_count")
    expected = col("coverage_expected_count")
    has_coverage_counts = observed.isNotNull() & (expected > 0)
    counts = {
        "sensor_count": F.count("*"),
        "never_reported": count_if(last_reported_at.isNull()),
        "stale": count_if(last_reported_at < lit(stale_before)),
        "observed": F.sum(when(has_coverage_counts, observed)),
        "expected": F.sum(when(has_coverage_counts, expected)),
    }
    return (
        sensors.groupBy("location_id", "parameter_name")
        .agg(*[count.alias(name) for name, count in counts.items()])
        .join(locations.select("location_id", "state"), "location_id", "left")
        .groupBy("state", "parameter_name")
        .agg(
            F.sum("sensor_count").alias("sensor_count"),
            F.count("location_id").alias("station_count"),
            F.sum("never_reported").alias("never_reported"),
            F.sum("stale").alias("stale"),
            (100.0 * F.sum("observed") / F.sum("expected")).alias("coverage_percent"),
        )
    )


def reporting_calendar(measurements: DataFrame, last_day: date) -> DataFrame:
    """Build a ``reported`` bitmask of days with a plausible PM2.5 reading per sensor and month.

    The first of the month is the least significant bit. Each month is pre-aggregated to one row
    before the shuffle, and the bitwise OR deduplicates dates without a distinct.
    """
    sensor_days = filter_plausible_pm25(measurements).select("sensor_id", reading_day())
    day_bit = when(col("day") <= last_day, expr("shiftleft(1L, dayofmonth(day) - 1)"))
    sensor_months = sensor_days.groupBy(
        "sensor_id", trunc("day", "month").alias("month_start")
    )
    return sensor_months.agg(bit_or(day_bit.otherwise(0)).alias("reported"))


def completeness(
    sensors: DataFrame, measurements: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Compute the fraction of expected days that have a reading, per sensor and month."""
    start = greatest(utc_date(col("first_updated_utc")), lit(first_day))
    months = sequence(trunc("start", "month"), lit(last_day), expr("INTERVAL 1 MONTH"))
    expected_months = (
        sensors.withColumn("start", start)
        .filter(col("start") <= last_day)
        .select("sensor_id", "start", explode(months).alias("month_start"))
        .withColumn("start", greatest("start", "month_start"))
    )
    end = least(F.last_day("month_start"), lit(last_day))
    observed_days = expr(
        "bit_count(shiftright(coalesce(reported, 0L), dayofmonth(start) - 1))"
    )
    calendar = reporting_calendar(measurements, last_day)
    return (
        expected_months.join(calendar, ["sensor_id", "month_start"], "left")
        .select(
            "sensor_id",
            "month_start",
            (datediff(end, "start") + 1).alias("expected_days"),
            observed_days.alias("observed_days"),
        )
        .withColumn("completeness", col("observed_days") / col("expected_days"))
    )


def find_outages(
    measurements: DataFrame, last_day: date, min_days: int = 3
) -> DataFrame:
    """Find gaps in each sensor's plausible readings, from its first one through ``last_day``."""
    # Only the first and last day of each run of reported days matter, so explode only those.
    boundary_bits = expr(
        """filter(sequence(0, 30), bit ->
            bit_get(reported & ~(shiftleft(reported, 1) & shiftright(reported, 1)), bit) = 1)"""
    )
    boundary_days = (
        reporting_calendar(measurements, last_day)
        .withColumn("bit", explode(boundary_bits))
        .withColumn("day", date_add("month_start", col("bit")))
    )
    outage_end = coalesce(
        date_sub(lead("day").over(_sensor_day_window()), 1), lit(last_day)
    )
    return (
        boundary_days.withColumn("last_day", outage_end)
        .filter(bit_get("reported", col("bit") + 1) == 0)
        .select(
            "sensor_id",
            date_add("day", 1).alias("first_day"),
            "last_day",
            datediff("last_day", "day").alias("day_count"),
            (col("last_day") == last_day).alias("ongoing"),
        )
        .filter(col("day_count") >= min_days)
    )


def find_stuck_runs(measurements: DataFrame, min_days: int = 4) -> DataFrame:
    """Find runs of consecutive days on which a sensor reported exactly the same value."""
    runs = day_runs(
        aggregate_daily_values(measurements), "sensor_id", min_days, equal=["value"]
    )
    return runs.select(
        "sensor_id",
        "first_day",
        "last_day",
        "day_count",
        col("value").alias("stuck_value"),
    )


def find_spikes(
    measurements: DataFrame, half_window_days: int = 7, factor: int = 5
) -> DataFrame:
    """Find daily values above ``factor`` times the sensor's median over the surrounding days.

    A day needs at least ``half_window_days`` neighbouring values, half of those possible.
    """
    value = col("value")
    neighbour_count = col("neighbour_count")
    index = col("index")
    neighbour_slices = [
        F.slice("span", index + start, half_window_days)
        for start in (1, half_window_days + 2)
    ]
    median_low, median_high = (
        to_decimal(get("neighbours", (n / 2).cast("int")))
        for n in (neighbour_count - 1, neighbour_count)
    )
    return (
        build_day_blocks(measurements, half_window_days)
        .withColumn("span", _concat_adjacent_blocks(half_window_days))
        .withColumn("lowest", array_min("span"))
        .select("*", posexplode("values").alias("index", "value"))
        # The median is at least the minimum, so this cheap prefilter skips most exact checks.
        .filter(value + 1e-6 > factor * col("lowest"))
        .withColumn(
            "neighbours",
            prevent_inlining(sort_array(array_compact(concat(*neighbour_slices)))),
        )
        .withColumn("neighbour_count", array_size("neighbours"))
        .filter(
            (neighbour_count >= half_window_days)
            & (to_decimal(value) * 2 > (median_low + median_high) * factor)
        )
        .select(
            "sensor_id",
            date_from_unix_date(col("start") + index).alias("day"),
            value,
            ((median_low + median_high).cast("double") / 2).alias("neighbour_median"),
            neighbour_count,
        )
    )


def _concat_adjacent_blocks(block_size: int) -> Column:
    """Concatenate the ``values`` of the previous, current and next blocks, padding with nulls.

    Slicing this array is many times faster than a sliding window.
    """
    window = Window.partitionBy("sensor_id").orderBy("start")
    null_block = array_repeat(lit(None).cast("double"), block_size)

    def get_block_values(offset: int) -> Column:
        is_adjacent = (
            lead("start", offset).over(window) == col("start") + offset * block_size
        )
        return when(is_adjacent, lead("values", offset).over(window)).otherwise(
            null_block
        )

    return concat(get_block_values(-1), "values", get_block_values(1))


def peer_agreement(measurements: DataFrame) -> DataFrame:
    """Compare each sensor with the mean of the others at its station in the same periods.

    The peer mean is derived from the station total minus the reading, avoiding a pairwise join.
    """
    station_period_key = ["location_id", "period_datetime_from"]
    readings = (
        filter_plausible_pm25(measurements)
        .filter(col("location_id").isNotNull())
        .select(*station_period_key, "sensor_id", "value")
    )
    totals = (
        readings.groupBy(*station_period_key)
        .agg(F.sum("value").alias("total"), (F.count("*") - 1).alias("peers"))
        .filter(col("peers") > 0)
    )
    peer_value = (col("total") - col("value")) / col("peers")
    mean_abs_difference = avg(F.abs(col("value") - peer_value))
    return (
        salted_join(readings, totals, station_period_key)
        .groupBy("location_id", "sensor_id")
        .agg(
            F.count("*").alias("compared_count"),
            avg("value").alias("own_mean"),
            avg(peer_value).alias("peer_mean"),
            zero_if_below(mean_abs_difference, 1e-6).alias("mean_abs_difference"),
        )
    )


def fill_gaps(measurements: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Build a continuous daily series per sensor, filling short gaps by linear interpolation.

    ``origin`` is ``observed``, ``filled`` or, in gaps longer than ``max_gap_days``, ``missing``.
    """
    days_to_next = coalesce(
        datediff(lead("day").over(_sensor_day_window()), "day"), lit(1)
    )
    expanded_days = (
        aggregate_daily_values(measurements)
        .withColumns(
            {
                "stride": days_to_next,
                "next_value": lead("value").over(_sensor_day_window()),
            }
        )
        .withColumn("step", explode(sequence(lit(0), col("stride") - 1)))
    )
    value = col("value")
    step = col("step")
    stride = col("stride")
    is_observed = step == 0
    is_short_gap = stride <= max_gap_days + 1
    interpolated_value = value + (col("next_value") - value) * step / stride
    return expanded_days.select(
        "sensor_id",
        date_add("day", step).alias("day"),
        when(is_observed, value).when(is_short_gap, interpolated_value).alias("value"),
        when(is_observed, "observed")
        .when(is_short_gap, "filled")
        .otherwise("missing")
        .alias("origin"),
    )


def _sensor_day_window() -> WindowSpec:
    return Window.partitionBy("sensor_id").orderBy("day")
