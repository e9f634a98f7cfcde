"""Filter readings, join them to stations and aggregate them."""

from __future__ import annotations

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_from_unix_date,
    get,
    lit,
    pmod,
    posexplode,
    unix_date,
    when,
)

from airshed.functions import exact
from airshed.functions.times import to_utc_ntz, parse_utc_ntz, utc_date, utc_month
from airshed.functions.values import is_finite, is_plausible
from airshed.operators.flatten import flatten_reading_log
from airshed.operators.ordered import get_latest_records
from airshed.operators.skew import lookup_join, salted_join
from airshed.schemas import READING_KEY, RECORD_VERSION_COLUMNS
from airshed.sources.dataset import TableSource

PM25 = "pm25"
DEFAULT_MONTHS_BACK = 6

SENSOR_STATION_KEY = ["sensor_id", "location_id"]


@dataclass(frozen=True)
class ReportWindow:
    """The pollutant and lookback period that a run covers."""

    run_time: datetime
    months_back: int = DEFAULT_MONTHS_BACK
    pollutant: str = PM25

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is None:
            raise ValueError("the run time needs a time zone")
        if self.months_back < 0:
            raise ValueError("months back cannot be negative")

    @property
    def cutoff(self) -> datetime:
        """The UTC run time minus ``months_back`` calendar months, clamped to the month's end."""
        run_utc = self.run_time.astimezone(UTC)
        year, month = divmod(
            run_utc.year * 12 + run_utc.month - 1 - self.months_back, 12
        )
        _, month_length = calendar.monthrange(year, month + 1)
        return run_utc.replace(
            year=year, month=month + 1, day=min(run_utc.day, month_length)
        )

    def is_recent(self) -> Column:
        """Return whether a reading's period ends at or after the cutoff; null if it has no end.

        Every period end is parsed, so a malformed timestamp in any row fails the query.
        """
        return parse_utc_ntz(col("period_datetime_to")) >= to_utc_ntz(lit(self.cutoff))

    def is_expired(self) -> Column:
        """Return the negation of :meth:`is_recent`."""
        return ~self.is_recent()

    def select(self, readings: DataFrame) -> DataFrame:
        """Filter to recent readings of the pollutant, with no upper time bound."""
        return filter_by_pollutant(readings, self.pollutant).filter(self.is_recent())


def reading_day() -> Column:
    """Return ``day``, the UTC date on which a reading's period starts."""
    return utc_date(col("period_datetime_from")).alias("day")


def reading_month() -> Column:
    """Return ``month_start``, the first day of the UTC month in which a reading's period starts."""
    return utc_month(col("period_datetime_from")).alias("month_start")


def has_period() -> Column:
    """Return whether the period start, which is part of the reading key, is non-null."""
    return col("period_datetime_from").isNotNull()


def filter_by_pollutant(readings: DataFrame, pollutant: str = PM25) -> DataFrame:
    """Filter to readings whose ``parameter_name`` exactly matches ``pollutant``."""
    return readings.filter(col("parameter_name") == pollutant)


def filter_finite_pm25(readings: DataFrame) -> DataFrame:
    """Filter to PM2.5 readings with a finite value, regardless of magnitude or sign."""
    return filter_by_pollutant(readings).filter(is_finite(col("value")))


def filter_plausible_pm25(readings: DataFrame) -> DataFrame:
    """Filter to PM2.5 readings with a physically plausible concentration."""
    return filter_by_pollutant(readings).filter(is_plausible(col("value")))


def build_day_blocks(measurements: DataFrame, block_days: int = 7) -> DataFrame:
    """Aggregate each sensor's daily maxima into blocks of ``block_days`` days.

    ``start`` is the block's first day, in days since the epoch. ``values`` and ``stations`` are
    arrays with one entry per day, null where there is no reading. See
    :func:`aggregate_daily_values`.
    """
    epoch_day = unix_date("day")
    offset = col("offset")

    def build_daily_max_array(column: str) -> Column:
        return array(
            *[F.max(when(offset == day, col(column))) for day in range(block_days)]
        )

    return (
        filter_plausible_pm25(measurements)
        .select(*SENSOR_STATION_KEY, reading_day(), "value")
        .withColumn("offset", pmod(epoch_day, lit(block_days)))
        .groupBy("sensor_id", (epoch_day - offset).alias("start"))
        .agg(
            build_daily_max_array("value").alias("values"),
            build_daily_max_array("location_id").alias("stations"),
        )
    )


def aggregate_daily_values(measurements: DataFrame) -> DataFrame:
    """Return the max plausible PM2.5 ``value`` and max ``location_id`` per sensor and ``day``.

    Each sensor has at most one row per day, so windows partitioned by sensor are safe from skew.
    Values are packed into one row per week for the shuffle, and the result is partitioned by
    sensor for those windows.
    """
    return (
        build_day_blocks(measurements)
        .repartition("sensor_id")
        .select("*", posexplode("values").alias("index", "value"))
        .filter(col("value").isNotNull())
        .select(
            "sensor_id",
            date_from_unix_date(col("start") + col("index")).alias("day"),
            "value",
            get("stations", "index").alias("location_id"),
        )
    )


def get_logged_pm25(reading_records: DataFrame) -> DataFrame:
    """Flatten the reading log and return all PM2.5 records."""
    return filter_by_pollutant(flatten_reading_log(reading_records))


def get_latest_readings(log_records: DataFrame) -> DataFrame:
    """Return the latest flattened log record per sensor and period start."""
    return get_latest_records(
        log_records.filter(has_period()), READING_KEY, RECORD_VERSION_COLUMNS
    )


def sum_readings(
    readings: DataFrame, keys: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute exact sums of ``value`` and any extra aggregates per group."""
    split_readings = readings.withColumns(exact.split_value(col("value")))
    return split_readings.groupBy(*keys).agg(*exact.sum_values(), *extra_aggs)


@dataclass(frozen=True)
class SensorNetwork:
    """The sensor and station dimension tables.

    A reading belongs to the network if its sensor and station pair exists in ``sensors`` and its
    station exists in ``locations``. Both tables grow with the readings, so neither is broadcast
    without a size check.
    """

    sensors: DataFrame
    locations: DataFrame

    @classmethod
    def of(cls, tables: TableSource) -> SensorNetwork:
        """Load the network from the ``sensors`` and ``locations`` tables."""
        return cls(tables.read("sensors"), tables.read("locations"))

    def with_known_sensor(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a known sensor and station pair, using a skew-safe semi join."""
        sensor_keys = self.sensors.select(*SENSOR_STATION_KEY)
        return lookup_join(df, sensor_keys, SENSOR_STATION_KEY, "left_semi")

    def with_station(self, df: DataFrame, *columns: str) -> DataFrame:
        """Join station columns to per-station aggregates, dropping unmatched rows."""
        return df.join(self.locations.select("location_id", *columns), "location_id")

    def place(self, readings: DataFrame, *columns: str) -> DataFrame:
        """Return the readings that belong to the network, with the given station columns.

        Joining through sensors spreads a large station across partitions; hot sensors are salted.
        """
        stations = self.locations.select("location_id", *columns)
        sensors = salted_join(
            self.sensors.select(*SENSOR_STATION_KEY), stations, ["location_id"]
        )
        return lookup_join(readings, sensors, SENSOR_STATION_KEY)

    def station_sums(
        self, readings: DataFrame, *columns: str, by: Sequence[str] = ()
    ) -> DataFrame:
        """Compute exact sums and ``sensor_count`` of the network's readings per station and ``by``.

        Readings are pre-aggregated per sensor before the first join and per station before the
        second, so only sums are shuffled and neither join can be skewed.
        """
        per_sensor = sum_readings(
            readings, [*SENSOR_STATION_KEY, *by], exact.sum_squares()
        )
        sums = exact.merge_sums([*exact.SUM_COLUMNS, exact.SQUARES_COLUMN])
        per_station = (
            per_sensor.join(self.sensors, SENSOR_STATION_KEY, "left_semi")
            .groupBy("location_id", *by)
            .agg(*sums, count("*").alias("sensor_count"))
        )
        return self.with_station(per_station, *columns)
