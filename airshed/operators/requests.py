"""Build request DataFrames for the data service and the geocoder."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    explode,
    format_string,
    greatest,
    lit,
    sequence,
    when,
)

from airshed.functions.times import (
    to_utc_ntz,
    subtract_months,
    parse_utc_ntz,
    format_request_time,
)
from airshed.operators.readings import DEFAULT_MONTHS_BACK, PM25

# API endpoints, default page sizes and the default geocoding zoom (town level).
LOCATIONS_ENDPOINT = "locations"
SENSOR_ENDPOINT = "sensors/%d"
MEASUREMENTS_ENDPOINT = "sensors/%d/measurements/daily"
GEOCODE_ENDPOINT = "reverse"
LOCATIONS_PAGE_SIZE = 100
MEASUREMENTS_PAGE_SIZE = 1000
GEOCODE_ZOOM = 10


def build_location_requests(
    countries: DataFrame, parallelism: int, page_size: int = LOCATIONS_PAGE_SIZE
) -> DataFrame:
    """Build ``parallelism`` listing requests per ``country_id``, to paginate with that stride."""
    return countries.select(
        "country_id",
        explode(sequence(lit(1), lit(parallelism))).alias("page"),
        lit(LOCATIONS_ENDPOINT).alias("endpoint"),
        _build_parameter_map(
            countries_id=col("country_id"),
            limit=page_size,
            order_by="id",
            sort_order="desc",
        ),
    )


def build_sensor_requests(sensors: DataFrame) -> DataFrame:
    """Build a request for each sensor's details."""
    endpoint = format_string(SENSOR_ENDPOINT, "sensor_id")
    return sensors.select(
        "sensor_id", endpoint.alias("endpoint"), _build_parameter_map()
    )


def geocode_requests(coordinates: DataFrame, zoom: int = GEOCODE_ZOOM) -> DataFrame:
    """Build a reverse geocoding request for each coordinate at the given ``zoom`` level."""
    return coordinates.select(
        "latitude",
        "longitude",
        lit(GEOCODE_ENDPOINT).alias("endpoint"),
        _build_parameter_map(
            format="jsonv2",
            lat=format_string("%.5f", "latitude"),
            lon=format_string("%.5f", "longitude"),
            zoom=zoom,
            addressdetails=1,
        ),
    )


def build_measurement_plan(
    sensors: DataFrame,
    run_time: datetime,
    months_back: int = DEFAULT_MONTHS_BACK,
    page_size: int = MEASUREMENTS_PAGE_SIZE,
    watermark: Column | None = None,
) -> DataFrame:
    """Plan a request per sensor for the ``months_back`` months before the run.

    If ``watermark`` (a timezone-naive UTC timestamp) is after that start, it is used instead.
    """
    end = to_utc_ntz(lit(run_time))
    start = subtract_months(end, months_back)
    if watermark is not None:
        start = greatest(start, watermark)
    return build_time_range_plan(sensors, start, end, page_size)


def build_time_range_plan(
    sensors: DataFrame, start: Column, end: Column, page_size: int
) -> DataFrame:
    """Plan a request per sensor for readings between two timezone-naive UTC timestamps."""
    return sensors.select(
        "sensor_id",
        "location_id",
        format_string(MEASUREMENTS_ENDPOINT, "sensor_id").alias("endpoint"),
        format_request_time(start).alias("datetime_from"),
        format_request_time(end).alias("datetime_to"),
        lit(page_size).alias("page_limit"),
        lit(1).alias("page"),
    )


def build_incremental_measurement_plan(
    requested_sensors: DataFrame,
    sensors: DataFrame,
    measurements: DataFrame,
    run_time: datetime,
    months_back: int = DEFAULT_MONTHS_BACK,
    page_size: int = MEASUREMENTS_PAGE_SIZE,
) -> DataFrame:
    """Build an incremental plan for ``requested_sensors`` to save API quota.

    Skips sensors known to measure something other than PM2.5, and uses each remaining sensor's
    latest stored period end as its watermark. Periods that end after the run are ignored.
    """
    period_end = parse_utc_ntz(col("period_datetime_to"))
    completed_period_end = when(
        col("period_end") <= to_utc_ntz(lit(run_time)), col("period_end")
    )
    watermarks = (
        measurements.withColumn("period_end", period_end)
        .groupBy("sensor_id")
        .agg(F.max(completed_period_end).alias("stored_until"))
    )
    non_pm25_sensors = sensors.filter(col("parameter_name") != PM25)
    sensors_to_fetch = requested_sensors.join(
        non_pm25_sensors, "sensor_id", "left_anti"
    ).join(watermarks, "sensor_id", "left")
    return build_measurement_plan(
        sensors_to_fetch, run_time, months_back, page_size, col("stored_until")
    )


def build_measurement_requests(plan: DataFrame) -> DataFrame:
    """Build paginated requests from the output of :func:`build_measurement_plan`."""
    parameters = _build_parameter_map(
        datetime_from=col("datetime_from"),
        datetime_to=col("datetime_to"),
        limit=col("page_limit"),
    )
    return plan.select("sensor_id", "page", "endpoint", parameters)


def _build_parameter_map(**params: Column | str | int) -> Column:
    entries = [lit(item).cast("string") for pair in params.items() for item in pair]
    return create_map(*entries).cast("map<string, string>").alias("parameters")
