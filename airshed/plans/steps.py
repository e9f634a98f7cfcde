"""Plans that run individual ingestion and reporting steps in isolation over a full table.

They expose a job's intermediate results, which helps when debugging an unexpected value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, inline, lit, to_json, try_variant_get

from airshed.analytics import reports
from airshed.functions import aqi, exact, geo, payloads, times
from airshed.functions.values import is_finite
from airshed.jobs.models import ReportInputs
from airshed.operators import extract, flatten, geocoding, requests, responses, stations
from airshed.operators.ordered import sort_nulls_last
from airshed.operators.readings import (
    DEFAULT_MONTHS_BACK,
    SensorNetwork,
    get_logged_pm25,
    get_latest_readings,
    filter_by_pollutant,
)
from airshed.operators.skew import lookup_join
from airshed.plans.setting import RUN_TIME, WINDOW
from airshed.schemas import LOCATION_RECORD, READING_KEY, READING_RECORD, SENSOR_RECORD
from airshed.sources.dataset import Dataset

_READING_COLUMNS = [*READING_KEY, "location_id", "value"]
_LINEAGE_COLUMNS = ["response_id", "position"]


def unnest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the location responses into one row per record, serialized as compact JSON."""
    records = _records(spark, data_dir, "location_pages", "variant")
    location_id = try_variant_get("record", "$.id", "bigint").alias("location_id")
    record_json = coalesce(to_json("record"), lit("null")).alias("record")
    return records.select(*_LINEAGE_COLUMNS, "result_count", location_id, record_json)


def flatten_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the station records from all responses."""
    records = _records(spark, data_dir, "location_pages", LOCATION_RECORD)
    return flatten.flatten_locations(records.select(*_LINEAGE_COLUMNS, "record"))


def flatten_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the sensor records from all responses."""
    records = _records(spark, data_dir, "sensor_responses", SENSOR_RECORD)
    return flatten.flatten_sensors(records.select(*_LINEAGE_COLUMNS, "record"))


def flatten_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the daily readings from all responses, taking ``sensor_id`` from the request."""
    records = _records(spark, data_dir, "measurement_pages", READING_RECORD)
    return flatten.flatten_readings(
        records.select(*_LINEAGE_COLUMNS, "sensor_id", "record")
    )


def clean_sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each logged station's sensor list to its storage format."""
    logged_locations = flatten.flatten_location_log(
        _table(spark, data_dir, "location_records")
    )
    return logged_locations.select("record_id", "sensors")


def parse_sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the id and name of each entry in the stored sensor lists."""
    entries = inline(payloads.parse_sensor_list(col("sensors")))
    return _table(spark, data_dir, "locations").select("location_id", entries)


def explode_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored sensor lists into ``(location_id, sensor_id)`` rows."""
    return stations.explode_sensor_lists(_table(spark, data_dir, "locations"))


def build_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a request for six months of readings for each listed sensor."""
    sensors = stations.get_sensors_to_request(_table(spark, data_dir, "locations"))
    return requests.build_measurement_plan(sensors, RUN_TIME)


def coordinate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each logged station's coordinates to form its geocoding lookup key."""
    return geocoding.with_coordinate_key(_read_logged_coordinates(spark, data_dir))


def distinct_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct coordinates to geocode across all logged stations."""
    return geocoding.distinct_coordinates(_read_logged_coordinates(spark, data_dir))


def resolve_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the city and state from each geocoder response."""
    city = geo.resolve_city(col("address")).alias("city")
    return _table(spark, data_dir, "geocode_responses").select(
        "response_id", city, "address.state"
    )


def enrich_city_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each logged station with its city and state."""
    places = geocoding.get_geocoded_places(_table(spark, data_dir, "geocode_responses"))
    return geocoding.enrich_city_state(
        _read_logged_coordinates(spark, data_dir), places
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the stored and logged PM2.5 readings without deduplicating."""
    stored_df = filter_by_pollutant(_table(spark, data_dir, "measurements"))
    logged_df = get_logged_pm25(_table(spark, data_dir, "reading_records"))
    return stored_df.select(*_READING_COLUMNS).unionByName(
        logged_df.select(*_READING_COLUMNS)
    )


def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and first rows of the batch that a reading log upsert would load."""
    batch = get_latest_readings(
        get_logged_pm25(_table(spark, data_dir, "reading_records"))
    )
    return extract.preview(batch.select(*_READING_COLUMNS), READING_KEY)


def filter_parameter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings whose parameter is exactly ``pm25``."""
    return filter_by_pollutant(_table(spark, data_dir, "measurements")).select(
        *_READING_COLUMNS
    )


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each reading's period end as a timestamp."""
    period_end = times.parse_timestamp(col("period_datetime_to")).alias("period_end")
    return _table(spark, data_dir, "measurements").select(*READING_KEY, period_end)


def months_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the start of the six-month window ending at each sensor's latest reading."""
    latest_ts = times.parse_utc_ntz(col("latest_datetime_utc"))
    window_start = times.from_utc_ntz(
        times.subtract_months(latest_ts, DEFAULT_MONTHS_BACK)
    )
    return _table(spark, data_dir, "sensors").select(
        "sensor_id", window_start.alias("window_start")
    )


def filter_recent_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored readings whose period ends no earlier than six months before the run."""
    return (
        _table(spark, data_dir, "measurements")
        .filter(WINDOW.is_recent())
        .select(*_READING_COLUMNS)
    )


def join_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that match a stored sensor on ``sensor_id`` and ``location_id``."""
    data = Dataset(spark, data_dir)
    return (
        SensorNetwork.of(data)
        .with_known_sensor(data.read("measurements"))
        .select(*_READING_COLUMNS)
    )


def join_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the readings to their stations to add city and state."""
    locations = _table(spark, data_dir, "locations").select(
        "location_id", "city", "state"
    )
    readings = _table(spark, data_dir, "measurements").select(*_READING_COLUMNS)
    return lookup_join(readings, locations, ["location_id"]).select(
        *_READING_COLUMNS, "city", "state"
    )


def round_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each reading to a decimal rounded to two places, as in the ranking reports."""
    rounded_value = exact.round_half_up(exact.to_decimal(col("value"))).alias(
        "rounded_value"
    )
    return _table(spark, data_dir, "measurements").select(*READING_KEY, rounded_value)


def aqi_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI category of each finite PM2.5 reading."""
    category = aqi.aqi_category(col("value")).alias("aqi_category")
    return _read_finite_readings(spark, data_dir).select(*READING_KEY, category)


def aqi_category_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AQI category ordinal of each finite PM2.5 reading, where 1 is the cleanest."""
    category_order = aqi.aqi_category_order(col("value")).alias("aqi_category_order")
    return _read_finite_readings(spark, data_dir).select(*READING_KEY, category_order)


def sort_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort all readings by station, sensor and value, with nulls last."""
    readings = _table(spark, data_dir, "measurements").select(*_READING_COLUMNS)
    return sort_nulls_last(readings, "location_id", "sensor_id", "value")


def agg_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean reading per city over the report window."""
    return reports.mean_by_place(_compute_station_sums(spark, data_dir), "city").drop(
        "sample_count"
    )


def agg_sample_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per city over the report window, including those with a null value."""
    return reports.mean_by_place(_compute_station_sums(spark, data_dir), "city").drop(
        "avg_pm25"
    )


def agg_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of readings per city over the report window."""
    stddev_df = reports.stddev_by_place(_compute_station_sums(spark, data_dir), "city")
    return stddev_df.select(
        "city", exact.round_half_up(col("deviation")).alias("pm25_stddev")
    )


def rank_by_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by their unrounded mean."""
    return reports.pollution_rank(_compute_station_sums(spark, data_dir), "location_id")


def rank_by_rounded_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station an AQI category and rank based on its rounded mean."""
    return reports.aqi_bands(_compute_station_sums(spark, data_dir), "location_id")


def rank_by_stddev(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stations by the standard deviation of their readings."""
    return reports.variability_rank(
        _compute_station_sums(spark, data_dir), "location_id"
    )


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the station ranking in report display order."""
    return reports.in_report_order(
        rank_by_mean(spark, data_dir), "pollution_rank", "location_id"
    )


def stamp_run_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run time to the city means as a constant ``updated_at`` column."""
    return reports.add_updated_at(agg_mean(spark, data_dir), RUN_TIME)


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return Dataset(spark, data_dir).read(table_name)


def _records(
    spark: SparkSession, data_dir: str, table_name: str, record_schema: str
) -> DataFrame:
    exploded_df = responses.explode_results(
        _table(spark, data_dir, table_name), record_schema
    )
    return exploded_df.filter(responses.is_record())


def _read_logged_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "location_records").select(
        "record_id", "coordinates.*"
    )


def _read_finite_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_parameter(spark, data_dir).filter(is_finite(col("value")))


def _compute_station_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    return ReportInputs(Dataset(spark, data_dir), WINDOW).station_sums()
