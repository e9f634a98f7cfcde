"""Extract sensor lists and coordinates from station records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode

from airshed.functions.geo import is_valid_coordinate
from airshed.functions.payloads import parse_sensor_list
from airshed.operators.ordered import get_latest_records
from airshed.schemas import RECORD_VERSION_COLUMNS


def explode_sensor_lists(locations: DataFrame) -> DataFrame:
    """Return ``location_id`` and ``sensor_id`` per list entry with an id, keeping duplicates."""
    sensor_ids = parse_sensor_list(col("sensors"))["id"]
    return locations.select("location_id", explode(sensor_ids).alias("sensor_id"))


def get_sensors_to_request(locations: DataFrame) -> DataFrame:
    """Deduplicate the listed sensors, keeping the highest ``location_id`` for each."""
    listed_sensors = explode_sensor_lists(locations)
    return listed_sensors.groupBy("sensor_id").agg(
        F.max("location_id").alias("location_id")
    )


def get_logged_positions(location_records: DataFrame) -> DataFrame:
    """Return the version, ``location_id`` and raw coordinates of each record with a station id."""
    records_with_id = location_records.filter(col("location_id").isNotNull())
    return records_with_id.select(
        *RECORD_VERSION_COLUMNS, "location_id", "coordinates.*"
    )


def get_current_positions(location_records: DataFrame) -> DataFrame:
    """Return each station's latest coordinates, dropping stations where they are invalid."""
    latest = get_latest_records(
        get_logged_positions(location_records), ["location_id"], RECORD_VERSION_COLUMNS
    )
    return latest.filter(is_valid_coordinate(col("latitude"), col("longitude"))).drop(
        *RECORD_VERSION_COLUMNS
    )
