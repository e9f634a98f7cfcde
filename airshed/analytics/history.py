"""Station change history, which is lost when the station table is overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_first, col, desc, lit, nanvl, struct

from airshed.functions.times import parse_timestamp
from airshed.functions.values import is_finite
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.ordered import (
    RunningColumns,
    get_latest_records,
    with_running_columns,
)
from airshed.operators.skew import materialize_if_large
from airshed.operators.stations import get_logged_positions
from airshed.schemas import READING_KEY, RECORD_VERSION_COLUMNS


def build_station_history(location_records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each station's name, locality, time zone and position.

    Versions start at 1. Each is valid until the next one starts; the last has a null ``valid_to``.
    """
    station_key = ["location_id"]
    position_columns = [
        nanvl(f"coordinates.{name}", lit(None)).alias(name) for name in COORDINATE_KEY
    ]
    tracked_attributes = struct(
        "name", "locality", "timezone", *position_columns
    ).alias("tracked")
    records = location_records.filter(col("location_id").isNotNull())
    snapshots = materialize_if_large(
        get_latest_records(
            records.select(*station_key, *RECORD_VERSION_COLUMNS, tracked_attributes),
            [*station_key, "fetched_at"],
            ["record_id"],
        )
    )
    changes = materialize_if_large(
        with_running_columns(
            snapshots,
            station_key,
            ["fetched_at"],
            RunningColumns(last_before={"previous": "tracked"}),
        )
        .filter(~col("tracked").eqNullSafe(col("previous")))
        .select(
            *station_key,
            "tracked",
            col("fetched_at").alias("valid_from"),
            lit(1).alias("one"),
        )
    )
    # In descending time order, the preceding row is the next version.
    running_columns = RunningColumns(
        sum_before={"later": "one"},
        last_before={"valid_to": "valid_from"},
        total={"all": "one"},
    )
    return with_running_columns(
        changes, station_key, [desc("valid_from")], running_columns
    ).select(
        *station_key,
        (col("all") - col("later")).cast("int").alias("version"),
        "tracked.*",
        "valid_from",
        "valid_to",
    )


def join_positions_as_of(
    measurements: DataFrame, location_records: DataFrame
) -> DataFrame:
    """Join each reading to its station's latest logged position as of the period start.

    This as-of join unions readings and positions into one timeline per station and forward-fills
    the position, so it never matches a reading to more than one record.
    """
    position_struct = struct(col("fetched_at").alias("known_at"), *COORDINATE_KEY)
    positions = (
        get_logged_positions(location_records)
        .filter(is_finite(col("latitude")) & is_finite(col("longitude")))
        .distinct()
        .select(
            "location_id",
            col("fetched_at").alias("at"),
            "record_id",
            position_struct.alias("logged"),
        )
    )
    readings = measurements.select(
        *READING_KEY,
        "location_id",
        parse_timestamp(col("period_datetime_from")).alias("at"),
    )
    timeline = readings.unionByName(positions, allowMissingColumns=True)
    # Position rows have a null sensor_id, so they sort before readings with the same timestamp.
    order_by = ["at", asc_nulls_first("sensor_id"), "record_id"]
    return (
        with_running_columns(
            timeline,
            ["location_id"],
            order_by,
            RunningColumns(last_before={"position": "logged"}),
        )
        .filter(col("logged").isNull())
        .select(*READING_KEY, "location_id", "position.*")
    )
