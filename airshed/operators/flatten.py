"""Flatten nested records into the columns of the bronze tables.

Field names are camelCase in response bodies and snake_case in the record logs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from airshed.functions.payloads import clean_sensor_list, parse_strict_json
from airshed.schemas import DAILY_STATISTICS, RECORD_VERSION_COLUMNS

# Output column names mapped to their source field paths in the API records.
LOCATION_PATHS = {
    "location_id": "id",
    "name": "name",
    "locality": "locality",
    "country_code": "country.code",
    "country_name": "country.name",
    "latitude": "coordinates.latitude",
    "longitude": "coordinates.longitude",
    "sensors": "sensors",
    "timezone": "timezone",
    "is_mobile": "isMobile",
    "first_updated_utc": "datetimeFirst.utc",
    "last_updated_utc": "datetimeLast.utc",
}
SENSOR_PATHS = {
    "sensor_id": "id",
    "name": "name",
    "parameter_id": "parameter.id",
    "parameter_name": "parameter.name",
    "units": "parameter.units",
    "parameter_display_name": "parameter.displayName",
    "first_updated_utc": "datetimeFirst.utc",
    "last_updated_utc": "datetimeLast.utc",
    "coverage_expected_count": "coverage.expectedCount",
    "coverage_observed_count": "coverage.observedCount",
    "coverage_percent_complete": "coverage.percentComplete",
    "coverage_percent_coverage": "coverage.percentCoverage",
    "coverage_from_utc": "coverage.datetimeFrom.utc",
    "coverage_to_utc": "coverage.datetimeTo.utc",
    "latest_datetime_utc": "latest.datetime.utc",
    "latest_value": "latest.value",
    "latest_lat": "latest.coordinates.latitude",
    "latest_lon": "latest.coordinates.longitude",
    **{f"summary_{name}": f"summary.{name}" for name in ("min", "max", "avg", "sd")},
}
READING_PATHS = {
    "value": "value",
    "parameter_id": "parameter.id",
    "parameter_name": "parameter.name",
    "units": "parameter.units",
    "period_datetime_from": "period.datetimeFrom.utc",
    "period_datetime_to": "period.datetimeTo.utc",
    **{f"summary_{name}": f"summary.{name}" for name in DAILY_STATISTICS},
}

_LOGGED_LOCATION_PATHS = LOCATION_PATHS | {
    "location_id": "location_id",
    "is_mobile": "is_mobile",
    "first_updated_utc": "datetime_first.utc",
    "last_updated_utc": "datetime_last.utc",
}
_LOGGED_READING_PATHS = READING_PATHS | {
    "period_datetime_from": "period.datetime_from.utc",
    "period_datetime_to": "period.datetime_to.utc",
}


def flatten_locations(records: DataFrame) -> DataFrame:
    """Flatten the station ``record`` struct into columns and clean the sensor list."""
    return _normalize_stations(_flatten_record(records, LOCATION_PATHS), col("sensors"))


def flatten_sensors(records: DataFrame) -> DataFrame:
    """Flatten the sensor ``record`` struct into columns."""
    return _flatten_record(records, SENSOR_PATHS)


def flatten_readings(records: DataFrame) -> DataFrame:
    """Flatten the daily reading ``record`` struct into columns."""
    return _flatten_record(records, READING_PATHS)


def flatten_location_log(log: DataFrame) -> DataFrame:
    """Flatten the station log and clean the sensor list."""
    flattened = log.selectExpr(
        *RECORD_VERSION_COLUMNS, *_build_alias_exprs(_LOGGED_LOCATION_PATHS)
    )
    return _normalize_stations(flattened, parse_strict_json(col("sensors"), "variant"))


def flatten_reading_log(log: DataFrame) -> DataFrame:
    """Flatten the reading log into the ``measurements`` columns plus the version columns.

    Summary columns are omitted if the log has no ``summary`` column.
    """
    paths = {
        name: path
        for name, path in _LOGGED_READING_PATHS.items()
        if "summary" in log.columns or not path.startswith("summary.")
    }
    return log.selectExpr(
        *RECORD_VERSION_COLUMNS, "sensor_id", "location_id", *_build_alias_exprs(paths)
    )


def _build_alias_exprs(paths: Mapping[str, str], prefix: str = "") -> list[str]:
    return [f"{prefix}{path} AS {name}" for name, path in paths.items()]


def _flatten_record(records: DataFrame, paths: Mapping[str, str]) -> DataFrame:
    return records.selectExpr("*", *_build_alias_exprs(paths, "record.")).drop("record")


def _normalize_stations(stations: DataFrame, raw_sensors: Column) -> DataFrame:
    return stations.withColumns(
        {
            "sensors": clean_sensor_list(raw_sensors),
            "is_mobile": col("is_mobile").cast("string"),
        }
    )
