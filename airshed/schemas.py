"""Schemas for API records, raw logs and stored tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class TableSpec:
    """Schema, primary key, partitioning and sort order of a stored table.

    Attributes:
        columns: Column names and types, as Spark DDL.
        key: Primary key columns, non-null and jointly unique. Empty for a table without a key.
        month_column: Date, timestamp or timestamp string column used for monthly partitioning.
            Must be part of the key, if there is one, so that a row never changes partition.
        sort_by: Sort columns within each file, nulls last. Defaults to the first key column.
    """

    columns: str
    key: tuple[str, ...] = ()
    month_column: str | None = None
    sort_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.key and self.month_column and self.month_column not in self.key:
            raise ValueError(
                f"month column {self.month_column} is not in the key {self.key}"
            )

    @classmethod
    def of(cls, df: DataFrame) -> TableSpec:
        """Build a spec from the schema of ``df``, with nullable columns and no primary key."""
        return cls(df.schema.toNullable().toDDL())

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType.fromDDL(self.columns)


# Daily statistics that the API aggregates from hourly values.
ORDERED_STATISTICS = ("min", "q02", "q25", "median", "q75", "q98", "max")
DAILY_STATISTICS = (*ORDERED_STATISTICS, "avg", "sd")

_TIME = "struct<utc: string>"
_COUNTRY = "struct<code: string, name: string>"
_COORDINATES = "struct<latitude: double, longitude: double>"
_PARAMETER = "struct<id: bigint, name: string, units: string>"
_DAILY_SUMMARY = f"struct<{', '.join(f'{name}: double' for name in DAILY_STATISTICS)}>"

# Schemas of the JSON records returned by the APIs.

LOCATION_RECORD = f"""struct<
    id: bigint, name: string, locality: string, timezone: string, country: {_COUNTRY},
    isMobile: boolean, coordinates: {_COORDINATES}, sensors: variant,
    datetimeFirst: {_TIME}, datetimeLast: {_TIME}>"""

SENSOR_RECORD = f"""struct<
    id: bigint, name: string,
    parameter: struct<id: bigint, name: string, units: string, displayName: string>,
    datetimeFirst: {_TIME}, datetimeLast: {_TIME},
    coverage: struct<
        expectedCount: int, observedCount: int, percentComplete: double, percentCoverage: double,
        datetimeFrom: {_TIME}, datetimeTo: {_TIME}>,
    latest: struct<datetime: {_TIME}, value: double, coordinates: {_COORDINATES}>,
    summary: struct<min: double, max: double, avg: double, sd: double>>"""

READING_RECORD = f"""struct<
    value: double, parameter: {_PARAMETER},
    period: struct<datetimeFrom: {_TIME}, datetimeTo: {_TIME}>, summary: {_DAILY_SUMMARY}>"""

ADDRESS = """struct<
    city: string, town: string, village: string, municipality: string, county: string,
    state: string>"""

# HTTP responses, one row per attempt. Rows with the same response_id are duplicates.

_ATTEMPT_COLUMNS = "response_id bigint, fetched_at timestamp"
_RESPONSE_COLUMNS = "status int, retry_after string, body string"

LOCATION_PAGES = TableSpec(
    f"{_ATTEMPT_COLUMNS}, crawl_id bigint, country_id bigint, page int, {_RESPONSE_COLUMNS}"
)
SENSOR_RESPONSES = TableSpec(
    f"{_ATTEMPT_COLUMNS}, sensor_id bigint, {_RESPONSE_COLUMNS}"
)
MEASUREMENT_PAGES = TableSpec(
    f"{_ATTEMPT_COLUMNS}, sensor_id bigint, page int, {_RESPONSE_COLUMNS}"
)
GEOCODE_RESPONSES = TableSpec(
    f"{_ATTEMPT_COLUMNS}, latitude double, longitude double, status int, address {ADDRESS}"
)
UNREADABLE_RESPONSES = TableSpec(
    "response_id bigint, body string", key=("response_id",)
)

# Append-only logs of individual records. Rows with the same record_id are duplicates.

RECORD_VERSION_COLUMNS = ("fetched_at", "record_id")

LOCATION_RECORDS = TableSpec(
    f"""record_id bigint, fetched_at timestamp, location_id bigint, name string, locality string,
    country {_COUNTRY}, coordinates {_COORDINATES}, sensors string, timezone string,
    is_mobile boolean, datetime_first {_TIME}, datetime_last {_TIME}"""
)

READING_RECORDS = TableSpec(
    f"""record_id bigint, fetched_at timestamp, sensor_id bigint, location_id bigint, value double,
    parameter {_PARAMETER}, period struct<datetime_from: {_TIME}, datetime_to: {_TIME}>,
    summary {_DAILY_SUMMARY}"""
)

# Bronze tables. Timestamps are stored as the UTC strings returned by the API.

LOCATIONS = TableSpec(
    """location_id bigint, name string, locality string, city string, state string,
    country_code string, country_name string, sensors string, timezone string, is_mobile string,
    first_updated_utc string, last_updated_utc string""",
    key=("location_id",),
)

SENSORS = TableSpec(
    """sensor_id bigint, name string, parameter_id bigint, parameter_name string, units string,
    parameter_display_name string, first_updated_utc string, last_updated_utc string,
    coverage_expected_count int, coverage_observed_count int, coverage_percent_complete double,
    coverage_percent_coverage double, coverage_from_utc string, coverage_to_utc string,
    latest_datetime_utc string, latest_value double, latest_lat double, latest_lon double,
    summary_min double, summary_max double, summary_avg double, summary_sd double,
    location_id bigint""",
    key=("sensor_id",),
)

READING_KEY = ("sensor_id", "period_datetime_from")

MEASUREMENTS = TableSpec(
    f"""sensor_id bigint, period_datetime_from string, value double, parameter_name string,
    parameter_id bigint, units string, period_datetime_to string,
    {", ".join(f"summary_{name} double" for name in DAILY_STATISTICS)}, location_id bigint""",
    key=READING_KEY,
    month_column="period_datetime_from",
)

BRONZE_TABLES = {
    "locations": LOCATIONS,
    "sensors": SENSORS,
    "measurements": MEASUREMENTS,
}

SERVICE_RESPONSES = {
    "location_pages": LOCATION_PAGES,
    "sensor_responses": SENSOR_RESPONSES,
    "measurement_pages": MEASUREMENT_PAGES,
}

TABLES = {
    **SERVICE_RESPONSES,
    "geocode_responses": GEOCODE_RESPONSES,
    "location_records": LOCATION_RECORDS,
    "reading_records": READING_RECORDS,
    **BRONZE_TABLES,
}
