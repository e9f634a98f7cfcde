"""Builders for small test tables. All stations, sensors and responses are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airshed.operators.readings import SensorNetwork
from airshed.schemas import TABLES
from airshed.sources.dataset import Dataset

RUN_TIME = datetime(2024, 7, 15, tzinfo=UTC)
FIRST_DAY = datetime(2024, 3, 1, tzinfo=UTC)
NAN = float("nan")
INF = float("inf")


def day(number: float) -> str:
    """Return the ISO 8601 timestamp ``number`` days after 1 March 2024."""
    return f"{FIRST_DAY + timedelta(days=number):%Y-%m-%dT%H:%M:%SZ}"


def make_reading(
    sensor: int, number: float, value: float | None, **overrides: object
) -> dict:
    """Build a stored PM2.5 reading. The location id defaults to the sensor id."""
    return {
        "sensor_id": sensor,
        "location_id": sensor,
        "period_datetime_from": day(number),
        "period_datetime_to": day(number + 1),
        "parameter_name": "pm25",
        "value": value,
    } | overrides


def record(
    record_id: int,
    sensor: int,
    number: float | None,
    value: float | None,
    hour: float = 0,
    **overrides: object,
) -> dict:
    """Build a PM2.5 reading log record fetched ``hour`` hours after ``RUN_TIME``."""
    start, end = (None, None) if number is None else (day(number), day(number + 1))
    return {
        "record_id": record_id,
        "fetched_at": RUN_TIME + timedelta(hours=hour),
        "sensor_id": sensor,
        "location_id": sensor,
        "value": value,
        "parameter": {"name": "pm25"},
        "period": {"datetime_from": {"utc": start}, "datetime_to": {"utc": end}},
    } | overrides


def make_api_reading(
    number: float | None, value: float | None, name: str = "pm25"
) -> dict:
    """Build a daily reading in the API response format."""
    payload = {"value": value, "parameter": {"id": 2, "name": name, "units": "µg/m³"}}
    if number is not None:
        start = {"utc": day(number)}
        end = {"utc": day(number + 1)}
        payload["period"] = {"datetimeFrom": start, "datetimeTo": end}
    return payload


def body(*results: object) -> str:
    return json.dumps({"meta": {}, "results": results})


def make_response(
    response_id: int, text: str | None, status: int | None = 200, **overrides
) -> dict:
    """Build a recorded API response, by default for page 1 of crawl 1 in country 155."""
    request = {"crawl_id": 1, "country_id": 155, "page": 1}
    response = {
        "response_id": response_id,
        "fetched_at": RUN_TIME,
        "status": status,
        "body": text,
    }
    return request | response | overrides


def make_station_with_sensors(station_id: int, *sensors: int) -> dict:
    """Build a stored station row that lists the given sensors."""
    return {
        "location_id": station_id,
        "sensors": json.dumps([{"id": sensor} for sensor in sensors]),
    }


@dataclass(frozen=True)
class DataFactory:
    """Factory for test DataFrames and Parquet datasets. Columns omitted from a row are null."""

    spark: SparkSession
    folder: Path

    def frame(self, columns: str, rows: Iterable[tuple | dict]) -> DataFrame:
        return self.spark.createDataFrame(_to_arrow_table(columns, rows), columns)

    def table(self, name: str, rows: Iterable[dict]) -> DataFrame:
        return self.frame(TABLES[name].columns, rows)

    def network(
        self, places: Mapping[int, tuple[str | None, str | None]]
    ) -> SensorNetwork:
        """Build a network from ``{id: (city, state)}``. Each station has one sensor with its id."""
        sensors = [{"sensor_id": n, "location_id": n} for n in places]
        stations = [
            {"location_id": n, "city": c, "state": s} for n, (c, s) in places.items()
        ]
        return SensorNetwork(
            self.table("sensors", sensors), self.table("locations", stations)
        )

    def dataset(self, **tables: Iterable[dict]) -> Dataset:
        """Write all exported tables to a new dataset directory. Omitted tables are empty."""
        data_dir = self.folder / f"data-{uuid.uuid4().hex}"
        data_dir.mkdir()
        for name, spec in TABLES.items():
            pq.write_table(
                _to_arrow_table(spec.columns, tables.get(name, ())),
                data_dir / f"{name}.parquet",
            )
        return Dataset(self.spark, str(data_dir))


def _to_arrow_table(columns: str, rows: Iterable[tuple | dict]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [
        r if isinstance(r, dict) else dict(zip(schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(records, schema)
