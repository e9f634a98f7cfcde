"""Plans that run each table read and load method in isolation and return the result."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from airshed.analytics.consistency import describe_tables
from airshed.jobs.gold import run_report_model, stage_table
from airshed.jobs.models import (
    ReportInputs,
    ReportMode,
    ReportModel,
    StagingModel,
    run_sql,
)
from airshed.operators.flatten import flatten_reading_log
from airshed.operators.readings import PM25, has_period, filter_by_pollutant
from airshed.plans.setting import RUN_TIME, create_bronze_copy, create_layer
from airshed.schemas import MEASUREMENTS, READING_KEY, RECORD_VERSION_COLUMNS
from airshed.sources.dataset import Dataset
from airshed.sources.loading import LoadMethod

SENSOR_LISTS_QUERY = (
    "SELECT location_id, sensors FROM locations WHERE sensors <> :empty"
)

SENSORS_PER_STATION_MODEL = """
SELECT parameter_name, location_id, count(*) AS sensor_count
FROM sensors
WHERE parameter_name = :pollutant
GROUP BY parameter_name, location_id
"""


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table by name, using its stored schema."""
    return create_bronze_copy(Dataset(spark, data_dir), "sensors").read("sensors")


def scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stations' sensor lists with a parameterized SQL query."""
    return run_sql(Dataset(spark, data_dir), SENSOR_LISTS_QUERY, {"empty": "[]"})


def load_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest logged readings for all pollutants, skipping keys that already exist."""
    data = Dataset(spark, data_dir)
    new_readings = _read_logged_readings(data).join(
        data.read("measurements"), list(READING_KEY), "left_anti"
    )
    return _load_readings(data, new_readings, LoadMethod.INSERT)


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite ``measurements`` with the latest logged readings for all pollutants."""
    data = Dataset(spark, data_dir)
    return _load_readings(data, _read_logged_readings(data), LoadMethod.OVERWRITE)


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest logged readings for all pollutants into ``measurements``."""
    data = Dataset(spark, data_dir)
    return _load_readings(data, _read_logged_readings(data), LoadMethod.UPSERT)


def load_by_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild ``measurements`` in three loads, passing each load method as a config-style string.

    Overwrite the table with the PM2.5 readings, append the PM10 readings, then upsert the PM2.5 log.
    """
    data = Dataset(spark, data_dir)
    table = create_bronze_copy(data, "measurements").table("measurements")
    table.load(filter_by_pollutant(data.read("measurements")), "overwrite")
    table.load(filter_by_pollutant(data.read("measurements"), "pm10"), "Insert")
    table.load(
        filter_by_pollutant(_read_logged_readings(data)),
        "UPSERT",
        order_by=RECORD_VERSION_COLUMNS,
    )
    return table.read()


def create_table_like(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with the schema and key of ``sensors``, load it by name and describe it."""
    data = Dataset(spark, data_dir)
    layer = create_layer(spark, "gold")
    layer.table("sensor_copy", data.spec("sensors")).create()
    layer.table("sensor_copy").load(data.read("sensors"))
    return describe_tables(layer, ["sensor_copy"])


def stage_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``locations`` to the gold layer."""
    return _stage_to_gold(Dataset(spark, data_dir), "locations")


def stage_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``sensors`` to the gold layer."""
    return _stage_to_gold(Dataset(spark, data_dir), "sensors")


def stage_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy ``measurements`` to the gold layer."""
    return _stage_to_gold(Dataset(spark, data_dir), "measurements")


def materialize_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a SQL model for PM10 and then PM2.5 in overwrite mode, keeping only PM2.5."""
    return _publish_twice(Dataset(spark, data_dir), ReportMode.OVERWRITE)


def materialize_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a SQL model for PM10 and then PM2.5 in insert mode, keeping both."""
    return _publish_twice(Dataset(spark, data_dir), ReportMode.INSERT)


def _read_logged_readings(data: Dataset) -> DataFrame:
    return flatten_reading_log(data.read("reading_records")).filter(has_period())


def _load_readings(data: Dataset, readings: DataFrame, method: LoadMethod) -> DataFrame:
    table = create_bronze_copy(data, "measurements").table("measurements", MEASUREMENTS)
    table.load(readings, method, order_by=RECORD_VERSION_COLUMNS)
    return table.read()


def _stage_to_gold(data: Dataset, table_name: str) -> DataFrame:
    model = StagingModel(table_name, LoadMethod.OVERWRITE)
    return stage_table(data, create_layer(data.spark, "gold"), model)


def _publish_twice(data: Dataset, mode: ReportMode) -> DataFrame:
    gold = create_layer(data.spark, "gold")
    template = ReportModel(
        "sensor_counts", SENSORS_PER_STATION_MODEL, mode, "sensor_counts"
    )
    for pollutant in ("pm10", PM25):
        model = replace(template, pollutant=pollutant)
        run_report_model(model, ReportInputs(data, model.window(RUN_TIME)), gold)
    return gold.read(template.target_table)
