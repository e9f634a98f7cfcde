"""Fixed run parameters and scratch storage helpers shared by the plans."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from airshed.concurrency import run_concurrently
from airshed.operators.readings import ReportWindow
from airshed.sources.dataset import Dataset
from airshed.sources.loading import LoadMethod
from airshed.sources.scratch import new_scratch_path
from airshed.sources.tables import Layer

RUN_TIME = datetime(2024, 7, 15, tzinfo=UTC)
WINDOW = ReportWindow(RUN_TIME)
BACKFILL_RANGE = (datetime(2024, 3, 1, tzinfo=UTC), datetime(2024, 7, 8, tzinfo=UTC))

# Country code of the default country's stations in the exported tables.
COUNTRY_CODE = "XA"

# The exported bronze tables come from the previous load, so they are complete through the day before it.
LAST_LOAD_TIME = datetime(2024, 7, 1, tzinfo=UTC)
LAST_LOADED_DAY = LAST_LOAD_TIME.date() - timedelta(days=1)
YEAR_START = date(LAST_LOADED_DAY.year, 1, 1)


def create_layer(spark: SparkSession, label: str) -> Layer:
    """Create an empty layer on shared scratch storage."""
    return Layer(spark, new_scratch_path(spark, label))


def create_bronze_copy(data: Dataset, *table_names: str) -> Layer:
    """Create a bronze layer seeded with copies of the given exported tables."""
    bronze = create_layer(data.spark, "bronze")

    def copy_table(name: str) -> None:
        table = bronze.table(name, data.spec(name))
        table.load(data.read(name), LoadMethod.OVERWRITE, check_key=False)

    run_concurrently(data.spark, [partial(copy_table, name) for name in table_names])
    return bronze


def read_recent_pm25(data: Dataset) -> DataFrame:
    """Read the PM2.5 readings in the run's six-month lookback window."""
    return WINDOW.select(data.read("measurements"))
