"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from airshed.operators.skew import ROWS_PER_TASK_SETTING
from airshed.session import build_session, settings
from airshed.sources.tables import Layer
from tests.building import DataFactory


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with DST, since results must not depend on the time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the exported tables for each scale factor."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def make(spark: SparkSession, tmp_path) -> DataFactory:
    return DataFactory(spark, tmp_path)


@pytest.fixture
def layer(spark: SparkSession, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path / "layer"))


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the hot key threshold to a few dozen rows and disable automatic broadcast joins."""
    overrides = {
        ROWS_PER_TASK_SETTING: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
