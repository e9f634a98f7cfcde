"""Tests for the physical plan properties that scalability depends on."""

from __future__ import annotations

import re

import pytest

from airshed.jobs.models import ReportInputs
from airshed.operators.extract import parse_readings
from airshed.operators.readings import get_logged_pm25, get_latest_readings
from airshed.plans import audits, geography, sensors
from airshed.plans.setting import WINDOW
from airshed.session import settings
from airshed.sources.dataset import Dataset


@pytest.fixture
def data(spark, data_root):
    """Yield the dataset with automatic broadcast joins disabled to simulate large tables."""
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "999",
    }
    with settings(spark, conf_overrides):
        yield Dataset(spark, f"{data_root}/sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_reports_prune_to_five_columns_and_aggregate_before_first_shuffle(
    data, plan_of
):
    lines = plan_of(ReportInputs(data, WINDOW).station_sums()).splitlines()
    scan_index = next(
        i for i, line in enumerate(lines) if "measurements.parquet" in line
    )
    assert "EqualTo(parameter_name,pm25)" in lines[scan_index]
    assert "(period_datetime_to," not in lines[scan_index].partition("PushedFilters")[2]
    assert (
        re.search(r"ReadSchema: struct<([^>]*)>", lines[scan_index])[1].count(":") == 5
    )
    downstream_ops = [
        re.search(r"[A-Z]\w+", line)[0] for line in reversed(lines[1:scan_index])
    ]
    assert [op for op in downstream_ops if op not in ("Filter", "Project")][
        0
    ] == "HashAggregate"


def test_latest_readings_applies_partial_window_group_limit_before_shuffle(
    data, plan_of
):
    plan = plan_of(get_latest_readings(get_logged_pm25(data.read("reading_records"))))
    assert re.search(r"Exchange[^\n]*\n[^\n]*WindowGroupLimit[^\n]*Partial", plan)


def test_filters_do_not_duplicate_json_parsing(data, plan_of):
    plan = plan_of(parse_readings(data.read("measurement_pages")))
    assert plan.count("from_json(StructField(document") == 1


@pytest.mark.parametrize(
    "plan",
    [
        audits.readings_at_station_position,
        audits.report_exclusion_audit,
        geography.nearest_stations,
        geography.pm25_grid_surface,
        sensors.colocated_sensor_agreement,
        sensors.sensor_completeness,
        sensors.sensor_spikes,
    ],
)
def test_plan_avoids_cartesian_products_broadcasts_single_partitions_and_udfs(
    data, plan_of, plan
):
    plan_text = plan_of(plan(data.spark, data.folder))
    assert not re.search(
        "Cartesian|Broadcast|SinglePartition|Python|Pandas|Arrow", plan_text
    )
