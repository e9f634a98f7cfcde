"""Tests for staging, report models and the end-to-end gold layer refresh."""

from __future__ import annotations

from dataclasses import replace
from datetime import UTC, datetime

import pytest
from airshed.jobs import gold
from airshed.jobs.models import (
    ReportInputs,
    ReportModel,
    StagingModel,
    read_report_models,
    read_staging_models,
    run_sql,
)
from airshed.operators.readings import ReportWindow
from airshed.schemas import SENSORS
from tests.building import RUN_TIME, body, make_reading, make_response, make_api_reading
from tests.comparing import rows

NETWORK = {
    "locations": [{"location_id": 1, "city": "O'Fallon", "state": "East"}],
    "sensors": [{"sensor_id": 1, "location_id": 1, "name": "first"}],
}


@pytest.fixture
def bronze(make):
    return make.dataset(
        **NETWORK, measurements=[make_reading(1, 0, 4.0), make_reading(1, 120, 8.0)]
    )


@pytest.fixture
def recorded(make):
    return make.dataset(
        location_pages=[make_response(1, body({"id": 1, "sensors": [{"id": 7}]}))],
        sensor_responses=[make_response(1, body({"id": 7}), sensor_id=7)],
        measurement_pages=[
            make_response(1, body(make_api_reading(0, 12.0)), sensor_id=7)
        ],
    )


def run(model: ReportModel, tables, target, run_time=RUN_TIME):
    return gold.run_report_model(
        model, ReportInputs(tables, model.window(run_time)), target
    )


def test_staging_upserts_by_default_and_empty_source_is_noop(make, bronze, layer):
    assert gold.stage_table(make.dataset(), layer, StagingModel("sensors")).isEmpty()
    assert layer.spec("sensors").key == SENSORS.key
    assert layer.read("sensors").schema == SENSORS.schema

    gold.stage_table(bronze, layer, StagingModel("sensors"))
    gold.stage_table(
        make.dataset(sensors=[{"sensor_id": 2}]), layer, StagingModel("sensors")
    )
    staged = gold.stage_table(
        make.dataset(), layer, StagingModel("sensors", "OverWrite")
    )
    assert rows(staged, "sensor_id", "name") == [(1, "first"), (2, None)]


def test_invalid_models_raise_on_construction():
    with pytest.raises(ValueError, match="source table"):
        StagingModel("")
    with pytest.raises(ValueError, match="unknown LoadMethod"):
        StagingModel("sensors", "query")
    with pytest.raises(ValueError, match="unknown ReportMode"):
        ReportModel("m", "SELECT 1", "upsert", "t")
    with pytest.raises(ValueError, match="needs a target table"):
        ReportModel("m", "SELECT 1", "INSERT")


def test_query_mode_counts_rows_without_writing(bronze, layer):
    query = (
        "SELECT value FROM measurements WHERE timestamp(period_datetime_to) >= :cutoff"
    )
    result = run(ReportModel("recent", query, months_back=1), bronze, layer)
    assert (result.row_count, rows(result.rows)) == (1, [(8.0,)])
    assert layer.table_names() == []


def test_insert_mode_appends_and_overwrite_mode_replaces_data_and_schema(bronze, layer):
    model = ReportModel(
        "m", "SELECT count(*) AS n FROM sensors", "Insert", "sizes", "audit"
    )
    run(model, bronze, layer)
    assert rows(run(model, bronze, layer).rows) == [(1,), (1,)]
    run(
        replace(model, query="SELECT city FROM locations", mode="overwrite"),
        bronze,
        layer,
    )
    assert rows(layer.sublayer("audit").read("sizes"), "city") == [("O'Fallon",)]


@pytest.mark.parametrize(
    "value", ["O'Fallon", "x' OR '1'='1", "back\\slash\\", "{braces}", ":other"]
)
def test_sql_parameters_are_bound_as_literals(bronze, value):
    actual = run_sql(
        bronze, "SELECT :v, count_if(city = :v) FROM locations", {"v": value}
    )
    assert rows(actual) == [(value, int(value == "O'Fallon"))]


def test_run_time_parameter_is_preserved_during_ambiguous_dst_hour(bronze, layer):
    model = ReportModel("m", "SELECT unix_seconds(timestamp(:run_time)) FROM sensors")
    for hour in (5, 6):
        run_time = datetime(2024, 11, 3, hour, 30, tzinfo=UTC)
        assert rows(run(model, bronze, layer, run_time).rows) == [
            (run_time.timestamp(),)
        ]


@pytest.mark.parametrize(
    "ending", ["", ";", " ;\n\n", "; -- done", " -- done", ";\n-- that's all\n"]
)
def test_run_sql_allows_trailing_semicolon_or_comment(bronze, ending):
    assert rows(run_sql(bronze, "SELECT '{a};' FROM sensors" + ending)) == [("{a};",)]


def test_run_sql_ignores_semicolon_in_long_header_comment(bronze):
    header = "-- first; \n" + "-- more\n" * 60
    assert rows(run_sql(bronze, header + "SELECT name FROM sensors")) == [("first",)]


def test_run_sql_rejects_non_query_statements(bronze):
    with pytest.raises(Exception, match="PARSE_SYNTAX_ERROR"):
        run_sql(bronze, "DROP TABLE sensors")


def test_run_sql_preserves_existing_temp_views(spark, bronze):
    spark.range(5).createOrReplaceTempView("sensors")
    try:
        assert (
            run_sql(bronze, "SELECT * FROM IDENTIFIER(:t)", {"t": "sensors"}).count()
            == 1
        )
        assert spark.table("sensors").count() == 5
    finally:
        spark.catalog.dropTempView("sensors")


def test_models_are_loaded_from_directories_and_run_in_order(
    spark, bronze, layer, tmp_path
):
    files = {
        "staging/m.sql": '--: source_table = "measurements"\n'
        "SELECT * FROM measurements WHERE value > 5;",
        "reports/1.sql": '--: mode = "overwrite"\n--: target_table = "top"\n'
        "TABLE city_pollution_rank",
        "reports/2.sql": '--: mode = "insert"\n--: target_table = "scaled"\n'
        "--: parameters = { factor = 2 }\nSELECT avg_pm25 * :factor AS mean FROM top",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)
    staging_models = [
        *gold.STANDARD_STAGING[:2],
        *read_staging_models(spark, tmp_path / "staging"),
    ]
    custom_reports = read_report_models(spark, tmp_path / "reports")
    gold.build_gold(bronze, layer, RUN_TIME, staging_models, custom_reports)
    assert rows(layer.read("scaled")) == [(16,)]


@pytest.mark.parametrize("name", gold.STANDARD_REPORTS)
def test_malformed_timestamp_fails_report_even_before_cutoff(make, layer, name):
    end_times = ["2023-11-02T00:00:00Z", "2023-13-45T99:00:00Z"]
    readings = [
        make_reading(1, n, 1.0, period_datetime_to=end)
        for n, end in enumerate(end_times)
    ]
    inputs = ReportInputs(
        make.dataset(**NETWORK, measurements=readings), ReportWindow(RUN_TIME)
    )
    with pytest.raises(Exception, match="unreadable time text"):
        gold.publish_report(name, inputs, layer)
