"""Tests for merging logs into stored tables, archival, validation and incremental ranking."""

from __future__ import annotations

import random

import pytest
from airshed.jobs import landing, merges
from airshed.jobs.validation import validate_readings
from airshed.operators.readings import ReportWindow
from airshed.schemas import MEASUREMENTS
from airshed.sources.loading import KeyConflictError
from airshed.sources.tables import Table
from tests.building import (
    NAN,
    RUN_TIME,
    body,
    day,
    make_reading,
    record,
    make_response,
    make_api_reading,
)
from tests.comparing import rows

WINDOW = ReportWindow(RUN_TIME)


@pytest.fixture
def stored(make, layer):
    def build_table(*readings: dict) -> Table:
        table = layer.table("measurements", MEASUREMENTS)
        table.load(make.table("measurements", readings))
        return table

    return build_table


def stop(*_, **__):
    raise InterruptedError


def test_merge_keeps_latest_record_and_is_idempotent(make, layer, stored):
    table = stored(
        make_reading(1, 0, 1.0, units="ppm"),
        make_reading(1, 1, 2.0, parameter_name="pm10"),
    )
    records = [
        record(9, 1, 0, 5.0, hour=1),
        record(3, 1, 0, None, hour=2, location_id=8),
    ]
    records += [record(4, 1, None, 6.0)] * 2 + [
        record(5, 1, 1, 7.0, parameter={"name": "o3"})
    ]
    unkeyed_table = layer.table("unkeyed", merges.UNKEYED_READINGS)
    for _ in range(2):
        merged_df = merges.merge_readings(
            make.table("reading_records", records), table, unkeyed_table
        )
        assert rows(merged_df, "value", "location_id", "units") == [
            (2.0, 1, None),
            (None, 8, None),
        ]
        assert rows(unkeyed_table.read(), "record_id") == [(4,)]


def test_inserts_only_unseen_days(make, stored):
    table = stored(make_reading(1, 0, 1.0))
    records_df = make.table(
        "reading_records", [record(1, 1, 0, 5.0), record(2, 1, 1, 6.0)]
    )
    with pytest.raises(KeyConflictError, match="already stored"):
        merges.insert_readings(records_df, table)
    for _ in range(2):
        assert rows(merges.insert_unseen_readings(records_df, table), "value") == [
            (1.0,),
            (6.0,),
        ]


def test_interrupted_archival_recovers_without_data_loss_or_duplicates(
    layer, stored, monkeypatch
):
    open_ended_reading = make_reading(1, -99, 3.0, period_datetime_to=None)
    live_table = stored(
        make_reading(1, -48, 1.0), make_reading(1, -47, 2.0), open_ended_reading
    )
    archive_table = layer.table("archive", MEASUREMENTS)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "delete", stop)
        merges.archive_expired_readings(live_table, archive_table, WINDOW)
    for _ in range(2):
        merges.archive_expired_readings(live_table, archive_table, WINDOW)
        assert rows(archive_table.read(), "value") == [(1.0,)]
        assert rows(live_table.read(), "value") == [(2.0,), (3.0,)]


def test_validation_accepts_valid_records_and_reports_all_violations(make, layer):
    def make_period(hours: float) -> dict:
        """Build a period spanning the start of daylight saving time in the session time zone."""
        return {
            "datetime_from": {"utc": day(9)},
            "datetime_to": {"utc": day(9 + hours / 24)},
        }

    records = [
        record(
            1,
            1,
            0,
            1000.0,
            period=make_period(25),
            summary={"min": 1, "q25": NAN, "max": 1},
        ),
        record(
            2, 1, 0, -5.0, period=make_period(23), parameter={"name": "temperature"}
        ),
        record(
            3,
            1,
            0,
            -0.1,
            period=make_period(25.01),
            summary={"min": 2, "median": None, "max": 1},
        ),
        record(4, 2, 0, NAN, period=None, parameter=None),
        record(5, 1, 0, 1.0, location_id=7),
    ]
    sensors_df = make.network({1: (None, None)}).sensors
    violations_df = validate_readings(
        make.table("reading_records", records + records), sensors_df, layer
    )
    assert rows(violations_df, "record_id", "rule") == [
        *[(3, rule) for rule in ("bad_length", "out_of_range", "summary_order")],
        *[
            (4, rule)
            for rule in ("no_parameter", "no_period", "no_value", "unknown_sensor")
        ],
        (5, "other_station"),
    ]
    assert rows(layer.read("accepted_readings"), "record_id") == [(1,), (2,)]


def test_landed_files_replay_once_and_malformed_bodies_are_quarantined(
    make, layer, tmp_path
):
    # The second response body is deliberately truncated to simulate corruption.
    valid_body = body(make_api_reading(0, 1.0), None, make_api_reading(0, 2.0, "o3"))
    pages = [make_response(1, valid_body), make_response(2, valid_body[:-9])]
    pages += [make_response(3, "Busy", 503), make_response(4, None)]
    landing_dir = str(tmp_path / "landed")
    for _ in range(2):
        landing.land_responses(make.table("measurement_pages", pages), landing_dir)
    replayed_df = landing.replay_landed_responses(landing_dir, layer)
    expected = [(1, 1.0, "µg/m³"), (2, None, None), (3, 2.0, "µg/m³")]
    assert rows(replayed_df, "record_position", "value", "units") == expected
    assert rows(layer.read("unreadable_responses")) == [(2, valid_body[:-9])]


@pytest.fixture
def network(make):
    return make.network({1: ("A", "S"), 2: ("B", "S"), 3: (None, "S"), 4: ("New", "S")})
