"""Tests for location, sensor and measurement ingestion using handwritten API responses."""

from __future__ import annotations

import json
import logging
from dataclasses import replace
from datetime import timedelta

import pytest

from airshed.jobs.feeds import RecordedFeed
from airshed.jobs.ingest import REJECTED, IncompleteExtractError, Ingest
from airshed.schemas import MEASUREMENTS
from airshed.sources.loading import KeyConflictError
from tests.building import (
    FIRST_DAY,
    RUN_TIME,
    body,
    day,
    make_station_with_sensors,
    make_response,
    make_api_reading,
)
from tests.comparing import rows

HARBOUR_COORDINATES = {"latitude": 12.345604, "longitude": -65.4321}


def make_geocode_response(response_id: int, status: int, **address: str) -> dict:
    request_coordinates = {"latitude": 12.3456, "longitude": -65.4321}
    return make_response(
        response_id, None, status, address=address, **request_coordinates
    )


def page(response_id: int, page_number: int, *results: object, sensor: int = 7) -> dict:
    return make_response(
        response_id, body(*results), page=page_number, sensor_id=sensor
    )


@pytest.fixture
def ingest(make, layer):
    def build_ingest(strict: bool = False, **tables) -> Ingest:
        return Ingest(RecordedFeed(make.dataset(**tables)), layer, RUN_TIME, strict)

    return build_ingest


@pytest.fixture
def stations(make):
    """Return stations with duplicates of sensor 7, a single sensor 0 and a malformed sensor list."""
    malformed_station = {"location_id": 3, "sensors": "[{"}
    return make.table(
        "locations",
        [
            make_station_with_sensors(1, 7, 7, 0),
            make_station_with_sensors(2, 7),
            malformed_station,
        ],
    )


def test_stations_are_flattened_cleaned_and_geocoded(ingest, layer):
    complete_station = {
        "id": 4,
        "name": " Pier ",
        "locality": "Docks",
        "timezone": "America/Caracas",
        "country": {"code": "XA", "name": "Exampland"},
        "isMobile": False,
        "coordinates": HARBOUR_COORDINATES,
        "sensors": [{"id": 1, "name": "pm25", "extra": 1}, "spare"],
        "datetimeFirst": {"utc": day(0)},
        "datetimeLast": {"utc": day(1)},
    }
    pages = [
        page(
            1,
            1,
            {"id": 4, "name": "early"},
            {"id": 11, "coordinates": HARBOUR_COORDINATES},
            {"name": "?"},
        ),
        page(2, 2, {"id": 4, "name": "first on its page"}, complete_station, {"id": 0}),
        page(3, 3),
        page(4, 4, {"id": 98, "name": "after the end"}),
        make_response(5, body({"id": 99, "name": "abroad"}), crawl_id=2, country_id=1),
    ]
    geocode_responses = [
        make_geocode_response(1, 200, city="Old"),
        make_geocode_response(2, 200, town="Wrenmouth", state="Isles"),
    ]
    loaded_df = ingest(
        location_pages=pages,
        geocode_responses=[*geocode_responses, make_geocode_response(3, 500)],
    ).locations()

    assert rows(loaded_df, "location_id", "city", "sensors") == [
        (0, None, "[]"),
        (4, "Wrenmouth", '[{"id":1,"name":"pm25"}]'),
        (11, "Wrenmouth", "[]"),
    ]
    assert rows(
        loaded_df.filter("location_id = 4").drop("location_id", "city", "sensors")
    ) == [
        (
            " Pier ",
            "Docks",
            "Isles",
            "XA",
            "Exampland",
            complete_station["timezone"],
            "false",
            day(0),
            day(1),
        )
    ]
    ((reason, position, rejected_record),) = rows(
        layer.sublayer(REJECTED).read("locations"), "reason", "position", "record"
    )
    assert (reason, position, json.loads(rejected_record)["name"]) == ("no_key", 3, "?")


def test_sensors_inherit_location_id_from_request(ingest, layer, stations):
    sensor_details = {
        "id": 7,
        "parameter": {"name": "pm25", "units": "µg/m³", "displayName": "PM 2.5"},
        "coverage": {"expectedCount": 24, "datetimeTo": {"utc": day(1)}},
        "latest": {"coordinates": HARBOUR_COORDINATES},
        "summary": None,
    }
    responses = [
        page(1, 1, {"id": 7, "name": "replaced by the later answer"}),
        page(2, 1, sensor_details, {"id": 8}, {"name": "no id"}),
        make_response(3, None, 429, sensor_id=7),
        make_response(4, None, 404, sensor_id=0),
        page(5, 1, {"id": 55}, sensor=55),
    ]
    loaded_df = ingest(sensor_responses=responses).sensors(stations=stations)
    columns = [
        "sensor_id",
        "location_id",
        "name",
        "units",
        "coverage_to_utc",
        "latest_lon",
    ]
    assert rows(loaded_df, *columns) == [
        (7, 2, None, "µg/m³", day(1), -65.4321),
        (8, 2, None, None, None, None),
    ]
    rejected_df = layer.sublayer(REJECTED).read("sensors")
    assert rows(rejected_df, "reason", "target_id") == [
        ("no_key", 7),
        ("unanswered", 0),
    ]


def test_pagination_continues_after_partial_pages_and_stops_at_failed_page(
    ingest, layer, stations
):
    # Truncate the third page to simulate a corrupt response.
    truncated_body = body(make_api_reading(3, 3.0), make_api_reading(4, 4.0))[:-40]
    pages = [
        page(1, 1, make_api_reading(0, 9.0, "pm10")),
        page(
            2,
            2,
            make_api_reading(1, 1.0),
            make_api_reading(None, 2.0),
            make_api_reading(2, None),
        ),
        make_response(3, truncated_body, page=3, sensor_id=7),
        page(4, 4, make_api_reading(5, 5.0)),
        page(5, 1, sensor=0),
    ]
    loaded_df = ingest(measurement_pages=pages + pages).measurements(stations=stations)
    assert rows(loaded_df, "period_datetime_from", "value", "location_id") == [
        (day(1), 1.0, 2),
        (day(2), None, 2),
    ]
    rejected_df = layer.sublayer(REJECTED).read("measurements")
    assert rows(rejected_df, "reason", "target_id", "page") == [
        ("no_key", 7, 2),
        ("unanswered", 7, 3),
    ]


def test_deduplication_keeps_last_page_and_position_regardless_of_fetch_order(
    ingest, stations
):
    pages = [
        page(9, 1, make_api_reading(0, 1.0)),
        page(
            2,
            2,
            make_api_reading(0, 2.0),
            make_api_reading(0, -3.0),
            make_api_reading(0, 4.0, "PM25"),
        ),
    ]
    loaded_df = ingest(measurement_pages=pages).measurements(stations=stations)
    assert rows(loaded_df, "value") == [(-3.0,)]


def test_backfill_upserts_periods_starting_within_date_range(ingest, stations):
    def backfill(value: float, start_day: int, end_day_exclusive: int):
        pages = [page(n + 1, n + 1, make_api_reading(n, value)) for n in range(5)]
        date_range = (
            FIRST_DAY + timedelta(days=days) for days in (start_day, end_day_exclusive)
        )
        return ingest(measurement_pages=pages).backfill(*date_range, stations=stations)

    backfill(1.0, 1, 3)
    actual = rows(backfill(2.0, 2, 4), "period_datetime_from", "value")
    assert actual == [(day(1), 1.0), (day(2), 2.0), (day(3), 2.0)]
    with pytest.raises(ValueError, match="not after its end"):
        backfill(3.0, 2, 1)


def test_existing_table_with_different_key_rejects_duplicates(ingest, layer, stations):
    layer.table(
        "measurements", replace(MEASUREMENTS, key=("period_datetime_from",))
    ).create()
    pages = [
        page(1, 1, make_api_reading(0, 1.0)),
        page(2, 1, make_api_reading(0, 2.0), sensor=0),
    ]
    with pytest.raises(KeyConflictError, match="key repeated"):
        ingest(measurement_pages=pages).measurements(stations=stations)


def test_empty_input_creates_empty_table_with_schema(ingest, stations):
    loaded_df = ingest().measurements("overwrite", stations)
    assert loaded_df.schema == MEASUREMENTS.schema
    assert loaded_df.isEmpty()


def test_strict_ingest_fails_on_incomplete_extract_and_preserves_table(
    ingest, layer, stations
):
    complete_pages = [
        page(1, 1, make_api_reading(0, 1.0)),
        page(2, 2),
        page(3, 1, sensor=0),
    ]
    ingest(strict=True, measurement_pages=complete_pages).measurements(
        "overwrite", stations
    )
    with pytest.raises(IncompleteExtractError, match="unanswered"):
        ingest(strict=True, measurement_pages=complete_pages[1:]).measurements(
            "overwrite", stations
        )
    assert rows(layer.read("measurements"), "value") == [(1.0,)]


def test_dry_run_previews_batch_without_loading(ingest, layer, stations, caplog):
    pages = [page(1, 1, *[make_api_reading(n, float(n)) for n in reversed(range(8))])]
    with caplog.at_level(logging.INFO, "airshed"):
        preview_df = ingest(measurement_pages=pages).measurements(
            stations=stations, dry_run=True
        )
    assert [(row.value, row.batch_rows) for row in preview_df.collect()] == [
        (n, 8) for n in range(5)
    ]
    assert "('summary_sd', 'double')" in caplog.text
    assert layer.table_names() == []


def test_unknown_load_method_fails_fast(layer):
    ingest_without_feed = Ingest(None, layer, RUN_TIME)
    for load in (
        ingest_without_feed.locations,
        ingest_without_feed.sensors,
        ingest_without_feed.measurements,
    ):
        with pytest.raises(ValueError, match="unknown LoadMethod 'append'"):
            load(load_method="append")
