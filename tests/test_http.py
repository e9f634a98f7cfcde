"""Tests for HTTP fetching against stubbed services, with no network access.

All API keys, addresses and responses here are synthetic.
"""

from __future__ import annotations

import json
import sys
import time
from contextlib import nullcontext
from dataclasses import replace
from datetime import timedelta
from functools import partial

import pytest
from pyspark import cloudpickle
from pyspark.sql.functions import lit

from airshed.jobs.feeds import LiveFeed
from airshed.jobs.gold import run_staging_models
from airshed.jobs.ingest import Ingest
from airshed.operators.requests import build_sensor_requests
from airshed.sources.http import (
    RateLimitError,
    HttpResponse,
    Service,
    build_air_quality_service,
    fetch,
    build_geocoding_service,
    open_connection,
)
from tests import building
from tests.building import (
    RUN_TIME,
    body,
    make_station_with_sensors,
    make_reading,
    make_api_reading,
)
from tests.comparing import rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(building)

OK_RESPONSE = HttpResponse(200, body({"id": 1}))


def make_stub_service(
    responses_by_sensor: dict[int, list[HttpResponse]], **overrides
) -> Service:
    """Build a stub service that returns each sensor's responses in order, then repeats the last."""

    def connect(_):
        queues = {
            f"sensors/{sensor_id}": list(responses)
            for sensor_id, responses in responses_by_sensor.items()
        }
        return nullcontext(
            lambda path, _: (
                queues[path].pop(0) if len(queues[path]) > 1 else queues[path][0]
            )
        )

    defaults = {"connect": connect, "sleep": lambda _: None, "connections": 2}
    return build_air_quality_service(
        "https://air.example", "secret-key", **(defaults | overrides)
    )


def fetch_sensor_responses(make, service: Service, sensors):
    return fetch(
        build_sensor_requests(make.frame("sensor_id bigint", [(n,) for n in sensors])),
        service,
    )


def small_world(endpoint: str, parameters: dict) -> HttpResponse:
    """Stub the APIs with five stations, one per page, each with one sensor and two pages of readings."""
    page = int(parameters.get("page", 1))
    if endpoint == "locations":
        assert (parameters["countries_id"], parameters["sort_order"]) == ("155", "desc")
        coordinates = {"latitude": min(page, 3), "longitude": 0.000004}
        station = {
            "id": page,
            "coordinates": coordinates,
            "sensors": [{"id": page * 10}],
        }
        return HttpResponse(200, body(station) if page <= 5 else body())
    if endpoint == "reverse":
        assert (parameters["lon"], parameters["zoom"]) == ("0.00000", "10")
        address = {
            "address": {"city": f"City {parameters['lat'][0]}", "state": "State"}
        }
        return (
            HttpResponse(403)
            if parameters["lat"] == "1.00000"
            else HttpResponse(200, json.dumps(address))
        )
    sensor_id = int(endpoint.split("/")[1])
    if not endpoint.endswith("/measurements/daily"):
        return HttpResponse(200, body({"id": sensor_id}))
    assert parameters["datetime_from"] == "2024-01-15T00:00:00+00:00"
    assert (parameters["datetime_to"], parameters["limit"]) == (
        "2024-07-15T00:00:00+00:00",
        "1000",
    )
    return HttpResponse(
        200,
        body(make_api_reading(page, sensor_id + page)) if page <= 2 else '{"meta":{}}',
    )


def make_services(send=small_world) -> tuple[Service, Service]:
    settings = {"connect": lambda _: nullcontext(send), "sleep": lambda _: None}
    service = build_air_quality_service(
        "https://air.example", "secret-key", connections=3, **settings
    )
    return service, build_geocoding_service(
        "https://places.example", "tests", **settings
    )


def make_live_feed(landing, send=small_world) -> LiveFeed:
    return LiveFeed(*make_services(send), landing)


def test_retries_only_transient_failures(make):
    responses_by_sensor = {
        1: [OK_RESPONSE],
        2: [
            HttpResponse(429, retry_after="1"),
            HttpResponse(None),
            HttpResponse(503),
            HttpResponse(200, "<html>"),
            OK_RESPONSE,
        ],
        3: [HttpResponse(404), OK_RESPONSE],
        4: [HttpResponse(429)],
    }
    attempts = fetch_sensor_responses(
        make,
        make_stub_service(responses_by_sensor, max_attempts=6),
        responses_by_sensor,
    ).collect()
    sorted_attempts = sorted(attempts, key=lambda attempt: attempt.response_id)
    assert {
        n: [a.status for a in sorted_attempts if a.sensor_id == n]
        for n in responses_by_sensor
    } == {
        1: [200],
        2: [429, None, 503, 200, 200],
        3: [404],
        4: [429] * 6,
    }


def test_rate_limit_backoff_honors_retry_after(make, tmp_path):
    sleep_log = tmp_path / "waits"

    def record_sleep(seconds: float) -> None:
        with sleep_log.open("a") as file:
            print(round(seconds), file=file)

    throttled_responses = [
        HttpResponse(429, retry_after=value) for value in ("30", "soon", None)
    ]
    service = make_stub_service(
        {1: [*throttled_responses, OK_RESPONSE]},
        sleep=record_sleep,
        requests_per_second=1e6,
    )
    fetch_sensor_responses(make, service, [1]).collect()
    assert sleep_log.read_text().split() == ["30", "10", "10"]


def test_rate_limit_applies_across_all_connections(make):
    sensors = range(40)
    service = make_stub_service(
        {n: [OK_RESPONSE] for n in sensors},
        sleep=time.sleep,
        requests_per_second=40,
        connections=4,
    )
    timestamps = sorted(
        attempt.fetched_at
        for attempt in fetch_sensor_responses(make, service, sensors).collect()
    )
    assert (timestamps[-1] - timestamps[0]).total_seconds() >= 0.95 * (40 - 4) / 40


def test_invalid_api_key_fails_job_without_leaking_key(make, capsys):
    service = make_stub_service({1: [HttpResponse(401)]})
    attempts_df = fetch_sensor_responses(make, service, [1])
    attempts_df.explain(extended=True)
    with pytest.raises(Exception, match="status 401") as exc_info:
        attempts_df.collect()
    assert "secret-key" not in capsys.readouterr().out + str(exc_info.value) + repr(
        service
    )
    with pytest.raises(ValueError, match="API key"):
        build_air_quality_service("https://air.example", "")


def test_http_session_sends_api_key_and_handles_timeouts(monkeypatch):
    requests = pytest.importorskip("requests")
    sent_requests = []

    def fake_send(_, request, **kwargs):
        sent_requests.append(
            (request.url, request.headers["X-API-Key"], kwargs["timeout"])
        )
        if len(sent_requests) == 2:
            raise requests.Timeout
        response = requests.Response()
        response.status_code, response._content = 429, "µ".encode()
        response.headers["retry-after"] = "7"
        return response

    monkeypatch.setattr(requests.Session, "send", fake_send)
    with open_connection(
        build_air_quality_service("https://air.example/v3/", "secret-key")
    ) as send:
        assert send("sensors/1", {"page": "2"}) == HttpResponse(429, "µ", "7")
        assert send("sensors/1", {"page": "2"}) == HttpResponse(None)
    assert sent_requests[0] == (
        "https://air.example/v3/sensors/1?page=2",
        "secret-key",
        30.0,
    )


def test_resumed_fetch_stores_each_response_once_when_sensors_are_added(make, layer):
    sensors = make.frame("sensor_id bigint", [(n,) for n in range(30)])

    def fetch_all(responses_by_sensor):
        feed = LiveFeed(
            make_stub_service(responses_by_sensor), None, layer, requests_per_wave=10
        )
        return feed.sensor_responses(sensors)

    (last_batch_sensor_id,) = sensors.filter("pmod(xxhash64(sensor_id), 3) = 2").first()
    with pytest.raises(Exception, match="status 401"):
        fetch_all(
            {
                n: [HttpResponse(401) if n == last_batch_sensor_id else OK_RESPONSE]
                for n in range(30)
            }
        )
    stored_count = layer.read("sensor_responses").count()

    sensors = make.frame("sensor_id bigint", [(n,) for n in range(41)])
    resumed_df = fetch_all({n: [HttpResponse(404)] for n in range(41)})
    assert rows(resumed_df, "sensor_id") == rows(sensors)
    assert 0 < stored_count == resumed_df.filter("status = 200").count()
    assert resumed_df.select("response_id").distinct().count() == 41
    assert fetch_all({}).count() == 41


def test_rate_limited_page_fails_load_and_rerun_completes_it(make, layer):
    def send_three_pages(limited: str | None, _, parameters):
        page = parameters["page"]
        readings = [make_api_reading(int(page), float(page))] if page != "4" else []
        return (
            HttpResponse(429) if page == limited else HttpResponse(200, body(*readings))
        )

    def load(limited: str | None):
        feed = make_live_feed(
            layer.sublayer("landing"), partial(send_three_pages, limited)
        )
        stations_df = make.table("locations", [make_station_with_sensors(1, 7)])
        return Ingest(feed, layer, RUN_TIME, strict=not limited).measurements(
            "overwrite", stations_df
        )

    with pytest.raises(RateLimitError, match="'page': 2"):
        load(limited="2")
    assert layer.table_names() == []
    assert rows(load(limited=None), "value") == [(1.0,), (2.0,), (3.0,)]
    successful_df = (
        layer.sublayer("landing").read("measurement_pages").filter("status = 200")
    )
    assert rows(successful_df, "page") == [(1,), (2,), (3,), (4,)]


def test_station_pagination_resumes_from_failed_page_per_connection(layer):
    def send_with_failures(endpoint, parameters):
        return (
            HttpResponse(503)
            if parameters["page"] in ("2", "4")
            else small_world(endpoint, parameters)
        )

    make_live_feed(layer, send_with_failures).location_pages(155)
    successful_df = make_live_feed(layer).location_pages(155).filter("status = 200")
    assert rows(successful_df, "page") == [(n,) for n in range(1, 9)]


def test_excessive_retry_after_fails_instead_of_sleeping(make):
    service = make_stub_service(
        {1: [HttpResponse(429, retry_after="999999999"), OK_RESPONSE]}
    )
    with pytest.raises(Exception, match="asks for a pause of 999999999 seconds"):
        fetch_sensor_responses(make, service, [1]).collect()
    assert rows(
        fetch_sensor_responses(make, replace(service, optional=True), [1]), "status"
    ) == [(429,)]


def test_requests_use_configured_page_size_zoom_and_date_range(make, layer):
    def echo_parameters(_, parameters):
        return HttpResponse(
            200, json.dumps({"address": {"city": parameters.get("zoom")}} | parameters)
        )

    feed = replace(
        make_live_feed(layer.sublayer("landing"), echo_parameters), page_size=7, zoom=14
    )
    assert json.loads(feed.location_pages(155).first().body)["limit"] == "7"
    coordinates_df = make.frame("latitude double, longitude double", [(1, 1)])
    assert rows(feed.geocode_responses(coordinates_df), "address.city") == [("14",)]

    ingest = Ingest(feed, layer, RUN_TIME, page_size=9)
    stations_df = make.table("locations", [make_station_with_sensors(1, 7)])
    for days in (800, 7):
        ingest.backfill(RUN_TIME - timedelta(days=days), RUN_TIME, stations=stations_df)
    backfill_layers = [
        feed.landing.sublayer(name) for name in feed.landing.entries() if "span" in name
    ]
    sent_requests = [
        json.loads(backfill_layer.read("measurement_pages").first().body)
        for backfill_layer in backfill_layers
    ]
    actual = [
        (request["datetime_from"][:10], request["limit"]) for request in sent_requests
    ]
    assert actual == [("2022-05-07", "9"), ("2024-07-08", "9")]


def test_geocoding_reuses_cached_results_from_previous_runs(make, layer):
    def make_coordinates(*latitudes: float):
        latitudes_df = make.frame(
            "latitude double", [(latitude,) for latitude in latitudes]
        )
        return latitudes_df.withColumn("longitude", lit(0.0))

    def send_renamed_city(endpoint, parameters):
        return HttpResponse(200, json.dumps({"address": {"city": "Asked again"}}))

    LiveFeed.for_run(*make_services(), layer, 155, RUN_TIME).geocode_responses(
        make_coordinates(1, 2, 4)
    )
    feed = LiveFeed.for_run(
        *make_services(send_renamed_city), layer, 155, RUN_TIME + timedelta(days=1)
    )
    feed.geocode_responses(make_coordinates(1, 2, 3))
    stored_rows = rows(
        feed.landing.read("geocode_responses"), "latitude", "address.city"
    )
    assert stored_rows == [(1, "Asked again"), (2, "City 2"), (3, "Asked again")]


def test_incremental_load_starts_after_stored_days(make, layer):
    def echo_start_time(endpoint, parameters):
        reading = make_api_reading(50, 1.0)
        reading["parameter"]["units"] = parameters["datetime_from"]
        return HttpResponse(200, body(reading) if parameters["page"] == "1" else body())

    existing_dataset = make.dataset(
        locations=[make_station_with_sensors(1, 1, 2, 3)],
        sensors=[{"sensor_id": 2, "parameter_name": "o3"}],
        measurements=[make_reading(1, 0, 5.0), make_reading(1, 400, 5.0)],
    )
    run_staging_models(existing_dataset, layer)
    feed = make_live_feed(layer.sublayer("landing"), echo_start_time)
    ingest = Ingest(feed, layer, RUN_TIME, strict=True, only_new_days=True)
    assert rows(ingest.measurements().filter("value = 1"), "sensor_id", "units") == [
        (1, "2024-03-02T00:00:00+00:00"),
        (3, "2024-01-15T00:00:00+00:00"),
    ]
    with pytest.raises(ValueError, match="would drop"):
        ingest.measurements("overwrite")
