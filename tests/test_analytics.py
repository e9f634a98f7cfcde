"""Edge-case tests for the analytics functions, with hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from airshed.analytics import extraction, history, pollutants, sensors
from airshed.schemas import SERVICE_RESPONSES
from tests.building import (
    FIRST_DAY,
    NAN,
    body,
    day,
    make_reading,
    record,
    make_response,
)
from tests.comparing import rows


def march_date(day_number: int) -> date:
    return date(2024, 3, 1) + timedelta(days=day_number - 1)


def make_daily_series(make, values, sensor: int = 1):
    """Build a table with one reading per day from 1 March; ``...`` marks a day with no reading."""
    input_rows = [
        make_reading(sensor, n, value)
        for n, value in enumerate(values)
        if value is not ...
    ]
    return make.table("measurements", input_rows)


def make_location_record(
    record_id: int, day_offset: float, latitude: float | None, **overrides
) -> dict:
    return {
        "record_id": record_id,
        "fetched_at": FIRST_DAY + timedelta(days=day_offset),
        "location_id": 1,
        "coordinates": {"latitude": latitude, "longitude": 0.0},
    } | overrides


def test_outages_can_span_months_or_be_ongoing(make):
    values = (
        [1.0, None, NAN, 2.0]
        + [2.0] * 26
        + [-1.0, ..., 9999.0, 3.0, 3.0, ..., ..., ..., 4.0]
    )
    actual = sensors.find_outages(
        make_daily_series(make, values), last_day=march_date(38)
    )
    assert rows(actual) == [
        (1, march_date(31), march_date(33), 3, False),
        (1, march_date(36), march_date(38), 3, True),
    ]


def test_completeness_counts_distinct_dates_from_sensor_start(make):
    start_times = {1: day(29.5), 2: None, 3: day(200)}
    sensor_rows = [
        {"sensor_id": n, "first_updated_utc": start} for n, start in start_times.items()
    ]
    sensors_df = make.table("sensors", sensor_rows)
    readings = make.table(
        "measurements", [make_reading(1, n, 1.0) for n in (28, 30, 30.5, 45)]
    )
    actual = sensors.completeness(
        sensors_df, readings, march_date(1), date(2024, 4, 10)
    )
    assert rows(
        actual, "sensor_id", "month_start", "expected_days", "observed_days"
    ) == [
        (1, march_date(1), 2, 1),
        (1, march_date(32), 10, 0),
        (2, march_date(1), 31, 0),
        (2, march_date(32), 10, 0),
    ]


def test_missing_day_ends_stuck_run(make):
    values = [0.0] * 4 + [5.0, 5.0, ..., 5.0, 5.0] + [0.0] * 5
    assert rows(sensors.find_stuck_runs(make_daily_series(make, values))) == [
        (1, march_date(1), march_date(4), 4, 0.0),
        (1, march_date(10), march_date(14), 5, 0.0),
    ]


def test_spike_must_exceed_five_times_median_of_at_least_seven_days(make):
    at_threshold = make_daily_series(make, [0.7] * 4 + [3.5] + [0.7] * 4)
    above_threshold = make_daily_series(make, [0.6] * 4 + [3.51] + [0.8] * 4, sensor=2)
    too_few_days = make_daily_series(
        make, [0.7] * 6 + [99.0] + [...] * 7 + [0.7], sensor=3
    )
    actual = sensors.find_spikes(
        at_threshold.union(above_threshold).union(too_few_days)
    )
    assert rows(actual) == [(2, march_date(5), 3.51, 0.7, 8)]


def test_interpolates_only_short_gaps(make):
    filled = sensors.fill_gaps(
        make_daily_series(make, [0.0, ..., None, ..., 8.0] + [...] * 4 + [1.0])
    )
    assert [row[1:] for row in rows(filled, "day", "value", "origin")] == [
        (0.0, "observed"),
        *[(value, "filled") for value in (2.0, 4.0, 6.0)],
        (8.0, "observed"),
        *[(None, "missing")] * 4,
        (1.0, "observed"),
    ]


def test_peer_agreement_excludes_own_reading(make):
    colocated = [
        make_reading(n, 0, value, location_id=1)
        for n, value in enumerate([1.0, 2.0, 6.0])
    ]
    actual = sensors.peer_agreement(
        make.table("measurements", [*colocated, make_reading(1, 1, 9.0)])
    )
    assert rows(actual) == [
        (1, 0, 1, 1, 4, 3),
        (1, 1, 1, 2, 3.5, 1.5),
        (1, 2, 1, 6, 1.5, 4.5),
    ]


def test_correlation_is_null_for_constant_pollutant(make):
    values = {
        "pm25": [1.0, 2.0, 3.0],
        "o3": [0.1 + 0.2, 0.3, 0.3],
        "no2": [6.0, 4.0, 2.0],
    }
    records = [
        record(
            10 * sensor + n, sensor, n, value, location_id=1, parameter={"name": name}
        )
        for sensor, (name, series) in enumerate(values.items())
        for n, value in enumerate(series)
    ]
    pivoted = pollutants.pivot_pollutants(make.table("reading_records", records))
    actual = pollutants.correlation_with_pm25(
        pivoted, make.network({1: ("A", None)}).locations
    )
    assert rows(actual) == [(None, "no2", 3, 1, -1), (None, "o3", 3, 1, None)]


def test_request_ends_at_first_non_rate_limited_response(make):
    attempts_by_sensor = {
        1: [
            (429, "30", None),
            (429, "soon", None),
            (200, None, body()),
            (429, "5", None),
        ],
        2: [(None, None, None), (200, None, body())],
        3: [(200, None, "[]")],
        4: [(429, "1234567890", None)],
    }
    input_rows = [
        make_response(
            10 * sensor + n, text, status, sensor_id=sensor, retry_after=retry_after
        )
        for sensor, attempts in attempts_by_sensor.items()
        for n, (status, retry_after, text) in enumerate(attempts)
    ]
    dataset = make.dataset(sensor_responses=input_rows + input_rows)
    responses = extraction.union_responses(*map(dataset.read, SERVICE_RESPONSES))
    actual = extraction.request_outcomes(responses)
    assert rows(actual.drop("source", "page")) == [
        (1, 3, 40, 200, "ok", False),
        (2, 1, 0, None, "failed", True),
        (3, 1, 0, 200, "bad_body", False),
        (4, 1, 10, 429, "rate_limited", False),
    ]


def test_reverting_to_earlier_values_creates_new_station_version(make):
    records = [
        make_location_record(9, 0, 1.0),
        make_location_record(1, 1, 1.0),
        make_location_record(2, 2, 7.0),
        make_location_record(3, 2, NAN),
    ]
    records += [
        make_location_record(4, 3, None),
        make_location_record(5, 4, 1.0),
        make_location_record(6, 5, 2.0, location_id=None),
    ]
    versions = history.build_station_history(
        make.table("location_records", records)
    ).orderBy("version")
    actual = versions.toArrow().to_pydict()
    start_times = [FIRST_DAY + timedelta(days=days) for days in (0, 2, 4)]
    assert (actual["version"], actual["latitude"]) == ([1, 2, 3], [1.0, None, 1.0])
    assert (actual["valid_from"], actual["valid_to"]) == (
        start_times,
        [*start_times[1:], None],
    )


def test_as_of_join_uses_latest_valid_position_at_reading_start(make):
    records = [
        make_location_record(1, 1, 10.0),
        make_location_record(2, 1, 11.0),
        make_location_record(3, 2, NAN),
        make_location_record(4, 3.5, 12.0),
    ]
    readings = [make_reading(1, n, 0.0) for n in range(5)] + [
        make_reading(2, 4, 0.0, location_id=None)
    ]
    actual = history.join_positions_as_of(
        make.table("measurements", readings),
        make.table(
            "location_records",
            [*records, *records, make_location_record(5, 0, 99.0, location_id=None)],
        ),
    )
    sorted_rows = rows(actual, "sensor_id", "period_datetime_from", "latitude")
    assert [latitude for *_, latitude in sorted_rows] == [
        None,
        11.0,
        11.0,
        11.0,
        12.0,
        None,
    ]


def test_reverted_value_and_station_change_count_as_corrections(make):
    records = [
        record(n, 1, 136, value, hour=24 * n)
        for n, value in [(0, 5.0), (1, 9.0), (10, 5.0)]
    ]
    records += [
        record(20, 2, 136, 5.0),
        record(21, 2, 136, 5.0, hour=72, location_id=9),
    ]
    actual = extraction.arrival_delays(make.table("reading_records", records + records))
    assert rows(actual) == [(0, 2, 0), (3, 0, 1), (10, 0, 1)]


def test_unchanged_refetch_does_not_count_as_correction(make):
    # The reading starts one day before the run time; `hour` is an offset from the run time.
    records = [
        record(n, 1, 135, value, hour=24 * n)
        for n, value in enumerate([NAN, None, 5.0, 5.0])
    ]
    actual = extraction.arrival_delays(make.table("reading_records", records))
    assert rows(actual) == [(1, 1, 0), (3, 0, 1)]
