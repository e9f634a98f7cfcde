"""Tests for column expressions, checked against plain Python and hand-computed results."""

from __future__ import annotations

import json
import random
import statistics
from datetime import UTC, date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, struct

from airshed.functions import aqi, exact, geo, payloads, times
from airshed.operators.readings import ReportWindow, sum_readings
from airshed.schemas import ADDRESS
from tests.building import INF, NAN, DataFactory


def x():
    return col("x")


def evaluate(make: DataFactory, data_type: str, inputs, expression) -> list:
    df = make.frame(f"x {data_type}", [(value,) for value in inputs])
    return df.select(expression.alias("y")).toArrow()["y"].to_pylist()


def round_half_up(value: Decimal, places: int) -> Decimal:
    return value.quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)


# Doubles of varying magnitude, short decimals, and rounding ties at 10 decimal places.
READINGS = st.one_of(
    st.floats(-1e12, 1e12),
    st.decimals(-2000, 2000, places=3).map(float),
    st.integers(-(10**13), 10**13).map(lambda unscaled: float(f"{unscaled}5e-11")),
)


@settings(max_examples=15, deadline=None, database=None)
@given(st.lists(READINGS, min_size=100, max_size=200))
def test_split_value_matches_decimal_arithmetic(spark, values):
    parts = struct(
        *[column.alias(name) for name, column in exact.split_value(x()).items()]
    )
    actual = evaluate(DataFactory(spark, None), "double", values, parts)
    for value, part in zip(values, actual, strict=True):
        expected = round_half_up(Decimal(repr(value)), 10)
        assert Decimal(part["cents"]).scaleb(-2) == round_half_up(expected, 2)
        assert (
            Decimal(part["cents"]).scaleb(-2) + Decimal(part["rest"]).scaleb(-10)
            == expected
        )


def test_rounds_half_away_from_zero_despite_floating_point_error(make):
    values = [1.005, -2.675, 9.004999999999999, -0.0, None, NAN, INF, -INF]
    cents = evaluate(make, "double", values, exact.split_value(x())["cents"])
    assert cents == [101, -268, 901, 0, None, None, None, None]


def test_mean_and_stddev_match_exact_statistics(make):
    rng = random.Random(1)
    groups = {
        group: [round(rng.gauss(mu, 3), 3) for _ in range(rng.randint(2, 40))]
        for group, mu in enumerate([-999, -2, 0, 12, 9999, 3e9])
    }
    df = make.frame(
        "g int, value double", [(g, v) for g, vs in groups.items() for v in vs]
    )
    actual = sum_readings(df, ["g"], exact.sum_squares()).select(
        "g", exact.mean(), exact.mean_of_rounded(), exact.stddev_of_rounded()
    )
    for group, mean, mean_of_rounded, stddev in actual.collect():
        decimals = [Decimal(repr(value)) for value in groups[group]]
        rounded = [round_half_up(value, 2) for value in decimals]
        assert mean == round_half_up(statistics.mean(decimals), 10)
        assert mean_of_rounded == round_half_up(statistics.mean(rounded), 10)
        assert stddev == round_half_up(statistics.stdev(rounded), 10)


def test_aqi_category_upper_bounds_are_inclusive(make):
    bounds = [Decimal(text) for text in ("9.00", "35.40", "55.40", "125.40", "225.40")]
    values = [
        Decimal(-5),
        *bounds,
        *[bound + Decimal("0.01") for bound in bounds],
        None,
    ]
    ordinals = evaluate(make, "decimal(18,2)", values, aqi.aqi_category_order(x()))
    assert ordinals == [1, 1, 2, 3, 4, 5, 2, 3, 4, 5, 6, 6]
    names = evaluate(make, "double", [35.4, 35.400001], aqi.aqi_category(x()))
    assert names == ["Moderate", "Unhealthy for Sensitive Groups"]


def test_parses_supported_timestamp_formats_to_utc(make):
    texts = ["2024-03-10T02:30:00Z", "2024-03-09T21:30:00-05:00", "2024-03-10 02:30:00"]
    expected = datetime(2024, 3, 10, 2, 30, tzinfo=UTC)
    actual = evaluate(make, "string", [*texts, None], times.parse_timestamp(x()))
    assert actual == [expected, expected, expected, None]
    dates = evaluate(make, "string", [*texts, "2024-03-10"], times.utc_date(x()))
    assert dates == [date(2024, 3, 10)] * 4


@pytest.mark.parametrize("text", ["", "12:30", "15/01/2024", "2024-13-01T00:00:00Z"])
def test_malformed_timestamp_raises(make, text):
    with pytest.raises(Exception, match="unreadable time text"):
        evaluate(make, "string", [text], times.parse_utc_ntz(x()))


def test_month_subtraction_uses_utc_calendar(make):
    run_times = [datetime(2023, 12, 1, 10) + timedelta(days=n) for n in range(400)]
    cutoffs = [
        ReportWindow(run_time.replace(tzinfo=UTC)).cutoff.replace(tzinfo=None)
        for run_time in run_times
    ]
    assert (
        evaluate(make, "timestamp_ntz", run_times, times.subtract_months(x(), 6))
        == cutoffs
    )
    tokyo_time = datetime(2024, 9, 1, 1, tzinfo=timezone(timedelta(hours=9)))
    assert ReportWindow(tokyo_time).cutoff == datetime(2024, 2, 29, 16, tzinfo=UTC)


def test_run_time_must_be_timezone_aware():
    with pytest.raises(ValueError, match="time zone"):
        ReportWindow(datetime(2024, 7, 15))


def test_timezone_falls_back_to_utc_unless_exact_iana_name(make, spark):
    names = [
        "Europe/Oslo",
        "EST",
        "europe/oslo",
        "+02:00",
        "PST",
        "SystemV/EST5",
        "",
        None,
    ]
    zones = evaluate(make, "string", names, times.zone_or_utc(x(), spark))
    assert zones == ["Europe/Oslo", "America/Panama"] + ["UTC"] * 6


def test_strict_json_requires_single_complete_value(make):
    # Synthetic malformed response bodies.
    malformed = [
        "",
        "<html>",
        '{"a":1',
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1}{"a":2}',
        "{'a':1}",
    ]
    malformed += ['{"a":NaN}', '{"b":[oops],"a":1}', '[{"a":1}]', "null", None]
    valid = [' {"a":1}\n', '{"a":1,"new":[{}]}', '{"a":"text"}', "{}"]
    parse_expr = payloads.parse_strict_json(x(), "struct<a: int>")
    parsed = evaluate(make, "string", malformed + valid, parse_expr)
    assert parsed == [None] * len(malformed) + [
        {"a": 1},
        {"a": 1},
        {"a": None},
        {"a": None},
    ]


@pytest.mark.parametrize(
    "data_type", ["struct<a: int, b: array<struct<c: string>>>", "variant"]
)
def test_strict_json_matches_python_parser_on_truncated_and_trailing_data(
    make, data_type
):
    # The malformed inputs are synthetic.
    rng = random.Random(8)
    valid = [
        '{"a":1,"b":[{"c":"x]},"},{}]}',
        '{"a":"text","b":7,"d":[[1],{"e":null}]}',
        "{}",
    ]
    fragments = [
        *',:[]{}" 1',
        ',"meta":{}',
        ',"complete":true}',
        '],"x":[',
        ",null",
        "<html>",
        *valid,
    ]
    texts = [text[:end] for text in valid for end in range(len(text) + 1)]
    for text in rng.choices(texts + valid * 20, k=3000):
        texts.append(text + "".join(rng.choices(fragments, k=rng.randint(1, 3))))

    def is_valid_json(text: str) -> bool:
        try:
            return isinstance(
                json.loads(text), object if data_type == "variant" else dict
            )
        except ValueError:
            return False

    accepted = evaluate(
        make, "string", texts, payloads.parse_strict_json(x(), data_type).isNotNull()
    )
    assert dict(zip(texts, accepted, strict=True)) == {
        text: is_valid_json(text) for text in texts
    }


def test_clean_sensor_list_drops_invalid_entries_and_extra_fields(make):
    entries = [
        {"id": 7, "name": "µ\n", "more": 1},
        {"name": "x"},
        "spare",
        {"id": None},
        [3],
    ]
    entries += [{"id": 0}, None, {"id": 7, "name": "again"}, {"id": 2**62}]
    json_strings = [
        json.dumps(entries),
        '{"id":1}',
        json.dumps('[{"id":1}]'),
        "[",
        None,
    ]
    cleaned = payloads.clean_sensor_list(payloads.parse_strict_json(x(), "variant"))
    valid_entries = (
        '{"id":7,"name":"µ\\n"},{"id":0,"name":null},{"id":7,"name":"again"}'
    )
    expected = f'[{valid_entries},{{"id":{2**62},"name":null}}]'
    assert evaluate(make, "string", json_strings, cleaned) == [
        expected,
        "[]",
        "[]",
        "[]",
        "[]",
    ]


def test_parse_sensor_list_skips_null_ids_and_malformed_json(make):
    json_strings = ['[{"id":0},{"id":null},4,{"id":5}]', "[]", '[{"id":1}', None]
    ids = evaluate(make, "string", json_strings, payloads.parse_sensor_list(x())["id"])
    assert ids == [[0, 5], [], None, None]


def test_resolve_city_uses_first_non_empty_locality(make):
    addresses = [
        {"city": "", "town": "T", "county": "C"},
        {"county": "C"},
        {"county": ""},
    ]
    addresses += [{"city": " ", "village": "V"}, {"state": "S"}, None]
    cities = evaluate(make, ADDRESS, addresses, geo.resolve_city(x()))
    assert cities == ["T", "C", "", " ", None, None]


def test_coordinate_keys_round_half_away_from_zero(make):
    latitudes = [47.606215, -47.606215, 47.606204, NAN, INF, None]
    key = geo.coordinate_key(x(), lit(1.0))
    actual = evaluate(
        make, "double", latitudes, array(key["latitude"], key["longitude"])
    )
    assert actual == [[47.60622, 1], [-47.60622, 1], [47.6062, 1]] + [[None, None]] * 3


def test_distance_handles_antimeridian_and_antipodal_points(make):
    distance = geo.distance_m(lit(0.0), lit(179.5), lit(0.0), x())
    assert evaluate(make, "double", [179.5, -179.5, -0.5], distance) == [
        0,
        111_195,
        20_015_087,
    ]
