"""Tests for the five reports against hand-calculated results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from airshed.analytics import reports
from airshed.operators.readings import ReportWindow
from tests.building import NAN, RUN_TIME, make_reading
from tests.comparing import rows


@pytest.fixture
def sums(make):
    """Return a factory that builds station sums from values by city, with one station per city."""

    def build_station_sums(values_by_city: dict[str | None, list]):
        network = make.network(
            {n: (city, "State") for n, city in enumerate(values_by_city)}
        )
        readings = [
            make_reading(station_id, day_offset, value)
            for station_id, values in enumerate(values_by_city.values())
            for day_offset, value in enumerate(values)
        ]
        return network.station_sums(make.table("measurements", readings), "city")

    return build_station_sums


def test_readings_are_rounded_before_averaging_in_rank_but_not_band_reports(sums):
    sums_df = sums({"A": [1.004, 1.004, 1.014]})
    assert rows(reports.pollution_rank(sums_df, "city"), "avg_pm25") == [
        (Decimal("1.00"),)
    ]
    assert rows(reports.aqi_bands(sums_df, "city"), "avg_pm25") == [(Decimal("1.01"),)]


def test_means_equal_after_rounding_tie_only_in_band_report(sums):
    sums_df = sums({"A": [10.0, 10.0, 10.01], "B": [10.0], "C": [5.0]})
    by_exact_mean = rows(
        reports.pollution_rank(sums_df, "city"), "city", "pollution_rank"
    )
    by_rounded_mean = rows(reports.aqi_bands(sums_df, "city"), "city", "pollution_rank")
    assert by_exact_mean == [("A", 1), ("B", 2), ("C", 3)]
    assert by_rounded_mean == [("A", 1), ("B", 1), ("C", 3)]


def test_city_with_only_null_values_ranks_first_and_is_hazardous(sums):
    sums_df = sums({"A": [10.0, None, NAN], "Silent": [None], None: [-3.0]})
    bands_df = reports.aqi_bands(sums_df, "city")
    assert rows(bands_df) == [
        ("A", 10, 3, "Moderate", 2, 2),
        ("Silent", None, 1, "Hazardous", 6, 1),
        (None, -3, 1, "Good", 1, 3),
    ]


def test_equal_stddevs_tie_and_nulls_rank_last(sums):
    values_by_city = {"A": [0.1, 0.2, 0.3], "B": [900.3, 900.1, 900.2], "C": [7.0, 7.0]}
    values_by_city |= {"D": [1.0], "E": [NAN]}
    ranked_df = reports.variability_rank(sums(values_by_city), "city")
    assert rows(ranked_df, "city", "pm25_stddev", "variability_rank") == [
        ("A", Decimal("0.10"), 1),
        ("B", Decimal("0.10"), 1),
        ("C", 0, 3),
        ("D", None, 4),
        ("E", None, 4),
    ]


def test_reports_are_sorted_by_rank_then_place_with_nulls_last(sums):
    ranked_df = reports.pollution_rank(
        sums({None: [5.0], "b": [5.0], "B": [5.0], "z": [9.0]}), "city"
    )
    sorted_df = reports.in_report_order(ranked_df, "pollution_rank", "city")
    assert [row.city for row in sorted_df.collect()] == ["z", "B", "b", None]


def test_same_name_cities_are_grouped_and_unmatched_readings_are_dropped(make):
    network = make.network(
        {1: ("Salem", "East"), 2: ("Salem", "West"), 3: ("Salem ", "West")}
    )
    readings = [
        make_reading(1, 0, 1.0),
        make_reading(2, 0, 3.0),
        make_reading(3, 0, 5.0),
        make_reading(9, 0, 99.0),
    ]
    readings += [
        make_reading(1, 1, 99.0, location_id=2),
        make_reading(1, 2, 99.0, location_id=None),
    ]
    sums_df = network.station_sums(make.table("measurements", readings), "city")
    assert rows(reports.mean_by_place(sums_df, "city")) == [
        ("Salem", 2, 2),
        ("Salem ", 5, 1),
    ]


def test_report_window_includes_cutoff_and_has_no_upper_bound(make):
    period_ends = [
        "2024-01-14T23:59:59Z",
        "2024-01-15T00:00:00Z",
        "2031-01-01T00:00:00Z",
        None,
    ]
    readings = [
        make_reading(1, n, float(n), period_datetime_to=end)
        for n, end in enumerate(period_ends)
    ]
    readings += [make_reading(1, 9, 9.0, parameter_name="PM25")]
    selected_df = ReportWindow(RUN_TIME).select(make.table("measurements", readings))
    assert rows(selected_df, "value") == [(1.0,), (2.0,)]


def test_filtering_sentinel_values_changes_city_ranking(make):
    network = make.network({1: ("A", "S"), 2: ("B", "S"), 3: ("C", "S")})
    readings = [
        make_reading(1, 0, 50.0),
        make_reading(1, 1, -999.0),
        make_reading(1, 2, NAN),
    ]
    readings += [make_reading(2, 0, 10.0), make_reading(3, 0, 9999.0)]
    ranked_df = reports.cleaned_city_rank(make.table("measurements", readings), network)
    assert rows(ranked_df) == [
        ("A", 50, 1, 1, 3),
        ("B", 10, 0, 2, 2),
        ("C", None, 1, 3, 1),
    ]


def test_cleaned_and_raw_rankings_match_when_all_readings_are_valid(make):
    network = make.network({1: ("A", "S"), 2: ("B", "S")})
    readings_df = make.table(
        "measurements", [make_reading(1, 0, 1.004), make_reading(2, 0, 1.001)]
    )
    ranked_df = reports.cleaned_city_rank(readings_df, network)
    assert rows(ranked_df) == [("A", 1, 0, 1, 1), ("B", 1, 0, 1, 1)]
