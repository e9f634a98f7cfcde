"""Tests that sketches and samples match exact results within their documented error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from airshed.analytics import estimates
from airshed.operators.readings import SensorNetwork
from airshed.plans import estimates as plans
from airshed.plans import shared_sql as sql
from airshed.plans.setting import read_recent_pm25
from airshed.sources.dataset import Dataset
from tests.building import INF, NAN, make_reading
from tests.comparing import open_duckdb, rows


@pytest.fixture(scope="module")
def data_dir(data_root) -> str:
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def duck(data_dir):
    return open_duckdb(data_dir)


def aggregate_by_state_and_month(duck, aggregates: str, from_clause: str) -> dict:
    result_rows = duck.sql(f"""
        SELECT state, month_start, {aggregates}
        FROM (SELECT *, {sql.READING_MONTH} AS month_start {from_clause})
        GROUP BY GROUPING SETS ((state, month_start), (state))""")
    return {
        (state, month): metrics for state, month, *metrics in result_rows.fetchall()
    }


def test_approx_percentiles_are_observed_values_within_rank_error(
    spark, data_dir, duck
):
    readings = sql.enriched_readings("parameter_name = 'pm25' AND isfinite(value)")
    exact = aggregate_by_state_and_month(
        duck, "list(value ORDER BY value)", f"FROM {readings}"
    )
    actual = plans.approx_state_percentiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for state, month, count, *percentiles in actual:
        (values,) = exact[state, month]
        assert count == len(values)
        for quantile, value in zip((0.5, 0.9, 0.98), percentiles, strict=True):
            min_rank = bisect_left(values, value) + 1
            max_rank = bisect_right(values, value)
            tolerance = count / 200
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance - 1 <= quantile * count <= max_rank + tolerance + 1
            )


def test_active_counts_are_within_five_percent(spark, data_dir, duck):
    exact = aggregate_by_state_and_month(
        duck,
        "count(*), count(DISTINCT sensor_id), count(DISTINCT location_id)",
        "FROM measurements LEFT JOIN locations USING (location_id) WHERE isfinite(value)",
    )
    actual = plans.approx_active_sensors(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for state, month, count, *active_counts in actual:
        assert count == exact[state, month][0]
        assert active_counts == pytest.approx(exact[state, month][1:], rel=0.05, abs=2)


def test_sketches_handle_non_finite_values_and_null_locations(make):
    input_rows = [
        make_reading(1, 0, -5.0),
        make_reading(1, 1, NAN),
        make_reading(1, 2, INF),
        make_reading(1, 40, 3.0),
    ]
    readings = make.table(
        "measurements", [*input_rows, make_reading(0, 0, 1.0, location_id=None)]
    )
    network = make.network({1: ("A", "S")})
    counts = estimates.estimate_active_counts(
        estimates.activity_sketches(readings, network.locations)
    )
    all_time = counts.filter("month_start IS NULL")
    assert rows(all_time) == [("S", None, 2, 1, 1), (None, None, 1, 1, 0)]
    percentiles = estimates.state_percentiles(readings, network).filter(
        "month_start IS NULL"
    )
    assert rows(percentiles) == [("S", None, 2, -5.0, 3.0, 3.0)]


def test_per_state_sample_is_uniform_and_has_expected_size(spark, data_dir, duck):
    sample = plans.sample_readings_per_state(spark, data_dir).toArrow()
    duck.register("drawn", sample)
    state_stats = duck.sql(f"""
        SELECT count(*), any_value(state_rows),
               list(by_value ORDER BY by_value) FILTER (state_rows IS NOT NULL),
               list(by_time ORDER BY by_time) FILTER (state_rows IS NOT NULL)
        FROM (SELECT *, cume_dist() OVER (PARTITION BY state ORDER BY value, sensor_id) AS by_value,
                     cume_dist() OVER (PARTITION BY state ORDER BY period_datetime_from) AS by_time
              FROM {sql.enriched_readings()}) everything
        LEFT JOIN drawn USING (sensor_id, period_datetime_from)
        GROUP BY everything.state""").fetchall()
    assert sample.num_rows == sum(min(size, 200) for size, *_ in state_stats)
    for size, reported_size, *distributions in state_stats:
        assert reported_size == size
        for cdf_values in distributions:
            assert len(cdf_values) == min(size, 200)
            if size > 200:
                assert cdf_values == pytest.approx(
                    [n / 200 for n in range(1, 201)], abs=0.2
                )


def test_sample_is_independent_of_row_order(spark, data_root):
    dataset = Dataset(spark, f"{data_root}/sf0.01")

    def get_sampled_keys(readings, seed=0):
        sample = estimates.sample_per_state(
            readings, SensorNetwork.of(dataset), 20, seed
        )
        return rows(sample, "sensor_id", "period_datetime_from")

    readings = read_recent_pm25(dataset)
    assert (
        get_sampled_keys(readings)
        == get_sampled_keys(readings.repartition(7))
        != get_sampled_keys(readings, seed=1)
    )
