"""Tests for the ML models using reference solutions, holdout accuracy and injected faults."""

from __future__ import annotations

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import col, lit, when

from airshed.learning import effects, faults, forecasting, imputation, profiles
from airshed.plans import learning as plans
from airshed.sources.dataset import Dataset
from tests.building import NAN, day, make_reading
from tests.comparing import rows

SPLIT_DATE = date(2024, 4, 10)


def generate_sensor_values(
    sensors: int = 12, days: int = 60, seed: int = 0
) -> np.ndarray:
    """Generate daily values from a shared, slowly varying weather signal plus per-sensor bias and noise."""
    rng = np.random.default_rng(seed)
    weather = np.convolve(rng.normal(0, 0.3, days + 3), np.ones(4), "valid")
    bias = rng.normal(3.2, 0.3, (sensors, 1))
    noise = rng.normal(0, 0.05, (sensors, days))
    return np.exp(bias + weather + noise).round(2)


def make_input_tables(make, values: np.ndarray):
    readings = [
        make_reading(int(s), int(n), value) for (s, n), value in np.ndenumerate(values)
    ]
    edge_cases = [
        make_reading(99, 0, NAN),
        make_reading(99, 1, -999.0),
        make_reading(98, 3, 5.0, location_id=None),
    ]
    network = make.network({n: (f"City {n % 2}", "State") for n in range(len(values))})
    return make.table("measurements", readings + edge_cases), network.locations


def compute_rmsle(predicted, actual) -> float:
    return float(np.sqrt(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2)))


@pytest.fixture
def exported(spark, data_root):
    dataset = Dataset(spark, f"{data_root}/sf0.01")
    return dataset.read("measurements"), dataset.read("locations")


def test_station_effects_match_direct_least_squares_fit(make, tiny_tasks):
    rng = np.random.default_rng(2)
    # Connected components: a chain of stations overlapping by one date, a pair, and an isolated station.
    components = [
        [
            (s, d)
            for s in range(12)
            for d in range(2 * s, 2 * s + 3)
            for _ in range(1 + s % 3)
        ],
        [(s, d) for s in (20, 21) for d in range(40, 44)],
        [(30, 50), (30, 51)],
    ]
    readings, expected = [], {}
    for station_days in components:
        values = rng.uniform(1, 80, len(station_days))
        for (station, day_offset), value in zip(station_days, values, strict=True):
            readings.append(
                make_reading(len(readings), day_offset, value, location_id=station)
            )
        (stations, s), (_, d) = (
            np.unique(column, return_inverse=True)
            for column in np.array(station_days).T
        )
        design_matrix = np.hstack([np.eye(s.max() + 1)[s], np.eye(d.max() + 1)[d]])
        coefficients = np.linalg.lstsq(design_matrix, np.log(values), rcond=None)[0]
        levels = np.exp(
            coefficients[: len(stations)] + coefficients[len(stations) :][d].mean()
        )
        expected |= dict(zip(stations.tolist(), levels, strict=True))
    readings += [
        make_reading(900, 0, 0.0, location_id=0),
        make_reading(31, 0, 7.0),
        make_reading(32, 0, 7.0),
    ]

    states = {n: (None, "S") for n in expected} | {
        31: (None, "Other"),
        32: (None, None),
    }
    locations_df = make.network(states).locations
    effects_df = effects.fit_station_effects(
        make.table("measurements", readings), locations_df
    )
    assert dict(rows(effects_df, "location_id", "adjusted_level")) == pytest.approx(
        expected | {31: 7.0}
    )


def test_forecast_outperforms_previous_day_baseline(exported, layer, tmp_path):
    model_path = tmp_path / "model"
    forecast_df = forecasting.forecast_next_day(
        *exported, plans.SCORED_FROM, str(model_path), layer
    )
    forecast_pdf = forecast_df.toPandas()
    rmsle = compute_rmsle(forecast_pdf.predicted, forecast_pdf.actual)
    assert len(forecast_pdf) > 2000 and (forecast_pdf.predicted >= 0).all()
    assert rmsle < compute_rmsle(forecast_pdf.previous_value, forecast_pdf.actual)
    assert layer.read("forecast_quality").first().model_error == pytest.approx(rmsle)
    assert (model_path / "metadata").exists()


def test_exceedance_model_has_high_auc_and_outperforms_previous_day_baseline(
    exported, layer, tmp_path
):
    model_path = str(tmp_path / "model")
    scored_pdf = forecasting.predict_exceedance(
        *exported, plans.SCORED_FROM, model_path, layer
    ).toPandas()
    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.exceeded == label].to_numpy()
        for label in (True, False)
    )
    auc = (positive_scores[:, None] > negative_scores).mean()
    assert auc >= 0.9 and scored_pdf.probability.between(0, 1).all()
    baseline_error = (scored_pdf.exceeded != scored_pdf.exceeded_before).mean()
    assert ((scored_pdf.probability - scored_pdf.exceeded) ** 2).mean() < baseline_error
    assert layer.read("exceedance_quality").first().area_under_roc == pytest.approx(
        auc, abs=0.005
    )


def test_forecast_does_not_leak_same_day_or_future_data(make, layer, tmp_path):
    readings_df, locations_df = make_input_tables(make, generate_sensor_values())
    is_future = col("period_datetime_from") >= day(45)
    perturbed_df = readings_df.withColumns(
        {
            "value": when(is_future, 500.0).otherwise(col("value")),
            "location_id": when(~is_future, col("location_id")),
        }
    )
    forecasts = []
    for name, input_df in {"a": readings_df, "b": perturbed_df}.items():
        model_path = str(tmp_path / name)
        forecast_df = forecasting.forecast_next_day(
            input_df, locations_df, SPLIT_DATE, model_path, layer
        )
        rows_through_cutoff = rows(
            forecast_df.where("day <= DATE '2024-04-15'"),
            "sensor_id",
            "day",
            "predicted",
        )
        forecasts.append([predicted for *_, predicted in rows_through_cutoff])
    assert len(forecasts[0]) == 12 * 6
    assert forecasts[0] == pytest.approx(forecasts[1])


def test_models_fall_back_to_previous_day_without_training_data(make, layer, tmp_path):
    readings_df, locations_df = make_input_tables(make, np.array([[50.0, 10.0, 20.0]]))
    model_args = (readings_df, locations_df, date(2024, 1, 1), str(tmp_path / "model"))
    assert rows(forecasting.forecast_next_day(*model_args, layer), "predicted") == [
        (10.0,),
        (50.0,),
    ]
    assert rows(forecasting.predict_exceedance(*model_args, layer), "probability") == [
        (0.0,),
        (1.0,),
    ]


def test_forecast_handles_single_constant_training_example(make, layer, tmp_path):
    tables = make_input_tables(make, np.array([[5.0, 5.0, 5.0]]))
    forecast_df = forecasting.forecast_next_day(
        *tables, date(2024, 3, 3), str(tmp_path / "m"), layer
    )
    assert rows(forecast_df, "predicted") == [(pytest.approx(5.0),)]


def test_imputation_outperforms_per_sensor_baseline(exported, layer):
    imputed_pdf = imputation.impute_gaps(
        *exported, imputation.is_holdout_day(), layer
    ).toPandas()
    metrics = layer.read("imputation_quality").first()
    holdout_pdf = imputed_pdf.dropna()
    assert (
        len(imputed_pdf) > len(holdout_pdf) > 1000
        and imputed_pdf.estimate.between(0, 1000).all()
    )
    assert metrics.model_error == pytest.approx(
        compute_rmsle(holdout_pdf.estimate, holdout_pdf.held_out), 0.05
    )
    assert metrics.model_error <= 0.6 * metrics.baseline_error


def test_holdout_readings_do_not_leak_into_estimates(make, layer):
    values = generate_sensor_values()
    values[3, 20:29] = NAN
    holdout_mask = np.array(
        [[s % 10 == int(day(n)[8:10]) % 10 for n in range(60)] for s in range(12)]
    )
    estimates = []
    for input_values in (values, np.where(holdout_mask, 1.1 * values, values)):
        imputed_df = imputation.impute_gaps(
            *make_input_tables(make, input_values), imputation.is_holdout_day(), layer
        )
        estimates.append(
            [
                estimate
                for *_, estimate in rows(imputed_df, "sensor_id", "day", "estimate")
            ]
        )
    assert len(estimates[0]) == (holdout_mask | np.isnan(values)).sum()
    assert estimates[0] == pytest.approx(estimates[1])


def test_city_clusters_are_compact_and_deterministic(spark, data_root):
    first_run, second_run = (
        rows(plans.cluster_city_profiles(spark, f"{data_root}/sf0.1")) for _ in "12"
    )
    assert [row[:4] for row in first_run] == [row[:4] for row in second_run]
    vectors, clusters, reported_distances = (
        np.array([row[index] for row in first_run]) for index in (2, 3, 4)
    )
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert vectors.mean(axis=1) == pytest.approx(1)
    assert reported_distances == pytest.approx(
        distances[np.arange(len(vectors)), clusters]
    )
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (reported_distances**2).sum() <= 0.6 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


def test_profiles_require_all_months_and_positive_sum(make):
    values = {1: (1.0, 3.0), 2: (5.0, None), 3: (0.0, 0.0), 4: (1.0, 1.0)}
    readings = [
        make_reading(n, 31 * m, v)
        for n, monthly_values in values.items()
        for m, v in enumerate(monthly_values)
    ]
    network = make.network(
        {n: (f"City {n}", "S") for n in (1, 2, 3)} | {4: (None, "S")}
    )
    readings = make.table("measurements", readings)
    profiles_df = profiles.seasonal_profiles(
        readings, network.locations, date(2024, 3, 1), 2
    )
    assert rows(profiles_df) == [("S", "City 1", [0.5, 1.5])]


@pytest.mark.parametrize(
    "shapes", [[0.5], [0.5, 1.0, 1.0 + 1e-9], [0.1, 1.0, 1.0 + 1e-9, 1.9]]
)
def test_up_to_k_distinct_profiles_get_separate_clusters(make, layer, shapes):
    input_rows = [
        ("S", f"City {n}", [x, 2 - x]) for n, x in enumerate(shapes + shapes[:1] * 30)
    ]
    profiles_df = make.frame(
        "state string, city string, profile array<double>", input_rows
    )
    clustered_df = profiles.cluster_profiles(profiles_df, 2, layer.table("means"))
    assert {cluster for (cluster,) in rows(clustered_df, "cluster")} == set(
        range(len(shapes))
    )
    assert layer.read("means").count() == len(shapes)


def test_clusters_converge_and_do_not_depend_on_partitioning(make, layer):
    vectors = np.random.default_rng(3).normal(1, 0.2, (150, 2))
    input_rows = [
        ("S", f"City {n:03}", vector) for n, vector in enumerate(vectors.tolist())
    ]
    profiles_df = make.frame(
        "state string, city string, profile array<double>", input_rows
    )
    clustered_dfs = (
        profiles.cluster_profiles(profiles_df.repartition(n), 2, layer.table("m"))
        for n in (1, 5)
    )
    first_run, second_run = (rows(df, "city", "cluster") for df in clustered_dfs)
    assert first_run == second_run
    clusters = np.array([cluster for _, cluster in first_run])
    centroids = np.array(
        [vectors[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.linalg.norm(vectors[:, None] - centroids, axis=2).argmin(axis=1) == clusters
    ).all()


def test_fit_classifier_raises_if_not_converged(spark):
    training_df = spark.range(50).selectExpr(
        "array(sin(id), id) AS x", "double(id % 7 > 4) AS label"
    )
    with pytest.raises(RuntimeError, match="did not converge"):
        forecasting.fit_classifier(
            training_df.withColumn("features", array_to_vector("x")), max_steps=1
        )


def test_injected_faults_rank_highest_and_all_sensors_are_reported(make, layer):
    values = generate_sensor_values(sensors=40, days=90)
    values[5] *= np.linspace(1, 2.5, 90)
    values[11, 30:60] = values[11, 30]
    values[23] *= np.random.default_rng(9).lognormal(0, 0.5, 90)
    values[30, 10:], values[31, :30], values[32, ::2] = 9999, -999, -999
    readings_df, _ = make_input_tables(make, values)
    network = make.network({n: (f"City {n % 2}", "State") for n in range(41)})
    network = replace(
        network, sensors=network.sensors.withColumn("parameter_name", lit("pm25"))
    )
    scores_df = faults.score_faults(readings_df, network, layer)
    injected_faults = {
        5: "drift",
        11: "stuck",
        23: "noisy",
        30: "stuck",
        31: "stuck",
        32: "error_codes",
    }
    assert (
        dict(rows(scores_df.where("fault_rank <= 6"), "sensor_id", "likely_fault"))
        == injected_faults
    )
    assert scores_df.where("likely_fault IS NOT NULL").count() == 6
    assert (
        scores_df.where("fault_score IS NOT NULL AND unscored_reason IS NULL").count()
        == 40
    )
    unscored_rows = rows(
        scores_df.where("fault_score IS NULL"), "sensor_id", "unscored_reason"
    )
    assert unscored_rows == [
        (40, "no_values"),
        (98, "too_few_days"),
        (99, "too_few_days"),
    ]
