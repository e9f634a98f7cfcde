"""Forecast next-day PM2.5 per sensor and the probability of exceeding the Moderate AQI band."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    date_add,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    when,
)

from airshed.functions.aqi import MODERATE_LIMIT
from airshed.functions.values import MAX_PLAUSIBLE
from airshed.learning.series import (
    RegionalAnomalies,
    daily_levels,
    level_rmse,
    write_quality_metrics,
    level_to_concentration,
    with_area_codes,
)
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer

# All predictors are available by the end of the day before the forecast date.
PREDICTOR_COLUMNS = (
    "level",
    "level_before",
    "week_level",
    "usual_level",
    "city_anomaly",
    "state_anomaly",
)


def build_forecast_dataset(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Build one row per sensor and ``day`` that has a value (``actual``) and a ``previous_value``.

    To avoid leakage, the :data:`PREDICTOR_COLUMNS` use only readings dated before ``day``, even to
    determine the sensor's location.
    """
    window = Window.partitionBy("sensor_id").orderBy("day")
    series = daily_levels(measurements).withColumns(
        {
            "level_before": coalesce(lag("level").over(window), "level"),
            "week_level": avg("level").over(window.rowsBetween(-6, 0)),
            "usual_level": avg("level").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
            "actual": when(
                lead("day").over(window) == date_add("day", 1),
                lead("value").over(window),
            ),
        }
    )
    series = materialize(with_area_codes(series, locations))
    series = series.withColumn("anomaly", col("level") - col("usual_level"))
    dataset = RegionalAnomalies.of(series).around(
        series.filter(col("actual").isNotNull())
    )
    return dataset.select(
        "sensor_id",
        date_add("day", 1).alias("day"),
        col("value").alias("previous_value"),
        "actual",
        *PREDICTOR_COLUMNS,
    )


def forecast_next_day(
    measurements: DataFrame,
    locations: DataFrame,
    split_date: date,
    model_path: str,
    target: Layer,
) -> DataFrame:
    """Train a ridge regression on the days before ``split_date`` and forecast the remaining days.

    The model is saved to ``model_path``, which must not exist yet, and reloaded for scoring. The
    ``forecast`` and ``forecast_quality`` tables are written to ``target``. With no training data,
    the forecast falls back to the previous day's value, which is also the baseline.
    """
    with scratch_scope():
        train_df, test_df = _train_test_split(
            build_forecast_dataset(measurements, locations), split_date
        )
        predicted = col("previous_value")
        if not train_df.isEmpty():
            log_change = (log1p("actual") - col("level")).alias("label")
            regression = LinearRegression(solver="normal", regParam=1e-4)
            regression.fit(train_df.select("features", log_change)).save(model_path)
            test_df = LinearRegressionModel.load(model_path).transform(test_df)
            level = col("level") + col("prediction")
            predicted = least(level_to_concentration(level), lit(MAX_PLAUSIBLE))
        columns = [
            "sensor_id",
            "day",
            "previous_value",
            "actual",
            predicted.alias("predicted"),
        ]
        forecast = target.table("forecast").overwrite(test_df.select(*columns))
    metrics = forecast.agg(
        count("*").alias("cases"),
        level_rmse("predicted", "actual").alias("model_error"),
        level_rmse("previous_value", "actual").alias("baseline_error"),
    )
    write_quality_metrics(target, "forecast", metrics)
    return forecast


def predict_exceedance(
    measurements: DataFrame,
    locations: DataFrame,
    split_date: date,
    model_path: str,
    target: Layer,
) -> DataFrame:
    """Predict the probability of exceeding the Moderate band using logistic regression.

    Follows the same workflow as :func:`forecast_next_day`, writing the ``exceedance`` and
    ``exceedance_quality`` tables. Unless the training data contains both classes, the probability
    falls back to the previous day's outcome (0 or 1), which is also the baseline.
    """
    outcomes = {
        "exceeded_before": col("previous_value") > MODERATE_LIMIT,
        "exceeded": col("actual") > MODERATE_LIMIT,
    }
    label = col("exceeded").cast("double")
    baseline = col("exceeded_before").cast("double")
    with scratch_scope():
        dataset = build_forecast_dataset(measurements, locations).withColumns(outcomes)
        train_df, test_df = _train_test_split(dataset, split_date)
        probability = baseline
        if _has_both_classes(train_df):
            fit_classifier(train_df.select("features", label.alias("label"))).save(
                model_path
            )
            test_df = LogisticRegressionModel.load(model_path).transform(test_df)
            probability = vector_to_array("probability")[1]
        predictions = target.table("exceedance").overwrite(
            test_df.select(
                "sensor_id", "day", *outcomes, probability.alias("probability")
            )
        )
    metrics = predictions.agg(
        count("*").alias("cases"),
        lit(_area_under_roc(predictions)).cast("double").alias("area_under_roc"),
        avg(F.pow(col("probability") - label, 2)).alias("model_error"),
        avg(F.pow(baseline - label, 2)).alias("baseline_error"),
    )
    write_quality_metrics(target, "exceedance", metrics)
    return predictions


def fit_classifier(
    train_df: DataFrame, max_steps: int = 1_000
) -> LogisticRegressionModel:
    """Fit a logistic regression, raising ``RuntimeError`` if it does not converge."""
    model = LogisticRegression(regParam=1e-4, maxIter=max_steps, tol=1e-4).fit(train_df)
    if model.summary.totalIterations >= max_steps:
        raise RuntimeError(f"the classifier did not converge in {max_steps} steps")
    return model


def _train_test_split(
    dataset: DataFrame, split_date: date
) -> tuple[DataFrame, DataFrame]:
    """Add ``features`` and split into training (before ``split_date``) and test sets.

    Levels are differenced, which reduces collinearity and speeds up fitting. A hinge feature
    captures levels far above the weekly mean, since isolated spikes fade faster than weather does.
    """
    level = col("level")
    weekly_deviation = level - col("week_level")
    features = [
        level - math.log1p(MODERATE_LIMIT),
        level - col("level_before"),
        level - col("usual_level"),
        weekly_deviation,
        greatest(weekly_deviation - F.abs("city_anomaly") - 1, lit(0.0)),
        col("city_anomaly"),
        col("state_anomaly") - col("city_anomaly"),
        *[(F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)],
    ]
    dataset = materialize(dataset).withColumn(
        "features", array_to_vector(array(*features))
    )
    return dataset.filter(col("day") < split_date), dataset.filter(
        col("day") >= split_date
    )


def _has_both_classes(df: DataFrame) -> bool:
    return df.select("exceeded").distinct().count() == 2


def _area_under_roc(predictions: DataFrame) -> float | None:
    if not _has_both_classes(predictions):
        return None
    labelled = predictions.withColumn("label", col("exceeded").cast("double"))
    return BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled
    )
