"""Imputation of missing daily sensor values."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    dayofmonth,
    desc,
    explode,
    expm1,
    isnull,
    last,
    lead,
    least,
    lit,
    sequence,
    struct,
    when,
)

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

# Assumed one-day autocorrelation of a sensor's deviation from the regional anomaly.
DAILY_AUTOCORRELATION = 0.7


def is_holdout_day() -> Column:
    """Flag a deterministic 10% holdout: sensor id and day of month share their last digit."""
    return F.abs(col("sensor_id") % 10) == dayofmonth("day") % 10


def impute_gaps(
    measurements: DataFrame, locations: DataFrame, is_holdout: Column, target: Layer
) -> DataFrame:
    """Impute each missing or holdout day between a sensor's first and last daily value.

    An estimate is the sensor's mean level plus a predicted anomaly. The regression is trained on
    observed days with leave-one-out features: the regional anomaly from other sensors and the
    sensor's own deviation on the nearest observed days. Readings matching ``is_holdout`` are
    excluded from the model and returned as ``held_out``. Writes the ``imputation`` and
    ``imputation_quality`` tables to ``target``.
    """
    with scratch_scope():
        calendar = materialize(
            with_area_codes(
                _calendar(daily_levels(measurements), is_holdout), locations
            )
        )
        days = materialize(
            _with_features(RegionalAnomalies.of(calendar).around(calendar))
        )
        days = days.withColumn("features", array_to_vector("features"))
        observed, gaps = days.filter(col("anomaly").isNotNull()), days.filter(
            isnull("anomaly")
        )

        (global_mean,) = observed.agg(avg("usual_level")).first()
        level = lit(0.0)
        if global_mean is not None:
            regression = LinearRegression(
                labelCol="anomaly", solver="normal", regParam=1e-4
            )
            gaps = regression.fit(observed.select("features", "anomaly")).transform(
                gaps
            )
            level = coalesce("usual_level", lit(global_mean)) + col("prediction")
        estimates = target.table("imputation").overwrite(
            gaps.select(
                "sensor_id",
                "day",
                "held_out",
                least(level_to_concentration(level), lit(MAX_PLAUSIBLE)).alias(
                    "estimate"
                ),
                expm1("usual_level").alias("usual_value"),
            )
        )
    metrics = estimates.dropna().agg(
        count("*").alias("cases"),
        level_rmse("estimate", "held_out").alias("model_error"),
        level_rmse("usual_value", "held_out").alias("baseline_error"),
    )
    write_quality_metrics(target, "imputation", metrics)
    return estimates.drop("usual_value")


def _calendar(series: DataFrame, is_holdout: Column) -> DataFrame:
    """Expand each sensor's date range to one row per day, with null ``anomaly`` on days to impute."""
    by_day = Window.partitionBy("sensor_id").orderBy("day")
    all_days = by_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    masked = series.withColumns(
        {
            "held_out": when(is_holdout, col("value")),
            "level": when(~is_holdout, col("level")),
            "location_id": when(~is_holdout, col("location_id")),
        }
    )
    last_station = last("location_id", ignorenulls=True).over(by_day)
    spans = masked.withColumns(
        {
            "usual_level": avg("level").over(all_days),
            "location_id": coalesce(last_station, F.max("location_id").over(all_days)),
            "stride": coalesce(datediff(lead("day").over(by_day), "day"), lit(1)),
        }
    )
    has_reading = col("step") == 0
    return spans.withColumn(
        "step", explode(sequence(lit(0), col("stride") - 1))
    ).select(
        "sensor_id",
        "location_id",
        "usual_level",
        date_add("day", col("step")).alias("day"),
        when(has_reading, col("held_out")).alias("held_out"),
        when(has_reading, col("level") - col("usual_level")).alias("anomaly"),
    )


def _with_features(days: DataFrame) -> DataFrame:
    """Add ``features``, excluding the row's own anomaly to avoid target leakage."""
    deviation = col("anomaly") - col("city_anomaly")
    observation = when(
        deviation.isNotNull(), struct("day", deviation.alias("deviation"))
    )
    no_peers = (col("witnesses") == 0).cast("double")
    features = [col("city_anomaly"), col("state_anomaly") - col("city_anomaly")]
    for side, order in {"before": asc("day"), "after": desc("day")}.items():
        window = Window.partitionBy("sensor_id").orderBy(order)
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        days = days.withColumn(
            side, last(observation, ignorenulls=True).over(preceding)
        )
        nearest = col(f"{side}.deviation")
        decayed = nearest * F.pow(
            DAILY_AUTOCORRELATION, F.abs(datediff(f"{side}.day", "day"))
        )
        features += [
            coalesce(term, lit(0.0)) for term in (nearest, decayed, decayed * no_peers)
        ]
    output_columns = ["sensor_id", "day", "held_out", "usual_level", "anomaly"]
    return days.select(*output_columns, array(*features).alias("features"))
