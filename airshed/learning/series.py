"""Daily time series used to train the sensor models.

Pollution is multiplicative, so the models work on ``level``, defined as ``log1p(value)``.
A level is decomposed into the sensor's baseline and an ``anomaly``, which is mostly driven by
weather shared with nearby sensors.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expm1,
    greatest,
    lit,
    log1p,
    sqrt,
    xxhash64,
)

from airshed.operators.readings import aggregate_daily_values
from airshed.operators.skew import lookup_join, materialize_if_large, salted_join
from airshed.sources.tables import Layer

log = logging.getLogger(__name__)


def daily_levels(measurements: DataFrame) -> DataFrame:
    """Return each sensor's daily ``value``, ``level`` and ``location_id``."""
    return aggregate_daily_values(measurements).withColumn("level", log1p("value"))


def level_to_concentration(level: Column) -> Column:
    """Convert a log-scale level to a non-negative concentration."""
    return expm1(greatest(level, lit(0.0)))


def with_area_codes(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Replace ``location_id`` with compact hash codes for its ``state`` and ``city``.

    A station without a city gets its own city code. Stations without a state share one state code,
    and stations missing from ``locations`` get 0 for both.
    """
    city = coalesce("city", col("location_id").cast("string"))
    areas = locations.select(
        "location_id",
        xxhash64("state").alias("state"),
        xxhash64("state", city).alias("city"),
    )
    joined = lookup_join(df, areas, ["location_id"], "left")
    return joined.drop("location_id").fillna(0, ["state", "city"])


@dataclass(frozen=True)
class RegionalAnomalies:
    """Daily anomaly sums and counts for each city and its state."""

    city_days: DataFrame

    @classmethod
    def of(cls, series: DataFrame) -> RegionalAnomalies:
        """Aggregate the ``anomaly`` column of a series with area codes."""
        cities = materialize_if_large(
            series.groupBy("state", "city", "day").agg(
                F.sum("anomaly").alias("city_sum"),
                F.count("anomaly").alias("city_count"),
            )
        )
        states = cities.groupBy("state", "day").agg(
            F.sum("city_sum").alias("state_sum"),
            F.sum("city_count").alias("state_count"),
        )
        return cls(salted_join(cities, materialize_if_large(states), ["state", "day"]))

    def around(self, df: DataFrame) -> DataFrame:
        """Add the daily leave-one-out means ``city_anomaly`` and ``state_anomaly``.

        ``df`` must come from the aggregated series, as each row's own ``anomaly`` is subtracted.
        With few sensors, the city mean shrinks towards the state mean, and the state mean towards
        zero. ``witnesses`` counts the other sensors in the state that reported that day.
        """
        own_sum = coalesce("anomaly", lit(0.0))
        own_count = col("anomaly").isNotNull().cast("int")

        def exclude_self(area: str) -> tuple[Column, Column]:
            total, count = (
                coalesce(f"{area}_{stat}", lit(0)) for stat in ("sum", "count")
            )
            return total - own_sum, count - own_count

        (state_sum, state_count), (city_sum, city_count) = exclude_self(
            "state"
        ), exclude_self("city")
        state_anomaly = state_sum / (state_count + 0.25)
        city_anomaly = (city_sum + 0.5 * state_anomaly) / (city_count + 0.5)
        return salted_join(df, self.city_days.drop("state"), ["city", "day"]).select(
            *df.columns,
            state_anomaly.alias("state_anomaly"),
            city_anomaly.alias("city_anomaly"),
            state_count.alias("witnesses"),
        )


def level_rmse(estimate: Column | str, actual: Column | str) -> Column:
    """Return an aggregate expression for the RMSE of two concentrations on the ``log1p`` scale."""
    return sqrt(avg(F.pow(log1p(estimate) - log1p(actual), 2)))


def write_quality_metrics(target: Layer, model_name: str, metrics: DataFrame) -> None:
    """Write a model's single row of metrics to the ``<model_name>_quality`` table and log it."""
    stored = target.table(f"{model_name}_quality").overwrite(metrics)
    log.info("quality of %s: %s", model_name, stored.first().asDict())
