"""Approximate analytics using sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    xxhash64,
)

from airshed.functions.aqi import MODERATE_LIMIT
from airshed.functions.values import is_finite
from airshed.operators.ordered import get_top_n_per_key
from airshed.operators.readings import (
    SENSOR_STATION_KEY,
    SensorNetwork,
    filter_finite_pm25,
    reading_month,
)
from airshed.operators.skew import join_groups, lookup_join, materialize_if_large
from airshed.schemas import READING_KEY

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

# KLL sketches of this size retain about 6,000 values and have a rank error of at most 0.15
# percent with 99 percent confidence.
QUANTILE_SKETCH_SIZE = 2000
PERCENTILES = (50, 90, 98)


def state_percentiles(measurements: DataFrame, network: SensorNetwork) -> DataFrame:
    """Estimate PM2.5 percentiles per state and month; a null month marks the all-time rollup."""
    readings = filter_finite_pm25(measurements).select(
        *SENSOR_STATION_KEY, reading_month(), "value"
    )
    monthly_sketches = materialize_if_large(
        network.place(readings, "state")
        .groupBy("state", "month_start")
        .agg(kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"))
    )
    all_time_sketches = monthly_sketches.groupBy("state").agg(
        kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch")
    )
    return monthly_sketches.unionByName(
        all_time_sketches, allowMissingColumns=True
    ).select(
        "state",
        "month_start",
        kll_sketch_get_n_double("sketch").alias("value_count"),
        *[
            kll_sketch_get_quantile_double("sketch", lit(percent / 100)).alias(
                f"p{percent}"
            )
            for percent in PERCENTILES
        ],
    )


def activity_sketches(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Count finite readings and build HLL sketches of sensors and stations per state and month."""
    sensor_months = (
        measurements.filter(is_finite(col("value")))
        .groupBy(*SENSOR_STATION_KEY, reading_month())
        .agg(count("*").alias("readings"))
    )
    states = locations.select("location_id", "state")
    return (
        lookup_join(
            materialize_if_large(sensor_months), states, ["location_id"], "left"
        )
        .groupBy("state", "month_start")
        .agg(
            F.sum("readings").alias("reading_count"),
            hll_sketch_agg("sensor_id", HLL_LG_CONFIG_K).alias("sensors"),
            hll_sketch_agg("location_id", HLL_LG_CONFIG_K).alias("stations"),
        )
    )


def estimate_active_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct sensor and station counts from :func:`activity_sketches`.

    A null month marks the all-time rollup.
    """
    all_time_sketches = sketches.groupBy("state").agg(
        F.sum("reading_count").alias("reading_count"),
        hll_union_agg("sensors").alias("sensors"),
        hll_union_agg("stations").alias("stations"),
    )
    return sketches.unionByName(all_time_sketches, allowMissingColumns=True).select(
        "state",
        "month_start",
        "reading_count",
        hll_sketch_estimate("sensors").alias("active_sensors"),
        hll_sketch_estimate("stations").alias("active_stations"),
    )


def exceedance_hotspots(
    measurements: DataFrame, locations: DataFrame, share_denominator: int = 200
) -> DataFrame:
    """Return cities with at least ``1 / share_denominator`` of all PM2.5 exceedances.

    An exceedance is a reading above the Moderate band. Pre-aggregating per station before the
    shuffle is as cheap as a sketch, so the counts are exact.
    """
    station_cities = locations.filter(col("city").isNotNull()).select(
        "location_id", "city"
    )
    city_counts = materialize_if_large(
        filter_finite_pm25(measurements)
        .filter(col("value") > MODERATE_LIMIT)
        .groupBy("location_id")
        .agg(count("*").alias("readings"))
        .join(station_cities, "location_id")
        .groupBy("city")
        .agg(F.sum("readings").alias("exceedances"))
    )
    total = city_counts.select(F.sum("exceedances")).scalar()
    return city_counts.withColumn("total_exceedances", total).filter(
        col("exceedances") * share_denominator >= col("total_exceedances")
    )


def sample_per_state(
    readings: DataFrame, network: SensorNetwork, size: int, seed: int = 0
) -> DataFrame:
    """Return a reproducible simple random sample of ``size`` readings per state.

    Readings with the lowest seeded key hashes are selected. Each task emits only its local top N,
    so a large state does not become a hot key. ``state_rows`` is the state's total reading count.
    """
    state_totals = (
        network.station_sums(readings, "state")
        .groupBy("state")
        .agg(F.sum("sample_count").alias("state_rows"))
    )
    readings_with_state = network.place(
        readings.select(*READING_KEY, "location_id", "value"), "state"
    )
    key_hash = xxhash64(lit(seed), *READING_KEY)
    sample = get_top_n_per_key(
        readings_with_state, ["state"], [key_hash, *READING_KEY], size
    )
    return join_groups(
        sample.select(*READING_KEY, "value", "state"), state_totals, ["state"], "inner"
    )
