"""Validate logged readings against data quality rules before loading."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    lit,
    sort_array,
    split,
    struct,
    when,
)

from airshed.concurrency import run_concurrently
from airshed.functions.times import parse_utc_ntz
from airshed.functions.values import (
    prevent_inlining,
    finite_or_null,
    is_finite,
    is_plausible,
)
from airshed.operators.ordered import get_latest_records
from airshed.operators.readings import PM25
from airshed.operators.skew import lookup_join
from airshed.schemas import ORDERED_STATISTICS
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer

# A local day lasts 23 to 25 hours because of daylight saving time.
MIN_DAY_SECONDS = 23 * 3600
MAX_DAY_SECONDS = 25 * 3600


def with_broken_rules(reading_records: DataFrame, sensors: DataFrame) -> DataFrame:
    """Add ``broken_rules``, a comma-separated list of the rules that each record violates."""
    sensor_lookup = sensors.select("sensor_id", struct("location_id").alias("_sensor"))
    start, end = (
        parse_utc_ntz(col(f"period.datetime_{bound}.utc")) for bound in ("from", "to")
    )
    violations = [when(is_violated, name) for name, is_violated in _rules().items()]
    return (
        lookup_join(reading_records, sensor_lookup, ["sensor_id"], "left")
        .withColumn("_seconds", prevent_inlining((end - start).cast("long")))
        .withColumn("broken_rules", prevent_inlining(concat_ws(",", *violations)))
        .select(*reading_records.columns, "broken_rules")
    )


def validate_readings(
    reading_records: DataFrame, sensors: DataFrame, target: Layer
) -> DataFrame:
    """Deduplicate records and split them into ``accepted_readings`` and ``quarantined_readings``.

    Returns one row per quarantined record and violated rule.
    """
    is_valid = col("broken_rules") == ""
    with scratch_scope():
        deduplicated = get_latest_records(
            reading_records, ["record_id"], ["fetched_at"]
        )
        validated = materialize(with_broken_rules(deduplicated, sensors))
        tables = {
            "accepted_readings": validated.filter(is_valid).drop("broken_rules"),
            "quarantined_readings": validated.filter(~is_valid),
        }
        loads = [
            partial(target.table(name).overwrite, df) for name, df in tables.items()
        ]
        _, quarantined = run_concurrently(target.spark, loads)
    rule = explode(split("broken_rules", ",")).alias("rule")
    return quarantined.select("record_id", rule, "sensor_id")


def _rules() -> dict[str, Column]:
    stored_sensor = col("_sensor")
    period_seconds = col("_seconds")
    value = col("value")
    parameter = col("parameter.name")
    same_station = stored_sensor["location_id"].eqNullSafe(col("location_id"))
    return {
        "no_period": period_seconds.isNull(),
        "bad_length": ~period_seconds.between(MIN_DAY_SECONDS, MAX_DAY_SECONDS),
        "no_parameter": parameter.isNull(),
        "no_value": finite_or_null(value).isNull(),
        "out_of_range": (parameter == PM25) & is_finite(value) & ~is_plausible(value),
        "summary_order": _has_unordered_summary(),
        "unknown_sensor": stored_sensor.isNull(),
        "other_station": stored_sensor.isNotNull() & ~same_station,
    }


def _has_unordered_summary() -> Column:
    """Check whether the finite summary statistics violate their expected ascending order."""
    values = [finite_or_null(col(f"summary.{name}")) for name in ORDERED_STATISTICS]
    finite = array_remove(
        array(*[coalesce(v, lit(math.inf)) for v in values]), math.inf
    )
    return finite != sort_array(finite)
