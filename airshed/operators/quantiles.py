"""Exact order statistics for groups of any size.

Spark's built-in exact percentile holds all distinct values of a group in one task. This module
keeps them distributed and derives each value's rank range from a cumulative count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from airshed.operators.ordered import RunningColumns, with_running_columns
from airshed.operators.skew import materialize_if_large


def compute_value_positions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return cumulative counts per group and distinct ``value``, which must not be null.

    ``copies`` is the value's frequency, ``smaller`` is the number of rows in the group with a lower
    value, and ``group_size`` is the group's total row count.
    """
    counts = materialize_if_large(
        df.groupBy(*keys, "value").agg(count("*").alias("copies"))
    )
    running_columns = RunningColumns(
        sum_before={"smaller": "copies"}, total={"group_size": "copies"}
    )
    return with_running_columns(counts, keys, ["value"], running_columns)


def percentile(percent: int) -> Column:
    """Aggregate :func:`compute_value_positions` to a nearest-rank percentile (no interpolation)."""
    return _value_at(expr(f"(group_size * {percent:d} + 99) div 100"))


def middle_values() -> tuple[Column, Column]:
    """Aggregate :func:`compute_value_positions` to the two middle values (equal for odd counts)."""
    return percentile(50), _value_at(expr("group_size div 2 + 1"))


def _value_at(rank: Column) -> Column:
    return F.max(when(col("smaller") < rank, col("value")))
