"""Expressions for validating and cleaning measurement values."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, rint, when

# Daily means outside this range are error codes or sensor faults.
MIN_PLAUSIBLE = 0.0
MAX_PLAUSIBLE = 1000.0


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return (value > -math.inf) & (value < math.inf)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null."""
    return when(is_finite(value), value)


def is_plausible(value: Column) -> Column:
    """Check whether a value is within the plausible concentration range."""
    return value.between(MIN_PLAUSIBLE, MAX_PLAUSIBLE)


def zero_if_below(value: Column, tolerance: float) -> Column:
    """Replace values whose magnitude is below ``tolerance`` with 0 to suppress float noise."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def round_float_noise(value: Column) -> Column:
    """Round a value in the plausible range to ten decimal places to remove float noise."""
    return rint(value * 1e10) / 1e10


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters don't recompute it.

    The optimizer inlines a regular column's expression into every filter that references it, but
    does not push a filter below the generator that produces the column.
    """
    return explode(array(value))
