"""Exact means and standard deviations of readings, treated as decimals with scale 10.

Published metrics must not depend on summation order, which rules out doubles, and high-precision
decimals are several times slower than integers. Each value is therefore split into two longs:
``cents``, the value rounded to hundredths, and ``rest``, the rounding remainder in ticks of 1e-10.
Their sums can be merged across groups, and a replaced reading can be subtracted from them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rint, signum, sqrt, try_divide, when

SUM_COLUMNS = ("sample_count", "value_count", "cents", "rest")
SQUARES_COLUMN = "squared_cents"

_DECIMAL_TYPE = "decimal(28,10)"
_INTEGER_DECIMAL_TYPE = "decimal(19,0)"
_TICKS_PER_UNIT = 10**10
_TICKS_PER_CENT = 10**8


def to_decimal(value: Column) -> Column:
    """Cast a double to a scale-10 decimal to remove float noise. NaN and infinities become null."""
    return value.cast(_DECIMAL_TYPE)


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a decimal for publishing, with ties rounded away from zero."""
    return F.round(value, scale).cast(f"decimal(18,{scale})")


def split_value(value: Column) -> dict[str, Column]:
    """Split a double into ``cents`` and ``rest`` columns. Both are null for non-finite values."""
    scaled = value * float(_TICKS_PER_UNIT)
    ticks = rint(scaled)
    # Double arithmetic is exact for values of moderate magnitude that are not near a rounding tie.
    is_exact = (F.abs(value) < 1e5) & (F.abs(scaled - ticks) < 0.25)
    cents = ((ticks + signum(ticks) * (_TICKS_PER_CENT / 2)) / _TICKS_PER_CENT).cast(
        "long"
    )
    decimal = to_decimal(value)
    rounded = F.round(decimal, 2)
    remainder = (decimal - rounded).cast("decimal(10,10)")
    return {
        "cents": when(is_exact, cents).otherwise((rounded * 100).cast("long")),
        "rest": when(is_exact, ticks.cast("long") - cents * _TICKS_PER_CENT).otherwise(
            (remainder * _TICKS_PER_UNIT).cast("long")
        ),
    }


def sum_values() -> list[Column]:
    """Return aggregates that compute :data:`SUM_COLUMNS` from the :func:`split_value` columns."""
    return [
        F.count("*").alias("sample_count"),
        F.count("cents").alias("value_count"),
        F.sum("cents").alias("cents"),
        F.sum("rest").alias("rest"),
    ]


def sum_squares() -> Column:
    """Return the sum-of-squares aggregate required by :func:`stddev_of_rounded`."""
    cents = col("cents").cast(_INTEGER_DECIMAL_TYPE)
    return F.sum(cents * cents).alias(SQUARES_COLUMN)


def merge_sums(columns: Sequence[str] = SUM_COLUMNS) -> list[Column]:
    """Return aggregates that roll up partial sums to a coarser grain."""
    return [F.sum(name).alias(name) for name in columns]


def mean(get_sum: Callable[[str], Column] = col) -> Column:
    """Compute the mean from :data:`SUM_COLUMNS` to ten decimal places; null if there are no values.

    ``get_sum`` maps a column name to its sum expression, such as a sum over a window.
    """
    remainder = get_sum("rest").cast(_INTEGER_DECIMAL_TYPE) * Decimal("1e-10")
    return _divide(
        _cents_to_units(get_sum("cents")) + remainder, get_sum("value_count")
    )


def mean_of_rounded(get_sum: Callable[[str], Column] = col) -> Column:
    """Like :func:`mean`, but with each value rounded to two decimal places first."""
    return _divide(_cents_to_units(get_sum("cents")), get_sum("value_count"))


def stddev_of_rounded() -> Column:
    """Compute the sample stddev of values rounded to two places; null for fewer than two values."""
    count = col("value_count")
    total = col("cents").cast(_INTEGER_DECIMAL_TYPE)
    # Centring on the integer part of the mean is exact, so identical values give exactly 0.
    remainder = total % count
    integer_mean = ((total - remainder) / count).cast(_INTEGER_DECIMAL_TYPE)
    shifted_sum_squares = col(SQUARES_COLUMN) - integer_mean * (total + remainder)
    centred_sum_squares = (
        shifted_sum_squares.cast("double") - F.pow(remainder, 2) / count
    )
    return when(count > 1, to_decimal(sqrt(centred_sum_squares / (count - 1)) / 100))


def _cents_to_units(cents: Column) -> Column:
    return cents.cast(_INTEGER_DECIMAL_TYPE) * Decimal("0.01")


def _divide(total: Column, count: Column) -> Column:
    return try_divide(total.cast("decimal(38,10)"), count).cast(_DECIMAL_TYPE)
