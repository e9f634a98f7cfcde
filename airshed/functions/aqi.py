"""Air Quality Index (AQI) categories for PM2.5."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

# US EPA PM2.5 categories and their inclusive upper bounds in ug/m^3, in ascending order.
BANDS = {
    "Good": Decimal("9.0"),
    "Moderate": Decimal("35.4"),
    "Unhealthy for Sensitive Groups": Decimal("55.4"),
    "Unhealthy": Decimal("125.4"),
    "Very Unhealthy": Decimal("225.4"),
    "Hazardous": None,
}

MODERATE_LIMIT = float(BANDS["Moderate"])
SENSITIVE_LIMIT = float(BANDS["Unhealthy for Sensitive Groups"])


def aqi_category(concentration: Column) -> Column:
    """Return the AQI category name. Null matches no upper bound, so it gets the last category."""
    return _label_by_band(concentration, list(BANDS))


def aqi_category_order(concentration: Column) -> Column:
    """Return the AQI category number, starting at 1 for "Good". Null gets the last category."""
    return _label_by_band(concentration, range(1, len(BANDS) + 1))


def _label_by_band(concentration: Column, labels: Sequence[str | int]) -> Column:
    return coalesce(
        *[
            (
                lit(label)
                if upper_bound is None
                else when(concentration <= upper_bound, label)
            )
            for label, upper_bound in zip(labels, BANDS.values(), strict=True)
        ]
    )
