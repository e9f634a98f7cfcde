"""Geospatial expressions for coordinates, distances and addresses."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    conv,
    cos,
    floor,
    lit,
    nanvl,
    nullif,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from airshed.functions.values import is_finite

EARTH_RADIUS_M = 6_371_000.0

# Five decimal places give a precision of about one metre.
COORDINATE_PLACES = 5

# Address fields that can hold a settlement name, in priority order.
SETTLEMENT_FIELDS = ("city", "town", "village", "municipality")


def coordinate_key(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return the rounded ``latitude`` and ``longitude`` used as the geocoding key.

    Ties round away from zero. Both columns are null unless both coordinates are finite.
    """
    both_finite = is_finite(latitude) & is_finite(longitude)
    return {
        "latitude": when(both_finite, F.round(latitude, COORDINATE_PLACES)),
        "longitude": when(both_finite, F.round(longitude, COORDINATE_PLACES)),
    }


def resolve_city(address: Column) -> Column:
    """Return the first non-empty settlement name, falling back to the county even if empty."""
    names = [nullif(address[field], lit("")) for field in SETTLEMENT_FIELDS]
    return coalesce(*names, address["county"])


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both in range. NaN is invalid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def distance_m(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance to the nearest metre using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    # For antipodal points, rounding error can push the haversine just above 1, where asin is NaN.
    half_angle = nanvl(asin(sqrt(haversine)), lit(math.pi / 2))
    return floor(2 * EARTH_RADIUS_M * half_angle + 0.5)


def to_cartesian(latitude: Column, longitude: Column) -> Column:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these axes has no discontinuity at the antimeridian and no distortion at the poles.
    """
    lat = radians(latitude)
    lon = radians(longitude)
    return struct(
        (EARTH_RADIUS_M * cos(lat) * cos(lon)).alias("x"),
        (EARTH_RADIUS_M * cos(lat) * sin(lon)).alias("y"),
        (EARTH_RADIUS_M * sin(lat)).alias("z"),
    )


def chord_limit(max_distance_m: int) -> float:
    """Return the chord length below which :func:`distance_m` is at most ``max_distance_m``."""
    return 2 * EARTH_RADIUS_M * math.sin((max_distance_m + 0.5) / (2 * EARTH_RADIUS_M))


def z_order(latitude: Column, longitude: Column) -> Column:
    """Compute the Z-order (Morton) index, which tends to preserve spatial locality."""

    def spread_bits(degrees: Column) -> Column:
        # Parsing binary digits as base 4 inserts a zero bit between adjacent bits.
        quantized = floor((degrees + 180) / 360 * (2**31 - 1))
        return conv(F.bin(quantized), 4, 10).cast("long")

    return spread_bits(latitude) * 2 + spread_bits(longitude)
