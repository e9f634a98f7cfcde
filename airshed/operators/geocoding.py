"""Reverse geocode stations to city and state, with one lookup per distinct rounded coordinate."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from airshed.functions.geo import coordinate_key, resolve_city
from airshed.operators.ordered import get_latest_records
from airshed.operators.skew import salted_join
from airshed.sources.http import OK

COORDINATE_KEY = ["latitude", "longitude"]


def with_coordinate_key(df: DataFrame) -> DataFrame:
    """Replace ``latitude`` and ``longitude`` with their geocoding lookup key."""
    return df.withColumns(coordinate_key(col("latitude"), col("longitude")))


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """Return the distinct non-null coordinate keys to geocode."""
    return with_coordinate_key(df.select(*COORDINATE_KEY)).distinct().dropna()


def get_geocoded_places(geocode_responses: DataFrame) -> DataFrame:
    """Return ``city`` and ``state`` from the latest successful response for each coordinate."""
    successful_responses = geocode_responses.filter(col("status") == OK).select(
        *COORDINATE_KEY,
        "response_id",
        resolve_city(col("address")).alias("city"),
        "address.state",
    )
    return get_latest_records(
        successful_responses, COORDINATE_KEY, ["response_id"]
    ).drop("response_id")


def enrich_city_state(stations: DataFrame, places: DataFrame) -> DataFrame:
    """Replace each station's coordinates with ``city`` and ``state``, which are null if unknown."""
    return salted_join(
        with_coordinate_key(stations), places, COORDINATE_KEY, "left"
    ).drop(*COORDINATE_KEY)
