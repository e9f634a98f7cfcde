"""A coordinate-to-place lookup table that reduces calls to the slow public geocoder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count_distinct, when

from airshed.functions.geo import COORDINATE_PLACES, is_valid_coordinate
from airshed.operators.geocoding import (
    COORDINATE_KEY,
    get_geocoded_places,
    with_coordinate_key,
)
from airshed.sources.http import OK
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer


def coordinate_outcomes(
    location_records: DataFrame, geocode_responses: DataFrame
) -> DataFrame:
    """Return the station count, place and geocoding outcome for each valid rounded coordinate.

    ``outcome`` is ``answered``, ``failed`` or ``never_asked``.
    """
    coordinates = location_records.select("location_id", "coordinates.*")
    station_counts = (
        with_coordinate_key(
            coordinates.filter(is_valid_coordinate(col("latitude"), col("longitude")))
        )
        .groupBy(*COORDINATE_KEY)
        .agg(count_distinct("location_id").alias("station_count"))
    )
    outcome = when(bool_or(col("status") == OK), "answered").otherwise("failed")
    outcomes = geocode_responses.groupBy(*COORDINATE_KEY).agg(outcome.alias("outcome"))
    decimal_type = f"decimal({COORDINATE_PLACES + 3},{COORDINATE_PLACES})"
    return (
        station_counts.join(outcomes, COORDINATE_KEY, "left")
        .join(get_geocoded_places(geocode_responses), COORDINATE_KEY, "left")
        .fillna({"outcome": "never_asked"})
        .withColumns({name: col(name).cast(decimal_type) for name in COORDINATE_KEY})
    )


def refresh_lookup(
    location_records: DataFrame, geocode_responses: DataFrame, target: Layer
) -> DataFrame:
    """Overwrite ``place_lookup`` and the pending ``geocode_requests``, and return their union."""
    is_answered = col("outcome") == "answered"
    with scratch_scope():
        outcomes = materialize(coordinate_outcomes(location_records, geocode_responses))
        lookup_df = target.table("place_lookup").overwrite(outcomes.filter(is_answered))
        pending_df = target.table("geocode_requests").overwrite(
            outcomes.filter(~is_answered)
        )
    return lookup_df.unionByName(pending_df)
