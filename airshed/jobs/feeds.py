"""Sources of API responses for ingestion, either recorded or fetched from the live services."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import partial
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from airshed.functions.payloads import parse_strict_json
from airshed.operators import requests
from airshed.operators.geocoding import COORDINATE_KEY
from airshed.operators.ordered import get_latest_records
from airshed.operators.responses import is_successful_response, parse_responses
from airshed.schemas import ADDRESS, TABLES
from airshed.sources.dataset import TableSource
from airshed.sources.http import (
    FIRST_SERVER_ERROR,
    OK,
    RATE_LIMITED,
    RateLimitError,
    Service,
    fetch,
)
from airshed.sources.loading import LoadMethod
from airshed.sources.scratch import materialize
from airshed.sources.tables import Layer, Table

# By default, each batch (wave) holds about this many seconds' worth of requests.
WAVE_SECONDS = 900


class Feed(Protocol):
    """Provides the API responses for a run. Results may include unrequested responses."""

    def location_pages(self, country_id: int) -> DataFrame:
        """Return station listing responses for the given country only."""

    def geocode_responses(self, coordinates: DataFrame) -> DataFrame:
        """Return reverse geocoding responses for distinct rounded coordinates."""

    def sensor_responses(self, sensors: DataFrame) -> DataFrame:
        """Return sensor detail responses for each ``sensor_id``."""

    def measurement_pages(self, request_plan: DataFrame) -> DataFrame:
        """Return responses for the planned measurement requests."""

    def apart(self, namespace: str) -> Feed:
        """Return a feed for other requests on the same sensors, isolating their responses."""
        return self


@dataclass(frozen=True)
class RecordedFeed(Feed):
    """Replays previously landed responses."""

    tables: TableSource

    def location_pages(self, country_id: int) -> DataFrame:
        return self.tables.read("location_pages").filter(
            col("country_id") == country_id
        )

    def geocode_responses(self, coordinates: DataFrame) -> DataFrame:
        return self.tables.read("geocode_responses")

    def sensor_responses(self, sensors: DataFrame) -> DataFrame:
        return self.tables.read("sensor_responses")

    def measurement_pages(self, request_plan: DataFrame) -> DataFrame:
        return self.tables.read("measurement_pages")


@dataclass(frozen=True)
class LiveFeed(Feed):
    """Calls the services in parallel and lands every attempt before it is read downstream.

    Attributes:
        service: The air-quality service.
        geocoder: The reverse geocoder.
        landing: The landing layer for this run. To save API quota, a restarted run only sends
            requests that have no final response there. A :class:`RecordedFeed` can replay it.
        earlier_geocodes: Geocoder responses from previous runs, used as a cache.
        requests_per_wave: Requests landed per batch, which limits the work lost on failure.
        page_size: Stations per page of the listing.
        zoom: The geocoder's level of detail.
    """

    service: Service
    geocoder: Service
    landing: Layer
    earlier_geocodes: DataFrame | None = None
    requests_per_wave: int | None = None
    page_size: int = requests.LOCATIONS_PAGE_SIZE
    zoom: int = requests.GEOCODE_ZOOM

    @classmethod
    def for_run(
        cls,
        service: Service,
        geocoder: Service,
        landing_root: Layer,
        country_id: int,
        run_time: datetime,
        **settings: int,
    ) -> LiveFeed:
        """Create a feed with a per-run landing namespace, reusing past geocodes at the same zoom."""
        prefix = f"country_{country_id}_at_"
        run_name = f"{prefix}{run_time.astimezone(UTC):%Y%m%dT%H%M%S}"
        feed = cls(service, geocoder, landing_root.sublayer(run_name), **settings)
        previous_runs = [
            name
            for name in landing_root.entries()
            if name.startswith(prefix) and name < run_name
        ]
        tables = (
            landing_root.sublayer(name).table("geocode_responses")
            for name in reversed(previous_runs)
        )
        cached_geocodes = next(
            (table.read() for table in tables if table.progress() == feed.zoom), None
        )
        return replace(feed, earlier_geocodes=cached_geocodes)

    def apart(self, namespace: str) -> LiveFeed:
        return replace(self, landing=self.landing.sublayer(namespace))

    def location_pages(self, country_id: int) -> DataFrame:
        country_df = self.landing.spark.range(country_id, country_id + 1).toDF(
            "country_id"
        )
        return self.listings(country_df).filter(col("country_id") == country_id)

    def listings(self, countries: DataFrame) -> DataFrame:
        """Fetch station listing responses for any number of distinct ``country_id`` values."""
        num_lanes = self.service.connections

        def fetch_pages(first_pages: DataFrame) -> DataFrame:
            attempts = materialize(
                fetch(first_pages, self.service, page_step=num_lanes)
            )
            # Parallel lanes fetch interleaved pages, so reassign response IDs in page order.
            return attempts.orderBy("country_id", "page", "attempt").withColumns(
                {
                    "crawl_id": col("country_id"),
                    "response_id": monotonically_increasing_id(),
                }
            )

        requests_df = requests.build_location_requests(
            countries, num_lanes, self.page_size
        )
        return self._fetch(
            "location_pages",
            requests_df,
            "country_id",
            self.page_size,
            fetch_pages,
            num_lanes,
        )

    def geocode_responses(self, coordinates: DataFrame) -> DataFrame:
        table = self._table("geocode_responses", self.zoom)
        if table.exists():
            completed_df = table.read().filter(
                (col("status") == OK) | _is_non_retryable()
            )
            coordinates = coordinates.join(completed_df, COORDINATE_KEY, "left_anti")
        fetch_batch = (
            self._geocode if self.earlier_geocodes is None else self._geocode_unknown
        )
        for batch in self._waves(coordinates, COORDINATE_KEY, self.geocoder):
            _land_attempts(table, fetch_batch(batch), self.zoom)
        return table.read()

    def sensor_responses(self, sensors: DataFrame) -> DataFrame:
        requests_df = requests.build_sensor_requests(sensors)
        fetch_batch = partial(fetch, service=self.service)
        return self._fetch(
            "sensor_responses", requests_df, "sensor_id", None, fetch_batch
        )

    def measurement_pages(self, request_plan: DataFrame) -> DataFrame:
        requests_df = requests.build_measurement_requests(request_plan)
        fetch_batch = partial(fetch, service=self.service)
        (page_size,) = request_plan.agg(F.max("page_limit")).first()
        return self._fetch(
            "measurement_pages", requests_df, "sensor_id", page_size, fetch_batch
        )

    def _geocode(self, coordinates: DataFrame) -> DataFrame:
        attempts = fetch(
            requests.geocode_requests(coordinates, self.zoom), self.geocoder
        )
        address = parse_strict_json(col("body"), f"struct<address: {ADDRESS}>")[
            "address"
        ]
        return attempts.withColumn("address", address)

    def _geocode_unknown(self, coordinates: DataFrame) -> DataFrame:
        """Geocode cache misses and copy cache hits so the run can be replayed independently."""
        successful_df = self.earlier_geocodes.filter(col("status") == OK)
        cached_df = get_latest_records(
            successful_df, COORDINATE_KEY, ["response_id"]
        ).join(coordinates, COORDINATE_KEY)
        fetched_df = self._geocode(
            coordinates.join(successful_df, COORDINATE_KEY, "left_anti")
        )
        combined_df = cached_df.unionByName(fetched_df.select(*cached_df.columns))
        return combined_df.withColumn("response_id", monotonically_increasing_id())

    def _fetch(
        self,
        table_name: str,
        requests_df: DataFrame,
        target: str,
        page_size: int | None,
        fetch_batch: Callable[[DataFrame], DataFrame],
        num_lanes: int = 1,
    ) -> DataFrame:
        """Send pending air-quality requests. Raise if retries are exhausted on HTTP 429."""
        table = self._table(table_name, page_size)
        request_key = [target, "page"] if "page" in requests_df.columns else [target]
        if table.exists():
            requests_df = _pending_requests(
                requests_df, table.read(), request_key, num_lanes
            )
        for batch in self._waves(requests_df, [target], self.service):
            landed_df = _land_attempts(table, fetch_batch(batch), page_size)
            latest_statuses = landed_df.groupBy(*request_key).agg(
                max_by("status", "response_id").alias("status")
            )
            if (
                throttled_row := latest_statuses.filter(col("status") == RATE_LIMITED)
                .drop("status")
                .first()
            ):
                raise RateLimitError(
                    f"{table_name} is still rate-limited at {throttled_row.asDict()}"
                )
        return table.read()

    def _table(self, name: str, setting: int | None) -> Table:
        """Open a landing table, checking that a restart hasn't changed its page size or zoom."""
        table = self.landing.table(name, TABLES[name])
        if setting is not None and table.progress() not in (None, setting):
            raise ValueError(
                f"{table.folder} was asked with {table.progress()}, not {setting}"
            )
        return table

    def _waves(
        self, requests_df: DataFrame, key: list[str], service: Service
    ) -> Iterator[DataFrame]:
        requests_df = materialize(requests_df)
        batch_size = (
            self.requests_per_wave or service.requests_per_second * WAVE_SECONDS
        )
        num_batches = max(1, math.ceil(requests_df.count() / batch_size))
        for batch_id in range(num_batches):
            yield requests_df.filter(pmod(xxhash64(*key), lit(num_batches)) == batch_id)


def _land_attempts(table: Table, attempts: DataFrame, setting: int | None) -> DataFrame:
    """Append attempts with response IDs above the current maximum, and return the stored rows."""
    (first_id,) = table.read().agg(coalesce(F.max("response_id") + 1, lit(0))).first()
    numbered_df = attempts.withColumn("response_id", col("response_id") + first_id)
    table.load(numbered_df, LoadMethod.INSERT, progress=setting)
    return table.read().filter(col("response_id") >= first_id)


def _pending_requests(
    requests_df: DataFrame, landed_df: DataFrame, request_key: list[str], num_lanes: int
) -> DataFrame:
    """Return requests with no final response. Pagination resumes at the first incomplete page."""
    final_responses = parse_responses(landed_df).filter(
        is_successful_response() | _is_non_retryable()
    )
    completed_df = materialize(final_responses.select(*request_key, "result_count"))
    if "page" not in request_key:
        return requests_df.join(completed_df, request_key, "left_anti")
    id_column = request_key[0]
    lane = (col("page") % num_lanes).alias("lane")
    successor_pages = completed_df.filter(col("result_count") > 0).select(
        id_column, col("page") + num_lanes
    )
    pending_pages = (
        requests_df.select(*request_key)
        .union(successor_pages)
        .join(completed_df, request_key, "left_anti")
    )
    next_pages = pending_pages.groupBy(id_column, lane).agg(F.min("page").alias("page"))
    return (
        requests_df.select("*", lane)
        .drop("page")
        .join(next_pages, [id_column, "lane"])
        .drop("lane")
    )


def _is_non_retryable() -> Column:
    """Check whether the response status indicates a permanent failure."""
    return (col("status") < FIRST_SERVER_ERROR) & ~col("status").isin(OK, RATE_LIMITED)
