"""Ingest stations, sensors and daily PM2.5 readings into the bronze tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airshed.concurrency import run_concurrently
from airshed.functions.times import to_utc_ntz, parse_utc_ntz
from airshed.jobs.feeds import Feed
from airshed.operators import requests
from airshed.operators.extract import (
    REJECTS_SPEC,
    ExtractResult,
    extract_locations,
    extract_measurements,
    extract_sensors,
    preview,
)
from airshed.operators.geocoding import (
    distinct_coordinates,
    enrich_city_state,
    get_geocoded_places,
)
from airshed.operators.skew import materialize_if_large
from airshed.operators.stations import get_sensors_to_request
from airshed.schemas import BRONZE_TABLES, MEASUREMENTS, READING_KEY
from airshed.sources.jdbc import Database, DatabaseTable
from airshed.sources.loading import Audit, LoadMethod, conform_to_schema
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer, Table

# The source API's country ID for the United States.
DEFAULT_COUNTRY_ID = 155

# The bronze namespace that stores each table's rejected records.
REJECTED = "rejected"

log = logging.getLogger(__name__)


class IncompleteExtractError(RuntimeError):
    """Raised in strict mode when a request is unanswered or a record has no key."""


@dataclass(frozen=True)
class Ingest:
    """Loads the bronze tables for a single run. Each load reads back and returns its table.

    Attributes:
        feed: The source of API responses.
        bronze: The target Parquet layer or relational database.
        run_time: The logical timestamp of the run.
        strict: Fail on rejects instead of quarantining them in ``rejected/TABLE``.
        only_new_days: Load incrementally to save API quota, requesting only potential PM2.5 sensors
            and only the days after those stored. This misses corrections to stored days.
        audits: Additional checks by table name, which can abort a load before it is committed.
        page_size: Readings per page of a request.
    """

    feed: Feed
    bronze: Layer | Database
    run_time: datetime
    strict: bool = False
    only_new_days: bool = False
    audits: Mapping[str, Audit] = field(default_factory=dict)
    page_size: int = requests.MEASUREMENTS_PAGE_SIZE

    def locations(
        self, country_id: int = DEFAULT_COUNTRY_ID, load_method: str = LoadMethod.UPSERT
    ) -> DataFrame:
        """Load a country's stations, with cleaned sensor lists and geocoded city and state."""
        method = LoadMethod.parse(load_method)
        with scratch_scope():
            extract = extract_locations(self.feed.location_pages(country_id))
            stations = materialize_if_large(extract.rows)
            places = get_geocoded_places(
                self.feed.geocode_responses(distinct_coordinates(stations))
            )
            enriched = replace(extract, rows=enrich_city_state(stations, places))
            return self._load("locations", enriched, method, f"country {country_id}")

    def sensors(
        self, load_method: str = LoadMethod.UPSERT, stations: DataFrame | None = None
    ) -> DataFrame:
        """Load the details of every sensor listed in ``stations`` (default: bronze locations)."""
        method = LoadMethod.parse(load_method)
        with scratch_scope():
            requested = self._requested(stations)
            extract = extract_sensors(requested, self.feed.sensor_responses(requested))
            return self._load("sensors", extract, method, self._origin_of(stations))

    def measurements(
        self,
        load_method: str = LoadMethod.UPSERT,
        stations: DataFrame | None = None,
        *,
        dry_run: bool = False,
    ) -> DataFrame:
        """Load six months of PM2.5 readings for every sensor listed in ``stations``.

        A dry run extracts the full batch without writing to bronze. It logs the batch's schema and
        returns its row count and first rows.
        """
        method = LoadMethod.parse(load_method)
        if self.only_new_days and method is LoadMethod.OVERWRITE:
            raise ValueError(
                "overwriting with only the new days would drop the stored readings"
            )
        if dry_run:
            batch = conform_to_schema(
                self._extract_measurements(stations).rows, MEASUREMENTS
            )
            log.info(
                "dry run, nothing is loaded; the batch has the columns %s", batch.dtypes
            )
            return preview(
                batch.select(*READING_KEY, "value", "location_id"), READING_KEY
            )
        with scratch_scope():
            extract = self._extract_measurements(stations)
            return self._load(
                "measurements", extract, method, self._origin_of(stations)
            )

    def backfill(
        self,
        start: datetime,
        end: datetime,
        load_method: str = LoadMethod.UPSERT,
        stations: DataFrame | None = None,
    ) -> DataFrame:
        """Load the PM2.5 readings whose period starts in the range ``[start, end)``.

        The range may be any length. Out-of-range readings in the responses are filtered out.
        """
        method = LoadMethod.parse(load_method)
        if start.tzinfo is None or end.tzinfo is None or start > end:
            raise ValueError(
                "the span needs a start that is not after its end, both with a zone"
            )
        range_id = "span_{:%Y%m%dT%H%M%S}_{:%Y%m%dT%H%M%S}".format(
            start.astimezone(UTC), end.astimezone(UTC)
        )
        start_ts = to_utc_ntz(lit(start))
        end_ts = to_utc_ntz(lit(end))
        with scratch_scope():
            requested = self._requested(stations)
            plan = requests.build_time_range_plan(
                requested, start_ts, end_ts, self.page_size
            )
            extract = extract_measurements(
                requested, self.feed.apart(range_id).measurement_pages(plan)
            )
            period_start = parse_utc_ntz(col("period_datetime_from"))
            in_range = replace(
                extract,
                rows=extract.rows.filter(
                    (period_start >= start_ts) & (period_start < end_ts)
                ),
            )
            return self._load("measurements", in_range, method, range_id)

    def has_loaded(
        self,
        name: str,
        country_id: int = DEFAULT_COUNTRY_ID,
        load_method: str = LoadMethod.UPSERT,
    ) -> bool:
        """Check if a table and its rejects were last loaded for this run, country and method."""
        marker = self._mark(LoadMethod.parse(load_method), f"country {country_id}")
        return all(table.progress() == marker for table in self._tables(name))

    def _mark(self, method: LoadMethod, scope: str) -> str:
        return f"{method} at {self.run_time.astimezone(UTC).isoformat()} for {scope}"

    def _origin_of(self, stations: DataFrame | None) -> str:
        """Return the stations' load scope, which the sensor and reading loads inherit."""
        marker = self.bronze.table("locations").progress() if stations is None else None
        return (
            marker.partition(" for ")[2]
            if isinstance(marker, str)
            else "given stations"
        )

    def _tables(
        self, name: str
    ) -> tuple[Table, Table] | tuple[DatabaseTable, DatabaseTable]:
        rejects = self.bronze.sublayer(REJECTED).table(name, REJECTS_SPEC)
        return self.bronze.table(name, BRONZE_TABLES[name]), rejects

    def _requested(self, stations: DataFrame | None) -> DataFrame:
        stations = self.bronze.read("locations") if stations is None else stations
        return materialize_if_large(get_sensors_to_request(stations))

    def _extract_measurements(self, stations: DataFrame | None) -> ExtractResult:
        requested = self._requested(stations)
        page_size = self.page_size
        plan = requests.build_measurement_plan(
            requested, self.run_time, page_size=page_size
        )
        if self.only_new_days:
            inputs = [
                requested,
                *(self._tables(n)[0].read() for n in ("sensors", "measurements")),
            ]
            plan = requests.build_incremental_measurement_plan(
                *inputs, self.run_time, page_size=page_size
            )
            plan = materialize(plan)
        planned_sensors = plan.select(*requested.columns)
        return extract_measurements(planned_sensors, self.feed.measurement_pages(plan))

    def _load(
        self, name: str, extract: ExtractResult, method: LoadMethod, scope: str
    ) -> DataFrame:
        """Write the rows and rejects concurrently, committing the rejects only after the rows."""
        if self.strict and (reject := extract.rejects.first()):
            raise IncompleteExtractError(
                f"{name} is incomplete, for example {reject.asDict()}"
            )
        (table, rejects), marker = self._tables(name), self._mark(method, scope)
        rows_committed: Future[None] = Future()
        # Extracts are unique on the declared key, so only a different key needs a shuffle to check.
        key_differs = (
            table.exists() and self.bronze.spec(name).key != BRONZE_TABLES[name].key
        )
        audit = self.audits.get(name)

        def load_rows() -> None:
            try:
                table.load(
                    extract.rows,
                    method,
                    check_key=key_differs,
                    audit=audit,
                    progress=marker,
                )
                rows_committed.set_result(None)
            finally:
                rows_committed.cancel()

        def await_commit(_: DataFrame) -> None:
            rows_committed.result()

        def load_rejects() -> None:
            rejects.load(
                extract.rejects,
                LoadMethod.OVERWRITE,
                audit=await_commit,
                progress=marker,
            )

        run_concurrently(self.bronze.spark, [load_rows, load_rejects])
        log.info("loaded %s by %s", name, method)
        return table.read()
