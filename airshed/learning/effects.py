"""Estimate station levels adjusted for weather and season with a two-way fixed effects model.

Within a state, the logarithm of a reading is modelled as a station effect plus a date effect. The
least-squares problem is solved directly rather than iteratively. The number of stations is
unbounded, but each station effect can be eliminated from the normal equations independently. This
leaves one small system per state, with one unknown per date, summed from per-task partial results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    exp,
    explode,
    inline,
    log,
    struct,
    unix_date,
)

from airshed.operators.components import find_component_roots
from airshed.operators.readings import filter_plausible_pm25, reading_day
from airshed.operators.skew import HotKeys, lookup_join
from airshed.sources.scratch import materialize

_EQUATION_SCHEMA = (
    "state string, day int, readings double, residual double, overlap array<double>"
)
_DATE_EFFECT_SCHEMA = "state string, day int, effect double"

# Approximate cost of a station row relative to a typical row, since it holds all of its days.
_STATION_WEIGHT = 20


def fit_station_effects(measurements: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each station's geometric mean, both raw (``raw_level``) and adjusted for date effects.

    Within each connected component of stations and dates linked by readings, the date effects have
    a reading-weighted mean of zero, so ``adjusted_level`` stays on the scale of the measurements.
    """
    station_states = locations.filter(col("state").isNotNull()).select(
        "location_id", "state"
    )
    stations = materialize(
        filter_plausible_pm25(measurements)
        .filter(col("value") > 0)
        .groupBy("location_id", unix_date(reading_day()).alias("day"))
        .agg(F.count("*").alias("readings"), F.sum(log("value")).alias("log_sum"))
        # One entry per date, so the list size is bounded by the number of dates.
        .groupBy("location_id")
        .agg(collect_list(struct("day", "readings", "log_sum")).alias("days"))
        .join(station_states, "location_id")
    )
    station_days = stations.select("location_id", "state", inline("days"))
    count = F.sum("readings")
    log_sum = F.sum("log_sum")
    date_effect_sum = F.sum(col("readings") * col("effect"))
    return (
        lookup_join(station_days, _solve_date_effects(stations), ["state", "day"])
        .groupBy("location_id", "state")
        .agg(
            count.alias("reading_count"),
            exp(log_sum / count).alias("raw_level"),
            exp((log_sum - date_effect_sum) / count).alias("adjusted_level"),
        )
    )


def _solve_date_effects(stations: DataFrame) -> DataFrame:
    days = stations.select(explode("days.day")).distinct().collect()
    calendar = np.array(sorted(day for (day,) in days), dtype=np.int32)

    def eliminate_station_effects(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        system = _DateNormalEquations(calendar)
        for batch in batches:
            system.add_stations(batch)
        yield system.equations()

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system = _DateNormalEquations(calendar)
        for batch in batches:
            system.add_equations(batch)
        yield system.solution()

    hot_keys = HotKeys.of(stations, ["state"], row_weight=_STATION_WEIGHT)
    salted_groups = hot_keys.salt(stations, by=["location_id"]).groupBy(
        *hot_keys.salted_keys
    )
    partial_equations = salted_groups.applyInArrow(
        eliminate_station_effects, _EQUATION_SCHEMA
    )
    return partial_equations.groupBy("state").applyInArrow(solve, _DATE_EFFECT_SCHEMA)


class _DateNormalEquations:
    """The normal equations for one state's date effects, with the station effects eliminated."""

    def __init__(self, calendar: np.ndarray) -> None:
        self._calendar = calendar
        self._state = None
        self._readings = np.zeros(len(calendar))
        self._residual = np.zeros(len(calendar))
        self._overlap = np.zeros((len(calendar), len(calendar)))

    def add_stations(self, batch: pa.RecordBatch) -> None:
        self._state = batch["state"][0]
        day, counts, log_sum = (
            np.asarray(field) for field in batch["days"].flatten().flatten()
        )
        station_idx = np.repeat(
            np.arange(batch.num_rows), batch["days"].value_lengths()
        )
        date_idx = np.searchsorted(self._calendar, day)
        weights = np.zeros((batch.num_rows, len(self._calendar)))
        weights[station_idx, date_idx] = counts
        totals = weights.sum(axis=1)
        means = np.bincount(station_idx, log_sum) / totals
        np.add.at(self._residual, date_idx, log_sum - counts * means[station_idx])
        self._readings += weights.sum(axis=0)
        self._overlap += weights.T @ (weights / totals[:, None])

    def add_equations(self, batch: pa.RecordBatch) -> None:
        self._state = batch["state"][0]
        date_idx = np.searchsorted(self._calendar, np.asarray(batch["day"]))
        overlap = np.asarray(batch["overlap"].flatten()).reshape(batch.num_rows, -1)
        np.add.at(self._readings, date_idx, np.asarray(batch["readings"]))
        np.add.at(self._residual, date_idx, np.asarray(batch["residual"]))
        np.add.at(self._overlap, date_idx, overlap)

    def equations(self) -> pa.RecordBatch:
        observed = self._readings > 0
        return self._per_date(
            readings=self._readings[observed],
            residual=self._residual[observed],
            overlap=list(self._overlap[observed]),
        )

    def solution(self) -> pa.RecordBatch:
        observed = self._readings > 0
        counts = self._readings[observed]
        overlap = self._overlap[np.ix_(observed, observed)]
        # Date effects are identified only up to a constant per connected component. Penalising a
        # nonzero component mean makes the system nonsingular and selects the zero-mean solution.
        component = find_component_roots(len(counts), *np.nonzero(overlap))
        weights = counts / np.bincount(component, counts)[component]
        centring = (component[:, None] == component) * np.outer(counts, weights)
        system = np.diag(counts) - overlap + centring
        return self._per_date(effect=np.linalg.solve(system, self._residual[observed]))

    def _per_date(self, **columns: object) -> pa.RecordBatch:
        days = self._calendar[self._readings > 0]
        return pa.record_batch(
            {"state": pa.repeat(self._state, len(days)), "day": days, **columns}
        )
