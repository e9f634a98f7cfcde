"""Build the gold layer: staged copies of the bronze tables and the reports derived from them."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from airshed.analytics import reports
from airshed.concurrency import run_concurrently
from airshed.jobs.models import (
    ReportInputs,
    ReportMode,
    ReportModel,
    StagingModel,
    run_sql,
)
from airshed.operators.readings import ReportWindow
from airshed.schemas import BRONZE_TABLES
from airshed.sources.dataset import TableSource
from airshed.sources.jdbc import Database
from airshed.sources.loading import LoadMethod
from airshed.sources.scratch import materialize, scratch_scope
from airshed.sources.tables import Layer

Gold = Layer | Database

STANDARD_STAGING = tuple(
    StagingModel(name, LoadMethod.OVERWRITE) for name in BRONZE_TABLES
)

# Staged files are sorted by whichever of these columns exist in the table.
STAGING_SORT_COLUMNS = ("location_id", "sensor_id", "value")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StandardReport:
    """A report published on every run, defined by its builder and its place and rank columns."""

    build: Callable[[DataFrame, str], DataFrame]
    place: str
    rank: str = "pollution_rank"
    stamped: bool = False

    def __call__(self, inputs: ReportInputs) -> DataFrame:
        df = self.build(inputs.station_sums(), self.place)
        return (
            reports.add_updated_at(df, inputs.window.run_time) if self.stamped else df
        )


STANDARD_REPORTS = {
    "city_pollution_rank": StandardReport(reports.pollution_rank, "city"),
    "state_pm25_avg_rank": StandardReport(reports.pollution_rank, "state"),
    "city_pm25_variability_rank": StandardReport(
        reports.variability_rank, "city", rank="variability_rank"
    ),
    "city_pm25_aqi_category": StandardReport(reports.aqi_bands, "city", stamped=True),
    "state_pm25_aqi_category": StandardReport(reports.aqi_bands, "state", stamped=True),
}


@dataclass(frozen=True)
class ModelResult:
    """A report model's output: the stored table or, in query mode, the rows and row count."""

    rows: DataFrame
    row_count: int | None = None


def stage_table(bronze: TableSource, gold: Gold, model: StagingModel) -> DataFrame:
    """Run one staging model and return its gold table.

    A missing gold table is created with the source's schema and key. An empty result is treated
    as a failed extraction and leaves the existing gold rows unchanged.
    """
    source_spec = bronze.spec(model.source_table)
    sort_columns = tuple(
        name for name in STAGING_SORT_COLUMNS if name in source_spec.schema.names
    )
    table = gold.table(model.source_table, replace(source_spec, sort_by=sort_columns))
    is_full_copy = model.query is None
    if is_full_copy:
        df = bronze.read(model.source_table)
    else:
        df = run_sql(bronze, model.query, model.parameters)
    # A full copy inherits a valid key from its source, so skip the key check to avoid a shuffle.
    table.load(df, model.load_method, check_key=not is_full_copy, skip_empty=True)
    return table.read()


def run_staging_models(
    bronze: TableSource, gold: Gold, models: Sequence[StagingModel] = STANDARD_STAGING
) -> None:
    """Run staging models concurrently across tables, and in the given order within each table."""

    def run_table_models(table_name: str) -> None:
        for model in models:
            if model.source_table == table_name:
                stage_table(bronze, gold, model)

    table_names = dict.fromkeys(model.source_table for model in models)
    run_concurrently(
        gold.spark, [partial(run_table_models, name) for name in table_names]
    )


def run_report_model(
    model: ReportModel, inputs: ReportInputs, target: Gold
) -> ModelResult:
    """Run a model and, depending on its mode, count its rows or append to or overwrite its table."""
    df = model.rows(inputs)
    mode = ReportMode.parse(model.mode)
    if mode is ReportMode.QUERY:
        result = ModelResult(df, df.count())
        log.info("model %s gives %d rows", model.name, result.row_count)
        return result
    namespace = target.sublayer(model.target_schema) if model.target_schema else target
    table = namespace.table(model.target_table)
    table.load(df, mode)
    log.info("published model %s by %s", model.name, mode)
    return ModelResult(table.read())


def publish_report(name: str, inputs: ReportInputs, target: Gold) -> DataFrame:
    """Overwrite one of the :data:`STANDARD_REPORTS` and return it ordered by rank and place."""
    report = STANDARD_REPORTS[name]
    model = ReportModel(name, report, ReportMode.OVERWRITE, target_table=name)
    with scratch_scope():
        published_df = run_report_model(model, inputs, target).rows
    return reports.in_report_order(published_df, report.rank, report.place)


def publish_standard_reports(
    tables: TableSource, target: Gold, window: ReportWindow
) -> dict[str, DataFrame]:
    """Overwrite all five standard reports using a single scan of the readings."""
    with scratch_scope():
        station_sums = materialize(ReportInputs(tables, window).station_sums())
        inputs = ReportInputs(tables, window, station_sums)
        actions = [
            partial(publish_report, name, inputs, target) for name in STANDARD_REPORTS
        ]
        return dict(
            zip(STANDARD_REPORTS, run_concurrently(target.spark, actions), strict=True)
        )


def build_gold(
    bronze: TableSource,
    gold: Gold,
    run_time: datetime,
    staging: Sequence[StagingModel] = STANDARD_STAGING,
    own_reports: Sequence[ReportModel] = (),
) -> dict[str, DataFrame]:
    """Stage bronze, publish the standard reports from the staged copies, and return them.

    Custom models in ``own_reports`` run last and in order, so each can read earlier models' tables.
    """
    run_staging_models(bronze, gold, staging)
    published_reports = publish_standard_reports(gold, gold, ReportWindow(run_time))
    for model in own_reports:
        run_report_model(model, ReportInputs(gold, model.window(run_time)), gold)
    return published_reports


def union_reports(gold: TableSource) -> DataFrame:
    """Union the five stored reports, filling missing columns with null."""
    report_dfs = [
        gold.read(name)
        .withColumnsRenamed({report.place: "place", report.rank: "report_rank"})
        .withColumn("report", lit(name))
        for name, report in STANDARD_REPORTS.items()
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), report_dfs
    )
    return combined_df.select(
        "report",
        "place",
        "avg_pm25",
        "pm25_stddev",
        "sample_count",
        "aqi_category",
        "report_rank",
    )
