"""Models: configurable queries that populate the gold layer.

A model file contains one Spark SQL query. Comment lines of the form ``--: name = value`` define its
settings, with values in TOML syntax.
"""

from __future__ import annotations

import re
import tomllib
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from airshed.operators.readings import (
    DEFAULT_MONTHS_BACK,
    PM25,
    SensorNetwork,
    ReportWindow,
)
from airshed.sources.dataset import TableSource
from airshed.sources.files import HadoopPath
from airshed.sources.loading import Choice, LoadMethod

_SETTING_PATTERN = re.compile(r"^--:(.*)$", re.MULTILINE)

# Matches a trailing semicolon followed only by whitespace and line comments.
_FINAL_SEMICOLON = re.compile(r";(?:[\s;]|--[^\n'\"]*$|^--.*$)*+\Z", re.MULTILINE)


class ReportMode(Choice):
    """The output mode of a report model."""

    QUERY = "query"
    INSERT = "insert"
    OVERWRITE = "overwrite"


@dataclass(frozen=True)
class StagingModel:
    """Copies a bronze table to a gold table with the same name, schema and key.

    Attributes:
        source_table: The bronze table.
        load_method: A :class:`LoadMethod` (case-insensitive).
        query: SQL that selects rows from the bronze tables; by default all rows are copied.
        parameters: Values for the ``:name`` parameter markers in the query.
    """

    source_table: str
    load_method: str = LoadMethod.UPSERT
    query: str | None = None
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        LoadMethod.parse(self.load_method)
        if not self.source_table:
            raise ValueError("a staging model must name its source table")


@dataclass(frozen=True)
class ReportInputs:
    """The inputs to a report model.

    Attributes:
        tables: The gold layer.
        window: The model's pollutant and time range.
        shared_sums: Optional precomputed :meth:`station_sums`, shared across models.
    """

    tables: TableSource
    window: ReportWindow
    shared_sums: DataFrame | None = None

    def station_sums(self) -> DataFrame:
        """Return exact per-station sums of the readings in the window, with city and state."""
        if self.shared_sums is not None:
            return self.shared_sums
        readings = self.window.select(self.tables.read("measurements"))
        return SensorNetwork.of(self.tables).station_sums(readings, "city", "state")


@dataclass(frozen=True)
class ReportModel:
    """A parameterised query over the gold layer.

    Attributes:
        name: Identifies the model in results and logs.
        query: A function of :class:`ReportInputs`, or SQL. SQL references gold tables by name and
            may use ``:pollutant``, ``:months_back``, ``:run_time`` and ``:cutoff``. The last two
            are UTC strings in the tables' format, comparable to both strings and timestamps.
        mode: A :class:`ReportMode` (case-insensitive).
        target_table: The table to write; required unless the mode is ``query``.
        target_schema: The target table's namespace within the layer.
        pollutant: The parameter name to report on.
        months_back: The lookback period, in calendar months before the run.
        parameters: Values for additional ``:name`` parameter markers.
    """

    name: str
    query: str | Callable[[ReportInputs], DataFrame]
    mode: str = ReportMode.QUERY
    target_table: str | None = None
    target_schema: str | None = None
    pollutant: str = PM25
    months_back: int = DEFAULT_MONTHS_BACK
    parameters: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if (
            ReportMode.parse(self.mode) is not ReportMode.QUERY
            and not self.target_table
        ):
            raise ValueError(
                f"model {self.name} needs a target table in mode {self.mode}"
            )

    def window(self, run_time: datetime) -> ReportWindow:
        """Return the model's reporting window for the given run time."""
        return ReportWindow(run_time, self.months_back, self.pollutant)

    def rows(self, inputs: ReportInputs) -> DataFrame:
        """Run the model's query and return the result."""
        if callable(self.query):
            return self.query(inputs)
        window = inputs.window
        default_parameters = {
            "pollutant": window.pollutant,
            "months_back": window.months_back,
            "run_time": _format_utc_timestamp(window.run_time),
            "cutoff": _format_utc_timestamp(window.cutoff),
        }
        return run_sql(
            inputs.tables, self.query, {**default_parameters, **self.parameters}
        )


def run_sql(
    tables: TableSource, sql: str, parameters: Mapping[str, object] | None = None
) -> DataFrame:
    """Run a single query that references the source's tables by their unqualified names.

    The tables are bound as CTEs, so they shadow session views of the same name without replacing
    them. Parameters are bound as values and never interpolated into the SQL.
    """
    parameters = dict(parameters or {})
    search_text = " ".join([sql, *map(str, parameters.values())]).lower()
    dfs = {
        name: tables.read(name)
        for name in tables.table_names()
        if name.lower() in search_text
    }
    query = f"(\n{_FINAL_SEMICOLON.sub('', sql)}\n)"
    if not dfs:
        return tables.spark.sql(query, parameters)
    ctes = ", ".join(f"`{name}` AS (TABLE {{table_{name}}})" for name in dfs)
    escaped = query.replace("{", "{{").replace("}", "}}")
    table_kwargs = {f"table_{name}": df for name, df in dfs.items()}
    return tables.spark.sql(f"WITH {ctes} {escaped}", parameters, **table_kwargs)


def read_staging_models(spark: SparkSession, model_dir: str) -> list[StagingModel]:
    """Read staging models from a directory's ``.sql`` files, ordered by file name."""
    return [
        StagingModel(**{"source_table": "", **settings}, query=sql)
        for _, sql, settings in _read_model_files(spark, model_dir)
    ]


def read_report_models(spark: SparkSession, model_dir: str) -> list[ReportModel]:
    """Read report models from a directory's ``.sql`` files, ordered by file name."""
    return [
        ReportModel(name, sql, **settings)
        for name, sql, settings in _read_model_files(spark, model_dir)
    ]


def _format_utc_timestamp(timestamp: datetime) -> str:
    return timestamp.astimezone(UTC).isoformat().replace("+00:00", "Z")


def _read_model_files(
    spark: SparkSession, model_dir: str
) -> Iterator[tuple[str, str, dict]]:
    path = HadoopPath(spark, model_dir)
    if not path.exists():
        raise FileNotFoundError(f"there is no model folder at {model_dir}")
    for name in path.names():
        if name.endswith(".sql"):
            sql = (path / name).read_text()
            settings = "\n".join(line.strip() for line in _SETTING_PATTERN.findall(sql))
            yield name.removesuffix(".sql"), sql, tomllib.loads(settings)
