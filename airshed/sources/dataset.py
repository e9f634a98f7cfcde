"""Read-only access to a directory of exported Parquet tables."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from airshed.schemas import TABLES, TableSpec
from airshed.sources.files import HadoopPath


class TableSource(Protocol):
    """Interface for reading tables by name."""

    spark: SparkSession

    def table_names(self) -> list[str]:
        """List the names of existing tables."""

    def spec(self, name: str) -> TableSpec:
        """Return a table's schema and primary key."""

    def read(self, name: str) -> DataFrame:
        """Read all rows of a table."""


@dataclass(frozen=True)
class Dataset:
    """A directory that stores each table as a Parquet file or directory named ``NAME.parquet``."""

    spark: SparkSession
    folder: str

    def table_names(self) -> list[str]:
        """List the declared tables that exist in the directory."""
        entries = HadoopPath(self.spark, self.folder).names()
        return [name for name in TABLES if f"{name}.parquet" in entries]

    def spec(self, name: str) -> TableSpec:
        """Return a table's declared schema and primary key."""
        return TABLES[name]

    def read(self, name: str) -> DataFrame:
        """Read a table using its declared schema."""
        reader = self.spark.read.schema(self.spec(name).columns)
        return reader.parquet(f"{self.folder}/{name}.parquet")
