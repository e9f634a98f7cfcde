"""Load methods and primary key validation shared by all sinks."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from enum import StrEnum
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_contains, col, count

from airshed.operators.ordered import get_latest_records
from airshed.operators.skew import is_small
from airshed.schemas import TableSpec
from airshed.sources.files import sortable_splits
from airshed.sources.matches import filter_by_keys

# Validates a staged batch before it is committed, and raises to abort the load.
Audit = Callable[[DataFrame], None]

# Progress marker committed with a load so that the writer can resume after a restart.
Progress = int | str | None


class Choice(StrEnum):
    """An enum for case-insensitive configuration values."""

    @classmethod
    def parse(cls, value: str) -> Self:
        """Return the member matching ``value``, or raise ``ValueError`` listing valid values."""
        try:
            return cls(str(value).lower())
        except ValueError:
            raise ValueError(
                f"unknown {cls.__name__} {value!r}; use {', '.join(cls)}"
            ) from None


class LoadMethod(Choice):
    """How a batch is combined with a table's existing rows."""

    INSERT = "insert"
    OVERWRITE = "overwrite"
    UPSERT = "upsert"


class Conflict(StrEnum):
    """Types of primary key violation."""

    NULL_KEY = "null key"
    REPEATED_KEY = "key repeated in the batch"
    STORED_KEY = "key already stored"


class KeyConflictError(ValueError):
    """An entire batch was rejected because of a primary key violation."""

    def __init__(self, conflict: Conflict, sample_key: dict[str, object]) -> None:
        super().__init__(f"load refused: {conflict}, for example {sample_key}")
        self.conflict = conflict


def resolve_load_spec(
    batch_df: DataFrame,
    method: LoadMethod,
    declared_spec: TableSpec | None,
    existing_spec: TableSpec | None,
) -> TableSpec:
    """Resolve the schema and primary key that a table will have after a load.

    Only an overwrite can change an existing spec. It uses the declared spec if provided, or
    otherwise the batch's schema if the table has no key.
    """
    use_existing = existing_spec and (
        method is not LoadMethod.OVERWRITE or (existing_spec.key and not declared_spec)
    )
    spec = existing_spec if use_existing else declared_spec or TableSpec.of(batch_df)
    if method is LoadMethod.UPSERT and not spec.key:
        raise ValueError("cannot upsert into a table that has no key")
    return spec


def conform_to_schema(batch_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Select and cast the declared columns in order. Raise on missing columns or unsafe casts."""
    missing_columns = set(spec.schema.names) - set(batch_df.columns)
    if missing_columns:
        raise ValueError(f"the batch lacks the columns {sorted(missing_columns)}")
    return batch_df.to(spec.schema)


def deduplicate_by_key(
    batch_df: DataFrame, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key by ``order_by``, or all rows if ``order_by`` is empty."""
    if order_by and not spec.key:
        raise ValueError("a row order needs a table that has a key")
    return get_latest_records(batch_df, spec.key, order_by) if order_by else batch_df


def require_valid_key(batch_df: DataFrame, key: Sequence[str]) -> None:
    """Raise :class:`KeyConflictError` if ``batch_df`` contains null or duplicate keys."""
    has_null_key = array_contains(array(*[col(name).isNull() for name in key]), True)
    violations_df = (
        batch_df.groupBy(*key)
        .agg(count("*").alias("_copies"))
        .filter(has_null_key | (col("_copies") > 1))
        .select(*key)
        .orderBy(has_null_key.desc())
    )
    with sortable_splits(batch_df.sparkSession):
        violation = violations_df.first()
    if violation is not None:
        conflict = (
            Conflict.NULL_KEY if None in tuple(violation) else Conflict.REPEATED_KEY
        )
        raise KeyConflictError(conflict, violation.asDict())


def require_new_keys(
    batch_df: DataFrame, existing_df: DataFrame, key: Sequence[str]
) -> None:
    """Raise :class:`KeyConflictError` if any key in ``batch_df`` is already in ``existing_df``.

    For large tables, only the keys that are likely to be in the batch are shuffled and sorted.
    """
    existing_keys = existing_df.select(*key)
    batch_keys = batch_df.select(*key)
    violations_df = (
        existing_keys.join(batch_keys, list(key))
        if is_small(existing_keys)
        else filter_by_keys(existing_keys, batch_keys, key)
    )
    with sortable_splits(existing_df.sparkSession):
        violation = violations_df.first()
    if violation is not None:
        raise KeyConflictError(Conflict.STORED_KEY, violation.asDict())
