"""Streaming jobs that monitor data delivery: sensor uplink sessions and API request health."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from airshed.schemas import TableSpec
from airshed.sources.http import OK, RATE_LIMITED
from airshed.sources.scratch import materialize
from airshed.sources.tables import Layer, Table
from airshed.streaming.running import deduplicate_stream, for_each_batch

SESSIONS = TableSpec(
    "sensor_id bigint, session_start timestamp, session_end timestamp, record_count bigint",
    key=("sensor_id", "session_end"),
    month_column="session_end",
)

REQUEST_HEALTH = TableSpec(
    """source string, window_start timestamp, response_count bigint, ok_count bigint,
    limited_count bigint, failed_count bigint""",
    key=("source", "window_start"),
    month_column="window_start",
)


def sensor_sessions(
    records: DataFrame, target: Layer, gap: timedelta = timedelta(hours=36)
) -> DataStreamWriter:
    """Maintain ``sensor_sessions`` by sessionizing each sensor's records at most ``gap`` apart.

    Spark's session windows either drop late rows or emit all sessions with every batch. Instead,
    the stream only deduplicates, and each batch is merged with the adjacent stored sessions.
    Sessions are partitioned by end time, so months that ended before the batch are pruned.
    """
    table = target.table("sensor_sessions", SESSIONS)
    table.create()
    gap_micros = gap // timedelta(microseconds=1)

    def update_sessions(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() == batch_id:
            return
        # Records in the same gap-sized time bucket always share a session. Pre-aggregating them
        # leaves few rows per sensor, regardless of its record volume.
        fetched_micros = unix_micros("fetched_at")
        bucket_start = fetched_micros - pmod(fetched_micros, lit(gap_micros))
        new_sessions_df = batch_df.groupBy("sensor_id", bucket_start.alias("slot")).agg(
            F.min("fetched_at").alias("session_start"),
            F.max("fetched_at").alias("session_end"),
            count("*").alias("record_count"),
        )
        new_sessions_df = materialize(new_sessions_df.drop("slot"))
        adjacent_df = _find_adjacent_sessions(table, new_sessions_df, gap_micros)
        table.swap(
            adjacent_df,
            _merge_sessions(adjacent_df.unionByName(new_sessions_df), gap_micros),
            progress=batch_id,
        )

    deduplicated_df = deduplicate_stream(
        records.select("record_id", "sensor_id", "fetched_at")
    )
    return for_each_batch(deduplicated_df, update_sessions, "update")


def request_health(
    responses: DataFrame,
    target: Layer,
    window_duration: str = "10 minutes",
    slide_duration: str = "5 minutes",
) -> DataStreamWriter:
    """Maintain ``request_health``: success, rate-limit and failure counts per source and window."""
    table = target.table("request_health", REQUEST_HEALTH)
    table.create()
    is_ok, is_rate_limited = (
        col("status").eqNullSafe(status) for status in (OK, RATE_LIMITED)
    )
    count_conditions = {
        "response_count": lit(True),
        "ok_count": is_ok,
        "limited_count": is_rate_limited,
        "failed_count": ~is_ok & ~is_rate_limited,
    }

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if table.progress() == batch_id:
            return
        increments_df = batch_df.select(
            "source",
            window("fetched_at", window_duration, slide_duration)["start"].alias(
                "window_start"
            ),
            *[
                condition.cast("long").alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        sum_exprs = [F.sum(name).alias(name) for name in count_conditions]
        increments_df = materialize(
            increments_df.groupBy(*REQUEST_HEALTH.key).agg(*sum_exprs)
        )
        by_window = (
            table.matching(increments_df)
            .unionByName(increments_df)
            .groupBy(*REQUEST_HEALTH.key)
        )
        table.load(by_window.agg(*sum_exprs), check_key=False, progress=batch_id)

    deduplicated_df = deduplicate_stream(
        responses.select("source", "response_id", "fetched_at", "status")
    )
    return for_each_batch(deduplicated_df, update_counts, "update")


def _find_adjacent_sessions(
    table: Table, new_sessions_df: DataFrame, gap_micros: int
) -> DataFrame:
    """Return stored sessions within the gap of the time range of their sensor's new sessions."""
    start = unix_micros("session_start")
    end = unix_micros("session_end")
    bounds_df = new_sessions_df.groupBy(col("sensor_id").alias("sender")).agg(
        (F.min(start) - gap_micros).alias("earliest"),
        (F.max(end) + gap_micros).alias("latest"),
    )
    earliest_df = bounds_df.agg(
        timestamp_micros(F.min("earliest")).alias("session_end")
    )
    (first_month,) = table.months_of(earliest_df)
    stored_df = table.read([month for month in table.months() if month >= first_month])
    overlaps = (end >= col("earliest")) & (start <= col("latest"))
    return stored_df.join(
        bounds_df, (col("sensor_id") == col("sender")) & overlaps, "left_semi"
    )


def _merge_sessions(sessions_df: DataFrame, gap_micros: int) -> DataFrame:
    sensor_window = Window.partitionBy("sensor_id").orderBy(
        "session_start", "session_end"
    )
    max_previous_end = F.max("session_end").over(
        sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(max_previous_end)
    return (
        sessions_df.withColumn("opens", idle_micros > gap_micros)
        .withColumn("session", count_if("opens").over(sensor_window))
        .groupBy("sensor_id", "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("record_count").alias("record_count"),
        )
    )
