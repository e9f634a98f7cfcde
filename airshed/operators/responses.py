"""Parse raw response bodies into records, deduplicate responses and track pagination.

A response is *successful* if it has status 200 and its body is a single JSON object. If a request
has several successful responses, the latest is used. Pagination starts at page 1 and stops at the
first page that is empty or has no successful response; a partial page does not stop it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    coalesce,
    col,
    count_if,
    lit,
    max_by,
    posexplode_outer,
    when,
)

from airshed.functions.payloads import parse_strict_json
from airshed.operators.ordered import RunningColumns, with_running_columns
from airshed.operators.skew import materialize_if_large, repartition_small_input
from airshed.sources.http import OK

# Placeholder record schema for when results only need to be counted.
_PLACEHOLDER_RECORD_TYPE = "struct<unread: boolean>"


def parse_responses(
    responses: DataFrame, record_type: str = _PLACEHOLDER_RECORD_TYPE
) -> DataFrame:
    """Replace ``body`` with its parsed ``results`` and ``result_count``.

    The count is null for unsuccessful responses, and 0 if the results are missing.
    ``unreadable_body`` keeps the text of a status-200 body that could not be parsed.
    """
    page = parse_strict_json(col("body"), f"struct<results: array<{record_type}>>")
    has_ok_status = col("status") == OK
    results = col("_page.results")
    malformed_body = when(has_ok_status & col("_page").isNull(), col("body"))
    result_count = when(col("_page").isNotNull(), coalesce(array_size(results), lit(0)))
    return (
        repartition_small_input(responses)
        .withColumn("_page", when(has_ok_status, page))
        .withColumns(
            {
                "results": results,
                "result_count": result_count,
                "unreadable_body": malformed_body,
            }
        )
        .drop("_page", "body")
    )


def explode_results(responses: DataFrame, record_type: str) -> DataFrame:
    """Explode each response into one row per ``record``, with a 1-based ``position``.

    A response without records keeps one row with a null position, so a single pass over the bodies
    yields both the records (:func:`is_record`) and response metadata (:func:`is_first_row`).
    """
    return (
        parse_responses(responses, record_type)
        .select("*", posexplode_outer("results").alias("position", "record"))
        .withColumn("position", col("position") + 1)
        .drop("results")
    )


def is_record() -> Column:
    """Return whether a row from :func:`explode_results` contains a record."""
    return col("position").isNotNull()


def is_first_row() -> Column:
    """Return true for exactly one row per response from :func:`explode_results`."""
    return col("position").isNull() | (col("position") == 1)


def is_successful_response() -> Column:
    """Return whether a parsed response has status 200 and a valid body."""
    return col("result_count").isNotNull()


def unreadable_responses(parsed: DataFrame) -> DataFrame:
    """Return the ``response_id`` and ``body`` of each status-200 response that failed to parse."""
    malformed = parsed.filter((col("status") == OK) & ~is_successful_response())
    return malformed.select(
        "response_id", col("unreadable_body").alias("body")
    ).distinct()


def get_latest_successful_responses(
    parsed: DataFrame, request_keys: Sequence[str]
) -> DataFrame:
    """Return ``response_id`` and ``result_count`` of each request's latest successful response."""
    return (
        parsed.filter(is_successful_response())
        .groupBy(*request_keys)
        .agg(
            F.max("response_id").alias("response_id"),
            max_by("result_count", "response_id").alias("result_count"),
        )
    )


def mark_reachable_pages(parsed: DataFrame, listing_key: str) -> DataFrame:
    """Return the successful pages per ``listing_key``, with a ``reached`` flag.

    Pagination reaches page p if and only if p - 1 non-empty pages precede it.
    """
    pages = get_latest_successful_responses(
        parsed.filter(col("page") >= 1), [listing_key, "page"]
    )
    pages = pages.withColumn("_filled", (col("result_count") > 0).cast("int"))
    running_columns = RunningColumns(sum_before={"_filled_before": "_filled"})
    return (
        with_running_columns(
            materialize_if_large(pages), [listing_key], ["page"], running_columns
        )
        .withColumn("reached", col("_filled_before") == col("page") - 1)
        .drop("_filled", "_filled_before")
    )


def summarize_pagination(
    listings: DataFrame, pages: DataFrame, listing_key: str
) -> DataFrame:
    """Summarize where pagination stopped for each distinct ``listing_key`` in ``listings``.

    ``complete`` is true if the stop page had a successful response. ``records_read`` counts the
    results before it and ``stray_records`` those after it. ``pages`` is the output of
    :func:`mark_reachable_pages`.
    """
    is_reached = col("reached")
    result_count = col("result_count")
    summary = pages.groupBy(listing_key).agg(
        (count_if(is_reached & (result_count > 0)) + 1).cast("int").alias("stop_page"),
        bool_or(is_reached & (result_count == 0)).alias("complete"),
        F.sum(when(is_reached, result_count)).alias("records_read"),
        F.sum(when(~is_reached, result_count)).alias("stray_records"),
    )
    return (
        listings.select(listing_key)
        .distinct()
        .join(summary, listing_key, "left")
        .fillna(
            {"stop_page": 1, "complete": False, "records_read": 0, "stray_records": 0}
        )
    )
