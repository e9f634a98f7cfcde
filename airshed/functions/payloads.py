"""Expressions for strict JSON parsing and station sensor lists."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    to_json,
    transform,
    try_variant_get,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}

# A random field name prevents the input from spoofing the envelope built around it.
_SENTINEL = f"document_{uuid.uuid4().hex}"


def parse_strict_json(text: Column, data_type: str) -> Column:
    """Parse a string containing exactly one well-formed JSON value into a struct or variant.

    Any other input returns null. Spark's parser ignores trailing content and may return partial
    results for malformed JSON, so the input is wrapped in an array and followed by a sentinel. The
    sentinel is the second element only if the input is complete and has no trailing content.
    Fields that don't match their declared type become null. Only documents with a parse error are
    parsed again, to distinguish type mismatches from malformed JSON.
    """
    is_variant = data_type == "variant"
    element_type = data_type.replace("struct<", f"struct<{_SENTINEL}: boolean, ", 1)
    envelope = concat(
        lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":true}}]}}')
    )
    parsed = from_json(
        envelope,
        f"{_SENTINEL} array<{element_type}>, error string",
        _STRICT_JSON_OPTIONS,
    )
    is_well_formed = from_json(
        envelope, "unread boolean, error string", _STRICT_JSON_OPTIONS
    )["error"].isNull()

    def extract_document(result: Column) -> Column:
        first = get(result[_SENTINEL], 0)
        second = get(result[_SENTINEL], 1)
        has_sentinel = (
            try_variant_get(second, f"$.{_SENTINEL}", "boolean")
            if is_variant
            else second[_SENTINEL]
        )
        is_valid = has_sentinel & (result["error"].isNull() | is_well_formed)
        return when(is_valid, first if is_variant else first.dropFields(_SENTINEL))

    return transform(array(parsed), extract_document)[0]


def clean_sensor_list(raw_sensors: Column) -> Column:
    """Serialize a station's raw sensor list (a variant) to compact JSON for storage.

    Keep only objects with an id, projected to ``id`` and ``name``. Order and duplicates are
    preserved. Non-array input returns ``[]``.
    """
    entries = raw_sensors.try_cast("array<struct<id: variant, name: variant>>")
    valid_entries = F.filter(
        entries, lambda e: e["id"].isNotNull() & ~is_variant_null(e["id"])
    )
    return coalesce(to_json(valid_entries, {"ignoreNullFields": "false"}), lit("[]"))


def parse_sensor_list(sensors_json: Column) -> Column:
    """Parse a stored sensor list, keeping entries with an id; null if it is null or malformed."""
    entries = parse_strict_json(sensors_json, "variant").try_cast(
        "array<struct<id: bigint, name: string>>"
    )
    return F.filter(entries, lambda entry: entry["id"].isNotNull())
