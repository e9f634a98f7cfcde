"""Date and time expressions that are independent of the session time zone.

Calendar arithmetic uses ``timestamp_ntz`` values that hold UTC time. Subtract them with ``-``,
because ``timestamp_diff`` would convert them through the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array_contains,
    call_function,
    coalesce,
    concat,
    convert_timezone,
    expr,
    lit,
    make_ym_interval,
    octet_length,
    raise_error,
    split,
    timestamp_micros,
    translate,
    trunc,
    unix_micros,
    weekday,
    when,
)

# Length of the API's timestamp format, e.g. 2024-03-05T08:00:00Z.
_STANDARD_ISO_LENGTH = 20

# Require a full date, since Spark's cast also accepts a bare year or a time without a date.
_STARTS_WITH_DATE = r"^\d{4}-\d\d-\d\d"

# IANA time zone aliases that Java doesn't list, mapped to their canonical names.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "MST": "America/Phoenix",
    "HST": "Pacific/Honolulu",
    "ROC": "Asia/Taipei",
}


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timestamp to a UTC ``timestamp_ntz``."""
    return _epoch() + unix_micros(timestamp) * _microsecond()


def from_utc_ntz(utc_ntz: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a timestamp."""
    return timestamp_micros(call_function("div", utc_ntz - _epoch(), _microsecond()))


def parse_utc_ntz(text: Column) -> Column:
    """Parse an ISO-8601 string into a UTC ``timestamp_ntz``.

    Null stays null, and invalid input fails the query. Strings without an offset are treated as
    UTC. The API's standard format takes a fast path that skips Spark's expensive time zone lookup.
    """
    is_standard_format = (octet_length(text) == _STANDARD_ISO_LENGTH) & text.endswith(
        "Z"
    )
    timestamp = coalesce(
        *[
            concat(text, lit(suffix)).try_cast("timestamp")
            for suffix in ("Z", "T00:00:00Z", "")
        ]
    )
    return coalesce(
        when(
            is_standard_format,
            text.substr(1, _STANDARD_ISO_LENGTH - 1).try_cast("timestamp_ntz"),
        ),
        when(text.rlike(_STARTS_WITH_DATE), to_utc_ntz(timestamp)),
        when(
            text.isNotNull(), raise_error(concat(lit("unreadable time text: "), text))
        ),
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 string into a timestamp, following the rules of :func:`parse_utc_ntz`."""
    return from_utc_ntz(parse_utc_ntz(text))


def utc_date(text: Column) -> Column:
    """Return the UTC date of an ISO-8601 string. An unparseable date fails the query."""
    return coalesce(
        when(text.endswith("Z"), text.try_cast("date")),
        parse_utc_ntz(text).cast("date"),
    )


def utc_month(text: Column) -> Column:
    """Return the first day of the UTC month for an ISO-8601 string."""
    return trunc(utc_date(text), "month")


def subtract_months(utc_ntz: Column, months: int) -> Column:
    """Subtract calendar months, preserving the time of day and clamping to the end of the month."""
    return utc_ntz - make_ym_interval(lit(0), lit(months))


def format_request_time(utc_ntz: Column) -> Column:
    """A UTC clock time as request parameters spell it, such as 2024-07-15T00:00:00+00:00."""
    datetime_str = utc_ntz.cast("string").substr(1, _STANDARD_ISO_LENGTH - 1)
    return concat(translate(datetime_str, " ", "T"), lit("+00:00"))


def zone_or_utc(zone_name: Column, spark: SparkSession) -> Column:
    """Return a Spark-compatible time zone for an exact IANA name, falling back to UTC."""
    java = spark._jvm.java
    java_zones = java.lang.String.join(
        " ", java.time.ZoneId.getAvailableZoneIds()
    ).split()
    # A single literal, split by the optimizer, is much faster to build than hundreds of literals.
    valid_zones = " ".join(
        sorted(zone for zone in java_zones if not zone.startswith("SystemV/"))
    )
    return coalesce(
        when(array_contains(split(lit(valid_zones), " "), zone_name), zone_name),
        *[when(zone_name == alias, zone) for alias, zone in _ZONE_ALIASES.items()],
        lit("UTC"),
    )


def local_weekday(utc_ntz: Column, zone: Column) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7) of a UTC ``timestamp_ntz`` in ``zone``."""
    return weekday(convert_timezone(lit("UTC"), zone, utc_ntz).cast("date")) + 1


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _microsecond() -> Column:
    return expr("INTERVAL '0.000001' SECOND")
