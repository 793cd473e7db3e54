"""Event time and arrival time helpers. All use UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regex components of an ISO-8601 timestamp.
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_MINUTE_PATTERN = _DATE_PATTERN + r"[T ]\d{2}:\d{2}"
_SECOND_PATTERN = _MINUTE_PATTERN + r":\d{2}(?:\.\d+)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d{2}(?::?\d{2})?)"


def parse_event_time(text: Column) -> Column:
    """Trim and parse an ISO-8601 string as a timestamp, assuming UTC if it has no offset.

    Malformed or invalid timestamps return null. The format is validated first because a plain
    cast also accepts strings such as ``2025`` or ``10:15``, resolving the latter to today's date.
    """
    trimmed = F.btrim(text, F.lit(" \t\r\n"))

    def matches(pattern: str) -> Column:
        return trimmed.rlike(rf"^{pattern}\z")

    return (
        F.when(matches(_SECOND_PATTERN + _OFFSET_PATTERN), trimmed)
        .when(matches(_SECOND_PATTERN), F.concat(trimmed, F.lit("Z")))
        .when(
            matches(_MINUTE_PATTERN + _OFFSET_PATTERN),
            F.regexp_replace(trimmed, _MINUTE_PATTERN, "$0:00"),
        )
        .when(matches(_MINUTE_PATTERN), F.concat(trimmed, F.lit(":00Z")))
        .when(matches(_DATE_PATTERN), F.concat(trimmed, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` date, returning null for invalid dates and other formats."""
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def format_event_time(timestamp: Column) -> Column:
    """Format a timestamp in UTC with microseconds, e.g. ``2026-01-13T02:30:00.000000+00:00``."""
    # Unlike date_format, to_csv accepts an explicit time zone.
    options = {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"}
    return F.when(timestamp.isNotNull(), F.to_csv(F.struct(timestamp), options))


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def period_index(timestamp: Column, duration: timedelta) -> Column:
    """Return the number of ``duration`` periods from the Unix epoch to a timestamp, floored."""
    epoch_micros = F.unix_micros(timestamp)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", epoch_micros - F.pmod(epoch_micros, period_micros), period_micros
    )


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Truncate a timestamp to the start of its UTC minute, hour or other fixed-length period."""
    return F.timestamp_micros(period_index(timestamp, duration) * to_micros(duration))


def utc_hour(timestamp: Column) -> Column:
    """Return the UTC hour of day, from 0 to 23."""
    return F.pmod(period_index(timestamp, timedelta(hours=1)), F.lit(24)).cast("int")


def utc_date(timestamp: Column) -> Column:
    return F.date_from_unix_date(period_index(timestamp, timedelta(days=1)).cast("int"))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the time from ``start`` to ``end`` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def arrival_date() -> Column:
    """Build the arrival date from the ``year``, ``month`` and ``day`` partition columns."""
    return F.make_date(*(F.col(part).cast("int") for part in ("year", "month", "day")))


def date_partition_columns(date: Column) -> dict[str, Column]:
    """Split a date into zero-padded ``year``, ``month`` and ``day`` partition columns."""
    return {
        "year": F.lpad(F.year(date).cast("string"), 4, "0"),
        "month": F.lpad(F.month(date).cast("string"), 2, "0"),
        "day": F.lpad(F.dayofmonth(date).cast("string"), 2, "0"),
    }
