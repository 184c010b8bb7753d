"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain cast would also accept "2024" or "2024-1-5 noon" as a date.
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}\z"
_SECONDS_PER_HOUR = 3600
_SECONDS_PER_DAY = 24 * _SECONDS_PER_HOUR


def parse_exact_day(text: Column) -> Column:
    """Parse `text` strictly as a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_day(text: Column) -> Column:
    """Like `parse_exact_day`, but surrounding spaces are allowed."""
    return parse_exact_day(F.trim(text))


def format_day(value: Column, zone: str | None = None) -> Column:
    """Format a date or local timestamp as yyyy-MM-dd. Pass `zone` to format an instant in it."""
    if zone is not None:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        utc_ntz = F.timestamp_add("second", F.unix_seconds(value), epoch)
        value = F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_ntz)
    return value.cast("date").cast("string")


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_hour(instant: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR
    )


def local_time_to_instant(local_time: Column, zone: Column) -> Column:
    """Convert `local_time` in `zone` to an instant, or null if `zone` is not an IANA time zone."""
    # Without codegen, even `try_make_timestamp` fails on an unknown time zone.
    known_zones = F.split(F.lit(" ".join(sorted(available_timezones()))), " ")
    units = ("year", "month", "day", "hour", "minute", "second")
    instant = F.try_make_timestamp(
        *(F.date_part(F.lit(unit), local_time) for unit in units), zone
    )
    return F.when(F.array_contains(known_zones, zone), instant)


def date_sequence(start: Column, end: Column) -> Column:
    """Return the array of dates from `start` to `end` inclusive, or null if `start > end`."""
    return F.when(start <= end, F.sequence(start, end))
