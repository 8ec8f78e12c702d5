"""Strict ISO 8601 date and timestamp parsing.

Spark's casts also accept ``2001``, ``2001-2-3`` or a time alone, so the format is validated first.
Timestamps are ``timestamp_ntz`` values in UTC and never depend on the session time zone.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from starchart.functions.text import strip

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_TIME_PATTERN = rf"{_HOUR_PATTERN}(?::[0-5]\d(?::[0-5]\d(?:\.\d+)?)?)?"
_OFFSET_PATTERN = rf"(?:Z|[+-]{_HOUR_PATTERN}(?::?[0-5]\d)?)"

# Matches the date and time of a well-formed timestamp, excluding its UTC offset.
_WALL_TIME_PATTERN = (
    rf"\A{_DATE_PATTERN}(?:\z|[T ]{_TIME_PATTERN}(?={_OFFSET_PATTERN}?\z))"
)


def parse_date(text: Column | str) -> Column:
    """Parse the leading ``YYYY-MM-DD`` date of the trimmed text; null if missing or invalid."""
    return F.regexp_substr(strip(text), F.lit(rf"\A{_DATE_PATTERN}")).try_cast("date")


def parse_timestamp(text: Column | str) -> Column:
    """Parse the trimmed text to UTC; null unless the whole text is a date with an optional time.

    A date alone is parsed as midnight, and a time without an offset is assumed to be UTC. The
    offset is subtracted manually because Spark's parser only supports offsets up to 18 hours.
    """
    trimmed = strip(text)
    wall_time = F.regexp_extract(trimmed, _WALL_TIME_PATTERN, 0)
    offset = F.translate(F.substr(trimmed, F.length(wall_time) + 1), ":Z", "")
    signed_hhmm = F.rpad(offset, 5, "0").try_cast("int")
    hours = (signed_hhmm / 100).cast("int")
    minutes = signed_hhmm % 100
    return wall_time.try_cast("timestamp_ntz") - F.make_dt_interval(
        F.lit(0), hours, minutes
    )


def as_utc(moment: datetime) -> datetime:
    """Convert a datetime to naive UTC. A naive input is assumed to be UTC already."""
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def timestamp_literal(moment: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(as_utc(moment).isoformat()).cast("timestamp_ntz")


def descending_time_key(timestamp_col: str) -> Column:
    """Return a latest-first sort key for use in structs, whose fields only sort ascending."""
    return timestamp_literal(datetime(1970, 1, 1)) - F.col(timestamp_col)


def completed_years(start: Column, end: Column) -> Column:
    """Return the full years between two dates, as in an age calculation; negative if reversed."""

    def month_and_day(date_col: Column) -> Column:
        return F.struct(
            F.month(date_col).alias("month"), F.dayofmonth(date_col).alias("day")
        )

    return (
        F.year(end)
        - F.year(start)
        - (month_and_day(end) < month_and_day(start)).cast("int")
    )
