"""Date and time arithmetic on UTC ``timestamp_ntz`` values.

``date_trunc``, ``date_format`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in its daylight-saving gap. These functions avoid that conversion.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_moment(value: date | datetime) -> datetime:
    """Convert to a naive UTC datetime. A date is treated as midnight."""
    if not isinstance(value, datetime):
        return datetime.combine(value, time.min)
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000."""
    return F.lit(day.isoformat()).cast("date")


def timestamp_literal(moment: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(utc_moment(moment).isoformat(sep=" ")).cast("timestamp_ntz")


def _whole_seconds(moment: Column) -> Column:
    return (moment - timestamp_literal(datetime.min)).cast("long")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in seconds, after truncating both to whole seconds."""
    return _whole_seconds(end) - _whole_seconds(start)


def days_before(moment: Column, days: Column) -> Column:
    return moment - F.make_dt_interval(days)


def descending_time_key(moment: Column) -> Column:
    """Return a sort key that reverses timestamp order, for mixing sort directions within one struct."""
    return timestamp_literal(datetime.min) - moment


def to_local(moment: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), moment)


def format_to_seconds(moment: Column) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return F.substring_index(moment.cast("string"), ".", 1)


def week_start(moment: Column) -> Column:
    """Return the Monday on or before a date or timestamp."""
    return F.trunc(moment.cast("date"), "week")
