"""Arithmetic on UTC timestamps stored as ``timestamp_ntz``.

``date_trunc``, ``date_format`` and ``unix_micros`` convert these through the session time zone and
shift values that fall into a daylight-saving gap. The expressions here do not depend on that zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000


def _to_column(time: Column | str) -> Column:
    return F.col(time) if isinstance(time, str) else time


def utc_literal(timestamp: date | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def epoch() -> Column:
    """Return the Unix epoch, which is also the sentinel for an unknown event time."""
    return utc_literal("1970-01-01 00:00:00")


def hours(count: Column | int) -> Column:
    """Return an interval of ``count`` hours."""
    return F.make_dt_interval(hours=F.lit(count))


def minutes(count: Column | int) -> Column:
    """Return an interval of ``count`` minutes."""
    return F.make_dt_interval(mins=F.lit(count))


def start_of_hour(time: Column | str) -> Column:
    return _to_column(time).cast("date").cast("timestamp_ntz") + hours(F.hour(time))


def hour_label(time: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:00``."""
    return F.concat(
        F.substring_index(_to_column(time).cast("string"), ":", 1), F.lit(":00")
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return seconds from ``start`` to ``end`` as a decimal, so sums keep microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(19, 6)")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of complete hours from ``start`` to ``end``."""
    return (_to_column(end) - _to_column(start)).cast("interval hour").cast("long")


def epoch_micros(time: Column | str) -> Column:
    return (seconds_between(epoch(), time) * MICROS_PER_SECOND).cast("long")


def period_number(time: Column | str, period_minutes: int) -> Column:
    """Return the index of the tumbling window containing ``time``, counted from the epoch."""
    return F.floor(seconds_between(epoch(), time) / (period_minutes * 60)).cast("long")


def hour_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of hourly timestamps from ``start`` to ``end``, inclusive."""
    return F.sequence(start, end, hours(1))


def list_hours(start: datetime, end: datetime) -> list[datetime]:
    """List the hour boundaries from ``start`` to ``end``, inclusive."""
    start_hour = start.replace(minute=0, second=0, microsecond=0)
    step = timedelta(hours=1)
    candidates = (
        start_hour + offset * step for offset in range((end - start_hour) // step + 1)
    )
    return [hour for hour in candidates if hour >= start]
