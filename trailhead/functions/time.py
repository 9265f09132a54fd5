"""Time arithmetic on zone-less timestamps.

Differences are computed from calendar fields (date, hour, minute, second),
which for ``timestamp_ntz`` values do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01").cast("date")


def _whole_seconds(c: Column) -> Column:
    day = F.datediff(F.to_date(c), _epoch()).cast("long")
    return day * 86400 + F.hour(c) * 3600 + F.minute(c) * 60 + F.second(c)


def seconds_between_truncated(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, both first truncated to the second."""
    return _whole_seconds(end) - _whole_seconds(start)


def hours_between_truncated(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, both first truncated to the hour."""
    def hours(c: Column) -> Column:
        return F.datediff(F.to_date(c), _epoch()).cast("long") * 24 + F.hour(c)

    return hours(end) - hours(start)


def epoch_micros(c: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp."""
    seconds = _whole_seconds(c)
    fraction = (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("long") % 1_000_000
    return seconds * 1_000_000 + fraction
