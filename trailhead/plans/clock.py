"""The reporting clock.

Every job computes "now" from one explicit ``as_of`` value instead of
reading the wall clock, so a run can be repeated exactly.  A run takes
``as_of`` as an argument; without one it uses the session setting
``trailhead.as_of`` or the environment variable ``TRAILHEAD_AS_OF``.  A run
without any of them is an error.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

def resolve_as_of(spark: SparkSession, as_of: str | None = None) -> str:
    clock = as_of or spark.conf.get("trailhead.as_of", None) or os.environ.get("TRAILHEAD_AS_OF")
    if not clock:
        raise ValueError("no reporting clock: pass as_of, or set trailhead.as_of or TRAILHEAD_AS_OF")
    return clock


def as_of_datetime(as_of: str) -> dt.datetime:
    return dt.datetime.fromisoformat(as_of)


def as_of_date(as_of: str) -> dt.date:
    return as_of_datetime(as_of).date()


def day_offset(as_of: str, days: int) -> str:
    """The as_of date shifted by ``days``, as ``yyyy-MM-dd``."""
    return (as_of_date(as_of) + dt.timedelta(days=days)).isoformat()
