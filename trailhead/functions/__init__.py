"""Column expressions shared by the jobs: safe casts, text cleanup, time arithmetic."""

from trailhead.functions.casts import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    round_half_away,
    safe_double,
    safe_int,
    safe_timestamp,
)
from trailhead.functions.text import facility_code, strip_space
from trailhead.functions.time import (
    epoch_micros,
    hours_between_truncated,
    seconds_between_truncated,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "epoch_micros",
    "facility_code",
    "hours_between_truncated",
    "round_half_away",
    "safe_double",
    "safe_int",
    "safe_timestamp",
    "seconds_between_truncated",
    "strip_space",
]
