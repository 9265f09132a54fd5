"""Safe casts for text columns whose upstream format is not trusted.

Spark's own ``try_cast`` is more lenient than the feeds' contract (it
accepts ``+5`` as an integer and ``2026-01-01`` as a timestamp), so each cast
is guarded by a regular expression first.  ``\\z`` anchors at the true end of
the text; Java's ``$`` would also match before a final newline.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers: optional minus sign, digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Decimal numbers: digits, optional point and fraction ("5." yes, ".5" and "1e3" no).
DECIMAL_PATTERN = r"^-?[0-9]+\.?[0-9]*\z"
# Timestamps as text: "yyyy-MM-dd HH:mm:ss" or the ISO "T" form.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: Column | str) -> Column:
    """Trimmed text as a 32-bit int when it is a plain whole number; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))


def safe_double(c: Column | str) -> Column:
    """Trimmed text as a double when it matches the decimal pattern; else NULL."""
    t = F.trim(_col(c))
    return F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double"))


def safe_timestamp(c: Column | str) -> Column:
    """Text in ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-ddTHH:mm:ss`` form as a
    zone-less timestamp; blank, NULL, other text and impossible dates give NULL."""
    t = _col(c)
    return F.when(t.rlike(TIMESTAMP_PATTERN), t.try_cast("timestamp_ntz"))


def round_half_away(numerator: Column, denominator: int, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half away from zero, exactly.

    The division runs on decimals, so a value such as 3618 / 3600 = 1.005
    rounds to 1.01 rather than falling to the binary value just below it.
    """
    exact = numerator.cast("decimal(38,6)") / F.lit(denominator).cast("decimal(38,6)")
    return F.round(exact, digits).cast("double")
