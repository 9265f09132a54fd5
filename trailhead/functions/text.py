"""Text cleanup used by the carrier feed normalizers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as Python's str.strip() sees it: Unicode
# white space plus the ASCII separators \x1c-\x1f.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_space(c: Column) -> Column:
    """Remove Unicode white space at both ends (tabs included, unlike ``trim``)."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def facility_code(c: Column) -> Column:
    """Facility code as stored downstream: stripped, first four characters,
    upper case; blank becomes NULL."""
    return F.nullif(F.upper(F.substring(strip_space(c), 1, 4)), F.lit(""))
