"""Carrier load files landed as raw text lines.

Each carrier sends one daily file layout, declared here as configuration:
delimiter, the line holding the header (banner rows sit above it) and the
pickup-date format.  A new carrier is a new entry; a carrier without an
entry is quarantined, never allowed to stop the others.

Lines are split and typed with built-in expressions in a single projection,
so parsing is a narrow stage regardless of file count or size.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailhead.functions.text import facility_code, strip_space


@dataclass(frozen=True)
class FeedLayout:
    carrier: str
    delimiter: str
    header_line: int = 1
    # Spark pattern of the pickup field and the shape it must have; None when
    # the carrier has no configured loader.
    date_pattern: str | None = None
    date_shape: str | None = None
    two_digit_year: bool = False
    blank_threshold: int = 50


# Per-carrier file layouts and blank-destination alert thresholds.
FEED_LAYOUTS: dict[str, FeedLayout] = {
    "CARRIER_A": FeedLayout("CARRIER_A", "|", 1, "M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", False, 100),
    "CARRIER_B": FeedLayout("CARRIER_B", ",", 1, "yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z", False, 10),
    "CARRIER_C": FeedLayout("CARRIER_C", "\t", 1, "d-MMM-yy", r"^[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}\z", True, 10),
    "CARRIER_D": FeedLayout("CARRIER_D", ",", 3, "yyyy-M-d H:m:s",
                            r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z", False, 50),
    "CARRIER_E": FeedLayout("CARRIER_E", "|", 1),
}
DEFAULT_BLANK_THRESHOLD = 50
FEED_FIELDS = ["load", "trailer", "origin", "destination", "pickup", "next_leg"]

RAW_DWELL_COLUMNS = [
    "load_id", "carrier_code", "trailer_id", "origin_facility", "raw_destination", "next_facility",
    "pickup_date", "delivery_date", "current_stage", "load_date",
]
NORMALIZED_COLUMNS = [
    "carrier_code", "load_id", "trailer_id", "origin_facility", "raw_destination", "pickup_date",
    "current_stage", "load_date",
]


def configured(layouts: dict[str, FeedLayout]) -> list[str]:
    return [c for c, lay in layouts.items() if lay.date_pattern]


def _by_carrier(carrier: Column, layouts: dict[str, FeedLayout], pick, default) -> Column:
    expr = None
    for name, lay in layouts.items():
        value = pick(lay)
        expr = F.when(carrier == name, value) if expr is None else expr.when(carrier == name, value)
    return default if expr is None else expr.otherwise(default)


def carrier_of(file_name: Column) -> Column:
    """Carrier code from a landed path: the second '/'-separated part, upper-cased."""
    return F.upper(F.split_part(file_name, F.lit("/"), F.lit(2)))


def tag_feed_lines(lines: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """All lines with carrier, data-line flag and split fields (nothing trimmed).

    Unknown carriers are split on ``,`` with the header on line 1 so their
    lines can still be counted and reported.
    """
    carrier = carrier_of(F.col("file_name"))
    header = _by_carrier(carrier, layouts, lambda lay: F.lit(lay.header_line), F.lit(1))
    fields = _by_carrier(carrier, layouts, lambda lay: F.split(F.col("line"), F.lit(re.escape(lay.delimiter)), -1),
                         F.split(F.col("line"), F.lit(","), -1))
    return lines.select(
        "file_name", "landed_at", "line_no", "line",
        carrier.alias("carrier"),
        (F.col("line_no") > header).alias("is_data"),
        fields.alias("fields"),
    ).withColumn("n_fields", F.size("fields"))


def parse_feed_lines(lines: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS,
                     keep_line: bool = False) -> DataFrame:
    """One row per data line of every landing: carrier, field count, fields, and the raw line if asked for."""
    return (tag_feed_lines(lines, layouts).where("is_data")
            .select("file_name", "landed_at", "line_no", "carrier", "n_fields", "fields", *["line"] * keep_line))


def first_landings(lines: DataFrame) -> DataFrame:
    """Lines of each file name's earliest landing; later re-landings are ignored.

    The per-file minimum is a partial aggregate with one row per file, so the
    join back is sized by the number of files, not lines.
    """
    first = lines.groupBy("file_name").agg(F.min("landed_at").alias("_first"))
    return lines.join(first, (lines["file_name"] == first["file_name"]) & (lines["landed_at"] == first["_first"]),
                      "left_semi")


def parse_pickup_date(text: Column, carrier: Column, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> Column:
    """Pickup text parsed by the carrier's format; blank or invalid gives NULL.

    Day and month may be unpadded.  Two-digit years 69-99 are 19xx, as in the
    loaders' strptime convention (Spark alone would read them as 20xx).
    """
    def parse(lay: FeedLayout) -> Column:
        if not lay.date_pattern:
            return F.lit(None).cast("date")
        d = F.when(text.rlike(lay.date_shape), F.try_to_date(text, lay.date_pattern))
        if lay.two_digit_year:
            d = F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
        return d

    return _by_carrier(carrier, layouts, parse, F.lit(None).cast("date"))


def normalize_feed_rows(parsed: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> tuple[DataFrame, DataFrame]:
    """Split parsed data lines into canonical load rows and quarantined lines.

    Quarantine reasons: ``unknown_carrier`` (no configured layout) and
    ``bad_field_count`` (not six fields).  Load rows keep exact repeats; see
    :func:`consolidate_feeds` for the de-duplicated form.
    """
    ok_carrier = F.col("carrier").isin(configured(layouts))
    reason = (F.when(~ok_carrier, "unknown_carrier")
               .when(F.col("n_fields") != len(FEED_FIELDS), "bad_field_count"))
    tagged = parsed.withColumn("reject_reason", reason)
    quarantine = tagged.where(F.col("reject_reason").isNotNull())
    good = tagged.where(F.col("reject_reason").isNull())
    f = {name: F.col("fields")[i] for i, name in enumerate(FEED_FIELDS)}
    staged = good.withColumn("_pickup_text", strip_space(f["pickup"]))
    rows = staged.select(
        F.col("carrier").alias("carrier_code"),
        strip_space(f["load"]).alias("load_id"),
        strip_space(f["trailer"]).alias("trailer_id"),
        facility_code(f["origin"]).alias("origin_facility"),
        facility_code(f["destination"]).alias("raw_destination"),
        parse_pickup_date(F.col("_pickup_text"), F.col("carrier"), layouts).alias("pickup_date"),
        F.when(F.length(f["next_leg"]) > 0, "IN_TRANSIT").otherwise("AT_DESTINATION").alias("current_stage"),
        F.expr("try_to_date(regexp_extract(file_name, '([0-9]{8})', 1), 'yyyyMMdd')").alias("load_date"),
        "file_name", "landed_at",
    )
    return rows, quarantine


def consolidate_feeds(lines: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> tuple[DataFrame, DataFrame]:
    """Canonical load rows from every file's first landing, exact repeats
    within a (carrier, load date) kept once; plus the quarantine."""
    rows, quarantine = normalize_feed_rows(parse_feed_lines(first_landings(lines), layouts), layouts)
    return rows.select(*NORMALIZED_COLUMNS).distinct(), quarantine


def as_raw_dwell(rows: DataFrame) -> DataFrame:
    """Canonical rows in the raw dwell table's layout (no next leg or delivery yet), with their arrival time."""
    return rows.select(
        "load_id", "carrier_code", "trailer_id", "origin_facility", "raw_destination",
        F.lit(None).cast("string").alias("next_facility"), "pickup_date",
        F.lit(None).cast("date").alias("delivery_date"), "current_stage", "load_date", "landed_at",
    )


def distinct_loads(rows: DataFrame) -> DataFrame:
    """Exact repeats within a carrier and load date kept once, as of their first arrival."""
    return rows.groupBy(*NORMALIZED_COLUMNS).agg(F.min("landed_at").alias("landed_at"))


def loaded_on_dates(loaded: DataFrame, batch: DataFrame) -> DataFrame:
    """Already-loaded canonical rows on the batch's load dates only.

    The batch spans a bounded list of days, so the read of a table
    partitioned by ``load_date`` is pruned to those partitions instead of
    scanning every load ever consolidated.
    """
    dates = [r[0] for r in batch.select("load_date").distinct().collect()]
    on_dates = F.col("load_date").isin([d for d in dates if d is not None])
    if None in dates:
        on_dates = on_dates | F.col("load_date").isNull()
    return loaded.where(on_dates).select(*NORMALIZED_COLUMNS)
