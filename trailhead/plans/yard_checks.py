"""Checks and rollups over the yard snapshot, its history and its sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.casts import DECIMAL_PATTERN, INTEGER_PATTERN, TIMESTAMP_PATTERN
from trailhead.functions.time import epoch_micros
from trailhead.plans import yard
from trailhead.plans.clock import day_offset, resolve_as_of
from trailhead.session import read_table


def _dec(c: str):
    """Dwell hours carry two decimals; summing them as decimals keeps means exact."""
    return F.col(c).cast("decimal(20,2)")


# --------------------------------------------------------------------------- history

def visit_days(history: DataFrame) -> DataFrame:
    """One row per visit and snapshot date: its check-out, dwell and facilities among checked-out rows.

    Visits that are still open have a row without them, so that every date of
    the history has rows here.
    """
    closed = F.col("checkout_time").isNotNull()
    return history.groupBy("snapshot_date", "equipment_visit_id").agg(
        F.max("checkout_time").alias("checkout_time"),
        F.max(F.when(closed, F.col("yard_dwell_hours"))).alias("yard_dwell_hours"),
        F.sort_array(F.collect_set(F.when(closed, F.col("facility_code")))).alias("facility_codes"))


def final_visits(days: DataFrame) -> DataFrame:
    """Processed trailers from :func:`visit_days`: each checked-out visit as its last date shows it."""
    return days.where(F.col("checkout_time").isNotNull()).groupBy("equipment_visit_id").agg(
        F.min("snapshot_date").alias("first_snapshot_date"),
        F.max("snapshot_date").alias("last_snapshot_date"),
        F.max_by(F.struct("checkout_time", "yard_dwell_hours", "facility_codes"), "snapshot_date").alias("_last"),
        F.count(F.lit(1)).cast("long").alias("snapshot_days"),
    ).select("equipment_visit_id", "first_snapshot_date", "last_snapshot_date",
             "_last.checkout_time", "_last.yard_dwell_hours", "snapshot_days", "_last.facility_codes")


def processed_trailers(history: DataFrame) -> DataFrame:
    """One row per checked-out visit with its final dwell."""
    return final_visits(visit_days(history)).drop("facility_codes")


def daily_inbound(history: DataFrame) -> DataFrame:
    return history.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        F.coalesce(F.sum("inbound_check"), F.lit(0)).cast("long").alias("inbound"))


def inbound_trend(history: DataFrame, days: int = 5) -> DataFrame:
    """Rows and inbound trailers for the newest ``days`` snapshot dates."""
    return daily_inbound(history).orderBy(F.col("snapshot_date").desc()).limit(days)


def inbound_jump_alert(history: DataFrame, threshold: int = 5000) -> DataFrame:
    """Day-over-day change of the network inbound total, flagged above
    ``threshold`` in either direction; a missing previous day gives NULL."""
    daily = daily_inbound(history).select("snapshot_date", "inbound")
    prev = daily.select(F.date_add("snapshot_date", 1).alias("_d"), F.col("inbound").alias("previous_inbound"))
    j = daily.join(prev, daily["snapshot_date"] == prev["_d"], "left")
    change = F.col("inbound") - F.col("previous_inbound")
    return j.select("snapshot_date", "inbound", "previous_inbound", change.alias("change"),
                    F.coalesce(F.abs(change) > threshold, F.lit(False)).alias("alert"))


def silent_facilities(history: DataFrame, today: str, yesterday: str, threshold: int = 100,
                      include_missing: bool = False) -> DataFrame:
    """Facilities with zero inbound today after more than ``threshold``
    yesterday.  ``include_missing`` also reports facilities with no rows
    today (the original check cannot see them)."""
    h = history.where(F.col("facility_code").isNotNull()
                      & F.col("snapshot_date").isin(F.lit(today).cast("date"), F.lit(yesterday).cast("date")))
    per = h.groupBy("facility_code").agg(
        F.sum(F.when(F.col("snapshot_date") == F.lit(today).cast("date"), F.col("inbound_check"))).cast("long").alias("_today"),
        F.count_if(F.col("snapshot_date") == F.lit(today).cast("date")).alias("_today_rows"),
        F.sum(F.when(F.col("snapshot_date") == F.lit(yesterday).cast("date"), F.col("inbound_check"))).cast("long").alias("yesterday_inbound"),
    )
    has_today = F.col("_today_rows") > 0
    cond = (F.col("yesterday_inbound") > threshold) & (F.coalesce("_today", F.lit(0)) == 0)
    if not include_missing:
        cond = cond & has_today
    out = per.where(cond).select("facility_code", F.coalesce("_today", F.lit(0)).cast("long").alias("today_inbound"),
                                 "yesterday_inbound", has_today.alias("has_rows_today"))
    return out if include_missing else out.drop("has_rows_today")


def inbound_dwell_by_facility(history: DataFrame) -> DataFrame:
    """Daily inbound dwell flash per facility and region.

    Rows are first reduced per (date, facility, region, visit) so that the
    distinct-visit counts need no extra expansion, then aggregated per group.
    """
    inbound = history.where(F.col("inbound_check") == 1)
    keys = ["snapshot_date", "facility_code", "region"]
    per_visit = inbound.groupBy(*keys, "equipment_visit_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((F.col("checkin_time").isNotNull() & F.col("checkout_time").isNull()).cast("int")).alias("_open"),
        F.count_if(F.col("yard_dwell_hours") >= 72).alias("_long"),
        F.sum(F.when(F.col("yard_dwell_hours") > 0, _dec("yard_dwell_hours"))).alias("_dwell_sum"),
        F.count_if(F.col("yard_dwell_hours") > 0).alias("_dwell_n"),
    )
    agg = per_visit.groupBy(*keys).agg(
        F.sum("_rows").cast("long").alias("inbound_rows"),
        F.count("equipment_visit_id").cast("long").alias("inbound_visits"),
        F.count(F.when((F.col("_open") == 1) & F.col("equipment_visit_id").isNotNull(), 1)).cast("long").alias("open_visits"),
        F.sum("_long").cast("long").alias("over_72h"),
        F.sum("_dwell_sum").alias("_s"), F.sum("_dwell_n").alias("_n"),
    )
    return agg.select(*keys, "inbound_rows", "inbound_visits", "open_visits", "over_72h",
                      F.when(F.col("_n") > 0, F.col("_s").cast("double") / F.col("_n")).alias("mean_dwell_hours"))


# --------------------------------------------------------------------------- snapshot

def dwell_sanity(snapshot: DataFrame, low: float = 1.5, high: float = 4.0) -> DataFrame:
    """Network mean dwell (days) of inbound trailers with positive dwell."""
    rows = snapshot.where((F.col("inbound_check") == 1) & (F.col("yard_dwell_hours") > 0))
    agg = rows.agg(F.sum(_dec("yard_dwell_hours")).alias("_s"), F.count(F.lit(1)).cast("long").alias("trailer_count"))
    mean_days = F.round(F.col("_s") / F.col("trailer_count") / 24, 2).cast("double")
    return agg.select(
        F.when(F.col("trailer_count") > 0, mean_days).alias("avg_dwell_days"),
        "trailer_count",
    ).select("avg_dwell_days", "trailer_count",
             F.coalesce(F.col("avg_dwell_days").between(low, high), F.lit(False)).alias("in_band"))


def floored_mean_dwell(snapshot: DataFrame) -> DataFrame:
    """Mean dwell per facility with negative dwell counted as zero.

    ``greatest`` alone would turn NULL into 0, so NULL dwell is filtered
    inside the aggregate instead.
    """
    d = F.col("yard_dwell_hours")
    agg = snapshot.groupBy("facility_code").agg(
        F.count(F.lit(1)).cast("long").alias("trailer_rows"),
        F.count(d).cast("long").alias("dwell_rows"),
        F.count_if(d < 0).cast("long").alias("negative_rows"),
        F.sum(F.when(d.isNotNull(), F.greatest(F.lit(0), d).cast("decimal(20,2)"))).alias("_s"),
    )
    return agg.select("facility_code", "trailer_rows", "dwell_rows", "negative_rows",
                      F.when(F.col("dwell_rows") > 0, F.col("_s").cast("double") / F.col("dwell_rows")).alias("mean_dwell_hours"))


# --------------------------------------------------------------------------- appointments

def snapshot_grain_audit(appointments: DataFrame) -> DataFrame:
    """Unit totals per facility over every record version against the current one."""
    ranked = yard.typed_appointments(appointments)
    w = Window.partitionBy("appointment_id").orderBy(F.col("version").desc_nulls_last())
    flagged = ranked.withColumn("_current", F.rank().over(w) == 1)
    agg = flagged.groupBy("facility_code").agg(
        F.count(F.lit(1)).cast("long").alias("raw_rows"),
        F.count_if("_current").cast("long").alias("current_rows"),
        F.coalesce(F.sum("unit_count"), F.lit(0)).cast("long").alias("raw_units"),
        F.coalesce(F.sum(F.when(F.col("_current"), F.col("unit_count"))), F.lit(0)).cast("long").alias("current_units"),
    )
    return agg.withColumn("inflation", F.when(F.col("current_units") != 0,
                                               F.col("raw_units") / F.col("current_units")).cast("double"))


def appointment_version_ties(appointments: DataFrame) -> DataFrame:
    """Appointments with several current rows: tied top versions or no parsable version."""
    typed = yard.typed_appointments(appointments)
    w = Window.partitionBy("appointment_id").orderBy(F.col("version").desc_nulls_last())
    flagged = typed.withColumn("_current", F.rank().over(w) == 1)
    agg = flagged.groupBy("appointment_id").agg(
        F.count_if("_current").cast("long").alias("current_rows"),
        F.count(F.lit(1)).cast("long").alias("all_rows"),
        F.max("version").alias("top_version"),
        F.count_distinct(F.when(F.col("_current"), F.col("status"))).cast("long").alias("distinct_statuses"),
    )
    return agg.where(F.col("current_rows") > 1).withColumn(
        "reason", F.when(F.col("top_version").isNull(), "no_version").otherwise("tie"))


def appointment_cast_audit(appointments: DataFrame) -> DataFrame:
    """Per text column: NULLs, blanks, rejects, overflows and lost digits of
    its intended cast, in one scan and one global aggregate."""
    def stats(name: str, pattern: str, overflow, lost):
        raw = F.col(name)
        t = F.trim(raw)
        blank = raw.isNotNull() & (t == "")
        # numbers may be padded, timestamps may not: so do the casts read them
        matches = raw.isNotNull() & (raw if pattern == TIMESTAMP_PATTERN else t).rlike(pattern)
        return [
            F.count_if(raw.isNull()).alias(f"{name}__nulls"),
            F.count_if(blank).alias(f"{name}__blanks"),
            F.count_if(raw.isNotNull() & ~blank & ~matches).alias(f"{name}__rejected"),
            F.count_if(matches & overflow(t)).alias(f"{name}__overflow"),
            F.count_if(matches & lost(t)).alias(f"{name}__lost"),
        ]

    def never(t):
        return F.lit(False)

    def int_part(t):
        return F.regexp_replace(F.regexp_extract(t, r"^-?([0-9]+)", 1), "^0+", "")

    def frac_part(t):
        return F.regexp_replace(F.regexp_extract(t, r"\.([0-9]*)\z", 1), "0+\\z", "")

    def int_overflow(t):
        return t.try_cast("int").isNull()

    def decimal_overflow(t):
        return F.length(int_part(t)) > 8

    def decimal_lost(t):
        return F.length(frac_part(t)) > 2

    specs = {
        "unit_count": (INTEGER_PATTERN, int_overflow, never),
        "record_version": (DECIMAL_PATTERN, decimal_overflow, decimal_lost),
        "creation_datetime": (TIMESTAMP_PATTERN, never, never),
        "arrival_datetime": (TIMESTAMP_PATTERN, never, never),
    }
    exprs = [F.count(F.lit(1)).alias("row_count")]
    for name, (pattern, overflow, lost) in specs.items():
        exprs += stats(name, pattern, overflow, lost)
        if pattern == TIMESTAMP_PATTERN:
            # A timestamp that matches the pattern but is not a real date is a reject.
            bad_date = F.col(name).rlike(pattern) & F.col(name).try_cast("timestamp_ntz").isNull()
            exprs.append(F.count_if(bad_date).alias(f"{name}__bad_date"))
    agg = appointments.agg(*exprs)
    rows = []
    for name, (pattern, _o, _l) in specs.items():
        rejected = F.col(f"{name}__rejected")
        if pattern == TIMESTAMP_PATTERN:
            rejected = rejected + F.col(f"{name}__bad_date")
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col("row_count").cast("long").alias("row_count"),
            F.col(f"{name}__nulls").cast("long").alias("nulls"),
            F.col(f"{name}__blanks").cast("long").alias("blanks"),
            rejected.cast("long").alias("rejected"),
            F.col(f"{name}__overflow").cast("long").alias("overflow"),
            F.col(f"{name}__lost").cast("long").alias("lost_digits"),
        ))
    return agg.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def appointment_match_coverage(positions: DataFrame, appointments: DataFrame) -> DataFrame:
    """How current positions find their appointment: directly, by the trailer
    fallback, not at all despite an id, or not at all."""
    latest = yard.latest_yard_positions(positions)
    current = yard.current_appointments(appointments)
    ids = current.select(F.col("appointment_id").alias("_id")).distinct()
    fallback = yard.trailer_fallback_appointments(current).select(F.col("trailer_id").alias("_trailer"))
    j = (latest.join(ids, yard.spread_key(latest["appointment_id"], latest["trailer_id"])
                          == yard.spread_key(ids["_id"]), "left")
               .join(fallback, latest["appointment_id"].isNull() & (latest["trailer_id"] == fallback["_trailer"]), "left"))
    cls = (F.when(F.col("_id").isNotNull(), "primary")
            .when(F.col("appointment_id").isNull() & F.col("_trailer").isNotNull(), "fallback")
            .when(F.col("appointment_id").isNotNull(), "missed_with_id")
            .otherwise("none"))
    counts = j.groupBy(cls.alias("match_class")).agg(F.count(F.lit(1)).cast("long").alias("positions"))
    total = F.sum("positions").over(Window.partitionBy())  # at most one row per class
    return counts.withColumn("share", (F.col("positions") / total).cast("double"))


def key_overlap(positions: DataFrame, events: DataFrame, first_day: str, last_day: str) -> DataFrame:
    """Daily overlap of visit keys between yard positions and gate events."""
    lo, hi = F.lit(first_day).cast("date"), F.lit(last_day).cast("date")

    def keys(df: DataFrame, ts: str, flag: str) -> DataFrame:
        day = F.to_date(ts)
        return (df.where((F.col(ts) >= lo.cast("timestamp_ntz")) & (F.col(ts) < F.date_add(hi, 1).cast("timestamp_ntz")))
                  .select(day.alias("day"), "equipment_visit_id").distinct().withColumn(flag, F.lit(1)))

    new = keys(positions, "updated_timestamp", "_new")
    legacy = keys(events, "event_time", "_legacy")
    both = new.join(legacy, ["day", "equipment_visit_id"], "full_outer")
    per_day = both.groupBy("day").agg(
        F.count_if(F.col("_new").isNotNull() & F.col("_legacy").isNotNull()).cast("long").alias("in_both"),
        F.count_if(F.col("_new").isNotNull() & F.col("_legacy").isNull()).cast("long").alias("only_new"),
        F.count_if(F.col("_new").isNull() & F.col("_legacy").isNotNull()).cast("long").alias("only_legacy"),
    )
    days = positions.sparkSession.range(1).select(F.explode(F.sequence(lo, hi)).alias("day"))
    out = days.join(per_day, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ["in_both", "only_new", "only_legacy"]])
    denom = F.col("in_both") + F.col("only_legacy")
    return out.withColumn("overlap", F.when(denom > 0, F.col("in_both") / denom).cast("double"))


# --------------------------------------------------------------------------- feed health

# Equipment numbers of gate reads that could not be attributed to a trailer.
UNATTRIBUTED_EQUIPMENT = ["NOREAD", "UNKNOWN"]


def gate_feed_latency(events: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event day and region: how late and how duplicated gate scans arrive.

    Rows are first reduced per event id (re-sent copies are identical), so
    the day totals count events once and copies separately.  The lookback
    of the visit lifecycle must cover the late tail measured here.
    """
    delay = (epoch_micros(F.col("recorded_at")) - epoch_micros(F.col("event_time"))) / 1_000_000
    per_event = events.groupBy(F.to_date("event_time").alias("event_date"), "region_id", "event_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max(delay).alias("_delay"),
        F.max((F.col("equipment_number").isNull() | F.col("equipment_number").isin(UNATTRIBUTED_EQUIPMENT)).cast("int"))
         .alias("_unattributed"),
    )
    return per_event.groupBy("event_date", "region_id").agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("long").alias("resent_copies"),
        F.count_if(F.col("_delay") > late_after_seconds).cast("long").alias("late_events"),
        F.round(F.max("_delay") / 3600, 2).alias("max_delay_hours"),
        F.sum("_unattributed").cast("long").alias("unattributed_events"),
    )


def carrier_appointment_punctuality(appointments: DataFrame) -> DataFrame:
    """Per carrier, over current appointment versions: how many arrived, and
    how many arrived no later than the booked time (the stored schedule)."""
    typed = yard.typed_appointments(appointments, extra=[F.col("scheduled_datetime").alias("booked_for")])
    w = Window.partitionBy("appointment_id").orderBy(F.col("version").desc_nulls_last())
    cur = typed.withColumn("_rk", F.rank().over(w)).where(F.col("_rk") == 1)
    both = F.col("arrival_datetime").isNotNull() & F.col("booked_for").isNotNull()
    late_s = (epoch_micros(F.col("arrival_datetime")) - epoch_micros(F.col("booked_for"))) / 1_000_000
    agg = cur.groupBy("carrier_code").agg(
        F.count(F.lit(1)).cast("long").alias("appointments"),
        F.count_if(F.col("arrival_datetime").isNotNull()).cast("long").alias("arrived"),
        F.count_if(both & (late_s <= 0)).cast("long").alias("on_time"),
        F.count_if(both & (late_s > 0)).cast("long").alias("late"),
        F.sum(F.when(both & (late_s > 0), late_s)).alias("_late_s"),
    )
    return agg.select("carrier_code", "appointments", "arrived", "on_time", "late",
                      F.when(F.col("late") > 0, F.round(F.col("_late_s") / F.col("late") / 60, 2))
                       .alias("mean_late_minutes"))


# --------------------------------------------------------------------------- runs

#: Days of history that the trend and alert checks look at.
HISTORY_DAYS = 5


def _history(spark: SparkSession, base_dir: str, as_of: str | None,
             history_path: str | None) -> tuple[DataFrame, str]:
    """The daily history over the five days before the clock: the stored one at
    ``history_path``, or without a path planned from the sources."""
    clock = resolve_as_of(spark, as_of)
    if history_path:
        return yard.read_yard_history(spark, history_path, day_offset(clock, -HISTORY_DAYS)), clock
    return yard.history_plan(yard.load_yard_inputs(spark, base_dir), yard.history_clocks(clock, HISTORY_DAYS)), clock


def run_processed_trailers(spark: SparkSession, base_dir: str, as_of: str | None = None,
                           history_path: str | None = None) -> DataFrame:
    """Checked-out visits of the whole stored history, or without a path of the last five daily runs."""
    if history_path:
        return processed_trailers(yard.read_yard_history(spark, history_path))
    return processed_trailers(_history(spark, base_dir, as_of, None)[0])


def run_inbound_trend(spark: SparkSession, base_dir: str, as_of: str | None = None,
                      history_path: str | None = None) -> DataFrame:
    return inbound_trend(_history(spark, base_dir, as_of, history_path)[0])


def run_inbound_jump_alert(spark: SparkSession, base_dir: str, as_of: str | None = None,
                           history_path: str | None = None) -> DataFrame:
    return inbound_jump_alert(_history(spark, base_dir, as_of, history_path)[0])


def run_silent_facilities(spark: SparkSession, base_dir: str, as_of: str | None = None,
                          history_path: str | None = None) -> DataFrame:
    hist, clock = _history(spark, base_dir, as_of, history_path)
    return silent_facilities(hist, day_offset(clock, -1), day_offset(clock, -2))


def run_silent_facilities_with_missing(spark: SparkSession, base_dir: str, as_of: str | None = None,
                                       history_path: str | None = None) -> DataFrame:
    hist, clock = _history(spark, base_dir, as_of, history_path)
    return silent_facilities(hist, day_offset(clock, -1), day_offset(clock, -2), include_missing=True)


def run_inbound_dwell_by_facility(spark: SparkSession, base_dir: str, as_of: str | None = None,
                                  history_path: str | None = None) -> DataFrame:
    return inbound_dwell_by_facility(_history(spark, base_dir, as_of, history_path)[0])


def _snapshot(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    return yard.yard_snapshot(**yard.load_yard_inputs(spark, base_dir), as_of=resolve_as_of(spark, as_of))


def run_dwell_sanity(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return dwell_sanity(_snapshot(spark, base_dir, as_of))


def run_floored_mean_dwell(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return floored_mean_dwell(_snapshot(spark, base_dir, as_of))


def run_snapshot_grain_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot_grain_audit(read_table(spark, base_dir, "inbound_appointments"))


def run_appointment_version_ties(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_version_ties(read_table(spark, base_dir, "inbound_appointments"))


def run_appointment_cast_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_cast_audit(read_table(spark, base_dir, "inbound_appointments"))


def run_appointment_match_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return appointment_match_coverage(read_table(spark, base_dir, "yard_positions_raw"),
                                      read_table(spark, base_dir, "inbound_appointments"))


def run_key_overlap(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    return key_overlap(read_table(spark, base_dir, "yard_positions_raw"), read_table(spark, base_dir, "gate_events"),
                       day_offset(clock, -30), day_offset(clock, -1))


def run_gate_feed_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    return gate_feed_latency(read_table(spark, base_dir, "gate_events"))


def run_carrier_appointment_punctuality(spark: SparkSession, base_dir: str) -> DataFrame:
    return carrier_appointment_punctuality(read_table(spark, base_dir, "inbound_appointments"))
