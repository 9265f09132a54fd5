"""Shift tracker: open support cases at shift boundaries and day-shift flow.

Cases are stored as open spells (a reopened case has several).  Counting
cases open at each boundary is an interval join; instead of comparing every
spell with every instant, each spell becomes a +1 at the first boundary at
or after it opens and a -1 at the first boundary at or after it closes, and
a running sum over the boundary calendar gives the open count.  Work is
proportional to the spells plus the calendar, never their product.

Distinct cases are counted by first merging each case's overlapping spells
(gaps and islands), so a case with two overlapping spells counts once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.time import epoch_micros
from trailhead.operators.sinks import rows_absent_from
from trailhead.operators.tables import path_exists
from trailhead.plans.clock import as_of_date, resolve_as_of
from trailhead.session import job_folder, read_table

SHIFT_START_HOUR = 6
SHIFT_END_HOUR = 18
# Queues snapshotted each morning.
QUEUES = ["Queue A", "Queue B", "Queue C", "Queue D"]
FLOW_METRICS = ["SOS", "New", "Resolved", "EOS"]
SECTION = "Cases"
_HALF_DAY_US = 12 * 3600 * 1_000_000


def clean_spells(spells: DataFrame) -> DataFrame:
    """Spells with exact repeats removed and impossible ones (closed before opened) dropped."""
    return spells.distinct().where(F.col("closed_at").isNull() | (F.col("closed_at") >= F.col("opened_at")))


class ShiftCalendar:
    """Boundaries at 06:00 and 18:00 of each date in ``[first, last]``; index 2k is
    date k's 06:00 and 2k+1 its 18:00."""

    def __init__(self, first: dt.date, last: dt.date):
        self.first, self.last = first, last
        self.days = (last - first).days + 1
        self.size = 2 * self.days
        self.origin_us = int((dt.datetime.combine(first, dt.time(SHIFT_START_HOUR)) - dt.datetime(1970, 1, 1))
                             .total_seconds()) * 1_000_000

    def ceil_index(self, ts: Column) -> Column:
        """Index of the first boundary at or after ``ts`` (clamped to [0, size])."""
        rel = epoch_micros(ts) - F.lit(self.origin_us)
        idx = F.when(rel <= 0, F.lit(0)).otherwise(F.floor((rel + F.lit(_HALF_DAY_US - 1)) / F.lit(_HALF_DAY_US)))
        return F.least(idx.cast("long"), F.lit(self.size).cast("long"))

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.range(self.size).select(F.col("id").alias("idx"))

    def at_time(self, idx: Column) -> Column:
        start = F.lit(dt.datetime.combine(self.first, dt.time(SHIFT_START_HOUR)).isoformat(sep=" ")).cast("timestamp_ntz")
        return F.timestamp_add("HOUR", (idx * 12).cast("int"), start)

    def date_of(self, idx: Column) -> Column:
        return F.date_add(F.lit(self.first.isoformat()).cast("date"), F.floor(idx / 2).cast("int"))


def _ranges(spells: DataFrame, cal: ShiftCalendar, keys: list[str]) -> DataFrame:
    """Each spell as the half-open index range of boundaries at which it is open."""
    end = F.when(F.col("closed_at").isNull(), F.lit(cal.size).cast("long")).otherwise(cal.ceil_index(F.col("closed_at")))
    return spells.select(*keys, cal.ceil_index(F.col("opened_at")).alias("a"), end.alias("b")).where(F.col("a") < F.col("b"))


def _merge_ranges(ranges: DataFrame, keys: list[str]) -> DataFrame:
    """Union of each key's ranges (gaps and islands over a per-key window)."""
    w = Window.partitionBy(*keys).orderBy("a", "b")
    prev_end = F.max("b").over(w.rowsBetween(Window.unboundedPreceding, -1))
    flagged = ranges.withColumn("_new", F.when(prev_end.isNull() | (F.col("a") > prev_end), 1).otherwise(0))
    islands = flagged.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return islands.groupBy(*keys, "_island").agg(F.min("a").alias("a"), F.max("b").alias("b"))


def _open_counts(ranges: DataFrame, grid: DataFrame, cal: ShiftCalendar, group: list[str], name: str) -> DataFrame:
    """Number of ranges covering each boundary of ``grid``, per ``group``.

    Each range adds +1 at its start and -1 at its end; the deltas are
    aggregated per boundary (partial aggregation, one row per boundary and
    group), joined to the boundary grid and summed as a running total.
    """
    deltas = (ranges.select(*group, F.col("a").alias("idx"), F.lit(1).alias("d"))
              .unionByName(ranges.select(*group, F.col("b").alias("idx"), F.lit(-1).alias("d")))
              .where(F.col("idx") < cal.size)
              .groupBy(*group, "idx").agg(F.sum("d").alias("d")))
    w = Window.partitionBy(*group).orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    j = grid.join(deltas, group + ["idx"], "left")
    return j.select(*group, "idx", F.coalesce(F.sum("d").over(w), F.lit(0)).cast("long").alias(name))


def open_cases_at(spells: DataFrame, cal: ShiftCalendar) -> DataFrame:
    """Open spells and distinct open cases at every boundary of the calendar."""
    s = clean_spells(spells)
    spell_ranges = _ranges(s, cal, ["case_id"])
    case_ranges = _merge_ranges(spell_ranges, ["case_id"])
    grid = cal.frame(spells.sparkSession)
    spells_open = _open_counts(spell_ranges, grid, cal, [], "open_spells")
    cases_open = _open_counts(case_ranges, grid, cal, [], "open_cases")
    return spells_open.join(cases_open, "idx").select(
        cal.at_time(F.col("idx")).alias("at_time"), "open_spells", "open_cases").orderBy("at_time")


def shift_flow(spells: DataFrame, cal: ShiftCalendar) -> DataFrame:
    """Long tracker rows per date: SOS, New, Resolved, EOS for the day shift.

    New and Resolved count spells whose open/close time falls in
    ``(06:00, 18:00]``, i.e. whose first boundary at or after it is the 18:00.
    Opens, closes and the open-count deltas are one aggregation per boundary;
    a running sum over the calendar gives the open counts, and one grouping
    per date folds the 06:00 and 18:00 boundaries into the four metrics.
    """
    s = clean_spells(spells)
    a = cal.ceil_index(F.col("opened_at"))
    b = F.when(F.col("closed_at").isNull(), F.lit(cal.size).cast("long")).otherwise(cal.ceil_index(F.col("closed_at")))
    marks = s.select(a.alias("a"), b.alias("b"), F.col("closed_at").isNotNull().alias("closed"))
    zero = F.lit(0)
    events = (marks.select(F.col("a").alias("idx"), F.when(F.col("a") < F.col("b"), 1).otherwise(0).alias("d"),
                           F.lit(1).alias("opened"), zero.alias("resolved"))
              .unionByName(marks.select(F.col("b").alias("idx"), F.when(F.col("a") < F.col("b"), -1).otherwise(0).alias("d"),
                                        zero.alias("opened"), F.col("closed").cast("int").alias("resolved")))
              .where(F.col("idx") < cal.size)
              .groupBy("idx").agg(F.sum("d").alias("d"), F.sum("opened").alias("opened"),
                                  F.sum("resolved").alias("resolved")))
    w = Window.orderBy("idx").rowsBetween(Window.unboundedPreceding, 0)
    per_idx = cal.frame(spells.sparkSession).join(events, "idx", "left").select(
        "idx", F.coalesce(F.sum("d").over(w), zero).alias("open"),
        F.coalesce("opened", zero).alias("opened"), F.coalesce("resolved", zero).alias("resolved"))
    evening = F.col("idx") % 2 == 1
    wide = per_idx.groupBy(F.floor(F.col("idx") / 2).alias("k")).agg(
        F.max(F.when(~evening, F.col("open"))).cast("long").alias("SOS"),
        F.max(F.when(evening, F.col("opened"))).cast("long").alias("New"),
        F.max(F.when(evening, F.col("resolved"))).cast("long").alias("Resolved"),
        F.max(F.when(evening, F.col("open"))).cast("long").alias("EOS"))
    long = wide.unpivot("k", FLOW_METRICS, "metric", "value")
    return long.select(F.lit(SECTION).alias("section"), "metric",
                       cal.date_of(F.col("k") * 2).alias("metric_date"), "value")


def balance_check(rows: DataFrame, order: Column | None = None) -> DataFrame:
    """Per date in section ``Cases``: SOS + New - Resolved = EOS, all four present.

    A NULL value counts 0; a repeated metric takes its last row under
    ``order`` (default: input order).
    """
    seq = order if order is not None else F.monotonically_increasing_id()
    r = rows.where(F.col("section") == SECTION).withColumn("_seq", seq)
    aggs = []
    for m in FLOW_METRICS:
        is_m = F.col("metric") == m
        aggs.append(F.max_by(F.when(is_m, F.coalesce(F.col("value"), F.lit(0))), F.when(is_m, F.col("_seq"))).alias(m.lower()))
        aggs.append(F.count_if(is_m).alias(f"_{m.lower()}_n"))
    per = r.groupBy("metric_date").agg(*aggs)
    cols = {m.lower(): F.when(F.col(f"_{m.lower()}_n") > 0, F.col(m.lower())).cast("long") for m in FLOW_METRICS}
    out = per.select("metric_date", *[c.alias(n) for n, c in cols.items()])
    present = F.col("sos").isNotNull() & F.col("new").isNotNull() & F.col("resolved").isNotNull() & F.col("eos").isNotNull()
    return out.withColumn("passed", F.coalesce(present & (F.col("sos") + F.col("new") - F.col("resolved") == F.col("eos")),
                                               F.lit(False)))


def queue_snapshot(spells: DataFrame, cal: ShiftCalendar, queues: list[str] = QUEUES) -> DataFrame:
    """Distinct cases open at 06:00 per date and queue; 0 when none."""
    s = clean_spells(spells).where(F.col("queue").isNotNull())
    ranges = _merge_ranges(_ranges(s, cal, ["queue", "case_id"]), ["queue", "case_id"])
    grid = cal.frame(spells.sparkSession).select("idx", F.explode(F.array(*[F.lit(q) for q in queues])).alias("queue"))
    filled = _open_counts(ranges, grid, cal, ["queue"], "open_count")
    return filled.where(F.col("idx") % 2 == 0).select(
        cal.date_of(F.col("idx")).alias("snapshot_date"), F.col("queue").alias("section"),
        F.col("open_count").cast("int").alias("open_count"))


def store_queue_snapshot(spark: SparkSession, snapshot: DataFrame, path: str, dry_run: bool = False) -> DataFrame:
    """Insert only (snapshot_date, section) pairs absent from the table; returns the rows added."""
    new = snapshot
    if path_exists(spark, path):
        new = rows_absent_from(snapshot, spark.read.parquet(path), ["snapshot_date", "section"])
    if dry_run:
        return new
    new.write.mode("append").parquet(path)
    return new


def tracker_run(spark: SparkSession, spells: DataFrame, cal: ShiftCalendar, snapshot_path: str, tracker_path: str,
                dry_run: bool = False) -> DataFrame:
    """The daily tracker job for the calendar's dates.

    Stores the queue snapshot, computes the shift flow, gates each date on
    the balance check and appends only passing dates' rows not yet tracked
    (keyed on section, metric, date).  A date appends all four rows or none.
    Returns the rows that were (or, on a dry run, would be) appended.
    """
    # The cleaned spells feed the snapshot, the flow and the gate; cache them for this run.
    clean = clean_spells(spells).persist()
    try:
        store_queue_snapshot(spark, queue_snapshot(clean, cal), snapshot_path, dry_run)
        flow = shift_flow(clean, cal)
        passing = balance_check(flow).where("passed").select("metric_date")
        rows = flow.join(passing, "metric_date", "left_semi").select("section", "metric", "metric_date", "value")
        if path_exists(spark, tracker_path):
            rows = rows_absent_from(rows, spark.read.parquet(tracker_path), ["section", "metric", "metric_date"])
        if not dry_run:
            rows.write.mode("append").parquet(tracker_path)
        return rows
    finally:
        clean.unpersist()


def tracker_trends(tracker: DataFrame) -> DataFrame:
    """Day-over-day and week-over-week change per metric; a gap gives NULL."""
    keys = ["section", "metric"]

    def shifted(days: int, name: str) -> DataFrame:
        return tracker.select(*[F.col(k).alias(f"_{k}") for k in keys],
                              F.date_add("metric_date", days).alias("_d"), F.col("value").alias(name))

    out = tracker
    for days, name in [(1, "_prev_day"), (7, "_prev_week")]:
        p = shifted(days, name)
        out = out.join(p, (out["section"] == p["_section"]) & (out["metric"] == p["_metric"])
                       & (out["metric_date"] == p["_d"]), "left").drop("_section", "_metric", "_d")
    return out.select("section", "metric", "metric_date", "value",
                      (F.col("value") - F.col("_prev_day")).alias("day_change"),
                      (F.col("value") - F.col("_prev_week")).alias("week_change"))


def case_resolution_by_queue(spells: DataFrame, as_of: str, stale_days: int = 7) -> DataFrame:
    """Per queue: spells, closed spells, resolution hours, long-open spells and reopened cases.

    Open spells older than ``stale_days`` at ``as_of`` are the queue's backlog
    risk; a case with a second spell was reopened.
    """
    s = clean_spells(spells)
    hours = (epoch_micros(F.col("closed_at")) - epoch_micros(F.col("opened_at"))) / 3_600_000_000
    clock = F.lit(as_of).cast("timestamp_ntz")
    stale = (F.col("opened_at") <= clock) & (F.col("closed_at").isNull() | (F.col("closed_at") > clock)) \
        & (F.col("opened_at") < F.timestamp_add("DAY", F.lit(-stale_days), clock))
    agg = s.groupBy("queue").agg(
        F.count(F.lit(1)).cast("long").alias("spells"),
        F.count("closed_at").cast("long").alias("closed_spells"),
        F.round(F.avg(hours), 2).alias("mean_resolution_hours"),
        F.round(F.max(hours), 2).alias("max_resolution_hours"),
        F.count_if(stale).cast("long").alias("open_over_limit"),
        F.count_distinct(F.when(F.col("spell_no") > 1, F.col("case_id"))).cast("long").alias("reopened_cases"),
    )
    return agg


# --------------------------------------------------------------------------- runs

def calendar_for(as_of: str, days: int = 30) -> ShiftCalendar:
    """The ``days`` dates before the as_of date."""
    last = as_of_date(as_of) - dt.timedelta(days=1)
    return ShiftCalendar(last - dt.timedelta(days=days - 1), last)


def _spells(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "case_spells")


def run_open_cases_at(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return open_cases_at(_spells(spark, base_dir), calendar_for(resolve_as_of(spark, as_of)))


def run_shift_flow(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return shift_flow(_spells(spark, base_dir), calendar_for(resolve_as_of(spark, as_of)))


def run_shift_balance_check(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return balance_check(shift_flow(_spells(spark, base_dir), calendar_for(resolve_as_of(spark, as_of))))


def run_queue_snapshot(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Run the morning snapshot for every date twice; the second run adds nothing."""
    cal = calendar_for(resolve_as_of(spark, as_of))
    path = f"{job_folder(spark, 'shift_tracker')}/daily_ticket_snapshot"
    spells = _spells(spark, base_dir)
    for _ in range(2):
        store_queue_snapshot(spark, queue_snapshot(spells, cal), path)
    return spark.read.parquet(path)


def _tracker(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    cal = calendar_for(resolve_as_of(spark, as_of))
    folder = job_folder(spark, "shift_tracker")
    spells = _spells(spark, base_dir)
    for _ in range(2):
        tracker_run(spark, spells, cal, f"{folder}/daily_ticket_snapshot", f"{folder}/tracker")
    return spark.read.parquet(f"{folder}/tracker")


def run_shift_tracker(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return _tracker(spark, base_dir, as_of)


def run_tracker_trends(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return tracker_trends(_tracker(spark, base_dir, as_of))


def run_case_resolution_by_queue(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return case_resolution_by_queue(_spells(spark, base_dir), resolve_as_of(spark, as_of))
