"""Carrier dwell: consolidate carrier files, match appointments, enrich, alert.

Twice a day the last week of carrier loads is matched to the trailer's
active appointments, enriched with the final destination, dwell hours at
destination and a risk tier, and the week is replaced in the target table.
Blank-destination alerts run after the write and report failure without
undoing it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.text import strip_space
from trailhead.functions.time import hours_between_truncated
from trailhead.operators.changelog import next_batch_id, rows_before, write_batch
from trailhead.operators.sinks import read_window_table, replace_window, replace_window_partitions, rows_absent_from
from trailhead.operators.tables import has_data, path_exists
from trailhead.plans.clock import as_of_datetime, day_offset, resolve_as_of
from trailhead.session import job_folder, read_table
from trailhead.sources.carrier_feeds import (
    DEFAULT_BLANK_THRESHOLD,
    FEED_FIELDS,
    FEED_LAYOUTS,
    NORMALIZED_COLUMNS,
    FeedLayout,
    as_raw_dwell,
    carrier_of,
    configured,
    consolidate_feeds,
    distinct_loads,
    first_landings,
    loaded_on_dates,
    normalize_feed_rows,
    parse_feed_lines,
    parse_pickup_date,
    tag_feed_lines,
)

log = logging.getLogger(__name__)

# Appointment statuses a load can still be matched to.
ACTIVE_STATUSES = ["ARRIVED", "CHECKED_IN", "SCHEDULED", "NEW"]
# Dwell risk bands in hours at destination, highest first.
RISK_BANDS = [(120, "Critical"), (72, "High"), (24, "Watch")]

MATCH_COLUMNS = ["carrier_code", "load_id", "trailer_id", "pickup_date", "load_date",
                 "appointment_id", "appt_status", "scheduled_datetime", "checkin_datetime"]
ENRICHED_COLUMNS = ["load_id", "carrier_code", "trailer_id", "origin_facility", "destination_facility",
                    "pickup_date", "delivery_date", "current_stage", "load_date", "dwell_hours", "risk_tier"]


# --------------------------------------------------------------------------- matching

def recent_loads(loads: DataFrame, as_of: str, days: int = 7) -> DataFrame:
    """Loads dated on or after ``as_of`` date minus ``days`` (inclusive, no upper bound)."""
    return loads.where(F.col("load_date") >= F.lit(day_offset(as_of, -days)).cast("date"))


def match_appointments(loads: DataFrame, appointments: DataFrame) -> DataFrame:
    """Every active appointment row of the load's trailer scheduled at or after pickup.

    A left range join: equality on trailer plus a residual ``>=``, planned as
    a hash join.  Loads that cannot match (NULL trailer or pickup) get a
    unique salted key instead of NULL, so they spread over all partitions
    rather than piling into one; the join condition excludes them outright.
    """
    appts = appointments.where(F.col("status").isin(ACTIVE_STATUSES)).select(
        F.col("trailer_id").alias("_a_trailer"), "appointment_id", F.col("status").alias("appt_status"),
        "scheduled_datetime", "checkin_datetime")
    can_match = F.col("trailer_id").isNotNull() & F.col("pickup_date").isNotNull()
    salt = F.concat(F.lit("\u0000"), F.xxhash64(*[F.col(c) for c in loads.columns]).cast("string"))
    keyed = loads.withColumns({"_can_match": can_match,
                               "_k": F.when(can_match, F.col("trailer_id")).otherwise(salt)})
    joined = keyed.join(
        appts,
        keyed["_can_match"] & (keyed["_k"] == appts["_a_trailer"])
        & (appts["scheduled_datetime"] >= keyed["pickup_date"].cast("timestamp_ntz")),
        "left",
    )
    return joined.drop("_a_trailer", "_k", "_can_match")


def earliest_appointment(matches: DataFrame) -> DataFrame:
    """One row per load row: its match with the earliest schedule.

    ``min`` over a struct led by the schedule picks the earliest match and
    breaks exact ties on the remaining fields, so reruns agree.  The
    aggregation is partial, so a trailer with many matches is reduced
    before its shuffle.
    """
    load_cols = [c for c in matches.columns if c not in
                 ("appointment_id", "appt_status", "scheduled_datetime", "checkin_datetime")]
    appt = F.struct("scheduled_datetime", "appointment_id", "appt_status", "checkin_datetime")
    picked = matches.groupBy(*load_cols).agg(F.min(appt).alias("_a"))
    return picked.select(*load_cols, "_a.appointment_id", "_a.appt_status", "_a.scheduled_datetime",
                         "_a.checkin_datetime")


# --------------------------------------------------------------------------- enrichment

def risk_tier(hours):
    expr = None
    for limit, name in RISK_BANDS:
        expr = F.when(hours >= limit, name) if expr is None else expr.when(hours >= limit, name)
    return expr.otherwise("Normal")


def enrich_carrier_dwell(matches: DataFrame, summary: DataFrame, as_of: Column, keep: tuple[str, ...] = ()) -> DataFrame:
    """Final destination, dwell hours at destination until ``as_of`` and risk tier per match row.

    Columns in ``keep`` are carried along.
    """
    s = summary.select(F.col("shipment_id").alias("_sid"), "final_destination")
    j = matches.join(s, matches["load_id"] == s["_sid"], "left")
    dwell = F.when(F.col("checkin_datetime").isNotNull() & (F.col("current_stage") == "AT_DESTINATION"),
                   hours_between_truncated(F.col("checkin_datetime"), as_of))
    return j.select(
        "load_id", "carrier_code", "trailer_id", "origin_facility",
        F.coalesce("final_destination", "raw_destination", F.lit(None).cast("string")).alias("destination_facility"),
        "pickup_date", F.lit(None).cast("date").alias("delivery_date"), "current_stage", "load_date",
        dwell.cast("long").alias("dwell_hours"), *keep,
    ).withColumn("risk_tier", risk_tier(F.col("dwell_hours")))


def blank_destination_alerts(enriched: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS,
                             report_date=None) -> DataFrame:
    """Per carrier on the report date (default: the latest load date): rows,
    NULL destinations, the carrier's threshold and whether blanks exceed it."""
    day = report_date if report_date is not None else enriched.select(F.max("load_date")).scalar()
    today = enriched.where(F.col("load_date") == day)
    return _alerted(today.groupBy("carrier_code").agg(*_blanks()), layouts)


def _blanks() -> list[Column]:
    return [F.count("*").alias("total"), F.count_if(F.col("destination_facility").isNull()).alias("blanks")]


def _alerted(counts: DataFrame, layouts: dict[str, FeedLayout]) -> DataFrame:
    threshold = F.lit(DEFAULT_BLANK_THRESHOLD)
    for name, lay in layouts.items():
        threshold = F.when(F.col("carrier_code") == name, lay.blank_threshold).otherwise(threshold)
    return counts.withColumn("threshold", threshold.cast("int")).withColumn("alert", F.col("blanks") > F.col("threshold"))


def run_alerts(loads: DataFrame, summary: DataFrame, appointments: DataFrame, clocks: list[str], days: int = 7,
               layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """:func:`blank_destination_alerts` of every run in ``clocks``, each on the loads it saw, with its ``run_at``.

    Loads are counted once per carrier, date and arrival; a run adds up those
    counts of its latest date that had arrived before its clock.
    """
    enriched = enrich_carrier_dwell(match_appointments(loads, appointments), summary, F.lit(None).cast("timestamp_ntz"), ("landed_at",))
    counts = enriched.groupBy("carrier_code", "load_date", "landed_at").agg(*_blanks())
    held_by = [F.when((F.col("landed_at") < F.lit(c).cast("timestamp_ntz"))
                      & (F.col("load_date") >= F.lit(day_offset(c, -days)).cast("date")), F.lit(c).cast("timestamp_ntz")) for c in clocks]
    of_run = counts.withColumn("run_at", F.explode(F.array_compact(F.array(*held_by))))
    latest = F.max("load_date").over(Window.partitionBy("run_at"))
    return _alerted(of_run.withColumn("_latest", latest).where(F.col("load_date") == F.col("_latest"))
                    .groupBy("run_at", "carrier_code").agg(F.sum("total").alias("total"), F.sum("blanks").alias("blanks")), layouts)


def risk_tier_counts(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("carrier_code", "risk_tier").agg(
        F.count(F.lit(1)).cast("long").alias("row_count"),
        F.count_distinct("load_id").cast("long").alias("loads"),
        F.max("dwell_hours").alias("max_dwell_hours"))


def mid_leg_loads(loads: DataFrame) -> DataFrame:
    """Per carrier and load date: loads in transit although they carry a destination."""
    transit = F.col("current_stage") == "IN_TRANSIT"
    return loads.groupBy("carrier_code", "load_date").agg(
        F.count(F.lit(1)).cast("long").alias("loads"),
        F.count_if(transit).cast("long").alias("in_transit"),
        F.count_if(transit & F.col("raw_destination").isNotNull()).cast("long").alias("mid_leg"),
        F.count_if(F.col("current_stage") == "AT_DESTINATION").cast("long").alias("at_destination"),
        F.count_if(F.col("raw_destination").isNull()).cast("long").alias("blank_destination"))


def join_key_audit(left: DataFrame, candidates: list[tuple[str, str, DataFrame, str]]) -> DataFrame:
    """Match rate and fan-out of candidate keys.

    ``candidates`` holds ``(name, left_col, right_df, right_col)``.  Each
    right side is reduced to per-key counts first (partial aggregate), so
    every join is sized by distinct keys; the left side is scanned once and
    joined to all candidates' counts before one aggregation.
    """
    rows = left.select(*{lcol for _, lcol, _, _ in candidates})
    for i, (_, lcol, right, rcol) in enumerate(candidates):
        counts = (right.where(F.col(rcol).isNotNull())
                  .groupBy(F.col(rcol).alias(f"_k{i}")).agg(F.count(F.lit(1)).alias(f"_n{i}")))
        rows = rows.join(counts, rows[lcol] == counts[f"_k{i}"], "left").drop(f"_k{i}")
    stats = [F.count(F.lit(1)).cast("long").alias("left_rows")]
    for i in range(len(candidates)):
        stats += [F.count(f"_n{i}").cast("long").alias(f"_m{i}"),
                  F.coalesce(F.sum(f"_n{i}"), F.lit(0)).cast("long").alias(f"_j{i}")]
    agg = rows.agg(*stats)
    per = F.array(*[F.struct(F.lit(name).alias("candidate"), F.col("left_rows"),
                             F.col(f"_m{i}").alias("matched_rows"), F.col(f"_j{i}").alias("joined_rows"))
                    for i, (name, _, _, _) in enumerate(candidates)])
    out = agg.select(F.explode(per).alias("c")).select("c.*")
    return out.select(
        "candidate", "left_rows", "matched_rows", "joined_rows",
        F.when(F.col("left_rows") > 0, F.col("matched_rows") / F.col("left_rows")).cast("double").alias("match_rate"),
        F.when(F.col("matched_rows") > 0, F.col("joined_rows") / F.col("matched_rows")).cast("double").alias("fanout"))


# --------------------------------------------------------------------------- feed checks

def feed_reject_report(lines: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """Per file (first landing): data lines that cannot load cleanly, by reason.

    One aggregation over the tagged lines; header lines keep header-only
    files in the report with zero counts.
    """
    tagged = tag_feed_lines(first_landings(lines), layouts)
    ok_carrier = F.col("carrier").isin(configured(layouts))
    six = F.col("is_data") & ok_carrier & (F.col("n_fields") == len(FEED_FIELDS))
    pickup = strip_space(F.col("fields")[FEED_FIELDS.index("pickup")])
    dest = strip_space(F.col("fields")[FEED_FIELDS.index("destination")])
    bad_pickup = six & (pickup != "") & parse_pickup_date(pickup, F.col("carrier"), layouts).isNull()
    agg = tagged.groupBy("file_name").agg(
        F.first("carrier").alias("carrier"),
        F.count_if("is_data").cast("long").alias("data_lines"),
        F.count_if(F.col("is_data") & ok_carrier & (F.col("n_fields") != len(FEED_FIELDS))).cast("long").alias("bad_field_count"),
        F.count_if(bad_pickup).cast("long").alias("bad_pickup"),
        F.count_if(six & (dest == "")).cast("long").alias("blank_destination"),
    )
    unknown = F.when(F.col("carrier").isin(configured(layouts)), F.lit(0)).otherwise(F.col("data_lines"))
    return agg.select("file_name", "carrier", "data_lines", unknown.cast("long").alias("unknown_carrier"),
                      "bad_field_count", "bad_pickup", "blank_destination")


def not_loaded(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Lines of files not loaded yet, and lines that the landing which was loaded still lacked.

    ``loaded`` tells for each file and landing which stretches of lines were
    read (``first_line, last_line``).
    """
    known = loaded.groupBy("file_name").agg(F.min("landed_at").alias("_loaded_at"))
    read = loaded.select(F.col("file_name").alias("_file"), "first_line", "last_line").distinct()
    return (lines.join(known, "file_name", "left")
            .where(F.col("_loaded_at").isNull() | (F.col("landed_at") == F.col("_loaded_at"))).drop("_loaded_at")
            .join(read, (F.col("file_name") == F.col("_file")) & F.col("line_no").between(F.col("first_line"), F.col("last_line")),
                  "left_anti"))


def line_stretches(lines: DataFrame) -> DataFrame:
    """The lines of each landing as stretches without a gap: ``file_name, landed_at, first_line, last_line``."""
    in_order = Window.partitionBy("file_name", "landed_at").orderBy("line_no")
    numbered = lines.withColumn("_gap", F.col("line_no") - F.dense_rank().over(in_order))
    return numbered.groupBy("file_name", "landed_at", "_gap").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("_gap")


def feed_duplicate_rows(lines: DataFrame, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """Per configured carrier and load date: files, re-landings, raw rows and
    distinct normalized rows."""
    load_date = F.expr("try_to_date(regexp_extract(file_name, '([0-9]{8})', 1), 'yyyyMMdd')")
    files = (lines.groupBy("file_name").agg(F.count_distinct("landed_at").alias("_landings"))
                  .select(carrier_of(F.col("file_name")).alias("carrier_code"), load_date.alias("load_date"), "_landings")
                  .where(F.col("carrier_code").isin(configured(layouts)))
                  .groupBy("carrier_code", "load_date")
                  .agg(F.count(F.lit(1)).cast("long").alias("files"),
                       F.sum(F.col("_landings") - 1).cast("long").alias("relandings")))
    rows, _ = normalize_feed_rows(parse_feed_lines(first_landings(lines), layouts), layouts)
    rows = rows.select(*NORMALIZED_COLUMNS)
    raw = rows.groupBy("carrier_code", "load_date").agg(F.count(F.lit(1)).cast("long").alias("raw_rows"))
    distinct = rows.distinct().groupBy("carrier_code", "load_date").agg(F.count(F.lit(1)).cast("long").alias("distinct_rows"))
    out = (files.join(raw, ["carrier_code", "load_date"], "left").join(distinct, ["carrier_code", "load_date"], "left"))
    return out.select("carrier_code", "load_date", "files", "relandings",
                      F.coalesce("raw_rows", F.lit(0)).alias("raw_rows"),
                      F.coalesce("distinct_rows", F.lit(0)).alias("distinct_rows")
                      ).withColumn("duplicate_rows", F.col("raw_rows") - F.col("distinct_rows"))


def feed_gaps(loads: DataFrame, as_of: str, silent_days: int = 2, layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """Per configured carrier: the dates before ``as_of`` without a load, and whether the feed has gone silent.

    Dates count from the first load of any configured carrier.  A carrier
    without loads has a row too.
    """
    today = F.lit(day_offset(as_of, 0)).cast("date")
    carriers = loads.sparkSession.createDataFrame([(c,) for c in configured(layouts)], "carrier_code string")
    known = loads.where(F.col("carrier_code").isin(configured(layouts)) & F.col("load_date").isNotNull())
    dates = known.groupBy("carrier_code").agg(  # one date per day at most
        F.min("load_date").alias("first"), F.collect_set(F.when(F.col("load_date") < today, F.col("load_date"))).alias("dates"))
    since = F.min("first").over(Window.partitionBy())
    rows = carriers.join(dates, "carrier_code", "left").withColumn("since", since)
    calendar = F.when(F.col("since") < today, F.sequence(F.col("since"), F.date_sub(today, 1)))
    none = F.array().cast("array<date>")
    missing = F.coalesce(F.array_sort(F.array_except(calendar, F.coalesce("dates", none))), none)
    last = F.array_max("dates")
    return rows.select("carrier_code", last.alias("last_load_date"), F.size(missing).cast("long").alias("missing_days"),
                       missing.alias("missing_dates"),
                       F.coalesce(F.datediff(today, last) > silent_days, F.lit(True)).alias("silent"))


# --------------------------------------------------------------------------- jobs

#: Layouts of the tables that consolidation keeps; all have the number of the run that wrote a row.
_RAW_DWELL = ("load_id string, carrier_code string, trailer_id string, origin_facility string, raw_destination string, "
              "next_facility string, pickup_date date, delivery_date date, current_stage string, load_date date, "
              "landed_at timestamp_ntz, _batch long")
_LINE = "file_name string, landed_at timestamp_ntz, line_no int"
_QUARANTINE = f"{_LINE}, carrier string, n_fields int, reject_reason string, line string, _batch long"
_LOADED_LINES = "file_name string, landed_at timestamp_ntz, first_line int, last_line int, _batch long"


def load_new_files(spark: SparkSession, lines: DataFrame, batch_id: int, target_base: str,
                   layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> None:
    """Load every file name not loaded by an earlier batch into the raw dwell table.

    ``target_base`` holds four tables, each written as batch ``batch_id``'s
    partition (so a retried batch rewrites exactly what it wrote before):
    ``raw_dwell`` (canonical rows, also partitioned by load date),
    ``quarantine`` (rejected lines with a reason), ``loaded_files`` (each file
    name once, with the landing that was loaded) and ``loaded_lines`` (which of
    its lines were read; a landing may arrive in parts).  Only each new file's
    earliest landing is read, lines read before are left out, and exact repeats
    of rows already loaded for the same carrier and load date are not added
    again; that check reads only the batch's load-date partitions.
    """
    table = lambda name: f"{target_base}/{name}"
    loaded = rows_before(spark, table("loaded_lines"), batch_id, _LOADED_LINES)
    firsts = first_landings(lines if loaded is None else not_loaded(lines, loaded))
    rows, quarantine = normalize_feed_rows(parse_feed_lines(firsts, layouts, keep_line=True), layouts)
    _add_loads(spark, rows, batch_id, target_base)
    write_batch(quarantine.select("file_name", "landed_at", "line_no", "carrier", "n_fields", "reject_reason", "line"),
                table("quarantine"), batch_id)
    files = firsts.select("file_name", "landed_at").distinct()
    write_batch(files if loaded is None else rows_absent_from(files, loaded, ["file_name"]), table("loaded_files"), batch_id)
    write_batch(line_stretches(firsts), table("loaded_lines"), batch_id)


def _add_loads(spark: SparkSession, rows: DataFrame, batch_id: int, target_base: str) -> None:
    path = f"{target_base}/raw_dwell"
    batch = distinct_loads(rows)
    earlier = rows_before(spark, path, batch_id, _RAW_DWELL)
    if earlier is not None:
        batch = rows_absent_from(batch, loaded_on_dates(earlier, batch), NORMALIZED_COLUMNS)
    write_batch(as_raw_dwell(batch), path, batch_id, ("load_date",))


def stored_loads(spark: SparkSession, target_base: str) -> DataFrame:
    """The raw dwell table under ``target_base``, empty before the first valid row."""
    path = f"{target_base}/raw_dwell"
    if not has_data(spark, path):
        return spark.createDataFrame([], _RAW_DWELL)
    return spark.read.schema(_RAW_DWELL).parquet(path)


def read_loaded_rows(spark: SparkSession, target_base: str) -> DataFrame:
    """Canonical rows loaded so far into ``target_base``."""
    return stored_loads(spark, target_base).select(*NORMALIZED_COLUMNS)


def consolidate_new_files(spark: SparkSession, lines: DataFrame, target_base: str,
                          layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> DataFrame:
    """One consolidation run over the landed lines; returns all rows loaded so far."""
    load_new_files(spark, lines, next_batch_id(spark, f"{target_base}/loaded_lines"), target_base, layouts)
    return read_loaded_rows(spark, target_base)


def read_quarantine(spark: SparkSession, target_base: str) -> DataFrame:
    """Rejected lines that no replay has loaded since, with the reason each was rejected for."""
    path, released = f"{target_base}/quarantine", f"{target_base}/released_lines"
    if not has_data(spark, path):
        return spark.createDataFrame([], _QUARANTINE).drop("_batch")
    held = spark.read.schema(_QUARANTINE).parquet(path).drop("_batch")
    if not has_data(spark, released):
        return held
    return held.join(spark.read.schema(f"{_LINE}, _batch long").parquet(released), ["file_name", "landed_at", "line_no"], "left_anti")


def replay_quarantine(spark: SparkSession, target_base: str, layouts: dict[str, FeedLayout]) -> DataFrame:
    """Load the quarantined lines that ``layouts`` can read now; returns the rows added to the raw dwell table.

    Meant for a carrier whose layout was configured after its files had landed.
    The lines' files count as loaded, so no other run would read them again.
    Loaded lines leave the quarantine, all others stay in it.  Rows are added
    before lines are released, and rows already there are not added again, so
    a replay that broke off can be repeated.  Replays count their batches down
    from -1, apart from the runs that load files.
    """
    released = f"{target_base}/released_lines"
    held = read_quarantine(spark, target_base).drop("carrier", "n_fields", "reject_reason")
    rows, rejected = normalize_feed_rows(parse_feed_lines(held, layouts), layouts)
    done = spark.read.schema(f"{_LINE}, _batch long").parquet(released).select(F.min("_batch")).first()[0] \
        if has_data(spark, released) else 0
    batch_id = (done or 0) - 1
    path = f"{target_base}/raw_dwell"
    batch, loaded = distinct_loads(rows), stored_loads(spark, target_base).where(F.col("_batch") != batch_id)
    write_batch(as_raw_dwell(rows_absent_from(batch, loaded_on_dates(loaded, batch), NORMALIZED_COLUMNS)), path, batch_id,
                ("load_date",))
    line = ["file_name", "landed_at", "line_no"]
    write_batch(held.select(*line).join(rejected.select(*line), line, "left_anti"), released, batch_id)
    return stored_loads(spark, target_base).where(F.col("_batch") == batch_id).select(*NORMALIZED_COLUMNS)


@dataclass
class EnrichmentResult:
    batch: DataFrame
    table: DataFrame
    alerts: DataFrame
    failed: bool


def carrier_dwell_job(spark: SparkSession, loads: DataFrame, summary: DataFrame, appointments: DataFrame,
                      as_of: str, target: str, days: int = 7, layouts: dict[str, FeedLayout] = FEED_LAYOUTS,
                      dry_run: bool = False) -> EnrichmentResult:
    """Enrich the trailing window and replace it in the target.

    The new window is staged, then replaces the target's window partitions
    (older and NULL-dated rows stay).  Alerts run on the written data; a
    firing alert marks the run failed, data kept.  With ``dry_run`` the result
    is what the run would leave, and nothing is written.
    """
    since = day_offset(as_of, -days)
    batch = enrich_carrier_dwell(match_appointments(recent_loads(loads, as_of, days), appointments), summary,
                                 F.lit(as_of).cast("timestamp_ntz")).select(*ENRICHED_COLUMNS)
    if dry_run:
        earlier = read_window_table(spark, target, batch.schema) if path_exists(spark, target) else batch.limit(0)
        table = replace_window(earlier, batch, "load_date", since)
    else:
        replace_window_partitions(spark, batch, target, "load_date", since, job_folder(spark, "carrier_dwell_staging"))
        table = read_window_table(spark, target, batch.schema)
    window = table.where(F.col("load_date") >= F.lit(since).cast("date"))
    alerts = blank_destination_alerts(window, layouts)
    return EnrichmentResult(window, table, alerts, not alerts.where("alert").isEmpty())


def run_clocks(as_of: str, days: int = 30, hours: int = 12) -> list[str]:
    """Clocks of the runs every ``hours`` on ``days`` dates, the last of which is that of ``as_of``."""
    end = dt.datetime.combine(as_of_datetime(as_of).date(), dt.time())
    steps = range(0, 24 * days, hours)
    return [str(end - dt.timedelta(days=days - 1) + dt.timedelta(hours=h)) for h in steps]


def carrier_dwell_runs(spark: SparkSession, lines: DataFrame, summary: DataFrame, appointments: DataFrame,
                       clocks: list[str], base: str, days: int = 7,
                       layouts: dict[str, FeedLayout] = FEED_LAYOUTS) -> tuple[DataFrame, DataFrame]:
    """The twice-daily job for one clock, or for several due ones at once; returns the target and each run's alerts.

    Lines that landed before the last clock and were not loaded yet go into the
    raw dwell table, from which the loads are enriched.  A run would replace
    the last ``days`` days; of several runs, the last one whose window holds a
    date decides what the date keeps, so each date is enriched once, as that
    run saw it.  Alerts still cover every run: blank destinations among the
    loads of its latest date.  They are computed after the write.
    """
    clocks = sorted(clocks)
    clock_of = [F.lit(c).cast("timestamp_ntz") for c in clocks]
    consolidate_new_files(spark, lines.where(F.col("landed_at") < clock_of[-1]), base, layouts)
    loads = stored_loads(spark, base).drop("_batch").where(F.col("load_date") >= F.lit(day_offset(clocks[0], -days)).cast("date"))
    # runs are in order, so the last match is the last run whose window holds the date
    last_run = F.lit(None).cast("timestamp_ntz")
    for clock, at in zip(clocks, clock_of, strict=True):
        last_run = F.when(F.col("load_date") >= F.lit(day_offset(clock, -days)).cast("date"), at).otherwise(last_run)
    seen = loads.withColumn("_run", last_run).where(F.col("landed_at") < F.col("_run"))
    batch = enrich_carrier_dwell(match_appointments(seen, appointments), summary, F.col("_run")).select(*ENRICHED_COLUMNS)
    target = f"{base}/carrier_dwell_enriched"
    replace_window_partitions(spark, batch, target, "load_date", day_offset(clocks[0], -days), job_folder(spark, "carrier_dwell_staging"))
    return read_window_table(spark, target, batch.schema), run_alerts(loads, summary, appointments, clocks, days, layouts)


def _loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return consolidate_feeds(read_table(spark, base_dir, "carrier_feed_lines"))[0]


def _enriched(spark: SparkSession, base_dir: str, as_of: str | None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    matches = match_appointments(recent_loads(_loads(spark, base_dir), clock),
                                 read_table(spark, base_dir, "inbound_appointments"))
    return enrich_carrier_dwell(matches, read_table(spark, base_dir, "load_summary"), F.lit(clock).cast("timestamp_ntz"))


def run_carrier_feed_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    return parse_feed_lines(read_table(spark, base_dir, "carrier_feed_lines"))


def run_carrier_feed_normalize(spark: SparkSession, base_dir: str, target_base: str | None = None) -> DataFrame:
    base = target_base or job_folder(spark, "carrier_feeds")
    return consolidate_new_files(spark, read_table(spark, base_dir, "carrier_feed_lines"), base)


def run_feed_duplicate_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_duplicate_rows(read_table(spark, base_dir, "carrier_feed_lines"))


def run_feed_reject_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_reject_report(read_table(spark, base_dir, "carrier_feed_lines"))


def run_mid_leg_loads(spark: SparkSession, base_dir: str) -> DataFrame:
    return mid_leg_loads(_loads(spark, base_dir))


def run_load_appointment_matches(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    m = match_appointments(recent_loads(_loads(spark, base_dir), clock),
                           read_table(spark, base_dir, "inbound_appointments"))
    return m.select(*MATCH_COLUMNS)


def run_load_earliest_appointment(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    m = match_appointments(recent_loads(_loads(spark, base_dir), clock),
                           read_table(spark, base_dir, "inbound_appointments"))
    return earliest_appointment(m).select(*MATCH_COLUMNS)


def run_carrier_dwell_enrichment(spark: SparkSession, base_dir: str, as_of: str | None = None,
                                 base: str | None = None) -> DataFrame:
    """One enrichment run: new files into the raw dwell table under ``base``, then the last week from there."""
    clock = resolve_as_of(spark, as_of)
    base = base or job_folder(spark, "carrier_dwell")
    consolidate_new_files(spark, read_table(spark, base_dir, "carrier_feed_lines"), base)
    res = carrier_dwell_job(spark, stored_loads(spark, base), read_table(spark, base_dir, "load_summary"),
                            read_table(spark, base_dir, "inbound_appointments"), clock, f"{base}/carrier_dwell_enriched")
    if res.failed:
        firing = [r.carrier_code for r in res.alerts.where("alert").orderBy("carrier_code").collect()]
        log.error("carrier dwell is written, but too many destinations are blank for: %s", ", ".join(firing))
    return res.batch


def run_carrier_dwell_history(spark: SparkSession, base_dir: str, as_of: str | None = None,
                              base: str | None = None) -> DataFrame:
    """The enriched table after a month of twice-daily runs."""
    table, alerts = carrier_dwell_runs(
        spark, read_table(spark, base_dir, "carrier_feed_lines"), read_table(spark, base_dir, "load_summary"),
        read_table(spark, base_dir, "inbound_appointments"), run_clocks(resolve_as_of(spark, as_of)),
        base or job_folder(spark, "carrier_dwell_history"))
    firing = alerts.where("alert").groupBy("carrier_code").agg(F.count("*").alias("runs")).orderBy("carrier_code").collect()
    if firing:
        log.error("carrier dwell is written, but too many destinations were blank for: %s",
                  ", ".join(f"{r.carrier_code} in {r.runs} runs" for r in firing))
    return table


#: Layout of the carrier whose files land before it is configured.
CARRIER_E = FeedLayout("CARRIER_E", "|", 1, FEED_LAYOUTS["CARRIER_A"].date_pattern, FEED_LAYOUTS["CARRIER_A"].date_shape)


def run_quarantine_replay(spark: SparkSession, base_dir: str, base: str | None = None) -> DataFrame:
    """Rows that enter the raw dwell table once carrier E has a layout and the quarantine is replayed."""
    base = base or job_folder(spark, "carrier_feeds")
    consolidate_new_files(spark, read_table(spark, base_dir, "carrier_feed_lines"), base)
    return replay_quarantine(spark, base, FEED_LAYOUTS | {CARRIER_E.carrier: CARRIER_E})


def run_carrier_feed_gaps(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return feed_gaps(_loads(spark, base_dir), resolve_as_of(spark, as_of))


def run_blank_destination_alerts(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return blank_destination_alerts(_enriched(spark, base_dir, as_of))


def run_risk_tier_counts(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return risk_tier_counts(_enriched(spark, base_dir, as_of))


def run_join_key_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    loads = _loads(spark, base_dir)
    return join_key_audit(loads, [
        ("load_id=load_summary.shipment_id", "load_id", read_table(spark, base_dir, "load_summary"), "shipment_id"),
        ("trailer_id=inbound_appointments.trailer_id", "trailer_id",
         read_table(spark, base_dir, "inbound_appointments"), "trailer_id"),
    ])
