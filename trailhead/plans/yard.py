"""Hourly live yard snapshot.

Five sources feed one lazy plan:

* gate events  -> visit lifecycle (check-in, check-out, audit count) -> dwell
* node master + hourly appointment extracts -> facility dimension
* versioned appointment records -> current typed appointments, plus the
  newest active appointment per trailer as a fallback
* yard position pings -> the newest position of each trailer

Positions are matched to facilities through their first two building codes,
then left-joined to dwell, the primary appointment and the fallback.  The
snapshot is staged, audited for key uniqueness and only then published.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trailhead.functions import round_half_away, safe_double, safe_int, safe_timestamp
from trailhead.functions.time import seconds_between_truncated
from trailhead.operators.dedup import latest_per_key, top_ranked_rows
from trailhead.operators.quality import key_audit
from trailhead.operators.sinks import append_partitions, stage_and_publish
from trailhead.operators.tables import read_current
from trailhead.plans.clock import as_of_datetime, resolve_as_of
from trailhead.session import job_folder, read_table

# Appointment statuses that make a trailer count as inbound.
INBOUND_STATUSES = ["ARRIVED", "CHECKED_IN", "CLOSED", "DEFECT", "SCHEDULED", "NEW"]
# Appointment statuses that are still active (usable as a trailer fallback).
ACTIVE_STATUSES = ["ARRIVED", "CHECKED_IN", "SCHEDULED", "NEW"]
# Countries and node scopes served by the yard network.
YARD_COUNTRIES = ["US", "CA"]
CHECKOUT_TYPES = ["CHECK_OUT", "REMOVE_EQUIPMENT"]

SNAPSHOT_KEY = ["snapshot_date", "facility_code", "equipment_visit_id", "equipment_number"]
SNAPSHOT_COLUMNS = [
    "snapshot_date", "facility_code", "facility_type", "region", "equipment_visit_id",
    "equipment_number", "owner", "is_empty", "carrier_code", "appointment_status",
    "unit_count", "checkin_time", "checkout_time", "location_changes", "yard_dwell_hours",
    "inbound_check",
]


def _ts(value: str) -> Column:
    return F.lit(value).cast("timestamp_ntz")


# --------------------------------------------------------------------------- visits

def visit_lifecycle(
    events: DataFrame,
    as_of: str,
    lookback_days: int = 8,
    region_id: int | None = 1,
    local_tz: str | None = "US/Pacific",
) -> DataFrame:
    """Check-in, check-out and audit count per (visit, equipment number).

    Events newer than ``as_of - lookback_days`` (strict, no upper bound) in
    ``region_id``.  Check-in is the earliest ``CHECK_IN``, check-out the
    latest ``CHECK_OUT`` / ``REMOVE_EQUIPMENT``; both are converted from UTC
    to ``local_tz`` wall clock (``None`` keeps UTC).  The aggregation is
    partial before the shuffle, so the placeholder visit that collects
    unattributed reads costs one row per partition.
    """
    cutoff = as_of_datetime(as_of) - dt.timedelta(days=lookback_days)
    ev = events.where(F.col("event_time") > _ts(cutoff.isoformat(sep=" ")))
    if region_id is not None:
        ev = ev.where(F.col("region_id") == region_id)
    return _lifecycle(ev, [], local_tz)


def _lifecycle(events: DataFrame, keys: list[str], local_tz: str | None) -> DataFrame:
    agg = events.groupBy(*keys, "equipment_visit_id", "equipment_number").agg(
        F.min(F.when(F.col("event_type") == "CHECK_IN", F.col("event_time"))).alias("checkin_time"),
        F.max(F.when(F.col("event_type").isin(CHECKOUT_TYPES), F.col("event_time"))).alias("checkout_time"),
        F.count_if(F.col("event_type") == "LOCATION_AUDIT").cast("long").alias("location_changes"),
    )
    return _in_zone(agg, local_tz) if local_tz else agg


def _in_zone(lifecycle: DataFrame, local_tz: str) -> DataFrame:
    return lifecycle.withColumns({c: F.convert_timezone(F.lit("UTC"), F.lit(local_tz), c)
                                  for c in ("checkin_time", "checkout_time")})


def with_dwell(lifecycle: DataFrame, as_of: str) -> DataFrame:
    """Add ``yard_dwell_hours`` and ``state`` to lifecycle rows.

    Seconds run from check-in to check-out, or to ``as_of`` for open visits,
    both truncated to the second; hours are rounded half away from zero to
    two places.  ``as_of`` is used as given, so when the lifecycle times are
    local wall clock an open visit carries the zone offset (the published
    yard figure does this; ``visit_dwell_utc`` is the corrected variant).
    """
    end = F.coalesce(F.col("checkout_time"), _ts(as_of))
    seconds = seconds_between_truncated(F.col("checkin_time"), end)
    return lifecycle.withColumns({
        "yard_dwell_hours": F.when(F.col("checkin_time").isNotNull(), round_half_away(seconds, 3600)),
        "state": F.when(F.col("checkin_time").isNull(), "no_checkin")
                  .when(F.col("checkout_time").isNull(), "open")
                  .otherwise("closed"),
    })


def visit_dwell(events: DataFrame, as_of: str, lookback_days: int = 8, consistent_tz: bool = False) -> DataFrame:
    """Dwell hours per visit; ``consistent_tz`` subtracts in UTC throughout."""
    tz = None if consistent_tz else "US/Pacific"
    return with_dwell(visit_lifecycle(events, as_of, lookback_days, 1, tz), as_of)


# --------------------------------------------------------------------------- facilities

def facility_dimension(nodes: DataFrame, hourly: DataFrame) -> DataFrame:
    """One facility dimension for US and Canada.

    Newest node row per code (region 1, scope US/CA) full-outer-joined with
    the distinct appointment-side attribute rows (country US/CA).  The node
    side wins on code, type and country; region comes from the appointment
    side, defaulting to ``unassigned``.  Both inputs are small, fixed-size
    masters.
    """
    node = latest_per_key(
        nodes.where((F.col("region_id") == 1) & F.col("scope").isin(YARD_COUNTRIES)),
        ["node_code"],
        [F.col("snapshot_date").desc(), F.col("node_group").asc_nulls_last(), F.col("scope").asc_nulls_last()],
    ).select("node_code", "node_group", "scope")
    appt = (hourly.where(F.col("country").isin(YARD_COUNTRIES))
            .select("facility_code", "facility_type", "facility_region", "country").distinct())
    joined = node.join(appt, node["node_code"] == appt["facility_code"], "full_outer")
    return joined.select(
        F.coalesce("node_code", "facility_code").alias("facility_code"),
        F.coalesce("node_group", "facility_type").alias("facility_type"),
        F.coalesce("facility_region", F.lit("unassigned")).alias("region"),
        F.coalesce("scope", "country").alias("country"),
    )


# --------------------------------------------------------------------------- appointments

def typed_appointments(appointments: DataFrame, extra: list[Column] | None = None) -> DataFrame:
    """All appointment versions with safe casts applied (no dedup); ``extra``
    columns are carried along."""
    return appointments.select(
        *(extra or []),
        "appointment_id", "facility_code", "carrier_code", "trailer_id", "status",
        safe_timestamp("arrival_datetime").alias("arrival_datetime"),
        safe_int("unit_count").alias("unit_count"),
        safe_timestamp("creation_datetime").alias("scheduled_datetime"),
        safe_double("record_version").alias("version"),
    )


def current_appointments(appointments: DataFrame, keep_version: bool = False) -> DataFrame:
    """Current version of each appointment: every row tied on the highest
    parsed version; all rows when no version parses."""
    cur = top_ranked_rows(typed_appointments(appointments), ["appointment_id"],
                          [F.col("version").desc_nulls_last()])
    return cur if keep_version else cur.drop("version")


def trailer_fallback_appointments(current: DataFrame) -> DataFrame:
    """Newest active appointment per trailer at any facility (NULL schedule oldest)."""
    active = current.where(F.col("trailer_id").isNotNull() & F.col("status").isin(ACTIVE_STATUSES))
    newest = latest_per_key(active, ["trailer_id"], [
        F.col("scheduled_datetime").desc_nulls_last(), F.col("appointment_id").desc(),
        F.col("facility_code").asc_nulls_last(), F.col("status").asc_nulls_last(),
        F.col("carrier_code").asc_nulls_last(), F.col("unit_count").asc_nulls_last(),
    ])
    return newest.select("trailer_id", "facility_code", "status", "unit_count", "carrier_code",
                         "scheduled_datetime")


# --------------------------------------------------------------------------- positions

RUN = "_run"


class SnapshotRun:
    """One snapshot run: its clock, and whether it sees only pings before the clock.

    The live hourly run reads the table as it is; a history backfill replays
    each day on the pings that had arrived by then.
    """

    def __init__(self, clock: str | None, seen_before_clock: bool = False):
        self.clock = clock
        self.seen_before_clock = seen_before_clock


def _position_runs(positions: DataFrame, runs: list[SnapshotRun]) -> DataFrame:
    """Trailer pings of each run's newest day, tagged with the run.

    A run's newest day is the date of the newest ping it can see, of any
    asset type.  One small aggregation finds the days first, so that the scan
    of the pings gets plain bounds on ``updated_timestamp`` and skips older
    files.  When two runs share a newest day, only the later one is kept, as
    a re-run of that day would replace the earlier one.
    """
    ts = F.col("updated_timestamp")
    seen = [ts < _ts(run.clock) if run.seen_before_clock else F.lit(True) for run in runs]
    newest = positions.agg(*[F.to_date(F.max(F.when(s, ts))).alias(f"d{k}") for k, s in enumerate(seen)]).first()
    run_of_day = {day: k for k, day in enumerate(newest) if day is not None}
    wanted, tag = F.lit(False), F.lit(None).cast("int")
    for day, k in run_of_day.items():
        within = (ts >= _ts(f"{day}")) & (ts < _ts(f"{day + dt.timedelta(days=1)}"))
        if runs[k].seen_before_clock:
            within = within & (ts < _ts(runs[k].clock))
        wanted, tag = wanted | within, F.when(within, F.lit(k)).otherwise(tag)
    trailers = F.col("asset_type").ilike("%trailer%") | F.col("asset_type").isNull()
    return positions.where(wanted).where(trailers).withColumn(RUN, tag)


def _latest_positions_by_run(tagged: DataFrame) -> DataFrame:
    key = F.concat(F.col("owner"), F.col("equipment_id"))
    latest = latest_per_key(tagged.withColumn("_key", key), [RUN, "_key"], [
        F.col("updated_timestamp").desc(), F.col("equipment_visit_id").asc_nulls_last(),
        F.col("location_code").asc_nulls_last(), F.col("appointment_id").asc_nulls_last(),
        F.col("yard_building_codes").asc_nulls_last(),
    ])
    return latest.select(
        RUN,
        F.to_date("updated_timestamp").alias("snapshot_date"),
        "equipment_visit_id",
        F.col("equipment_id").alias("trailer_id"),
        "appointment_id", "yard_building_codes", "is_empty", "visit_reason",
        F.when(F.col("owner") == "", F.col("operator")).otherwise(F.col("owner")).alias("owner"),
        "location_code", "updated_timestamp",
    )


def latest_yard_positions(positions: DataFrame) -> DataFrame:
    """Current position per trailer from the newest day of pings.

    The newest day comes from the whole table before any other filter.
    Dedup is on owner concatenated with equipment id, as the published
    snapshot does, so a NULL owner puts all such pings in one key;
    ``row_number`` with a partial group limit keeps that key cheap.
    """
    return _latest_positions_by_run(_position_runs(positions, [SnapshotRun(None)])).drop(RUN)


def building_code_matches(positions: DataFrame, facilities: DataFrame) -> DataFrame:
    """Positions joined to facilities on the first or second '/' building code.

    The disjunctive condition is rewritten as an explode of the (at most two,
    de-duplicated) codes followed by an equi-join, which plans as a hash join
    instead of a nested loop.  ``A/A`` matches once; a third code is ignored.
    """
    codes = F.array_distinct(F.array(
        F.split_part("yard_building_codes", F.lit("/"), F.lit(1)),
        F.split_part("yard_building_codes", F.lit("/"), F.lit(2)),
    ))
    exploded = positions.withColumn("_code", F.explode(codes))
    return exploded.join(facilities, exploded["_code"] == facilities["facility_code"], "inner").drop("_code")


# --------------------------------------------------------------------------- snapshot

def _dwell_by_run(events: DataFrame, runs: list[SnapshotRun], pings: DataFrame, lookback_days: int = 8) -> DataFrame:
    """Visit lifecycle and dwell for every run, from one scan of the events.

    ``runs`` are in order of their clocks, so an event that the window of one
    run holds is held by all earlier ones too.  Events are first reduced per
    visit and stretch between two windows' starts; only these few rows meet the
    runs, and only where a run's ``pings`` name the visit.
    """
    cuts = [(as_of_datetime(r.clock) - dt.timedelta(days=lookback_days)).isoformat(sep=" ") for r in runs]
    ev = events.where((F.col("region_id") == 1) & (F.col("event_time") > _ts(cuts[0])))
    held_by = reduce(Column.__add__, [(F.col("event_time") > _ts(c)).cast("int") for c in cuts])
    stretches = _lifecycle(ev.withColumn("_held_by", held_by), ["_held_by"], None)
    named = pings.select(RUN, F.col("equipment_visit_id").alias("_visit")).distinct()
    visits = (stretches.join(named, (F.col("equipment_visit_id") == F.col("_visit")) & (F.col(RUN) < F.col("_held_by")))
              .groupBy(RUN, "equipment_visit_id", "equipment_number")
              .agg(F.min("checkin_time").alias("checkin_time"), F.max("checkout_time").alias("checkout_time"),
                   F.sum("location_changes").alias("location_changes")))
    local = _in_zone(visits, "US/Pacific")
    clock = F.element_at(F.array(*[_ts(r.clock) for r in runs]), (F.col(RUN) + 1).cast("int"))
    end = F.coalesce(F.col("checkout_time"), clock)
    seconds = seconds_between_truncated(F.col("checkin_time"), end)
    return local.withColumn("yard_dwell_hours",
                            F.when(F.col("checkin_time").isNotNull(), round_half_away(seconds, 3600)))


def spread_key(key: Column, other: Column | None = None) -> Column:
    """``key`` for an equality join in which many left rows have none.

    The left side names a column ``other`` by which its rows without a key are
    dealt out, so that they do not all go to one task; they match nothing.
    """
    spread = F.lit(None).cast("string") if other is None else F.when(key.isNull(), F.coalesce(other, F.lit("")))
    return F.struct(key.alias("key"), spread.alias("spread"))


def yard_snapshots(
    nodes: DataFrame,
    hourly: DataFrame,
    appointments: DataFrame,
    events: DataFrame,
    positions: DataFrame,
    runs: list[SnapshotRun],
    extra_columns: bool = False,
    fallback_on_miss: bool = False,
    inbound_from_fallback: bool = False,
) -> DataFrame:
    """Snapshots for one or more runs in a single plan (rows may repeat).

    Facilities and appointments do not depend on the run and are planned
    once; positions and gate events are tagged with their runs.  By default
    the fallback appointment is used only when the position's appointment id
    IS NULL, and the inbound flag reads the primary appointment's status, as
    the published snapshot does.  ``fallback_on_miss`` also falls back when
    a non-NULL id matches no appointment; ``inbound_from_fallback`` lets the
    fallback's status count for the inbound flag.
    """
    facilities = facility_dimension(nodes, hourly)
    current = current_appointments(appointments)
    fallback = trailer_fallback_appointments(current)
    runs = sorted(runs, key=lambda run: run.clock)
    pings = _position_runs(positions, runs)
    dwell = _dwell_by_run(events, runs, pings)
    pos = building_code_matches(_latest_positions_by_run(pings), facilities)

    d = dwell.select(
        F.col(RUN).alias("_d_run"), F.col("equipment_visit_id").alias("_d_visit"),
        F.col("equipment_number").alias("_d_equipment"),
        "checkin_time", "checkout_time", "location_changes", "yard_dwell_hours",
    )
    p = current.select(
        F.col("appointment_id").alias("_p_id"), F.col("carrier_code").alias("_p_carrier"),
        F.col("status").alias("_p_status"), F.col("unit_count").alias("_p_units"),
        F.col("facility_code").alias("_p_facility"), F.col("scheduled_datetime").alias("_p_scheduled"),
    )
    fb = fallback.select(
        F.col("trailer_id").alias("_f_trailer"), F.col("carrier_code").alias("_f_carrier"),
        F.col("status").alias("_f_status"), F.col("unit_count").alias("_f_units"),
    )
    use_fallback = pos["appointment_id"].isNull()
    if fallback_on_miss:
        use_fallback = use_fallback | p["_p_id"].isNull()
    j = (pos.join(d, (pos[RUN] == d["_d_run"]) & (pos["equipment_visit_id"] == d["_d_visit"]), "left")
            .join(p, spread_key(pos["appointment_id"], pos["trailer_id"]) == spread_key(p["_p_id"]), "left")
            .join(fb, use_fallback & (pos["trailer_id"] == fb["_f_trailer"]), "left"))

    status = F.coalesce("_p_status", "_f_status") if inbound_from_fallback else F.col("_p_status")
    inbound = (
        status.isin(INBOUND_STATUSES)
        & (F.col("visit_reason").isNull() | (F.lower("visit_reason") != "outbound"))
        & (F.col("is_empty").isNull() | (F.lower("is_empty") != "true"))
    )
    cols = [
        "snapshot_date", "facility_code", "facility_type", "region", "equipment_visit_id",
        F.col("trailer_id").alias("equipment_number"), "owner", "is_empty",
        F.coalesce("_p_carrier", "_f_carrier").alias("carrier_code"),
        F.coalesce("_p_status", "_f_status").alias("appointment_status"),
        F.coalesce("_p_units", "_f_units").alias("unit_count"),
        "checkin_time", "checkout_time", "location_changes", "yard_dwell_hours",
        F.when(inbound, 1).otherwise(0).alias("inbound_check"),
    ]
    if extra_columns:
        cols += [
            "country", "location_code", "visit_reason", "appointment_id",
            F.col("_d_equipment").alias("gate_equipment_number"),
            F.col("_p_facility").alias("appointment_facility"),
            F.col("_p_scheduled").alias("appointment_scheduled"),
            F.when(F.col("_p_id").isNotNull(), "primary")
             .when(F.col("_f_trailer").isNotNull(), "fallback")
             .otherwise("none").alias("appointment_source"),
            "updated_timestamp",
        ]
    return j.select(*cols)


def yard_snapshot(
    nodes: DataFrame,
    hourly: DataFrame,
    appointments: DataFrame,
    events: DataFrame,
    positions: DataFrame,
    as_of: str,
    extra_columns: bool = False,
    **options: bool,
) -> DataFrame:
    """The 16-column live yard snapshot at ``as_of`` (rows may repeat; see the key audit)."""
    return yard_snapshots(nodes, hourly, appointments, events, positions, [SnapshotRun(as_of)], extra_columns,
                          **options)


def load_yard_inputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    return {
        "nodes": read_table(spark, base_dir, "facility_nodes"),
        "hourly": read_table(spark, base_dir, "appointments_hourly"),
        "appointments": read_table(spark, base_dir, "inbound_appointments"),
        "events": read_table(spark, base_dir, "gate_events"),
        "positions": read_table(spark, base_dir, "yard_positions_raw"),
    }


def snapshot_key_audit(snapshot: DataFrame) -> DataFrame:
    """Row count and uniqueness of (snapshot_date, facility, visit, equipment)."""
    return key_audit(snapshot, SNAPSHOT_KEY)


def publish_yard_snapshot(spark: SparkSession, snapshot: DataFrame, live_base: str,
                          require_unique_keys: bool = False) -> tuple[str, DataFrame, bool]:
    """Stage, audit, then publish the snapshot as the live table's new version.

    Staged rows are clustered by visit and sorted by date and facility.  A
    version with no rows is never published.  Repeated keys are reported by
    the audit; they block publishing only with ``require_unique_keys``.
    """
    def gate(staged: DataFrame) -> DataFrame:
        audit = snapshot_key_audit(staged)
        ok = F.col("row_count") >= 1
        if require_unique_keys:
            ok = ok & (F.col("duplicate_keys") == 0)
        return audit.withColumn("audit_passed", F.col("passed")).withColumn("passed", ok)

    return stage_and_publish(spark, snapshot, live_base, validate=gate,
                             dist_key="equipment_visit_id", sort_keys=["snapshot_date", "facility_code"])


def append_yard_history(snapshot: DataFrame, history_path: str) -> tuple[dt.date | None, dt.date | None]:
    """Add a day's snapshot to the history; re-running the day replaces it.

    Returns the first and last date written, without another pass.
    """
    written = Observation()
    dated = snapshot.select(*SNAPSHOT_COLUMNS).observe(written, F.min("snapshot_date").alias("first"),
                                                       F.max("snapshot_date").alias("last"))
    append_partitions(dated, history_path, "snapshot_date")
    return written.get["first"], written.get["last"]


def build_yard_history(spark: SparkSession, inputs: dict[str, DataFrame], history_path: str,
                       run_clocks: list[str], rerun_last: bool = True) -> DataFrame:
    """Backfill the history for ``run_clocks``, each day on the pings seen before
    its clock, then optionally re-run the last day as the daily job would.

    The backfilled days are one plan and one write; the re-run replaces only
    its own date.
    """
    runs = [SnapshotRun(c, seen_before_clock=True) for c in run_clocks]
    append_yard_history(yard_snapshots(**inputs, runs=runs), history_path)
    if rerun_last and run_clocks:
        last = yard_snapshots(**inputs, runs=[runs[-1]])
        append_yard_history(last, history_path)
    return spark.read.parquet(history_path).select(*SNAPSHOT_COLUMNS)


def history_plan(inputs: dict[str, DataFrame], run_clocks: list[str]) -> DataFrame:
    """The history's content for ``run_clocks`` as one lazy plan (nothing written).

    Checks that only read the history can start from this instead of a stored
    copy; the rows equal those :func:`build_yard_history` writes.
    """
    runs = [SnapshotRun(c, seen_before_clock=True) for c in run_clocks]
    return yard_snapshots(**inputs, runs=runs).select(*SNAPSHOT_COLUMNS)


def read_yard_history(spark: SparkSession, history_path: str, since: str | None = None) -> DataFrame:
    """Stored history, whole or from the date ``since`` on; older date partitions are then not read."""
    history = spark.read.parquet(history_path).select(*SNAPSHOT_COLUMNS)
    return history if since is None else history.where(F.col("snapshot_date") >= F.lit(since).cast("date"))


def history_clocks(as_of: str, days: int = 5) -> list[str]:
    end = as_of_datetime(as_of)
    return [(end - dt.timedelta(days=days - 1 - i)).isoformat(sep=" ") for i in range(days)]


# --------------------------------------------------------------------------- runs

def run_visit_lifecycle(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return visit_lifecycle(read_table(spark, base_dir, "gate_events"), resolve_as_of(spark, as_of))


def run_visit_dwell(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return visit_dwell(read_table(spark, base_dir, "gate_events"), resolve_as_of(spark, as_of))


def run_visit_dwell_utc(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    out = visit_dwell(read_table(spark, base_dir, "gate_events"), resolve_as_of(spark, as_of), consistent_tz=True)
    return out.drop("location_changes")


def run_facility_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return facility_dimension(read_table(spark, base_dir, "facility_nodes"),
                              read_table(spark, base_dir, "appointments_hourly"))


def run_current_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_appointments(read_table(spark, base_dir, "inbound_appointments"))


def run_trailer_fallback_appointments(spark: SparkSession, base_dir: str) -> DataFrame:
    return trailer_fallback_appointments(
        current_appointments(read_table(spark, base_dir, "inbound_appointments")))


def run_latest_yard_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_yard_positions(read_table(spark, base_dir, "yard_positions_raw"))


def run_building_code_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    i = load_yard_inputs(spark, base_dir)
    m = building_code_matches(latest_yard_positions(i["positions"]), facility_dimension(i["nodes"], i["hourly"]))
    return m.select("equipment_visit_id", "trailer_id", "yard_building_codes", "facility_code",
                    "facility_type", "region")


def run_yard_snapshot(spark: SparkSession, base_dir: str, as_of: str | None = None,
                      live_base: str | None = None) -> DataFrame:
    """Build, stage, audit and publish the live snapshot; return the live table."""
    clock = resolve_as_of(spark, as_of)
    i = load_yard_inputs(spark, base_dir)
    snap = yard_snapshot(**i, as_of=clock)
    base = live_base or job_folder(spark, "yard_master_live")
    publish_yard_snapshot(spark, snap, base)
    live = read_current(spark, base)
    if live is None:
        raise RuntimeError("yard snapshot failed validation; the live table was left unchanged")
    return live.select(*SNAPSHOT_COLUMNS)


def run_yard_snapshot_wide(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """The snapshot with facility, position, appointment-source and load
    attributes beyond the sixteen published columns.

    Load-summary attributes are rolled up per destination facility: loads
    and units headed to the facility and the number of distinct account types.
    Yard occupancy adds the trailers and inbound trailers on the same facility.
    """
    clock = resolve_as_of(spark, as_of)
    i = load_yard_inputs(spark, base_dir)
    snap = yard_snapshot(**i, as_of=clock, extra_columns=True)
    loads = (read_table(spark, base_dir, "load_summary")
             .where(F.col("final_destination").isNotNull())
             .groupBy(F.col("final_destination").alias("_dest"))
             .agg(F.count(F.lit(1)).alias("loads_destined"),
                  F.sum("unit_count").cast("long").alias("units_destined"),
                  F.count_distinct("account_type").alias("account_types_destined")))
    occupancy = snap.groupBy("snapshot_date", F.col("facility_code").alias("_occ_facility")).agg(
        F.count_distinct("equipment_visit_id").alias("facility_trailers"),
        F.count_distinct(F.when(F.col("inbound_check") == 1, F.col("equipment_visit_id"))).alias("facility_inbound_trailers"),
    )
    wide = (snap.join(loads, snap["facility_code"] == loads["_dest"], "left")
                .join(occupancy, (snap["facility_code"] == occupancy["_occ_facility"])
                      & (snap["snapshot_date"] == occupancy["snapshot_date"]), "left")
                .drop("_dest", "_occ_facility").drop(occupancy["snapshot_date"]))
    return wide.select(*SNAPSHOT_COLUMNS, *[c for c in wide.columns if c not in SNAPSHOT_COLUMNS])


def run_yard_history(spark: SparkSession, base_dir: str, as_of: str | None = None,
                     history_path: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    path = history_path or job_folder(spark, "yard_master_hist")
    return build_yard_history(spark, load_yard_inputs(spark, base_dir), path, history_clocks(clock))


def run_snapshot_key_audit(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    return snapshot_key_audit(yard_snapshot(**load_yard_inputs(spark, base_dir), as_of=clock))
