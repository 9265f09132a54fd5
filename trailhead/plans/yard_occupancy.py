"""How full the yard is: trailers at shift boundaries, and each facility's daily peak.

Both figures follow from visits as intervals.  Each visit is a +1 at its
arrival and a -1 at its departure, so occupancy at any moment is a running
sum and no visit is ever compared with every moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.time import epoch_micros
from trailhead.operators.sinks import rows_absent_from
from trailhead.operators.tables import path_exists
from trailhead.plans.clock import resolve_as_of
from trailhead.plans.shifts import ShiftCalendar, balance_check, calendar_for, shift_flow
from trailhead.session import job_folder, read_table

YARD_REGION = 1
YARD_SECTION = "Yard"
#: Tracker metrics of the yard, by those of the support cases.
YARD_METRICS = {"SOS": "SOS", "New": "In", "Resolved": "Out", "EOS": "EOS"}


def yard_visits(events: DataFrame) -> DataFrame:
    """``equipment_visit_id, arrival, departure`` of visits that checked in; departure is NULL while in the yard.

    All equipment numbers of a visit count together.  Visits that departed
    before they arrived are left out.  Repeated and late events change nothing.
    """
    time = F.col("event_time")
    return (events.where(F.col("region_id") == YARD_REGION).groupBy("equipment_visit_id").agg(
        F.min(F.when(F.col("event_type") == "CHECK_IN", time)).alias("arrival"),
        F.max(F.when(F.col("event_type").isin("CHECK_OUT", "REMOVE_EQUIPMENT"), time)).alias("departure"))
        .where(F.col("arrival").isNotNull() & (F.col("departure").isNull() | (F.col("departure") >= F.col("arrival")))))


def yard_shift_flow(visits: DataFrame, cal: ShiftCalendar) -> DataFrame:
    """Per date of the calendar: trailers at shift start and end, arrivals and departures in between.

    These are the figures of the support cases' shifts, with visits as spells.
    """
    return shift_flow(visits.withColumnsRenamed({"arrival": "opened_at", "departure": "closed_at"}), cal)


def track_yard(spark: SparkSession, events: DataFrame, cal: ShiftCalendar, tracker_path: str) -> None:
    """Append the yard's rows to the shift tracker, in section ``Yard``.

    Dates whose figures do not balance are left out, as for the cases.  Rows
    that the tracker has already are not added again.
    """
    flow = yard_shift_flow(yard_visits(events), cal).persist()  # four rows a date
    try:
        balanced = balance_check(flow).where("passed").select("metric_date")
        metric = F.create_map(*[F.lit(m) for pair in YARD_METRICS.items() for m in pair])[F.col("metric")]
        rows = flow.join(balanced, "metric_date", "left_semi").select(
            F.lit(YARD_SECTION).alias("section"), metric.alias("metric"), "metric_date", "value")
        if path_exists(spark, tracker_path):
            rows = rows_absent_from(rows, spark.read.parquet(tracker_path), ["section", "metric", "metric_date"])
        rows.write.mode("append").parquet(tracker_path)
    finally:
        flow.unpersist()


def visit_facilities(positions: DataFrame) -> DataFrame:
    """``equipment_visit_id, facility_code``: the first building code of each visit's latest ping that has one.

    Pings of one moment are reduced first, so a visit with very many pings is
    never gathered in one task.
    """
    code = F.split_part("yard_building_codes", F.lit("/"), F.lit(1))
    return (positions.select("equipment_visit_id", "updated_timestamp", code.alias("code")).where("code is not null")
            .groupBy("equipment_visit_id", "updated_timestamp").agg(F.min("code").alias("code"))
            .groupBy("equipment_visit_id").agg(F.max_by("code", "updated_timestamp").alias("facility_code")))


def slots_on_days(days: DataFrame, capacity: DataFrame) -> DataFrame:
    """``days`` with ``yard_slots`` of the capacity row in force; NULL before a facility's first one."""
    order = Window.partitionBy("_facility").orderBy("_from")
    rows = (capacity.dropDuplicates(["facility_code", "effective_date"])
            .select(F.col("facility_code").alias("_facility"), F.col("effective_date").alias("_from"), "yard_slots")
            .withColumn("_until", F.lead("_from").over(order)))
    in_force = ((F.col("facility_code") == F.col("_facility")) & (F.col("day") >= F.col("_from"))
                & (F.col("_until").isNull() | (F.col("day") < F.col("_until"))))
    return days.join(rows, in_force, "left").drop("_facility", "_from", "_until")


def yard_peaks(visits: DataFrame, facilities: DataFrame, capacity: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per facility and day from ``first`` to ``last``: the most trailers at any moment, when, and how that fits the slots.

    Days start from a running total of daily changes; within a day only its
    own arrivals and departures are put in order.  A task therefore never
    holds more than one day of one facility.
    """
    located = visits.join(facilities, "equipment_visit_id")
    moves = F.explode(F.array(F.struct(F.col("arrival").alias("at"), F.lit(1).alias("change")),
                              F.struct(F.col("departure").alias("at"), F.lit(-1).alias("change"))))
    # what happened before the first day counts as one earlier day
    before = F.lit(first - dt.timedelta(days=1))
    changes = (located.select("facility_code", moves.alias("move")).select("facility_code", "move.*").where("at is not null")
               .groupBy("facility_code", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.greatest(F.to_date("at"), before)))
    calendar = located.select("facility_code").distinct().withColumn("day", F.explode(F.sequence(before, F.lit(last))))
    so_far = Window.partitionBy("facility_code").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = (calendar.join(changes.groupBy("facility_code", "day").agg(F.sum("change").alias("net")),
                             ["facility_code", "day"], "left")
               .withColumn("change", F.coalesce(F.sum("net").over(so_far), F.lit(0))).where(F.col("day") > before))
    midnight = F.col("day").cast("timestamp_ntz")
    starts = slots_on_days(opening, capacity).select("facility_code", "day", midnight.alias("at"), "change", "yard_slots")
    within = changes.where(F.col("day").between(F.lit(first), F.lit(last)))

    day = Window.partitionBy("facility_code", "day")
    moments = (starts.unionByName(within, allowMissingColumns=True)
               .withColumn("trailers", F.sum("change").over(day.orderBy("at")))  # moments alike share their total
               .withColumn("until", F.coalesce(F.lead("at").over(day.orderBy("at")), F.date_add("day", 1).cast("timestamp_ntz")))
               .withColumn("slots", F.max("yard_slots").over(day)))
    over = F.when(F.col("trailers") > F.col("slots"), epoch_micros(F.col("until")) - epoch_micros(F.col("at"))).otherwise(0)
    per_day = moments.groupBy("facility_code", "day").agg(
        F.max("trailers").cast("long").alias("peak_trailers"),
        F.min_by("at", F.struct(-F.col("trailers"), F.col("at"))).alias("peak_at"),
        F.max("slots").alias("yard_slots"), (F.sum(over) / 3_600_000_000).alias("over"))
    usable = F.col("yard_slots") > 0
    return per_day.select(
        "facility_code", "day", "peak_trailers", "peak_at", "yard_slots",
        F.when(usable, F.col("peak_trailers") / F.col("yard_slots")).alias("peak_utilization"),
        F.when(usable, F.col("over")).alias("overfull_hours"))


# --------------------------------------------------------------------------- runs

def _visits_source(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "gate_events", ["equipment_visit_id", "event_type", "event_time", "region_id"])


def run_yard_shift_flow(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    """Track the yard's shifts twice; the second run adds nothing."""
    cal = calendar_for(resolve_as_of(spark, as_of))
    path = f"{job_folder(spark, 'yard_shifts')}/tracker"
    for _ in range(2):
        track_yard(spark, _visits_source(spark, base_dir), cal, path)
    return spark.read.parquet(path)


def run_yard_peak_utilization(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    cal = calendar_for(resolve_as_of(spark, as_of))
    positions = read_table(spark, base_dir, "yard_positions_raw", ["equipment_visit_id", "yard_building_codes", "updated_timestamp"])
    capacity = read_table(spark, base_dir, "facility_capacity", ["facility_code", "effective_date", "yard_slots"])
    return yard_peaks(yard_visits(_visits_source(spark, base_dir)), visit_facilities(positions), capacity,
                      cal.first, cal.last)
