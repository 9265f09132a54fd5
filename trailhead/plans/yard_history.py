"""The yard's daily job and the reports read from what it stores.

Each run appends a snapshot to the history, then refreshes what is derived from
the dates it wrote: the visits of each date, and from these the table of
processed trailers.  The reports read the stored tables only, so they agree
with what was published on each day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.operators.sinks import append_partitions, stage_and_publish
from trailhead.operators.tables import read_current
from trailhead.plans import yard
from trailhead.plans.clock import resolve_as_of
from trailhead.plans.yard_checks import final_visits, visit_days
from trailhead.session import job_folder

#: Daily runs in a month of history.
MONTH_DAYS = 30
#: Inbound trailers by which a day may differ from the one before, and those that make a quiet day after it suspicious.
JUMP, SILENT_AFTER = 5000, 100
#: Expected mean dwell of inbound trailers, in days.
DWELL_BAND = (1.5, 4.0)


@dataclass(frozen=True)
class StoredYard:
    """The stored tables under one folder."""
    spark: SparkSession
    base: str

    def history(self) -> DataFrame:
        return yard.read_yard_history(self.spark, f"{self.base}/history")

    def processed_trailers(self) -> DataFrame:
        return read_current(self.spark, f"{self.base}/processed_trailers")


def record_days(stored: StoredYard, inputs: dict[str, DataFrame], clocks: list[str]) -> None:
    """Run the daily job for one clock, or for several missed ones at once.

    Each run sees the pings that had arrived before its clock.  A repeated run
    replaces its own date.  Of the derived tables, only the dates written are
    computed again; processed trailers are then put together from the small
    per-date rows and published whole.
    """
    runs = [yard.SnapshotRun(c, seen_before_clock=True) for c in clocks]
    first, last = yard.append_yard_history(yard.yard_snapshots(**inputs, runs=runs), f"{stored.base}/history")
    days = f"{stored.base}/visit_days"
    if first is not None:
        append_partitions(visit_days(stored.history().where(F.col("snapshot_date").between(first, last))), days,
                          "snapshot_date")
        stage_and_publish(stored.spark, final_visits(stored.spark.read.parquet(days)), f"{stored.base}/processed_trailers")


def _day_before(day: Column) -> Window:
    """The calendar day before; a gap in the dates gives nothing."""
    return Window.orderBy(F.datediff(day, F.lit("1970-01-01").cast("date"))).rangeBetween(-1, -1)


def history_checks(history: DataFrame, processed: DataFrame) -> DataFrame:
    """Per snapshot date: inbound total and its jump, silent facilities, mean dwell and processed visits.

    The history is reduced to one row per date and facility first; all else
    works on these.
    """
    dwells = (F.col("inbound_check") == 1) & (F.col("yard_dwell_hours") > 0)
    sites = history.groupBy("snapshot_date", "facility_code").agg(
        F.count("*").alias("rows"), F.sum("inbound_check").alias("inbound"),
        F.sum(F.when(dwells, F.col("yard_dwell_hours").cast("decimal(20,2)"))).alias("hours"),
        F.count_if(dwells).alias("dwells"))
    same_site = Window.partitionBy("facility_code").orderBy(
        F.datediff("snapshot_date", F.lit("1970-01-01").cast("date"))).rangeBetween(-1, -1)
    silent = (F.col("inbound") == 0) & (F.sum("inbound").over(same_site) > SILENT_AFTER)
    days = sites.withColumn("silent", silent & F.col("facility_code").isNotNull()).groupBy("snapshot_date").agg(
        F.sum("rows").alias("total_rows"), F.sum("inbound").alias("inbound"), F.count_if("silent").alias("silent_facilities"),
        F.sum("hours").alias("hours"), F.sum("dwells").alias("dwells"))
    visits = processed.groupBy(F.col("last_snapshot_date").alias("_last")).agg(F.count("*").alias("visits"))
    mean = F.when(F.col("dwells") > 0, F.round(F.col("hours") / F.col("dwells") / 24, 2).cast("double"))
    change = F.col("inbound") - F.sum("inbound").over(_day_before(F.col("snapshot_date")))
    return (days.join(visits, F.col("snapshot_date") == F.col("_last"), "left")
            .withColumns({"inbound_change": change, "avg_dwell_days": mean})
            .select("snapshot_date", "total_rows", "inbound", "inbound_change",
                    F.coalesce(F.abs("inbound_change") > JUMP, F.lit(False)).alias("jump_alert"),
                    "silent_facilities", "avg_dwell_days",
                    F.coalesce(F.col("avg_dwell_days").between(*DWELL_BAND), F.lit(False)).alias("dwell_in_band"),
                    F.coalesce("visits", F.lit(0)).cast("long").alias("processed_visits")))


def weekly_visits(processed: DataFrame) -> DataFrame:
    """Per ISO week of check-out and facility: processed visits and their mean dwell, negative dwell taken as 0.

    A visit counts once at each facility that its last date names.
    """
    week = lambda field: F.extract(F.lit(field), F.col("checkout_time")).cast("int")
    dwell = F.greatest(F.col("yard_dwell_hours").cast("decimal(20,2)"), F.lit(0))
    known = F.col("yard_dwell_hours").isNotNull()
    return (processed.withColumn("facility_code", F.explode("facility_codes"))
            .groupBy(week("YEAROFWEEK").alias("iso_year"), week("WEEK").alias("iso_week"), "facility_code")
            .agg(F.count("*").alias("processed_visits"), F.count_if(known).alias("dwell_visits"),
                 F.sum(F.when(known, dwell)).cast("double").alias("_hours"))
            .select("iso_year", "iso_week", "facility_code", "processed_visits", "dwell_visits",
                    F.when(F.col("dwell_visits") > 0, F.col("_hours") / F.col("dwell_visits")).alias("mean_dwell_hours")))


def dwell_bridge(weekly: DataFrame) -> DataFrame:
    """How much each facility moved the network's mean dwell from one week to the next.

    A facility's share of the mean is its total dwell over the visits of all
    facilities in the week.  Its contribution is the change of that share, so a
    week's contributions add up to the change of the mean.  Only weeks that
    follow a week with dwell are reported.
    """
    monday = F.date_add(F.trunc(F.make_date("iso_year", F.lit(1), F.lit(4)), "week"), 7 * (F.col("iso_week") - 1))
    sites = weekly.where("dwell_visits > 0").select(monday.alias("monday"), "facility_code", "dwell_visits", "mean_dwell_hours")
    network = sites.groupBy("monday").agg(F.sum("dwell_visits").alias("_visits"))
    shares = sites.join(network, "monday").withColumn(
        "share", F.col("mean_dwell_hours") * F.col("dwell_visits") / F.col("_visits")).drop("_visits")
    before = shares.select(F.date_add("monday", 7).alias("monday"), "facility_code",
                           F.col("dwell_visits").alias("previous_dwell_visits"),
                           F.col("mean_dwell_hours").alias("previous_mean_dwell_hours"), F.col("share").alias("previous_share"))
    reported = network.select("monday").intersect(network.select(F.date_add("monday", 7).alias("monday")))
    none = lambda column: F.coalesce(column, F.lit(0))
    return shares.join(before, ["monday", "facility_code"], "full_outer").join(reported, "monday", "left_semi").select(
        F.extract(F.lit("YEAROFWEEK"), "monday").cast("int").alias("iso_year"),
        F.extract(F.lit("WEEK"), "monday").cast("int").alias("iso_week"), "facility_code",
        none("dwell_visits").alias("dwell_visits"), none("previous_dwell_visits").alias("previous_dwell_visits"),
        "mean_dwell_hours", "previous_mean_dwell_hours",
        (none("share") - none("previous_share")).alias("contribution_hours"))


# --------------------------------------------------------------------------- runs

def _month(spark: SparkSession, base_dir: str, as_of: str | None, base: str | None) -> StoredYard:
    """The history of the month's daily runs up to the clock, stored under ``base`` or a fresh folder."""
    stored = StoredYard(spark, base or job_folder(spark, "yard_month"))
    record_days(stored, yard.load_yard_inputs(spark, base_dir), yard.history_clocks(resolve_as_of(spark, as_of), MONTH_DAYS))
    return stored


def run_history_checks(spark: SparkSession, base_dir: str, as_of: str | None = None, base: str | None = None) -> DataFrame:
    stored = _month(spark, base_dir, as_of, base)
    return history_checks(stored.history(), stored.processed_trailers())


def run_processed_trailers_weekly(spark: SparkSession, base_dir: str, as_of: str | None = None,
                                  base: str | None = None) -> DataFrame:
    return weekly_visits(_month(spark, base_dir, as_of, base).processed_trailers())


def run_dwell_bridge(spark: SparkSession, base_dir: str, as_of: str | None = None, base: str | None = None) -> DataFrame:
    return dwell_bridge(weekly_visits(_month(spark, base_dir, as_of, base).processed_trailers()))
