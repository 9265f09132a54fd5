"""Weekly forecast of inbound trailer arrivals per facility, with its own record of past runs.

A run forecasts the current week and the next three from the four weeks
before it.  Earlier runs are repeated as they would have been made then, so
their forecasts stand beside what arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.text import strip_space
from trailhead.plans.clock import as_of_date, resolve_as_of
from trailhead.session import read_table

#: Weeks that a run learns from, weeks that it forecasts, and runs made, a week apart.
LEARNED_WEEKS, FORECAST_WEEKS, RUNS = 4, 4, 4
#: A week counts as recorded if the network had at least this share of the busiest learned week's arrivals.
RECORDED_SHARE = 0.5


def weekly_arrivals(appointments: DataFrame, as_of: str) -> DataFrame:
    """``facility_code, week, arrivals``: appointments checked in per facility and whole week before ``as_of``.

    Weeks are numbered from -1 backwards and end on the weekday of ``as_of``.
    Record versions of one appointment count once.
    """
    week = F.floor(F.datediff(F.to_date("checkin_datetime"), F.lit(as_of_date(as_of))) / 7).cast("int")
    return (appointments.select(F.upper(strip_space(F.col("facility_code"))).alias("facility_code"), week.alias("week"),
                                "appointment_id").where("week < 0").distinct()
            .groupBy("facility_code", "week").agg(F.count("appointment_id").alias("arrivals")))


def arrival_forecast(arrivals: DataFrame, as_of: str, runs: int = RUNS) -> DataFrame:
    """Forecast and actual arrivals per run, forecast week and facility.

    The forecast is the facility's mean over the recorded weeks among the four
    before the run.  Weeks from before the feed began, or that it largely
    missed, would pull it down and are left out.  Weeks that are not over have
    no actual arrivals yet.
    """
    of_run = Window.partitionBy("run")
    run = F.explode(F.sequence(F.lit(1 - runs), F.lit(0))).alias("run")
    learned = arrivals.select("*", run).where((F.col("week") < F.col("run")) & (F.col("week") >= F.col("run") - LEARNED_WEEKS))
    network = (learned.groupBy("run", "week").agg(F.sum("arrivals").alias("total"))
               .where("total > 0").withColumn("most", F.max("total").over(of_run))
               .where(F.col("total") >= RECORDED_SHARE * F.col("most")).withColumn("weeks", F.count("*").over(of_run))
               .select("run", "week", "weeks"))
    weeks = network.select("run", "weeks").distinct()
    recorded = learned.join(network.select("run", "week", F.lit(True).alias("recorded")), ["run", "week"], "left")
    forecasts = (recorded.groupBy("run", "facility_code")
                 .agg(F.coalesce(F.sum(F.when(F.col("recorded"), F.col("arrivals"))), F.lit(0)).alias("total"))
                 .join(weeks, "run").withColumn("forecast_p50", F.col("total") / F.col("weeks"))
                 .withColumn("weeks_from_now", F.explode(F.sequence(F.lit(0), F.lit(FORECAST_WEEKS - 1))))
                 .withColumn("week", F.col("run") + F.col("weeks_from_now")))
    start = F.lit(as_of_date(as_of))
    return forecasts.join(arrivals, ["facility_code", "week"], "left").select(
        F.date_add(start, F.col("run") * 7).alias("run_date"), "weeks_from_now", "facility_code",
        F.date_add(start, F.col("week") * 7).alias("week_start"), "forecast_p50",
        F.when(F.col("week") < 0, F.coalesce("arrivals", F.lit(0))).alias("actual_arrivals"))


def forecast_document(forecasts: DataFrame) -> DataFrame:
    """The newest run as a dashboard refresh: ``dashboard, refreshed_at, body``, the body a JSON list of lists.

    The first list names the columns.  The body has four entries a facility.
    """
    newest = Window.partitionBy(F.lit(1)).orderBy(F.desc("run_date"))
    cells = F.to_json(F.array(*[F.col(c).cast("variant") for c in ("facility_code", "forecast_p50", "weeks_from_now")]))
    rows = (forecasts.withColumn("_run", F.dense_rank().over(newest)).where("_run = 1")
            .groupBy("run_date").agg(F.sort_array(F.collect_list(F.struct("weeks_from_now", "facility_code", cells.alias("row")))).alias("rows")))
    header = '["facility","forecast_p50","weeks_from_now"]'
    return rows.select(F.lit("forecast").alias("dashboard"), F.col("run_date").cast("timestamp_ntz").alias("refreshed_at"),
                       F.concat(F.lit(f"[{header},"), F.array_join("rows.row", ","), F.lit("]")).alias("body"))


def run_inbound_arrival_forecast(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    clock = resolve_as_of(spark, as_of)
    appointments = read_table(spark, base_dir, "inbound_appointments", ["appointment_id", "facility_code", "checkin_datetime"])
    return arrival_forecast(weekly_arrivals(appointments, clock), clock)
