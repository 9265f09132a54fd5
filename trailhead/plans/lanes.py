"""Transit times per carrier and lane, from the carriers' own status reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailhead.functions.time import epoch_micros
from trailhead.plans.shipments import record_sequence
from trailhead.session import read_table
from trailhead.sources.api_payloads import classify_responses, shipment_records

LANE = ["carrier", "origin", "destination"]
_HOUR_US = 3_600_000_000


def shipment_transits(records: DataFrame) -> DataFrame:
    """Per picked-up shipment: its lane, pickup and delivery times, and the ETA given at pickup.

    The pickup is the first report ``PICKED_UP``, the delivery the first later
    ``DELIVERED``.  Lane values are those of the shipment's first report.
    """
    seq = record_sequence()
    picked = F.when(F.col("status") == "PICKED_UP", seq)
    first = (records.groupBy("shipment_id").agg(
        F.min_by(F.struct(*LANE), seq).alias("lane"), F.min_by(F.struct("received_at", "eta"), picked).alias("pickup"))
        .where("pickup is not null").select("shipment_id", "lane", F.col("pickup.received_at").alias("picked_at"), "pickup.eta"))
    reports = (records.where(F.col("status") == "DELIVERED")
               .select(F.col("shipment_id").alias("_id"), F.col("received_at").alias("at")).distinct())
    return (first.join(reports, (F.col("shipment_id") == F.col("_id")) & (F.col("at") > F.col("picked_at")), "left")
            .groupBy("shipment_id", "lane", "picked_at", "eta").agg(F.min("at").alias("delivered_at")))


def _at_share(values: DataFrame, shares: dict[str, int]) -> DataFrame:
    """Per lane, the smallest ``micros`` that at least so many percent of its values do not exceed.

    Values are counted by the hour first.  Only within one hour of one lane
    are they put in order, so that a busy lane is spread over many tasks.
    """
    by_hour = values.withColumn("hour", F.floor(F.col("micros") / _HOUR_US))
    counts = by_hour.groupBy("lane", "hour").agg(F.count(F.lit(1)).alias("n"))
    lane = Window.partitionBy("lane")
    placed = (counts.withColumn("total", F.sum("n").over(lane))
              .withColumn("before", F.sum("n").over(lane.orderBy("hour")) - F.col("n")))
    ranks = {name: F.floor((F.col("total") * percent + 99) / 100) for name, percent in shares.items()}
    hit = [rank.between(F.col("before") + 1, F.col("before") + F.col("n")) for rank in ranks.values()]
    wanted = placed.where(F.greatest(*[h.cast("int") for h in hit]) == 1)
    in_hour = Window.partitionBy("lane", "hour").orderBy("micros")
    place = F.col("before") + F.row_number().over(in_hour)
    return (by_hour.join(wanted, ["lane", "hour"]).withColumn("place", place).groupBy("lane")
            .agg(*[F.max(F.when(F.col("place") == rank, F.col("micros") / _HOUR_US)).alias(name) for name, rank in ranks.items()]))


def lane_transit_times(records: DataFrame) -> DataFrame:
    """Per carrier, origin and destination: shipments picked up and delivered, typical and slow transit hours, late ones."""
    transits = shipment_transits(records)
    lanes = transits.groupBy("lane").agg(
        F.count(F.lit(1)).alias("picked_up"), F.count("delivered_at").alias("delivered"),
        F.count_if(F.col("delivered_at") > F.col("eta")).alias("late"))
    micros = epoch_micros(F.col("delivered_at")) - epoch_micros(F.col("picked_at"))
    times = _at_share(transits.where("delivered_at is not null").select("lane", micros.alias("micros")),
                      {"median_hours": 50, "p90_hours": 90})
    return lanes.join(times, "lane", "left").select(
        "lane.*", "picked_up", "delivered", "median_hours", "p90_hours", "late")


def run_lane_transit_times(spark: SparkSession, base_dir: str) -> DataFrame:
    return lane_transit_times(shipment_records(classify_responses(read_table(spark, base_dir, "api_responses"))))
