"""Platform checks over registered tables: freshness and stale entries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailhead.operators.tables import path_exists
from trailhead.plans.clock import as_of_date, resolve_as_of

# Registered tables and the column that dates their rows (None: no date column).
DRIFT_REGISTRY: list[tuple[str, str | None]] = [
    ("facility_nodes", "snapshot_date"),
    ("inbound_appointments", "scheduled_datetime"),
    ("gate_events", "event_time"),
    ("yard_positions_raw", "updated_timestamp"),
    ("carrier_feed_lines", "landed_at"),
    ("api_responses", "received_at"),
    ("case_spells", "opened_at"),
    ("dashboard_docs", "refreshed_at"),
    ("load_summary", None),
    ("missing_table", "event_time"),
]
# Dated operational columns watched for entries over a year old.
STALE_ENTRIES: list[tuple[str, str]] = [
    ("inbound_appointments", "scheduled_datetime"),
    ("case_spells", "opened_at"),
    ("gate_events", "event_time"),
    ("yard_positions_raw", "updated_timestamp"),
]

_DRIFT_SCHEMA = "table_name string, table_exists boolean, row_count bigint, max_date date, fresh boolean"


def table_drift(spark: SparkSession, base_dir: str, as_of: str,
                registry: list[tuple[str, str | None]] = DRIFT_REGISTRY) -> DataFrame:
    """Per registered table: exists, row count, newest date, fresh (today or yesterday).

    Each present table contributes one global aggregate; the results are
    unioned into one plan.  A missing table is a row, not an error.
    """
    since = (as_of_date(as_of) - dt.timedelta(days=1)).isoformat()
    parts = []
    for name, col in registry:
        path = f"{base_dir.rstrip('/')}/{name}.parquet"
        if not path_exists(spark, path):
            parts.append(spark.createDataFrame([(name, False, None, None, False)], _DRIFT_SCHEMA))
            continue
        df = spark.read.parquet(path)
        has_col = col is not None and col in df.columns
        max_date = F.to_date(F.max(col)) if has_col else F.lit(None).cast("date")
        agg = df.agg(F.count(F.lit(1)).cast("long").alias("row_count"), max_date.alias("max_date"))
        fresh = (F.coalesce(F.col("max_date") >= F.lit(since).cast("date"), F.lit(False)) if col is not None
                 else F.col("row_count") > 0)
        parts.append(agg.select(F.lit(name).alias("table_name"), F.lit(True).alias("table_exists"),
                                "row_count", "max_date", fresh.alias("fresh")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_entry_guard(spark: SparkSession, base_dir: str, as_of: str,
                      entries: list[tuple[str, str]] = STALE_ENTRIES, months: int = 12) -> DataFrame:
    """Per dated column: values, values older than ``months`` before as_of, the oldest."""
    cutoff_col = F.lit(as_of).cast("timestamp_ntz") - F.make_ym_interval(F.lit(0), F.lit(months))
    parts = []
    for table, col in entries:
        df = spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet").select(col)
        parts.append(df.agg(
            F.count(col).cast("long").alias("value_count"),
            F.count_if(F.col(col) < cutoff_col).cast("long").alias("stale_rows"),
            F.min(col).cast("timestamp_ntz").alias("oldest"),
        ).select(F.lit(table).alias("table_name"), F.lit(col).alias("column_name"), "value_count", "stale_rows",
                 "oldest", (F.col("stale_rows") > 0).alias("flagged")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_table_drift(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return table_drift(spark, base_dir, resolve_as_of(spark, as_of))


def run_stale_entry_guard(spark: SparkSession, base_dir: str, as_of: str | None = None) -> DataFrame:
    return stale_entry_guard(spark, base_dir, resolve_as_of(spark, as_of))
