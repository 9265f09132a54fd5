"""Values that the stored tables rarely hold, with results worked out by hand.  All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from trailhead.plans.audits import stale_entry_guard
from trailhead.plans.carriers import load_new_files, read_loaded_rows
from trailhead.plans.reports import network_rollup
from trailhead.plans.yard_checks import appointment_cast_audit
from trailhead.session import job_folder

INF = float("inf")


def test_infinite_metric_stays_infinite(spark):
    rows = [(2026, 50, "network", "Overall", "x", v, 1) for v in (1.5, None, float("nan"), INF)]
    rows += [(2026, 51, "network", "Overall", "x", v, 1) for v in (1.5, 2.25, float("nan"))]
    df = spark.createDataFrame(rows, "year int, week int, grain string, node string, facility_type string,"
                                     " avg_metric double, item_count bigint")
    found = {r["week"]: r["value"] for r in network_rollup(df, [(2026, 50), (2026, 51), (2026, 52)]).collect()}
    assert found == {50: INF, 51: 3.75, 52: 0.0}


def test_a_year_before_a_leap_day(spark):
    base = job_folder(spark, "dated")
    days = [(datetime(2027, 2, 27, 23),), (datetime(2027, 2, 28),), (datetime(2028, 2, 1),)]
    spark.createDataFrame(days, "seen timestamp_ntz").write.parquet(f"{base}/visits.parquet")
    row = stale_entry_guard(spark, base, "2028-02-29 00:00:00", [("visits", "seen")]).first()
    assert (row["value_count"], row["stale_rows"], row["flagged"]) == (3, 1, True)


def test_landing_in_two_batches_loads_fully(spark):
    landed, again = datetime(2026, 12, 1), datetime(2026, 12, 2)
    header = "load|trailer|origin|destination|pickup|next"
    text = [header, *(f"L{i}|T{i}|ABC1|DEF2|12/01/2026|" for i in range(3))]
    name = "inbox/carrier_a/20261201/CARRIER_A_20261201.psv"
    lines = [(name, i + 1, t, landed) for i, t in enumerate(text)]
    schema = "file_name string, line_no int, line string, landed_at timestamp_ntz"
    target = job_folder(spark, "feeds")
    loads = lambda: read_loaded_rows(spark, target).count()
    load_new_files(spark, spark.createDataFrame(lines[:1], schema), 0, target)  # the header alone
    assert loads() == 0
    load_new_files(spark, spark.createDataFrame(lines[1:3], schema), 1, target)
    assert loads() == 2
    load_new_files(spark, spark.createDataFrame(lines[3:], schema), 2, target)
    assert loads() == 3
    other = [(name, 2, "L9|T9|ABC1|DEF2|12/01/2026|", again)]
    load_new_files(spark, spark.createDataFrame(other, schema), 3, target)
    assert loads() == 3
    load_new_files(spark, spark.createDataFrame(lines[3:], schema), 2, target)  # a replay
    assert loads() == 3


def test_padded_timestamp_is_rejected(spark):
    rows = [(" 12 ", "2026-12-01 10:00:00", " 2026-12-01 10:00:00"), ("12", "2026-12-01 10:00:00", "2026-12-01 10:00:00")]
    df = spark.createDataFrame(rows, "unit_count string, creation_datetime string, arrival_datetime string")
    df = df.selectExpr("*", "'1' record_version")
    found = {r["column_name"]: r["rejected"] for r in appointment_cast_audit(df).collect()}
    assert (found["unit_count"], found["creation_datetime"], found["arrival_datetime"]) == (0, 0, 1)
