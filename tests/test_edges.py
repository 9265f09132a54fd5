"""Edge cases on small frames built here (values are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trailhead.functions import round_half_away, safe_double, safe_int, seconds_between_truncated
from trailhead.functions.time import hours_between_truncated
from trailhead.operators.sinks import replace_window, rows_absent_from, upsert_by_sequence
from trailhead.plans import carriers, shifts, yard
from trailhead.sources.carrier_feeds import consolidate_feeds

TS = dt.datetime


def test_safe_int_and_double(spark):
    df = spark.createDataFrame([(" 12 ",), ("-3",), ("+5",), ("5.0",), ("",), ("99999999999",), (None,)], "s string")
    got = [r[0] for r in df.select(safe_int("s")).collect()]
    assert got == [12, -3, None, None, None, None, None]
    df2 = spark.createDataFrame([("5.",), (".5",), ("1e3",), (" 10.0 ",)], "s string")
    assert [r[0] for r in df2.select(safe_double("s")).collect()] == [5.0, None, None, 10.0]


def test_rounding_half_away_from_zero(spark):
    df = spark.createDataFrame([(3618,), (-3618,), (17,), (-17,), (0,)], "s long")
    got = [r[0] for r in df.select(round_half_away(F.col("s"), 3600)).collect()]
    assert got == [1.01, -1.01, 0.0, 0.0, 0.0]


def test_time_differences_truncate_first(spark):
    df = spark.createDataFrame([(TS(2026, 1, 1, 10, 59), TS(2026, 1, 1, 11, 1), TS(2026, 3, 8, 1, 0, 0, 900000),
                                 TS(2026, 3, 8, 3, 0, 0, 100000))], "a timestamp_ntz, b timestamp_ntz, c timestamp_ntz, d timestamp_ntz")
    r = df.select(hours_between_truncated(F.col("a"), F.col("b")).alias("h"),
                  seconds_between_truncated(F.col("c"), F.col("d")).alias("s")).first()
    assert r.h == 1
    assert r.s == 7200


# Raw pipe-delimited feed lines, made up for the test.
FEED_LINES = [
    "LOAD_NUMBER|TRAILER|ORIGIN|DEST|PU_DATE|NEXT_VRID",
    "ends-here|T7|SEA4|BOS6|02/28/2026|",
    "goes-on|T8|DEN2|BOS6|03/01/2026|leg-2",
    "no-destination|T9|SEA4||03/02/2026|leg-5",
    "\t padded |T10  |   RNO3|  GEG1 |03/03/2026|",
    "LD-1| TRL-9 | chi12 |x| 6/5/2026 | ",
]


def _lines(spark, rows, name="inbox/carrier_a/20260623/CARRIER_A_20260623_0000.psv", landed=TS(2026, 6, 23, 6)):
    return spark.createDataFrame([(name, i + 1, line, landed) for i, line in enumerate(rows)],
                                 "file_name string, line_no int, line string, landed_at timestamp_ntz")


def test_feed_rows_are_normalized(spark):
    rows, quarantine = consolidate_feeds(_lines(spark, FEED_LINES))
    got = {r.load_id: r for r in rows.collect()}
    assert quarantine.count() == 0
    assert {k: (r.raw_destination, r.current_stage) for k, r in got.items() if k != "LD-1"} == {
        "ends-here": ("BOS6", "AT_DESTINATION"), "goes-on": ("BOS6", "IN_TRANSIT"),
        "no-destination": (None, "IN_TRANSIT"), "padded": ("GEG1", "AT_DESTINATION")}
    r = got["padded"]
    assert (r.trailer_id, r.origin_facility) == ("T10", "RNO3")
    odd = got["LD-1"]
    assert odd.origin_facility == "CHI1" and odd.current_stage == "IN_TRANSIT"
    assert odd.pickup_date == dt.date(2026, 6, 5)
    assert r.load_date == dt.date(2026, 6, 23)


def test_feed_dates_per_carrier(spark):
    lines = (_lines(spark, ["h", "L|T|A|B|15-Jun-75|", "L2|T|A|B|01-dec-26|"], "inbox/carrier_c/20261201/C.tsv")
             .withColumn("line", F.regexp_replace("line", r"\|", "\t")))
    bad = _lines(spark, ["h", "L3|T|A|B|02/30/2026|"], "inbox/carrier_a/20261201/A.psv")
    rows, _ = consolidate_feeds(lines.unionByName(bad))
    got = {r.load_id: r.pickup_date for r in rows.collect()}
    assert got == {"L": dt.date(1975, 6, 15), "L2": dt.date(2026, 12, 1), "L3": None}


def test_unknown_carrier_and_bad_width_are_quarantined(spark):
    lines = _lines(spark, ["h", "a|b|c|d|e|f"], "inbox/carrier_x/20261201/X.psv").unionByName(
        _lines(spark, ["h", "a|b|c"], "inbox/carrier_a/20261201/A.psv"))
    rows, quarantine = consolidate_feeds(lines)
    assert rows.count() == 0
    assert sorted(r.reject_reason for r in quarantine.collect()) == ["bad_field_count", "unknown_carrier"]


def test_risk_tiers(spark):
    df = spark.createDataFrame([(None,), (23,), (24,), (72,), (120,)], "h long")
    assert [r[0] for r in df.select(carriers.risk_tier(F.col("h"))).collect()] == [
        "Normal", "Normal", "Watch", "High", "Critical"]


def test_version_ties_keep_all_top_rows(spark):
    df = spark.createDataFrame(
        [("A1", v, s) for v, s in [("9", "NEW"), ("10", "ARRIVED"), ("10.0", "CLOSED"), ("x", "NEW")]]
        + [("B1", "v2", "NEW"), ("B1", "", "NEW")],
        "appointment_id string, record_version string, status string")
    full = df.select("appointment_id", F.lit("F1").alias("facility_code"), F.lit("C").alias("carrier_code"),
                     F.lit("T").alias("trailer_id"), "status", F.lit(None).cast("string").alias("arrival_datetime"),
                     F.lit("1").alias("unit_count"), F.lit(None).cast("string").alias("creation_datetime"),
                     "record_version")
    cur = yard.current_appointments(full).collect()
    assert sorted(r.status for r in cur if r.appointment_id == "A1") == ["ARRIVED", "CLOSED"]
    assert len([r for r in cur if r.appointment_id == "B1"]) == 2


def test_building_codes_use_first_two_parts(spark):
    pos = spark.createDataFrame([(c,) for c in ["A", "A/B", "A/A", "X/Y/A", None]], "yard_building_codes string")
    fac = spark.createDataFrame([("A", "FC", "East"), ("B", "DS", "West")], "facility_code string, facility_type string, region string")
    got = yard.building_code_matches(pos, fac).groupBy("yard_building_codes").count().collect()
    assert {r[0]: r[1] for r in got} == {"A": 1, "A/B": 2, "A/A": 1}


def test_replace_window_drops_window_dates_without_new_rows(spark):
    target = spark.createDataFrame([(1, dt.date(2026, 12, 1)), (2, dt.date(2026, 12, 26)), (3, None)],
                                   "id int, load_date date")
    batch = spark.createDataFrame([(4, dt.date(2026, 12, 27))], "id int, load_date date")
    got = sorted(r.id for r in replace_window(target, batch, "load_date", "2026-12-24").collect())
    assert got == [1, 3, 4]


def test_upsert_updates_only_update_columns_and_is_idempotent(spark):
    seq = F.struct("t", "n")
    first = spark.createDataFrame([("S1", "A", "O1", "NEW", 1, 1)], "k string, carrier string, origin string, status string, t int, n int")
    second = spark.createDataFrame([("S1", "B", "O2", None, 2, 1), ("S2", "B", "O3", "X", 2, 2)],
                                   "k string, carrier string, origin string, status string, t int, n int")
    s1 = upsert_by_sequence(None, first, "k", ["carrier", "origin"], ["status"], seq)
    s2 = upsert_by_sequence(s1, second, "k", ["carrier", "origin"], ["status"], seq)
    s3 = upsert_by_sequence(s2, second, "k", ["carrier", "origin"], ["status"], seq)
    rows = {r.k: (r.carrier, r.origin, r.status) for r in s3.collect()}
    assert rows == {"S1": ("A", "O1", None), "S2": ("B", "O3", "X")}
    assert sorted(s2.collect()) == sorted(s3.collect())


def test_insert_if_absent_treats_null_keys_as_equal(spark):
    target = spark.createDataFrame([(dt.date(2026, 12, 1), None, 1)], "d date, section string, v int")
    batch = spark.createDataFrame([(dt.date(2026, 12, 1), None, 2), (dt.date(2026, 12, 2), "Q", 3)], "d date, section string, v int")
    assert [r.v for r in rows_absent_from(batch, target, ["d", "section"]).collect()] == [3]


def test_balance_check_rules(spark):
    rows = [("Cases", "SOS", dt.date(2026, 12, 1), 10), ("Cases", "New", dt.date(2026, 12, 1), 5),
            ("Cases", "Resolved", dt.date(2026, 12, 1), 3), ("Cases", "EOS", dt.date(2026, 12, 1), 12),
            ("Cases", "SOS", dt.date(2026, 12, 2), 10), ("Cases", "New", dt.date(2026, 12, 2), 5),
            ("Cases", "Resolved", dt.date(2026, 12, 2), 3), ("Cases", "EOS", dt.date(2026, 12, 2), 13),
            ("Cases", "SOS", dt.date(2026, 12, 3), 10), ("Cases", "Resolved", dt.date(2026, 12, 3), 3),
            ("Cases", "EOS", dt.date(2026, 12, 3), 7)]
    df = spark.createDataFrame(rows, "section string, metric string, metric_date date, value long").coalesce(1)
    got = {r.metric_date.day: r.passed for r in shifts.balance_check(df).collect()}
    assert got == {1: True, 2: False, 3: False}


def test_open_cases_merge_overlapping_spells(spark):
    spells = spark.createDataFrame(
        [(1, 1, "Queue A", TS(2026, 12, 1, 5), TS(2026, 12, 1, 19)),
         (1, 2, "Queue A", TS(2026, 12, 1, 5, 30), None),
         (2, 1, "Queue B", TS(2026, 12, 1, 6), TS(2026, 12, 1, 6)),
         (3, 1, "Queue B", TS(2026, 12, 1, 7), TS(2026, 12, 1, 6)),
         (3, 1, "Queue B", TS(2026, 12, 1, 7), TS(2026, 12, 1, 6))],
        "case_id long, spell_no int, queue string, opened_at timestamp_ntz, closed_at timestamp_ntz")
    cal = shifts.ShiftCalendar(dt.date(2026, 12, 1), dt.date(2026, 12, 2))
    got = [(r.open_spells, r.open_cases) for r in shifts.open_cases_at(spells, cal).collect()]
    assert got == [(2, 1), (2, 1), (1, 1), (1, 1)]
    flow = {r.metric: r.value for r in shifts.shift_flow(spells, cal).collect() if r.metric_date.day == 1}
    assert flow == {"SOS": 2, "New": 0, "Resolved": 0, "EOS": 2}


def test_snapshot_options_widen_fallback_and_inbound(spark, sf001):
    inputs = yard.load_yard_inputs(spark, sf001)
    clock = "2026-12-31 00:00:00"
    base = yard.yard_snapshot(**inputs, as_of=clock)
    wide = yard.yard_snapshot(**inputs, as_of=clock, fallback_on_miss=True, inbound_from_fallback=True)
    assert wide.count() == base.count()
    assert wide.where(F.col("appointment_status").isNotNull()).count() >= base.where(
        F.col("appointment_status").isNotNull()).count()
    assert wide.agg(F.sum("inbound_check")).first()[0] >= base.agg(F.sum("inbound_check")).first()[0]
