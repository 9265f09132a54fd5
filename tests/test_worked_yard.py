"""Yard and carrier rules on small tables with results worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import logging

import pytest
from pyspark.sql import functions as F

from trailhead.operators.dedup import latest_per_key
from trailhead.plans import carriers, clock, preview, yard, yard_checks

AT = dt.datetime
DAY = dt.date


def _events(spark, rows):
    return spark.createDataFrame(rows, "equipment_visit_id string, equipment_number string, event_type string, "
                                       "event_time timestamp_ntz, region_id int")


def _positions(spark, rows):
    """Pings from (visit, trailer, owner, appointment, building codes, is_empty, visit_reason, asset type, time)."""
    return spark.createDataFrame([(*r, "dock", "operator") for r in rows],
                                 "equipment_visit_id string, equipment_id string, owner string, appointment_id string, "
                                 "yard_building_codes string, is_empty string, visit_reason string, asset_type string, "
                                 "updated_timestamp timestamp_ntz, location_code string, operator string")


def _appointments(spark, rows):
    """Versions from (appointment, trailer, status, creation time, version)."""
    return spark.createDataFrame([(*r, "AAA1", "carrier-" + r[0], "10", None) for r in rows],
                                 "appointment_id string, trailer_id string, status string, creation_datetime string, "
                                 "record_version string, facility_code string, carrier_code string, unit_count string, "
                                 "arrival_datetime string")


def _nodes(spark):
    return spark.createDataFrame(
        [("AAA1", "sort", "US", 1, DAY(2026, 5, 1)), ("AAA1", "fulfil", "US", 1, DAY(2026, 5, 2)),
         ("BBB2", "sort", "MX", 1, DAY(2026, 5, 2)), ("CCC3", "sort", "CA", 2, DAY(2026, 5, 2))],
        "node_code string, node_group string, scope string, region_id int, snapshot_date date")


def _hourly(spark):
    return spark.createDataFrame(
        [("AAA1", "other", "west", "US"), ("AAA1", "other", "west", "US"), ("DDD4", "air", None, "CA"),
         ("EEE5", "air", "south", "MX")],
        "facility_code string, facility_type string, facility_region string, country string")


def test_visit_lifecycle_takes_first_checkin_and_last_checkout_in_local_time(spark):
    events = _events(spark, [
        ("v1", "t1", "CHECK_IN", AT(2026, 6, 9, 20), 1), ("v1", "t1", "CHECK_IN", AT(2026, 6, 9, 18), 1),
        ("v1", "t1", "CHECK_OUT", AT(2026, 6, 9, 21), 1), ("v1", "t1", "REMOVE_EQUIPMENT", AT(2026, 6, 9, 22), 1),
        ("v1", "t1", "LOCATION_AUDIT", AT(2026, 6, 9, 19), 1),
        ("v2", "t2", "CHECK_IN", AT(2026, 6, 9, 20), 2),      # another region
        ("v3", "t3", "CHECK_IN", AT(2026, 6, 2, 0), 1),       # exactly at the cut-off
    ])
    rows = yard.visit_lifecycle(events, "2026-06-10 00:00:00").collect()
    assert [tuple(r) for r in rows] == [("v1", "t1", AT(2026, 6, 9, 11), AT(2026, 6, 9, 15), 1)]


def test_facilities_come_from_both_masters(spark):
    got = {tuple(r) for r in yard.facility_dimension(_nodes(spark), _hourly(spark)).collect()}
    assert got == {("AAA1", "fulfil", "west", "US"), ("DDD4", "air", "unassigned", "CA")}


def test_snapshot_falls_back_to_the_trailers_newest_appointment_and_flags_inbound(spark):
    noon = AT(2026, 6, 9, 12)
    positions = _positions(spark, [
        ("v1", "t1", "o", "a1", "AAA1", "false", "inbound", "TRAILER", noon),
        ("v2", "t2", "o", None, "ZZZ/AAA1", None, None, "Trailer", noon),       # second building, fallback a3
        ("v3", "t3", "o", "gone", "AAA1/AAA1", None, None, None, noon),         # an unknown id does not fall back
        ("v4", "t4", "o", "a5", "AAA1", "TRUE", None, "TRAILER", noon),         # empty
        ("v5", "t5", "o", "a6", "AAA1", None, "Outbound", "TRAILER", noon),     # leaving
        ("v6", "t6", "o", "a1", "AAA1", None, None, "TRACTOR", noon),           # no trailer
        ("v7", "t7", "o", "a1", "AAA1", None, None, "TRAILER", AT(2026, 6, 8, 23)),  # the day before
    ])
    created = "2026-06-01 00:00:00"
    appointments = _appointments(spark, [
        ("a1", "t1", "NEW", created, "1"), ("a1", "t1", "CLOSED", created, "2"),
        ("a2", "t2", "NEW", created, "1"), ("a3", "t2", "ARRIVED", "2026-06-02 00:00:00", "1"),
        ("a4", "t2", "CLOSED", "2026-06-03 00:00:00", "1"), ("a7", "t3", "NEW", created, "1"),
        ("a5", "t4", "NEW", created, "1"), ("a6", "t5", "NEW", created, "1")])
    events = _events(spark, [("v1", "t1", "CHECK_IN", AT(2026, 6, 9, 7), 1),
                             ("v1", "t1", "CHECK_OUT", AT(2026, 6, 9, 8, 30), 1)])
    inputs = {"nodes": _nodes(spark), "hourly": _hourly(spark), "appointments": appointments, "events": events,
              "positions": positions}
    columns = ["equipment_visit_id", "carrier_code", "appointment_status", "yard_dwell_hours", "inbound_check"]

    def snapshot(**options):
        rows = yard.yard_snapshot(**inputs, as_of="2026-06-10 00:00:00", **options).select(*columns).collect()
        return sorted(tuple(r) for r in rows)

    as_published = [("v1", "carrier-a1", "CLOSED", 1.5, 1), ("v2", "carrier-a3", "ARRIVED", None, 0),
                    ("v3", None, None, None, 0), ("v4", "carrier-a5", "NEW", None, 0), ("v5", "carrier-a6", "NEW", None, 0)]
    assert snapshot() == as_published
    extended = snapshot(fallback_on_miss=True, inbound_from_fallback=True)
    assert extended[1:3] == [("v2", "carrier-a3", "ARRIVED", None, 1), ("v3", "carrier-a7", "NEW", None, 1)]


def test_position_scan_is_bounded_by_time(spark, tmp_path):
    path = str(tmp_path / "positions")
    _positions(spark, [("v1", "t1", "o", None, "A", None, None, None, AT(2026, 6, 9, 12)),
                       ("v0", "t0", "o", None, "A", None, None, None, AT(2026, 6, 8, 12))]).write.parquet(path)
    latest = yard.latest_yard_positions(spark.read.parquet(path))
    assert [r.equipment_visit_id for r in latest.collect()] == ["v1"]
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(updated_timestamp,2026-06-09T00:00)" in plan
    assert yard.latest_yard_positions(spark.read.parquet(path).where("false")).count() == 0


def test_loads_match_every_active_appointment_from_pickup_on(spark):
    loads = spark.createDataFrame([("l1", "t1", DAY(2026, 6, 5)), ("l2", None, DAY(2026, 6, 5)), ("l3", "t1", None)],
                                  "load_id string, trailer_id string, pickup_date date")
    appointments = spark.createDataFrame(
        [("a1", "t1", "NEW", AT(2026, 6, 5)), ("a2", "t1", "ARRIVED", AT(2026, 6, 7)),
         ("a3", "t1", "NEW", AT(2026, 6, 4, 23, 59)), ("a4", "t1", "CLOSED", AT(2026, 6, 6)), ("a5", None, "NEW", AT(2026, 6, 6))],
        "appointment_id string, trailer_id string, status string, scheduled_datetime timestamp_ntz"
    ).withColumn("checkin_datetime", F.lit(None).cast("timestamp_ntz"))
    matches = carriers.match_appointments(loads, appointments)
    assert {(r.load_id, r.appointment_id) for r in matches.collect()} == {
        ("l1", "a1"), ("l1", "a2"), ("l2", None), ("l3", None)}
    earliest = carriers.earliest_appointment(matches).collect()
    assert {(r.load_id, r.appointment_id) for r in earliest} == {("l1", "a1"), ("l2", None), ("l3", None)}


def test_recent_loads_include_the_first_day_and_later_ones(spark):
    loads = spark.createDataFrame([(DAY(2026, 6, 2),), (DAY(2026, 6, 3),), (DAY(2026, 6, 20),), (None,)], "load_date date")
    kept = carriers.recent_loads(loads, "2026-06-10 08:00:00").collect()
    assert sorted(r.load_date for r in kept) == [DAY(2026, 6, 3), DAY(2026, 6, 20)]


def test_blank_destinations_alert_above_the_threshold_on_the_latest_day_only(spark):
    limit = carriers.DEFAULT_BLANK_THRESHOLD
    today, before = DAY(2026, 6, 9), DAY(2026, 6, 8)
    rows = ([("over", None, today)] * (limit + 1) + [("at", None, today)] * limit + [("at", "AAA1", today)]
            + [("at", None, before)] * 5)
    enriched = spark.createDataFrame(rows, "carrier_code string, destination_facility string, load_date date")
    got = {tuple(r) for r in carriers.blank_destination_alerts(enriched).collect()}
    assert got == {("over", limit + 1, limit + 1, limit, True), ("at", limit + 1, limit, limit, False)}


def test_latest_per_key_keeps_one_row(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 2), (None, 5), (None, 4)], "k string, v int")
    assert {tuple(r) for r in latest_per_key(df, ["k"], [F.col("v").desc()]).collect()} == {("a", 3), ("b", 2), (None, 5)}


def test_history_checks_read_the_stored_history(spark, sf001, tmp_path):
    path = str(tmp_path / "history")
    yard.run_yard_history(spark, sf001, history_path=path)
    for check in (yard_checks.run_inbound_trend, yard_checks.run_silent_facilities):
        stored = sorted(map(tuple, check(spark, "no-such-folder", history_path=path).collect()))
        assert stored == sorted(map(tuple, check(spark, sf001).collect()))


def test_preview_reads_any_table(spark, sf001):
    query = "SELECT count(*) AS n FROM gate_events e JOIN facility_nodes f ON e.region_id = -1 AND f.region_id = -1"
    assert [tuple(r) for r in preview.run_query_preview(spark, sf001, query).collect()] == [(1, 1, "n", '{"n":0}')]


def test_a_job_without_a_clock_stops(spark, monkeypatch):
    monkeypatch.delenv("TRAILHEAD_AS_OF", raising=False)
    bare = spark.newSession()
    bare.conf.unset("trailhead.as_of")
    bare.conf.set("trailhead.as_of", "")
    with pytest.raises(ValueError, match="clock"):
        clock.resolve_as_of(bare)
    assert clock.resolve_as_of(bare, "2026-01-01 00:00:00") == "2026-01-01 00:00:00"


def test_enrichment_reports_carriers_with_blank_destinations(spark, sf001, monkeypatch, caplog):
    monkeypatch.setattr(carriers, "blank_destination_alerts",
                        lambda *_: spark.createDataFrame([("c9", True), ("c1", False)], "carrier_code string, alert boolean"))
    with caplog.at_level(logging.ERROR):
        assert carriers.run_carrier_dwell_enrichment(spark, sf001).count() > 0
    assert [r.getMessage().rsplit(": ", 1)[1] for r in caplog.records if r.name == carriers.__name__] == ["c9"]
