"""The stored yard history and its reports, worked out by hand (all rows are made up)."""

from __future__ import annotations

import datetime as dt

from tests.test_worked_yard import _appointments, _events, _hourly, _nodes, _positions
from trailhead.plans import yard_history
from trailhead.session import job_folder

AT = dt.datetime
DAY = dt.date
HISTORY = ("snapshot_date date, facility_code string, equipment_visit_id string, inbound_check int, "
           "checkout_time timestamp_ntz, yard_dwell_hours double")
PROCESSED = "equipment_visit_id string, last_snapshot_date date, checkout_time timestamp_ntz, yard_dwell_hours double, facility_codes array<string>"


def test_weeks_turn_with_the_iso_year_and_a_visit_counts_at_each_facility(spark):
    visits = [("v1", DAY(2026, 12, 27), AT(2026, 12, 27, 23), 10.0, ["A", "B"]),  # Sunday of week 52
              ("v2", DAY(2026, 12, 28), AT(2026, 12, 28), -4.0, ["A"]),           # Monday of week 53
              ("v3", DAY(2027, 1, 3), AT(2027, 1, 3, 12), None, ["A"]),           # still week 53 of 2026
              ("v4", DAY(2027, 1, 4), AT(2027, 1, 4), 6.5, ["A"]),                # week 1 of 2027
              ("v5", DAY(2027, 1, 5), AT(2027, 1, 5), None, ["C"])]
    weekly = yard_history.weekly_visits(spark.createDataFrame(visits, PROCESSED))
    assert {tuple(r) for r in weekly.collect()} == {
        (2026, 52, "A", 1, 1, 10.0), (2026, 52, "B", 1, 1, 10.0), (2026, 53, "A", 2, 1, 0.0), (2027, 1, "A", 1, 1, 6.5),
        (2027, 1, "C", 1, 0, None)}


def test_contributions_add_up_to_the_change_of_the_mean(spark):
    weeks = [(2026, 52, "A", 1, 10.0), (2026, 52, "B", 3, 2.0), (2026, 53, "A", 1, 20.0), (2026, 53, "C", 1, 4.0),
             (2026, 53, "D", 0, None), (2027, 1, "C", 2, 5.0), (2027, 3, "C", 2, 5.0)]
    weekly = spark.createDataFrame(weeks, "iso_year int, iso_week int, facility_code string, dwell_visits long, mean_dwell_hours double")
    got = {tuple(r) for r in yard_history.dwell_bridge(weekly).collect()}
    assert got == {
        (2026, 53, "A", 1, 1, 20.0, 10.0, 10 - 2.5), (2026, 53, "B", 0, 3, None, 2.0, -1.5), (2026, 53, "C", 1, 0, 4.0, None, 2.0),
        (2027, 1, "A", 0, 1, None, 20.0, -10.0), (2027, 1, "C", 2, 1, 5.0, 4.0, 3.0)}
    assert sum(r[7] for r in got if r[0] == 2026) == 12 - 4  # the network's means


def test_checks_per_day(spark):
    day = lambda d, site, inbound, rows, hours: [(DAY(2026, 5, d), site, f"v{i}", inbound, None, hours) for i in range(rows)]
    history = [*day(1, "A", 1, 101, 48.0), *day(1, "B", 1, 100, 24.0), *day(2, "A", 0, 2, 48.0), *day(2, "B", 0, 1, None),
               *day(4, "A", 1, 5200, 240.0), *day(5, "A", 1, 1, -3.0)]
    processed = [("v1", DAY(2026, 5, 2), None, None, []), ("v2", DAY(2026, 5, 2), None, None, [])]
    got = yard_history.history_checks(spark.createDataFrame(history, HISTORY), spark.createDataFrame(processed, PROCESSED))
    assert sorted(map(tuple, got.collect())) == [
        (DAY(2026, 5, 1), 201, 201, None, False, 0, 1.5, True, 0),
        (DAY(2026, 5, 2), 3, 0, -201, False, 1, None, False, 2),  # only A had more than 100 the day before
        (DAY(2026, 5, 4), 5200, 5200, None, False, 0, 10.0, False, 0),  # the day before is missing
        (DAY(2026, 5, 5), 1, 1, -5199, True, 0, None, False, 0)]


def test_runs_in_steps_equal_runs_at_once_and_a_repeated_run_replaces_its_day(spark):
    pings = [(f"v{i}", f"t{i}", "o", None, "AAA1/DDD4", None, None, "TRAILER", AT(2026, 6, d, 9))
             for i in range(6) for d in range(1, 2 + i)]
    events = [(f"v{i}", f"t{i}", kind, AT(2026, 6, day, hour), 1) for i in range(6)
              for kind, day, hour in [("CHECK_IN", 1, 7), ("LOCATION_AUDIT", 1 + i, 8), ("CHECK_OUT", 1 + i, 20)]]
    inputs = {"nodes": _nodes(spark), "hourly": _hourly(spark), "appointments": _appointments(spark, [("a", "t", "NEW", "", "1")]),
              "events": _events(spark, events), "positions": _positions(spark, pings)}
    clocks = [f"2026-06-{d:02d} 00:00:00" for d in range(2, 8)]
    tables = []
    for order in [[clocks], [clocks[:1], clocks[1:5], clocks[2:3], clocks[5:]]]:
        stored = yard_history.StoredYard(spark, job_folder(spark, "history-test"))
        for some in order:
            yard_history.record_days(stored, inputs, some)
        tables.append([sorted(map(tuple, t.collect()), key=repr) for t in (stored.history(), stored.processed_trailers())])
    assert tables[0] == tables[1]
    history, processed = tables[0]
    assert len(history) == 2 * len(pings)
    assert [(r[0], r[2], r[6]) for r in processed] == [(f"v{i}", DAY(2026, 6, 1 + i), ["AAA1", "DDD4"]) for i in range(6)]
