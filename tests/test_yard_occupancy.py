"""Yard occupancy: reference SQL at sf0.01, and small yards worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.oracle import assert_same
from trailhead.plans import yard_occupancy as occupancy
from trailhead.plans import yard_occupancy_sql as sql
from trailhead.plans.shifts import ShiftCalendar
from trailhead.session import job_folder

DAY = dt.date(2026, 12, 5)


def at(hour: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2026, 12, day, hour)


@pytest.fixture(scope="module")
def events(spark):
    rows = [("V1", "CHECK_IN", at(4), 1), ("V1", "CHECK_OUT", at(10), 1), ("V1", "REMOVE_EQUIPMENT", at(12), 1),
            ("V2", "CHECK_IN", at(6), 1), ("V2", "CHECK_IN", at(6), 1),
            ("V3", "CHECK_IN", at(18), 1),
            ("V4", "CHECK_OUT", at(9), 1),                                # never checked in
            ("V5", "CHECK_IN", at(9), 1), ("V5", "CHECK_OUT", at(8), 1),  # left before it came
            ("V6", "CHECK_IN", at(9), 2), ("V7", "check_in", at(9), 1)]
    return spark.createDataFrame(rows, "equipment_visit_id string, event_type string, event_time timestamp_ntz, region_id int")


def test_yard_rows_join_the_tracker_once(spark, events):
    path = f"{job_folder(spark, 'yard-test')}/tracker"
    case = spark.createDataFrame([("Cases", "SOS", DAY, 7)], "section string, metric string, metric_date date, value long")
    case.write.parquet(path)
    for _ in range(2):
        occupancy.track_yard(spark, events, ShiftCalendar(DAY, DAY), path)
    rows = sorted((r["section"], r["metric"], r["value"]) for r in spark.read.parquet(path).collect())
    assert rows == [("Cases", "SOS", 7), ("Yard", "EOS", 2), ("Yard", "In", 1), ("Yard", "Out", 1), ("Yard", "SOS", 2)]


def test_daily_peaks(spark, events):
    positions = spark.createDataFrame(
        [("V1", "OLD", at(1)), ("V1", "AAA1/BBB2", at(5)), ("V1", "ZZZ9", at(5)), ("V1", None, at(6)),
         ("V2", "AAA1", at(7)), ("V3", "CCC3", at(19)), ("V4", "DDD4", at(19))],
        "equipment_visit_id string, yard_building_codes string, updated_timestamp timestamp_ntz")
    capacity = spark.createDataFrame(
        [("AAA1", dt.date(2026, 11, 1), 9), ("AAA1", DAY, 1), ("AAA1", DAY, 1), ("AAA1", dt.date(2026, 12, 6), 0),
         ("CCC3", dt.date(2027, 1, 1), 5)], "facility_code string, effective_date date, yard_slots int")
    peaks = occupancy.yard_peaks(occupancy.yard_visits(events), occupancy.visit_facilities(positions), capacity,
                                 DAY, dt.date(2026, 12, 6))
    assert sorted(map(tuple, peaks.collect())) == [
        ("AAA1", DAY, 2, at(6), 1, 2.0, 6.0),  # both there from 6 to 12, one slot
        ("AAA1", dt.date(2026, 12, 6), 1, at(0, 6), 0, None, None),
        ("CCC3", DAY, 1, at(18), None, None, None),
        ("CCC3", dt.date(2026, 12, 6), 1, at(0, 6), None, None, None)]


@pytest.mark.parametrize("run,statement", [(occupancy.run_yard_shift_flow, sql.YARD_SHIFT_FLOW_SQL),
                                           (occupancy.run_yard_peak_utilization, sql.YARD_PEAK_UTILIZATION_SQL)])
def test_matches_reference_sql(spark, sf001, run, statement):
    assert_same(run(spark, sf001), statement, sf001)
