"""Lane transit times and the arrival forecast, with small cases worked out by hand."""

from __future__ import annotations

import datetime as dt

from tests.oracle import assert_same
from trailhead.plans import arrival_forecast as forecast
from trailhead.plans import lanes
from trailhead.plans.shipments_sql import LANE_TRANSIT_TIMES_SQL

AS_OF = "2026-12-31 00:00:00"


def test_lane_transit_times_match_reference_sql(spark, sf001):
    assert_same(lanes.run_lane_transit_times(spark, sf001), LANE_TRANSIT_TIMES_SQL, sf001)


def test_transit_from_first_pickup_to_first_later_delivery(spark):
    start = dt.datetime(2026, 12, 1)
    after = lambda hours: start + dt.timedelta(hours=hours)
    rows = []
    for k in range(1, 11):  # ten shipments that take 1 to 10 hours; those over 8 hours miss their ETA
        rows += [(f"S{k}", "PICKED_UP", after(0), after(8)), (f"S{k}", "DELIVERED", after(k), after(99)),
                 (f"S{k}", "DELIVERED", after(50), None)]
    rows += [("T", "DELIVERED", after(0), None), ("T", "PICKED_UP", after(0), None), ("T", "PICKED_UP", after(5), None),
             ("U", "DELIVERED", after(3), None), ("V", "picked_up", after(0), None)]
    records = spark.createDataFrame(
        [(n, 1, at, f"{s}", "CARRIER_A", "AAA1" if s != "U" else "BBB2", None, status, eta)
         for n, (s, status, at, eta) in enumerate(rows)],
        "response_id long, record_no int, received_at timestamp_ntz, shipment_id string, carrier string, origin string, "
        "destination string, status string, eta timestamp_ntz")
    assert [tuple(r) for r in lanes.lane_transit_times(records).collect()] == [
        ("CARRIER_A", "AAA1", None, 11, 10, 5.0, 9.0, 2)]


def _appointments(spark, weekly: dict[str, dict[int, int]]):
    """``weekly``: arrivals by facility and week before the clock (-1 is the last one)."""
    rows = [(f"{code}{week}-{n}", code, dt.datetime(2026, 12, 31) + dt.timedelta(days=7 * week + n % 7))
            for code, weeks in weekly.items() for week, count in weeks.items() for n in range(count)]
    return spark.createDataFrame(rows * 2, "appointment_id string, facility_code string, checkin_datetime timestamp_ntz")


def test_forecast_is_the_mean_of_recorded_weeks(spark):
    arrivals = forecast.weekly_arrivals(_appointments(spark, {" aaa1": {-1: 7, -2: 9, -3: 8}, "BBB2": {-2: 3}, "CCC3": {-7: 9}}), AS_OF)
    rows = {(r["facility_code"], str(r["run_date"]), r["weeks_from_now"]): (r["forecast_p50"], r["actual_arrivals"])
            for r in forecast.arrival_forecast(arrivals, AS_OF).collect()}
    assert rows["AAA1", "2026-12-31", 0] == (8.0, None)   # week -4 has no arrivals at all, so it was not recorded
    assert rows["BBB2", "2026-12-31", 3] == (1.0, None)
    assert rows["AAA1", "2026-12-24", 0] == (8.5, 7) and rows["BBB2", "2026-12-24", 0] == (1.5, 0)
    assert ("CCC3", "2026-12-31", 0) not in rows


def test_forecasts_know_only_their_past(spark, sf001):
    appointments = spark.read.parquet(f"{sf001}/inbound_appointments.parquet")
    run = dt.date(2026, 12, 17)
    of_run = lambda rows: sorted((r["facility_code"], r["weeks_from_now"], r["forecast_p50"]) for r in
                                 forecast.arrival_forecast(forecast.weekly_arrivals(rows, AS_OF), AS_OF).collect() if r["run_date"] == run)
    assert of_run(appointments) == of_run(appointments.where(appointments["checkin_datetime"] < dt.datetime(2026, 12, 17)))
