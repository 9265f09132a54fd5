"""Carrier consolidation, replay and dwell runs on small feeds (all rows are made up)."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from trailhead.plans import carriers, preview
from trailhead.session import job_folder

AT, DAY = dt.datetime, dt.date
HEADER = "load|trailer|origin|destination|pickup|next"


def _file(carrier: str, day: int, landed: dt.datetime, *lines: str) -> list[tuple]:
    name = f"feeds/{carrier.lower()}/202612{day:02d}.txt"
    return [(name, n, line, landed) for n, line in enumerate([HEADER, *lines], 1)]


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz")


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


def test_repeated_runs_add_nothing_and_a_landing_in_parts_loads_whole(spark):
    feed = [*_file("CARRIER_A", 1, AT(2026, 12, 1, 6), "L1|T1|AAAA|BBBB|12/1/2026|", "broken", "L2|T2|AAAA||12/1/2026|X"),
            *_file("CARRIER_E", 1, AT(2026, 12, 1, 7), "L3|T3|AAAA|BBBB|12/1/2026|")]
    again = _file("CARRIER_A", 1, AT(2026, 12, 2, 6), "L9|T9|AAAA|BBBB|12/1/2026|")  # the same name landed later
    base = f"{job_folder(spark, 'feeds-test')}/feeds"
    carriers.consolidate_new_files(spark, _lines(spark, [feed[0], feed[1], feed[3]]), base)  # line 3 is late
    for _ in range(2):
        carriers.consolidate_new_files(spark, _lines(spark, feed + again), base)
        assert [r[1] for r in _rows(carriers.read_loaded_rows(spark, base))] == ["L1", "L2"]
        held = carriers.read_quarantine(spark, base).select("line_no", "carrier", "reject_reason", "line")
        assert _rows(held) == [(2, "CARRIER_E", "unknown_carrier", "L3|T3|AAAA|BBBB|12/1/2026|"),
                               (3, "CARRIER_A", "bad_field_count", "broken")]
        assert [r[0][-12:] for r in _rows(spark.read.parquet(f"{base}/loaded_files"))] == ["20261201.txt"] * 2


def test_replay_loads_a_carrier_configured_late(spark):
    landed = AT(2026, 12, 1, 7)
    lines = _lines(spark, [*_file("CARRIER_E", 1, landed, " L3 |T3|aaaa1|BBBB|12/1/2026|", "L3|T3|AAAA|BBBB|12/1/2026|", "x|y"),
                           *_file("CARRIER_F", 1, landed, "L4|T4|AAAA|BBBB|12/1/2026|"),
                           *_file("CARRIER_A", 1, landed, "L1|T1|AAAA|BBBB|12/1/2026|")])
    layouts = carriers.FEED_LAYOUTS | {"CARRIER_E": carriers.CARRIER_E}
    base, whole = (f"{job_folder(spark, 'replay-test')}/{name}" for name in ("late", "from-start"))
    carriers.consolidate_new_files(spark, lines, base)
    added = carriers.replay_quarantine(spark, base, layouts)
    assert _rows(added) == [("CARRIER_E", "L3", "T3", "AAAA", "BBBB", DAY(2026, 12, 1), "AT_DESTINATION", DAY(2026, 12, 1))]
    assert [(r[3], r[6]) for r in _rows(carriers.read_quarantine(spark, base))] == [
        ("CARRIER_E", "x|y"), ("CARRIER_F", "L4|T4|AAAA|BBBB|12/1/2026|")]
    carriers.consolidate_new_files(spark, lines, whole, layouts)
    assert _rows(carriers.read_loaded_rows(spark, base)) == _rows(carriers.read_loaded_rows(spark, whole))
    assert carriers.replay_quarantine(spark, base, layouts).count() == 0
    carriers.consolidate_new_files(spark, lines, base)
    assert carriers.read_loaded_rows(spark, base).count() == 2
    assert carriers.read_quarantine(spark, base).count() == 2


def test_each_date_keeps_the_last_run_whose_window_held_it(spark):
    feed = [line for day in (1, 3, 9) for line in _file("CARRIER_A", day, AT(2026, 12, day, 6), f"L{day}|T1|AAAA||12/1/2026|")]
    summary = spark.createDataFrame([("L3", "CCCC")], "shipment_id string, final_destination string")
    appointments = spark.createDataFrame(
        [("T1", "a1", "ARRIVED", AT(2026, 12, 2), AT(2026, 12, 4, 1))],
        "trailer_id string, appointment_id string, status string, scheduled_datetime timestamp_ntz, checkin_datetime timestamp_ntz")
    clocks = ["2026-12-01 00:00:00", "2026-12-08 12:00:00", "2026-12-09 00:00:00", "2026-12-10 12:00:00", "2026-12-20 00:00:00"]
    results = []
    for order in ([clocks], [clocks[:1], clocks[1:2], clocks[2:4], clocks[4:], clocks[4:]]):
        base = f"{job_folder(spark, 'runs-test')}/dwell"
        for some in order:
            table, alerts = carriers.carrier_dwell_runs(spark, _lines(spark, feed), summary, appointments, some, base)
            if some == clocks[:1]:
                assert table.count() == 0 and alerts.count() == 0  # nothing had landed
        results.append(_rows(table.select("load_id", "destination_facility", "dwell_hours", "risk_tier")))
    # 1 December was last in the window at noon of the 8th, the others at noon of the 10th
    assert results[0] == results[1] == [("L1", None, 107, "High"), ("L3", "CCCC", 155, "Critical"), ("L9", None, 155, "Critical")]
    loads = carriers.stored_loads(spark, base)
    blanks = carriers.run_alerts(loads, summary, appointments, clocks).select(F.date_format("run_at", "dHH"), "total", "blanks", "alert")
    assert _rows(blanks) == [("1012", 1, 1, False), ("812", 1, 0, False), ("900", 1, 0, False)]


def test_a_dry_run_writes_nothing(spark):
    base = f"{job_folder(spark, 'dry-test')}/dwell"
    carriers.consolidate_new_files(spark, _lines(spark, _file("CARRIER_A", 3, AT(2026, 12, 3), "L1|T1|AAAA||12/1/2026|")), base)
    none = spark.createDataFrame([], "trailer_id string, appointment_id string, status string, scheduled_datetime timestamp_ntz, "
                                     "checkin_datetime timestamp_ntz, shipment_id string, final_destination string")
    run = lambda **how: carriers.carrier_dwell_job(spark, carriers.stored_loads(spark, base), none, none, "2026-12-04 00:00:00",
                                                   f"{base}/target", **how)
    assert run(dry_run=True).table.count() == 1
    assert not carriers.path_exists(spark, f"{base}/target")
    assert run().table.count() == 1 and run(dry_run=True).table.count() == 1


def test_missing_dates_per_carrier(spark):
    loads = spark.createDataFrame([("CARRIER_A", DAY(2026, 12, 1)), ("CARRIER_A", DAY(2026, 12, 4)), ("CARRIER_B", DAY(2026, 12, 2)),
                                   ("CARRIER_B", DAY(2026, 12, 9)), ("CARRIER_B", None)], "carrier_code string, load_date date")
    got = {r[0]: tuple(r)[1:] for r in carriers.feed_gaps(loads, "2026-12-05 00:00:00").collect()}
    days = lambda *numbers: [DAY(2026, 12, d) for d in numbers]
    assert got == {"CARRIER_A": (DAY(2026, 12, 4), 2, days(2, 3), False), "CARRIER_B": (DAY(2026, 12, 2), 3, days(1, 3, 4), True),
                   "CARRIER_C": (None, 4, days(1, 2, 3, 4), True), "CARRIER_D": (None, 4, days(1, 2, 3, 4), True)}
    nothing = carriers.feed_gaps(loads.limit(0), "2026-12-05 00:00:00").collect()
    assert [tuple(r)[1:] for r in nothing] == [(None, 0, [], True)] * 4


def test_a_failed_statement_does_not_stop_the_others(spark):
    spark.range(1000).repartition(7).createOrReplaceTempView("numbers")
    statements = ["SELECT id FROM numbers ORDER BY id DESC; ", "SELECT nothing FROM numbers", "DROP VIEW numbers",
                  "SELECT id, NULL AS x FROM numbers WHERE id < 0", "SELECT 1 / (id - id) AS d FROM numbers", "SELECT count(*) AS n FROM numbers -- all"]
    rows = preview.trial_run(spark, statements, n=3).collect()
    assert [r["status"] for r in rows] == ["FINISHED", "FAILED", "FAILED", "FINISHED", "FAILED", "FINISHED"]
    assert (rows[0]["row_count"], rows[0]["column_names"]) == (1000, ["id"])
    assert [json.loads(r)["id"] for r in rows[0]["records"]] == [999, 998, 997]
    assert tuple(rows[3])[2:] == (0, ["id", "x"], [], None)
    assert rows[1]["row_count"] is None and rows[1]["records"] is None and "nothing" in rows[1]["error"]
    assert rows[5]["records"] == ['{"n":1000}']


def test_trial_statements_on_stored_tables(spark, sf001):
    rows = preview.run_trial(spark, sf001).collect()
    assert [r["status"] for r in rows] == ["FINISHED"] * 3 + ["FAILED"] * 2
    assert all(r["row_count"] >= len(r["records"]) > 0 for r in rows[:3])
