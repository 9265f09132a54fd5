"""Re-runnable writes: publish gate, history re-runs, keyed tracker appends, dry runs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from trailhead.operators.tables import current_version, read_current
from trailhead.plans import shifts, yard
from trailhead.session import job_folder, read_table

TS = dt.datetime


def test_failed_gate_keeps_previous_live_version(spark, sf001):
    inputs = yard.load_yard_inputs(spark, sf001)
    snap = yard.yard_snapshot(**inputs, as_of="2026-12-31 00:00:00")
    base = job_folder(spark, "live-test")
    _, _, ok = yard.publish_yard_snapshot(spark, snap, base)
    assert ok
    first = current_version(spark, base)
    _, findings, ok = yard.publish_yard_snapshot(spark, snap.limit(0), base)
    assert not ok and findings.first().row_count == 0
    assert current_version(spark, base) == first
    assert read_current(spark, base).count() == snap.count()
    _, _, ok = yard.publish_yard_snapshot(spark, snap, base, require_unique_keys=True)
    assert not ok, "repeated keys block publishing when uniqueness is required"


def test_history_rerun_replaces_only_its_date(spark, sf001):
    inputs = yard.load_yard_inputs(spark, sf001)
    path = f"{job_folder(spark, 'hist-test')}/history"
    clocks = ["2026-12-29 00:00:00", "2026-12-30 00:00:00"]
    hist = yard.build_yard_history(spark, inputs, path, clocks, rerun_last=False)
    before = {r[0]: r[1] for r in hist.groupBy("snapshot_date").count().collect()}
    again = yard.build_yard_history(spark, inputs, path, clocks[-1:], rerun_last=False)
    after = {r[0]: r[1] for r in again.groupBy("snapshot_date").count().collect()}
    assert before == after and len(before) == 2
    assert sorted(d.name for d in os.scandir(path) if d.is_dir()) == [f"snapshot_date={d}" for d in sorted(before)]


def test_tracker_reruns_add_nothing_and_dry_run_writes_nothing(spark, sf001):
    spells = read_table(spark, sf001, "case_spells")
    cal = shifts.ShiftCalendar(dt.date(2026, 12, 10), dt.date(2026, 12, 12))
    folder = job_folder(spark, "tracker-test")
    snap_path, tracker_path = f"{folder}/snapshot", f"{folder}/tracker"
    dry = shifts.tracker_run(spark, spells, cal, snap_path, tracker_path, dry_run=True)
    assert dry.count() == 12
    assert not os.path.exists(tracker_path) and not os.path.exists(snap_path)
    shifts.tracker_run(spark, spells, cal, snap_path, tracker_path)
    second = shifts.tracker_run(spark, spells, cal, snap_path, tracker_path)
    assert second.count() == 0
    assert spark.read.parquet(tracker_path).count() == 12
    assert spark.read.parquet(snap_path).count() == 12


def test_unbalanced_day_is_not_tracked(spark):
    # Made-up flow rows: day 2 does not balance, so none of its rows are appended.
    rows = [("Cases", m, dt.date(2026, 12, d), v) for d, vals in [(1, (1, 1, 0, 2)), (2, (2, 1, 0, 9))]
            for m, v in zip(shifts.FLOW_METRICS, vals)]
    flow = spark.createDataFrame(rows, "section string, metric string, metric_date date, value long")
    passing = shifts.balance_check(flow).where("passed").select("metric_date")
    kept = flow.join(passing, "metric_date", "left_semi")
    assert {r.metric_date.day for r in kept.collect()} == {1}
    assert kept.where(F.col("metric_date") == dt.date(2026, 12, 1)).count() == 4


def test_window_replacement_on_disk(spark):
    from trailhead.operators.sinks import read_window_table, replace_window_partitions

    folder = job_folder(spark, "window-test")
    target = f"{folder}/t"
    d = dt.date
    first = spark.createDataFrame([(1, d(2026, 12, 1)), (2, d(2026, 12, 26)), (3, d(2026, 12, 27)), (4, None)],
                                  "id int, load_date date")
    replace_window_partitions(spark, first, target, "load_date", "2026-12-01", f"{folder}/s1")
    batch = spark.createDataFrame([(5, d(2026, 12, 27)), (6, d(2026, 12, 28))], "id int, load_date date")
    replace_window_partitions(spark, batch, target, "load_date", "2026-12-24", f"{folder}/s2")
    assert sorted(r.id for r in read_window_table(spark, target, first.schema).collect()) == [1, 4, 5, 6]
    replace_window_partitions(spark, batch, target, "load_date", "2026-12-24", f"{folder}/s3")
    assert sorted(r.id for r in read_window_table(spark, target, first.schema).collect()) == [1, 4, 5, 6]


def test_consolidation_in_runs_equals_one_run(spark, sf001):
    from trailhead.plans import carriers
    from trailhead.sources.carrier_feeds import consolidate_feeds

    lines = read_table(spark, sf001, "carrier_feed_lines")
    base = f"{job_folder(spark, 'consolidate-test')}/feeds"
    carriers.consolidate_new_files(spark, lines.where(F.col("landed_at") < TS(2026, 12, 15)), base)
    carriers.consolidate_new_files(spark, lines, base)
    rows = carriers.consolidate_new_files(spark, lines, base)
    expected = consolidate_feeds(lines)[0]
    assert rows.count() == expected.count()
    assert rows.exceptAll(expected).count() == 0 and expected.exceptAll(rows).count() == 0
    ledger = spark.read.parquet(f"{base}/loaded_files")
    assert ledger.count() == ledger.select("file_name").distinct().count()
