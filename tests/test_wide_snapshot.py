"""The wide snapshot carries the published snapshot unchanged, plus attributes checked by brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from trailhead.plans import yard
from trailhead.session import read_table


def test_wide_snapshot_extends_the_snapshot(spark, sf001):
    inputs = yard.load_yard_inputs(spark, sf001)
    snap = yard.yard_snapshot(**inputs, as_of="2026-12-31 00:00:00")
    wide = yard.run_yard_snapshot_wide(spark, sf001)
    base = wide.select(*yard.SNAPSHOT_COLUMNS)
    assert base.exceptAll(snap).count() == 0 and snap.exceptAll(base).count() == 0

    # Occupancy: distinct visits per facility and day, recounted from the rows themselves.
    rows = snap.collect()
    visits: dict = {}
    for r in rows:
        visits.setdefault((r.snapshot_date, r.facility_code), set()).add(r.equipment_visit_id)
    got = {(r.snapshot_date, r.facility_code): r.facility_trailers
           for r in wide.select("snapshot_date", "facility_code", "facility_trailers").distinct().collect()}
    assert got == {k: len(v) for k, v in visits.items()}

    # Load attributes: loads destined to the facility, recounted from load_summary.
    summary = read_table(spark, sf001, "load_summary").collect()
    destined: dict = {}
    for r in summary:
        if r.final_destination is not None:
            destined[r.final_destination] = destined.get(r.final_destination, 0) + 1
    for r in wide.select("facility_code", "loads_destined").distinct().collect():
        assert r.loads_destined == destined.get(r.facility_code)
    assert wide.where(F.col("appointment_source").isNull()).count() == 0
