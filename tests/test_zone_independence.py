"""Results do not depend on the session time zone (timestamps are zone-less wall clock)."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from trailhead.plans import carriers, shifts, yard
from trailhead.plans import carriers_sql as C
from trailhead.plans import shifts_sql as H
from trailhead.plans import yard_sql as Y

CASES = [
    ("visit_dwell", yard.run_visit_dwell, Y.VISIT_DWELL_SQL),
    ("yard_snapshot", yard.run_yard_snapshot, Y.YARD_SNAPSHOT_SQL),
    ("carrier_dwell_enrichment", carriers.run_carrier_dwell_enrichment, C.CARRIER_DWELL_ENRICHMENT_SQL),
    ("open_cases_at", shifts.run_open_cases_at, H.OPEN_CASES_AT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_same_result_in_a_daylight_saving_zone(spark, sf001, name, run, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(run(spark, sf001), sql, sf001)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
