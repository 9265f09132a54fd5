"""Carrier feed and dwell queries against independent DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from trailhead.plans import carriers
from trailhead.plans import carriers_sql as S

CASES = [
    ("carrier_feed_parse", carriers.run_carrier_feed_parse, S.CARRIER_FEED_PARSE_SQL),
    ("carrier_feed_normalize", carriers.run_carrier_feed_normalize, S.CARRIER_FEED_NORMALIZE_SQL),
    ("mid_leg_loads", carriers.run_mid_leg_loads, S.MID_LEG_LOADS_SQL),
    ("feed_duplicate_rows", carriers.run_feed_duplicate_rows, S.FEED_DUPLICATE_ROWS_SQL),
    ("feed_reject_report", carriers.run_feed_reject_report, S.FEED_REJECT_REPORT_SQL),
    ("load_appointment_matches", carriers.run_load_appointment_matches, S.LOAD_APPOINTMENT_MATCHES_SQL),
    ("load_earliest_appointment", carriers.run_load_earliest_appointment, S.LOAD_EARLIEST_APPOINTMENT_SQL),
    ("carrier_dwell_enrichment", carriers.run_carrier_dwell_enrichment, S.CARRIER_DWELL_ENRICHMENT_SQL),
    ("blank_destination_alerts", carriers.run_blank_destination_alerts, S.BLANK_DESTINATION_ALERTS_SQL),
    ("risk_tier_counts", carriers.run_risk_tier_counts, S.RISK_TIER_COUNTS_SQL),
    ("carrier_dwell_history", carriers.run_carrier_dwell_history, S.CARRIER_DWELL_HISTORY_SQL),
    ("quarantine_replay", carriers.run_quarantine_replay, S.QUARANTINE_REPLAY_SQL),
    ("carrier_feed_gaps", carriers.run_carrier_feed_gaps, S.CARRIER_FEED_GAPS_SQL),
    ("join_key_audit", carriers.run_join_key_audit, S.JOIN_KEY_AUDIT_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, run, sql):
    assert_same(run(spark, sf001), sql, sf001)
