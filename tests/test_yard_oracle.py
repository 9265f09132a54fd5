"""Yard queries against independent DuckDB statements at sf0.01."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from trailhead.plans import yard, yard_checks, yard_history
from trailhead.plans import yard_sql as S

CASES = [
    ("visit_lifecycle", yard.run_visit_lifecycle, S.VISIT_LIFECYCLE_SQL),
    ("visit_dwell", yard.run_visit_dwell, S.VISIT_DWELL_SQL),
    ("visit_dwell_utc", yard.run_visit_dwell_utc, S.VISIT_DWELL_UTC_SQL),
    ("facility_dimension", yard.run_facility_dimension, S.FACILITY_DIMENSION_SQL),
    ("current_appointments", yard.run_current_appointments, S.CURRENT_APPOINTMENTS_SQL),
    ("trailer_fallback_appointments", yard.run_trailer_fallback_appointments, S.TRAILER_FALLBACK_APPOINTMENTS_SQL),
    ("latest_yard_positions", yard.run_latest_yard_positions, S.LATEST_YARD_POSITIONS_SQL),
    ("building_code_matches", yard.run_building_code_matches, S.BUILDING_CODE_MATCHES_SQL),
    ("yard_snapshot", yard.run_yard_snapshot, S.YARD_SNAPSHOT_SQL),
    ("snapshot_key_audit", yard.run_snapshot_key_audit, S.SNAPSHOT_KEY_AUDIT_SQL),
    ("dwell_sanity", yard_checks.run_dwell_sanity, S.DWELL_SANITY_SQL),
    ("floored_mean_dwell", yard_checks.run_floored_mean_dwell, S.FLOORED_MEAN_DWELL_SQL),
    ("snapshot_grain_audit", yard_checks.run_snapshot_grain_audit, S.SNAPSHOT_GRAIN_AUDIT_SQL),
    ("appointment_version_ties", yard_checks.run_appointment_version_ties, S.APPOINTMENT_VERSION_TIES_SQL),
    ("appointment_match_coverage", yard_checks.run_appointment_match_coverage, S.APPOINTMENT_MATCH_COVERAGE_SQL),
    ("key_overlap", yard_checks.run_key_overlap, S.KEY_OVERLAP_SQL),
    ("appointment_cast_audit", yard_checks.run_appointment_cast_audit, S.APPOINTMENT_CAST_AUDIT_SQL),
    ("yard_history_append", yard.run_yard_history, S.YARD_HISTORY_APPEND_SQL),
    ("processed_trailers", yard_checks.run_processed_trailers, S.PROCESSED_TRAILERS_SQL),
    ("inbound_trend", yard_checks.run_inbound_trend, S.INBOUND_TREND_SQL),
    ("inbound_jump_alert", yard_checks.run_inbound_jump_alert, S.INBOUND_JUMP_ALERT_SQL),
    ("silent_facilities", yard_checks.run_silent_facilities, S.SILENT_FACILITIES_SQL),
    ("silent_facilities_with_missing", yard_checks.run_silent_facilities_with_missing,
     S.SILENT_FACILITIES_WITH_MISSING_SQL),
    ("inbound_dwell_by_facility", yard_checks.run_inbound_dwell_by_facility, S.INBOUND_DWELL_BY_FACILITY_SQL),
    ("gate_feed_latency", yard_checks.run_gate_feed_latency, S.GATE_FEED_LATENCY_SQL),
    ("carrier_appointment_punctuality", yard_checks.run_carrier_appointment_punctuality,
     S.CARRIER_APPOINTMENT_PUNCTUALITY_SQL),
    ("yard_history_checks", yard_history.run_history_checks, S.YARD_HISTORY_CHECKS_SQL),
    ("processed_trailers_weekly", yard_history.run_processed_trailers_weekly, S.PROCESSED_TRAILERS_WEEKLY_SQL),
    ("dwell_bridge", yard_history.run_dwell_bridge, S.DWELL_BRIDGE_SQL),
]


@pytest.mark.parametrize("name,run,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, run, sql):
    assert_same(run(spark, sf001), sql, sf001)
