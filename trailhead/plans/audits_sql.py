"""Reference SQL for the platform checks (DuckDB dialect); clock 2026-12-31."""

_DATED = [
    ("facility_nodes", "snapshot_date"), ("inbound_appointments", "scheduled_datetime"),
    ("gate_events", "event_time"), ("yard_positions_raw", "updated_timestamp"),
    ("carrier_feed_lines", "landed_at"), ("api_responses", "received_at"), ("case_spells", "opened_at"),
    ("dashboard_docs", "refreshed_at"),
]

TABLE_DRIFT_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS table_name, true AS table_exists, CAST(count(*) AS BIGINT) AS row_count, "
     f"CAST(max({c}) AS DATE) AS max_date, coalesce(CAST(max({c}) AS DATE) >= DATE '2026-12-30', false) AS fresh "
     f"FROM {t}" for t, c in _DATED]
    + ["SELECT 'load_summary', true, CAST(count(*) AS BIGINT), CAST(NULL AS DATE), count(*) > 0 FROM load_summary",
       "SELECT 'missing_table', false, CAST(NULL AS BIGINT), CAST(NULL AS DATE), false"])

STALE_ENTRY_GUARD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS value_count, "
    f"CAST(count(*) FILTER (WHERE {c} < TIMESTAMP '2025-12-31 00:00:00') AS BIGINT) AS stale_rows, "
    f"min({c}) AS oldest, count(*) FILTER (WHERE {c} < TIMESTAMP '2025-12-31 00:00:00') > 0 AS flagged FROM {t}"
    for t, c in [("inbound_appointments", "scheduled_datetime"), ("case_spells", "opened_at"),
                 ("gate_events", "event_time"), ("yard_positions_raw", "updated_timestamp")])

QUERY_PREVIEW_SQL = """
WITH q AS (SELECT owner, COUNT(*) AS n FROM yard_positions_raw GROUP BY owner),
o AS (SELECT *, row_number() OVER (ORDER BY n DESC, owner NULLS FIRST) AS rn FROM q)
SELECT CAST(rn AS INTEGER) AS preview_no, (SELECT CAST(count(*) AS BIGINT) FROM q) AS total_rows,
       'owner,n' AS column_names, to_json(struct_pack(owner := owner, n := n))::VARCHAR AS row_json
FROM o WHERE rn <= 20
"""
