"""Reference SQL for the yard queries (DuckDB dialect), written independently
of the DataFrame code and used by the tests to check it.

Tables are read as views under their stored names.  The reporting clock is
2026-12-31 00:00:00.  Where a query allows any row among exact ties, these
statements break ties the same way as the DataFrame code, so results can be
compared exactly.
"""

import datetime as dt


def _fill(template: str, **values: str) -> str:
    """Substitute ``__NAME__`` tokens (regex braces rule out str.format)."""
    for name, value in values.items():
        template = template.replace(f"__{name.upper()}__", value)
    return template


_LIFECYCLE = """
SELECT equipment_visit_id, equipment_number,
       timezone('US/Pacific', timezone('UTC', min(event_time) FILTER (WHERE event_type = 'CHECK_IN'))) AS checkin_time,
       timezone('US/Pacific', timezone('UTC', max(event_time) FILTER (WHERE event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')))) AS checkout_time,
       CAST(count(*) FILTER (WHERE event_type = 'LOCATION_AUDIT') AS BIGINT) AS location_changes
FROM gate_events
WHERE event_time > TIMESTAMP '__CUT__' AND region_id = 1
GROUP BY equipment_visit_id, equipment_number
"""

VISIT_LIFECYCLE_SQL = _fill(_LIFECYCLE, cut="2026-12-23 00:00:00")

_DWELL_COLUMNS = """
       CASE WHEN checkin_time IS NULL THEN NULL
            ELSE CAST(((s + CASE WHEN s < 0 THEN -18 ELSE 18 END) // 36) AS DOUBLE) / 100.0 END AS yard_dwell_hours,
       CASE WHEN checkin_time IS NULL THEN 'no_checkin' WHEN checkout_time IS NULL THEN 'open' ELSE 'closed' END AS state
"""

_DWELL = f"""
WITH life AS ({_LIFECYCLE}),
secs AS (
  SELECT *, date_diff('second', date_trunc('second', checkin_time),
                      date_trunc('second', coalesce(checkout_time, TIMESTAMP '__CLOCK__'))) AS s
  FROM life)
SELECT equipment_visit_id, equipment_number, checkin_time, checkout_time, location_changes, {_DWELL_COLUMNS}
FROM secs
"""

VISIT_DWELL_SQL = _fill(_DWELL, cut="2026-12-23 00:00:00", clock="2026-12-31 00:00:00")

VISIT_DWELL_UTC_SQL = f"""
WITH life AS (
  SELECT equipment_visit_id, equipment_number,
         min(event_time) FILTER (WHERE event_type = 'CHECK_IN') AS checkin_time,
         max(event_time) FILTER (WHERE event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) AS checkout_time
  FROM gate_events
  WHERE event_time > TIMESTAMP '2026-12-23 00:00:00' AND region_id = 1
  GROUP BY equipment_visit_id, equipment_number),
secs AS (
  SELECT *, date_diff('second', date_trunc('second', checkin_time),
                      date_trunc('second', coalesce(checkout_time, TIMESTAMP '2026-12-31 00:00:00'))) AS s
  FROM life)
SELECT equipment_visit_id, equipment_number, checkin_time, checkout_time, {_DWELL_COLUMNS}
FROM secs
"""

FACILITY_DIMENSION_SQL = """
WITH node AS (
  SELECT node_code, node_group, scope FROM (
    SELECT *, row_number() OVER (PARTITION BY node_code
                                 ORDER BY snapshot_date DESC, node_group ASC NULLS LAST, scope ASC NULLS LAST) AS rn
    FROM facility_nodes WHERE region_id = 1 AND scope IN ('US', 'CA')) WHERE rn = 1),
appt AS (
  SELECT DISTINCT facility_code, facility_type, facility_region, country
  FROM appointments_hourly WHERE country IN ('US', 'CA'))
SELECT coalesce(node_code, facility_code) AS facility_code,
       coalesce(node_group, facility_type) AS facility_type,
       coalesce(facility_region, 'unassigned') AS region,
       coalesce(scope, country) AS country
FROM node FULL OUTER JOIN appt ON node.node_code = appt.facility_code
"""

_TS_TEXT = "'[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}'"

_TYPED_APPOINTMENTS = f"""
  SELECT appointment_id, facility_code, carrier_code, trailer_id, status,
         CASE WHEN regexp_full_match(arrival_datetime, {_TS_TEXT})
              THEN try_cast(replace(arrival_datetime, 'T', ' ') AS TIMESTAMP) END AS arrival_datetime,
         CASE WHEN regexp_full_match(trim(unit_count), '-?[0-9]+') THEN try_cast(trim(unit_count) AS INTEGER) END AS unit_count,
         CASE WHEN regexp_full_match(creation_datetime, {_TS_TEXT})
              THEN try_cast(replace(creation_datetime, 'T', ' ') AS TIMESTAMP) END AS scheduled_datetime,
         CASE WHEN regexp_full_match(trim(record_version), '-?[0-9]+\\.?[0-9]*')
              THEN try_cast(trim(record_version) AS DOUBLE) END AS version
  FROM inbound_appointments
"""

_CURRENT_APPOINTMENTS = f"""
  SELECT appointment_id, facility_code, carrier_code, trailer_id, status, arrival_datetime, unit_count, scheduled_datetime
  FROM (SELECT *, max(version) OVER (PARTITION BY appointment_id) AS top FROM ({_TYPED_APPOINTMENTS}))
  WHERE top IS NULL OR version = top
"""

CURRENT_APPOINTMENTS_SQL = _CURRENT_APPOINTMENTS

_FALLBACK = f"""
  SELECT trailer_id, facility_code, status, unit_count, carrier_code, scheduled_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY trailer_id ORDER BY scheduled_datetime DESC NULLS LAST,
             appointment_id DESC, facility_code ASC NULLS LAST, status ASC NULLS LAST,
             carrier_code ASC NULLS LAST, unit_count ASC NULLS LAST) AS rn
    FROM ({_CURRENT_APPOINTMENTS})
    WHERE trailer_id IS NOT NULL AND status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW'))
  WHERE rn = 1
"""

TRAILER_FALLBACK_APPOINTMENTS_SQL = _FALLBACK

_LATEST_POSITIONS_AT = """
  SELECT CAST(updated_timestamp AS DATE) AS snapshot_date, equipment_visit_id, equipment_id AS trailer_id,
         appointment_id, yard_building_codes, is_empty, visit_reason,
         CASE WHEN owner = '' THEN operator ELSE owner END AS owner, location_code, updated_timestamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY owner || equipment_id
             ORDER BY updated_timestamp DESC, equipment_visit_id ASC NULLS LAST, location_code ASC NULLS LAST,
                      appointment_id ASC NULLS LAST, yard_building_codes ASC NULLS LAST) AS rn
    FROM (__POSITIONS__) pos
    WHERE CAST(updated_timestamp AS DATE) = (SELECT CAST(max(updated_timestamp) AS DATE) FROM (__POSITIONS__) mx)
      AND (asset_type ILIKE '%trailer%' OR asset_type IS NULL))
  WHERE rn = 1
"""

_ALL_POSITIONS = "SELECT * FROM yard_positions_raw"
_LATEST_POSITIONS = _fill(_LATEST_POSITIONS_AT, positions=_ALL_POSITIONS)

LATEST_YARD_POSITIONS_SQL = _LATEST_POSITIONS

_MATCHES_AT = f"""
  SELECT p.*, f.facility_code, f.facility_type, f.region, f.country
  FROM ({_LATEST_POSITIONS_AT}) p
  JOIN ({FACILITY_DIMENSION_SQL}) f
    ON f.facility_code = split_part(p.yard_building_codes, '/', 1)
    OR f.facility_code = split_part(p.yard_building_codes, '/', 2)
"""

_MATCHES = _fill(_MATCHES_AT, positions=_ALL_POSITIONS)

BUILDING_CODE_MATCHES_SQL = f"""
SELECT equipment_visit_id, trailer_id, yard_building_codes, facility_code, facility_type, region FROM ({_MATCHES})
"""

_SNAPSHOT_AT = f"""
WITH m AS ({_MATCHES_AT}),
d AS ({_DWELL}),
p AS ({_CURRENT_APPOINTMENTS}),
fb AS ({_FALLBACK})
SELECT m.snapshot_date, m.facility_code, m.facility_type, m.region, m.equipment_visit_id,
       m.trailer_id AS equipment_number, m.owner, m.is_empty,
       coalesce(p.carrier_code, fb.carrier_code) AS carrier_code,
       coalesce(p.status, fb.status) AS appointment_status,
       coalesce(p.unit_count, fb.unit_count) AS unit_count,
       d.checkin_time, d.checkout_time, d.location_changes, d.yard_dwell_hours,
       CASE WHEN p.status IN ('ARRIVED', 'CHECKED_IN', 'CLOSED', 'DEFECT', 'SCHEDULED', 'NEW')
             AND (lower(m.visit_reason) <> 'outbound' OR m.visit_reason IS NULL)
             AND (lower(m.is_empty) <> 'true' OR m.is_empty IS NULL) THEN 1 ELSE 0 END AS inbound_check
FROM m
LEFT JOIN d ON m.equipment_visit_id = d.equipment_visit_id
LEFT JOIN p ON m.appointment_id = p.appointment_id
LEFT JOIN fb ON m.appointment_id IS NULL AND m.trailer_id = fb.trailer_id
"""

YARD_SNAPSHOT_SQL = _fill(_SNAPSHOT_AT, positions=_ALL_POSITIONS, cut="2026-12-23 00:00:00",
                          clock="2026-12-31 00:00:00")

SNAPSHOT_KEY_AUDIT_SQL = f"""
WITH k AS (
  SELECT snapshot_date, facility_code, equipment_visit_id, equipment_number, count(*) AS n
  FROM ({YARD_SNAPSHOT_SQL}) GROUP BY ALL)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_keys,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_keys,
       CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS excess_rows,
       coalesce(sum(n), 0) >= 1 AND count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM k
"""

DWELL_SANITY_SQL = f"""
WITH r AS (SELECT * FROM ({YARD_SNAPSHOT_SQL}) WHERE inbound_check = 1 AND yard_dwell_hours > 0)
SELECT CAST(round(sum(CAST(yard_dwell_hours AS DECIMAL(20, 2))) / count(*) / 24, 2) AS DOUBLE) AS avg_dwell_days,
       CAST(count(*) AS BIGINT) AS trailer_count,
       coalesce(round(sum(CAST(yard_dwell_hours AS DECIMAL(20, 2))) / count(*) / 24, 2) BETWEEN 1.5 AND 4, false) AS in_band
FROM r
"""

FLOORED_MEAN_DWELL_SQL = f"""
SELECT facility_code, CAST(count(*) AS BIGINT) AS trailer_rows,
       CAST(count(yard_dwell_hours) AS BIGINT) AS dwell_rows,
       CAST(count(*) FILTER (WHERE yard_dwell_hours < 0) AS BIGINT) AS negative_rows,
       CASE WHEN count(yard_dwell_hours) > 0
            THEN CAST(sum(CAST(greatest(0, yard_dwell_hours) AS DECIMAL(20, 2))) FILTER (WHERE yard_dwell_hours IS NOT NULL)
                      / count(yard_dwell_hours) AS DOUBLE) END AS mean_dwell_hours
FROM ({YARD_SNAPSHOT_SQL}) GROUP BY facility_code
"""

SNAPSHOT_GRAIN_AUDIT_SQL = f"""
WITH t AS ({_TYPED_APPOINTMENTS}),
r AS (SELECT *, version IS NOT DISTINCT FROM max(version) OVER (PARTITION BY appointment_id) AS cur FROM t)
SELECT facility_code, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE cur) AS BIGINT) AS current_rows,
       CAST(coalesce(sum(unit_count), 0) AS BIGINT) AS raw_units,
       CAST(coalesce(sum(unit_count) FILTER (WHERE cur), 0) AS BIGINT) AS current_units,
       CASE WHEN coalesce(sum(unit_count) FILTER (WHERE cur), 0) = 0 THEN NULL
            ELSE coalesce(sum(unit_count), 0) / sum(unit_count) FILTER (WHERE cur) END AS inflation
FROM r GROUP BY facility_code
"""

APPOINTMENT_VERSION_TIES_SQL = f"""
WITH t AS ({_TYPED_APPOINTMENTS}),
r AS (SELECT *, version IS NOT DISTINCT FROM max(version) OVER (PARTITION BY appointment_id) AS cur FROM t)
SELECT appointment_id, CAST(count(*) FILTER (WHERE cur) AS BIGINT) AS current_rows, CAST(count(*) AS BIGINT) AS all_rows,
       max(version) AS top_version, CAST(count(DISTINCT status) FILTER (WHERE cur) AS BIGINT) AS distinct_statuses,
       CASE WHEN max(version) IS NULL THEN 'no_version' ELSE 'tie' END AS reason
FROM r GROUP BY appointment_id HAVING count(*) FILTER (WHERE cur) > 1
"""

APPOINTMENT_MATCH_COVERAGE_SQL = f"""
WITH pos AS ({_LATEST_POSITIONS}),
ids AS (SELECT DISTINCT appointment_id FROM ({_CURRENT_APPOINTMENTS})),
fb AS (SELECT trailer_id FROM ({_FALLBACK})),
c AS (
  SELECT CASE WHEN EXISTS (SELECT 1 FROM ids WHERE ids.appointment_id = pos.appointment_id) THEN 'primary'
              WHEN pos.appointment_id IS NULL AND EXISTS (SELECT 1 FROM fb WHERE fb.trailer_id = pos.trailer_id) THEN 'fallback'
              WHEN pos.appointment_id IS NOT NULL THEN 'missed_with_id' ELSE 'none' END AS match_class
  FROM pos)
SELECT match_class, CAST(count(*) AS BIGINT) AS positions, count(*) / (SELECT count(*) FROM c) AS share
FROM c GROUP BY match_class
"""

KEY_OVERLAP_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-12-01', DATE '2026-12-31', INTERVAL 1 DAY) t(d)),
n AS (SELECT DISTINCT CAST(updated_timestamp AS DATE) AS day, equipment_visit_id FROM yard_positions_raw),
l AS (SELECT DISTINCT CAST(event_time AS DATE) AS day, equipment_visit_id FROM gate_events),
b AS (SELECT coalesce(n.day, l.day) AS day, n.equipment_visit_id AS nv, l.equipment_visit_id AS lv
      FROM n FULL OUTER JOIN l ON n.day = l.day AND n.equipment_visit_id = l.equipment_visit_id),
agg AS (SELECT day, count(*) FILTER (WHERE nv IS NOT NULL AND lv IS NOT NULL) AS in_both,
               count(*) FILTER (WHERE nv IS NOT NULL AND lv IS NULL) AS only_new,
               count(*) FILTER (WHERE nv IS NULL AND lv IS NOT NULL) AS only_legacy FROM b GROUP BY day)
SELECT days.day, CAST(coalesce(in_both, 0) AS BIGINT) AS in_both, CAST(coalesce(only_new, 0) AS BIGINT) AS only_new,
       CAST(coalesce(only_legacy, 0) AS BIGINT) AS only_legacy,
       CASE WHEN coalesce(in_both, 0) + coalesce(only_legacy, 0) = 0 THEN NULL
            ELSE coalesce(in_both, 0) / (coalesce(in_both, 0) + coalesce(only_legacy, 0)) END AS overlap
FROM days LEFT JOIN agg ON days.day = agg.day
"""

APPOINTMENT_CAST_AUDIT_SQL = f"""
WITH v AS (
  SELECT 'unit_count' AS column_name, unit_count AS raw,
         regexp_full_match(trim(unit_count), '-?[0-9]+') AS ok,
         regexp_full_match(trim(unit_count), '-?[0-9]+') AND try_cast(trim(unit_count) AS INTEGER) IS NULL AS overflow,
         false AS lost, false AS bad_date
  FROM inbound_appointments
  UNION ALL
  SELECT 'record_version', record_version, regexp_full_match(trim(record_version), '-?[0-9]+\\.?[0-9]*'),
         regexp_full_match(trim(record_version), '-?[0-9]+\\.?[0-9]*')
           AND length(ltrim(regexp_extract(trim(record_version), '^-?([0-9]+)', 1), '0')) > 8,
         regexp_full_match(trim(record_version), '-?[0-9]+\\.?[0-9]*')
           AND length(rtrim(regexp_extract(trim(record_version), '\\.([0-9]*)$', 1), '0')) > 2,
         false
  FROM inbound_appointments
  UNION ALL
  SELECT 'creation_datetime', creation_datetime, regexp_full_match(trim(creation_datetime), {_TS_TEXT}), false, false,
         regexp_full_match(trim(creation_datetime), {_TS_TEXT})
           AND try_cast(replace(creation_datetime, 'T', ' ') AS TIMESTAMP) IS NULL
  FROM inbound_appointments
  UNION ALL
  SELECT 'arrival_datetime', arrival_datetime, regexp_full_match(trim(arrival_datetime), {_TS_TEXT}), false, false,
         regexp_full_match(trim(arrival_datetime), {_TS_TEXT})
           AND try_cast(replace(arrival_datetime, 'T', ' ') AS TIMESTAMP) IS NULL
  FROM inbound_appointments)
SELECT column_name, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE raw IS NULL) AS BIGINT) AS nulls,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw) = '') AS BIGINT) AS blanks,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND trim(raw) <> '' AND (NOT ok OR bad_date)) AS BIGINT) AS rejected,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND overflow) AS BIGINT) AS overflow,
       CAST(count(*) FILTER (WHERE raw IS NOT NULL AND lost) AS BIGINT) AS lost_digits
FROM v GROUP BY column_name
"""


# The daily history: the snapshot at five midnights, each on the positions seen before it.
_HISTORY_CLOCKS = [("2026-12-27 00:00:00", "2026-12-19 00:00:00"), ("2026-12-28 00:00:00", "2026-12-20 00:00:00"),
                   ("2026-12-29 00:00:00", "2026-12-21 00:00:00"), ("2026-12-30 00:00:00", "2026-12-22 00:00:00"),
                   ("2026-12-31 00:00:00", "2026-12-23 00:00:00")]


def _history(clocks: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT * FROM ({_fill(_SNAPSHOT_AT, cut=cut, clock=clock, positions=f'SELECT * FROM yard_positions_raw WHERE updated_timestamp < TIMESTAMP {chr(39)}{clock}{chr(39)}')})"
        for clock, cut in clocks)


YARD_HISTORY_APPEND_SQL = _history(_HISTORY_CLOCKS)

# A month of daily runs: every midnight from 2 to 31 December.
_MONTH_CLOCKS = [(str(dt.datetime(2026, 12, day + 1)), str(dt.datetime(2026, 12, day + 1) - dt.timedelta(days=8)))
               for day in range(1, 31)]

PROCESSED_TRAILERS_SQL = f"""
WITH h AS ({YARD_HISTORY_APPEND_SQL}),
d AS (SELECT equipment_visit_id, snapshot_date, max(checkout_time) AS checkout_time, max(yard_dwell_hours) AS dwell
      FROM h WHERE checkout_time IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY equipment_visit_id ORDER BY snapshot_date DESC) AS rn,
             min(snapshot_date) OVER (PARTITION BY equipment_visit_id) AS first_day,
             count(*) OVER (PARTITION BY equipment_visit_id) AS days FROM d)
SELECT equipment_visit_id, first_day AS first_snapshot_date, snapshot_date AS last_snapshot_date, checkout_time,
       dwell AS yard_dwell_hours, CAST(days AS BIGINT) AS snapshot_days
FROM r WHERE rn = 1
"""

_DAILY = f"""
  SELECT snapshot_date, CAST(count(*) AS BIGINT) AS total, CAST(coalesce(sum(inbound_check), 0) AS BIGINT) AS inbound
  FROM ({YARD_HISTORY_APPEND_SQL}) GROUP BY snapshot_date
"""

INBOUND_TREND_SQL = f"SELECT * FROM ({_DAILY}) ORDER BY snapshot_date DESC LIMIT 5"

INBOUND_JUMP_ALERT_SQL = f"""
WITH d AS ({_DAILY})
SELECT a.snapshot_date, a.inbound, b.inbound AS previous_inbound, a.inbound - b.inbound AS change,
       coalesce(abs(a.inbound - b.inbound) > 5000, false) AS alert
FROM d a LEFT JOIN d b ON b.snapshot_date = a.snapshot_date - INTERVAL 1 DAY
"""

_PER_FACILITY = f"""
  SELECT facility_code,
         sum(inbound_check) FILTER (WHERE snapshot_date = DATE '2026-12-30') AS today_sum,
         count(*) FILTER (WHERE snapshot_date = DATE '2026-12-30') AS today_rows,
         sum(inbound_check) FILTER (WHERE snapshot_date = DATE '2026-12-29') AS yesterday_sum
  FROM ({YARD_HISTORY_APPEND_SQL}) WHERE facility_code IS NOT NULL GROUP BY facility_code
"""

SILENT_FACILITIES_SQL = f"""
SELECT facility_code, CAST(coalesce(today_sum, 0) AS BIGINT) AS today_inbound, CAST(yesterday_sum AS BIGINT) AS yesterday_inbound
FROM ({_PER_FACILITY}) WHERE today_rows > 0 AND coalesce(today_sum, 0) = 0 AND yesterday_sum > 100
"""

SILENT_FACILITIES_WITH_MISSING_SQL = f"""
SELECT facility_code, CAST(coalesce(today_sum, 0) AS BIGINT) AS today_inbound, CAST(yesterday_sum AS BIGINT) AS yesterday_inbound,
       today_rows > 0 AS has_rows_today
FROM ({_PER_FACILITY}) WHERE coalesce(today_sum, 0) = 0 AND yesterday_sum > 100
"""

INBOUND_DWELL_BY_FACILITY_SQL = f"""
SELECT snapshot_date, facility_code, region, CAST(count(*) AS BIGINT) AS inbound_rows,
       CAST(count(DISTINCT equipment_visit_id) AS BIGINT) AS inbound_visits,
       CAST(count(DISTINCT equipment_visit_id) FILTER (WHERE checkin_time IS NOT NULL AND checkout_time IS NULL) AS BIGINT) AS open_visits,
       CAST(count(*) FILTER (WHERE yard_dwell_hours >= 72) AS BIGINT) AS over_72h,
       CAST(sum(CAST(yard_dwell_hours AS DECIMAL(20, 2))) FILTER (WHERE yard_dwell_hours > 0)
            / count(*) FILTER (WHERE yard_dwell_hours > 0) AS DOUBLE) AS mean_dwell_hours
FROM ({YARD_HISTORY_APPEND_SQL}) WHERE inbound_check = 1 GROUP BY snapshot_date, facility_code, region
"""

GATE_FEED_LATENCY_SQL = """
WITH e AS (
  SELECT CAST(event_time AS DATE) AS event_date, region_id, event_id, count(*) AS n,
         max(epoch_us(recorded_at) - epoch_us(event_time)) / 1e6 AS delay,
         max(CASE WHEN equipment_number IS NULL OR equipment_number IN ('NOREAD', 'UNKNOWN') THEN 1 ELSE 0 END) AS un
  FROM gate_events GROUP BY ALL)
SELECT event_date, region_id, CAST(count(*) AS BIGINT) AS events, CAST(sum(n) - count(*) AS BIGINT) AS resent_copies,
       CAST(count(*) FILTER (WHERE delay > 3600) AS BIGINT) AS late_events,
       round(max(delay) / 3600, 2) AS max_delay_hours, CAST(sum(un) AS BIGINT) AS unattributed_events
FROM e GROUP BY event_date, region_id
"""

CARRIER_APPOINTMENT_PUNCTUALITY_SQL = f"""
WITH t AS (
  SELECT *, scheduled_datetime AS booked_for,
         CASE WHEN regexp_full_match(arrival_datetime, {_TS_TEXT})
              THEN try_cast(replace(arrival_datetime, 'T', ' ') AS TIMESTAMP) END AS arrival,
         CASE WHEN regexp_full_match(trim(record_version), '-?[0-9]+\\.?[0-9]*')
              THEN try_cast(trim(record_version) AS DOUBLE) END AS version
  FROM inbound_appointments),
c AS (SELECT *, (epoch_us(arrival) - epoch_us(booked_for)) / 1e6 AS late_s FROM t
      WHERE version IS NOT DISTINCT FROM (SELECT max(version) FROM t t2 WHERE t2.appointment_id = t.appointment_id))
SELECT carrier_code, CAST(count(*) AS BIGINT) AS appointments, CAST(count(arrival) AS BIGINT) AS arrived,
       CAST(count(*) FILTER (WHERE late_s <= 0) AS BIGINT) AS on_time,
       CAST(count(*) FILTER (WHERE late_s > 0) AS BIGINT) AS late,
       round(sum(late_s) FILTER (WHERE late_s > 0) / count(*) FILTER (WHERE late_s > 0) / 60, 2) AS mean_late_minutes
FROM c GROUP BY carrier_code
"""

_MONTH = f"""
month AS ({_history(_MONTH_CLOCKS)}),
last_day AS (SELECT equipment_visit_id, max(snapshot_date) AS last_date FROM month WHERE checkout_time IS NOT NULL GROUP BY 1),
visits AS (SELECT equipment_visit_id, last_date, max(checkout_time) AS checkout, max(yard_dwell_hours) AS dwell,
                  list_distinct(list(facility_code)) AS facilities
           FROM month JOIN last_day USING (equipment_visit_id)
           WHERE snapshot_date = last_date AND checkout_time IS NOT NULL GROUP BY 1, 2)
"""

YARD_HISTORY_CHECKS_SQL = f"""
WITH {_MONTH},
sites AS (SELECT snapshot_date AS d, facility_code AS f, sum(inbound_check) AS n FROM month GROUP BY 1, 2),
silent AS (SELECT a.d, count(*) AS n FROM sites a JOIN sites b ON b.f = a.f AND b.d = a.d - 1 AND a.n = 0 AND b.n > 100 GROUP BY 1),
days AS (SELECT snapshot_date AS d, count(*) AS total, sum(inbound_check) AS inbound,
                sum(CAST(yard_dwell_hours AS DECIMAL(20, 2))) FILTER (WHERE inbound_check = 1 AND yard_dwell_hours > 0) AS hours,
                count(*) FILTER (WHERE inbound_check = 1 AND yard_dwell_hours > 0) AS n FROM month GROUP BY 1),
means AS (SELECT *, CASE WHEN n > 0 THEN CAST(round(CAST(hours AS DOUBLE) / n / 24, 2) AS DOUBLE) END AS mean FROM days)
SELECT a.d AS snapshot_date, CAST(a.total AS BIGINT) AS total_rows, CAST(a.inbound AS BIGINT) AS inbound,
       CAST(a.inbound - b.inbound AS BIGINT) AS inbound_change, coalesce(abs(a.inbound - b.inbound) > 5000, false) AS jump_alert,
       CAST(coalesce(s.n, 0) AS BIGINT) AS silent_facilities, a.mean AS avg_dwell_days,
       coalesce(a.mean BETWEEN 1.5 AND 4, false) AS dwell_in_band,
       (SELECT count(*) FROM visits WHERE last_date = a.d) AS processed_visits
FROM means a LEFT JOIN means b ON b.d = a.d - 1 LEFT JOIN silent s ON s.d = a.d
"""

PROCESSED_TRAILERS_WEEKLY_SQL = f"""
WITH {_MONTH}
SELECT CAST(isoyear(checkout) AS INTEGER) AS iso_year, CAST(week(checkout) AS INTEGER) AS iso_week, facility_code,
       count(*) AS processed_visits, count(dwell) AS dwell_visits,
       CAST(sum(CASE WHEN dwell IS NOT NULL THEN greatest(CAST(dwell AS DECIMAL(20, 2)), 0) END) AS DOUBLE) / count(dwell)
         AS mean_dwell_hours
FROM (SELECT checkout, dwell, unnest(facilities) AS facility_code FROM visits) GROUP BY 1, 2, 3
"""

DWELL_BRIDGE_SQL = f"""
WITH weekly AS ({PROCESSED_TRAILERS_WEEKLY_SQL}),
w AS (SELECT *, CAST(strptime(iso_year || '-' || iso_week || '-1', '%G-%V-%u') AS DATE) AS monday,
             mean_dwell_hours * dwell_visits AS total FROM weekly WHERE dwell_visits > 0),
network AS (SELECT monday, sum(dwell_visits) AS n FROM w GROUP BY 1),
keys AS (SELECT DISTINCT now.monday, f.facility_code FROM network now JOIN network old ON old.monday = now.monday - 7
         JOIN w f ON f.monday IN (now.monday, old.monday))
SELECT CAST(isoyear(k.monday) AS INTEGER) AS iso_year, CAST(week(k.monday) AS INTEGER) AS iso_week, k.facility_code,
       coalesce(a.dwell_visits, 0) AS dwell_visits, coalesce(b.dwell_visits, 0) AS previous_dwell_visits,
       a.mean_dwell_hours, b.mean_dwell_hours AS previous_mean_dwell_hours,
       coalesce(a.total, 0) / (SELECT n FROM network WHERE monday = k.monday)
         - coalesce(b.total, 0) / (SELECT n FROM network WHERE monday = k.monday - 7) AS contribution_hours
FROM keys k LEFT JOIN w a ON a.monday = k.monday AND a.facility_code = k.facility_code
            LEFT JOIN w b ON b.monday = k.monday - 7 AND b.facility_code = k.facility_code
"""
