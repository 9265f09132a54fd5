"""Reference SQL for the carrier feed and dwell queries (DuckDB dialect).

Written independently of the DataFrame code and used by the tests.  The
reporting clock is 2026-12-31 00:00:00; the dwell window starts 2026-12-24.
"""

_CARRIER = "upper(split_part(file_name, '/', 2))"

_TAGGED = f"""
  SELECT file_name, landed_at, line_no, line, {_CARRIER} AS carrier,
         line_no > CASE WHEN {_CARRIER} = 'CARRIER_D' THEN 3 ELSE 1 END AS is_data,
         string_split(line, CASE WHEN {_CARRIER} IN ('CARRIER_A', 'CARRIER_E') THEN '|'
                                 WHEN {_CARRIER} = 'CARRIER_C' THEN chr(9) ELSE ',' END) AS fields
  FROM carrier_feed_lines
"""

CARRIER_FEED_PARSE_SQL = f"""
SELECT file_name, landed_at, line_no, carrier, CAST(len(fields) AS INTEGER) AS n_fields, fields
FROM ({_TAGGED}) WHERE is_data
"""

_FIRST = f"""
  SELECT t.* FROM ({_TAGGED}) t
  JOIN (SELECT file_name, min(landed_at) AS first_at FROM carrier_feed_lines GROUP BY file_name) f
    ON t.file_name = f.file_name AND t.landed_at = f.first_at
"""

# Python's str.strip() white space: Unicode spaces plus the ASCII separators.
_WS = "[\\s\\x1c-\\x1f\\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g')"


def _fac(expr: str) -> str:
    return f"nullif(upper(left({_strip(expr)}, 4)), '')"


_P = _strip("fields[5]")

_PICKUP = f"""
  CASE carrier
    WHEN 'CARRIER_A' THEN CASE WHEN regexp_full_match({_P}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                               THEN CAST(try_strptime({_P}, '%m/%d/%Y') AS DATE) END
    WHEN 'CARRIER_B' THEN CASE WHEN regexp_full_match({_P}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}')
                               THEN CAST(try_strptime({_P}, '%Y-%m-%d') AS DATE) END
    WHEN 'CARRIER_C' THEN CASE WHEN regexp_full_match({_P}, '[0-9]{{1,2}}-[A-Za-z]{{3}}-[0-9]{{2}}')
                               THEN CAST(try_strptime({_P}, '%d-%b-%y') AS DATE) END
    WHEN 'CARRIER_D' THEN CASE WHEN regexp_full_match({_P}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}:[0-9]{{1,2}}')
                               THEN CAST(try_strptime({_P}, '%Y-%m-%d %H:%M:%S') AS DATE) END
  END
"""


def _normalized(carriers: str, pickup: str = _PICKUP, extra: str = "") -> str:
    """Canonical rows of the listed carriers, exact repeats included."""
    return f"""
  SELECT carrier AS carrier_code, {_strip('fields[1]')} AS load_id, {_strip('fields[2]')} AS trailer_id,
         {_fac('fields[3]')} AS origin_facility, {_fac('fields[4]')} AS raw_destination,
         {pickup} AS pickup_date,
         CASE WHEN length(fields[6]) > 0 THEN 'IN_TRANSIT' ELSE 'AT_DESTINATION' END AS current_stage,
         CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS load_date {extra}
  FROM ({_FIRST}) WHERE is_data AND carrier IN ({carriers}) AND len(fields) = 6
"""


_CONFIGURED = "'CARRIER_A', 'CARRIER_B', 'CARRIER_C', 'CARRIER_D'"
_NORMALIZED_ALL = _normalized(_CONFIGURED)

CARRIER_FEED_NORMALIZE_SQL = f"SELECT DISTINCT * FROM ({_NORMALIZED_ALL})"

MID_LEG_LOADS_SQL = f"""
SELECT carrier_code, load_date, CAST(count(*) AS BIGINT) AS loads,
       CAST(count(*) FILTER (WHERE current_stage = 'IN_TRANSIT') AS BIGINT) AS in_transit,
       CAST(count(*) FILTER (WHERE current_stage = 'IN_TRANSIT' AND raw_destination IS NOT NULL) AS BIGINT) AS mid_leg,
       CAST(count(*) FILTER (WHERE current_stage = 'AT_DESTINATION') AS BIGINT) AS at_destination,
       CAST(count(*) FILTER (WHERE raw_destination IS NULL) AS BIGINT) AS blank_destination
FROM ({CARRIER_FEED_NORMALIZE_SQL}) GROUP BY carrier_code, load_date
"""

FEED_DUPLICATE_ROWS_SQL = f"""
WITH files AS (
  SELECT {_CARRIER} AS carrier_code,
         CAST(try_strptime(regexp_extract(file_name, '([0-9]{{8}})', 1), '%Y%m%d') AS DATE) AS load_date,
         count(DISTINCT landed_at) AS landings
  FROM carrier_feed_lines GROUP BY file_name),
f AS (SELECT carrier_code, load_date, count(*) AS files, sum(landings - 1) AS relandings FROM files
      WHERE carrier_code IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_C', 'CARRIER_D') GROUP BY ALL),
r AS (SELECT carrier_code, load_date, count(*) AS raw_rows FROM ({_NORMALIZED_ALL}) GROUP BY ALL),
d AS (SELECT carrier_code, load_date, count(*) AS distinct_rows FROM ({CARRIER_FEED_NORMALIZE_SQL}) GROUP BY ALL)
SELECT f.carrier_code, f.load_date, CAST(files AS BIGINT) AS files, CAST(relandings AS BIGINT) AS relandings,
       CAST(coalesce(raw_rows, 0) AS BIGINT) AS raw_rows, CAST(coalesce(distinct_rows, 0) AS BIGINT) AS distinct_rows,
       CAST(coalesce(raw_rows, 0) - coalesce(distinct_rows, 0) AS BIGINT) AS duplicate_rows
FROM f LEFT JOIN r USING (carrier_code, load_date) LEFT JOIN d USING (carrier_code, load_date)
"""

FEED_REJECT_REPORT_SQL = f"""
WITH x AS (
  SELECT *, carrier IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_C', 'CARRIER_D') AS known,
         is_data AND carrier IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_C', 'CARRIER_D') AND len(fields) = 6 AS six
  FROM ({_FIRST}))
SELECT file_name, any_value(carrier) AS carrier,
       CAST(count(*) FILTER (WHERE is_data) AS BIGINT) AS data_lines,
       CAST(CASE WHEN bool_or(known) THEN 0 ELSE count(*) FILTER (WHERE is_data) END AS BIGINT) AS unknown_carrier,
       CAST(count(*) FILTER (WHERE is_data AND known AND len(fields) <> 6) AS BIGINT) AS bad_field_count,
       CAST(count(*) FILTER (WHERE six AND {_P} <> '' AND ({_PICKUP}) IS NULL) AS BIGINT) AS bad_pickup,
       CAST(count(*) FILTER (WHERE six AND {_strip('fields[4]')} = '') AS BIGINT) AS blank_destination
FROM x GROUP BY file_name
"""

_RECENT = f"SELECT * FROM ({CARRIER_FEED_NORMALIZE_SQL}) WHERE load_date >= DATE '2026-12-24'"

_MATCHES = f"""
  SELECT l.*, a.appointment_id, a.status AS appt_status, a.scheduled_datetime, a.checkin_datetime
  FROM ({_RECENT}) l
  LEFT JOIN inbound_appointments a
    ON a.trailer_id = l.trailer_id AND a.scheduled_datetime >= CAST(l.pickup_date AS TIMESTAMP)
   AND a.status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW')
"""

LOAD_APPOINTMENT_MATCHES_SQL = f"""
SELECT carrier_code, load_id, trailer_id, pickup_date, load_date, appointment_id, appt_status, scheduled_datetime,
       checkin_datetime FROM ({_MATCHES})
"""

_ENRICHED = f"""
  SELECT m.load_id, m.carrier_code, m.trailer_id, m.origin_facility,
         coalesce(s.final_destination, m.raw_destination) AS destination_facility,
         m.pickup_date, CAST(NULL AS DATE) AS delivery_date, m.current_stage, m.load_date,
         CAST(CASE WHEN m.checkin_datetime IS NOT NULL AND m.current_stage = 'AT_DESTINATION'
                   THEN date_diff('hour', date_trunc('hour', m.checkin_datetime), TIMESTAMP '2026-12-31 00:00:00') END
              AS BIGINT) AS dwell_hours
  FROM ({_MATCHES}) m LEFT JOIN load_summary s ON m.load_id = s.shipment_id
"""

CARRIER_DWELL_ENRICHMENT_SQL = f"""
SELECT *, CASE WHEN dwell_hours / 24 >= 5 THEN 'Critical' WHEN dwell_hours / 24 >= 3 THEN 'High'
               WHEN dwell_hours / 24 >= 1 THEN 'Watch' ELSE 'Normal' END AS risk_tier
FROM ({_ENRICHED})
"""

BLANK_DESTINATION_ALERTS_SQL = f"""
WITH e AS ({CARRIER_DWELL_ENRICHMENT_SQL})
SELECT carrier_code, CAST(count(*) AS BIGINT) AS total,
       CAST(count(*) FILTER (WHERE destination_facility IS NULL) AS BIGINT) AS blanks,
       CAST(CASE carrier_code WHEN 'CARRIER_A' THEN 100 WHEN 'CARRIER_B' THEN 10 WHEN 'CARRIER_C' THEN 10
                              WHEN 'CARRIER_D' THEN 50 ELSE 50 END AS INTEGER) AS threshold,
       count(*) FILTER (WHERE destination_facility IS NULL) >
         CASE carrier_code WHEN 'CARRIER_A' THEN 100 WHEN 'CARRIER_B' THEN 10 WHEN 'CARRIER_C' THEN 10 ELSE 50 END AS alert
FROM e WHERE load_date = (SELECT max(load_date) FROM e) GROUP BY carrier_code
"""

RISK_TIER_COUNTS_SQL = f"""
SELECT carrier_code, risk_tier, CAST(count(*) AS BIGINT) AS row_count, CAST(count(DISTINCT load_id) AS BIGINT) AS loads,
       max(dwell_hours) AS max_dwell_hours
FROM ({CARRIER_DWELL_ENRICHMENT_SQL}) GROUP BY carrier_code, risk_tier
"""

LOAD_EARLIEST_APPOINTMENT_SQL = f"""
SELECT carrier_code, load_id, trailer_id, pickup_date, load_date, appointment_id, appt_status, scheduled_datetime,
       checkin_datetime FROM (
  SELECT *, row_number() OVER (PARTITION BY carrier_code, load_id, trailer_id, origin_facility, raw_destination,
                                            pickup_date, current_stage, load_date
                               ORDER BY scheduled_datetime ASC NULLS LAST, appointment_id ASC NULLS FIRST,
                                        appt_status ASC NULLS FIRST, checkin_datetime ASC NULLS FIRST) AS rn
  FROM ({_MATCHES}))
WHERE rn = 1
"""

JOIN_KEY_AUDIT_SQL = f"""
WITH l AS ({CARRIER_FEED_NORMALIZE_SQL}),
s AS (SELECT shipment_id AS k, count(*) AS n FROM load_summary WHERE shipment_id IS NOT NULL GROUP BY 1),
a AS (SELECT trailer_id AS k, count(*) AS n FROM inbound_appointments WHERE trailer_id IS NOT NULL GROUP BY 1),
c AS (
  SELECT 'load_id=load_summary.shipment_id' AS candidate, count(*) AS left_rows, count(s.n) AS matched_rows,
         coalesce(sum(s.n), 0) AS joined_rows FROM l LEFT JOIN s ON l.load_id = s.k
  UNION ALL
  SELECT 'trailer_id=inbound_appointments.trailer_id', count(*), count(a.n), coalesce(sum(a.n), 0)
  FROM l LEFT JOIN a ON l.trailer_id = a.k)
SELECT candidate, CAST(left_rows AS BIGINT) AS left_rows, CAST(matched_rows AS BIGINT) AS matched_rows,
       CAST(joined_rows AS BIGINT) AS joined_rows,
       CASE WHEN left_rows > 0 THEN matched_rows / left_rows END AS match_rate,
       CASE WHEN matched_rows > 0 THEN joined_rows / matched_rows END AS fanout
FROM c
"""

_LANDED = f"""
  SELECT carrier_code, load_id, trailer_id, origin_facility, raw_destination, pickup_date, current_stage, load_date,
         min(landed_at) AS landed_at,
         least(TIMESTAMP '2026-12-31 12:00:00', load_date + INTERVAL 7 DAY + INTERVAL 12 HOUR) AS run_at
  FROM ({_normalized(_CONFIGURED, extra=", landed_at")}) WHERE load_date >= DATE '2026-11-25' GROUP BY ALL
"""

# Twice-daily runs from 2 to 31 December: a date keeps what the noon run seven days later wrote, or the last run.
CARRIER_DWELL_HISTORY_SQL = f"""
WITH e AS (
  SELECT l.load_id, l.carrier_code, l.trailer_id, l.origin_facility,
         coalesce(s.final_destination, l.raw_destination) AS destination_facility, l.pickup_date,
         CAST(NULL AS DATE) AS delivery_date, l.current_stage, l.load_date,
         CAST(CASE WHEN a.checkin_datetime IS NOT NULL AND l.current_stage = 'AT_DESTINATION'
                   THEN date_diff('hour', date_trunc('hour', a.checkin_datetime), l.run_at) END AS BIGINT) AS dwell_hours
  FROM ({_LANDED}) l
  LEFT JOIN inbound_appointments a
    ON a.trailer_id = l.trailer_id AND a.scheduled_datetime >= CAST(l.pickup_date AS TIMESTAMP)
   AND a.status IN ('ARRIVED', 'CHECKED_IN', 'SCHEDULED', 'NEW')
  LEFT JOIN load_summary s ON s.shipment_id = l.load_id
  WHERE l.landed_at < l.run_at)
SELECT *, CASE WHEN dwell_hours >= 120 THEN 'Critical' WHEN dwell_hours >= 72 THEN 'High'
               WHEN dwell_hours >= 24 THEN 'Watch' ELSE 'Normal' END AS risk_tier FROM e
"""

QUARANTINE_REPLAY_SQL = f"SELECT DISTINCT * FROM ({_normalized(chr(39) + 'CARRIER_E' + chr(39), _PICKUP.replace('CARRIER_A', 'CARRIER_E'))})"

CARRIER_FEED_GAPS_SQL = f"""
WITH l AS (SELECT DISTINCT carrier_code, load_date FROM ({CARRIER_FEED_NORMALIZE_SQL}) WHERE load_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(load_date) FROM l), DATE '2026-12-30', INTERVAL 1 DAY)) AS DATE) AS d),
c AS (SELECT unnest([{_CONFIGURED}]) AS carrier_code),
m AS (SELECT carrier_code, d FROM c, days EXCEPT SELECT carrier_code, load_date FROM l),
last AS (SELECT carrier_code, max(load_date) AS d FROM l WHERE load_date < DATE '2026-12-31' GROUP BY 1)
SELECT carrier_code, last.d AS last_load_date,
       (SELECT count(*) FROM m WHERE m.carrier_code = c.carrier_code) AS missing_days,
       coalesce((SELECT list(d ORDER BY d) FROM m WHERE m.carrier_code = c.carrier_code), []) AS missing_dates,
       coalesce(DATE '2026-12-31' - last.d > 2, true) AS silent
FROM c LEFT JOIN last USING (carrier_code)
"""
