"""Reference SQL for the shift tracker queries (DuckDB dialect).

Boundaries are 06:00 and 18:00 of 2026-12-01 .. 2026-12-30.  These
statements compare every spell with every boundary, which is fine for a
test oracle; the DataFrame code avoids that product.
"""

_SPELLS = "SELECT DISTINCT * FROM case_spells WHERE closed_at IS NULL OR closed_at >= opened_at"
_DAYS = "SELECT CAST(x AS DATE) AS metric_date FROM range(DATE '2026-12-01', DATE '2026-12-31', INTERVAL 1 DAY) r(x)"

OPEN_CASES_AT_SQL = f"""
WITH s AS ({_SPELLS}),
t AS (SELECT CAST(metric_date AS TIMESTAMP) + h * INTERVAL 1 HOUR AS at_time FROM ({_DAYS}), (VALUES (6), (18)) v(h))
SELECT at_time, CAST(count(s.case_id) AS BIGINT) AS open_spells, CAST(count(DISTINCT s.case_id) AS BIGINT) AS open_cases
FROM t LEFT JOIN s ON s.opened_at <= t.at_time AND (s.closed_at > t.at_time OR s.closed_at IS NULL)
GROUP BY at_time
"""

_FLOW_WIDE = f"""
  WITH s AS ({_SPELLS}),
  w AS (SELECT metric_date, CAST(metric_date AS TIMESTAMP) + INTERVAL 6 HOUR AS st,
               CAST(metric_date AS TIMESTAMP) + INTERVAL 18 HOUR AS en FROM ({_DAYS}))
  SELECT metric_date,
         count(s.case_id) FILTER (WHERE s.opened_at <= st AND (s.closed_at > st OR s.closed_at IS NULL)) AS sos,
         count(s.case_id) FILTER (WHERE s.opened_at > st AND s.opened_at <= en) AS new,
         count(s.case_id) FILTER (WHERE s.closed_at > st AND s.closed_at <= en) AS resolved,
         count(s.case_id) FILTER (WHERE s.opened_at <= en AND (s.closed_at > en OR s.closed_at IS NULL)) AS eos
  FROM w LEFT JOIN s ON true GROUP BY metric_date
"""

SHIFT_FLOW_SQL = f"""
WITH f AS ({_FLOW_WIDE})
SELECT 'Cases' AS section, 'SOS' AS metric, metric_date, CAST(sos AS BIGINT) AS value FROM f
UNION ALL SELECT 'Cases', 'New', metric_date, CAST(new AS BIGINT) FROM f
UNION ALL SELECT 'Cases', 'Resolved', metric_date, CAST(resolved AS BIGINT) FROM f
UNION ALL SELECT 'Cases', 'EOS', metric_date, CAST(eos AS BIGINT) FROM f
"""

SHIFT_BALANCE_CHECK_SQL = f"""
SELECT metric_date, CAST(sos AS BIGINT) AS sos, CAST(new AS BIGINT) AS new, CAST(resolved AS BIGINT) AS resolved,
       CAST(eos AS BIGINT) AS eos, sos + new - resolved = eos AS passed
FROM ({_FLOW_WIDE})
"""

SHIFT_TRACKER_SQL = SHIFT_FLOW_SQL

QUEUE_SNAPSHOT_SQL = f"""
WITH s AS ({_SPELLS}),
g AS (SELECT metric_date AS snapshot_date, q AS section, CAST(metric_date AS TIMESTAMP) + INTERVAL 6 HOUR AS t
      FROM ({_DAYS}), (VALUES ('Queue A'), ('Queue B'), ('Queue C'), ('Queue D')) v(q))
SELECT snapshot_date, section, CAST(count(DISTINCT s.case_id) AS INTEGER) AS open_count
FROM g LEFT JOIN s ON s.queue = g.section AND s.opened_at <= g.t AND (s.closed_at > g.t OR s.closed_at IS NULL)
GROUP BY snapshot_date, section
"""

TRACKER_TRENDS_SQL = f"""
WITH t AS ({SHIFT_FLOW_SQL})
SELECT t.section, t.metric, t.metric_date, t.value, t.value - d.value AS day_change, t.value - w.value AS week_change
FROM t
LEFT JOIN t d ON d.section = t.section AND d.metric = t.metric AND d.metric_date = t.metric_date - INTERVAL 1 DAY
LEFT JOIN t w ON w.section = t.section AND w.metric = t.metric AND w.metric_date = t.metric_date - INTERVAL 7 DAY
"""

CASE_RESOLUTION_BY_QUEUE_SQL = f"""
WITH s AS ({_SPELLS}), h AS (SELECT *, (epoch_us(closed_at) - epoch_us(opened_at)) / 3.6e9 AS hrs FROM s)
SELECT queue, CAST(count(*) AS BIGINT) AS spells, CAST(count(closed_at) AS BIGINT) AS closed_spells,
       round(avg(hrs), 2) AS mean_resolution_hours, round(max(hrs), 2) AS max_resolution_hours,
       CAST(count(*) FILTER (WHERE opened_at <= TIMESTAMP '2026-12-31 00:00:00'
                            AND (closed_at IS NULL OR closed_at > TIMESTAMP '2026-12-31 00:00:00')
                            AND opened_at < TIMESTAMP '2026-12-24 00:00:00') AS BIGINT) AS open_over_limit,
       CAST(count(DISTINCT case_id) FILTER (WHERE spell_no > 1) AS BIGINT) AS reopened_cases
FROM h GROUP BY queue
"""
