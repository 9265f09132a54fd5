"""Reference SQL for yard occupancy (DuckDB dialect).

These statements compare every visit with every boundary or moment, which
only suits small tables.
"""

_VISITS = """
  SELECT equipment_visit_id, min(event_time) FILTER (WHERE event_type = 'CHECK_IN') AS arr,
         max(event_time) FILTER (WHERE event_type IN ('CHECK_OUT', 'REMOVE_EQUIPMENT')) AS dep
  FROM gate_events WHERE region_id = 1 GROUP BY equipment_visit_id
  HAVING arr IS NOT NULL AND (dep IS NULL OR dep >= arr)
"""
_DAYS = "SELECT CAST(x AS DATE) AS d FROM range(DATE '2026-12-01', DATE '2026-12-31', INTERVAL 1 DAY) r(x)"

YARD_SHIFT_FLOW_SQL = f"""
WITH v AS ({_VISITS}),
w AS (SELECT d, d + INTERVAL 6 HOUR AS st, d + INTERVAL 18 HOUR AS en FROM ({_DAYS})),
f AS (SELECT d, count(*) FILTER (WHERE arr <= st AND (dep IS NULL OR dep > st)) AS sos,
             count(*) FILTER (WHERE arr > st AND arr <= en) AS came,
             count(*) FILTER (WHERE dep > st AND dep <= en) AS went,
             count(*) FILTER (WHERE arr <= en AND (dep IS NULL OR dep > en)) AS eos
      FROM w, v GROUP BY d)
SELECT 'Yard' AS section, 'SOS' AS metric, d AS metric_date, CAST(sos AS BIGINT) AS value FROM f
UNION ALL SELECT 'Yard', 'In', d, CAST(came AS BIGINT) FROM f
UNION ALL SELECT 'Yard', 'Out', d, CAST(went AS BIGINT) FROM f
UNION ALL SELECT 'Yard', 'EOS', d, CAST(eos AS BIGINT) FROM f
"""

YARD_PEAK_UTILIZATION_SQL = f"""
WITH codes AS (SELECT equipment_visit_id, updated_timestamp AS ts, split_part(yard_building_codes, '/', 1) AS code
               FROM yard_positions_raw WHERE yard_building_codes IS NOT NULL),
place AS (SELECT equipment_visit_id, code AS facility_code FROM codes
          QUALIFY row_number() OVER (PARTITION BY equipment_visit_id ORDER BY ts DESC, code) = 1),
v AS (SELECT * FROM ({_VISITS}) JOIN place USING (equipment_visit_id)),
grid AS (SELECT facility_code, d FROM (SELECT DISTINCT facility_code FROM v), ({_DAYS})),
moments AS (SELECT facility_code, d, CAST(d AS TIMESTAMP) AS t FROM grid
            UNION SELECT facility_code, CAST(arr AS DATE), arr FROM v
            UNION SELECT facility_code, CAST(dep AS DATE), dep FROM v WHERE dep IS NOT NULL),
n AS (SELECT m.facility_code, m.d, m.t, count(v.arr) AS n,
             coalesce(lead(m.t) OVER (PARTITION BY m.facility_code, m.d ORDER BY m.t), m.d + INTERVAL 1 DAY) AS until
      FROM moments m JOIN grid USING (facility_code, d)
      LEFT JOIN v ON v.facility_code = m.facility_code AND v.arr <= m.t AND (v.dep IS NULL OR v.dep > m.t)
      GROUP BY m.facility_code, m.d, m.t),
cap AS (SELECT g.facility_code, g.d, arg_max(struct_pack(s := c.yard_slots), c.effective_date).s AS slots
        FROM grid g LEFT JOIN facility_capacity c ON c.facility_code = g.facility_code AND c.effective_date <= g.d
        GROUP BY g.facility_code, g.d)
SELECT facility_code, d AS day, CAST(max(n) AS BIGINT) AS peak_trailers,
       min(t) FILTER (WHERE n = top) AS peak_at, slots AS yard_slots,
       CASE WHEN slots > 0 THEN max(n) / slots END AS peak_utilization,
       CASE WHEN slots > 0 THEN coalesce(sum(epoch_us(until) - epoch_us(t)) FILTER (WHERE n > slots), 0) / 3.6e9 END AS overfull_hours
FROM (SELECT *, max(n) OVER (PARTITION BY facility_code, d) AS top FROM n JOIN cap USING (facility_code, d))
GROUP BY facility_code, d, slots
"""
