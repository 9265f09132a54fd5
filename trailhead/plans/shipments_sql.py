"""Reference SQL for the carrier API queries (DuckDB dialect)."""

_ISO = "'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}'"

_ELEMENT_OK = f"""
  json_type(el -> '$.shipment_id') = 'VARCHAR'
  AND coalesce(json_type(el -> '$.origin'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(el -> '$.destination'), 'NULL') IN ('VARCHAR', 'NULL')
  AND coalesce(json_type(el -> '$.status'), 'NULL') IN ('VARCHAR', 'NULL')
  AND (coalesce(json_type(el -> '$.eta'), 'NULL') = 'NULL'
       OR (json_type(el -> '$.eta') = 'VARCHAR' AND regexp_full_match(el ->> '$.eta', {_ISO})
           AND try_cast(replace(el ->> '$.eta', 'T', ' ') AS TIMESTAMP) IS NOT NULL))
"""

_CLASSIFIED = f"""
  WITH p AS (SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j FROM api_responses),
  e AS (SELECT response_id, j -> CAST(i AS INTEGER) AS el
        FROM p, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE json_type(j) = 'ARRAY'),
  ec AS (SELECT response_id, bool_or(json_type(el) <> 'OBJECT') AS non_obj,
                bool_or(json_type(el) = 'OBJECT' AND NOT coalesce({_ELEMENT_OK}, false)) AS bad
         FROM e GROUP BY response_id)
  SELECT p.*, CASE WHEN carrier NOT IN ('CARRIER_A', 'CARRIER_B', 'CARRIER_C', 'CARRIER_D') THEN 'unknown_carrier'
                   WHEN j IS NULL THEN 'not_json'
                   WHEN json_type(j) <> 'ARRAY' THEN 'not_list'
                   WHEN coalesce(ec.non_obj, false) THEN 'non_object_record'
                   WHEN coalesce(ec.bad, false) THEN 'bad_field' END AS error
  FROM p LEFT JOIN ec USING (response_id)
"""

CARRIER_INGEST_REPORT_SQL = f"""
SELECT response_id, carrier, CASE WHEN error IS NULL THEN 'ok' ELSE 'failed' END AS status,
       CASE WHEN error IS NULL THEN CAST(json_array_length(j) AS BIGINT) END AS record_count, error
FROM ({_CLASSIFIED})
"""

SHIPMENT_RECORDS_SQL = f"""
SELECT response_id, carrier, received_at, CAST(i + 1 AS INTEGER) AS record_no,
       el ->> '$.shipment_id' AS shipment_id, el ->> '$.origin' AS origin, el ->> '$.destination' AS destination,
       el ->> '$.status' AS status, try_cast(replace(el ->> '$.eta', 'T', ' ') AS TIMESTAMP) AS eta
FROM (SELECT c.*, i, j -> CAST(i AS INTEGER) AS el
      FROM ({_CLASSIFIED}) c, range(CAST(json_array_length(j) AS BIGINT)) t(i) WHERE error IS NULL)
"""

SHIPMENT_SYNC_SQL = f"""
WITH r AS ({SHIPMENT_RECORDS_SQL}),
o AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY received_at, response_id, record_no) AS first_rn,
             row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC, response_id DESC, record_no DESC) AS last_rn
      FROM r)
SELECT f.shipment_id, f.carrier, f.origin, f.destination, l.status, l.eta, l.received_at AS updated_at
FROM (SELECT * FROM o WHERE first_rn = 1) f JOIN (SELECT * FROM o WHERE last_rn = 1) l USING (shipment_id)
"""

SHIPMENT_ETA_SLIP_SQL = f"""
WITH r AS (SELECT * FROM ({SHIPMENT_RECORDS_SQL}) WHERE eta IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY received_at, response_id, record_no) AS f,
             row_number() OVER (PARTITION BY shipment_id ORDER BY received_at DESC, response_id DESC, record_no DESC) AS l
      FROM r),
g AS (SELECT shipment_id, count(*) AS eta_reports, count(DISTINCT eta) - 1 AS eta_revisions,
             max(eta) FILTER (WHERE f = 1) AS first_eta, max(eta) FILTER (WHERE l = 1) AS last_eta
      FROM o GROUP BY shipment_id)
SELECT shipment_id, CAST(eta_reports AS BIGINT) AS eta_reports, CAST(eta_revisions AS BIGINT) AS eta_revisions,
       first_eta, last_eta,
       CAST(((s + CASE WHEN s < 0 THEN -18 ELSE 18 END) // 36) AS DOUBLE) / 100.0 AS slip_hours
FROM (SELECT *, date_diff('second', date_trunc('second', first_eta), date_trunc('second', last_eta)) AS s FROM g)
"""

LANE_TRANSIT_TIMES_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY received_at, response_id, record_no) AS no
           FROM ({SHIPMENT_RECORDS_SQL})),
lane AS (SELECT shipment_id, carrier, origin, destination FROM r WHERE no = 1),
pick AS (SELECT shipment_id, received_at AS picked_at, eta FROM r WHERE status = 'PICKED_UP'
         QUALIFY row_number() OVER (PARTITION BY shipment_id ORDER BY no) = 1),
t AS (SELECT p.shipment_id, p.picked_at, p.eta, min(d.received_at) AS delivered_at
      FROM pick p LEFT JOIN r d ON d.shipment_id IS NOT DISTINCT FROM p.shipment_id AND d.status = 'DELIVERED'
                               AND d.received_at > p.picked_at
      GROUP BY ALL),
h AS (SELECT *, (epoch_us(delivered_at) - epoch_us(picked_at)) / 3.6e9 AS hours FROM t JOIN lane USING (shipment_id))
SELECT carrier, origin, destination, count(*) AS picked_up, count(delivered_at) AS delivered,
       quantile_disc(hours, 0.5) AS median_hours, quantile_disc(hours, 0.9) AS p90_hours,
       count(*) FILTER (WHERE delivered_at > eta) AS late
FROM h GROUP BY ALL
"""
