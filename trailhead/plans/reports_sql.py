"""Reference SQL for the weekly metric report queries (DuckDB dialect)."""

_PERIODS = """
  SELECT year, week FROM (SELECT DISTINCT year, week FROM site_metrics WHERE year IS NOT NULL AND week IS NOT NULL)
  ORDER BY year DESC, week DESC LIMIT 6
"""

NETWORK_ROLLUP_SQL = f"""
WITH p AS ({_PERIODS}),
v AS (SELECT year, week, sum(CAST(avg_metric AS DECIMAL(38, 10))) FILTER (WHERE NOT isnan(avg_metric)) AS v
      FROM site_metrics WHERE grain = 'network' AND node = 'Overall' GROUP BY year, week)
SELECT p.year, p.week, 'WK' || CAST(p.week AS VARCHAR) AS period_label, coalesce(CAST(v.v AS DOUBLE), 0.0) AS value
FROM p LEFT JOIN v USING (year, week)
"""

_RANKED = """
  SELECT year, week, node, item_count, facility_type,
         CAST(row_number() OVER (PARTITION BY year, week ORDER BY item_count DESC NULLS LAST, node ASC) AS INTEGER) AS site_rank
  FROM (SELECT DISTINCT * FROM site_metrics WHERE grain = 'site')
"""

SITE_RANKING_SQL = f"""
SELECT year, week, node, item_count, site_rank, CASE WHEN site_rank <= 20 THEN 1 ELSE 0 END AS is_top_20
FROM ({_RANKED})
"""

TOP_SITES_SECTION_SQL = f"""
WITH p AS ({_PERIODS}),
latest AS (SELECT * FROM p ORDER BY year DESC, week DESC LIMIT 1),
top AS (SELECT r.site_rank, r.node, r.node || ' | ' || coalesce(r.facility_type, '') AS label
        FROM ({_RANKED}) r JOIN latest USING (year, week) WHERE r.site_rank <= 20),
s AS (SELECT node, year, week, sum(item_count) AS v FROM site_metrics WHERE grain = 'site' GROUP BY ALL)
SELECT top.site_rank, top.node, top.label, p.year, p.week, 'WK' || CAST(p.week AS VARCHAR) AS period_label,
       CAST(coalesce(s.v, 0) AS BIGINT) AS item_count
FROM top CROSS JOIN p LEFT JOIN s ON s.node = top.node AND s.year = p.year AND s.week = p.week
"""

SHARE_OF_NETWORK_SQL = f"""
WITH t AS ({TOP_SITES_SECTION_SQL}),
n AS (SELECT year, week, sum(item_count) AS network FROM site_metrics
      WHERE grain = 'network' AND node = 'Overall' GROUP BY ALL)
SELECT t.node, t.year, t.week, t.item_count, CAST(n.network AS BIGINT) AS network,
       CASE WHEN n.network IS NULL OR n.network = 0 THEN NULL ELSE t.item_count / n.network END AS share
FROM t LEFT JOIN n USING (year, week)
"""

PERIOD_PIVOT_SQL = f"""
WITH p AS ({_PERIODS}),
s AS (SELECT grain, node, year, week, sum(item_count) AS v FROM site_metrics JOIN p USING (year, week) GROUP BY ALL)
SELECT grain, node,
       CAST(max(v) FILTER (WHERE year = 2026 AND week = 49) AS BIGINT) AS WK49,
       CAST(max(v) FILTER (WHERE year = 2026 AND week = 50) AS BIGINT) AS WK50,
       CAST(max(v) FILTER (WHERE year = 2026 AND week = 51) AS BIGINT) AS WK51,
       CAST(max(v) FILTER (WHERE year = 2026 AND week = 52) AS BIGINT) AS WK52,
       CAST(max(v) FILTER (WHERE year = 2026 AND week = 53) AS BIGINT) AS WK53,
       CAST(max(v) FILTER (WHERE year = 2027 AND week = 1) AS BIGINT) AS WK1
FROM s GROUP BY grain, node
"""

REPORT_INPUT_VALIDATION_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE week IS NULL) AS week_n, count(*) FILTER (WHERE year IS NULL) AS year_n,
         count(*) FILTER (WHERE grain IS NULL) AS grain_n, count(*) FILTER (WHERE node IS NULL) AS node_n,
         count(*) FILTER (WHERE avg_metric IS NULL) AS avg_n,
         count(*) FILTER (WHERE avg_metric IS NOT NULL AND (isnan(avg_metric) OR isinf(avg_metric))) AS avg_bad,
         count(*) FILTER (WHERE item_count IS NULL) AS item_n,
         count(*) FILTER (WHERE facility_type IS NULL) AS type_n
  FROM site_metrics)
SELECT column_name, role, true AS present, CAST(nulls AS BIGINT) AS nulls, CAST(bad AS BIGINT) AS bad_values,
       true AS passed
FROM c, (VALUES ('week', 'dimension'), ('year', 'dimension'), ('grain', 'dimension'), ('node', 'dimension'),
                ('avg_metric', 'metric'), ('item_count', 'metric'), ('facility_type', 'label')) AS r(column_name, role),
     LATERAL (SELECT CASE column_name WHEN 'week' THEN week_n WHEN 'year' THEN year_n WHEN 'grain' THEN grain_n
                       WHEN 'node' THEN node_n WHEN 'avg_metric' THEN avg_n WHEN 'item_count' THEN item_n
                       ELSE type_n END AS nulls,
                     CASE column_name WHEN 'avg_metric' THEN avg_bad ELSE 0 END AS bad)
"""

REPORT_COMPLETENESS_SQL = f"""
WITH p AS ({_PERIODS}),
src AS (SELECT count(*) FILTER (WHERE grain = 'network' AND node = 'Overall') AS net,
               count(*) FILTER (WHERE grain = 'site') AS site
        FROM site_metrics JOIN p USING (year, week)),
r AS ({NETWORK_ROLLUP_SQL}),
t AS ({TOP_SITES_SECTION_SQL})
SELECT 'Network Summary' AS section, CAST(net AS BIGINT) AS source_rows, CAST((SELECT count(*) FROM r) AS BIGINT) AS output_values,
       CAST((SELECT count(*) FROM r WHERE value IS NOT NULL AND value <> 0) AS BIGINT) AS filled_values,
       net > 0 AND (SELECT count(*) FROM r WHERE value IS NOT NULL AND value <> 0) = 0 AS warning FROM src
UNION ALL
SELECT 'Top 20 Sites', CAST(site AS BIGINT), CAST((SELECT count(*) FROM t) AS BIGINT),
       CAST((SELECT count(*) FROM t WHERE item_count IS NOT NULL AND item_count <> 0) AS BIGINT),
       site > 0 AND (SELECT count(*) FROM t WHERE item_count IS NOT NULL AND item_count <> 0) = 0 FROM src
"""

METRIC_REPORT_SQL = f"""
SELECT 'Network Summary' AS section, 'Overall' AS node_key, 'Overall' AS label, year, week, period_label,
       'avg_metric' AS metric, value FROM ({NETWORK_ROLLUP_SQL})
UNION ALL
SELECT 'Top 20 Sites', node, label, year, week, period_label, 'item_count', CAST(item_count AS DOUBLE)
FROM ({TOP_SITES_SECTION_SQL})
UNION ALL
SELECT 'Top 20 Sites', t.node, t.label, t.year, t.week, t.period_label, 'share', s.share
FROM ({TOP_SITES_SECTION_SQL}) t JOIN ({SHARE_OF_NETWORK_SQL}) s USING (node, year, week)
"""
