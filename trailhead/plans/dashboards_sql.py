"""Reference SQL for the dashboard and workbook queries (DuckDB dialect)."""

_DOCS = """
  SELECT doc_id, dashboard, CAST(json(body) AS JSON) AS j FROM dashboard_docs WHERE json_valid(body)
"""

DASHBOARD_SHAPE_SQL = f"""
SELECT d.doc_id, d.dashboard,
       CASE WHEN ok THEN 'ok' ELSE 'no_data' END AS status,
       CASE WHEN ok THEN CAST(json_array_length(j) - 1 AS BIGINT) END AS data_rows,
       CASE WHEN ok THEN CAST(json_array_length(j -> 0) AS INTEGER) END AS header_columns
FROM dashboard_docs d LEFT JOIN (
  SELECT doc_id, j, json_type(j) = 'ARRAY' AND json_array_length(j) >= 2 AND json_type(j -> 0) = 'ARRAY' AS ok
  FROM ({_DOCS})) x USING (doc_id)
"""

_ROWS = f"""
  SELECT doc_id, dashboard, j, header, CAST(i AS INTEGER) AS row_no, j -> CAST(i AS INTEGER) AS r
  FROM (SELECT *, CAST(j -> '$[0]' AS VARCHAR[]) AS header FROM ({_DOCS})
        WHERE dashboard IN ('forecast', 'delay') AND json_type(j) = 'ARRAY' AND json_array_length(j) >= 2
          AND NOT EXISTS (SELECT 1 FROM unnest(range(CAST(json_array_length(j) AS BIGINT))) u(k)
                          WHERE json_type(j -> CAST(k AS INTEGER)) <> 'ARRAY')),
       range(1, CAST(json_array_length(j) AS BIGINT)) t(i)
"""


def _cell(name: str, fallback: int) -> str:
    pos = f"coalesce(nullif(list_position(header, '{name}'), 0), {fallback + 1}) - 1"
    return f"(r -> CAST({pos} AS INTEGER))"


def _text(cell: str) -> str:
    return (f"CASE WHEN {cell} IS NULL OR json_type({cell}) = 'NULL' THEN NULL "
            f"WHEN json_type({cell}) = 'VARCHAR' THEN {cell} ->> '$' "
            f"WHEN json_type({cell}) = 'DOUBLE' THEN CAST(CAST({cell} AS DOUBLE) AS VARCHAR) "
            f"ELSE CAST({cell} AS VARCHAR) END")


DASHBOARD_MATRIX_ROWS_SQL = f"""
SELECT doc_id, dashboard, row_no,
       {_text(_cell('facility', 0))} AS facility,
       CASE WHEN dashboard = 'forecast' THEN {_text(_cell('forecast_p50', 1))} ELSE {_text(_cell('push_delay', 1))} END AS value,
       CASE WHEN dashboard = 'forecast' AND json_type({_cell('weeks_from_now', 2)}) IN ('BIGINT', 'UBIGINT')
            THEN try_cast({_cell('weeks_from_now', 2)} AS INTEGER) END AS weeks_from_now
FROM ({_ROWS})
"""

TOP_FORECAST_SQL = f"""
SELECT doc_id, rank, facility, forecast_p50, line FROM (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY coalesce(try_cast(value AS DOUBLE), 0) DESC, row_no) AS INTEGER) AS rank,
         facility, try_cast(value AS DOUBLE) AS forecast_p50,
         coalesce(facility, 'None') || ': ' || coalesce(value, 'None') AS line
  FROM ({DASHBOARD_MATRIX_ROWS_SQL}) WHERE dashboard = 'forecast' AND weeks_from_now = 0)
WHERE rank <= 10
"""

TOP_DELAY_SQL = f"""
SELECT doc_id, rank, facility, push_delay, line FROM (
  SELECT doc_id, CAST(row_number() OVER (PARTITION BY doc_id ORDER BY d DESC NULLS LAST, row_no) AS INTEGER) AS rank,
         facility, d AS push_delay, coalesce(facility, 'None') || ': push=' || coalesce(value, 'None') AS line
  FROM (SELECT *, CASE WHEN value IS NULL OR trim(value) = '' THEN 0.0 ELSE try_cast(trim(value) AS DOUBLE) END AS d
        FROM ({DASHBOARD_MATRIX_ROWS_SQL}) WHERE dashboard = 'delay'))
WHERE rank <= 10
"""

_NUMTEXT = """CASE WHEN isnan(num_value) THEN 'nan'
  WHEN num_value = floor(num_value) AND abs(num_value) < 1e15 THEN CAST(CAST(num_value AS BIGINT) AS VARCHAR)
  ELSE CAST(num_value AS VARCHAR) END"""

WORKBOOK_DIFF_SQL = f"""
WITH o AS (SELECT * FROM workbook_cells WHERE book = 'old'), n AS (SELECT * FROM workbook_cells WHERE book = 'new'),
so AS (SELECT DISTINCT sheet FROM o), sn AS (SELECT DISTINCT sheet FROM n),
sheet_rows AS (
  SELECT coalesce(so.sheet, sn.sheet) AS sheet, 'SHEET' AS cell,
         CASE WHEN so.sheet IS NULL THEN 'added' ELSE 'removed' END AS change_type,
         CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value
  FROM so FULL OUTER JOIN sn ON so.sheet = sn.sheet WHERE so.sheet IS NULL OR sn.sheet IS NULL),
shared AS (SELECT sheet FROM so JOIN sn USING (sheet)),
ov AS (SELECT sheet, cell, num_value AS onum, CASE WHEN num_value IS NOT NULL THEN {_NUMTEXT} ELSE text_value END AS otxt
       FROM o WHERE sheet IN (SELECT sheet FROM shared)),
nv AS (SELECT sheet, cell, num_value AS nnum, CASE WHEN num_value IS NOT NULL THEN {_NUMTEXT} ELSE text_value END AS ntxt
       FROM n WHERE sheet IN (SELECT sheet FROM shared)),
j AS (SELECT coalesce(ov.sheet, nv.sheet) AS sheet, coalesce(ov.cell, nv.cell) AS cell, onum, otxt, nnum, ntxt
      FROM ov FULL OUTER JOIN nv ON ov.sheet = nv.sheet AND ov.cell = nv.cell),
c AS (SELECT sheet, cell,
        CASE WHEN otxt IS NULL AND ntxt IS NULL THEN NULL
             WHEN otxt IS NULL THEN 'added' WHEN ntxt IS NULL THEN 'removed'
             WHEN onum IS NOT NULL AND nnum IS NOT NULL THEN
               CASE WHEN NOT isnan(onum) AND NOT isnan(nnum) AND abs(onum - nnum) > 1e-9 THEN 'modified' END
             WHEN otxt <> ntxt THEN 'modified' END AS change_type, otxt AS old_value, ntxt AS new_value FROM j)
SELECT * FROM c WHERE change_type IS NOT NULL
UNION ALL SELECT * FROM sheet_rows
"""

WORKBOOK_DIFF_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS total_changes, CAST(count(DISTINCT sheet) AS BIGINT) AS sheets_affected,
       CAST(count(*) FILTER (WHERE change_type = 'added') AS BIGINT) AS added,
       CAST(count(*) FILTER (WHERE change_type = 'modified') AS BIGINT) AS modified,
       CAST(count(*) FILTER (WHERE change_type = 'removed') AS BIGINT) AS removed
FROM ({WORKBOOK_DIFF_SQL})
"""

CELL_VALUE_TYPING_SQL = """
WITH t AS (SELECT *, trim(text_value) AS s FROM workbook_cells WHERE text_value IS NOT NULL),
k AS (SELECT *, regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') AS num,
             try_cast(s AS DOUBLE) AS d,
             CASE WHEN regexp_full_match(s, '[+-]?[0-9]+') THEN try_cast(s AS BIGINT) END AS l FROM t),
w AS (SELECT *, CASE WHEN num THEN coalesce(l, CASE WHEN NOT regexp_full_match(s, '[+-]?[0-9]+') AND d = floor(d)
                                                 AND abs(d) < 9.223372036854775807e18 THEN CAST(d AS BIGINT) END) END AS iv
      FROM k)
SELECT book, sheet, cell, CASE WHEN iv IS NOT NULL THEN 'int' WHEN num THEN 'float' ELSE 'text' END AS kind,
       iv AS int_value, CASE WHEN iv IS NULL AND num THEN d END AS float_value, text_value
FROM w
"""
